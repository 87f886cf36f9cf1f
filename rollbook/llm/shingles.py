"""Word shingle sets as sorted 64-bit hashes, with MinHash half-keys and exact similarity edges for bounded groups."""

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 256


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the ``width``-word shingles in UTF-8 text.

    A non-empty text with fewer words produces a single shingle. Only A-Z is lowercased.
    """
    words = (text or b"").lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes
    shingles = word_hashes
    for offset in range(1, min(width, len(words))):
        shingles = _mix_hashes(shingles[:-1]) + word_hashes[offset:]
    shingles = np.sort(shingles)
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def make_hash_multipliers(n_halves: int, hashes_per_half: int) -> np.ndarray:
    """Return a multiplier for each MinHash of each half-key. Each is odd, so it permutes the 64-bit integers."""
    multipliers = [
        xxhash.xxh3_64_intdigest(b"minhash", seed) | 1
        for seed in range(n_halves * hashes_per_half)
    ]
    return np.array(multipliers, np.uint64).reshape(hashes_per_half, n_halves)


def compute_half_keys(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return one key per column of ``multipliers``. Two sets share a key if all of that column's MinHashes match."""
    minhashes = np.full(multipliers.size, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minhashes,
            (
                multipliers.reshape(-1, 1)
                * shingles[start : start + _SHINGLE_BATCH_SIZE]
            ).min(axis=1),
            out=minhashes,
        )
    keys = np.arange(multipliers.shape[1], dtype=np.uint64)
    for row in minhashes.reshape(multipliers.shape):
        keys = _mix_hashes(keys + row)
    return keys.view(np.int64)


def is_similar(overlap, total_size, threshold_percent: int):
    """Check whether two sets whose sizes sum to ``total_size`` reach a Jaccard similarity of ``threshold_percent``."""
    return 100 * overlap >= threshold_percent * (total_size - overlap)


def are_sets_similar(
    left: np.ndarray, right: np.ndarray, threshold_percent: int
) -> bool:
    overlap = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return bool(is_similar(overlap, len(left) + len(right), threshold_percent))


def find_spanning_edges(
    sets: Sequence[np.ndarray],
    probes: Sequence[int],
    threshold_percent: int,
    labels: np.ndarray | None = None,
) -> Iterator[tuple[int, int]]:
    """Yield edges (index pairs) that connect each of the ``probes`` to every similar set without forming a cycle.

    ``labels`` holds the connected component of each set and is updated in place.
    """
    labels = np.arange(len(sets)) if labels is None else labels
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    # Prune sets with too many unshared shingles to reach the threshold, such as those that only share boilerplate.
    is_shared = counts[shingle_ids] > 1
    is_candidate = (
        100 * np.bincount(set_ids[is_shared], minlength=len(sets))
        >= threshold_percent * sizes
    )
    keep_mask = is_shared & is_candidate[set_ids]
    shingle_ids = shingle_ids[keep_mask]
    set_ids = set_ids[keep_mask]
    offsets = set_ids.searchsorted(np.arange(len(sets) + 1))
    candidates = np.flatnonzero(is_candidate)

    for probe in filter(is_candidate.__getitem__, probes):
        in_probe = np.zeros(len(counts), np.int32)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = 1
        overlaps = np.add.reduceat(in_probe.take(shingle_ids), offsets[candidates])
        matches = candidates[
            is_similar(overlaps, sizes[candidates] + sizes[probe], threshold_percent)
        ]
        while len(matches := matches[labels[matches] != labels[probe]]):
            yield probe, int(matches[0])
            labels[labels == labels[matches[0]]] = labels[probe]


def find_edges_from_pivot(
    sets: Sequence[np.ndarray], threshold_percent: int
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Return edges connecting all similar sets, and the indexes outside the component of the pivot (the first set)."""
    edges = [
        (member, 0)
        for member in range(1, len(sets))
        if are_sets_similar(sets[member], sets[0], threshold_percent)
    ]
    labels = np.arange(len(sets))
    labels[[member for member, _ in edges]] = 0
    if len(sets) > 2 and labels.any():
        edges += find_spanning_edges(
            sets, np.flatnonzero(labels), threshold_percent, labels
        )
    return edges, np.flatnonzero(labels != labels[0])
