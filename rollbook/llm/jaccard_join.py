"""An exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Count shingles and prune sets with too many unique shingles to reach the threshold. A fixed fraction of the hash
   range is enough to prune most sets, so only the remaining sets are counted in full.
3. Choose the size boundary between small and large sets that minimizes the combined cost of the next two steps.
4. For small sets, enumerate the subsets of every feasible overlap size. A shared subset is enough to verify a link,
   and each set is compared only with the smallest set containing that subset, which avoids enumerating pairs.
5. For large sets, scan the inverted lists of their rarest shingles, which also index the small sets. Candidates are
   grouped by pivot and split into bounded-size blocks, where scanning their full lists gives the exact overlaps.
6. Group documents by the connected components of the links. Only links that add connectivity are emitted.
"""

from array import array
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations, groupby
from math import comb
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.llm.batches import map_rows
from rollbook.llm.shingles import is_similar, shingle_set
from rollbook.operators.dedup import first_per_key
from rollbook.operators.graph import connected_components
from rollbook.operators.skew import salted_join
from rollbook.runtime import (
    broadcast_if_small,
    get_shuffle_partitions,
    write_scratch_table,
)

# Similar sets share at least this many prefix shingles (Wang, Li and Feng, SIGMOD 2012).
_MIN_PREFIX_OVERLAP = 2
# Largest boundary the cost model considers. Its square bounds the number of rows collected to the driver.
_MAX_SIZE_BOUNDARY = 128
# Number of most frequent shingles whose counts are broadcast. The rest are too rare to skew a join.
_MAX_FREQUENT_SHINGLES = 20_000

_TILE_KEYS = ("pivot", "block", "stray_block")


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. ``percent`` and ``shingle_words`` define similarity; the others never affect the groups."""

    percent: int = 80
    shingle_words: int = 5
    # Maximum size of a small set. Chosen by the cost model by default.
    boundary: int | None = None
    # If a shingle occurs in more sets than this, they are all assigned to its pivot without generating pairs first.
    short_list: int = 64
    # Approximate limits on the number of shingles and sets in each block that a task scans.
    shingles_per_block: int = 300_000
    sets_per_block: int = 250

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent")

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size must share with a similar set."""
        return (self.percent * size + 99) // 100


class JoinResult(NamedTuple):
    """``members`` has each document's n_shingles and ``representative``, the smallest id with an identical set.

    ``links`` (doc_id, other, found_by) connects all representatives whose sets are directly or transitively similar.
    """

    members: DataFrame
    links: DataFrame
    boundary: int


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "binary(text) AS text",
    )


def _compute_set_digests(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each row's shingle set size and digest, plus a hash-range sample of its shingles (``screened``)."""
    shingle_words = settings.shingle_words
    # Sample 2.5 times the fraction of shingles allowed to differ: enough to prune a set whose shingles are 40% unique.
    max_sampled_hash = np.uint64(min(2**64 * (100 - settings.percent) // 40, 2**64 - 1))

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            shingles = shingle_set(text, shingle_words)
            digest = (
                xxhash.xxh3_128_digest(shingles)
                if len(shingles) and doc_id is not None
                else None
            )
            yield doc_id, text_hash, len(shingles), digest, shingles[
                shingles <= max_sampled_hash
            ].view(np.int64)

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, screened array<long>"
    return write_scratch_table(map_rows(_prepare_texts(docs), compute_digests, schema))


def _prune_unmatchable_sets(
    distinct_sets: DataFrame, digests: DataFrame, percent: int
) -> DataFrame:
    """Drop sets whose sampled shingles already prove that they cannot match any other set."""
    samples = digests.filter("digest IS NOT NULL").select(
        xxhash64("digest").alias("owner"), "screened"
    )
    shingles = samples.select("owner", explode("screened").alias("shingle"))
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.count("*").alias("count")
    )
    # A shingle is unique to a set if its count equals the number of copies of that set.
    histogram = shingle_counts.groupBy("owner", "count").agg(
        F.count("*").alias("n_own")
    )
    unique_counts = histogram.join(samples.groupBy("owner").count(), ["owner", "count"])
    set_stats = distinct_sets.withColumn("owner", xxhash64("digest")).join(
        unique_counts, "owner", "left"
    )
    can_match = 100 * (col("n_shingles") - zeroifnull("n_own")) >= percent * col(
        "n_shingles"
    )
    return write_scratch_table(
        set_stats.filter(can_match).select("doc_id", "text_hash")
    )


def _build_shingle_sets(
    docs: DataFrame, doc_keys: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``(doc_id, n_shingles, shingles)`` for the texts in ``doc_keys``, with sorted hashes packed as bytes."""

    def pack_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, _, text in rows:
            shingles = shingle_set(text, shingle_words)
            yield doc_id, len(shingles), shingles.tobytes()

    texts = _prepare_texts(docs).join(
        broadcast_if_small(doc_keys), ["doc_id", "text_hash"], "left_semi"
    )
    packed = map_rows(
        texts, pack_shingles, "doc_id long, n_shingles long, shingles binary"
    )
    return write_scratch_table(packed.dropDuplicates(["doc_id"]))


def _sort_shingles_by_frequency(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return sets with enough shared shingles to match, listing them in ``shared`` as ascending (count, shingle).

    The first ``n_posted`` form the prefix: the suffix is shorter than the minimum overlap, so any similar set must
    contain a prefix shingle. Only sets that may be small keep the suffix. ``centrality`` is the mean count of a set's
    shingles.
    """

    def unpack_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, size, np.frombuffer(shingles, np.int64))
            for doc_id, size, shingles in rows
        )

    unpacked = map_rows(
        sets, unpack_shingles, "doc_id long, n_shingles long, shingle array<long>"
    )
    postings = unpacked.withColumn("shingle", explode("shingle"))
    counts = write_scratch_table(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    frequent = (
        counts.orderBy(desc("count"), "shingle")
        .limit(_MAX_FREQUENT_SHINGLES)
        .toDF("shingle", "common_count")
    )
    # Frequent shingles get their counts from the broadcast join, so salt their keys to avoid skew in the second join.
    join_key = when(isnull("common_count"), col("shingle")).otherwise(
        xxhash64("shingle", "doc_id")
    )
    salted = postings.join(broadcast(frequent), "shingle", "left").withColumn(
        "key", join_key
    )
    with_counts = salted.join(counts.toDF("key", "count"), "key", "left")
    with_counts = with_counts.withColumn("count", coalesce("common_count", "count"))

    size = col("n_shingles")
    n_shared = col("n_shared")
    ranked = with_counts.dropna(subset="count").groupBy("doc_id", "n_shingles")
    ranked = ranked.agg(
        sort_array(collect_list(struct("count", "shingle"))).alias("shared"),
        F.count("*").alias("n_shared"),
        (F.sum("count") / size).alias("centrality"),
    )
    slack = n_shared - expr(f"({settings.percent} * n_shingles + 99) div 100")
    prefix_length = (slack + _MIN_PREFIX_OVERLAP).cast("int")
    may_be_small = size <= (settings.boundary or _MAX_SIZE_BOUNDARY)
    truncated = when(may_be_small, col("shared")).otherwise(
        F.slice("shared", 1, prefix_length)
    )
    return write_scratch_table(
        ranked.filter(slack >= 0).withColumns(
            {"shared": truncated, "n_posted": prefix_length}
        )
    )


def _prefix_shingles() -> Column:
    return F.slice("shared", 1, col("n_posted"))


def _choose_size_boundary(ranked: DataFrame, settings: JoinSettings) -> int:
    """Return the size boundary that maximizes the estimated savings from subset enumeration.

    The cost of a small set is its number of subsets. The cost of a large set is the total length of the inverted lists
    it scans, plus its size for computing the exact overlap.
    """
    scan_cost = aggregate(
        _prefix_shingles()["count"],
        col("n_shingles").cast("double"),
        lambda acc, count: acc + count,
    )
    by_size = ranked.filter(col("n_shingles") <= _MAX_SIZE_BOUNDARY).groupBy(
        "n_shingles", "n_shared"
    )
    savings = Counter()
    for size, n_shared, n_sets, total_scan_cost in by_size.agg(
        F.count("*"), F.sum(scan_cost)
    ).collect():
        n_subsets = sum(
            comb(n_shared, overlap)
            for overlap in range(settings.least_overlap(size), n_shared + 1)
        )
        savings[size] += total_scan_cost - n_sets * n_subsets
    cumulative_savings = list(
        accumulate(savings[size] for size in range(_MAX_SIZE_BOUNDARY + 1))
    )
    return cumulative_savings.index(max(cumulative_savings))


def _link_small_sets(small_sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return links that connect all similar sets in ``small_sets``.

    Two similar sets both emit their intersection as a subset. Each is then also similar to any set that emits the same
    subset and is no larger than the other, so comparing with the smallest such set is sufficient.
    """

    def enumerate_subsets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, size, shared in rows:
            for overlap in range(settings.least_overlap(size), len(shared) + 1):
                for subset in combinations(shared, overlap):
                    yield xxhash.xxh3_128_digest(
                        array("q", subset)
                    ), overlap, doc_id, size

    schema = "subset binary, overlap long, doc_id long, n_shingles long"
    enumerated = map_rows(
        small_sets.select("doc_id", "n_shingles", "shared.shingle"),
        enumerate_subsets,
        schema,
    )
    subsets = write_scratch_table(enumerated)
    smallest = F.min(struct("n_shingles", "doc_id")).alias("smallest")
    shared_subsets = (
        subsets.groupBy("subset")
        .agg(smallest, F.count("*").alias("count"))
        .filter("count > 1")
    )
    pairs = salted_join(
        subsets, write_scratch_table(shared_subsets), ["subset"]
    ).filter("doc_id != smallest.doc_id")
    is_link = is_similar(
        col("overlap"), col("n_shingles") + col("smallest.n_shingles"), settings.percent
    )
    return (
        pairs.filter(is_link)
        .select("doc_id", col("smallest.doc_id").alias("other"))
        .distinct()
    )


def _build_candidate_groups(
    ranked: DataFrame, boundary: int, settings: JoinSettings
) -> DataFrame:
    """Return ``(pivot, doc_id, n_shingles)`` such that each large set shares a pivot with every set similar to it.

    The pivot of an inverted list is its set with the highest centrality, which is the most likely to match the others.
    """
    eligible_sets = ranked.filter(
        100 * col("n_shingles") >= settings.percent * (boundary + 1)
    )
    entry = struct("n_shingles", "doc_id").alias("holder")
    pivot_rank = struct("centrality", "doc_id").alias("pivot")
    postings = eligible_sets.select(entry, pivot_rank, inline(_prefix_shingles()))
    is_short = col("count") <= settings.short_list
    pivot = F.max("pivot").alias("pivot")

    def passes_size_filter(other: Column) -> Column:
        return (other < col("probe")) & (
            100 * other["n_shingles"] >= settings.percent * col("probe.n_shingles")
        )

    short_lists = (
        postings.filter(is_short)
        .groupBy("shingle")
        .agg(pivot, collect_list("holder").alias("holders"))
    )
    probes = short_lists.withColumn("probe", explode("holders")).filter(
        col("probe.n_shingles") > boundary
    )
    pairs = probes.select(
        "pivot", "probe", explode(F.filter("holders", passes_size_filter)).alias("met")
    )
    pair_counts = pairs.groupBy("probe", "met").agg(pivot, F.count("*").alias("count"))
    has_min_overlap = 100 * col("count") >= settings.percent * col("probe.n_shingles")
    candidates = pair_counts.filter(
        (col("count") >= _MIN_PREFIX_OVERLAP) | has_min_overlap
    )
    short_members = candidates.select(
        "pivot", explode(F.array("probe", "met")).alias("holder")
    )

    # Shingles are sorted rarest first, so similar sets that share too few short lists must share a long one.
    long_postings = postings.filter(~is_short)
    pivots = (
        long_postings.groupBy("shingle")
        .agg(pivot, F.count("*").alias("length"))
        .filter("length > 1")
    )
    long_members = salted_join(
        long_postings.select("shingle", "holder"),
        write_scratch_table(pivots),
        ["shingle"],
    )
    members = short_members.unionByName(long_members.select("pivot", "holder"))
    return write_scratch_table(
        members.select(col("pivot.doc_id").alias("pivot"), "holder.*").distinct()
    )


class _InvertedLists:
    """An in-memory inverted index of the sets in one tile, which also tracks their connected components.

    Sets in a tile overlap heavily, so a shingle that occurs in most of them stores the complement: the sets that lack
    it. This makes the scan cost roughly proportional to how much the sets differ. A complement entry is encoded as the
    set's index plus the number of sets.
    """

    def __init__(self, packed_sets: Sequence[bytes], percent: int):
        sets = [np.frombuffer(shingles, np.uint64) for shingles in packed_sets]
        self.percent = percent
        self.sizes = np.array(list(map(len, sets)))
        self.labels = np.arange(len(sets))
        _, list_ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self.lists_of = np.split(list_ids, self.sizes.cumsum()[:-1])
        self.is_common = 2 * counts > len(sets)

        set_ids = self.labels.repeat(self.sizes)
        common_mask = self.is_common[list_ids]
        common_ids = np.flatnonzero(self.is_common)
        is_missing = np.ones((len(common_ids), len(sets)), bool)
        is_missing[
            common_ids.searchsorted(list_ids[common_mask]), set_ids[common_mask]
        ] = False
        missing_rows, missing_set_ids = is_missing.nonzero()
        order = np.concatenate(
            [list_ids[~common_mask], common_ids[missing_rows]]
        ).argsort()
        self.entries = np.concatenate(
            [set_ids[~common_mask], missing_set_ids + len(sets)]
        )[order]
        self.lengths = np.minimum(counts, len(sets) - counts)
        self.ends = self.lengths.cumsum()

    def overlaps(self, probe: int) -> np.ndarray:
        """Count the shingles each set shares with the probe by scanning the probe's inverted lists."""
        list_ids = self.lists_of[probe]
        lengths = self.lengths[list_ids]
        positions = np.arange(lengths.sum()) + (
            self.ends[list_ids] - lengths.cumsum()
        ).repeat(lengths)
        n_present, n_missing = np.bincount(
            self.entries[positions], minlength=2 * len(self.sizes)
        ).reshape(2, -1)
        return n_present + np.count_nonzero(self.is_common[list_ids]) - n_missing

    def new_links(self, probes: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Link each probe to one similar set in every other component, merging the components."""
        for probe in probes:
            similar = np.flatnonzero(
                is_similar(
                    self.overlaps(probe), self.sizes + self.sizes[probe], self.percent
                )
            )
            while len(similar := similar[self.labels[similar] != self.labels[probe]]):
                yield probe, similar[0]
                self.labels[self.labels == self.labels[similar[0]]] = self.labels[probe]

    def apart_from_first(self) -> np.ndarray:
        return np.flatnonzero(self.labels != self.labels[0])


def _scan_tiles(assignments: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Scan each tile of ``assignments`` (pivot, block, stray_block, is_probe, doc_id) into ``(doc_id, other, linked)``.

    In a tile with a null ``stray_block``, the pivot is the probe. Sets that do not match it are then used as probes
    too. Any set still disconnected from the pivot is emitted with the pivot as ``other`` and ``linked`` set to false.
    """

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (pivot, _, unlinked_block), tile_rows in groupby(rows, itemgetter(0, 1, 2)):
            *_, probe_flags, doc_ids, packed_sets = zip(*tile_rows)
            index = _InvertedLists(packed_sets, percent)
            yield from (
                (doc_ids[i], doc_ids[j], True)
                for i, j in index.new_links(range(sum(probe_flags)))
            )
            if unlinked_block is None:
                yield from (
                    (doc_ids[i], doc_ids[j], True)
                    for i, j in index.new_links(index.apart_from_first())
                )
                yield from (
                    (doc_ids[i], pivot, False) for i in index.apart_from_first()
                )

    # Salt the join: the pivot of a very large candidate group is assigned to many tiles, which skews doc_id.
    tiles = salted_join(write_scratch_table(assignments), sets, ["doc_id"]).select(
        *_TILE_KEYS, "is_probe", "doc_id", "shingles"
    )
    partitioned = tiles.repartition(
        get_shuffle_partitions(sets.sparkSession), *_TILE_KEYS
    )
    ordered = partitioned.sortWithinPartitions(*_TILE_KEYS, desc("is_probe"), "doc_id")
    return write_scratch_table(
        map_rows(ordered, scan_partition, "doc_id long, other long, linked boolean")
    )


def _assign_tiles(
    df: DataFrame, id_col: str, is_probe: bool, block: Column, unlinked_block: Column
) -> DataFrame:
    with_blocks = df.withColumn("block", block).withColumn(
        "stray_block", unlinked_block
    )
    return with_blocks.select(
        *_TILE_KEYS, lit(is_probe).alias("is_probe"), col(id_col).alias("doc_id")
    )


def _link_candidate_groups(
    candidate_groups: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Connect all similar sets in each candidate group. Only sets not linked to the pivot probe other blocks."""

    def count_blocks(members: DataFrame, output_col: str) -> DataFrame:
        required = greatest(
            F.sum("n_shingles") / settings.shingles_per_block,
            F.count("*") / settings.sets_per_block,
        )
        return members.groupBy("pivot").agg(
            least(ceil(required), F.count("*")).alias(output_col)
        )

    def hash_to_block(count_col: str) -> Column:
        return pmod(xxhash64("doc_id"), count_col)

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0).cast("long"), col(count_col) - 1))

    non_pivots = candidate_groups.filter("doc_id != pivot")
    null_block = lit(None).cast("long")
    split_groups = write_scratch_table(
        count_blocks(non_pivots, "n_blocks").filter("n_blocks > 1")
    )
    members = salted_join(non_pivots, split_groups, ["pivot"], "left").fillna(
        1, ["n_blocks"]
    )
    pivots = _assign_tiles(
        members, "pivot", True, hash_to_block("n_blocks"), null_block
    ).distinct()
    assignments = pivots.union(
        _assign_tiles(members, "doc_id", False, hash_to_block("n_blocks"), null_block)
    )
    pairs = _scan_tiles(assignments, sets, settings.percent)

    members = members.filter("n_blocks > 1")
    unlinked = members.join(
        pairs.filter("NOT linked").selectExpr("doc_id", "other AS pivot"),
        ["pivot", "doc_id"],
    )
    if (
        not split_groups.isEmpty()
        and not (unlinked := write_scratch_table(unlinked)).isEmpty()
    ):
        counts = write_scratch_table(count_blocks(unlinked, "n_stray_blocks"))
        probes = _assign_tiles(
            salted_join(unlinked, counts, ["pivot"]),
            "doc_id",
            True,
            explode_blocks("n_blocks"),
            hash_to_block("n_stray_blocks"),
        )
        targets = _assign_tiles(
            salted_join(members, counts, ["pivot"]),
            "doc_id",
            False,
            hash_to_block("n_blocks"),
            explode_blocks("n_stray_blocks"),
        )
        pairs = pairs.union(_scan_tiles(probes.union(targets), sets, settings.percent))
    return pairs.filter("linked AND doc_id != other").drop("linked")


def join_similar(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> JoinResult:
    """Self-join ``docs`` (doc_id, text) on the Jaccard similarity of their full shingle sets.

    The threshold is inclusive. Shingles are compared as 64-bit hashes, with A-Z lowercased. Null texts and texts with
    no words match nothing, and texts are never truncated. Rows are deduplicated by id, keeping the text with the lowest
    hash. Rows with a null id match nothing and produce one member per distinct text. Other columns are ignored, and
    empty input produces empty results.
    """
    digests = _compute_set_digests(docs, settings)
    keyed = digests.drop("screened").withColumn(
        "nameless", when(isnull("doc_id"), col("text_hash"))
    )
    documents = write_scratch_table(
        first_per_key(keyed, ["doc_id", "nameless"], ["text_hash"]).drop("nameless")
    )
    distinct_sets = write_scratch_table(
        first_per_key(documents.filter("digest IS NOT NULL"), ["digest"], ["doc_id"])
    )
    joined = salted_join(
        documents,
        distinct_sets.selectExpr("digest", "doc_id AS representative"),
        ["digest"],
        "left",
    )
    members = joined.select(
        "doc_id",
        "n_shingles",
        coalesce("representative", "doc_id").alias("representative"),
    )

    sets = _build_shingle_sets(
        docs,
        _prune_unmatchable_sets(distinct_sets, digests, settings.percent),
        settings.shingle_words,
    )
    ranked = _sort_shingles_by_frequency(sets, settings)
    boundary = (
        _choose_size_boundary(ranked, settings)
        if settings.boundary is None
        else settings.boundary
    )
    small_links = _link_small_sets(
        ranked.filter(col("n_shingles") <= boundary), settings
    )
    large_links = _link_candidate_groups(
        _build_candidate_groups(ranked, boundary, settings), sets, settings
    )
    links = small_links.withColumn("found_by", lit("subsets")).union(
        large_links.withColumn("found_by", lit("lists"))
    )
    return JoinResult(members, links, boundary)


def similarity_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the smallest connected id) for each member of ``join_similar``."""
    members, links, _ = join_similar(docs, settings)
    labels = write_scratch_table(
        connected_components(links, col("doc_id"), col("other"))
    )
    min_ids = write_scratch_table(
        labels.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    component_ids = salted_join(labels, min_ids, ["component"]).selectExpr(
        "node AS representative", "smallest"
    )
    grouped = salted_join(members, component_ids, ["representative"], "left")
    return grouped.select(
        "doc_id",
        "n_shingles",
        coalesce("smallest", "representative").alias("component_id"),
    )
