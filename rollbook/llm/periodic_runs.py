"""Detect periodic runs (consecutive repeats of a phrase), which are typical of spam and looping text generators.

Adjacent suffixes in the suffix array are merged in descending order of longest common prefix (LCP), as in Kruskal's
algorithm, and each set keeps its positions sorted. When a merge makes two positions adjacent and their distance is at
most their LCP, they start a periodic substring whose smallest period is that distance. It is a run if it cannot be
extended to the left, so every run is found exactly once. A text of n words takes O(n log^2 n) time and O(n) memory.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress, count
from math import inf
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when

from rollbook.llm.batches import map_rows

_POSITIONS_PER_LEAF = 1024


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and at least ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run must hold its period at least twice")

    def shortest(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    def least_common_prefix(self) -> int:
        """Return the minimum run length after the first period. Suffixes with a shorter LCP need not be merged."""
        return min(
            self.shortest(period) - period
            for period in range(1, max(self.min_words, 1) + 1)
        )


class Run(NamedTuple):
    start: int
    length: int
    period: int


class _SortedPositionSet:
    """A sorted set stored in leaves of bounded size, so an insertion at any position shifts only a few items."""

    __slots__ = ("leaves", "limits", "size")

    def __init__(self, position: int):
        # ``limits`` holds the maximum position of every leaf except the last.
        self.leaves = [[position]]
        self.limits = []
        self.size = 1

    def add(self, position: int) -> tuple[float, float]:
        """Insert a position and return its predecessor and successor, or -inf and inf where they are missing."""
        leaf_index = bisect_left(self.limits, position)
        leaf = self.leaves[leaf_index]
        index = bisect_left(leaf, position)
        predecessor = (
            leaf[index - 1]
            if index
            else self.limits[leaf_index - 1] if leaf_index else -inf
        )
        successor = leaf[index] if index < len(leaf) else inf
        leaf.insert(index, position)
        self.size += 1
        if len(leaf) > _POSITIONS_PER_LEAF:
            mid = len(leaf) // 2
            self.leaves[leaf_index : leaf_index + 1] = leaf[:mid], leaf[mid:]
            self.limits.insert(leaf_index, leaf[mid - 1])
        return predecessor, successor


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Every symbol must be less than ``len(symbols)``."""
    ranks = symbols.copy()
    width = 1
    size = len(symbols)
    while True:
        keys = ranks * (size + 1)
        keys[:-width] += ranks[width:] + 1
        order = keys.argsort()
        keys = keys[order]
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return order
        ranks[order[0]], ranks[order[1:]] = 0, is_new_rank.cumsum()
        width *= 2


def _iter_adjacent_suffixes(
    symbols: np.ndarray, min_lcp: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(lcp, start, prev_start)`` for adjacent suffixes whose common prefix has at least ``min_lcp`` symbols.

    When suffixes are visited in text order, the end of that prefix never decreases (Kasai et al., CPM 2001).
    """
    order = _suffix_array(symbols)
    terminated = np.append(symbols, -1)
    starts, prev_starts = order[1:], order[:-1]
    for offset in range(min_lcp):
        matches = terminated[starts + offset] == terminated[prev_starts + offset]
        starts = starts[matches]
        prev_starts = prev_starts[matches]
        if not len(starts):
            return
    text = terminated.tolist()
    text_order = starts.argsort()
    end = 0
    for start, prev_start in zip(
        starts[text_order].tolist(), prev_starts[text_order].tolist()
    ):
        end = max(end, start + min_lcp)
        while text[end] == text[end - start + prev_start]:
            end += 1
        yield end - start, start, prev_start


def find_word_runs(words: Sequence, rule: RunRule = RunRule()) -> list[Run]:
    """Return the runs in a sequence of hashable words, sorted by start and then period."""
    if len(words) < rule.shortest(1):
        return []
    symbols = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    set_by_position, runs = {}, []
    for lcp, start, prev_start in sorted(
        _iter_adjacent_suffixes(symbols, rule.least_common_prefix()), reverse=True
    ):
        smaller = set_by_position.get(start) or set_by_position.setdefault(
            start, _SortedPositionSet(start)
        )
        larger = set_by_position.get(prev_start) or set_by_position.setdefault(
            prev_start, _SortedPositionSet(prev_start)
        )
        if smaller.size > larger.size:
            smaller, larger = larger, smaller
        positions = [-inf, *chain.from_iterable(smaller.leaves), inf]
        for i in range(1, smaller.size + 1):
            position = positions[i]
            set_by_position[position] = larger
            before, after = larger.add(position)
            # Neighbours from the position's original set were already adjacent to it before this merge.
            pairs = (before, position, before > positions[i - 1]), (
                position,
                after,
                after < positions[i + 1],
            )
            for left, right, is_new in pairs:
                period = right - left
                if (
                    is_new
                    and period <= lcp
                    and (left == 0 or words[left - 1] != words[right - 1])
                ):
                    runs.append(Run(left, period + lcp, period))
    return sorted(run for run in runs if run.length >= rule.shortest(run.period))


def find_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return doc_id, n_words, ``runs`` (start, length, period) and ``collapsed`` text for each (doc_id, text) row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs may overlap or nest. The collapsed
    text drops each run's words after its first period and joins the rest with spaces. Null and empty texts have no
    words, and long texts are not truncated. Each row is processed independently, including duplicate rows and null
    ids, so there is no shuffle. Other columns are ignored. Empty input returns an empty result.
    """

    def detect_runs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            words = (text or b"").split()
            runs = find_word_runs(words, rule)
            keep_mask = bytearray(b"\1") * len(words)
            for start, length, period in runs:
                keep_mask[start + period : start + length] = bytes(length - period)
            yield doc_id, len(words), runs, b" ".join(compress(words, keep_mask))

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    with_runs = map_rows(
        docs.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text"),
        detect_runs,
        schema,
    )
    return with_runs.withColumn("collapsed", col("collapsed").cast("string"))


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repeats (compared exactly), or null if there are none. Ties go to the first run."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)
