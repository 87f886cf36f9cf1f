"""Incremental exports in which each table version rewrites only the partitions that changed.

Changes are detected without reading the export or building its rows. Each row is determined by a narrow entry, and a
partition's digest is the sum of its entry hashes. Digests are saved alongside the export before a version is written
and are compared with those of the last committed version, so an interrupted write is ignored.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json, xxhash64

from rollbook import filesystem
from rollbook.functions.text import quoted
from rollbook.runtime import write_scratch_table
from rollbook.sources.formats import PARTITION_COLUMN, PARTITION_DIR_COLUMN, FileFormat
from rollbook.sources.store import Store


def _digest_path(store: Store, version: int) -> str:
    return f"{store.path}/_digests/{version:06d}.txt"


@dataclass
class TableVersion:
    """A version of a table that can be published incrementally.

    Attributes:
        number: Version number. Must increase whenever the entries change.
        entries: One row per table row, with a ``slice`` partition column whose values are valid directory names.
        columns: Output columns of the table.
        rows_of: Transforms any subset of the entries into ``columns``, preserving ``slice``.
        order: Sort columns. If set, each partition is written as one sorted run. Otherwise, a large partition is
            written by multiple tasks.
        is_reused: Whether this version is published to multiple exports. If so, and ``order`` is empty, rows built
            for one export are cached for others with the same stale partitions.
        source: Alternative input for ``rows_of``, filtered to the same partitions. Use it when ``entries`` requires
            a join that the output rows do not.
    """

    number: int
    entries: DataFrame
    columns: Sequence[str]
    rows_of: Callable[[DataFrame], DataFrame] = lambda df: df
    order: Sequence[str] = ()
    is_reused: bool = False
    source: DataFrame | None = None
    _made: dict[tuple[str, ...], DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    @cached_property
    def digests(self) -> dict[str, list[int]]:
        """The row count and digest of each partition. Collects only one row per export directory to the driver."""
        entry_hash = xxhash64(to_json(struct("*"))).cast("decimal(28)")
        partition_stats = (
            self.entries.groupBy(PARTITION_COLUMN)
            .agg(count("*"), F.sum(entry_hash))
            .collect()
        )
        return {
            name: [n_rows, int(digest)]
            for name, n_rows, digest in sorted(partition_stats)
        }

    def publish(self, path: str, file_format: FileFormat) -> int:
        """Update the export at ``path`` to this version in a single commit and return the table's row count."""
        spark = self.entries.sparkSession
        digests = self.digests
        store = Store(spark, path, file_format=file_format, split_by=PARTITION_COLUMN)
        last_version = store.last_step()
        published_digests = (
            None
            if last_version is None
            else json.loads(
                filesystem.read_bytes(spark, _digest_path(store, last_version))
            )
        )
        if digests == published_digests:
            store.list_files()
        elif last_version is not None and self.number <= last_version:
            raise ValueError(
                f"{path} holds other rows as edition {last_version}; its job's progress was lost or reset"
            )
        else:
            filesystem.set_text(
                spark, _digest_path(store, self.number), json.dumps(digests)
            )
            self._write(store, published_digests or {})
        return sum(n_rows for n_rows, _ in digests.values())

    def _rows(self, stale_partitions: tuple[str, ...]) -> DataFrame:
        """Build the output rows for the given partitions and repartition them for writing."""
        if stale_partitions in self._made:
            return self._made[stale_partitions]
        source_df = self.entries if self.source is None else self.source
        stale_df = (
            source_df
            if len(stale_partitions) == len(self.digests)
            else source_df.filter(col(PARTITION_COLUMN).isin(*stale_partitions))
        )
        output_df = self.rows_of(stale_df).withColumnRenamed(
            PARTITION_COLUMN, PARTITION_DIR_COLUMN
        )
        if self.order:
            return output_df.repartition(PARTITION_DIR_COLUMN).sortWithinPartitions(
                PARTITION_DIR_COLUMN, *self.order
            )
        output_df = output_df.hint("rebalance", PARTITION_DIR_COLUMN)
        if self.is_reused:
            output_df = self._made[stale_partitions] = write_scratch_table(
                output_df, "zstd"
            )
        return output_df

    def _write(self, store: Store, published_digests: dict[str, list[int]]) -> None:
        output_df = self._rows(
            tuple(
                name
                for name, digest in self.digests.items()
                if published_digests.get(name) != digest
            )
        )
        removed_partitions = published_digests.keys() - self.digests.keys()
        store.replace_slices(
            output_df.select(*map(quoted, self.columns), PARTITION_DIR_COLUMN),
            self.number,
            also=removed_partitions,
        )
