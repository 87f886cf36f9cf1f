"""Versioned output tables with atomic, idempotent writes.

Every write goes to a new subdirectory named after the table's next version, such as ``000003-added-1f0c9a2e``,
and is committed once Spark has written its ``_SUCCESS`` marker. A ``whole`` commit overwrites the table,
``added`` appends to it, ``merged`` overwrites only the partitions it contains, and ``from9`` compacts the
appends from version 9 onward. Data files are never renamed, overwritten or deleted, so the layout is also safe on
object stores. Multiple jobs may write to the same store sequentially, but not concurrently.

CSV and JSON Lines exports are for external tools, which can simply read the files listed in ``current_files.txt``.
"""

import math
import posixpath
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, struct
from pyspark.sql.types import StructType

from rollbook import filesystem
from rollbook.operators.dedup import last_per_key
from rollbook.operators.pruning import prune_by_keys
from rollbook.operators.snapshots import RANK_COLUMN, SOURCE_ORDER, merge_ranked_sources
from rollbook.runtime import empty_dataframe, run_concurrently, write_scratch_table
from rollbook.schemas import FLAG, LONG
from rollbook.sources.formats import (
    PARQUET,
    FileFormat,
    parquet_with_page_row_limit,
    partition_dir_name,
    with_partition_dir,
)

_PART_NAME = re.compile(
    r"([0-9]{6,})-(whole|added|merged|from[0-9]+)-[0-9a-f]{8}(?:-(\w*)\.([0-9]+))?"
)
_STEP, _DELETED = "_step", "_deleted"

MANIFEST_FILE = "current_files.txt"


def is_store(spark: SparkSession, path: str) -> bool:
    """Return whether the directory was written by a ``Store``."""
    return filesystem.has_glob_match(spark, path, "[0-9]*-{whole,added,merged}-*")


class _Part(NamedTuple):
    version: int
    kind: str
    name: str
    # The job that made the commit and its step, if the write specified one.
    writer: str | None
    step: int


class TableLayers(NamedTuple):
    """A table's base directories, its delta directories, and the maximum number of deltas in any partition."""

    bases: list[str]
    additions: list[str]
    depth: int


class Store:
    """A versioned table that supports appends and overwrites.

    A write with a ``step`` is recorded under the ``writer`` and commits at most once, so replays are idempotent
    even if other jobs have written in between. A write without a step uses its version as the step.
    ``split_by`` partitions the table by that column, and ``only`` restricts a read to the given partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: FileFormat = PARQUET,
        writer: str = "",
        split_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.file_format = file_format
        self.writer, self.split_by = writer, split_by

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> "Store":
        """Open an existing store, inferring its partition column from the commits since the last full overwrite."""
        commits = cls(spark, path)._parts()
        base_version = max(
            (commit.version for commit in commits if commit.kind == "whole"), default=0
        )
        active_dirs = {
            commit.name for commit in commits if commit.version >= base_version
        }
        partitions = [
            name
            for parent, name in filesystem.glob_in_subdirs(spark, path, "by_*")
            if parent in active_dirs
        ]
        return cls(
            spark,
            path,
            split_by=(
                partitions[0].removeprefix("by_").partition("=")[0]
                if partitions
                else None
            ),
        )

    def has_step(self, step: int | None) -> bool:
        return any(
            (commit.writer, commit.step) == (self.writer, step)
            for commit in self._parts()
        )

    def writers(self) -> list[str]:
        """Return the writers that have committed with an explicit step, ordered by first commit."""
        return list(
            dict.fromkeys(
                commit.writer for commit in self._parts() if commit.writer is not None
            )
        )

    def last_step(self) -> int | None:
        """Return the step of this writer's latest commit, or None if it has no commits."""
        return max((commit.step for commit in self._own(self._parts())), default=None)

    def origin(self) -> str:
        """Return the random ID of the table's first commit, or '' if none. Used to uniquely identify a journal."""
        return next((commit.name.split("-")[2] for commit in self._parts()), "")

    def next_version(self) -> int:
        return max((commit.version for commit in self._parts()), default=-1) + 1

    def exists(self, before: int | None = None) -> bool:
        return bool(self._parts(before))

    def layers(
        self,
        before: int | None = None,
        only: Collection[str] | None = None,
        since: int = 0,
    ) -> TableLayers:
        partitions = self._slices(only)
        overwritten = set()
        bases = []
        deltas = []
        delta_counts = Counter()
        compacted_from = math.inf
        for commit in reversed(self._parts(before)):
            if not since <= commit.version < compacted_from:
                continue
            active_partitions = sorted(partitions[commit.name] - overwritten)
            dirs = [
                f"{self.path}/{commit.name}{suffix}" for suffix in active_partitions
            ]
            if commit.kind.startswith("from"):
                compacted_from = int(commit.kind.removeprefix("from"))
            if commit.kind not in ("whole", "merged"):
                deltas[:0] = dirs
                delta_counts.update(active_partitions)
            else:
                bases[:0] = dirs
                overwritten.update(active_partitions)
            if commit.kind == "whole":
                break
        return TableLayers(bases, deltas, max(delta_counts.values(), default=0))

    def folders(
        self, before: int | None = None, only: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's data directories, oldest first, optionally as of just before one of the writer's steps."""
        layers = self.layers(before, only)
        return layers.bases + layers.additions

    def read(
        self, before: int | None = None, only: Collection[str] | None = None
    ) -> DataFrame:
        return self.read_folders(self.folders(before, only))

    def read_folders(self, dirs: Sequence[str]) -> DataFrame:
        if dirs:
            return self.file_format.read(self.spark, dirs, self.schema)
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return empty_dataframe(self.spark, self.schema)

    def read_step(self, step: int) -> DataFrame:
        """Read only the rows written by the given step."""
        commit = next(
            commit for commit in self._own(self._parts()) if commit.step == step
        )
        return self.read_folders(
            [
                f"{self.path}/{commit.name}{suffix}"
                for suffix in self._slices()[commit.name]
            ]
        )

    def append(
        self, df: DataFrame, step: int | None = None, split_by: str | None = None
    ) -> int:
        """Append rows and return the step they were committed under."""
        return self._write(df, "added", step, split_by)

    def replace(self, df: DataFrame, step: int | None = None) -> int:
        """Overwrite the table with ``df``. Readers see the previous version until the write commits."""
        return self._write(df, "whole", step)

    def replace_slices(
        self, df: DataFrame, step: int | None = None, also: Collection[str] = ()
    ) -> int:
        """Overwrite the partitions present in ``df``, plus those in ``also`` even if ``df`` has no rows for them."""
        return self._write(df, "merged", step, slices=also)

    def replace_additions(self, df: DataFrame, step: int | None, since: int) -> int:
        """Replace all commits from version ``since`` onward with ``df``. Those commits must be deltas."""
        return self._write(df, f"from{since}", step)

    def clear(self) -> None:
        """Truncate the table by committing an overwrite with no data files."""
        # Spark skips writing a file for an empty DataFrame only when the write is partitioned.
        self._write(self.spark.range(0), "whole", None, split_by="id")

    def _own(self, commits: Sequence[_Part]) -> list[_Part]:
        return [commit for commit in commits if (commit.writer or "") == self.writer]

    def _parts(self, before: int | None = None) -> list[_Part]:
        """List commits, oldest first, stopping before this writer's first commit with a step >= ``before``."""
        success_markers = filesystem.glob_in_subdirs(self.spark, self.path, "_SUCCESS")
        matches = filter(
            None,
            (_PART_NAME.fullmatch(commit_dir) for commit_dir, _ in success_markers),
        )
        commits = sorted(
            _Part(int(m[1]), m[2], m[0], m[3], int(m[4] or m[1])) for m in matches
        )
        if len({commit.version for commit in commits}) < len(commits):
            raise ValueError(f"Two jobs wrote {self.path} at the same time")
        later_commits = [
            commit
            for commit in self._own(commits)
            if before is not None and commit.step >= before
        ]
        return commits[: commits.index(later_commits[0])] if later_commits else commits

    def _slices(self, only: Collection[str] | None = None) -> dict[str, set[str]]:
        """Map each commit directory to the path suffixes of its partitions."""
        if not self.split_by:
            return defaultdict(lambda: {""})
        requested = {partition_dir_name(self.split_by, value) for value in only or ()}
        suffixes = defaultdict(set)
        for commit_dir, partition_dir in filesystem.glob_in_subdirs(
            self.spark, self.path, "by_*"
        ):
            if only is None or partition_dir in requested:
                suffixes[commit_dir].add(f"/{partition_dir}")
        return suffixes

    def _write(
        self,
        df: DataFrame,
        kind: str,
        step: int | None,
        split_by: str | None = None,
        slices: Collection[str] = (),
    ) -> int:
        commits = self._parts()
        version = commits[-1].version + 1 if commits else 0
        committed_steps = [
            commit.step for commit in commits if commit.writer == self.writer
        ]
        if step not in committed_steps:
            commit_dir = f"{self.path}/{version:06d}-{kind}-{uuid.uuid4().hex[:8]}"
            if step is not None:
                if step < max(committed_steps, default=0):
                    raise ValueError(
                        f"{self.path} is already past step {step}; its job's progress was lost or reset"
                    )
                commit_dir += f"-{self.writer}.{step}"
            for value in slices:
                filesystem.make_directory(
                    self.spark,
                    f"{commit_dir}/{partition_dir_name(self.split_by, value)}",
                )
            self.file_format.write(df, commit_dir, split_by or self.split_by)
        self.list_files()
        return version if step is None else step

    def list_files(self) -> None:
        """Refresh an export's manifest: one path per line, relative to the manifest, in read order."""
        if self.file_format.name == PARQUET.name:
            return
        pattern = f"part-*.{self.file_format.name}*"
        files_by_dir = defaultdict(list)
        for dir_glob in ("*", "*/by_*"):
            for file in sorted(
                filesystem.glob_relative_paths(
                    self.spark, self.path, f"{dir_glob}/{pattern}"
                )
            ):
                files_by_dir[
                    file.rpartition("/")[0] if self.split_by else file.partition("/")[0]
                ].append(file)
        dirs = [
            data_dir.removeprefix(f"{self.path}/")
            for data_dir in sorted(self.folders(), key=posixpath.basename)
        ]
        manifest = "".join(
            f"{file}\n" for data_dir in dirs for file in files_by_dir[data_dir]
        )
        filesystem.set_text(self.spark, f"{self.path}/{MANIFEST_FILE}", manifest)


class KeyedTable:
    """A merge-on-read Parquet table with one row per key, where an upsert writes only the changed rows.

    Compaction is tiered: every ``compact_every`` deltas are merged into one, as are that many merged deltas, and so on.
    A compaction that would cover all deltas rewrites the table instead. Read and write amplification therefore grow
    logarithmically with the number of updates. If the table is partitioned by a key column (``split_by``), only the
    partitions specified by the update are rewritten. If it is ``sorted_by`` a string column determined by the key,
    lookups skip most of the data and scan about ``rows_per_page`` rows per key. Keys must not be null. A plain table
    published to the same path counts as a full overwrite and becomes the base for later updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 8,
        writer: str = "",
        split_by: str | None = None,
        sorted_by: str | None = None,
        rows_per_page: int = 128,
    ):
        if compact_every < 2:
            raise ValueError("Merging takes at least two updates")
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every
        self.sorted_by = sorted_by
        storage_schema = StructType([*schema]).add(_STEP, LONG).add(_DELETED, FLAG)
        file_format = (
            parquet_with_page_row_limit(rows_per_page) if sorted_by else PARQUET
        )
        self.store = Store(spark, path, storage_schema, file_format, writer, split_by)

    def exists(self, before: int | None = None) -> bool:
        return self.store.exists(before)

    def read(
        self, before: int | None = None, only: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was ``before`` a step or restricted to the partitions in ``only``."""
        layers = self.store.layers(before, only)
        df = self.store.read_folders(layers.bases)
        if layers.additions:
            changes = self.store.read_folders(layers.additions)
            unchanged = df.join(changes, self.keys, "left_anti")
            df = unchanged.unionByName(
                last_per_key(changes, self.keys, [_STEP])
                if layers.depth > 1
                else changes
            )
        return self._standing(df)

    def read_some(
        self,
        scan_filter: Callable[[DataFrame], DataFrame],
        before: int | None = None,
        only: Collection[str] | None = None,
    ) -> DataFrame:
        """Read with ``scan_filter`` applied before merging. If it keeps a row, it must also keep that row's updates."""
        layers = self.store.layers(before, only)
        df = self.store.read_folders(layers.bases + layers.additions)
        if layers.bases or layers.additions:
            df = (
                last_per_key(scan_filter(df), self.keys, [_STEP])
                if layers.additions
                else scan_filter(df)
            )
        return self._standing(df)

    def look_up(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows matching the given keys."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            pruned = prune_by_keys(df, self.sorted_by, keys) if self.sorted_by else df
            return pruned.join(keys.select(self.keys), self.keys, "left_semi")

        return self.read_some(filter_by_keys, before)

    def update(
        self,
        df: DataFrame,
        step: int | None = None,
        deleted: Column | None = None,
        only: Collection[str] | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key. Keys for which ``deleted`` is true are deleted instead.

        When updating an existing table with ``only``, the caller must ensure that all rows belong to those partitions.
        """
        is_deleted = lit(False) if deleted is None else deleted
        changes = df.select(*self.schema.names, is_deleted.alias(_DELETED))
        version = self.store.next_version()
        n_compacted = 1
        write = self.store.append
        while version and version % (n_compacted * self.compact_every) == 0:
            n_compacted *= self.compact_every

        since = version - n_compacted + 1
        if version == 0 or (
            n_compacted > 1 and (since == 1 or self.store.layers(since=since).bases)
        ):
            unchanged = (
                self.read(step, only)
                .join(changes, self.keys, "left_anti")
                .withColumn(_DELETED, lit(False))
            )
            # Keep tombstones for this write, since a partition that loses all its rows still needs a directory.
            changes = changes.unionByName(unchanged)
            write = self.store.replace_slices
            if version == 0 or only is None:
                changes = changes.filter(~col(_DELETED))
                write = self.store.replace
        elif n_compacted > 1:
            deltas = self.store.read_folders(self.store.layers(since=since).additions)
            unchanged = (
                last_per_key(deltas, self.keys, [_STEP])
                .join(changes, self.keys, "left_anti")
                .drop(_STEP)
            )
            changes = changes.unionByName(unchanged)
            write = partial(self.store.replace_additions, since=since)

        if self.sorted_by:
            is_large_write = version == 0 or n_compacted > 1
            changes = self._sorted(
                changes.repartitionByRange(self.sorted_by)
                if is_large_write
                else changes
            )
        write(
            changes.select(
                "*", lit(version).cast(LONG).alias(_STEP, metadata={"keys": self.keys})
            ),
            step,
        )

    def make_equal(self, df: DataFrame) -> None:
        """Sync the table to match ``df``, writing only the inserted, updated and deleted rows."""
        if not self.exists():
            return self.update(df)
        values = struct(*(name for name in self.schema.names if name not in self.keys))
        old = self.read().select(*self.keys, values.alias("old"))
        new = df.select(*self.keys, values.alias("new"))
        diff = new.join(old, self.keys, "full").filter("NOT new <=> old")
        changes = write_scratch_table(
            diff.select(*self.keys, "new.*", isnull("new").alias("is_gone"))
        )
        if not changes.isEmpty():
            self.update(changes, deleted=col("is_gone"))

    def _standing(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(_DELETED).eqNullSafe(True)).select(self.schema.names)

    def _sorted(self, df: DataFrame) -> DataFrame:
        # Spark's writer preserves a sort order only if it starts with the partition column.
        if split_by := self.store.split_by:
            return with_partition_dir(df, split_by).sortWithinPartitions(
                f"by_{split_by}", self.sorted_by
            )
        return df.sortWithinPartitions(self.sorted_by)


def read_output(
    spark: SparkSession, path: str, fallback_schema: StructType | None = None
) -> DataFrame:
    """Read the current rows of any Parquet output, detecting keyed tables and snapshots from schema metadata.

    An empty partitioned table has no file to infer a schema from, so ``fallback_schema`` is used.
    """
    store = Store.found_at(spark, path)
    dirs = store.folders()
    if fallback_schema and not any(
        filesystem.has_glob_match(spark, data_dir, "*.parquet") for data_dir in dirs
    ):
        return empty_dataframe(spark, fallback_schema)
    df = store.read_folders(dirs)
    if _STEP not in df.columns:
        return df
    keys = df.schema[_STEP].metadata["keys"]
    df = KeyedTable(
        spark, path, df.drop(_STEP, _DELETED).schema, keys, split_by=store.split_by
    ).read()
    return (
        merge_ranked_sources(df, [name for name in keys if name not in SOURCE_ORDER])
        if RANK_COLUMN in keys
        else df
    )


def publish(df: DataFrame, path: str, file_format: FileFormat = PARQUET) -> int:
    """Overwrite the table at ``path`` with ``df`` and return the row count observed during the write."""
    observation = Observation()
    Store(df.sparkSession, path, file_format=file_format).replace(
        df.observe(observation, count("*").alias("rows"))
    )
    return observation.get["rows"]


def publish_tables(
    output: str, **tables: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Publish named Parquet tables concurrently. Return the first, read back from storage, and all row counts."""
    first_name, first_df = next(iter(tables.items()))
    spark = first_df.sparkSession
    counts = run_concurrently(
        spark,
        *(partial(publish, df, f"{output}/{name}") for name, df in tables.items()),
    )
    return Store(spark, f"{output}/{first_name}", first_df.schema).read(), dict(
        zip(tables, counts)
    )
