"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot know whether it is inside a
quoted field. However, each line's effect on the quote state depends only on that line: it preserves, toggles or resets
the state. The first pass composes these transitions per file split, and a prefix scan over the splits gives each one's
initial state. The second pass assembles lines into records, parses them within their split and materializes the result
for downstream readers. Only records that span a split boundary are shuffled.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook import filesystem
from rollbook.functions.delimited import ends_inside_quotes
from rollbook.operators.dedup import first_per_key
from rollbook.runtime import write_scratch_table
from rollbook.schemas import FLAG, LONG, TEXT, schema

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPLIT_KEYS = ["file", "split"]
_POSITION_COLUMNS = [*_SPLIT_KEYS, "line_no"]
_FRAGMENT_SCHEMA = schema(
    file=TEXT, split=LONG, line_no=LONG, record=TEXT, continues=FLAG, is_cut=FLAG
)


def _lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read lines and flag whether each ends inside quotes when it starts outside (``opens``) or inside (``stays``)."""
    lines_df = spark.read.text(list(map(filesystem.literal, files)), lineSep="\n")
    line = col("value")
    has_quote = col("value").contains('"')
    return lines_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_no"),
        line.alias("line"),
        (has_quote & ends_inside_quotes(line)).alias("opens"),
        (~has_quote | ends_inside_quotes(concat(lit('"'), line))).alias("stays"),
    )


def _find_splits_starting_in_quotes(lines_df: DataFrame) -> DataFrame:
    """Return the splits that start inside a quoted field, using the parity of the toggles since the last state reset."""
    resets_state = col("opens") == col("stays")
    # Treat a reset as a return to the unquoted state, followed by a toggle if the line opens a quoted field.
    transitions_df = lines_df.groupBy(_SPLIT_KEYS).agg(
        F.max(when(resets_state, col("line_no"))).alias("reset"),
        collect_list(when(col("opens"), col("line_no"))).alias("flips"),
    )
    n_toggles = size(F.filter("flips", lambda line_no: line_no >= zeroifnull("reset")))
    file_window = Window.partitionBy("file").orderBy("split")
    toggle_counts_df = transitions_df.select(
        *_SPLIT_KEYS,
        n_toggles.alias("n_flips"),
        count("reset").over(file_window).alias("era")
    )
    ends_in_quotes = (
        F.sum("n_flips").over(Window.partitionBy("file", "era").orderBy("split")) % 2
        == 1
    )
    end_states_df = toggle_counts_df.withColumn("ends_inside", ends_in_quotes)
    return end_states_df.select(
        *_SPLIT_KEYS, lag("ends_inside").over(file_window).alias("begun_inside")
    ).filter("begun_inside")


def _slice_at_split_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        file, split = batch["file"], batch["split"]
        is_boundary = pc.or_(
            pc.not_equal(file[1:], file[:-1]), pc.not_equal(split[1:], split[:-1])
        )
        yield from (
            batch[start:end]
            for start, end in pairwise(
                [0, *np.flatnonzero(is_boundary) + 1, len(batch)]
            )
        )


def _lines_end_in_quotes(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes, using toggle parity. The initial state is treated as a reset."""
    opens, stays = (
        np.append(starts_in_quotes, lines[name]) for name in ("opens", "stays")
    )
    n_toggles = opens.cumsum()
    n_toggles_before_reset = np.maximum.accumulate(
        np.where(opens == stays, n_toggles - opens, 0)
    )
    return (n_toggles - n_toggles_before_reset)[1:] % 2 == 1


def _build_record_batch(
    line_batches: list[pa.RecordBatch],
    end_offsets: np.ndarray,
    is_continuation: bool,
    is_cut: bool,
) -> pa.RecordBatch:
    """Concatenate the lines in ``line_batches`` into records that end at the exclusive line offsets ``end_offsets``."""
    lines = pa.concat_batches(line_batches)
    offsets = np.append(0, end_offsets)
    records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines["line"]), "\n")
    start_offsets = offsets[:-1]
    flags = (start_offsets == 0) & is_continuation, np.full(len(start_offsets), is_cut)
    return pa.record_batch(
        [*lines.select(_POSITION_COLUMNS).take(start_offsets).columns, records, *flags],
        _FRAGMENT_SCHEMA.names,
    )


def _assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble lines into records within each split, emitting fragments for records that span a split boundary."""

    def get_split_key(lines: pa.RecordBatch) -> list:
        return [lines[name][0].as_py() for name in ("begun_inside", *_SPLIT_KEYS)]

    for (in_quotes, *_), split_batches in groupby(
        _slice_at_split_boundaries(batches), get_split_key
    ):
        buffer = []
        n_buffered_lines = 0
        is_continuation = in_quotes
        for lines in split_batches:
            ends_in_quotes = _lines_end_in_quotes(lines, in_quotes)
            in_quotes = ends_in_quotes[-1]
            end_offsets = np.flatnonzero(~ends_in_quotes) + 1
            if len(end_offsets):
                yield _build_record_batch(
                    [*buffer, lines],
                    n_buffered_lines + end_offsets,
                    is_continuation,
                    is_cut=False,
                )
                buffer, n_buffered_lines, is_continuation, lines = (
                    [],
                    0,
                    False,
                    lines[end_offsets[-1] :],
                )
            buffer.append(lines)
            n_buffered_lines += len(lines)
        if in_quotes:
            yield _build_record_batch(
                buffer, np.array([n_buffered_lines]), is_continuation, is_cut=True
            )


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge fragments into records, each positioned at its first fragment. A split has at most two fragments."""
    spark = fragments_df.sparkSession
    position = struct("split", "line_no")
    record_start = F.max(when(~col("continues"), position)).over(
        Window.partitionBy("file").orderBy("split", "line_no")
    )
    record = array_join(
        sort_array(collect_list(struct(position, "record")))["record"], "\n"
    ).alias("record")
    grouped = fragments_df.withColumn("begins_at", record_start).groupBy(
        "file", "begins_at"
    )
    merged_df = write_scratch_table(
        grouped.agg(record, bool_and("is_cut").alias("is_open"))
    )

    def ends_with_newline(path: str) -> bool:
        return (
            filesystem.read_bytes(
                spark, path, start=filesystem.file_size(spark, path) - 1
            )
            == b"\n"
        )

    # A file that ends inside quotes has one unterminated record, and any trailing newline is part of its last field.
    files_with_newline = [
        file
        for (file,) in merged_df.filter("is_open").select("file").collect()
        if ends_with_newline(unquote(file))
    ]
    suffix = when(
        col("is_open") & col("file").isin(files_with_newline), "\n"
    ).otherwise("")
    return merged_df.select(
        "file", "begins_at.*", concat("record", suffix).alias("record")
    )


def _records(
    spark: SparkSession, files: Sequence[str], parse: Callable[[Column], Column]
) -> DataFrame:
    lines_df = _lines(spark, files)
    record = col("record")
    # Safe to broadcast: at most one row per split, and the driver already holds the list of splits.
    lines_with_state_df = lines_df.join(
        broadcast(_find_splits_starting_in_quotes(lines_df)), _SPLIT_KEYS, "left"
    ).fillna(False, ["begun_inside"])
    is_fragment = col("continues") | col("is_cut")
    is_blank = record.isin("", "\r")
    assembled_df = lines_with_state_df.mapInArrow(
        _assemble_records, _FRAGMENT_SCHEMA
    ).filter(is_fragment | ~is_blank)
    content_columns = {
        "cells": when(~is_fragment, parse(record)),
        "record": when(is_fragment, record),
    }
    assembled_df = write_scratch_table(assembled_df.withColumns(content_columns))

    chunk_id = xxhash64(
        *_SPLIT_KEYS, "_metadata.file_name", "_metadata.file_block_start"
    ).alias("stretch")
    complete_df = assembled_df.filter(record.isNull()).select(
        *_POSITION_COLUMNS, chunk_id, "cells"
    )
    merged_df = _merge_fragments(assembled_df.filter(record.isNotNull())).filter(
        ~is_blank
    )
    return complete_df.union(
        merged_df.select(
            *_POSITION_COLUMNS, xxhash64(*_POSITION_COLUMNS), parse(record)
        )
    )


def read_records(
    spark: SparkSession,
    files: Sequence[str],
    parse: Callable[[Column], Column] = lambda record: record,
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames of ``(file, split, line_no, stretch, cells)``: each file's first record, and the rest.

    ``parse`` converts a record's text, without its trailing newline, into ``cells``. Empty lines are skipped. Sorting
    by the first three columns restores file order. Records with the same ``stretch`` are contiguous both in the file
    and within a single task.
    """
    records_df = _records(spark, files, parse)
    split_starts_df = records_df.groupBy(_SPLIT_KEYS).agg(
        F.min("line_no").alias("line_no")
    )
    # Safe to broadcast: one row per file, and the driver already holds the list of files.
    header_positions_df = broadcast(
        write_scratch_table(first_per_key(split_starts_df, ["file"], ["split"]))
    )
    header_candidates_df = records_df.filter(
        col("split") <= lit(header_positions_df.agg(F.max("split")).first()[0])
    )
    return header_candidates_df.join(
        header_positions_df, _POSITION_COLUMNS, "left_semi"
    ), records_df.join(header_positions_df, _POSITION_COLUMNS, "left_anti")
