"""Helpers that apply Python functions to Arrow batches, converting only a bounded slice to Python objects at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_SLICE_BYTES = 2 << 20
_ROWS_PER_BATCH = 512


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each slice fits in ``max_bytes`` or has a single row."""
    for batch in batches:
        if batch.nbytes > max_bytes and batch.num_rows > 1:
            yield from split_batches(
                [batch.slice(0, batch.num_rows // 2), batch.slice(batch.num_rows // 2)],
                max_bytes,
            )
        elif batch.num_rows:
            yield batch


def map_slices(
    df: DataFrame,
    func_factory: Callable[[], Callable],
    schema_ddl: str,
    max_bytes: int = _MAX_SLICE_BYTES,
) -> DataFrame:
    """Apply a function to the Arrow columns of each slice, producing columns that match ``schema_ddl``.

    ``func_factory`` returns the function to apply, and is called once per non-empty partition.
    """
    result_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func = None
        for batch in split_batches(batches, max_bytes):
            func = func or func_factory()
            yield pa.record_batch(list(func(*batch.columns)), schema=arrow_schema)

    return df.mapInArrow(process_partition, result_schema)


def _to_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array:
    if not isinstance(values[0], np.ndarray):
        return pa.array(values, data_type)
    offsets = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(
        offsets, pa.array(np.concatenate(values), data_type.value_type), data_type
    )


def _rows_to_arrays(rows: Sequence[tuple], arrow_schema: pa.Schema) -> list[pa.Array]:
    return [
        _to_arrow(values, field.type)
        for values, field in zip(zip(*rows), arrow_schema, strict=True)
    ]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's slices from ``split_batches``. It must yield tuples that match ``schema_ddl``.

    ``func`` is not called for empty partitions, which avoids its setup cost.
    """
    result_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = split_batches(batches)
        first_slice = next(slices, None)
        buffer = []
        buffer_size = 0
        for row in func(chain([first_slice], slices)) if first_slice else ():
            buffer.append(row)
            buffer_size += sum(
                len(value)
                for value in row
                if isinstance(value, (str, bytes, np.ndarray))
            )
            if len(buffer) == _ROWS_PER_BATCH or buffer_size > _MAX_SLICE_BYTES:
                yield pa.record_batch(
                    _rows_to_arrays(buffer, arrow_schema), schema=arrow_schema
                )
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(
                _rows_to_arrays(buffer, arrow_schema), schema=arrow_schema
            )

    return df.mapInArrow(process_partition, result_schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Like ``map_batches``, but ``func`` also receives its input rows as tuples."""

    def apply_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        return func(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )

    return map_batches(df, apply_to_rows, schema_ddl)


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, because ``mapInArrow`` cannot resolve column names that contain a dot."""
    return df.toDF(*(f"column_{index}" for index in range(len(df.columns))))


def filter_rows(
    df: DataFrame, column_name: str, predicate: Callable[[Any], bool]
) -> DataFrame:
    """Keep rows whose ``column_name`` value satisfies ``predicate``. Only that column is converted to Python objects."""
    column_index = df.columns.index(column_name)
    renamed_df = _with_positional_names(df)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(list(map(predicate, batch[column_index].to_pylist())))
            for batch in split_batches(batches)
        )

    return renamed_df.mapInArrow(process_partition, renamed_df.schema).toDF(*df.columns)


def add_text_column(
    df: DataFrame,
    input_col: str,
    output_col: str,
    func: Callable[[pa.Scalar], str | None],
) -> DataFrame:
    """Add or replace the string column ``output_col``, computed by applying ``func`` to each value of ``input_col``."""
    df = df.drop(output_col)
    column_index = df.columns.index(input_col)
    renamed_df = _with_positional_names(df)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.append_column(
                "added", pa.array(map(func, batch[column_index]), pa.string())
            )

    return renamed_df.mapInArrow(
        process_partition, StructType([*renamed_df.schema]).add("added", "string")
    ).toDF(*df.columns, output_col)
