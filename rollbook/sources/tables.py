"""Readers for query and job inputs."""

import posixpath
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import chain, groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    expr,
    format_string,
    from_csv,
    from_json,
    isnotnull,
    isnull,
    json_object_keys,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    size,
    substr,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from rollbook import filesystem
from rollbook.functions.delimited import blank_if_missing, field_count
from rollbook.functions.text import or_empty, quoted
from rollbook.operators.columns import conform_headers, infer_column_types
from rollbook.operators.ordering import add_row_numbers_presorted
from rollbook.runtime import empty_dataframe
from rollbook.schemas import TABLES, TEXT
from rollbook.sources import large_csv
from rollbook.sources.formats import CSV_DIALECT, JSON_LINES, PARTITION_COLUMN
from rollbook.sources.store import Store, is_store, publish, read_output

_RAW_RECORD_COLUMN = "_uncut"
_HEADER_BYTES = 1 << 16


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def _read_header(spark: SparkSession, file: str) -> re.Match[bytes] | None:
    """Match a CSV file's header record, capturing its line ending in group 1."""
    return re.match(
        rb'(?:"[^"]*+"|[^"\r\n])*+(\r?\n)',
        filesystem.read_bytes(spark, file, _HEADER_BYTES),
    )


def _find_large_files(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Find CSV files larger than ``maxPartitionBytes``, grouped by the line ending of their header."""
    csv_files = spark.read.format("binaryFile").load(
        paths, recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]"
    )
    large_files = csv_files.filter(
        col("length") > spark._jconf.filesMaxPartitionBytes()
    ).select("_metadata.file_path")
    files_by_line_ending = defaultdict(list)
    for (file,) in large_files.collect():
        if header_match := _read_header(spark, unquote(file)):
            files_by_line_ending[header_match[1].decode()].append(file)
    return files_by_line_ending


def _read_large_csv_records(
    spark: SparkSession, files: list[str], line_ending: str, header: StructType
) -> DataFrame:
    """Read large CSV files in parallel splits, producing the same rows as Spark's CSV reader."""
    # A leading dummy field stops the parser from treating a record's first character as a byte order mark.
    names = ["dummy", *(f"cell_{i}" for i in range(len(header))), _RAW_RECORD_COLUMN]

    def parse_record(text: Column) -> Column:
        if line_ending == "\r\n":
            text = replace(
                regexp_replace(text, r"\r\z", ""), lit(line_ending), lit("\n")
            )
        options = {**CSV_DIALECT, "columnNameOfCorruptRecord": _RAW_RECORD_COLUMN}
        return from_csv(
            concat(lit("-,"), text),
            ", ".join(f"{name} string" for name in names),
            options,
        )

    headers, records = large_csv.read_records(
        spark, list(map(unquote, files)), parse_record
    )
    fields = [
        *(col("cells")[name] for name in names[1:-1]),
        substr(col("cells")[_RAW_RECORD_COLUMN], lit(3)),
    ]
    for file, *actual_names in headers.select("file", *fields).collect():
        if [(name or "").lower() for name in actual_names] != [
            *map(str.lower, header.names),
            "",
        ]:
            raise ValueError(
                f"The CSV header does not conform to {', '.join(header.names)} in {file}"
            )
    location_cols = ["file", "split", "line_no", "stretch"]
    return records.select(*fields, *location_cols).toDF(
        *header.names, _RAW_RECORD_COLUMN, *(f"_{name}" for name in location_cols)
    )


def _read_csv_records(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """Read a file, directory or list of partitions, adding each record's location and, if it has extra fields, raw text."""

    def create_reader():
        return spark.read.options(
            **CSV_DIALECT, enforceSchema="false", recursiveFileLookup="true"
        )

    paths = [source] if isinstance(source, str) else source
    header = create_reader().csv(paths).schema
    records = create_reader().csv(
        paths,
        StructType([*header]).add(_RAW_RECORD_COLUMN, TEXT),
        columnNameOfCorruptRecord=_RAW_RECORD_COLUMN,
    )
    large_files = _find_large_files(spark, paths)
    file_path = col("_metadata.file_path")
    if large_files:
        records = records.filter(
            ~file_path.isin(*chain.from_iterable(large_files.values()))
        )
    # This reader never splits a file, so IDs increase in record order within each file.
    location_cols = {
        "_file": file_path,
        "_split": lit(0).cast("long"),
        "_line_no": monotonically_increasing_id(),
    }
    records = records.withColumns({**location_cols, "_stretch": xxhash64(file_path)})
    for line_ending, files in large_files.items():
        records = records.union(
            _read_large_csv_records(spark, files, line_ending, header)
        )

    # Spark also flags short records as corrupt, and rejects scans of only the corrupt record column, so use a data column too.
    has_extra_fields = (field_count(col(_RAW_RECORD_COLUMN)) > len(header)) & (
        zeroifnull(length(quoted(header.names[0]))) >= 0
    )
    raw_record = when(
        isnotnull(_RAW_RECORD_COLUMN) & has_extra_fields,
        btrim(_RAW_RECORD_COLUMN, lit("\r\n")),
    )
    file_order = (
        col("_file") if isinstance(source, str) else substring_index("_file", "/", -2)
    )
    return conform_headers(
        records.withColumns({_RAW_RECORD_COLUMN: raw_record, "_file_order": file_order})
    )


def read_string_csv(
    spark: SparkSession,
    *paths: str | list[str],
    position: str | None = None,
    has_markers: bool = True,
    set_aside: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Read CSV files or directories as strings, preserving leading zeros and filling missing values with ''.

    Paths are unioned by column name. A header mismatch within a directory fails the read, whereas Spark
    would match columns by position by default. If the ``position`` column is absent, it is added as a
    zero-based row number in file name order. Null markers such as NA are treated as missing values only
    if ``has_markers`` is true.

    Records with too few fields are padded. Records with extra fields are never truncated: they are passed
    to the ``set_aside`` callback as ``(file, record)``, or fail the read if no callback is given.

    A ``.csv`` file larger than ``spark.sql.files.maxPartitionBytes`` is read in parallel, with the same rows and order.
    Row numbers are assigned within the input partitions, without a sort.
    """
    df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(partial(_read_csv_records, spark), paths),
    )
    is_valid = isnull(_RAW_RECORD_COLUMN)
    if set_aside:
        set_aside(
            df.filter(~is_valid).select(
                col("_file").alias("file"), col(_RAW_RECORD_COLUMN).alias("record")
            )
        )
    else:
        error_message = format_string(
            "A record in %s has more fields than its header: %s",
            "_file",
            _RAW_RECORD_COLUMN,
        )
        is_valid = when(is_valid, True).otherwise(raise_error(error_message))
    df, order_cols = df.filter(is_valid).drop(_RAW_RECORD_COLUMN, "_file"), [
        "_file_order",
        "_split",
        "_line_no",
    ]
    location_cols = [*order_cols, "_stretch"]
    fill_missing = blank_if_missing if has_markers else or_empty
    df = df.withColumns(
        {
            name: fill_missing(col(quoted(name)))
            for name in df.columns
            if name not in location_cols
        }
    )
    if position and position not in df.columns:
        df = add_row_numbers_presorted(df, order_cols, "_stretch", position)
    return df.drop(*location_cols)


def read_inferred_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Read CSV files or directories with inferred column types and missing values as null."""
    return infer_column_types(read_string_csv(spark, *paths))


def read_json_lines(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read JSON Lines with the given schema, adding ``n_fields``, the number of keys on each line."""
    lines = spark.read.text(
        list(map(filesystem.literal, paths)), lineSep="\n", recursiveFileLookup=True
    )
    parsed = from_json("value", schema, {**JSON_LINES.options, "mode": "FAILFAST"})
    n_fields = size(json_object_keys("value"))
    return lines.select(parsed.alias("row"), n_fields.alias("n_fields")).select(
        "row.*", "n_fields"
    )


def _group_partitions_by_header(store: Store) -> list[list[str]]:
    """Group an export's non-empty partitions by CSV header, since the columns may differ between commits."""
    groups = defaultdict(list)
    for commit_dir, partition_dirs in groupby(store.folders(), posixpath.dirname):
        files = [
            f"{commit_dir}/{file}"
            for file in filesystem.glob_relative_paths(
                store.spark, commit_dir, "*/*.{csv,csv.gz}"
            )
        ]
        if non_empty_dirs := sorted(
            {*partition_dirs} & {*map(posixpath.dirname, files)}
        ):
            header = (
                None
                if files[0].endswith(".gz")
                else _read_header(store.spark, files[0])
            )
            groups[header[0] if header else commit_dir] += map(
                filesystem.literal, non_empty_dirs
            )
    return list(groups.values())


def _read_by_format(
    spark: SparkSession, path: str, schema: StructType, **csv_options
) -> DataFrame:
    filesystem.require_path(spark, path)
    is_output = is_store(spark, path)
    dirs = Store(spark, path).folders() if is_output else [path]
    if not dirs:
        raise FileNotFoundError(f"No write to {path} has finished")
    if (
        is_output
        and (store := Store.found_at(spark, path)).split_by == PARTITION_COLUMN
    ):
        if not (groups := _group_partitions_by_header(store)):
            return empty_dataframe(spark, schema)
        return read_string_csv(spark, *groups, has_markers=False, **csv_options)
    has_csv_files = any(
        filesystem.has_glob_match(spark, dirs[0], pattern)
        for pattern in ("*.csv", "by_*/*.csv")
    )
    if has_csv_files or path.lower().endswith(".csv"):
        return read_string_csv(
            spark,
            *map(filesystem.literal, dirs),
            has_markers=not is_output,
            **csv_options,
        )
    return (
        read_output(spark, path, schema)
        if is_output
        else spark.read.parquet(filesystem.literal(path))
    )


def read_input(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str] | None = None,
    position: str | None = None,
    set_aside: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Read a job's Parquet or CSV input, which may be the output of another job.

    All input columns are kept, with trimmed names, and cast to their type in ``schema`` or otherwise to string.
    The ``required`` columns (by default, the whole schema) must be present. ``position`` names the ordering
    column; if the input lacks it, it is derived from file order for CSV and from ``seq`` for Parquet.
    """
    df = _read_by_format(spark, path, schema, position=position, set_aside=set_aside)
    required = list(schema.names if required is None else required)
    if position:
        required.append(position)
        if position not in df.columns and "seq" in df.columns:
            df = df.withColumn(position, col("seq"))
    df = conform_headers(df, required)

    expected_types = {field.name: field.dataType for field in schema}
    cols_to_cast = [
        field.name
        for field in df.schema
        if field.dataType != expected_types.get(field.name, TEXT)
    ]
    return df.withColumns(
        {
            name: expr(f"nullif(string({quoted(name)}), '')").cast(
                expected_types.get(name, TEXT)
            )
            for name in cols_to_cast
        }
    )


def read_optional(
    spark: SparkSession, path: str | None, schema: StructType
) -> DataFrame:
    """Read the schema's columns from an optional input, or return an empty DataFrame if no path is given."""
    return (
        read_input(spark, path, schema).select(schema.names)
        if path
        else empty_dataframe(spark, schema)
    )


class InputReader:
    """Reads a job's inputs and quarantines CSV records with extra fields in ``rejected_input`` under its output."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.report = {}

    def read(self, name: str, path: str, schema: StructType, **options) -> DataFrame:
        """Call ``read_input`` and add the count of any rejected records to ``report``."""

        def quarantine_records(records: DataFrame) -> None:
            if not records.isEmpty():
                self.report[f"rejected_{name}_records"] = publish(
                    records, f"{self.output}/rejected_input/{name}"
                )

        return read_input(
            self.spark, path, schema, set_aside=quarantine_records, **options
        )
