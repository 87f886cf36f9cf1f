"""Parse CSV feed files, stored one file per row, each with its own header.

Records are numbered with ``posexplode`` on the file's row, so no window is needed.
Only records from large files are shuffled, to distribute cell parsing across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    col,
    count,
    count_if,
    get,
    lit,
    lower,
    octet_length,
    posexplode,
    reverse,
    size,
    struct,
    transform,
    when,
)

from rollbook.functions import delimited
from rollbook.functions.arrays import let
from rollbook.functions.text import trimmed
from rollbook.operators.columns import inferred_type
from rollbook.operators.dedup import first_per_key
from rollbook.runtime import get_shuffle_partitions, repartition_if_small
from rollbook.site import DEFAULT_SITE, Site

LARGE_FILE_BYTES = 1 << 20

# Maps each column role to its registry column name.
_ROLE_COLUMNS = {
    "license": "license",
    "name": "name",
    "letter": "query_letter",
    "board": "board",
}
_DELIVERY_ORDER = ["received_at", "file_id", "row_no"]


def _with_header(files: DataFrame) -> DataFrame:
    def parse_header(record: Column) -> Column:
        return when(
            record != "", transform(delimited.cells(record), trimmed)
        ).otherwise(array())

    return files.withColumn(
        "header", let(delimited.first_record("content"), parse_header)
    )


def _data_records() -> Column:
    """Return an array of the raw records after the header."""
    return F.filter(delimited.records("content"), lambda _, index: index > 0)


def _fits_header(record: Column) -> Column:
    return delimited.field_count(record) <= size("header")


def _parse_valid_records(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per record with no more fields than its header, with its ``row_no`` and ``cells``."""
    exploded = posexplode(F.filter(_data_records(), _fits_header)).alias(
        "row_no", "record"
    )
    is_large = octet_length("content") > LARGE_FILE_BYTES
    small_file_records = repartition_if_small(files.filter(~is_large)).select(
        *passthrough_cols, exploded
    )
    large_file_records = files.filter(is_large).select(*passthrough_cols, exploded)
    records = small_file_records.union(
        large_file_records.repartition(
            get_shuffle_partitions(files.sparkSession), "file_id", "row_no"
        )
    )
    return records.select(
        *passthrough_cols,
        col("row_no").cast("long"),
        delimited.cells(col("record")).alias("cells"),
    )


def resolve_headers(files: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add ``header``, the zero-based ``positions`` of each role's column, and an ``accepted`` flag."""

    def find_positions(reversed_header: Column) -> Column:
        def find_position(aliases: list[str]) -> Column:
            matched_alias = get(
                array_intersect(
                    lit([alias.lower() for alias in aliases]), reversed_header
                ),
                0,
            )
            return (
                size(reversed_header) - array_position(reversed_header, matched_alias)
            ).cast("int")

        return struct(
            *(
                find_position(aliases).alias(role)
                for role, aliases in site.column_aliases.items()
            )
        )

    resolved_files = _with_header(files).withColumn(
        "positions", let(reverse(transform("header", lower)), find_positions)
    )
    return resolved_files.withColumn("accepted", col("positions.license").isNotNull())


def header_report(resolved_files: DataFrame) -> DataFrame:
    """Report the source column name mapped to each role, for each file from ``resolve_headers``."""
    columns = (
        get("header", col(f"positions.{role}")).alias(f"{role}_column")
        for role in _ROLE_COLUMNS
    )
    return resolved_files.select(
        "file_id", size("header").alias("n_columns"), *columns, "accepted"
    )


def refused_files(resolved_files: DataFrame) -> DataFrame:
    """Return the files from ``resolve_headers`` that lack a license column, along with their header columns."""
    return resolved_files.filter(~col("accepted")).select(
        "file_id", "file_name", col("header").alias("columns")
    )


def rejected_records(files: DataFrame) -> DataFrame:
    """Return records with more fields than their header. ``record_no`` is zero-based over all the file's data records."""
    exploded = posexplode(_data_records()).alias("record_no", "record")
    records = _with_header(repartition_if_small(files)).select(
        "file_id", "file_name", "header", exploded
    )
    return records.filter(~_fits_header(col("record"))).select(
        "file_id",
        col("record_no").cast("long"),
        "file_name",
        size("header").alias("n_header_fields"),
        delimited.field_count(col("record")).alias("n_fields"),
        col("record").alias("record_text"),
    )


def explode_cells(files: DataFrame) -> DataFrame:
    """Explode valid records into one row per cell, as strings. Missing-value markers and absent cells become ''."""
    records = _parse_valid_records(_with_header(files), "file_id", "header")
    cells = records.select(
        "file_id",
        "row_no",
        posexplode("header").alias("col_no", "column_name"),
        "cells",
    )
    return cells.withColumn(
        "value", delimited.blank_if_missing(get("cells", "col_no"))
    ).drop("cells")


def profile_column_types(cells: DataFrame) -> DataFrame:
    """Infer each column's type from ``explode_cells`` output and count the values that would lose leading zeros."""
    value = col("value")
    column_stats = cells.groupBy("file_id", "col_no", "column_name").agg(
        inferred_type(value).alias("inferred_type"),
        count_if(value != "").alias("n_values"),
        count_if(value == "").alias("n_missing"),
        count_if(value.rlike(r"\A0[0-9]")).alias("n_leading_zero"),
    )
    is_numeric = col("inferred_type").isin("bigint", "double")
    return column_stats.withColumn(
        "n_leading_zero", when(is_numeric, col("n_leading_zero")).otherwise(0)
    )


def extract_feed_records(resolved_files: DataFrame) -> DataFrame:
    """Extract valid records from ``resolve_headers`` output, mapped to the registry's column names."""
    records = _parse_valid_records(
        resolved_files, "received_at", "file_id", "positions"
    )
    values = (
        delimited.blank_if_missing(get("cells", col(f"positions.{role}"))).alias(column)
        for role, column in _ROLE_COLUMNS.items()
    )
    return records.select(*values, *_DELIVERY_ORDER)


def combine_accepted_records(resolved_files: DataFrame) -> DataFrame:
    """Apply ``extract_feed_records`` to the files that have a license column."""
    return extract_feed_records(resolved_files.filter("accepted"))


def earliest_per_license(records: DataFrame) -> DataFrame:
    """Return the earliest delivered record per license, with counts of the records and files containing it."""
    per_file = first_per_key(
        records, ["license", "file_id"], ["row_no"], in_file=count("*")
    )
    registry = first_per_key(
        per_file,
        ["license"],
        _DELIVERY_ORDER,
        n_records=F.sum("in_file"),
        n_files=count("*"),
    )
    return registry.drop("received_at", "in_file")
