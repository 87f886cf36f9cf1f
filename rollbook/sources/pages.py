"""Readers that load directories of captured pages as a ``(page_id, url, html)`` table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha2,
)

from rollbook import filesystem
from rollbook.schemas import PAGES
from rollbook.sources.formats import JSON_LINES


def read_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each UTF-8 ``<page_id>.html`` file verbatim as one page. These files have no URL, so ``url`` is null."""
    filesystem.require_path(spark, folder)
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.html", recursiveFileLookup="true")
        .load(folder)
    )
    page_id = regexp_extract("path", r"/(-?[0-9]+)\.html\z", 1).try_cast("long")
    invalid_name_error = raise_error(
        concat(lit("File is not named after a page id: "), "path")
    )
    return files_df.select(
        coalesce(page_id, invalid_name_error).alias("page_id"),
        lit(None).cast("string").alias("url"),
        col("content").cast("string").alias("html"),
    )


def read_json_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages from JSON Lines files. A malformed line fails the read instead of producing an empty page."""
    filesystem.require_path(spark, folder)
    return spark.read.options(**JSON_LINES.options, mode="FAILFAST").json(folder, PAGES)


def read_pages(spark: SparkSession, folders_by_format: Mapping[str, str]) -> DataFrame:
    """Union the pages from one directory per format ('html' or 'jsonl'), adding a ``source_format`` column."""
    readers = {"html": read_html_files, "jsonl": read_json_pages}
    page_dfs = (
        readers[format_name](spark, folder).select(
            lit(format_name).alias("source_format"), "*"
        )
        for format_name, folder in folders_by_format.items()
    )
    return reduce(DataFrame.unionByName, page_dfs)


def fingerprint_pages(pages_df: DataFrame) -> DataFrame:
    """Replace ``url`` and ``html`` with the HTML's length and SHA-256 checksum, to verify integrity after a transfer."""
    fingerprint_columns = {
        "n_chars": length("html").cast("long"),
        "sha256": sha2("html", 256),
    }
    return pages_df.withColumns(fingerprint_columns).drop("url", "html")
