"""File formats with reader and writer options that round-trip arbitrary text."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from rollbook.filesystem import literal

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

# Most readers cannot split a multiline CSV file, so cap the rows per file to bound their task size.
_CSV_ROWS_PER_FILE = 2_000_000

# Quotes are escaped by doubling. There is no other escape character.
CSV_DIALECT = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Partition column for exports whose partitions are contiguous row ranges, read in partition name order.
PARTITION_COLUMN = "slice"
PARTITION_DIR_COLUMN = f"by_{PARTITION_COLUMN}"

_SAFE_DIR_NAME_PATTERN = "[A-Za-z0-9_-]{1,40}"


def partition_dir_name(split_by: str, value: str | None) -> str:
    """Return the directory name for ``value`` in a write partitioned by ``split_by``."""
    return f"by_{split_by}={value if re.fullmatch(_SAFE_DIR_NAME_PATTERN, value or '') else '__HIVE_DEFAULT_PARTITION__'}"


def with_partition_dir(df: DataFrame, split_by: str) -> DataFrame:
    """Add the partition directory column. Values that are unsafe as directory names go to the default partition."""
    return df.withColumn(
        f"by_{split_by}", regexp_extract(split_by, rf"\A{_SAFE_DIR_NAME_PATTERN}\z", 0)
    )


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    byte_order_mark: bool = False

    def gzipped(self, enabled: bool = True) -> "FileFormat":
        """Return this text format with gzip compression if ``enabled``. Both variants can read each other's files."""
        return (
            replace(self, options={**self.options, "compression": "gzip"})
            if enabled
            else self
        )

    def write(self, df: DataFrame, path: str, split_by: str | None = None) -> None:
        """Write ``df`` to a new directory, optionally partitioned by ``split_by``. Never overwrites.

        If ``df`` already has the column added by ``with_partition_dir``, it does not need the ``split_by`` column.
        """
        partition_columns = [f"by_{split_by}"] if split_by else []
        if split_by and partition_columns[0] not in df.columns:
            df = with_partition_dir(df, split_by)
        if self.byte_order_mark:
            # Spark has no BOM option. Each file starts with the header, so prepend the BOM to the first column name.
            first_column, *other_columns = df.columns
            df = df.toDF("\ufeff" + first_column, *other_columns)
        writer = (
            df.write.format(self.name)
            .options(**self.options)
            .partitionBy(partition_columns)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path, mode="append"
        )

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read directories produced by ``write``. If no schema is given, Parquet schemas are merged by column name."""
        reader = spark.read.format(self.name).options(
            **self.options, recursiveFileLookup="true"
        )
        reader = (
            reader.schema(schema) if schema else reader.option("mergeSchema", "true")
        )
        return reader.load(list(map(literal, paths)))


PARQUET = FileFormat("parquet", {"compression": "zstd"})
CSV = FileFormat(
    "csv",
    {
        **CSV_DIALECT,
        "lineSep": "\n",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": _TIME_FORMAT,
        "maxRecordsPerFile": str(_CSV_ROWS_PER_FILE),
    },
)
CSV_WITH_BOM = replace(CSV, byte_order_mark=True)
JSON_LINES = FileFormat(
    "json",
    {"lineSep": "\n", "ignoreNullFields": "false", "timestampNTZFormat": _TIME_FORMAT},
)


def parquet_with_page_row_limit(rows_per_page: int = 128) -> FileFormat:
    """Return a Parquet format with small pages, so filters can use page min/max statistics to skip most of a sorted file."""
    page_options = {
        "parquet.page.row.count.limit": str(rows_per_page),
        "parquet.page.size.row.check.min": "1",
    }
    return FileFormat("parquet", {**page_options, "parquet.block.size": str(16 << 20)})
