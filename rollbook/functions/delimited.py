"""Expressions that split CSV text stored in a column into records and fields.

``from_csv`` parses a single record against a fixed schema, whereas a feed file has many records
and its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

# Missing-value markers used by spreadsheets and statistics tools.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?:\A\uFEFF)?+(?:\r?\n)*+({_FIELD}(?:,{_FIELD})*+)"


def ends_inside_quotes(line: Column) -> Column:
    """Return whether text starting at a field boundary ends inside a quoted field. Mid-field quotes are literal."""
    return line.rlike(r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z')


def first_record(content: Column | str) -> Column:
    """Return the raw text of the first record, or '', without scanning the rest of the file."""
    return regexp_extract(content, _RECORD, 1)


def records(content: Column | str) -> Column:
    """Split CSV content into raw records, dropping the byte order mark and empty lines."""
    return array_remove(regexp_extract_all(content, lit(_RECORD), 1), "")


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)


def field_count(record: Column) -> Column:
    return size(_fields(record))


def cells(record: Column) -> Column:
    """Split a record into unquoted field values."""

    def unquote(field: Column) -> Column:
        unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
        return when(field.startswith('"'), unquoted).otherwise(field)

    return transform(_fields(record), unquote)


def blank_if_missing(value: Column) -> Column:
    """Replace nulls and missing-value markers with '', leaving other values unchanged."""
    return when(~value.isin(*MISSING_MARKERS), value).otherwise("")
