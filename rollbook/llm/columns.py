"""Column expressions shared by the corpus operators."""

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    size,
    split,
    translate,
    when,
    xxhash64,
)

from rollbook.functions.arrays import let
from rollbook.functions.text import or_empty, quoted

# ASCII whitespace other than the space character, for use inside a regex character class.
_CONTROL_SPACE = r"\x09-\x0D"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""

    def to_lower(value: Column) -> Column:
        is_ascii = octet_length(value) == length(value)
        return when(is_ascii, lower(value)).otherwise(
            translate(value, ascii_uppercase, ascii_lowercase)
        )

    return let(text, to_lower)


def split_words(text: Column | str, separators: str = _CONTROL_SPACE) -> Column:
    """Split text on spaces and on the regex character class ``separators``. Null text yields an empty array.

    Splitting on a literal space needs no regex, and is many times faster than extracting each word with one.
    """
    return array_remove(
        split(regexp_replace(or_empty(text), f"[{separators}]", " "), " "), ""
    )


def split_tokens(text: Column | str, standalone_pattern: str) -> Column:
    """Split text on ASCII whitespace, treating each match of ``standalone_pattern`` as a separate token."""
    return split_words(regexp_replace(text, standalone_pattern, " $0 "))


def window_starts(items: Column, width: int) -> Column:
    """Return the zero-based start index of each sliding window of ``width`` items."""
    last_start = size(items) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def fields(**columns: Column) -> Column:
    """Build a struct with the given field names and values."""
    return F.struct(*(column.alias(name) for name, column in columns.items()))


def row_key() -> Column:
    """Build a join key that distinguishes documents even when ``doc_id`` is null or shared by different texts."""
    return F.struct("doc_id", xxhash64("text").alias("text_hash"))


def alias_by_position(df: DataFrame) -> list[Column]:
    """Alias all columns by position to avoid name collisions with an operator's temporary columns."""
    return [
        col(quoted(name)).alias(f"column_{index}")
        for index, name in enumerate(df.columns)
    ]


def restore_column_names(df: DataFrame, without: Collection[str] = ()) -> list[Column]:
    """Restore the original names of the columns from ``alias_by_position``, omitting those in ``without``."""
    indexed_names = (
        (index, name)
        for index, name in enumerate(df.columns)
        if name.lower() not in without
    )
    return [col(f"column_{index}").alias(name) for index, name in indexed_names]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as top-level columns, replacing any columns with the same names.

    The struct is expanded with a generator, so a downstream filter on one of its fields does not recompute it.
    """
    field_names = df.select(inline(array(struct))).columns
    other_columns = [
        quoted(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_columns, inline(array(struct)))
