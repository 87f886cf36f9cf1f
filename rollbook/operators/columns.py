"""Column-level operators for name normalisation, text cleaning and type inference."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    date_format,
    every,
    lit,
    nullif,
    to_date,
    when,
)

from rollbook.functions.text import cleaned, is_full_match, empty_to_null, quoted

# The regex a non-empty value must match for each type, narrowest type first.
TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]{1,18}",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": "(?i)true|false",
}


def text_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def conform_headers(df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Trim the column names and raise ``ValueError`` if a required column is missing."""
    names = [name.strip() for name in df.columns]
    if missing := [name for name in required if name not in names]:
        raise ValueError(
            f"Missing column {', '.join(missing)}; the input has {', '.join(names)}"
        )
    return df if names == df.columns else df.toDF(*names)


def resolve_aliases(
    columns: Sequence[str],
    aliases: Mapping[str, Sequence[str]],
    required: Sequence[str] = (),
) -> dict[str, str]:
    """Map each canonical name to the column for its first matching alias, ignoring case. Ties go to the last column."""
    resolved = {}
    for canonical, names in aliases.items():
        matches = [
            column
            for alias in names
            for column in reversed(columns)
            if column.lower() == alias.lower()
        ]
        if matches:
            resolved[canonical] = matches[0]
        elif canonical in required:
            raise ValueError(
                f"No {canonical} column: expected one of {', '.join(names)} among {', '.join(columns)}"
            )
    return resolved


def clean_text_columns(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Normalise whitespace and replace null with '' in the named columns (default: all string columns)."""
    return df.withColumns(
        {name: cleaned(name) for name in (text_columns(df) if names is None else names)}
    )


def nulls_to_empty(df: DataFrame) -> DataFrame:
    return df.fillna("")


def empty_to_nulls(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: nullif(quoted(name), lit("")) for name in text_columns(df)}
    )


def add_run_metadata(
    df: DataFrame, observed_at: Column | str, lineage: Mapping[str, str]
) -> DataFrame:
    """Derive ``run_month`` from each row's observation time and add constant lineage columns.

    The time is passed in rather than read from the system clock, so reruns are deterministic.
    """
    run_month = date_format(to_date(observed_at), "yyyy-MM")
    return df.withColumns(
        {
            "run_month": run_month,
            **{name: lit(value) for name, value in lineage.items()},
        }
    )


def union_sources(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union several feeds by column name, filling missing strings with ''.

    ``source`` is the name of each row's feed and ``source_rank`` is that feed's position in the mapping.
    """
    tagged = (
        feed.withColumns({"source": lit(name), "source_rank": lit(rank)})
        for rank, (name, feed) in enumerate(feeds.items())
    )
    return nulls_to_empty(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged,
        )
    )


def inferred_type(value: Column) -> Column:
    """Return an aggregate for the narrowest type that fits all non-empty values, or 'empty' if there are none."""
    type_expr = when(count_if(value != "") == 0, "empty")
    for name, pattern in TYPE_PATTERNS.items():
        type_expr = type_expr.when(every(is_full_match(value, f"(?:{pattern})?")), name)
    return type_expr.otherwise("string")


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the types of an all-string DataFrame in one full scan and cast to them. Empty strings become null."""
    data_types = df.select(
        [inferred_type(col(quoted(name))) for name in df.columns]
    ).first()
    return df.select(
        [
            empty_to_null(quoted(name))
            .cast("string" if data_type == "empty" else data_type)
            .alias(name)
            for name, data_type in zip(df.columns, data_types)
        ]
    )
