"""Helpers for building array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

Mapper = Callable[[Column], Column]


def let(value: Column, body: Mapper) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def first_where(items: Column | str, predicate: Mapper) -> Column:
    """Return the first element that satisfies the predicate, or null."""
    return get(F.filter(items, predicate), 0)


def first_non_null_result(items: Column, func: Mapper) -> Column:
    """Return the first non-null string that ``func`` produces for an element, without evaluating later elements."""
    return aggregate(
        items, lit(None).cast("string"), lambda acc, item: coalesce(acc, func(item))
    )


def first_at_least(sorted_items: Column, value: Column) -> Column:
    """Binary search a sorted array for the first element greater than or equal to ``value``; null if there is none."""

    def advance(offset: Column, bit: Column) -> Column:
        next_offset = offset + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_items, next_offset - 1) < value, next_offset).otherwise(
            offset
        )

    bits = sequence(log2(size(sorted_items) + 1).cast("int"), lit(0))
    return get(sorted_items, aggregate(bits, lit(0), advance))


def distinct_by(items: Column, key: Mapper) -> Column:
    """Deduplicate an array by key, keeping first occurrences in order. Sorting avoids quadratic time on long arrays."""

    def get_first_positions(by_key: Column) -> Column:
        return F.filter(
            by_key,
            lambda entry, index: ~entry["key"].eqNullSafe(
                get(by_key, index - 1)["key"]
            ),
        )["pos"]

    def keep_first(values: Column) -> Column:
        entries = transform(
            values,
            lambda item, index: struct(key(item).alias("key"), index.alias("pos")),
        )
        return transform(
            sort_array(let(sort_array(entries), get_first_positions)),
            lambda index: values[index],
        )

    return let(items, keep_first)
