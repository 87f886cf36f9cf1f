"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

``unix_timestamp`` and ``date_trunc`` convert through the session time zone, which gives incorrect
results around daylight saving time transitions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import day, expr, hour, lit, make_timestamp_ntz, month, year


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the interval since the Unix epoch. Unlike a timestamp, it can be negated to sort in descending order."""
    return timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_seconds(timestamp: Column) -> Column:
    return interval_since_epoch(timestamp).cast("long")


def hour_start(timestamp: Column) -> Column:
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        day(timestamp),
        hour(timestamp),
        lit(0),
        lit(0),
    )
