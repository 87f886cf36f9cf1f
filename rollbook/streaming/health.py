"""Streaming health metrics for the site and the crawler."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    when,
)

from rollbook.functions.profile import has_error_notice
from rollbook.functions.times import epoch_seconds, hour_start
from rollbook.operators.captures import (
    has_ok_response,
    is_success,
    select_distinct_captures,
)
from rollbook.schemas import LONG, RATIO, TIME, schema
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.store import KeyedTable
from rollbook.streaming.batches import run_stateful_batches

FAILURE_RATES = schema(
    hour_start=TIME,
    n_requests=LONG,
    n_retries=LONG,
    n_no_response=LONG,
    n_failed=LONG,
    n_error_pages=LONG,
    failure_rate=RATIO,
)
SESSIONS = schema(
    run_id=LONG, session_start=TIME, session_end=TIME, n_captures=LONG, n_errors=LONG
)

SESSION_GAP_SECONDS = 300


def stream_failure_rates(
    captures: DataFrame,
    output: str,
    every: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Maintain ``failure_rates``: hourly counts of profile request retries, failures and error pages."""
    is_error_page = is_success() & has_error_notice("html", site)
    requests = select_distinct_captures(
        captures,
        "captured_at",
        "attempt",
        "http_status",
        is_error_page.alias("is_error_page"),
    )
    hourly_counts = requests.groupBy(
        hour_start(col("captured_at")).alias("hour_start")
    ).agg(
        count("*").alias("n_requests"),
        count_if(col("attempt") > 1).alias("n_retries"),
        count_if(col("http_status").isNull()).alias("n_no_response"),
        count_if(~is_success()).alias("n_failed"),
        count_if("is_error_page").alias("n_error_pages"),
    )
    table = KeyedTable(
        captures.sparkSession, f"{output}/failure_rates", FAILURE_RATES, ["hour_start"]
    )
    rates = hourly_counts.withColumn(
        "failure_rate", col("n_failed") / col("n_requests")
    )
    run_stateful_batches(rates, output, table.update, every)
    return table.read()


def _compute_session_changes(
    captures: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Return the sessions that new captures create, extend or merge, flagging superseded ones with ``is_gone``.

    Captures in the same gap-sized time bucket always share a session, so they are pre-aggregated. The window
    then processes only a few rows per bucket, regardless of how many captures the run has.
    """
    buckets = captures.groupBy(
        "run_id", floor(epoch_seconds(col("captured_at")) / SESSION_GAP_SECONDS)
    ).agg(
        F.min("captured_at").alias("session_start"),
        F.max("captured_at").alias("session_end"),
        count("*").alias("n_captures"),
        count_if(~has_ok_response()).alias("n_errors"),
    )
    existing = stored_sessions.join(
        captures.select("run_id").distinct(), "run_id", "left_semi"
    )
    intervals = buckets.select(*SESSIONS.names, lit(True).alias("is_new")).union(
        existing.withColumn("is_new", lit(False))
    )

    start = col("session_start")
    is_new = col("is_new")
    run_window = Window.partitionBy("run_id").orderBy(start, is_new)
    gap = start - F.max("session_end").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumn(
        "opens", gap > expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")
    )
    sessions = intervals.withColumn(
        "session_no", count_if("opens").over(run_window)
    ).groupBy("run_id", "session_no")
    changed_sessions = sessions.agg(
        F.min(start).alias("new_start"),
        collect_list(when(~is_new, start)).alias("old_starts"),
        F.max("session_end").alias("session_end"),
        F.sum("n_captures").alias("n_captures"),
        F.sum("n_errors").alias("n_errors"),
        bool_or(is_new).alias("is_new"),
    ).filter(is_new)
    changes = changed_sessions.withColumn(
        "session_start", explode(array_union(array("new_start"), "old_starts"))
    )
    return changes.withColumn("is_gone", start != col("new_start"))


def stream_crawl_sessions(
    captures: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain ``sessions``: each run's captures, sessionized on inactivity gaps of more than five minutes.

    ``session_window`` is not used because, without a watermark, it would rewrite every session in every batch.
    """
    table = KeyedTable(
        captures.sparkSession,
        f"{output}/sessions",
        SESSIONS,
        ["run_id", "session_start"],
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        table.update(
            _compute_session_changes(batch_df, table.read(before=batch_id)),
            batch_id,
            deleted=col("is_gone"),
        )

    run_stateful_batches(
        select_distinct_captures(captures, "run_id", "captured_at", "http_status"),
        output,
        upsert_sessions,
        every,
    )
    return table.read()
