"""Profile requests: find pending records, build request fields and resolve outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    struct,
    substring,
    when,
)

from rollbook.functions import fields
from rollbook.functions.text import cleaned, or_empty
from rollbook.functions.times import interval_since_epoch
from rollbook.operators.captures import is_success
from rollbook.operators.columns import resolve_aliases
from rollbook.operators.dedup import first_per_key
from rollbook.runtime import repartition_if_small
from rollbook.site import DEFAULT_SITE, Site


def _resolve_role_columns(worklist: DataFrame, site: Site) -> dict[str, Column]:
    """The cleaned license, name, letter and board; '' for a role that no column plays."""
    resolved = resolve_aliases(
        worklist.columns, site.column_aliases, required=["license"]
    )
    return {
        role: cleaned(resolved[role]) if role in resolved else lit("")
        for role in site.column_aliases
    }


def with_record_key(worklist: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add the ``record_key`` used to request a row's profile and mark it as done."""
    return worklist.withColumn(
        "record_key",
        fields.record_key(
            _resolve_role_columns(worklist, site)["license"], col("row_index")
        ),
    )


def request_fields(worklist: DataFrame, site: Site = DEFAULT_SITE) -> dict[str, Column]:
    """Build the search form fields for each row's request as ``post_``-prefixed columns."""
    role_columns = _resolve_role_columns(worklist, site)
    letter = when(role_columns["letter"] != "", role_columns["letter"]).otherwise(
        substring(role_columns["name"], 1, 1)
    )
    # Fields are listed in the order the site's search form submits them.
    form = {
        "hpe": when(role_columns["board"] != "", role_columns["board"]).otherwise(
            site.default_board
        ),
        "regNo": role_columns["license"],
        "psearchParamVO_language": "eng",
        "psearchParamVO_searchBy": "N",
        "psearchParamVO_name": lower(letter),
        "psearchParamVO_pracPlaceName": "",
        "psearchParamVO_rbtnRegister": "all",
        "g_recaptcha_response": "",
        "psearchParamVO_regNo": "",
        "selectType": "all",
    }
    return {f"post_{name}": lit(value) for name, value in form.items()}


def get_pending_records(
    worklist: DataFrame, done_keys: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the first worklist row for each key that is not yet done, including its ``record_key``."""
    deduplicated = first_per_key(
        with_record_key(worklist, site), ["record_key"], ["row_index"]
    )
    return deduplicated.join(
        done_keys.select("record_key").distinct(), "record_key", "left_anti"
    )


def identity(worklist: DataFrame, site: Site = DEFAULT_SITE) -> list[Column]:
    """Return the human-readable identifiers of a worklist row: row index, cleaned license and cleaned name."""
    role_columns = _resolve_role_columns(worklist, site)
    return [
        col("row_index"),
        role_columns["license"].alias("license"),
        role_columns["name"].alias("name"),
    ]


def attempt_rank(attempt: Column) -> Column:
    """Build a sort key that puts a key's earliest success first, or its latest failure if no attempt succeeded.

    ``attempt`` is a struct with ``succeeded``, ``captured_at``, ``attempt`` and ``capture_id``.
    """
    direction = when(attempt["succeeded"], 1).otherwise(-1)
    sort_keys = (
        interval_since_epoch(attempt["captured_at"]),
        attempt["attempt"],
        attempt["capture_id"].cast("decimal(20)"),
    )
    return struct(-direction, *(value * direction for value in sort_keys))


def _select_attempts(
    captures: DataFrame, site: Site, *columns: Column | str
) -> DataFrame:
    status_text = concat(lit("HTTP "), col("http_status").cast("string"))
    error = when(is_success(), "").otherwise(or_empty(coalesce(status_text, "error")))
    return captures.filter(col("attempt").between(1, site.max_request_attempts)).select(
        "record_key",
        is_success().alias("succeeded"),
        "capture_id",
        "attempt",
        error.alias("error"),
        "captured_at",
        *columns,
    )


def select_best_attempts(attempts: DataFrame, **totals: Column) -> DataFrame:
    """Return the first attempt per key, ordered by ``attempt_rank``."""
    rank = attempt_rank(struct("succeeded", "captured_at", "attempt", "capture_id"))
    return first_per_key(attempts, ["record_key"], [rank], **totals)


def resolve_attempts(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the attempt that determines each key's outcome, with ``succeeded`` and ``error``. Does not read HTML."""
    return select_best_attempts(_select_attempts(captures, site))


def count_and_resolve_attempts(
    captures: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Like ``resolve_attempts``, but adds ``n_captures``, which requires deduplicating the captures first."""
    return select_best_attempts(
        _select_attempts(captures, site).distinct(), n_captures=count("*")
    )


def answers(
    captures: DataFrame,
    found: Column,
    site: Site = DEFAULT_SITE,
    totals: dict[str, Column] | None = None,
) -> DataFrame:
    """Like ``resolve_attempts``, but adds ``found`` evaluated on the successful page and any ``totals`` aggregates.

    Pages are parsed in the scan stage: parsing a key's duplicate responses is cheaper than sorting and shuffling HTML.
    """
    attempts = _select_attempts(
        repartition_if_small(captures),
        site,
        "run_month",
        when(is_success(), found).alias("found"),
    )
    return select_best_attempts(attempts, **(totals or {}))


def outcome_label(succeeded: Column) -> Column:
    return when(succeeded, "success").otherwise("failed")


def deduplicate_done_keys(done_keys: DataFrame) -> DataFrame:
    """Return one row per done key. Conflicting outcomes resolve in order of precedence: success, failed, null."""
    outcome = col("outcome")
    final_outcome = when(bool_or(outcome == "success"), "success").when(
        bool_or(outcome == "failed"), "failed"
    )
    return done_keys.groupBy("record_key").agg(
        final_outcome.alias("outcome"), F.max("done_at").alias("done_at")
    )


def retry_failed_keys(done_keys: DataFrame, resolved_attempts: DataFrame) -> DataFrame:
    """Deduplicate the done keys and recheck each failed key against the output of ``resolve_attempts``.

    ``retry_status`` is null for keys that needed no retry. Recovered keys have their outcome set to success.
    """
    joined = deduplicate_done_keys(done_keys).join(
        resolved_attempts, "record_key", "left"
    )
    succeeded = col("succeeded")
    retry_status = (
        when(succeeded, "recovered").when(~succeeded, "failed").otherwise("waiting")
    )
    had_failed = col("outcome") == "failed"
    return joined.select(
        "record_key",
        when(had_failed & succeeded, "success")
        .otherwise(col("outcome"))
        .alias("outcome"),
        when(had_failed & succeeded, col("captured_at"))
        .otherwise(col("done_at"))
        .alias("done_at"),
        when(had_failed, retry_status).alias("retry_status"),
        "capture_id",
        "error",
    )


def progress_counters(done_keys: DataFrame, current_run: DataFrame) -> DataFrame:
    """Aggregate previously done keys and the current run's records into a single row of progress counters.

    ``current_run`` has ``row_index`` and ``succeeded``, which is null for pending records.
    """
    succeeded = col("succeeded")
    previous_results = deduplicate_done_keys(done_keys).select(
        col("outcome").eqNullSafe("success").alias("succeeded")
    )
    results = current_run.select("succeeded", "row_index").unionByName(
        previous_results, allowMissingColumns=True
    )
    processed_index = when(succeeded.isNotNull(), col("row_index"))
    return results.agg(
        count(processed_index).alias("processed_this_run"),
        count(succeeded).alias("total_processed"),
        count_if(succeeded).alias("total_success"),
        count_if(~succeeded).alias("total_failed"),
        coalesce(F.max(processed_index), lit(-1)).alias("last_index"),
        count_if(succeeded.isNull()).alias("still_pending"),
    )
