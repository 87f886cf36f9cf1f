"""The detail step: enrich each worklist record with its captured profile.

As in indexing, a run commits its outcomes to a journal in a single write and derives all other outputs
from it, so each key is processed exactly once across restarts.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    format_string,
    lit,
    spark_partition_id,
    struct,
    when,
)

from rollbook import schemas
from rollbook.functions.text import quoted
from rollbook.jobs.result import JobResult, finish_job
from rollbook.operators import requests
from rollbook.operators.columns import nulls_to_empty
from rollbook.operators.mapping import OUTPUT_COLUMN_MAPPING, map_profiles
from rollbook.operators.profiles import profile_struct, profile_columns
from rollbook.operators.pruning import apply_bloom_filter
from rollbook.runtime import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    write_scratch_table,
)
from rollbook.schemas import FLAG, INT, LONG, TEXT, TIME, schema
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.formats import (
    CSV_WITH_BOM,
    JSON_LINES,
    PARTITION_COLUMN,
    PARTITION_DIR_COLUMN,
)
from rollbook.sources.store import KeyedTable, Store, publish
from rollbook.sources.tables import InputReader, read_input, read_optional

DEAD_LETTERS = schema(row_index=LONG, license=TEXT, name=TEXT, error=TEXT)
_DECISIONS = schema(
    record_key=TEXT, succeeded=FLAG, captured_at=TIME, attempt=INT, capture_id=LONG
)


class DetailOutput:
    """The output tables of the detail step."""

    def __init__(self, spark: SparkSession, output_dir: str, compress: bool = False):
        self.outcomes = Store(spark, f"{output_dir}/outcomes")
        self.details_csv = Store(
            spark,
            f"{output_dir}/details_csv",
            file_format=CSV_WITH_BOM,
            split_by=PARTITION_COLUMN,
        )
        jsonl_format = JSON_LINES.gzipped(compress)
        self.details_jsonl = Store(
            spark,
            f"{output_dir}/details_jsonl",
            file_format=jsonl_format,
            split_by=PARTITION_COLUMN,
        )
        self.dead_letters = Store(
            spark,
            f"{output_dir}/dead_letters",
            DEAD_LETTERS,
            CSV_WITH_BOM,
            split_by=PARTITION_COLUMN,
        )
        self.done_keys = KeyedTable(
            spark,
            f"{output_dir}/done_keys",
            schemas.DONE_KEYS,
            ["record_key"],
            writer="details",
        )
        self.progress = Store(spark, f"{output_dir}/progress")

    def chosen_captures(self) -> DataFrame:
        """Return ``(record_key, capture_id)`` for each current detail record."""
        return (
            _standing(self, self.outcomes.last_step())
            .filter("succeeded")
            .select("record_key", "capture_id")
        )


def _standing(tables: DetailOutput, step: int) -> DataFrame:
    """Return the effective outcome for each key as of ``step``: its only outcome, or its best retry."""
    outcomes_df = tables.outcomes.read(step + 1)
    if not step:
        return outcomes_df
    retried_df = outcomes_df.filter("is_retry")
    not_retried_df = outcomes_df.join(
        broadcast_if_small(retried_df.select("record_key")), "record_key", "left_anti"
    )
    return not_retried_df.unionByName(requests.select_best_attempts(retried_df))


def _select_detail_records(outcomes_df: DataFrame, *extra_columns: Column) -> DataFrame:
    return nulls_to_empty(
        outcomes_df.filter("succeeded").select("detail.*", *extra_columns)
    )


def _build_deduplicated_struct(columns: dict[str, Column]) -> Column:
    """Build a struct from the columns. Spark cannot store names that differ only in case, so the last one is kept."""
    return struct(
        *{name.lower(): value.alias(name) for name, value in columns.items()}.values()
    )


def _build_outcomes(
    pending_df: DataFrame, n_pending: int, captures: DataFrame, site: Site
) -> DataFrame:
    """Return one row per attempted pending record, with its ``detail`` record if it succeeded.

    A detail record merges the worklist row, request and profile; on a name collision, the later source takes precedence.
    A Bloom filter on the pending keys prunes nearly all other pages before parsing.
    A success flagged ``follows_failure`` is superseded if a successful retry of that failure arrives late.
    """
    request_columns = {
        name: col(quoted(name)) for name in ["record_key", *pending_df.columns]
    }
    request_columns |= {
        "scrape_status": lit("success"),
        "detail_post_url": lit(site.detail_url),
    }
    request_columns |= requests.request_fields(pending_df, site)
    records_df = pending_df.select(
        "record_key",
        *requests.identity(pending_df, site),
        _build_deduplicated_struct(request_columns).alias("request"),
    )
    pruned_captures_df = apply_bloom_filter(
        captures, pending_df, "record_key", n_pending
    )
    failed_at = F.min(when(~col("succeeded"), col("captured_at")))
    attempted_df = records_df.join(
        requests.answers(
            pruned_captures_df, profile_struct(site), site, {"failed_at": failed_at}
        ),
        "record_key",
    )

    detail_columns = {name: col("request")[name] for name in request_columns} | {
        "run_month": col("run_month")
    }
    detail_columns |= {name: col("found")[name] for name in profile_columns(site)}
    detail = when(col("succeeded"), _build_deduplicated_struct(detail_columns)).alias(
        "detail"
    )
    follows_failure = expr("succeeded AND failed_at <= captured_at AS follows_failure")
    return attempted_df.select(
        *_DECISIONS.names, *DEAD_LETTERS.names, detail, follows_failure
    )


def _merge_stale_slices(
    outcomes_df: DataFrame, previous_df: DataFrame
) -> list[tuple[DataFrame, list[str]]]:
    """Union a step's outcomes with the unchanged rows of each partition in which they supersede a previous outcome.

    Returns ``(rows, stale partitions)`` for the detail records, then for the dead letters. Both share the scans of ``previous_df``.
    """
    retry_keys_df = broadcast_if_small(
        outcomes_df.filter("is_retry").select("record_key")
    )
    stale_partitions = (
        previous_df.join(retry_keys_df, "record_key", "left_semi")
        .select(PARTITION_COLUMN, "succeeded")
        .distinct()
        .collect()
    )
    if not stale_partitions:
        return [(outcomes_df, []), (outcomes_df, [])]
    detail_partitions = [name for name, succeeded in stale_partitions if succeeded]
    dead_letter_partitions = [
        name for name, succeeded in stale_partitions if not succeeded
    ]
    in_stale_partition = (
        col("succeeded") & col(PARTITION_COLUMN).isin(detail_partitions)
    ) | (~col("succeeded") & col(PARTITION_COLUMN).isin(dead_letter_partitions))
    unchanged_df = write_scratch_table(
        previous_df.filter(in_stale_partition).join(
            retry_keys_df, "record_key", "left_anti"
        ),
        "zstd",
    )
    merged_df = outcomes_df.unionByName(unchanged_df, allowMissingColumns=True)
    return [
        (merged_df if partitions else outcomes_df, partitions)
        for partitions in (detail_partitions, dead_letter_partitions)
    ]


def _publish_step(tables: DetailOutput, done: DataFrame, step: int) -> None:
    """Write the partitions and keys changed by a journal step to each output that does not have them yet."""
    exports = tables.details_csv, tables.details_jsonl, tables.dead_letters
    if all(
        store.has_step(step)
        for store in (*exports, tables.done_keys.store, tables.progress)
    ):
        for store in exports:
            store.list_files()
        return

    outcomes_df = tables.outcomes.read_step(step)
    stored_keys_df = tables.done_keys.read(before=step)
    has_retries = not outcomes_df.filter("is_retry").isEmpty()
    previously_done_df = done.unionByName(stored_keys_df).join(
        outcomes_df, "record_key", "left_anti"
    )
    outcome = requests.outcome_label(col("succeeded"))
    new_keys_df = outcomes_df.select(
        "record_key", outcome.alias("outcome"), col("captured_at").alias("done_at")
    )
    if has_retries or step == 0:
        new_keys_df = new_keys_df.unionByName(
            requests.deduplicate_done_keys(previously_done_df).subtract(stored_keys_df)
        )

    detail_source_df = outcomes_df
    detail_partitions = []
    dead_letter_source_df = outcomes_df
    dead_letter_partitions = []
    if has_retries and step:
        (detail_source_df, detail_partitions), (
            dead_letter_source_df,
            dead_letter_partitions,
        ) = _merge_stale_slices(outcomes_df, _standing(tables, step - 1))
    partition_dir = col(PARTITION_COLUMN).alias(PARTITION_DIR_COLUMN)
    details_df = _select_detail_records(detail_source_df, partition_dir)
    csv_columns = [
        *sorted(details_df.drop(PARTITION_DIR_COLUMN).columns),
        PARTITION_DIR_COLUMN,
    ]
    writes = [
        (
            partial(tables.details_csv.replace_slices, also=detail_partitions),
            details_df.select(*map(quoted, csv_columns)),
        ),
        (
            partial(tables.details_jsonl.replace_slices, also=detail_partitions),
            details_df,
        ),
        (
            partial(tables.dead_letters.replace_slices, also=dead_letter_partitions),
            _select_dead_letters(dead_letter_source_df, partition_dir),
        ),
        (tables.done_keys.update, new_keys_df),
        (
            tables.progress.replace,
            requests.progress_counters(previously_done_df, outcomes_df).drop(
                "still_pending"
            ),
        ),
    ]
    run_concurrently(
        outcomes_df.sparkSession, *(partial(write, df, step) for write, df in writes)
    )


def _select_dead_letters(outcomes_df: DataFrame, *extra_columns: Column) -> DataFrame:
    return outcomes_df.filter("NOT succeeded").select(
        *DEAD_LETTERS.names, *extra_columns
    )


def _decision_rank() -> Column:
    return requests.attempt_rank(struct(*_DECISIONS.names))


def _get_attempted_keys(journal_df: DataFrame, done: DataFrame) -> DataFrame:
    """Return each key that is journaled or marked as failed, with a ``has_record`` flag and that record's rank as ``stored``."""
    failed_df = (
        requests.deduplicate_done_keys(done)
        .filter("outcome = 'failed'")
        .selectExpr("record_key", "false AS succeeded")
    )
    grouped_by_key = journal_df.unionByName(
        failed_df, allowMissingColumns=True
    ).groupBy("record_key")
    succeeded = col("succeeded")
    return grouped_by_key.agg(
        bool_or(succeeded).alias("has_record"),
        F.min(when(succeeded, _decision_rank())).alias("stored"),
    )


def _invalidate_superseded_records(
    attempted_df: DataFrame, captures: DataFrame, site: Site
) -> DataFrame:
    """Set ``has_record`` to false for keys whose stored record is superseded by an earlier success that arrived late."""
    joined_df = attempted_df.join(
        requests.resolve_attempts(captures, site), "record_key", "left"
    )
    is_superseded = (col("succeeded") & (_decision_rank() < col("stored"))).eqNullSafe(
        True
    )
    return joined_df.select(
        "record_key", (col("has_record") & ~is_superseded).alias("has_record")
    )


def _get_retry_keys(
    attempted_df: DataFrame, done_keys_df: DataFrame, retry: bool
) -> DataFrame:
    """Return attempted keys without a detail record: all of them if ``retry``, otherwise those since marked as recovered."""
    missing_df = attempted_df.filter("NOT has_record").select("record_key")
    return (
        missing_df
        if retry
        else missing_df.join(
            done_keys_df.filter("outcome = 'success'"), "record_key", "left_semi"
        )
    )


def enrich(
    worklist: DataFrame,
    captures: DataFrame,
    done: DataFrame,
    output: str,
    site: Site = DEFAULT_SITE,
    retry: bool = False,
    compress: bool = False,
) -> JobResult:
    """Process worklist keys not yet in ``done`` or ``output``. The result table contains all detail records.

    Failed keys recovered by ``retry_dead_letters`` also get a record. With ``retry``, so does any failed key that
    now has a successful capture, and an existing record is replaced if an earlier success has arrived late.
    In either case, only the key's partition of the exports and dead letters and its row in the done keys are rewritten.
    With ``compress``, the JSON Lines output is gzipped.
    """
    spark = worklist.sparkSession
    tables = DetailOutput(spark, output, compress)
    last_step = tables.outcomes.last_step()
    if last_step is not None:
        _publish_step(tables, done, last_step)
    journal_df = Store(spark, tables.outcomes.path, _DECISIONS).read()
    done_keys_df = done.unionByName(tables.done_keys.read())
    attempted_df = _get_attempted_keys(journal_df, done)
    if retry and last_step is not None:
        retry_keys_df = write_scratch_table(
            _get_retry_keys(
                _invalidate_superseded_records(attempted_df, captures, site),
                done_keys_df,
                retry,
            )
        )
    else:
        retry_keys_df = _get_retry_keys(attempted_df, done_keys_df, retry)
    completed_keys_df = (
        done_keys_df.select("record_key")
        .union(journal_df.select("record_key"))
        .join(retry_keys_df, "record_key", "left_anti")
    )
    pending_df = requests.get_pending_records(worklist, completed_keys_df, site)
    observation = Observation()
    pending_df = write_scratch_table(
        pending_df.observe(observation, count("*").alias("rows"))
    )

    retry_flags_df = retry_keys_df.withColumn("is_retry", lit(True))
    outcomes_df = _build_outcomes(
        pending_df, observation.get["rows"], captures, site
    ).join(retry_flags_df, "record_key", "left")
    outcomes_df = outcomes_df.filter("succeeded OR is_retry IS NULL")
    has_work = (
        last_step is None
        or not (outcomes_df := write_scratch_table(outcomes_df)).isEmpty()
    )
    if has_work:
        # Each task's outcomes form one export partition. The few that late retries are likely to supersede go to
        # a separate partition, so that correcting them does not rewrite all the others.
        partition_suffix = when(col("follows_failure"), "_1").otherwise("")
        partition_name = format_string(
            "%06d_%05d%s",
            lit(tables.outcomes.next_version()),
            spark_partition_id(),
            partition_suffix,
        )
        last_step = tables.outcomes.append(
            outcomes_df.withColumn(PARTITION_COLUMN, partition_name).drop(
                "follows_failure"
            )
        )
        _publish_step(tables, done, last_step)
    report = tables.progress.read().first().asDict() | (
        {} if has_work else {"processed_this_run": 0}
    )
    return finish_job(
        "detail step", _select_detail_records(_standing(tables, last_step)), report
    )


def _read_inputs(
    reader: InputReader, worklist: str, captures: str, done_keys: str | None
) -> tuple[DataFrame, ...]:
    return (
        reader.read(
            "worklist",
            worklist,
            schemas.DETAIL_WORKLIST,
            required=[],
            position="row_index",
        ),
        reader.read("captures", captures, schemas.DETAIL_CAPTURES),
        read_optional(reader.spark, done_keys, schemas.DONE_KEYS),
    )


def enrich_with_details(
    spark: SparkSession,
    worklist: str,
    captures: str,
    output: str,
    done_keys: str | None = None,
    site: Site = DEFAULT_SITE,
    retry: bool = False,
) -> JobResult:
    """Append a detail record or a dead letter for each pending worklist record that has been attempted."""
    reader = InputReader(spark, output)
    details_df, report = enrich(
        *_read_inputs(reader, worklist, captures, done_keys), output, site, retry
    )
    return JobResult(details_df, report | reader.report)


def route_dead_letters(
    spark: SparkSession,
    worklist: str,
    captures: str,
    output: str,
    done_keys: str | None = None,
    site: Site = DEFAULT_SITE,
) -> JobResult:
    """Split the attempted pending records into ``dead_letters`` and ``succeeded``, without parsing any pages."""
    reader = InputReader(spark, output)
    worklist_df, captures_df, done_keys_df = _read_inputs(
        reader, worklist, captures, done_keys
    )
    pending_df = requests.get_pending_records(worklist_df, done_keys_df, site).select(
        "record_key", *requests.identity(worklist_df, site)
    )
    outcomes_df = materialize(
        pending_df.join(requests.resolve_attempts(captures_df, site), "record_key")
    )
    dead_letters_df = _select_dead_letters(outcomes_df)
    n_dead_letters, n_succeeded = run_concurrently(
        spark,
        partial(publish, dead_letters_df, f"{output}/dead_letters", CSV_WITH_BOM),
        partial(
            publish,
            outcomes_df.filter("succeeded").drop("succeeded", "error"),
            f"{output}/succeeded",
        ),
    )
    report = {"dead_letters": n_dead_letters, "succeeded": n_succeeded}
    return finish_job("route dead letters", dead_letters_df, report | reader.report)


def retry_dead_letters(
    spark: SparkSession,
    done_keys: str,
    captures: str,
    output: str,
    site: Site = DEFAULT_SITE,
) -> JobResult:
    """Recheck failed keys against the captures, and write ``done_keys`` with recovered keys marked as successful.

    If the table already exists in ``output``, only changed keys are written.
    """
    resolved_df = requests.resolve_attempts(
        read_input(spark, captures, schemas.DETAIL_CAPTURES), site
    )
    updated_keys_df = materialize(
        requests.retry_failed_keys(
            read_input(spark, done_keys, schemas.DONE_KEYS), resolved_df
        )
    )
    retried_df = updated_keys_df.dropna(subset="retry_status").drop(
        "outcome", "done_at"
    )
    write_done_keys = partial(
        DetailOutput(spark, output).done_keys.make_equal, updated_keys_df
    )
    _, status_counts = run_concurrently(
        spark, write_done_keys, retried_df.groupBy("retry_status").count().collect
    )
    return finish_job("retry dead letters", retried_df, dict(status_counts))


def map_profile_columns(spark: SparkSession, details: str, output: str) -> JobResult:
    """Map detail records to the cleaned 37-column CSV for end users. The result table also keeps ``record_id`` if present."""
    reader = InputReader(spark, output)
    details_df = reader.read("details", details, schemas.DETAIL_RECORDS, required=[])
    mapped_df = map_profiles(
        details_df, [name for name in details_df.columns if name == "record_id"]
    )
    n_rows = publish(
        mapped_df.select(*OUTPUT_COLUMN_MAPPING),
        f"{output}/mapped_profiles",
        CSV_WITH_BOM,
    )
    return finish_job("map profiles", mapped_df, {"rows": n_rows} | reader.report)
