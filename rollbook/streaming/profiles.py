"""Maintain one profile or dead letter per record key from a stream of profile captures."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from rollbook import filesystem
from rollbook.operators import requests
from rollbook.operators.profiles import profile_struct, profile_columns
from rollbook.runtime import run_concurrently, new_scratch_dir, write_scratch_table
from rollbook.schemas import DONE_KEYS, INT, LONG, TEXT, TIME, schema
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.store import KeyedTable, Store
from rollbook.sources.tables import read_optional
from rollbook.streaming.batches import run_batches

DEAD_LETTERS = schema(record_key=TEXT, capture_id=LONG, error=TEXT)
PROCESSED_KEYS = schema(
    record_key=TEXT, outcome=TEXT, done_at=TIME, attempt=INT, capture_id=LONG
)
COUNTERS = schema(total_processed=LONG, total_success=LONG, total_failed=LONG)


def _get_sorted_key_table(done_keys_df: DataFrame, base_dir: str) -> KeyedTable:
    """Return the distinct keys as a table sorted for data skipping, rebuilt only when the input files change."""
    spark = done_keys_df.sparkSession
    keys_df = done_keys_df.select("record_key").dropna().distinct()
    path = (
        f"{base_dir}/{filesystem.fingerprint(spark, files)}"
        if (files := done_keys_df.inputFiles())
        else new_scratch_dir(spark)
    )
    table = KeyedTable(
        spark, path, keys_df.schema, ["record_key"], sorted_by="record_key"
    )
    if not table.exists():
        table.update(keys_df)
    return table


class ProfileTables:
    """Output tables of the profile stream and their micro-batch update logic.

    Each batch looks up its keys in two tables: the keys to skip and the keys this stream has already processed. Both
    are sorted by key, so only the relevant key ranges are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        done_keys_df: DataFrame,
        site: Site = DEFAULT_SITE,
    ):
        self.spark = spark
        self.site = site
        self.profile = profile_struct(site)
        self.skipped = _get_sorted_key_table(done_keys_df, f"{output}/skipped_keys")
        profile_schema = schema(
            record_key=TEXT,
            capture_id=LONG,
            **dict.fromkeys(profile_columns(site), TEXT),
        )
        self.profiles = KeyedTable(
            spark, f"{output}/profiles", profile_schema, ["record_key"]
        )
        self.dead_letters = KeyedTable(
            spark, f"{output}/dead_letters", DEAD_LETTERS, ["record_key"]
        )
        self.done_keys = KeyedTable(
            spark,
            f"{output}/done_keys",
            PROCESSED_KEYS,
            ["record_key"],
            sorted_by="record_key",
        )
        self.counters = Store(spark, f"{output}/counters", COUNTERS)

    def _improvements(self, captures: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's responses whose key is new or that outrank the stored attempt for their key."""
        succeeded = (col("outcome") == "success").alias("succeeded")
        stored_attempt = struct(
            succeeded, col("done_at").alias("captured_at"), "attempt", "capture_id"
        )
        responses_df = write_scratch_table(
            requests.answers(captures, self.profile, self.site)
        )
        skipped_df = self.skipped.look_up(responses_df)
        existing_df = self.done_keys.look_up(responses_df, before=batch_id).select(
            "record_key", stored_attempt.alias("stored")
        )
        candidates_df = responses_df.join(skipped_df, "record_key", "left_anti").join(
            existing_df, "record_key", "left"
        )
        rank = requests.attempt_rank(
            struct("succeeded", "captured_at", "attempt", "capture_id")
        )
        changes_df = candidates_df.filter(
            col("stored").isNull() | (rank < requests.attempt_rank(col("stored")))
        )
        return changes_df.select("*", "found.*").drop("found")

    def _new_totals(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        processed_delta = col("stored").isNull().cast("int")
        success_delta = col("succeeded").cast("int") - col(
            "stored.succeeded"
        ).eqNullSafe(True).cast("int")
        counts_df = self.counters.read(before=batch_id).union(
            changes_df.select(
                processed_delta, success_delta, processed_delta - success_delta
            )
        )
        return counts_df.agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in COUNTERS.names)
        )

    def apply(self, captures: DataFrame, batch_id: int) -> None:
        changes_df = write_scratch_table(self._improvements(captures, batch_id))
        succeeded = col("succeeded")
        processed_df = changes_df.withColumns(
            {
                "outcome": requests.outcome_label(succeeded),
                "done_at": col("captured_at"),
            }
        )
        affects_dead_letters = ~succeeded | ~col("stored.succeeded")
        run_concurrently(
            self.spark,
            partial(self.profiles.update, changes_df.filter(succeeded), batch_id),
            partial(
                self.dead_letters.update,
                changes_df.filter(affects_dead_letters),
                batch_id,
                deleted=succeeded,
            ),
            partial(self.done_keys.update, processed_df, batch_id),
            partial(
                self.counters.replace, self._new_totals(changes_df, batch_id), batch_id
            ),
        )

    def outcomes(self) -> DataFrame:
        """Return the union of profiles and dead letters, distinguished by the ``succeeded`` column."""
        profiles_df = self.profiles.read().withColumn("succeeded", lit(True))
        dead_letters_df = self.dead_letters.read().withColumn("succeeded", lit(False))
        return profiles_df.unionByName(
            dead_letters_df, allowMissingColumns=True
        ).fillna("")


def stream_profiles_once(
    captures: DataFrame,
    output: str,
    done_keys: str | None = None,
    every: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Maintain ``profiles``, ``dead_letters``, ``done_keys`` and ``counters``; a success replaces a dead letter.

    Keys in the ``done_keys`` input were processed elsewhere and are skipped.
    """
    spark = captures.sparkSession
    tables = ProfileTables(
        spark, output, read_optional(spark, done_keys, DONE_KEYS), site
    )
    run_batches(captures, output, tables.apply, every)
    return tables.outcomes()
