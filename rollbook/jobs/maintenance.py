"""Maintenance jobs for the long-lived tables: snapshots, profiles, profile history and run summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rollbook import schemas
from rollbook.jobs.result import JobResult, finish_job
from rollbook.operators import affiliations, history, presence, snapshots
from rollbook.operators.columns import nulls_to_empty
from rollbook.runtime import run_concurrently, write_scratch_table
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.snapshots import SnapshotTable
from rollbook.sources.store import KeyedTable, Store, publish_tables
from rollbook.sources.tables import InputReader, read_optional


def _upsert(
    reader: InputReader,
    index: str,
    name: str,
    schema: StructType,
    keys: Sequence[str],
    seed_path: str | None = None,
) -> JobResult:
    """Upsert a feed into a snapshot, reading and writing only the months present in the feed."""
    table = SnapshotTable(reader.spark, f"{reader.output}/{name}", schema, keys)
    required = [*keys, "name", "detail_url", "seen_at"]
    feed = nulls_to_empty(
        reader.read("index", index, schemas.INDEX_AZ, required=required, position="seq")
    )
    is_new = not table.exists()
    seed = read_optional(reader.spark, seed_path if is_new else None, schema)
    table.overwrite(snapshots.build_snapshot(feed, keys, snapshots.FEED_ORDER), seed)
    return finish_job("upsert", table.read(), {"created": is_new} | reader.report)


def upsert_snapshot(
    spark: SparkSession, index: str, output: str, stored_snapshot: str | None = None
) -> JobResult:
    """Upsert a raw index feed into ``snapshot``, keyed by month and license; the last write wins.

    If the snapshot does not exist yet, it is seeded from ``stored_snapshot``.
    """
    return _upsert(
        InputReader(spark, output),
        index,
        "snapshot",
        schemas.SNAPSHOT,
        snapshots.LICENSE_KEY,
        stored_snapshot,
    )


def upsert_sightings(spark: SparkSession, index: str, output: str) -> JobResult:
    """Upsert a raw index feed into ``routes``, keyed by month, license, search letter and link."""
    return _upsert(
        InputReader(spark, output), index, "routes", schemas.ROUTES, snapshots.ROUTE_KEY
    )


def _profiles_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/profiles",
        history.PROFILES_SCHEMA,
        ["license"],
        sorted_by="license",
    )


def track_profile_changes(spark: SparkSession, details: str, output: str) -> JobResult:
    """Sync ``profiles`` with each license's current profile, its hash, and when it was seen and last changed."""
    reader = InputReader(spark, output)
    table = _profiles_table(spark, output)
    table.make_equal(
        history.build_profile_state(
            reader.read("details", details, schemas.DETAIL_RECORDS)
        )
    )
    profiles = table.read()
    return finish_job(
        "track profiles", profiles, {"profiles": profiles.count()} | reader.report
    )


def _quarantine_rejected_fetches(fetches: DataFrame, path: str) -> int:
    """Append rejected fetches not yet in the table at ``path``. Return the rejected count, including known ones."""
    rejected = fetches.filter("reason IS NOT NULL").select(
        "record_key", "capture_id", "license", "reason"
    )
    store = Store(fetches.sparkSession, path, rejected.schema)
    newly_rejected = rejected.join(store.read(), "capture_id", "left_anti").select(
        rejected.columns
    )
    if not (store.exists() and newly_rejected.isEmpty()):
        store.append(newly_rejected)
    return rejected.count()


def refresh_profiles(
    spark: SparkSession,
    captures: str,
    output: str,
    details: str | None = None,
    site: Site = DEFAULT_SITE,
) -> JobResult:
    """Upsert newly captured profile pages into ``profiles``, seeding it from the detail records if it does not exist.

    Only the fetched licenses are looked up and written. Pages that show an error or a different license are appended
    to ``refused_pages``. The result table contains every license, with its ``outcome``.
    """
    reader = InputReader(spark, output)
    table = _profiles_table(spark, output)
    pages = reader.read("captures", captures, schemas.DETAIL_CAPTURES)

    def read_or_seed() -> DataFrame:
        if not table.exists():
            table.update(
                history.build_profile_state(
                    read_optional(spark, details, schemas.DETAIL_RECORDS)
                )
            )
        return table.read()

    existing, fetches = run_concurrently(
        spark,
        read_or_seed,
        lambda: write_scratch_table(history.captures_to_fetches(pages, site)),
    )
    accepted = fetches.filter("reason IS NULL")
    upserts, n_rejected = run_concurrently(
        spark,
        lambda: write_scratch_table(
            history.compute_profile_upserts(table.look_up(accepted), accepted)
        ),
        lambda: _quarantine_rejected_fetches(fetches, f"{output}/refused_pages"),
    )
    if counts := dict(upserts.groupBy("outcome").count().collect()):
        table.update(upserts)
    not_refreshed = existing.join(upserts, "license", "left_anti").withColumn(
        "outcome", lit("not_refreshed")
    )
    report = {
        "new_profiles": counts.get("new", 0),
        "updated_profiles": counts.get("changed", 0),
    }
    report |= {"refused_pages": n_rejected} | reader.report
    return finish_job("refresh profiles", upserts.unionByName(not_refreshed), report)


def profile_versions(spark: SparkSession, details: str, output: str) -> JobResult:
    """Write ``profile_versions``: every version of every profile with its validity interval (SCD Type 2)."""
    reader = InputReader(spark, output)
    records = reader.read("details", details, schemas.DETAIL_RECORDS)
    versions, counts = publish_tables(
        output, profile_versions=history.profile_versions(records)
    )
    return finish_job("profile versions", versions, counts | reader.report)


def affiliation_history(
    spark: SparkSession,
    details: str,
    captures: str,
    output: str,
    site: Site = DEFAULT_SITE,
) -> JobResult:
    """Write ``affiliation_history``: affiliation periods per license and place, from old records and new profile pages.

    Fetches with truncated text would incorrectly close ongoing periods, so they are excluded and counted.
    """
    reader = InputReader(spark, output)
    records = reader.read("details", details, schemas.DETAIL_RECORDS)
    pages = reader.read("captures", captures, schemas.DETAIL_CAPTURES)
    fetches = write_scratch_table(
        affiliations.extract_places_per_fetch(records, pages, site)
    )
    periods, counts = publish_tables(
        output, affiliation_history=affiliations.build_affiliation_periods(fetches)
    )
    counts["fetches_cut_short"] = fetches.filter("places IS NULL").count()
    return finish_job("affiliation history", periods, counts | reader.report)


def run_summary(
    spark: SparkSession, index: str, details: str, output: str
) -> JobResult:
    """Write ``runs``: each month's crawl time range and counts of licenses, new licenses and changed profiles."""
    reader = InputReader(spark, output)
    index_records = reader.read(
        "index", index, schemas.INDEX_AZ, required=["run_month", "license", "seen_at"]
    )
    monthly_runs = presence.summarize_monthly_runs(index_records)
    updates = history.updates_per_month(
        reader.read("details", details, schemas.DETAIL_RECORDS)
    )
    runs = monthly_runs.join(updates, "run_month", "left").fillna(
        0, ["updated_profiles"]
    )
    runs, counts = publish_tables(output, runs=runs)
    return finish_job("run summary", runs, counts | reader.report)
