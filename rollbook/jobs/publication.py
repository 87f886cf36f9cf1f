"""Publish the registry's three CSV exports at stable paths, where external tools can read exactly the current rows."""

from functools import partial

from pyspark.sql import SparkSession

from rollbook.jobs import registry
from rollbook.jobs.page_journal import PageJournal, build_public_exports
from rollbook.jobs.result import JobResult, finish_job
from rollbook.operators import crawl
from rollbook.runtime import run_concurrently
from rollbook.site import DEFAULT_SITE, Site
from rollbook.sources.formats import CSV_WITH_BOM


def _apply_pending_steps(journal: PageJournal, output: str) -> None:
    """Apply each journal step that is missing from the raw index or the page log."""
    exports = build_public_exports(journal.spark, output).values()
    for revision in journal.revisions_owed_to([export.store for export in exports]):
        journal.export(revision, *exports)


def publish_exports(
    spark: SparkSession,
    listing_captures: str,
    detail_captures: str,
    output: str,
    site: Site = DEFAULT_SITE,
) -> JobResult:
    """Publish ``raw_index``, ``page_log`` and ``registry`` as CSV, each with its files named in ``current_files.txt``.

    The chain runs first, in the folder ``chain``, so nothing is published from a run that fails. A list changes in one
    step and old files stay, so a reader always gets one whole edition of an export. A late capture rewrites only its
    own slices of the three, and captures that were published before change nothing.
    """
    staging_dir = f"{output}/chain"
    journal = PageJournal(spark, f"{staging_dir}/index", crawl.REPAIR_CRAWL, site)
    result, registry_version = registry.run_registry_pipeline(
        spark,
        listing_captures,
        detail_captures,
        staging_dir,
        site,
        is_staging=True,
        journal=journal,
    )
    run_concurrently(
        spark,
        partial(_apply_pending_steps, journal, output),
        partial(registry_version.publish, f"{output}/registry", CSV_WITH_BOM),
    )
    return finish_job("publish exports", result.table, result.report)
