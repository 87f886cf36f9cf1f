"""The first occurrence of each license in crawl order, updated incrementally from the page journal.

Each journal step is compared with the stored first occurrences of only the licenses it touches. An added record
replaces the stored one if it comes earlier. If a step retracts a first occurrence, the capture that supersedes the page
nearly always contains that license again, and no other record can precede it. The rest of the crawl is scanned only for
licenses that no longer appear on their page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from rollbook.jobs.index import RECORD_ORDER, first_sightings
from rollbook.jobs.page_journal import CRAWL_ORDER, PageJournal, Revision
from rollbook.operators.crawl import index_records
from rollbook.operators.pruning import apply_bloom_filter
from rollbook.runtime import write_scratch_table
from rollbook.schemas import INT, LONG, TEXT, schema
from rollbook.sources.formats import PARTITION_COLUMN
from rollbook.sources.store import KeyedTable

FIRST_OCCURRENCES = schema(
    license=TEXT,
    run_month=TEXT,
    run_id=LONG,
    query_letter=TEXT,
    page=INT,
    pos=INT,
    name=TEXT,
    detail_url=TEXT,
    slice=TEXT,
)


def _occurrence_struct() -> Column:
    """Pack a record's fields, except the license, into a struct that sorts in crawl order."""
    return struct(*RECORD_ORDER, "name", "detail_url", PARTITION_COLUMN)


def _occurrence_page(occurrence: Column) -> Column:
    return struct(*(occurrence[name].alias(name) for name in CRAWL_ORDER))


class UniqueLicenses:
    """Table of first occurrences, stored at ``path`` and kept in sync with the crawl in ``journal``."""

    def __init__(self, journal: PageJournal, path: str):
        self.journal = journal
        self.rows = KeyedTable(
            journal.spark, path, FIRST_OCCURRENCES, ["license"], sorted_by="license"
        )

    def catch_up(self) -> DataFrame:
        """Apply all pending journal steps and return the table, with schema ``FIRST_OCCURRENCES``."""
        for revision in self.journal.revisions_owed_to([self.rows.store]):
            if revision.step:
                changes = self._changes(revision).select("license", "first.*")
                self.rows.update(changes, revision.step, deleted=isnull("page"))
            else:
                self.rows.update(
                    first_sightings(revision.records(PARTITION_COLUMN)), revision.step
                )
        return self.rows.read()

    def _changes(self, revision: Revision) -> DataFrame:
        """Return ``(license, first)`` for each first occurrence that a step changes. A null ``first`` marks a delete."""
        is_gone = col("is_gone")
        added = col("added")
        stored = col("stored")
        change_filters = {"added": ~is_gone, "withdrawn": is_gone}
        earliest_aggs = (
            F.min(when(condition, _occurrence_struct())).alias(name)
            for name, condition in change_filters.items()
        )
        delta = write_scratch_table(
            revision.records(PARTITION_COLUMN).groupBy("license").agg(*earliest_aggs)
        )
        existing = self.rows.look_up(delta, before=revision.step).select(
            "license", _occurrence_struct().alias("stored")
        )

        is_new_first = added.isNotNull() & (
            stored.isNull() | (_occurrence_page(added) <= _occurrence_page(stored))
        )
        affected = delta.join(existing, "license", "left").filter(
            is_new_first | (col("withdrawn") == stored)
        )
        changes = affected.filter(~added.eqNullSafe(stored)).select(
            "license", when(is_new_first, added).alias("first")
        )
        changes = write_scratch_table(changes)
        if (unresolved := changes.filter("first IS NULL").select("license")).isEmpty():
            return changes
        return changes.filter("first IS NOT NULL").union(
            self._search(unresolved, revision.step)
        )

    def _search(self, licenses: DataFrame, step: int) -> DataFrame:
        """Recompute ``(license, first)`` for ``licenses`` from the full crawl, up to and including ``step``."""
        records = apply_bloom_filter(
            index_records(self.journal.visits(before=step + 1), PARTITION_COLUMN),
            licenses,
            "license",
        )
        return licenses.join(
            records.groupBy("license").agg(F.min(_occurrence_struct()).alias("first")),
            "license",
            "left",
        )
