"""Compare each document with the one with the next lower id, e.g. to detect repeated content in a crawl or feed.

Documents are range-partitioned by id to avoid a single-task global sort, and each text is fingerprinted once.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_percentile,
    array,
    col,
    desc,
    expr,
    get,
    inline,
    lag,
    length,
    lit,
    sha2,
    split,
    when,
    xxhash64,
)

from rollbook.functions.text import or_empty
from rollbook.llm.columns import fields
from rollbook.llm.fingerprints import fingerprint_documents, fingerprint_similarity
from rollbook.runtime import get_shuffle_partitions

_SLICES_PER_PARTITION = 8


def _slice_number(bounds: list[int]) -> Column:
    """Count the sorted bounds that are less than the row's id, using binary search."""
    bounds_array = split(lit(",".join(map(str, bounds))), ",").cast("array<long>")
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(bounds_array, count + step - 1) < col("doc_id"), count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def _range_partition_with_overlap(docs: DataFrame) -> DataFrame:
    """Range-partition by id, copying each range's last document into the next (``is_guest``), with wraparound."""
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_slices = _SLICES_PER_PARTITION * n_partitions
    probabilities = expr(
        f"array({', '.join(f'{i / n_slices}D' for i in range(1, n_slices))})"
    )
    quantiles, max_id = docs.agg(
        approx_percentile("doc_id", probabilities), F.max("doc_id")
    ).first()
    # Quantiles are computed as doubles and can lose precision, so snap each one to an existing id.
    approx_slices = docs.groupBy(
        _slice_number(sorted({*(quantiles or ()), max_id or 0})).alias("slice")
    )
    bounds = sorted(
        row[1] for row in approx_slices.agg(F.max("doc_id")).dropna().collect()
    ) or [0]

    primary = fields(slice=col("home"), is_guest=lit(False))
    overlap = fields(slice=(col("home") + 1) % len(bounds), is_guest=lit(True))
    is_last = expr(f"doc_id IN ({', '.join(f'{bound}L' for bound in bounds)})")
    assignments = when(is_last, array(primary, overlap)).otherwise(array(primary))
    with_slices = docs.withColumn("home", _slice_number(bounds)).select(
        "doc_id", "text", inline(assignments)
    )
    return with_slices.repartition(n_partitions, "slice")


def _slice_window() -> WindowSpec:
    return Window.partitionBy("slice").orderBy(desc("is_guest"), "doc_id", "text_hash")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return doc_id, text and next_text for ``docs``, partitioned for ``compare_with_edits``.

    Callers may add columns but must not repartition or reorder the rows.

    The next document is the one with the next lower id, wrapping from the lowest id to the highest. Rows with the same
    id are ordered by text hash. Null text is treated as empty, rows with a null id are dropped because they cannot be
    ordered, and other columns are ignored.
    """
    texts = _range_partition_with_overlap(
        docs.filter("doc_id IS NOT NULL").select(
            "doc_id", or_empty("text").alias("text")
        )
    )
    return texts.withColumn("text_hash", xxhash64("text")).withColumn(
        "next_text", lag("text").over(_slice_window())
    )


def compare_with_edits(paired: DataFrame) -> DataFrame:
    """Compute each text's similarity to its edited version and to the next document.

    ``paired`` is the output of ``with_next_text`` with an added ``edited`` column.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next for each original
    row. Texts are not truncated, a null edit is treated as empty, and empty input returns an empty result.
    """
    texts = paired.withColumn("edited", or_empty("edited"))
    fingerprinted = fingerprint_documents(
        fingerprint_documents(texts), "edited", "edited_fingerprint"
    )
    digests = fingerprinted.withColumns(
        {"n_chars": length("text").cast("long"), "edited_sha256": sha2("edited", 256)}
    )
    next_fingerprint = lag("fingerprint").over(_slice_window())
    with_next = digests.drop("text", "next_text", "edited").withColumn(
        "next_fingerprint", next_fingerprint
    )
    return with_next.filter(~col("is_guest")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
            "near_edited"
        ),
        fingerprint_similarity("fingerprint", "next_fingerprint").alias("near_next"),
    )
