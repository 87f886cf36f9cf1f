"""Mix sources to target weights using Poisson resampling.

A source's repetition rate is its share of the budget divided by its size. Each document's copy count is drawn
from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of the document. Mixing therefore
needs no ranking within a source, and is deterministic across partitionings and retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.llm.columns import fields, restore_column_names, alias_by_position
from rollbook.operators.skew import salted_join
from rollbook.runtime import get_shuffle_partitions, write_scratch_table

ADDED_COLUMNS = ("rate", "n_copies", "copy_no", "shuffle_key")

_COPIES_PER_CHUNK = 256


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return n_docs, size in characters, target share and the required repetition rate for each source in ``docs``.

    Shares are proportional to ``weights`` (unlisted sources get 0), or to ``size ** exponent`` if no weights are
    given. The total budget is ``epochs`` times the corpus size. Null is treated as a regular source. A source with
    no text cannot fill a share and gets rate 0.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("Weights and epochs must not be negative")
    size = col("size")
    if weights is None:
        weight = F.pow(size, exponent)
    else:
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        weight = coalesce(*cases, lit(0.0)) / (sum(weights.values()) or 1)
    # Decimal sums are independent of addition order, so reruns produce identical rates.
    weight = when(size > 0, weight).otherwise(0).cast("decimal(38, 15)")

    agg_exprs = F.count("*").alias("n_docs"), zeroifnull(F.sum(length("text"))).alias(
        "size"
    )
    sources = write_scratch_table(
        docs.groupBy("source").agg(*agg_exprs).withColumn("weight", weight)
    )
    total_size, total_weight = sources.agg(
        zeroifnull(F.sum(size)), F.sum("weight")
    ).first()
    share = col("weight").cast("double") / float(total_weight or 1)
    rate = zeroifnull(try_divide(share * float(epochs * total_size), size))
    return sources.select(
        "source", "n_docs", "size", share.alias("share"), rate.alias("rate")
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``, which must be in [0, 1).

    Terms are computed relative to the lowest count within ten standard deviations, so a large mean does not
    underflow and costs only O(sqrt(mean)). The probability mass outside that range is below double precision.
    """
    radius = 10 * sqrt(mean) + 20
    min_count = greatest(floor(mean - radius), lit(0))
    counts = sequence(min_count, ceil(mean + radius))

    def add_term(acc: Column, count: Column) -> Column:
        mass = acc["mass"] + acc["term"]
        n_below = acc["below"] + (mass <= acc["limit"]).cast("int")
        return fields(
            term=acc["term"] * mean / (count + 1),
            mass=mass,
            below=n_below,
            limit=acc["limit"],
        )

    def accumulate_mass(limit: Column) -> Column:
        return aggregate(
            counts,
            fields(term=lit(1.0), mass=lit(0.0), below=lit(0), limit=limit),
            add_term,
        )

    total_mass = accumulate_mass(lit(0.0))["mass"]
    return min_count + accumulate_mass(probability * total_mass)["below"]


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")


def _shuffle_key() -> Column:
    return xxhash64("draw", "copy_no")


def _explode_copies(with_counts: DataFrame, max_rate: float) -> DataFrame:
    """Explode to one row per copy. High-rate documents are chunked and repartitioned first to avoid task skew."""
    n_copies = col("n_copies")

    def explode_chunks(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "first_copy",
            explode(sequence(lit(0), n_copies - 1, lit(_COPIES_PER_CHUNK))),
        )

    if max_rate > _COPIES_PER_CHUNK:
        skewed = explode_chunks(
            with_counts.filter((col("rate") > _COPIES_PER_CHUNK) & (n_copies > 0))
        )
        balanced = skewed.repartition(
            get_shuffle_partitions(with_counts.sparkSession), "draw", "first_copy"
        )
        chunks = explode_chunks(
            with_counts.filter((col("rate") <= _COPIES_PER_CHUNK) & (n_copies > 0))
        ).unionByName(balanced)
    else:
        chunks = explode_chunks(with_counts.filter(n_copies > 0))
    last_copy = least(col("first_copy") + _COPIES_PER_CHUNK, n_copies) - 1
    return chunks.withColumn("copy_no", explode(sequence("first_copy", last_copy)))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    added: Sequence[str] = ADDED_COLUMNS,
) -> DataFrame:
    """Resample ``docs`` (doc_id, text, source) to the shares from ``repetition_rates`` and shuffle globally.

    Each copy keeps all input columns and gains those in ``added``: by default rate, n_copies, copy_no (zero-based)
    and shuffle_key. These replace input columns of the same name. The result is sorted by shuffle_key. Shares are met
    in expectation.

    A row's sample depends on the seed, its id and its full text, any of which may be null or empty. Duplicate rows
    therefore get the same number of copies and the same shuffle keys. Empty input returns an empty result.
    """
    rates = repetition_rates(docs, weights, exponent, epochs).select(
        struct("source").alias("origin"), "rate"
    )
    rows = docs.select(
        *alias_by_position(docs),
        struct("source").alias("origin"),
        _sampling_hash(seed).alias("draw")
    )
    uniform_sample = shiftrightunsigned("draw", 11) / 2.0**53
    with_rates = salted_join(rows, rates, ["origin"], salt_by=["draw"])
    with_counts = with_rates.withColumn(
        "n_copies", poisson_quantile(col("rate"), uniform_sample)
    )

    copies = _explode_copies(
        with_counts, rates.agg(zeroifnull(F.max("rate"))).first()[0]
    )
    shuffled = copies.withColumn("shuffle_key", _shuffle_key()).orderBy("shuffle_key")
    return shuffled.select(*restore_column_names(docs, without=added), *added)


def collapse_copies(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """Deduplicate a mix to one ``(doc_id, text, copies)`` row per document, so expensive work runs only once.

    ``copies`` holds the sampling hash and copy count that ``expand_copies`` needs to restore the copies.
    """
    copy_counts = mixed.groupBy("doc_id", "text").count()
    return copy_counts.select(
        "doc_id", "text", array(_sampling_hash(seed), "count").alias("copies")
    )


def expand_copies(collapsed: DataFrame) -> DataFrame:
    """Restore one row per copy, with the copy_no and shuffle_key from ``mix_sources``, sorted by shuffle_key.

    The keys are uniformly distributed hashes, so equal-width ranges give balanced partitions without sampling.
    """
    n_partitions = get_shuffle_partitions(collapsed.sparkSession)
    rows = collapsed.withColumn("draw", get("copies", 0))
    rows = rows.withColumn("copy_no", explode(sequence(lit(0), get("copies", 1) - 1)))
    partition_id = shiftright(
        (shiftright("shuffle_key", 32) + 2**31) * n_partitions, 32
    ).cast("int")
    keyed = rows.withColumn("shuffle_key", _shuffle_key()).drop("copies", "draw")
    return keyed.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
