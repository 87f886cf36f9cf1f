import math
from collections import Counter
from functools import reduce
from itertools import accumulate, count
from struct import pack

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from rollbook.llm import queries
from rollbook.llm.mixing import mix_sources, poisson_quantile, repetition_rates
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import load, rows_of


def quantile(mean, probability):
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return (
        next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
        if mean
        else 0
    )


def chained_hash(*values):
    """Return Spark's multi-column ``xxhash64`` of the byte-encoded values as an unsigned integer."""
    return reduce(lambda seed, value: xxh64_intdigest(value, seed), values, 42)


def test_rates_copies_and_order_match_reference_implementation(spark, small_dir):
    docs = load(small_dir, "documents")
    source_sizes = Counter()
    copies = []
    for row in docs:
        source_sizes[row["source"]] += len(row["text"])
    for row in docs:
        size = source_sizes[row["source"]]
        rate = (
            math.sqrt(size)
            / sum(map(math.sqrt, source_sizes.values()))
            * source_sizes.total()
            / size
        )
        row_hash = chained_hash(
            pack("<i", 0), pack("<q", row["doc_id"]), row["text"].encode()
        )
        for copy_no in range(quantile(rate, (row_hash >> 11) / 2**53)):
            copies.append(
                (
                    chained_hash(pack("<Q", row_hash), pack("<q", copy_no)) ^ 2**63,
                    row["doc_id"],
                    copy_no,
                    rate,
                )
            )
    actual = [
        (row["doc_id"], row["copy_no"], row["rate"])
        for row in rows_of(queries.source_mix(spark, small_dir))
    ]
    assert actual == [
        (doc_id, copy_no, pytest.approx(rate))
        for _, doc_id, copy_no, rate in sorted(copies)
    ]


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (mean, probability)
        for mean in (0.0, 0.01, 1.0, 7.5, 900.0, 1e5)
        for probability in (1e-6, 0.3, 0.5, 0.97, 0.999999)
    ]
    df = spark.createDataFrame(cases, "mean double, level double")
    actual = df.select(poisson_quantile(col("mean"), col("level"))).collect()
    assert [row[0] for row in actual] == [quantile(*case) for case in cases]


def test_source_proportions_match_weights_regardless_of_partitioning(
    spark, like_a_cluster
):
    source_sizes = {"hot": 3000, None: 500, "tiny": 4, "unnamed": 100}
    rows = [
        (f"{source}-{n}".ljust(20), "aa", source)
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    docs = documents(spark, [(n, *row) for n, row in enumerate(rows)])
    weights = {"hot": 1, None: 2, "tiny": 1, "absent": 5}
    mixed = rows_of(mix_sources(docs, weights, epochs=3))

    source_counts = Counter(row["source"] for row in mixed)
    assert source_counts == pytest.approx(
        {"hot": 2703, None: 5406, "tiny": 2703}, rel=0.06
    )
    head_counts = Counter(row["source"] for row in mixed[:1000])
    assert head_counts == pytest.approx({"hot": 250, None: 500, "tiny": 250}, rel=0.2)
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert all(
        row["copy_no"] < row["n_copies"] == copy_counts[row["doc_id"]] for row in mixed
    )
    assert rows_of(mix_sources(docs.repartition(5), weights, epochs=3)) == mixed


def test_source_mix_end_to_end(spark, data_dir, assert_native):
    result = queries.source_mix(spark, data_dir)
    mixed = rows_of(result)
    docs_by_id = {row["doc_id"]: row for row in load(data_dir, "documents")}
    assert all(docs_by_id[row["doc_id"]].items() <= row.items() for row in mixed)
    assert len(mixed) == pytest.approx(len(docs_by_id), rel=0.15)
    assert [row["shuffle_key"] for row in mixed] == sorted(
        row["shuffle_key"] for row in mixed
    )
    assert_native(result)


def test_edge_case_rows(spark):
    rows = [
        (None, "text", None, None),
        (1, None, None, "blank"),
        (2, "", None, "blank"),
        (3, random_text(0, 50_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, "twice"), (4, "twice")]),
        "row",
        "draw",
        "origin",
        "rate",
    )
    mixed = rows_of(mix_sources(docs, epochs=20))
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert copy_counts.keys() == {None, 3, 4}
    assert all(
        copy_counts[4] == 2 * row["n_copies"] for row in mixed if row["doc_id"] == 4
    )
    assert {(row["row"], row["draw"], row["rate"]) for row in mixed} == {
        ("theirs", "theirs", 20.0)
    }


def test_empty_table_and_negative_weights(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="negative"):
        repetition_rates(documents(spark, []), {"a": -1})
