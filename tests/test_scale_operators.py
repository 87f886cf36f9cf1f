"""Test the scalable operators against their plain Spark or brute-force equivalents."""

import random
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lag,
    last,
    lit,
    nullif,
    row_number,
    sort_array,
    spark_partition_id,
    zeroifnull,
)

from rollbook.operators import similarity
from rollbook.operators.graph import connected_components
from rollbook.operators.ordering import Ordering, add_row_numbers
from rollbook.operators.similarity import jaccard_self_join, self_join_within_two_edits
from rollbook.operators.skew import many_to_many_join, salted_join
from tests.support import assert_same_rows, rows_of

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows share one key and time, with long runs of null values."""
    return spark.range(6000).selectExpr(
        "id",
        "if(id % 2 = 0, 50, pmod(hash(id), 100)) AS key",
        "if(id % 2 = 0, 0, id % 7) AS time",
        "if(id BETWEEN 1000 AND 5000, NULL, pmod(hash(id, 1), 10000)) AS value",
    )


def largest_partition_fraction(df):
    sizes = [
        row["count"]
        for row in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    left = skewed.withColumn("key", nullif("key", lit(3)))
    right = spark.range(160).selectExpr("int(id DIV 2) AS key", "id AS payload")
    assert_same_rows(
        salted_join(left, right, ["key"], how, rows_per_part=30),
        left.join(right, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(skewed):
    key_counts = skewed.groupBy("key").count()
    assert largest_partition_fraction(skewed.join(key_counts, "key")) > 0.5
    assert (
        largest_partition_fraction(
            salted_join(skewed, key_counts, ["key"], rows_per_part=100)
        )
        < 0.25
    )


def test_many_to_many_join_matches_plain_join_without_partition_skew(skewed):
    left, right = (
        skewed.filter("id < 600").select("key", col("id").alias(name)) for name in "ab"
    )
    pairs = many_to_many_join(left, right, ["key"], rows_per_part=10)
    assert_same_rows(pairs, left.join(right, "key"))
    assert largest_partition_fraction(pairs) < 0.3


def test_sliced_ordering_matches_window_partitioned_by_key(skewed):
    ordering = Ordering(["key"], ["time", "id"])
    value = col("value")
    df = ordering.slice(skewed)
    df = ordering.last_before(df, "previous", ["value"])
    df = ordering.last_before(df, "known", ["value"], among=value.isNotNull())
    df = ordering.sum_before(ordering.max_before(df, "highest", value), "total", value)

    window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select(
        "id",
        lag("id").over(window),
        last(value, ignorenulls=True).over(preceding_window),
        F.max(value).over(preceding_window),
        zeroifnull(F.sum(value).over(preceding_window)),
    )
    assert_same_rows(
        df.select("id", "previous.id", "known.value", "highest", "total").toDF(
            *"abcde"
        ),
        expected.toDF(*"abcde"),
    )


def test_sliced_ordering_avoids_large_window_partitions(skewed):
    window_sizes = (
        Ordering(["key"], ["time", "id"]).slice(skewed).groupBy("_slice", "key").count()
    )
    assert window_sizes.agg(F.max("count")).first()[0] < skewed.count() / 5


def test_rows_are_numbered_without_gaps(skewed):
    expected = skewed.withColumn(
        "no", row_number().over(Window.orderBy("key", "id")) - 1
    )
    numbered = add_row_numbers(skewed, ["key", "id"], "no")
    assert_same_rows(numbered, expected)
    assert largest_partition_fraction(numbered) < 0.25


def test_connected_components_handles_long_chain_large_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(3000)] + [
        (10**6, 10**6 + leaf) for leaf in range(25_000)
    ]
    edges += [(-rng.randint(1, 500), -rng.randint(1, 500)) for _ in range(300)] * 2
    component_by_node = {}
    for src, dst in edges:
        if src != dst:
            larger, smaller = sorted(
                (component_by_node.setdefault(node, {node}) for node in (src, dst)),
                key=len,
                reverse=True,
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))

    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long"), col("a"), col("b"), 1000
    )
    actual = [
        sorted(row["nodes"])
        for row in rows_of(
            labels.groupBy("component").agg(collect_list("node").alias("nodes"))
        )
    ]
    assert sorted(actual) == sorted(
        map(sorted, {id(nodes): nodes for nodes in component_by_node.values()}.values())
    )


def edit_distance(source, target):
    costs = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def mutate(rng, text):
    position = rng.randint(0, len(text))
    return (
        text[:position]
        + rng.choice(["", *"ab\U0001f600"])
        + text[position + rng.randrange(2) :]
    )


@pytest.mark.parametrize("segments", [3, 6])
def test_every_pair_within_two_edits_is_found(spark, segments):
    rng = random.Random(segments)
    groups = [
        {
            "".join(letters)
            for size in range(6)
            for letters in product("ab", repeat=size)
        }
    ]
    for length in range(1, 32):
        variants = ["".join(rng.choices("abé", k=length))]
        for _ in range(40):
            variants.append(mutate(rng, rng.choice(variants[:8])))
        groups.append(set(variants))
    expected = [
        {"group": group, "pair": sorted(pair), "distance": distance}
        for group, texts in enumerate(groups)
        for pair in combinations(texts, 2)
        if (distance := edit_distance(*pair)) <= 2
    ]
    df = spark.createDataFrame(
        [(group, text) for group, texts in enumerate(groups) for text in texts],
        ["group", "text"],
    )
    pairs = self_join_within_two_edits(df, ["group"], segments)
    assert_same_rows(
        pairs.select(
            "group", sort_array(array("text_a", "text_b")).alias("pair"), "distance"
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_every_pair_of_similar_sets_is_found(spark, threshold):
    rng, token_sets = random.Random(0), [set(), set()]
    for size in [1, 2, 3, 5, 10, 40, 140, 160, 180, 400]:
        tokens = rng.sample(range(2 * size + 2), size)
        token_sets += [
            set(rng.sample(tokens, rng.randint(size * 3 // 4, size)))
            | set(rng.sample(range(9), rng.randrange(2)))
            for _ in range(25)
        ]
    expected = [
        {
            "id_a": id_a,
            "id_b": id_b,
            "similarity": len(set_a & set_b) / len(set_a | set_b),
        }
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(token_sets), 2)
        if set_a and len(set_a & set_b) >= threshold * len(set_a | set_b)
    ]
    df = spark.createDataFrame(
        [(i, list(map(str, tokens))) for i, tokens in enumerate(token_sets)],
        "id long, tokens array<string>",
    )
    assert_same_rows(jaccard_self_join(df, threshold), expected)


def test_jaccard_self_join_does_not_materialize_false_positive_candidates(
    spark, monkeypatch
):
    rng = random.Random(0)
    materialized = []
    materialize = similarity.materialize
    token_sets = [
        [f"x{i % 6}", f"y{i % 6}", *map(str, rng.sample(range(60), 25))]
        for i in range(600)
    ]
    input_df = spark.createDataFrame(
        list(enumerate([*token_sets, token_sets[0][:-1]])),
        "id long, tokens array<string>",
    )
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    assert_same_rows(
        jaccard_self_join(input_df, Fraction(4, 5)),
        [{"id_a": 0, "id_b": 600, "similarity": 26 / 27}],
    )
    assert max(table.count() for table in materialized) <= input_df.count()


def test_broadcast_size_limits_do_not_change_results(spark, skewed, monkeypatch):
    monkeypatch.setattr("rollbook.operators.skew._MAX_HOT_KEYS", 2)
    monkeypatch.setattr("rollbook.operators.similarity._MAX_RANKED_TOKENS", 5)
    key_counts = skewed.groupBy("key").count()
    assert_same_rows(
        salted_join(skewed, key_counts, ["key"], rows_per_part=10),
        skewed.join(key_counts, "key"),
    )
    test_every_pair_of_similar_sets_is_found(spark, Fraction(4, 5))
