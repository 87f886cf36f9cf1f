import random
from itertools import combinations

import pytest

from rollbook.llm import near_duplicates, queries
from rollbook.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from rollbook.llm.shingles import (
    compute_half_keys,
    make_hash_multipliers,
    find_edges_from_pivot,
    shingle_set,
)
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, load


def brute_force_near_duplicates(texts, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(filter(shingles.get, shingles), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if 100 * min_size >= threshold_pct * max_size and (100 + threshold_pct) * len(
            shingles[a] & shingles[b]
        ) >= threshold_pct * (min_size + max_size):
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    component_ids = {n: min(members) for n, members in components.items()}
    return [
        {
            "doc_id": n,
            "n_shingles": len(shingles[n]),
            "component_id": component_ids[n],
            "kept": n == component_ids[n],
        }
        for n in shingles
    ]


def test_sample_documents_match_brute_force(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in load(data_dir, "documents")}
    assert_same_rows(
        queries.near_duplicate_groups(spark, data_dir),
        brute_force_near_duplicates(texts, 85),
    )


def test_large_components_near_threshold_match_brute_force(spark, like_a_cluster):
    rng, texts = random.Random(0), []

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"x{rng.random()}"
        return words

    base = chain = random_text(0, 120).split()
    for _ in range(60):
        variant = apply_random_edits(base, rng.randint(0, 4))
        chain = apply_random_edits(chain, 1)
        texts += [
            variant,
            apply_random_edits(variant, 1),
            chain,
            base[:60] + random_text(rng.random(), 40).split(),
        ]
    ids = rng.sample(range(-(2**40), 2**40), len(texts))
    texts_by_id = dict(zip(ids, map(" ".join, texts)))
    result = find_near_duplicates(
        documents(spark, texts_by_id.items()),
        SimilaritySettings(85, shingles_per_block=1500),
    )
    assert_same_rows(result, brute_force_near_duplicates(texts_by_id, 85))


def test_shared_boilerplate_avoids_all_pairs_comparison(spark, monkeypatch):
    boilerplate = random_text("shared", 150)
    texts = {n: f"{boilerplate} {random_text(n, 40)}" for n in range(600)}
    texts |= {-n: f"{texts[n]} more" for n in range(1, 600, 3)}
    assignment_counts = []
    original_tiles = near_duplicates._tiles

    def record_assignment_count(assignments_df, *tables):
        assignment_counts.append(assignments_df.count())
        return original_tiles(assignments_df, *tables)

    monkeypatch.setattr(near_duplicates, "_tiles", record_assignment_count)
    result = find_near_duplicates(
        documents(spark, texts.items()), SimilaritySettings(85, shingles_per_block=2000)
    )
    assert_same_rows(result, brute_force_near_duplicates(texts, 85))
    # Comparing all pairs of blocks would assign each text to over a hundred tiles.
    assert sum(assignment_counts[1:]) < len(texts)


def test_member_transitively_connected_to_pivot_is_matched():
    words = [f"w{n}" for n in range(200)]
    shingle_sets = [
        shingle_set(" ".join(words[start : start + 104]).encode(), 5)
        for start in (0, 10, 5, 90)
    ]
    edges, unmatched = find_edges_from_pivot(shingle_sets, 85)
    assert (edges, list(unmatched)) == ([(2, 0), (1, 2)], [3])


def test_half_key_collision_rate_matches_theoretical_probability():
    multipliers = make_hash_multipliers(40, 4)
    n_collisions = 0
    for seed in range(300):
        words = [f"{seed}-{n}" for n in range(104)]
        left_keys, right_keys = (
            compute_half_keys(shingle_set(" ".join(tokens).encode(), 5), multipliers)
            for tokens in (words, words[:84])
        )
        n_collisions += (left_keys == right_keys).sum()
    assert n_collisions / (300 * 40) == pytest.approx(0.8**4, abs=0.02)
    assert SimilaritySettings(85).miss_probability() < 1e-6


def test_edge_case_rows(spark):
    words = [f"w{n}" for n in range(104)]
    long_text = random_text(1, 200_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "Two Words",
        "two\twords",
        "É",
        "é",
        long_text,
        long_text + " more",
    ]
    # The second text's similarity to the first equals the threshold; the third is below it for both.
    texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    rows = [
        *enumerate(texts),
        (4, "Two Words"),
        (5, "two\twords"),
        (None, "two words"),
        (None, "two words"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "kept", "text_hash", "component_id"
    )

    expected = brute_force_near_duplicates(dict(enumerate(texts)), 80)
    assert [row["doc_id"] for row in expected if not row["kept"]] == [5, 9, 11]
    null_id_row = {"doc_id": None, "n_shingles": 1, "component_id": None, "kept": True}
    assert_same_rows(find_near_duplicates(docs), [*expected, null_id_row])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [
        {"doc_id": row["doc_id"]}
        for row in [*expected, null_id_row, null_id_row]
        if row["kept"]
    ]
    assert_same_rows(deduplicated_df.select("doc_id"), expected_ids)


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
