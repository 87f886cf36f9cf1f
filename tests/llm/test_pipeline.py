from itertools import pairwise

import corpus_pipeline
from rollbook.runtime import write_scratch_table
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import rows_of


def test_each_stage_takes_effect(spark, tmp_path):
    clean = [
        (n, random_text(n, 120, lang), lang, f"source{n % 3 == 0}")
        for n, lang in enumerate(["aa", "bb"] * 40)
    ]
    edge_cases = [
        (80, random_text(80, 20_000), None, None),
        (None, random_text(81, 90), "aa", None),
        clean[0],
    ]
    unknown_language = [
        (100, random_text(0, 90, "greek")),
        (101, None, "aa"),
        (102, ""),
        (103, "1 2 3"),
    ]
    # These texts are deliberately degraded to fail the quality filter.
    low_quality = [
        (200, random_text(200, 20)),
        *((n, random_text(n, 120).replace(" ", "### ")) for n in range(201, 206)),
    ]
    duplicates = [(300, *clean[1][1:]), (301, clean[2][1] + " kalo", "aa")]
    labels = spark.createDataFrame(
        [(n, 1, 0) for n in (*range(50), 80)], "doc_id long, quality int, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    docs = with_conflicting_columns(
        documents(
            spark, clean + edge_cases + unknown_language + low_quality + duplicates
        ),
        "kept",
        "rate",
        "others",
        "row",
    )
    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = write_scratch_table(stage(spark, docs, str(tmp_path)))
        ids_by_stage.append(
            sorted(
                -1 if row.doc_id is None else row.doc_id
                for row in docs.select("doc_id").collect()
            )
        )

    assert ids_by_stage[0] == sorted([0, *range(-1, 81), *range(200, 206), 300, 301])
    assert ids_by_stage[1] == sorted([0, *range(-1, 81), 300, 301])
    assert ids_by_stage[2] == list(range(-1, 81))
    assert (
        {*ids_by_stage[3]} < {*ids_by_stage[2]}
        and len({*ids_by_stage[3]}) < len(ids_by_stage[3])
        and ids_by_stage[4] == ids_by_stage[3]
    )
    assert all(row["round_trip"] for row in rows_of(docs))


def test_encoding_preserves_shuffled_order(spark, like_a_cluster):
    rows = [
        (n, random_text(n, 3000 if n % 10 == 0 else 30), "aa", f"source{n % 3}")
        for n in range(300)
    ]
    mixed = corpus_pipeline.mix_sources(spark, documents(spark, rows), "")
    encoded = rows_of(
        corpus_pipeline.encode_pieces(spark, write_scratch_table(mixed), "").drop(
            "token_ids"
        )
    )
    assert [row["doc_id"] for row in encoded] == [
        row["doc_id"] for row in rows_of(mixed)
    ]
    assert all(
        prev["shuffle_key"] < curr["shuffle_key"] for prev, curr in pairwise(encoded)
    )

    long_doc_positions = [pos for pos, row in enumerate(encoded) if row["n_chunks"] > 1]
    assert {4 * pos // len(encoded) for pos in long_doc_positions} == {0, 1, 2, 3}
    assert sum(prev["doc_id"] == curr["doc_id"] for prev, curr in pairwise(encoded)) < 5


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
