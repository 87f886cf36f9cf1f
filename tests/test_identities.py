"""Test fuzzy name matching against a brute-force reference, and entity resolution against holdout labels."""

import random

import regex
from pyspark.sql.functions import col

from rollbook.models import persons
from rollbook.plans import files
from rollbook.sources.tables import read_table
from tests.support import assert_same_rows, at, create_df, rows_of, save


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def form(name):
    return " ".join(sorted(regex.findall(r"\p{L}+", name.upper())))


def test_unlicensed_record_matching_agrees_with_brute_force(spark, tmp_path):
    rng = random.Random(0)
    names = ["".join(rng.choices("abBcé𐐀 -", k=rng.randint(0, 13))) for _ in range(400)]
    registry = {f"M{i}A": name for i, name in enumerate(names[:200])}
    queries = (
        names[150:]
        + [name[:2] + name[3:7] + name[8:] for name in names[:60]]
        + [f"{n}cc" for n in names[:60]]
    )
    index_rows = [
        {"license": key, "name": name, "seen_at": at(0)}
        for key, name in [*registry.items(), ("M1", "abc")]
    ]
    save(tmp_path, "index_a", index_rows[:120])
    save(tmp_path, "index_az", index_rows[80:])
    contents = [
        "name,note\n" + "".join(f"{name},x\n" for name in queries),
        "license,name\n m1a ,abc\nM1,abc\n",
        None,
    ]
    save(
        tmp_path,
        "feed_files",
        [{"file_id": i, "content": text} for i, text in enumerate(contents)],
    )

    expected = []
    for file_id, row_no, name in [
        *((0, *entry) for entry in enumerate(queries)),
        (1, 1, "abc"),
    ]:
        distances = {
            key: edit_distance(form(name), form(ref))
            for key, ref in registry.items()
            if form(name) and form(ref)
        }
        min_distance = min(
            (distance for distance in distances.values() if distance <= 2), default=None
        )
        nearest = [
            key for key, distance in distances.items() if distance == min_distance
        ]
        match = {
            "matched_license": nearest[0] if len(nearest) == 1 else None,
            "distance": min_distance,
        }
        expected.append(
            {
                "file_id": file_id,
                "row_no": row_no,
                "name": name,
                **match,
                "n_candidates": len(nearest),
            }
        )
    assert_same_rows(files.match_unlicensed_records(spark, str(tmp_path)), expected)


def test_resolve_persons_meets_holdout_precision_and_recall(spark, data_root):
    records, reviews = (
        read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("detail_records", "review_pairs")
    )
    resolved_df = persons.resolve_persons(records, reviews)
    report = persons.evaluate(resolved_df, records, reviews)
    assert min(report["holdout_precision"], report["holdout_recall"]) >= 0.85
    assert resolved_df.filter("n_licenses > 1").count() <= 0.2 * resolved_df.count()


def test_resolve_persons_separates_similar_people_and_ignores_holdout_labels(spark):
    # Synthetic people: each has two licenses, a namesake, and a classmate with the same first name.
    rng = random.Random(1)
    rows = []
    labeled_pairs = []
    for base_id in range(100, 220, 4):
        first, last, other = (
            "".join(rng.choices("ABCDEFGHIKLMNOPRSTU", k=7)) for _ in range(3)
        )
        alias = f"{last} {first}" if base_id % 8 else f"{first} {last}"
        people = [
            (f"{first} {last}", base_id),
            (alias, base_id),
            (f"{first} {last}", 0),
            (f"{first} {other}", base_id),
        ]
        for i, (name, year) in enumerate(people, base_id):
            rows.append(
                {
                    "record_id": i,
                    "license": f"M{i}A",
                    "name": name,
                    "qualifications": f"MD {year}",
                }
            )
            label = {"same_person": i <= base_id + 1, "is_holdout": base_id >= 180}
            labeled_pairs.append(
                {"pair_id": i, "left_id": base_id, "right_id": i, **label}
            )
    invalid = [
        {"record_id": 1, "license": "M1"},
        {"record_id": 2, "license": "M2A", "page_error_flag": "Y"},
    ]
    blank = [{"record_id": i, "license": f"M{i}A"} for i in (6, 7)]
    reviews_df = create_df(spark, "review_pairs", labeled_pairs)
    mislabeled_df = reviews_df.withColumn(
        "same_person", col("same_person") != col("is_holdout")
    )

    actual = rows_of(
        persons.resolve_persons(
            create_df(spark, "detail_records", rows + invalid + blank), mislabeled_df
        )
    )
    record_ids = [row["record_id"] for row in rows + blank]
    expected = [
        (f"M{n}A", f"M{n - (n % 4 == 1)}A", 2 if n % 4 < 2 else 1) for n in record_ids
    ]
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)
