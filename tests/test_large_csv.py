"""Reading a CSV file in parallel splits returns the same rows and order as a single-task read."""

import csv
import io
import random
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import udf

from rollbook.sources import large_csv, tables
from tests.support import assert_same_rows, rows_of, count_shuffled_rows
from tests.test_files import random_texts


@contextmanager
def small_splits(spark, split_bytes=700):
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def read(spark, path):
    rejected_dfs = []
    df = tables.read_string_csv(
        spark,
        str(path),
        position="no",
        has_markers=False,
        set_aside=rejected_dfs.append,
    )
    return rows_of(df.orderBy("no")), sorted(
        tuple(row.values()) for row in rows_of(rejected_dfs[0])
    )


def to_csv_text(records, ending="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows(records)
    return buffer.getvalue()


def test_quoted_line_breaks_across_many_splits(spark, tmp_path):
    rng = random.Random(0)
    records = [[str(i), *random_texts(rng, 2)] for i in range(1000)]
    # Both fields span entire splits, and the second contains text that looks like CSV records.
    records[300][1], records[600][2] = "line\n" * 900, to_csv_text(records[:200])
    file = tmp_path / "odd name 100%.csv"
    file.write_bytes(
        ("\ufeff" + to_csv_text([["id", "a,\nb", "c"], *records])).encode()
    )

    with small_splits(spark):
        rows, rejected = read(spark, file)
        n_splits = (
            large_csv.read_records(spark, [str(file)])[1]
            .select("split")
            .distinct()
            .count()
        )
    assert rows == [
        dict(zip(["id", "a,\nb", "c"], record), no=i)
        for i, record in enumerate(records)
    ]
    assert n_splits > 15 and not rejected


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_split_read_of_malformed_files_matches_single_task_read(
    spark, tmp_path, ending
):
    rng = random.Random(1)
    # Synthetic records, deliberately malformed.
    malformed = [
        "",
        " ",
        "short",
        '5\'10" tall,"two\nlines",x',
        'a"b,c"",d"',
        '"shut" late,e,f',
    ]
    malformed += ["1,2,3,4", '"x\n",,,', '""']
    for name, n_records in (("1.csv", 400), ("2.csv", 3), ("3.csv", 400)):
        records = [
            to_csv_text([random_texts(rng, 3)], ending) for _ in range(n_records)
        ]
        records[::3] = [rng.choice(malformed) + ending for _ in records[::3]]
        (tmp_path / name).write_bytes(
            (f"a, b ,c{ending}" + "".join(records) + "last,one").encode()
        )
    expected = read(spark, tmp_path)
    with small_splits(spark):
        rows, rejected = read(spark, tmp_path)
    assert_same_rows(rows, expected[0])
    assert rejected == expected[1] != []


def test_header_mismatch_in_large_file_raises(spark, tmp_path):
    for name, header in (("1.csv", "a,b"), ("2.csv", "b,a")):
        (tmp_path / name).write_text(f"{header}\n" + "1,2\n" * 400)
    with small_splits(spark), pytest.raises(
        ValueError, match="header does not conform"
    ):
        read(spark, tmp_path)


@pytest.mark.parametrize("split_bytes", [20_000, 10**9], ids=["split", "whole"])
def test_records_are_numbered_without_being_shuffled(
    spark, like_a_cluster, tmp_path, split_bytes
):
    n_records = 3000
    # The larger file is read first, but is numbered second.
    for name, ids in (("1.csv", range(1000)), ("2.csv", range(1000, n_records))):
        (tmp_path / name).write_text(
            to_csv_text([["id", "text"], *([i, "two\nlines " * 3] for i in ids)])
        )
    rows, path = [], str(tmp_path)
    with small_splits(spark, split_bytes):
        n_shuffled = count_shuffled_rows(
            lambda: rows.extend(
                tables.read_string_csv(spark, path, position="no").collect()
            )
        )
    assert sorted((row.no, int(row.id)) for row in rows) == [
        (i, i) for i in range(n_records)
    ]
    assert n_shuffled < n_records / 20


def test_each_record_is_parsed_once_across_repeated_reads(spark, tmp_path):
    (file := tmp_path / "plain.csv").write_text("\n" * 1500 + "a,b\n" + "1,2\n" * 500)
    n_parsed = spark.sparkContext.accumulator(0)
    with small_splits(spark):
        header_df, df = large_csv.read_records(
            spark, [str(file)], udf(lambda record: n_parsed.add(1) or record)
        )
        assert [row.cells for row in header_df.collect()] == ["a,b"]
        assert [row.cells for row in df.union(df).collect()] == ["1,2"] * 1000
    assert n_parsed.value == 501


@pytest.mark.parametrize("last", ['9,"never\nclosed\n', '9,"ends\nhere"', "9,x\n\n\n"])
def test_split_read_handles_end_of_file_edge_cases(spark, tmp_path, last):
    (tmp_path / "cut.csv").write_text("a,b\n" + '1,"x\ny"\n' * 300 + last)
    expected = read(spark, tmp_path)
    with small_splits(spark):
        assert read(spark, tmp_path) == expected


def test_duplicate_input_paths_get_distinct_row_numbers(spark, tmp_path):
    (file := tmp_path / "twice.csv").write_text("a\n" + "1\n" * 500)
    with small_splits(spark):
        rows = (
            tables.read_string_csv(spark, str(file), str(file), position="no")
            .select("no")
            .collect()
        )
    assert sorted(row.no for row in rows) == list(range(1000))
