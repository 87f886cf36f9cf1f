"""Test CSV feed parsing against Python's ``csv`` module, and lossless round trips for every file format."""

import csv
import hashlib
import io
import json
import random
import re
from collections import defaultdict
from operator import itemgetter

import pytest

from rollbook.functions.delimited import MISSING_MARKERS
from rollbook.jobs import deliveries, exports
from rollbook.operators.feeds import LARGE_FILE_BYTES
from rollbook.plans import files
from rollbook.schemas import INDEX_COLUMNS
from rollbook.site import COLUMN_ALIASES
from rollbook.sources import pages, tables
from tests.support import (
    get_file_mtimes,
    assert_same_rows,
    at,
    current_files,
    read_manifest_files,
    load,
    read_csv_output,
    save,
)

# Synthetic fragments for generating edge-case text.
FRAGMENTS = [
    *'a0,"\\\n\r\t #é\x00\x1f\u2028\ufeff\U0001f600',
    "\r\n",
    '""',
    "NA",
    "007",
    "1e3",
    "-.5",
    "TRUE",
    "seq",
]


def random_texts(rng, count):
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 2, 5])))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def random_dir(tmp_path_factory):
    rng = random.Random(0)
    contents = [
        None,
        "",
        "\ufeff",
        "\n\r\n",
        "license",
        '\ufeff\n\n License ,\n \n""\n,\n,,\n',
    ]
    for _ in range(300):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        )
        writer.writerow(
            rng.choices(
                ["license", " LICENSE", "regNo", "Name", "board\t", "hpe", "a,\nb"], k=3
            )
        )
        writer.writerows(
            random_texts(rng, rng.randint(0, 4)) for _ in range(rng.randrange(4))
        )
        contents.append(
            rng.choice(["", "\ufeff"])
            + buffer.getvalue().removesuffix(rng.choice(["", "\r\n"]))
        )
    contents.append(
        "license,name\n"
        + f'M1A,"{"x" * 1000}\n"\n,,too many\n' * (LARGE_FILE_BYTES // 1000)
    )
    folder = tmp_path_factory.mktemp("feeds")
    save(
        folder,
        "feed_files",
        [
            {"file_id": i, "received_at": at(i % 7), "content": text}
            for i, text in enumerate(contents)
        ],
    )
    return str(folder)


@pytest.fixture(params=["data_dir", "random_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def parsed(folder):
    """Return feed files in arrival order, with header, column index per role, valid records and rejected count."""
    feed_files = sorted(
        load(folder, "feed_files"), key=itemgetter("received_at", "file_id")
    )
    for file in feed_files:
        buffer = io.StringIO((file["content"] or "").removeprefix("\ufeff"), newline="")
        raw_header, *records = list(filter(None, csv.reader(buffer))) or [[]]
        header = [name.strip() for name in raw_header]
        positions = {name.lower(): index for index, name in enumerate(header)}
        valid = [
            (record + [""] * len(header))[: len(header)]
            for record in records
            if len(record) <= len(header)
        ]
        file["header"], file["n_rejected"] = header, len(records) - len(valid)
        file["records"] = [
            ["" if value in MISSING_MARKERS else value for value in record]
            for record in valid
        ]
        file["roles"] = {
            role: next(
                (
                    positions[alias.lower()]
                    for alias in aliases
                    if alias.lower() in positions
                ),
                -1,
            )
            for role, aliases in COLUMN_ALIASES.items()
        }
    return feed_files


def test_resolves_columns_from_headers(spark, folder, parsed):
    expected = [
        {
            "file_id": file["file_id"],
            "n_columns": len(file["header"]),
            "accepted": file["roles"]["license"] >= 0,
        }
        | {
            f"{role}_column": [*file["header"], None][position]
            for role, position in file["roles"].items()
        }
        for file in parsed
    ]
    assert_same_rows(files.resolve_columns(spark, folder), expected)


def test_reads_cells_as_strings(spark, folder, parsed):
    expected = [
        {
            "file_id": file["file_id"],
            "row_no": row_no,
            "col_no": col_no,
            "column_name": name,
            "value": record[col_no],
        }
        for file in parsed
        for row_no, record in enumerate(file["records"])
        for col_no, name in enumerate(file["header"])
    ]
    assert_same_rows(files.read_string_csv(spark, folder), expected)


def test_infers_column_types(spark, folder, parsed):
    def profile_column(cells):
        values = list(filter(None, cells))
        patterns = {
            "empty": "",
            "bigint": r"[-+]?\d{1,18}",
            "double": r"[-+]?(\d+\.?|\d*\.\d+)(e[-+]?\d+)?",
            "boolean": "true|false",
        }
        matching_types = (
            name
            for name, regex in patterns.items()
            if all(re.fullmatch(f"(?ai){regex}", value) for value in values)
        )
        dtype = next(matching_types, "string")
        zero_padded = [
            value
            for value in values
            if dtype in ("bigint", "double") and re.match(r"0\d", value)
        ]
        return {
            "inferred_type": dtype,
            "n_values": len(values),
            "n_missing": cells.count(""),
            "n_leading_zero": len(zero_padded),
        }

    expected = [
        {
            "file_id": file["file_id"],
            "col_no": col_no,
            "column_name": file["header"][col_no],
            **profile_column(cells),
        }
        for file in parsed
        for col_no, cells in enumerate(zip(*file["records"]))
    ]
    assert_same_rows(files.read_inferred_csv(spark, folder), expected)


def test_merge_feed_files_deduplicates_by_license(spark, folder, parsed, tmp_path):
    groups = defaultdict(list)
    for file in parsed:
        for row_no, record in enumerate(
            file["records"] if file["roles"]["license"] >= 0 else []
        ):
            values = [[*record, ""][position] for position in file["roles"].values()]
            row = dict(
                zip(["license", "name", "query_letter", "board"], values),
                file_id=file["file_id"],
                row_no=row_no,
            )
            groups[row["license"]].append(row)
    expected = [
        rows[0]
        | {"n_records": len(rows), "n_files": len({row["file_id"] for row in rows})}
        for rows in groups.values()
    ]

    result = deliveries.merge_feed_files(
        spark, f"{folder}/feed_files.parquet", str(tmp_path)
    )
    assert_same_rows(result.table, expected)
    assert result.report == {
        "combined": sum(map(len, groups.values())),
        "refused_files": sum(file["roles"]["license"] < 0 for file in parsed),
        "rejected_records": sum(file["n_rejected"] for file in parsed),
        "unique_licenses": len(groups),
    }


def test_csv_log_round_trips_text_without_rewriting_earlier_batches(spark, tmp_path):
    rng, output = random.Random(1), tmp_path / "out"
    rows = [
        dict(
            zip(INDEX_COLUMNS, random_texts(rng, 5)),
            seq=seq,
            run_month=rng.choice(["2026-01", "", "a/b=_", "é" * 300]),
        )
        for seq in range(2000)
    ]
    rows[7]["name"] = "long\n" * 100_000
    exports.append_index_csv(
        spark, save(tmp_path, "index_az", rows[:1000], "first"), str(output)
    )
    mtimes_before = get_file_mtimes(output)
    manifest_before = read_manifest_files(output / "index_log")
    log_df = exports.append_index_csv(
        spark, save(tmp_path, "index_az", rows[1000:], "second"), str(output)
    ).table

    assert [*dict(mtimes_before.items() - get_file_mtimes(output).items())] == [
        f"{output}/index_log/current_files.txt"
    ]
    assert (
        read_manifest_files(output / "index_log")[: len(manifest_before)]
        == manifest_before
    )
    assert_same_rows(log_df, rows)
    csv.field_size_limit(10**6)
    assert_same_rows(
        read_csv_output(spark, output / "index_log"),
        [row | {"seq": str(row["seq"])} for row in rows],
    )


@pytest.mark.parametrize(
    "job", [exports.append_details_jsonl, exports.export_details_csv]
)
def test_detail_exports_round_trip_arbitrary_text(spark, tmp_path, job):
    rows = [
        {
            "record_id": i,
            "run_month": "2026-03",
            "fetched_at": at(66 * 86400 + i * 60.25),
            "name": text,
        }
        for i, text in enumerate(random_texts(random.Random(2), 1000))
    ]
    exported_df = job(
        spark, save(tmp_path, "detail_records", rows), str(tmp_path)
    ).table
    assert_same_rows(
        exported_df.select(*rows[0], "fax"), [row | {"fax": ""} for row in rows]
    )
    for file in current_files(spark, tmp_path / "details_log", "json"):
        assert "é".encode() in file.read_bytes()


def test_schema_evolution_is_independent_of_batch_order(spark, small_dir, tmp_path):
    batches = [
        (name, f"{small_dir}/{name}.parquet") for name in ("index_a", "index_az")
    ]
    forward_df = exports.append_evolving(
        spark, dict(batches), f"{tmp_path}/forwards"
    ).table
    assert_same_rows(
        exports.append_evolving(
            spark, dict(batches[::-1]), f"{tmp_path}/backwards"
        ).table,
        forward_df,
    )
    assert list(read_csv_output(spark, tmp_path / "backwards/merged")[0]) == sorted(
        forward_df.columns
    )


def test_reads_csv_files_with_string_and_inferred_schemas(spark, tmp_path):
    (tmp_path / "1.csv").write_text("code,score,flag,note,none\n006,1,TRUE,NA,\n")
    (tmp_path / "2.csv").write_text(
        'code,score,flag,note,none\n,2.5,false,"a\nb",N/A\n'
    )
    string_df = tables.read_string_csv(spark, str(tmp_path), position="seq").select(
        "seq", "code", "note"
    )
    assert sorted(map(tuple, string_df.collect())) == [(0, "006", ""), (1, "", "a\nb")]
    typed_df = tables.read_inferred_csv(spark, str(tmp_path)).orderBy("score")
    assert list(map(tuple, typed_df.collect())) == [
        (6, 1.0, True, None, None),
        (None, 2.5, False, "a\nb", None),
    ]

    (tmp_path / "3.csv").write_text("score,code,flag,note,none\n1,2,3,4,5\n")
    with pytest.raises(Exception, match="header does not conform"):
        tables.read_string_csv(spark, str(tmp_path)).collect()
    by_name_df = tables.read_string_csv(
        spark, f"{tmp_path}/1.csv", f"{tmp_path}/3.csv", position="seq"
    )
    assert sorted(map(tuple, by_name_df.select("seq", "code").collect())) == [
        (0, "006"),
        (1, "2"),
    ]


def test_read_pages_preserves_content(spark, tmp_path):
    texts = dict(enumerate(filter(None, random_texts(random.Random(3), 60)), start=-1))
    folders = {name: tmp_path / name for name in ("html", "jsonl")}
    for folder in folders.values():
        folder.mkdir()
    for page_id, html in texts.items():
        (folders["html"] / f"{page_id}.html").write_bytes(html.encode())
    lines = (
        json.dumps({"page_id": page_id, "html": html}, ensure_ascii=False)
        for page_id, html in texts.items()
    )
    (folders["jsonl"] / "pages.jsonl").write_bytes("\n".join(lines).encode())

    pages_df = pages.read_pages(
        spark, {name: str(folder) for name, folder in folders.items()}
    )
    expected = [
        {
            "source_format": name,
            "page_id": page_id,
            "n_chars": len(html),
            "sha256": hashlib.sha256(html.encode()).hexdigest(),
        }
        for name in folders
        for page_id, html in texts.items()
    ]
    assert_same_rows(pages.fingerprint_pages(pages_df), expected)
    with pytest.raises(FileNotFoundError, match="absent"):
        pages.read_pages(spark, {"html": f"{tmp_path}/absent"})


def test_rejects_records_with_too_many_fields(spark, folder, parsed):
    expected = []
    for file in parsed:
        buffer = io.StringIO((file["content"] or "").removeprefix("\ufeff"), newline="")
        records = enumerate(list(filter(None, csv.reader(buffer)))[1:])
        n_cols = len(file["header"])
        expected += [
            (file["file_id"], i, n_cols, len(cells), cells)
            for i, cells in records
            if len(cells) > n_cols
        ]
    actual = [
        (
            row.file_id,
            row.record_no,
            row.n_header_fields,
            row.n_fields,
            next(csv.reader([row.record_text])),
        )
        for row in files.rejected_feed_records(spark, folder).collect()
    ]
    assert sorted(actual) == sorted(expected)
