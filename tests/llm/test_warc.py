import gzip
import hashlib
import random
import re
import zlib

import pytest

from rollbook.llm import queries, queries_sql, warc
from rollbook.llm.warc import (
    merge_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpus import pages, run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, get_plan_nodes, rows_of

# A synthetic payload that mimics the boundary between two WARC records.
EMBEDDED_WARC_HEADER = "é\x00\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n".ljust(999)


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        if record := decompressor.decompress(data):
            yield record
        data = decompressor.unused_data


def test_sample_pages_match_sql(spark, data_dir):
    result = queries.warc_round_trip(spark, data_dir).drop("record_id")
    assert_same_rows(result, run_corpus_sql(data_dir, queries_sql.ARCHIVED_PAGES))


def test_payloads_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, like_a_cluster
):
    cases = [
        *(
            (n, f"https://a.example/{n}", EMBEDDED_WARC_HEADER, 99 if n < 99 else None)
            for n in range(100)
        ),
        (None, "https://a.example/\r\nWARC-Type: x", EMBEDDED_WARC_HEADER, 99),
        (99, "https://a.example/99", EMBEDDED_WARC_HEADER, None),
        (100, None, "x" * 999, None),
        (101, "", "x" * 999, None),
        (102, "https://a.example", None, None),
        (103, "https://a.example", "", None),
        (104, "https://a.example", "long " * 3_400_000, None),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [case[:3] for case in cases]), "page", "digest", "payload"
    )
    write_archives(pages_df, f"{tmp_path}/out", bytes_per_file=10_000)
    records = resolve_revisits(read_archives(spark, f"{tmp_path}/out"))
    expected = [
        {
            "page_id": page_id,
            "record_type": "revisit" if refers_to else "response",
            "refers_to": refers_to,
            "payload_bytes": len((html or "").encode()),
            "payload_digest": hashlib.sha1((html or "").encode()).hexdigest(),
            "intact": True,
        }
        for page_id, _, html, refers_to in cases
    ]
    assert_same_rows(
        records.selectExpr("*", "sha1(payload) = payload_digest AS intact").select(
            *expected[0]
        ),
        expected,
    )

    members = [
        member
        for file in (tmp_path / "out").glob("*.warc.gz")
        for member in iter_gzip_members(file.read_bytes())
    ]
    assert (
        len(members) == len(cases)
        and sum(EMBEDDED_WARC_HEADER.encode() in member for member in members) == 2
    )
    for member in members:
        header, _, rest = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.count(b"\nWARC-Type") == 1
        assert (
            rest[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )


def test_files_roll_over_by_compressed_size(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, None, rng.randbytes(30_000 if n % 50 == 7 else 300).hex())
        for n in range(300)
    ]
    write_archives(
        pages(spark, rows).coalesce(1), f"{tmp_path}/out", bytes_per_file=20_000
    )
    members_by_file = [
        list(iter_gzip_members(file.read_bytes()))
        for file in sorted((tmp_path / "out").glob("*.warc.gz"))
    ]
    sizes_by_file = [
        [len(gzip.compress(member, 3)) for member in members]
        for members in members_by_file
    ]
    assert all(sum(sizes[:-1]) < 20_000 for sizes in sizes_by_file) and all(
        sum(sizes) >= 20_000 for sizes in sizes_by_file[:-1]
    )
    result = read_archives(spark, f"{tmp_path}/out").selectExpr(
        "page_id", "string(payload) AS html"
    )
    assert_same_rows(
        result, [{"page_id": page_id, "html": html} for page_id, _, html in rows]
    )


def test_shuffles_few_payloads_without_broadcast_joins(
    spark, like_a_cluster, monkeypatch
):
    written = []
    monkeypatch.setattr(warc, "_write", lambda records, *_: written.append(records))
    pages_df = spark.range(12_000).selectExpr(
        "id AS page_id", "'' AS url", "rpad(id % 9000, 1000) AS html"
    )
    write_archives(pages_df, "unused")
    assert dict(
        written[0].selectExpr("page.page_id", "original.page_id").collect()
    ) == {n: n + 9000 if n < 3000 else None for n in range(12_000)}
    execution = written[0]._jdf.queryExecution()
    assert execution.toRdd().count() == 12_000
    shuffles = [
        node
        for node in get_plan_nodes(execution.executedPlan())
        if node.nodeName() == "Exchange"
    ]
    payload_shuffles = [
        node for node in shuffles if "payload:" in node.schema().catalogString()
    ]
    assert (
        0
        < sum(
            node.metrics().apply("shuffleRecordsWritten").value()
            for node in payload_shuffles
        )
        < 200
    )


def test_reads_uncompressed_archive_larger_than_input_split(spark, tmp_path):
    blocks = [(EMBEDDED_WARC_HEADER * n).encode() for n in range(12)]
    record_template = (
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(
        b"".join(record_template % (len(block), block) for block in blocks)
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 9000)
    try:
        assert [
            row["payload"]
            for row in rows_of(read_archives(spark, f"{tmp_path}/plain.warc"))
        ] == blocks
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_third_party_archives(spark, tmp_path):
    def build_record(record_type, digest, block=""):
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}"
        return f"{header}\r\n\r\n{block}\r\n\r\n".encode()

    valid_archive = build_record("warcinfo", "-") + build_record(
        "response", "A", "HTTP/1.1 200 OK\r\n\r\nbody"
    )
    (tmp_path / "plain.warc").write_bytes(
        valid_archive + build_record("revisit", "A") + build_record("revisit", "B")
    )
    rows = rows_of(resolve_revisits(read_archives(spark, str(tmp_path))))
    payloads = {
        (row["record_type"], row["stated_digest"]): row["payload"] for row in rows
    }
    assert payloads == {
        ("response", "A"): b"body",
        ("revisit", "A"): b"body",
        ("revisit", "B"): None,
    }

    with pytest.raises(ValueError, match="none of the sources"):
        merge_archives(spark, [str(tmp_path)], f"{tmp_path}/merged")

    # This archive is deliberately truncated.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(valid_archive[:-6]))
    with pytest.raises(Exception, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).count()


def test_merge_deduplicates_payloads_across_crawls(spark, tmp_path):
    body = "x" * 1000
    dates = ["2026-01-01T00:00:00Z", "2026-02-01T00:00:00Z"]
    for name, page_ids, date in zip("ab", [(1, 2), (3, 4)], dates):
        crawl = pages(spark, [(n, f"https://a.example/{n}", body) for n in page_ids])
        write_archives(crawl, f"{tmp_path}/{name}", date=date)
    http_headers = b"HTTP/1.0 404 Gone\r\nContent-Type: image/png\r\n\r\n"
    image = bytes(range(256)) * 4
    third_party_record = (
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n"
        % len(http_headers + image)
        + http_headers
        + image
    )
    (tmp_path / "a/foreign.warc").write_bytes(third_party_record)

    merge_archives(spark, [f"{tmp_path}/a", f"{tmp_path}/b"], f"{tmp_path}/merged")
    rows = {
        row["page_id"]: row
        for row in rows_of(resolve_revisits(read_archives(spark, f"{tmp_path}/merged")))
    }
    assert {n: row["refers_to"] for n, row in rows.items()} == {
        1: 4,
        2: 4,
        3: 4,
        4: None,
        None: None,
    }
    assert [(rows[n]["date"], rows[n]["payload"]) for n in (2, 3)] == [
        (date, body.encode()) for date in dates
    ]
    assert (rows[None]["http_headers"], rows[None]["payload"]) == (http_headers, image)


def test_empty_table_and_existing_output_directory(spark, tmp_path):
    write_archives(pages(spark, []), f"{tmp_path}/out")
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/out")).count() == 0
    with pytest.raises(Exception, match="already exists"):
        write_archives(pages(spark, []), f"{tmp_path}/out")
