"""Write, read and merge deduplicated WARC 1.1 archives (ISO 28500), and resolve their revisit records.

Only record headers are shuffled by payload digest. Among pages with the same payload, one is stored as a response and
the rest as revisit records that reference it. Each record gets new headers and is a separate gzip member. Files are
written through Spark's commit protocol, so a lost executor leaves no partial archive.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from rollbook import filesystem
from rollbook.functions.text import or_empty
from rollbook.llm.batches import map_batches, map_rows
from rollbook.operators.pruning import with_bloom_filter_flag, apply_bloom_filter
from rollbook.operators.skew import salted_join
from rollbook.runtime import fits_broadcast, write_scratch_table

RESPONSE, REVISIT = "response", "revisit"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_HEADER = "Rollbook-Page-ID"
_HEADER_TERMINATOR = b"\r\n\r\n"
# Spark rolls over output files by row count, so each file's records are packed into this many rows of similar size.
_ROWS_PER_FILE = 64
_NON_GZIP_GLOB = "*{[!z],[!g]z,[!.]gz}"
_PAYLOAD_COLUMNS = ("payload_bytes", "payload_digest", "payload")
_RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, page_id long, url string, date string, refers_to_id string, "
    "stated_digest string, http_headers binary, payload_bytes long, payload_digest string, payload binary"
)


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters so the URL cannot terminate its header line."""
    return (
        re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _record_id(page_id: int | None, url: str | None, date: str, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, date, digest)))}>"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _serialize_record(
    page: dict,
    digest: str,
    size: int,
    http_headers: bytes | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    """Serialize a response record, or a revisit record if an ``original`` page is given."""
    if http_headers is None:
        http_headers = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
            % size
            + _HEADER_TERMINATOR
        )
    block = http_headers + payload
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(**page, digest=digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(digest)),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        _PAGE_ID_HEADER: page["page_id"],
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(**original, digest=digest)
        headers["WARC-Refers-To-Target-URI"] = _escape_target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = original["date"]
    headers["Content-Type"] = (
        "application/http; msgtype=response"
        if http_headers
        else "application/octet-stream"
    )
    headers["Content-Length"] = len(block)
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def _pack_gzip_members(
    members: Iterable[bytes], bytes_per_file: int
) -> Iterator[bytes]:
    """Pack gzip members into rows, dropping the trailing zero byte that Spark's text writer restores as line separator.

    A member ends with its uncompressed length, whose high byte is zero below 16 MiB. Larger members are followed by an
    empty member. Empty members also pad the row count when a very large record takes up the space of several rows.
    """
    empty_member = gzip.compress(b"", mtime=0)
    row = []
    n_rows = 0
    n_bytes = 0
    for member in members:
        row += (member, empty_member) if member[-1] else (member,)
        n_bytes += len(member)
        while n_rows < min(n_bytes * _ROWS_PER_FILE // bytes_per_file, _ROWS_PER_FILE):
            yield b"".join(row or [empty_member])[:-1]
            row, n_rows = [], n_rows + 1
        if n_rows == _ROWS_PER_FILE:
            n_rows = n_bytes = 0
    if row:
        yield b"".join(row)[:-1]


def _exclude_revisits(
    captures: DataFrame, headers: DataFrame, revisits: DataFrame
) -> DataFrame:
    """Anti-join ``captures`` with ``revisits`` on identity, avoiding a shuffle for almost all rows.

    If the revisits are too large to broadcast, a Bloom filter of them rules out all but a few responses. These false
    positives are identified from the headers and recovered with a second Bloom filter. Only captures that pass the
    second filter are joined.
    """
    if fits_broadcast(revisits):
        return captures.join(revisits, "identity", "left_anti")
    true_negatives = (
        with_bloom_filter_flag(captures, revisits, "identity", "is_suspect")
        .filter("NOT is_suspect")
        .drop("is_suspect")
    )
    candidates = apply_bloom_filter(headers.select("identity"), revisits, "identity")
    false_positives = write_scratch_table(
        candidates.join(revisits, "identity", "left_anti")
    )
    return true_negatives.unionByName(
        apply_bloom_filter(captures, false_positives, "identity").join(
            false_positives, "identity", "left_semi"
        )
    )


def _deduplicate_payloads(captures: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Return each capture with its digest, its length, and either its payload or the original page it duplicates."""
    identity = struct(
        struct("page_id", "url", "date").alias("page"),
        col("payload_digest").alias("digest"),
    )
    captures = captures.select(
        identity.alias("identity"), "payload_bytes", "http_headers", "payload"
    )
    headers = write_scratch_table(captures.drop("payload"))
    eligible = headers.filter(col("payload_bytes") >= min_payload_bytes).select(
        "*", "identity.*"
    )
    duplicate_digests = (
        eligible.groupBy("digest")
        .agg(F.max("page").alias("original"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = salted_join(
        eligible, write_scratch_table(duplicate_digests), ["digest"], salt_by=["page"]
    ).filter("original != page")
    revisits = write_scratch_table(duplicates.select(*headers.columns, "original"))
    records = _exclude_revisits(
        captures, headers, revisits.select("identity")
    ).unionByName(revisits, allowMissingColumns=True)
    stored_payload = coalesce("payload", lit(b"")).alias("payload")
    return records.select(
        "identity.*", "payload_bytes", "http_headers", stored_payload, "original"
    )


def _write(
    records: DataFrame, path: str, bytes_per_file: int, compression_level: int
) -> None:
    def serialize_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        members = (
            gzip.compress(_serialize_record(*row), compression_level, mtime=0)
            for row in rows
        )
        return zip(_pack_gzip_members(members, bytes_per_file))

    members = map_rows(records, serialize_rows, "members binary")
    writer = members.select(col("members").cast("string")).write.option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    )
    writer.text(path, compression="none", lineSep="\0")
    filesystem.change_suffixes(records.sparkSession, path, ".txt", ".warc.gz")


def write_archives(
    pages: DataFrame,
    path: str,
    min_payload_bytes: int = 1000,
    date: str = UNKNOWN_DATE,
    bytes_per_file: int = 64 << 20,
    compression_level: int = 3,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to ``.warc.gz`` files in the new directory ``path``.

    The payload is the full html in UTF-8, with null treated as empty. Among identical payloads of at least
    ``min_payload_bytes``, the page with the largest id, then the largest url, becomes the response and the rest become
    revisits. A null id ranks lowest and is omitted from the headers, and a null url is written as about:blank. Exact
    duplicate rows produce identical records. Other columns are ignored, and empty input produces a directory with no
    records. Each file is closed after the record that brings its size to ``bytes_per_file``.
    """
    payload = or_empty("html").cast("binary")
    captures = pages.select(
        "page_id",
        "url",
        lit(date).alias("date"),
        lit(None).cast("binary").alias("http_headers"),
        octet_length(payload).alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
        payload.alias("payload"),
    )
    _write(
        _deduplicate_payloads(captures, min_payload_bytes),
        path,
        bytes_per_file,
        compression_level,
    )


def _parse_warc_stream(
    stream: BinaryIO, archive: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers (keyed by lowercase name) and content block of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"Expected a WARC record in {archive}, found {line[:40]!r}"
            )
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers.get("content-length", -1))
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(f"{archive} ends inside a record")
        yield headers, block


class _ChunkStream(io.RawIOBase):
    """A readable stream that reassembles a file from chunks, restoring the newline between consecutive chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self.pieces = chunks
        self.current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while (
            not (size := self.current.readinto(buffer))
            and (chunk := next(self.pieces, None)) is not None
        ):
            self.current = io.BytesIO(b"\n" + chunk)
        return size


def _iter_archive_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield ``(archive, chunk)`` pairs, joining each archive's lines within a batch into one chunk."""
    for batch in batches:
        archives = pc.run_end_encode(batch["archive"])
        lines = pa.ListArray.from_arrays(
            [0, *archives.run_ends.to_pylist()], batch["line"]
        )
        yield from zip(
            archives.values.to_pylist(), pc.binary_join(lines, b"\n").to_pylist()
        )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for archive, chunks in groupby(_iter_archive_chunks(batches), itemgetter(0)):
        stream = io.BufferedReader(_ChunkStream(map(itemgetter(1), chunks)), 1 << 16)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
        for headers, block in _parse_warc_stream(stream, archive):
            record_type = headers.get("warc-type")
            page_id = headers.get(_PAGE_ID_HEADER.lower())
            header_names = (
                "warc-target-uri",
                "warc-date",
                "warc-refers-to",
                "warc-payload-digest",
            )
            metadata = (
                archive,
                headers.get("warc-record-id"),
                record_type,
                page_id and int(page_id),
                *map(headers.get, header_names),
            )
            http_headers, separator, payload = (
                block.partition(_HEADER_TERMINATOR)
                if block.startswith(b"HTTP/")
                else (b"", b"", block)
            )
            if record_type == REVISIT:
                yield *metadata, (
                    http_headers.rstrip() + _HEADER_TERMINATOR if http_headers else None
                ), None, None, None
            elif record_type == RESPONSE:
                yield *metadata, http_headers + separator, len(payload), hashlib.sha1(
                    payload
                ).hexdigest(), payload


def read_archives(spark: SparkSession, *paths: str) -> DataFrame:
    """Read response and revisit records from plain or gzipped archives in one or more files or directories.

    payload, payload_bytes and payload_digest (hexadecimal SHA-1) are derived from the stored bytes and are null for
    revisits. A corrupt archive fails the read. Files are streamed, so task memory depends on record size rather than
    file size.
    """

    def read_lines(pattern: str) -> DataFrame:
        text = spark.read.text(
            list(map(filesystem.literal, paths)), lineSep="\n", pathGlobFilter=pattern
        )
        position = struct(
            "_metadata.file_block_start", monotonically_increasing_id()
        ).alias("place")
        return text.select(
            col("_metadata.file_path").alias("archive"),
            position,
            expr("binary(value) AS line"),
        )

    lines = read_lines("*.gz")
    file_names = (name for path in paths for name in filesystem.list_names(spark, path))
    if any(
        not name.endswith(".gz") and not name.startswith(("_", "."))
        for name in file_names
    ):
        # Spark reads a .gz file in one task but splits other files at arbitrary offsets, so reassemble those in order.
        lines = lines.union(
            read_lines(_NON_GZIP_GLOB)
            .repartition("archive")
            .sortWithinPartitions("archive", "place")
        )
    return map_batches(lines.drop("place"), _read_records, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the payload columns of revisits from ``read_archives`` and set refers_to to the original page id.

    A revisit is joined to the response it references or, if it has no reference, to a response with the same stated
    digest. If several match, the largest page_id is used. A revisit whose response is missing keeps its nulls. If only
    sizes and digests are needed, drop the payload column first to avoid storing and shuffling payloads.
    """
    records = write_scratch_table(records.drop("refers_to"))
    payload_columns = [name for name in _PAYLOAD_COLUMNS if name in records.columns]
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    responses = records.filter(~is_revisit)

    join_key = coalesce("refers_to_id", "stated_digest").alias("reference")
    revisits = records.filter(is_revisit).select(
        struct("*").alias("row"), join_key, "record_id"
    )
    response_lookup = responses.select(
        explode(array("record_id", "stated_digest")).alias("reference"),
        struct("page_id", *payload_columns).alias("response"),
    )
    referenced_responses = response_lookup.join(
        revisits.select("reference").distinct(), "reference", "left_semi"
    )
    originals = referenced_responses.groupBy("reference").agg(
        F.max("response").alias("response")
    )
    joined = salted_join(
        revisits, originals, ["reference"], "left", salt_by=["record_id"]
    )
    resolved_columns = (
        col("response" if name in payload_columns else "row")[name].alias(name)
        for name in records.columns
    )
    resolved = joined.select(
        *resolved_columns, col("response.page_id").alias("refers_to")
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def merge_archives(
    spark: SparkSession,
    sources: Sequence[str],
    path: str,
    min_payload_bytes: int = 1000,
    bytes_per_file: int = 64 << 20,
    compression_level: int = 3,
) -> None:
    """Merge the responses and revisits in ``sources`` into the new directory ``path``, deduplicating across sources.

    Each record keeps its url, date, HTTP headers and payload bytes, and gets new WARC headers. The response is chosen
    as in ``write_archives``, with ties broken by the latest date. Other record types are dropped. If a revisit's
    response is missing from all sources, raises ``ValueError`` before writing, as the output would not be
    self-contained.
    """
    records = resolve_revisits(read_archives(spark, *sources)).fillna(
        UNKNOWN_DATE, ["date"]
    )
    if (
        orphan := records.filter("payload_digest IS NULL")
        .select("archive", "url")
        .first()
    ):
        raise ValueError(
            f"The revisit of {orphan.url} in {orphan.archive} has its response in none of the sources"
        )
    _write(
        _deduplicate_payloads(records, min_payload_bytes),
        path,
        bytes_per_file,
        compression_level,
    )
