"""Distributed SentencePiece encoding using a parallel max-plus scan, and decoding.

Documents are split into chunks at fixed offsets, which may fall inside a word or a piece. Each chunk yields a
transfer matrix (see ``piece_lattice``). Matrices are multiplied in groups, a scan over a document's group products
resolves the states between groups, and a scan within each group resolves the state at every chunk boundary. Each
chunk is then backtracked independently. The token ids match those from encoding the whole document at once.

A document that fits in one chunk has known states at both ends, so it is encoded without a shuffle.
"""

import json
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

from rollbook.functions.text import or_empty
from rollbook.llm.batches import add_text_column, map_rows, map_slices
from rollbook.llm.columns import fields
from rollbook.llm.piece_batches import BatchTracer, unpack_ids
from rollbook.llm.piece_lattice import (
    BOUNDARY_STATE,
    Lattice,
    Matrix,
    State,
    multiply_matrices,
    best_path_states,
)
from rollbook.llm.piece_model import SPACE_MARK, PieceModel
from rollbook.runtime import get_shuffle_partitions, write_scratch_table

_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long, carried: array<long>>"
_ENCODED_SCHEMA = (
    f"{_KEY_SCHEMA}, n_chunks long, round_trip boolean, token_ids array<int>"
)

# Matches the seed used by Spark's xxhash64.
_HASH_SEED = 42
# Larger batches have a smaller share of distinct words to encode.
_TRACEBACK_BATCH_BYTES = 6 << 20


class _DecoderTables(NamedTuple):
    """Lookup tables by token id: the surface form, whether it is non-empty, and whether it can hold the dummy prefix."""

    surfaces: pa.BinaryArray
    spells_something: np.ndarray
    added_spaces: np.ndarray

    def spell(self, ids: pa.ListScalar) -> str | None:
        if not ids.is_valid:
            return None
        token_ids = ids.values.drop_null().to_numpy()
        token_ids = token_ids[self.spells_something.take(token_ids)]
        surfaces = pa.ListArray.from_arrays(
            [0, len(token_ids)], self.surfaces.take(token_ids)
        )
        text_bytes = pc.binary_join(surfaces, b"")[0].as_py()
        return text_bytes[self.added_spaces[token_ids[:1]].sum() :].decode(
            errors="replace"
        )

    def verify(
        self, keys: pa.StructArray, packed_ids: pa.BinaryArray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return whether each document's decoded text matches the hash in its key, along with the unpacked ids."""
        ids = unpack_ids(packed_ids)
        hashes = np.array(
            [xxh64_intdigest(self.spell(row).encode(), _HASH_SEED) for row in ids],
            np.uint64,
        )
        return hashes.view(np.int64) == keys.field("text_hash").to_numpy(), ids


def _broadcast_decoder_tables(spark: SparkSession, model: PieceModel) -> Broadcast:
    """Broadcast the ``_DecoderTables`` fields as a plain tuple, so executors can unpickle it without this package."""
    added_spaces = np.zeros(len(model.surfaces), np.int8)
    added_spaces[
        [
            token_id
            for piece, token_id in model.ids.items()
            if piece.startswith(SPACE_MARK)
        ]
    ] = model.adds_space
    has_surface = np.array([bool(surface) for surface in model.surfaces])
    return spark.sparkContext.broadcast(
        (pa.array(model.surfaces), has_surface, added_spaces)
    )


def _matrix_to_json(matrix: Matrix) -> str:
    return json.dumps([(start, end, weight) for (start, end), weight in matrix.items()])


def _matrix_from_json(text: str) -> Matrix:
    return {
        (tuple(start), tuple(end)): weight for start, end, weight in json.loads(text)
    }


def _boundary_states_from_json(text: str) -> list[State]:
    return [tuple(state) for state in json.loads(text)]


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def _split_into_chunks(
    texts: DataFrame, model_bc: Broadcast, chunk_chars: int
) -> DataFrame:
    """Split documents into normalized chunks, shuffled across the cluster and deduplicated with a count in n_copies."""

    def split_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        model = PieceModel(*model_bc.value)
        normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        max_piece_length = max(map(len, model.scores))
        for key, text in rows:
            text = normalize(text)
            for chunk_no, offset in enumerate(range(0, len(text) or 1, chunk_chars)):
                begin = min(offset, max_piece_length)
                window = text[offset - begin : offset + chunk_chars + max_piece_length]
                yield key, chunk_no, window, begin, min(
                    begin + chunk_chars, len(window)
                )

    chunks = map_rows(
        texts,
        split_documents,
        f"{_KEY_SCHEMA}, chunk_no int, text string, begin int, stop int",
    )
    chunk = first(struct("text", "begin", "stop")).alias("chunk")
    return write_scratch_table(
        chunks.groupBy("key", "chunk_no").agg(chunk, count("*").alias("n_copies"))
    )


def _compute_transfer_matrices(chunks: DataFrame, model_bc: Broadcast) -> DataFrame:
    def compute_matrices(rows: Iterator[tuple]) -> Iterator[tuple]:
        lattice = Lattice(PieceModel(*model_bc.value))
        return (
            (key, chunk_no, _matrix_to_json(lattice.transfer_matrix(*chunk)))
            for key, chunk_no, *chunk in rows
        )

    return map_rows(
        chunks.select("key", "chunk_no", "chunk.*"),
        compute_matrices,
        f"{_KEY_SCHEMA}, chunk_no int, matrix string",
    )


def _multiply_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, group_no, matrices in rows:
        yield key, group_no, _matrix_to_json(
            multiply_matrices(list(map(_matrix_from_json, matrices)))
        )


def _resolve_boundary_states(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the start and end states of each matrix in a sequence, given those of the whole sequence."""
    for key, first_index, matrices, states_json in rows:
        states = best_path_states(
            list(map(_matrix_from_json, matrices)),
            *_boundary_states_from_json(states_json),
        )
        for index, state_pair in enumerate(pairwise(states), first_index):
            yield key, index, json.dumps(state_pair)


def _scan_boundary_states(matrices: DataFrame, group_size: int) -> DataFrame:
    """Compute each chunk's start and end states with a two-level up-sweep and down-sweep."""
    group_no = expr(f"int(chunk_no div {group_size})").alias("group_no")
    grouped = matrices.groupBy("key", group_no)
    groups = write_scratch_table(
        grouped.agg(_collect_ordered("chunk_no", "matrix").alias("matrices"))
    )
    products = map_rows(
        groups, _multiply_groups, f"{_KEY_SCHEMA}, group_no int, matrix string"
    )
    documents = products.groupBy("key").agg(
        lit(0),
        _collect_ordered("group_no", "matrix"),
        lit(json.dumps([BOUNDARY_STATE, BOUNDARY_STATE])),
    )
    group_states = map_rows(
        documents.toDF("key", "first", "matrices", "ends"),
        _resolve_boundary_states,
        f"{_KEY_SCHEMA}, group_no int, ends string",
    )
    first_chunk_no = (col("group_no") * group_size).alias("first")
    groups_with_states = groups.join(group_states, ["key", "group_no"]).select(
        "key", first_chunk_no, "matrices", "ends"
    )
    return map_rows(
        groups_with_states,
        _resolve_boundary_states,
        f"{_KEY_SCHEMA}, chunk_no int, ends string",
    )


def _backtrack_chunks(
    chunks: DataFrame, boundary_states: DataFrame, model_bc: Broadcast
) -> DataFrame:
    def make_backtracker() -> Callable:
        tracer = BatchTracer(PieceModel(*model_bc.value))

        def backtrack_batch(
            keys: pa.Array,
            chunk_nos: pa.Array,
            n_copies: pa.Array,
            *chunk_columns: pa.Array,
        ) -> tuple:
            rows = zip(*(column.to_pylist() for column in chunk_columns))
            return (
                keys,
                chunk_nos,
                n_copies,
                tracer.backtrace(
                    (*chunk, *_boundary_states_from_json(states_json))
                    for states_json, *chunk in rows
                ),
            )

        return backtrack_batch

    rows = chunks.join(boundary_states, ["key", "chunk_no"]).select(
        "key", "chunk_no", "n_copies", "ends", "chunk.*"
    )
    return map_slices(
        rows,
        make_backtracker,
        f"{_KEY_SCHEMA}, chunk_no int, n_copies long, ids binary",
        _TRACEBACK_BATCH_BYTES,
    )


def _concat_chunks(encoded_chunks: DataFrame, decoder_bc: Broadcast) -> DataFrame:
    """Reassemble chunks into one row per document copy. Ids stay packed until here, so Spark shuffles plain bytes."""

    def concat_and_verify(keys: pa.Array, n_chunks: pa.Array, ids: pa.Array) -> tuple:
        packed_ids = pc.binary_join(ids.cast(pa.list_(pa.binary())), b"")
        return (
            keys,
            n_chunks,
            *_DecoderTables(*decoder_bc.value).verify(keys, packed_ids),
        )

    # Collecting ids does not reduce their size, so repartition first to avoid a partial aggregate before the shuffle.
    grouped = encoded_chunks.repartition(
        get_shuffle_partitions(encoded_chunks.sparkSession), "key"
    ).groupBy("key", "n_copies")
    documents = grouped.agg(
        count("*").alias("n_chunks"), _collect_ordered("chunk_no", "ids").alias("ids")
    )
    copies = documents.withColumn("copy", explode(sequence(lit(1), "n_copies")))
    return map_slices(
        copies.select("key", "n_chunks", "ids"),
        lambda: concat_and_verify,
        _ENCODED_SCHEMA,
    )


def _encode_single_chunks(
    texts: DataFrame, model_bc: Broadcast, decoder_bc: Broadcast
) -> DataFrame:
    def make_encoder() -> Callable:
        model = PieceModel(*model_bc.value)
        tracer = BatchTracer(model)
        normalize = SentencePieceProcessor(model_proto=model.serialized).normalize

        def encode_batch(keys: pa.Array, raw_texts: pa.Array) -> tuple:
            chunks = (
                (text, 0, len(text), BOUNDARY_STATE, BOUNDARY_STATE)
                for text in map(normalize, raw_texts.to_pylist())
            )
            return (
                keys,
                np.ones(len(keys), np.int64),
                *_DecoderTables(*decoder_bc.value).verify(
                    keys, tracer.backtrace(chunks)
                ),
            )

        return encode_batch

    return map_slices(texts, make_encoder, _ENCODED_SCHEMA, _TRACEBACK_BATCH_BYTES)


def encode(
    docs: DataFrame,
    model: PieceModel,
    chunk_chars: int = 16_384,
    group_size: int = 512,
    carry: str | None = None,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and return doc_id, text_hash, n_chunks, round_trip and token_ids for each row.

    text_hash is the ``xxhash64`` of the text, and round_trip is true if the ids decode to text with the same hash.

    Each lattice search covers at most ``chunk_chars`` characters. With the defaults, each scan step holds at most 512
    matrices, even for the longest string Spark can store. Ties between unigram segmentations are broken
    deterministically for a given text and ``chunk_chars``. Without byte fallback, consecutive unknown characters may
    produce multiple unknown ids.

    Null text is treated as empty and produces no ids. Every input row produces one output row, including duplicates
    and rows with a null doc_id. Other columns are dropped, except for the numeric array column named by ``carry``,
    which is passed through. Empty input returns an empty result.
    """
    if chunk_chars < max(map(len, model.scores)):
        raise ValueError("A chunk must be at least as long as the longest piece")
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(model))
    decoder_bc = _broadcast_decoder_tables(docs.sparkSession, model)
    passthrough = (col(carry) if carry else lit(None)).cast("array<long>")
    key = fields(
        doc_id=col("doc_id").cast("long"),
        text_hash=xxhash64(or_empty("text")),
        carried=passthrough,
    )
    texts = docs.select(key.alias("key"), or_empty("text").alias("text"))
    # Byte length is an upper bound on character count and is available without scanning the string.
    is_long = octet_length("text") > chunk_chars
    chunks = _split_into_chunks(texts.filter(is_long), model_bc, chunk_chars)
    encoded_chunks = _backtrack_chunks(
        chunks,
        _scan_boundary_states(_compute_transfer_matrices(chunks, model_bc), group_size),
        model_bc,
    )
    encoded = _encode_single_chunks(
        texts.filter(~is_long), model_bc, decoder_bc
    ).unionByName(_concat_chunks(encoded_chunks, decoder_bc))
    rows = encoded.select("key.*", "n_chunks", "round_trip", "token_ids")
    return rows.withColumnRenamed("carried", carry) if carry else rows.drop("carried")


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode token_ids into a text column, replacing any existing column of that name.

    A null array decodes to null and an empty array to ''. Control ids and null elements are skipped, invalid UTF-8
    becomes U+FFFD, and an out-of-vocabulary id fails the job. As with the native tokenizer, the output is
    normalized text: a literal U+2581 decodes to a space.
    """
    decoder_bc = _broadcast_decoder_tables(encoded.sparkSession, model)
    return add_text_column(
        encoded,
        "token_ids",
        "text",
        lambda ids: _DecoderTables(*decoder_bc.value).spell(ids),
    )


def encode_and_verify(docs: DataFrame, model: PieceModel, **options) -> DataFrame:
    """Run ``encode`` with its round-trip check and return doc_id, n_tokens, n_chunks, round_trip and token_ids."""
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    encoded = encode(docs, model, **options)
    return encoded.select(
        "doc_id", n_tokens, *encoded.drop("doc_id", "text_hash").columns
    )
