import random
import struct
from itertools import pairwise

import pytest
from sentencepiece import SentencePieceProcessor

from rollbook.llm import piece_batches, queries
from rollbook.llm.piece_lattice import (
    BOUNDARY_STATE,
    Lattice,
    multiply,
    best_path_states,
)
from rollbook.llm.piece_model import PieceModel, load_model, parse_model
from rollbook.llm.pieces import decode, encode, encode_and_verify
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, load, rows_of

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a" * 1001,
    "=" * 333 + " " * 100 + "-" * 77,
    "naïve 😀 漢字かな\x00\t<s> <0x41>\r\n" * 20,
    random_text(1, 200).replace(" ", ""),
    "  The internationalisation of 1234567 things.  " * 10,
]


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def tokenizer(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def scan_token_ids(lattice, text, chunk_chars, overlap):
    """Tokenize one text by running the full chunked lattice scan locally, without Spark."""
    chunks = []
    for offset in range(0, len(text), chunk_chars):
        window = text[max(offset - overlap, 0) : offset + chunk_chars + overlap]
        chunks.append(
            (
                window,
                min(offset, overlap),
                min(min(offset, overlap) + chunk_chars, len(window)),
            )
        )
    states = best_path_states(
        [lattice.transfer_matrix(*chunk) for chunk in chunks],
        BOUNDARY_STATE,
        BOUNDARY_STATE,
    )
    packed = b"".join(
        lattice.backtrace(*chunk, *state_pair)
        for chunk, state_pair in zip(chunks, pairwise(states))
    )
    return list(struct.unpack(f"<{len(packed) // 4}i", packed))


def test_token_ids_match_sentencepiece(spark, data_dir, tokenizer):
    rows = rows_of(queries.piece_encoding(spark, data_dir))
    texts = {row["doc_id"]: row["text"] or "" for row in load(data_dir, "documents")}
    assert {row["doc_id"]: row["token_ids"] for row in rows} == dict(
        zip(texts, tokenizer.encode([*texts.values()]))
    )
    assert (
        all(row["round_trip"] for row in rows)
        and max(row["n_chunks"] for row in rows) > 1
    )


def test_edge_case_rows_with_small_chunks_and_groups(spark, model, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, EDGE_CASE_TEXTS[2]),
        (3, EDGE_CASE_TEXTS[3]),
        (3, EDGE_CASE_TEXTS[4]),
        (9, None),
    ]
    rows.append((10, random_text(2, 3000)))
    docs = with_conflicting_columns(
        documents(spark, rows), "key", "token_ids", "chunk_no"
    )
    result = encode_and_verify(docs, model, chunk_chars=17, group_size=7).select(
        "doc_id", "token_ids", "round_trip"
    )
    expected = [
        {
            "doc_id": doc_id,
            "token_ids": tokenizer.encode(text or ""),
            "round_trip": True,
        }
        for doc_id, text in rows
    ]
    assert_same_rows(result, expected)


def test_bpe_scan_matches_sentencepiece_on_random_text(model, tokenizer):
    rng, lattice = random.Random(0), Lattice(model)
    for _ in range(300):
        text = "".join(
            rng.choices(
                [*"aeinst  .=\n😀é", "the", "ing", "tion", "    "], k=rng.randint(1, 80)
            )
        )
        assert scan_token_ids(
            lattice, tokenizer.normalize(text), rng.randint(16, 30), 16
        ) == tokenizer.encode(text)


def test_batch_token_ids_are_unaffected_by_cache_eviction(
    model, tokenizer, monkeypatch
):
    monkeypatch.setattr(piece_batches, "_REMEMBERED_BYTES", 300)
    rng = random.Random(3)
    tracer = piece_batches.BatchTracer(model)
    # U+2014 and U+2582 share their leading UTF-8 bytes with the whitespace marker, U+2581.
    symbols = [*"aeinst  .\n😀é—▂▁", "the", "   "]
    for batch_size in [1, 1, 2, *[20] * 30]:
        texts = [
            "".join(rng.choices(symbols, k=rng.randint(0, batch_size * 2 - 2)))
            for _ in range(batch_size)
        ]
        packed = tracer.backtrace(
            (text, 0, len(text), BOUNDARY_STATE, BOUNDARY_STATE)
            for text in map(tokenizer.normalize, texts)
        )
        assert piece_batches.unpack_ids(packed).to_pylist() == tokenizer.encode(texts)


@pytest.mark.parametrize(
    "pieces", ["a b ▁ ab ba aab ▁a ▁ab bbbb", "a b ▁ ab b▁a a▁ ▁▁ aba"]
)
def test_unigram_scan_finds_optimal_segmentation(pieces):
    rng, pieces = random.Random(1), pieces.split()
    scores = {piece: -float(rng.randint(1, 6)) for piece in pieces}
    lattice = Lattice(
        PieceModel(
            b"",
            False,
            False,
            scores,
            {piece: n for n, piece in enumerate(pieces)},
            {},
            99,
            [],
        )
    )
    for _ in range(200):
        text = "".join(rng.choices("aabb▁", k=rng.randint(1, 40)))
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[end - len(piece)] + scores[piece]
                    for piece in pieces
                    if text.endswith(piece, 0, end)
                )
            )
        segmentation = [
            pieces[token_id]
            for token_id in scan_token_ids(lattice, text, rng.randint(4, 9), 4)
        ]
        assert (
            "".join(segmentation) == text
            and sum(map(scores.get, segmentation)) == best_scores[-1]
        )


def test_multiply_is_associative():
    rng = random.Random(2)
    states = [(n, "x") for n in range(4)]
    a, b, c = (
        {
            (s, t): float(rng.randint(-9, 0))
            for s in states
            for t in states
            if rng.random() < 0.7
        }
        for _ in "abc"
    )
    assert multiply(multiply(a, b), c) == multiply(a, multiply(b, c))


def test_decodes_edge_case_token_ids(spark, model, tokenizer):
    hello_ids = tokenizer.encode("hello")
    token_ids = [
        None,
        [],
        [1, *hello_ids, 2],
        [None, *hello_ids],
        [model.byte_ids[0xFF]],
        tokenizer.encode("a▁b"),
    ]
    encoded = with_conflicting_columns(
        spark.createDataFrame(enumerate(token_ids), "n int, token_ids array<int>"),
        "text",
    )
    texts = [row["text"] for row in rows_of(decode(encoded, model).orderBy("n"))]
    assert texts == [None, "", "hello", "hello", "\ufffd", "a b"]


def test_rejects_unsupported_settings(spark, model):
    # The appended protobuf field overrides the model type with "word".
    with pytest.raises(ValueError, match="unigram and BPE"):
        parse_model(model.serialized + b"\x12\x02\x18\x03")
    with pytest.raises(ValueError, match="longest piece"):
        encode(documents(spark, []), model, chunk_chars=3)


def test_empty_table(spark, model):
    assert encode_and_verify(documents(spark, []), model).count() == 0
