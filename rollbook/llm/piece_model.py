"""Parse a SentencePiece model file into the lookup tables needed for lattice search."""

import os
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_KIND, _ADDS_SPACE = 3, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
# Appending this normalizer spec to a model disables the character map, the dummy prefix and whitespace removal.
IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel(NamedTuple):
    serialized: bytes
    is_bpe: bool
    adds_space: bool
    scores: dict[str, float]
    ids: dict[str, int]
    # Token id for each byte value. Empty unless the model uses byte fallback.
    byte_ids: dict[int, int]
    unknown_id: int
    # UTF-8 surface form of each token id.
    surfaces: list[bytes]


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message. The tokenizer API does not expose the model type."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield tag >> 3, value


def parse_model(serialized: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raise ValueError for other model types and for user-defined or unused pieces."""
    fields = list(_fields(serialized))
    trainer_spec, normalizer_spec = (
        dict(
            _fields(
                b"".join(
                    value for field_no, value in fields if field_no == spec_field_no
                )
            )
        )
        for spec_field_no in (_TRAINER, _NORMALIZER)
    )
    model_type = trainer_spec.get(_MODEL_KIND, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("Only unigram and BPE models are supported")

    scores = {}
    ids = {}
    byte_ids = {}
    unknown_id = 0
    surfaces = []
    for piece_id, piece in enumerate(
        dict(_fields(value)) for field_no, value in fields if field_no == _PIECES
    ):
        text = piece[_PIECE_TEXT].decode()
        piece_type = piece.get(_PIECE_KIND, _NORMAL)
        if piece_type == _NORMAL:
            ids[text], (scores[text],) = piece_id, struct.unpack(
                "<f", piece.get(_PIECE_SCORE, bytes(4))
            )
            surfaces.append(text.replace(SPACE_MARK, " ").encode())
        elif piece_type == _BYTE:
            byte_ids[int(text[1:-1], 16)] = piece_id
            surfaces.append(bytes([int(text[1:-1], 16)]))
        elif piece_type == _UNKNOWN:
            unknown_id = piece_id
            surfaces.append(" ⁇ ".encode())
        elif piece_type == _CONTROL:
            surfaces.append(b"")
        else:
            raise ValueError(
                f"User-defined and unused pieces are not supported: {text}"
            )
    adds_space = bool(normalizer_spec.get(_ADDS_SPACE, True))
    return PieceModel(
        serialized,
        model_type == _BPE,
        adds_space,
        scores,
        ids,
        byte_ids,
        unknown_id,
        surfaces,
    )


def load_model(path: str | None = None) -> PieceModel:
    """Load the model at ``path``, or the default model from ``TOKENIZER_DIR`` if no path is given.

    The file only needs to exist on the driver.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a SentencePiece model, or set TOKENIZER_DIR")
    return parse_model(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)).read_bytes()
    )
