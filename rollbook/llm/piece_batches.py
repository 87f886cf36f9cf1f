"""Batched backtracking over chunks in Arrow arrays, so only uncached words are converted to Python objects."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from rollbook.llm.piece_lattice import Lattice
from rollbook.llm.piece_model import SPACE_MARK, IDENTITY_NORMALIZER_SPEC, PieceModel

_ID_BYTES = 4
_REMEMBERED_BYTES = 8 << 20


def _offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int32)[
        values.offset : values.offset + len(values) + 1
    ]


def _binary_array_from_offsets(
    offsets: np.ndarray, content: pa.Buffer
) -> pa.BinaryArray:
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), content],
    )


def _pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    return _binary_array_from_offsets(
        _offsets(ids) * _ID_BYTES, ids.values.buffers()[1]
    )


def unpack_ids(packed_ids: pa.BinaryArray) -> pa.ListArray:
    """Return a zero-copy view of each binary value as a list of 32-bit token ids."""
    offsets = _offsets(packed_ids) // _ID_BYTES
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(packed_ids.buffers()[2], "<i4", offsets[-1])
    )


def _split_words(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split normalized texts into words, keeping leading space marks, and return the index of each text's first word."""
    offsets = _offsets(texts)
    mark_bytes = SPACE_MARK.encode()
    content = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
    mark_offsets = np.flatnonzero(content == mark_bytes[0])
    mark_offsets = mark_offsets[
        (content[mark_offsets + 1] == mark_bytes[1])
        & (content[mark_offsets + 2] == mark_bytes[2])
    ]
    is_word_start = np.zeros(len(content) + 1, bool)
    is_word_start[mark_offsets[np.diff(mark_offsets, prepend=0) != len(mark_bytes)]] = (
        is_word_start[offsets]
    ) = True
    word_offsets = np.flatnonzero(is_word_start)
    return _binary_array_from_offsets(
        word_offsets, texts.buffers()[2]
    ), np.searchsorted(word_offsets, offsets)


class BatchTracer:
    """Backtracks batches of chunks whose boundary states are known.

    Only words at chunk boundaries need a lattice search. Inner words lie on every path, so each distinct one is
    encoded once and cached, using the native tokenizer, which produces the same pieces several times faster.
    """

    def __init__(self, model: PieceModel):
        self._lattice = Lattice(model)
        self._tokenizer = SentencePieceProcessor(
            model_proto=model.serialized + IDENTITY_NORMALIZER_SPEC
        )
        self._words = self._ids = pa.array([], pa.binary())

    def backtrace(self, chunks: Iterable[tuple]) -> pa.BinaryArray:
        """Return the packed token ids of one or more chunks, each a tuple of ``Lattice.backtrace`` arguments."""
        heads, inner_texts, tails = map(
            pa.array, zip(*(self._lattice.trace_ends(*chunk) for chunk in chunks))
        )
        words, first_word_indices = _split_words(inner_texts)
        ids = self._ids_of(words)
        return pc.binary_join_element_wise(
            heads,
            _binary_array_from_offsets(
                _offsets(ids)[first_word_indices], ids.buffers()[2]
            ),
            tails,
            b"",
        )

    def _ids_of(self, words: pa.BinaryArray) -> pa.BinaryArray:
        while self._words.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        # Dictionary encoding assigns indices in order of first appearance, so cached words keep their indices.
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        if new_words := self._words[n_cached:].to_numpy(zero_copy_only=False).tolist():
            new_ids = pa.array(
                self._tokenizer.encode(new_words, num_threads=1), pa.list_(pa.int32())
            )
            self._ids = pa.concat_arrays([self._ids, _pack_ids(new_ids)])
        return self._ids.take(dict_encoded.indices[n_cached:])
