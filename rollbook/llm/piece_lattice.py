"""Viterbi segmentation of a text chunk: the best path through its piece lattice in the max-plus semiring.

For a unigram model, an edge's weight is the piece's log probability. BPE models use the same search: a sequence of
pieces is the BPE encoding if and only if every adjacent pair encodes to itself (Berglund and van der Merwe, NCMA
2023), so an edge has weight 0 if its piece forms such a pair with the previous one, and negative infinity otherwise.

A path's state at a chunk boundary is the piece covering the last character before the boundary, plus how far that
piece extends past it. A chunk's transfer matrix holds the best weight from each start state to each end state.
"""

import re
import struct
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from rollbook.llm.piece_model import SPACE_MARK, PieceModel

State = tuple[int, str]
Matrix = dict[tuple[State, State], float]

# The state at the start and end of a document.
BOUNDARY_STATE: State = (0, "")

_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_ENTRIES = 300_000


class _BoundedCache(dict):
    """Memoizes a single-argument function, clearing all entries when the size limit is reached."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self.function(key)
        return value


def multiply(left: Matrix, right: Matrix) -> Matrix:
    """Return the max-plus matrix product, which is associative. Missing entries represent negative infinity."""
    product = {}
    for (start_state, left_end), left_weight in left.items():
        for (right_start, end_state), right_weight in right.items():
            if right_start == left_end and left_weight + right_weight > product.get(
                (start_state, end_state), float("-inf")
            ):
                product[start_state, end_state] = left_weight + right_weight
    return product


def multiply_matrices(matrices: Sequence[Matrix]) -> Matrix:
    return reduce(multiply, matrices)


def best_path_states(
    matrices: Sequence[Matrix], start_state: State, end_state: State
) -> list[State]:
    """Return the states on the best path between two states: one before the first matrix and one after each matrix."""
    prefix_products = [{(start_state, start_state): 0.0}]
    for matrix in matrices[:-1]:
        prefix_products.append(multiply(prefix_products[-1], matrix))
    states = [end_state]
    for prefix, matrix in zip(reversed(prefix_products), reversed(matrices)):
        incoming = {
            source: weight
            for (source, target), weight in matrix.items()
            if target == states[-1]
        }
        states.append(
            max(
                (weight + incoming[state], state)
                for (_, state), weight in prefix.items()
                if state in incoming
            )[1]
        )
    return states[::-1]


class Lattice:
    """Lattice search over one chunk, ``text[begin:stop]``, where ``text`` has a piece's length of context on each side.

    A chunk's inner words lie on every path, regardless of its boundary states.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._prefixes = {
            piece[:length]
            for piece in model.scores
            for length in range(2, len(piece) + 1)
        }
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._apart = _BoundedCache(self._stay_apart)
        # If no piece spans a word boundary, every path passes through it and words can be searched independently.
        spans_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in model.scores
        )
        self._word = re.compile(
            "(?s).+" if spans_words else f"{SPACE_MARK}*+[^{SPACE_MARK}]+|{SPACE_MARK}+"
        )

    def transfer_matrix(self, text: str, begin: int, stop: int) -> Matrix:
        """Return the chunk's transfer matrix, excluding the weight of its inner words, which all paths share."""
        start_states = self._states_at(text, begin) if begin else [BOUNDARY_STATE]
        if not (inner_span := self._inner_span(text, begin, stop)):
            return self._matrix(text, begin, stop, start_states)
        head_matrix = self._matrix(
            text[: inner_span[0]], begin, inner_span[0], start_states
        )
        return multiply(
            head_matrix, self._matrix(text, inner_span[1], stop, [BOUNDARY_STATE])
        )

    def backtrace(
        self, text: str, begin: int, stop: int, start_state: State, end_state: State
    ) -> bytes:
        """Return the packed 32-bit ids of the pieces that begin in the chunk on the best path between two states."""
        head_ids, inner_text, tail_ids = self.trace_ends(
            text, begin, stop, start_state, end_state
        )
        inner_ids = (
            self._trace(word, 0, len(word), BOUNDARY_STATE, BOUNDARY_STATE)
            for word in self._word.findall(inner_text)
        )
        return b"".join([head_ids, *inner_ids, tail_ids])

    def trace_ends(
        self, text: str, begin: int, stop: int, start_state: State, end_state: State
    ) -> tuple[bytes, str, bytes]:
        """Return the packed ids that depend on ``start_state``, the inner words, and the ids that depend on ``end_state``."""
        if not (inner_span := self._inner_span(text, begin, stop)):
            return self._trace(text, begin, stop, start_state, end_state), "", b""
        # A document's first and last words do not depend on a state, so treat them as inner words.
        head_stop = begin if start_state == BOUNDARY_STATE else inner_span[0]
        tail_begin = stop if end_state == BOUNDARY_STATE else inner_span[1]
        head_ids = self._trace(text, begin, head_stop, start_state, BOUNDARY_STATE)
        tail_ids = self._trace(text, tail_begin, stop, BOUNDARY_STATE, end_state)
        return head_ids, text[head_stop:tail_begin], tail_ids

    def _inner_span(self, text: str, begin: int, stop: int) -> tuple[int, int] | None:
        """Return the end of the chunk's first word and the start of its last, or None if it has fewer than two words."""
        first_word = self._word.match(text, begin, stop)
        if not first_word or first_word.end() == stop:
            return None
        last_word_start = text.rindex(SPACE_MARK, begin, stop)
        while text[last_word_start - 1] == SPACE_MARK:
            last_word_start -= 1
        return first_word.end(), last_word_start

    def _states_at(self, text: str, boundary: int) -> list[State]:
        states = {(0, text[boundary - 1])}
        for begin in range(boundary):
            end = max(boundary, begin + 2)
            while end <= len(text) and text[begin:end] in self._prefixes:
                if text[begin:end] in self._model.scores:
                    states.add((end - boundary, text[begin:end]))
                end += 1
        return sorted(states)

    def _matrix(
        self, text: str, begin: int, stop: int, start_states: Sequence[State]
    ) -> Matrix:
        return {
            (
                start_state,
                BOUNDARY_STATE if stop == len(text) else (end - stop, piece),
            ): weight
            for start_state in start_states
            for end, (weight, piece) in self._forward(
                text, begin, stop, start_state
            ).items()
            if end >= stop
        }

    def _forward(
        self, text: str, begin: int, stop: int, start_state: State
    ) -> dict[int, tuple[float, str]]:
        """Map each position reachable by pieces that begin before ``stop`` to its best weight and last piece."""
        scores = self._model.scores
        prefixes = self._prefixes
        is_valid_pair = self._apart
        is_bpe = self._model.is_bpe
        best = {begin + start_state[0]: (0.0, start_state[1])}
        text_length = len(text)
        for pos in range(begin + start_state[0], stop):
            if pos not in best:
                continue
            weight, prev_piece = best[pos]
            for end in range(pos + 1, text_length + 1):
                piece = text[pos:end]
                if end > pos + 1 and piece not in scores:
                    if piece in prefixes:
                        continue
                    break
                if is_bpe:
                    # BPE encodings are unique, so the first path to reach a position is the only one.
                    if end not in best and is_valid_pair[prev_piece, piece]:
                        best[end] = weight, piece
                else:
                    path_weight = weight + scores.get(piece, self._unknown_score)
                    if end not in best or path_weight > best[end][0]:
                        best[end] = path_weight, piece
        return best

    def _trace(
        self, text: str, begin: int, stop: int, start_state: State, end_state: State
    ) -> bytes:
        model = self._model
        best = self._forward(text, begin, stop, start_state)
        pos = stop + end_state[0]
        ids = []
        while pos > begin + start_state[0]:
            piece = best[pos][1]
            if piece in model.ids:
                ids.append(model.ids[piece])
            else:
                ids += (
                    map(model.byte_ids.get, reversed(piece.encode()))
                    if model.byte_ids
                    else [model.unknown_id]
                )
            pos -= len(piece)
        return struct.pack(f"<{len(ids)}i", *reversed(ids))

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether the pair BPE-encodes to itself, applying the highest-scoring merge first (leftmost on ties)."""
        symbols = list("".join(pair))
        scores = self._model.scores
        while merges := [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            pos = min(merges)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == [piece for piece in pair if piece]
