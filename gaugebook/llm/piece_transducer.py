"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

It is the composition of three transducers:

- the normalizer in :mod:`~gaugebook.llm.piece_normalizer`, which rewrites characters and spaces.
  It is deterministic, so it is applied first;
- the lexicon, a trie that emits a piece whenever it returns to its root, with a fallback arc that
  emits the bytes of any out-of-vocabulary character;
- for a byte-pair encoding (BPE) model, a filter whose state is the previous piece. Its arc to a
  piece has infinite weight if BPE merges would not leave the two adjacent. Piece scores alone do
  not determine a BPE segmentation, but a sequence is valid if and only if each adjacent pair is
  (Berglund et al., "Constructing a BPE Tokenization DFA", 2024).

Composing with an input gives an acyclic lattice, whose shortest path in the tropical semiring is
the encoding. The lattices of a whole batch are built and searched together.
"""

from collections.abc import Mapping
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gaugebook.llm.arrays import (
    expand_segments,
    flatten_code_points,
    to_list_array,
    sizes_to_offsets,
    run_slices,
)

_CODE_POINT_BITS = 21
_FALLBACK = -1
# SentencePiece scores an unknown character this much below its least likely piece.
_FALLBACK_PENALTY = 10.0
_PAIR_SLOTS = 2_000_003


class _Arcs(NamedTuple):
    """Lattice arcs that each consume characters from ``start`` to ``end`` and emit a piece."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


class _Merge(NamedTuple):
    """The score of a piece's next internal merge, and its first and last symbols before it."""

    score: float
    first: str
    last: str


class _MergeFilter:
    """Checks which pieces may be adjacent in a BPE encoding. Arcs are expanded lazily."""

    def __init__(self, pieces: Mapping[int, str], scores: np.ndarray):
        self._scores = {
            piece: float(scores[piece_id]) for piece_id, piece in pieces.items()
        }
        self._size = len(scores)
        histories = {
            piece_id: self._history(piece) for piece_id, piece in pieces.items()
        }
        # Drop unreachable pieces: those that merging their own characters does not produce.
        self.histories = {
            i: h for i, h in histories.items() if h[-1].first == pieces[i]
        }
        self._known_pairs = np.full(_PAIR_SLOTS, -1)
        self._known_answers = np.zeros(_PAIR_SLOTS, bool)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each piece in ``right`` may follow the corresponding one in ``left``."""
        pair_keys = left.astype(np.int64) * self._size + right
        slots = pair_keys % _PAIR_SLOTS
        allowed = self._known_answers[slots]
        is_cache_miss = self._known_pairs[slots] != pair_keys
        if is_cache_miss.any():
            new_keys, inverse = np.unique(pair_keys[is_cache_miss], return_inverse=True)
            results = np.array(
                [
                    self._stay_apart(*divmod(key, self._size))
                    for key in new_keys.tolist()
                ]
            )
            allowed[is_cache_miss] = results[inverse]
            self._known_pairs[new_keys % _PAIR_SLOTS] = new_keys
            self._known_answers[new_keys % _PAIR_SLOTS] = results
        return allowed

    def _history(self, piece: str) -> list[_Merge]:
        symbols, history = list(piece), []
        while True:
            scores = [self._scores.get(a + b, -inf) for a, b in pairwise(symbols)]
            history.append(
                _Merge(best_score := max(scores, default=-inf), symbols[0], symbols[-1])
            )
            if best_score == -inf:
                return history
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between the two pieces.

        Both merge histories are replayed highest score first, with ties going to the leftmost.
        """
        left_merges = iter(self.histories[left])
        right_merges = iter(self.histories[right])
        left_merge = next(left_merges)
        right_merge = next(right_merges)
        while True:
            boundary_score = self._scores.get(left_merge.last + right_merge.first, -inf)
            if (
                boundary_score > left_merge.score
                and boundary_score >= right_merge.score
            ):
                return False
            if left_merge.score == right_merge.score == -inf:
                return True
            if left_merge.score >= right_merge.score:
                left_merge = next(left_merges)
            else:
                right_merge = next(right_merges)


class PieceTransducer:
    """Encodes normalized text using a model's lexicon and merge filter.

    ``pieces`` maps the ids of normal pieces to their text, and ``byte_ids`` maps bytes to ids.
    """

    def __init__(
        self,
        pieces: Mapping[int, str],
        scores: np.ndarray,
        byte_ids: np.ndarray,
        is_bpe: bool,
    ):
        self._byte_ids = byte_ids
        self._filter = _MergeFilter(pieces, scores) if is_bpe else None
        fallback_weight = _FALLBACK_PENALTY - scores[list(pieces)].min()
        self._weights = np.append(-scores.astype(np.float64), fallback_weight)
        transitions, outputs = {}, {}
        for piece_id in self._filter.histories if self._filter else pieces:
            state = 0
            for character in pieces[piece_id]:
                label = state << _CODE_POINT_BITS | ord(character)
                state = transitions.setdefault(label, len(transitions) + 1)
            outputs[state] = piece_id
        self._labels, self._targets = np.array(sorted(transitions.items())).T.copy()
        self._outputs = np.full(len(transitions) + 1, _FALLBACK, np.int32)
        self._outputs[list(outputs)] = list(outputs.values())

    def transduce(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids along the shortest path through each text's lattice."""
        code_points, offsets = flatten_code_points(texts)
        path = self._shortest_path(
            self._compose(code_points, offsets), len(code_points)
        )
        is_fallback = path.piece == _FALLBACK
        unknown = code_points[path.start[is_fallback]]
        n_ids = np.ones(len(is_fallback), np.int64)
        n_ids[is_fallback] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown, side="right"
        )
        ids = np.repeat(path.piece, n_ids)
        unknown_bytes = unknown.tobytes().decode("utf-32-le").encode()
        ids[ids == _FALLBACK] = self._byte_ids[np.frombuffer(unknown_bytes, np.uint8)]
        return to_list_array(
            ids, sizes_to_offsets(n_ids)[np.searchsorted(path.start, offsets)]
        )

    def _compose(self, code_points: np.ndarray, offsets: np.ndarray) -> _Arcs:
        """Traverse the trie from all positions at once and return the arcs, shortest first."""
        text_end = np.repeat(offsets[1:], np.diff(offsets))
        start = np.arange(len(code_points))
        state = np.zeros(len(code_points), np.int64)
        arcs, length = [], 1
        while len(start) or length == 1:
            label = state << _CODE_POINT_BITS | code_points[start + length - 1]
            idx = np.searchsorted(self._labels[:-1], label)
            has_transition = self._labels[idx] == label
            state = self._targets[idx]
            piece = np.where(has_transition, self._outputs[state], _FALLBACK)
            has_output = (piece != _FALLBACK) | (length == 1)
            arcs.append(
                (start[has_output], start[has_output] + length, piece[has_output])
            )
            is_active = has_transition & (start + length < text_end[start])
            start = start[is_active]
            state = state[is_active]
            length = length + 1
        return _Arcs(*map(np.concatenate, zip(*arcs)))

    def _shortest_path(self, arcs: _Arcs, n_chars: int) -> _Arcs:
        """Run Viterbi search: relax the arcs by end position, then backtrack along the best ones.

        Positions that no arc spans are cut points on every path, so the segments between them are
        searched simultaneously. The filter lets only one path reach a position, so its state there
        is simply the best arc's piece.
        """
        interior_starts = np.bincount(arcs.start + 1, minlength=n_chars + 1)
        is_cut_point = (
            np.cumsum(interior_starts - np.bincount(arcs.end, minlength=n_chars + 1))
            == 0
        )
        cut_points = np.flatnonzero(is_cut_point)
        depth = expand_segments(np.diff(cut_points))[1][arcs.end - 1]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        arcs = _Arcs(*(column[order] for column in arcs))

        distance = np.full(n_chars + 1, inf)
        backpointer = np.zeros(n_chars + 1, np.int64)
        best_piece = np.full(n_chars + 1, _FALLBACK, np.int32)
        for level in run_slices(depth[order]):
            start, end, piece = (column[level] for column in arcs)
            is_interior = ~is_cut_point[start]
            cost = np.where(is_interior, distance[start], 0) + self._weights[piece]
            if self._filter:
                both_in_vocab = (best_piece[start] != _FALLBACK) & (piece != _FALLBACK)
                pairs = np.flatnonzero(is_interior & both_in_vocab)
                cost[
                    pairs[~self._filter.allows(best_piece[start[pairs]], piece[pairs])]
                ] = inf
            np.minimum.at(distance, end, cost)
            is_best = cost == distance[end]
            backpointer[end[is_best]], best_piece[end[is_best]] = (
                start[is_best],
                piece[is_best],
            )

        on_path = np.zeros(n_chars + 1, bool)
        end = cut_points[1:]
        while len(end):
            on_path[end] = True
            end = backpointer[end][~is_cut_point[backpointer[end]]]
        end = np.flatnonzero(on_path)
        return _Arcs(backpointer[end], end, best_piece[end])
