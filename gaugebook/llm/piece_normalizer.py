"""SentencePiece text normalization, implemented as a deterministic transducer over UTF-8 bytes.

A model stores its rewrite rules, such as those of NFKC, as a double-array trie whose final states
point to their replacements. The leftmost-longest match applies, and unmatched characters pass
through. Spaces are then normalized according to the model's settings.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugebook.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets

SPACE_MARK = "\u2581"

# Bit masks for the fields of a 32-bit double-array unit.
_LABEL = 1 << 31 | 0xFF
_IS_FINAL = 1 << 8
_IS_FAR = 1 << 9
_VALUE = (1 << 31) - 1


class Normalizer:
    """A text normalizer. ``rules`` is a model's precompiled character map, and may be empty."""

    def __init__(self, rules: bytes, adds_space: bool, trims_spaces: bool):
        self.adds_space = adds_space
        self.trims_spaces = trims_spaces
        trie_end = 4 + int.from_bytes(rules[:4], "little")
        self._units = np.frombuffer(rules[4:trie_end], "<u4").astype(np.int64)
        child_offsets = (self._units >> 10) << np.where(self._units & _IS_FAR, 8, 0)
        self._targets = np.arange(len(self._units)) ^ child_offsets
        outputs = rules[trie_end:].split(b"\0")
        self._outputs = pa.array(outputs, pa.binary())
        self._output_starts = sizes_to_offsets([len(output) + 1 for output in outputs])

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Normalize texts for lexicon lookup, replacing ``SPACE_MARK`` with a plain space."""
        texts = texts.cast(pa.string())
        is_empty = pc.equal(texts, "")
        if len(self._units):
            texts = self._rewrite(texts)
        if self.trims_spaces:
            texts = pc.ascii_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.adds_space:
            texts = pc.if_else(
                is_empty, "", pc.binary_join_element_wise("", texts, " ")
            )
        return pc.ascii_rtrim(texts, " ") if self.trims_spaces else texts

    def _rewrite(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        start, end, output_idx = self._longest_rules(data, offsets)
        is_selected = _select_leftmost_matches(start, end)
        boundaries = np.unique(
            np.concatenate([offsets, start[is_selected], end[is_selected]])
        )
        parts = pc.replace_with_mask(
            to_binary_array(data, boundaries),
            pa.array(np.isin(boundaries[:-1], start[is_selected])),
            self._outputs.take(output_idx[is_selected]),
        )
        data, part_offsets = flatten_bytes(parts)
        return to_binary_array(
            data, part_offsets[np.searchsorted(boundaries, offsets)]
        ).view(pa.string())

    def _longest_rules(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and output index of the longest match at each byte offset.

        The trie traversal is vectorized over all start offsets.
        """
        text_end = np.repeat(offsets[1:], np.diff(offsets))
        ends, values = np.zeros((2, len(data)), np.int64)
        start = np.arange(len(data))
        state = self._targets[0]
        length = 1
        while len(start):
            byte = data[start + length - 1]
            unit = self._units[state ^ byte]
            state = self._targets[state ^ byte]
            has_transition = unit & _LABEL == byte
            is_final = has_transition & (unit & _IS_FINAL > 0)
            ends[start[is_final]] = start[is_final] + length
            values[start[is_final]] = self._units[state[is_final]] & _VALUE
            is_active = has_transition & (start + length < text_end[start])
            start = start[is_active]
            state = state[is_active]
            length = length + 1
        start = np.flatnonzero(ends)
        return start, ends[start], np.searchsorted(self._output_starts, values[start])


def _select_leftmost_matches(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a mask of leftmost non-overlapping matches, looping only over the rare overlaps."""
    is_selected = np.ones(len(start), bool)
    last_end = 0
    for idx in np.flatnonzero(start[1:] < np.maximum.accumulate(end)[:-1]) + 1:
        if is_selected[idx - 1]:
            last_end = end[idx - 1]
        is_selected[idx] = start[idx] >= last_end
    return is_selected
