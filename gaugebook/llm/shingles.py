"""Word shingle sets, similarity sketches and exact Jaccard similarity.

Words are split on ASCII whitespace, and only A to Z are lowercased. Shingles are stored as
64-bit hashes.
"""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugebook.llm.arrays import (
    chunk_slices,
    expand_segments,
    flatten_bytes,
    sizes_to_offsets,
    run_bounds,
    sliding_uint64_words,
)

CHUNK_BYTES = 1 << 20

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 40
_BATCH_COLUMNS = 512


class ShingleSets(NamedTuple):
    """The distinct shingles of each text in one flat array, with per-text offsets."""

    shingles: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, rows: slice) -> "ShingleSets":
        bounds = self.offsets[rows.start : rows.stop + 1]
        return ShingleSets(self.shingles[bounds[0] : bounds[-1]], bounds - bounds[0])


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Compute the distinct ``width``-word shingles of each text. ``texts`` must not be empty.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    chunks = [
        _shingle_chunk(texts[rows], width) for rows in chunk_slices(texts, CHUNK_BYTES)
    ]
    shingles, sizes = map(np.concatenate, zip(*chunks))
    return ShingleSets(shingles, sizes_to_offsets(sizes))


def similarity_sketches(sets: ShingleSets, size: int) -> np.ndarray:
    """Compute ``size``-slot sketches whose per-slot collision probability is the Jaccard similarity.

    This is the fast similarity sketch of Dahlgaard, Knudsen and Thorup (2017). Each round hashes
    every shingle to a random bin, and a bin keeps the minimum hash from its earliest round. A set
    is done once all its bins are filled, usually in a round or two. If ``size`` rounds are not
    enough, ``size`` more each target one bin, so only an empty set ends up with empty slots.
    """
    sketches = np.full((len(sets.sizes), size), _EMPTY_SLOT)
    rows = np.flatnonzero(sets.sizes)
    shingles = sets.shingles
    sizes, n_hashed = sets.sizes[rows], 0
    for round_, seed in enumerate(
        np.arange(2 * size, dtype=np.uint64) * _GOLDEN_RATIO_64
    ):
        if not len(rows):
            break
        hashes = _mix_hash(shingles + seed)
        bins = (
            ((hashes >> 32) * size >> 32).view(np.int64)
            if round_ < size
            else round_ - size
        )
        values = hashes & ((1 << _FRACTION_BITS) - 1) | round_ << _FRACTION_BITS
        np.minimum.at(sketches.ravel(), np.repeat(rows * size, sizes) + bins, values)
        # Extra rounds never change a full sketch, and for tiny sets cost less than checking every bin.
        if (n_hashed := n_hashed + len(shingles)) >= len(rows) * size // 2:
            pending = (sketches[rows] == _EMPTY_SLOT).any(axis=1)
            n_hashed = 0
            rows = rows[pending]
            shingles = shingles[np.repeat(pending, sizes)]
            sizes = sizes[pending]
    return sketches


def band_width(threshold: float, sketch_size: int, miss_rate: float) -> int:
    """Return the largest LSH band width with a false negative rate <= ``miss_rate`` at ``threshold``."""
    widths = range(1, sketch_size + 1)
    valid_widths = (
        w for w in widths if (1 - threshold**w) ** (sketch_size // w) <= miss_rate
    )
    return max(valid_widths, default=1)


def band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of ``width`` slots, salting by position to distinguish the bands."""
    n_slots = sketches.shape[1] // width * width
    salted = _mix_hash(
        sketches[:, :n_slots] + np.arange(n_slots, dtype=np.uint64) * _GOLDEN_RATIO_64
    )
    return (
        salted.reshape(len(sketches), n_slots // width, width)
        .sum(axis=2)
        .view(np.int64)
    )


def similar_pairs(
    sets: ShingleSets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of sets whose exact Jaccard similarity is at least ``threshold``.

    All intersection sizes come from multiplying the incidence matrix by its transpose. Shingles
    found in exactly the same sets share a weighted column, so near-duplicates need few columns.
    """
    sizes = sets.sizes
    order = np.argsort(sets.shingles)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    bounds = run_bounds(sets.shingles[order])
    set_id_hashes = _mix_hash(np.arange(1, len(sizes) + 1, dtype=np.uint64))
    shared = np.flatnonzero(np.diff(bounds) > 1)
    membership_hashes = np.add.reduceat(set_id_hashes[set_ids], bounds[:-1])[shared]
    _, unique_idx, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )

    overlaps = np.zeros((len(sizes), len(sizes)))
    for batch_start in range(0, len(unique_idx), _BATCH_COLUMNS):
        columns = slice(batch_start, batch_start + _BATCH_COLUMNS)
        starts = bounds[shared[unique_idx[columns]]]
        ends = bounds[shared[unique_idx[columns]] + 1]
        column, position = expand_segments(ends - starts)
        incidence = np.zeros((len(sizes), len(starts)))
        incidence[set_ids[starts[column] + position], column] = 1
        overlaps += (incidence * weights[columns]) @ incidence.T

    # overlap / (a + b - overlap) >= p / q, rearranged to keep all values integral.
    overlaps *= threshold.numerator + threshold.denominator
    scaled_sizes = np.maximum(sizes, 1) * threshold.numerator
    overlaps -= scaled_sizes[:, None]
    return np.nonzero(np.triu(overlaps >= scaled_sizes, 1))


def _shingle_chunk(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, word_offsets = _hash_words(texts)
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that a short one still fills a shingle.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width), 0)
    rolling_hashes = padded[: len(padded) - width].copy()
    for step in range(1, width):
        rolling_hashes *= _GOLDEN_RATIO_64
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    row, position = expand_segments(counts)
    shingles = rolling_hashes[sizes_to_offsets(n_words + width)[row] + position]
    for start, end in pairwise(sizes_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    distinct = run_bounds(shingles, row)[:-1]
    return shingles[distinct], np.bincount(row[distinct], minlength=len(texts))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word in eight-byte blocks, and return the hashes with per-text offsets."""
    lowered = pc.ascii_lower(texts.cast(pa.string()))
    data, text_offsets = flatten_bytes(pc.binary_join_element_wise(lowered, "", " "))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    n_blocks = (ends - starts + 7) >> 3
    word, block = expand_segments(n_blocks)
    block_starts = starts[word] + 8 * block
    bytes_left = (ends[word] - block_starts).view(np.uint64)
    content = sliding_uint64_words(data)[block_starts] << 8 * (
        8 - np.minimum(bytes_left, 8)
    )
    hashes = np.zeros(len(starts), np.uint64)
    np.add.at(hashes, word, _mix_hash(content + bytes_left * _GOLDEN_RATIO_64))
    return hashes, np.searchsorted(starts, text_offsets)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31
