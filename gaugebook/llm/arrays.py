"""Arrow and NumPy helpers with which tasks work on many rows at once, in bounded memory."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row counts for besides its text, so that a chunk of empty texts is bounded too.
ROW_BYTES = 64


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, followed by where the last one ends."""
    is_bound = np.ones(len(keys[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_bound)


def run_slices(*keys: np.ndarray) -> list[slice]:
    """The runs of equal keys."""
    return [slice(start, end) for start, end in pairwise(run_bounds(*keys).tolist())]


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of consecutive segments starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of consecutive segments, its segment and its place in that segment."""
    segment = np.repeat(np.arange(len(sizes)), sizes)
    return segment, np.arange(len(segment)) - sizes_to_offsets(sizes)[segment]


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    """Consecutive rows that hold ``chunk_bytes`` of text, and one more text at most."""
    sizes = pc.binary_length(texts).to_numpy() + ROW_BYTES
    return run_slices(sizes_to_offsets(sizes)[:-1] // chunk_bytes)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """``batches`` cut by the size of their ``text`` column. No text is ever split."""
    for batch in batches:
        for rows in chunk_slices(batch["text"], chunk_bytes):
            yield batch[rows]


def whole_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Batches sorted by ``keys``, cut anew so that none splits a group, each with its groups."""
    unfinished = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        *groups, last = run_slices(*(rows[key].to_numpy() for key in keys))
        if groups:
            yield rows[: last.start], groups
        unfinished = [rows[last]]
    for rows in unfinished:
        yield rows, [slice(0, len(rows))]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end, and the offsets of the strings in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of strings without nulls, end to end, and the offsets of the strings."""
    joined = flatten_bytes(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def flatten_values(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of lists without nulls, end to end, and the offsets of the lists in them."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A list for each row of ``matrix``."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The memory of ``values``, cut into byte strings at the items ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit word that starts at each byte, reading zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
