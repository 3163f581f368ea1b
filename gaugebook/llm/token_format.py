"""Bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All numbers are little-endian::

    file    = block ..., block table, trailer
    block   = one ENTRY_DTYPE record per document, then their token ids, packed LSB first
    table   = one BLOCK_DTYPE record per block
    trailer = one TRAILER_DTYPE record

Blocks contain whole documents in ascending ``doc_id`` order. The block table maps a document to
its block's byte offset, and the fixed bit width allows random access to any range of tokens.
"""

from collections.abc import Iterable
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from gaugebook.llm.arrays import sliding_uint64_words

MAGIC = b"GBTOKEN1"
ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<u4")])
BLOCK_DTYPE = np.dtype(
    [
        ("byte_offset", "<i8"),
        ("token_offset", "<i8"),
        ("n_docs", "<i8"),
        ("last_doc_id", "<i8"),
    ]
)
TRAILER_DTYPE = np.dtype([("n_blocks", "<i8"), ("bits", "<i8"), ("magic", "S8")])

_NO_ID = np.iinfo(np.int64).min


class Block(NamedTuple):
    """A batch of documents: their ids, concatenated token ids and per-document token offsets."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def bits_for(largest_id: int) -> int:
    """Return the minimum bit width for token ids up to ``largest_id``."""
    return max(1, largest_id.bit_length())


def pack_bits(token_ids: np.ndarray, bits: int) -> bytes:
    """Pack ``token_ids`` into ``bits`` bits each, padding the result to a byte boundary."""
    if int(token_ids.max(initial=0)) >> bits:
        raise ValueError(f"Id {token_ids.max()} does not fit in {bits} bits")
    all_bits = np.unpackbits(token_ids.astype("<u4").view(np.uint8), bitorder="little")
    return np.packbits(
        all_bits.reshape(-1, 32)[:, :bits].ravel(), bitorder="little"
    ).tobytes()


def unpack_bits(data: bytes, bits: int, count: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack ``count`` token ids of ``bits`` bits each, starting at ``bit_offset``."""
    starts = bit_offset + np.arange(count) * bits
    words = sliding_uint64_words(np.frombuffer(data, np.uint8))[starts >> 3]
    return ((words >> (starts & 7).view(np.uint64)) & ((1 << bits) - 1)).astype("<u4")


def write_file(file: BinaryIO, blocks: Iterable[Block], bits: int) -> dict[str, int]:
    """Write one or more blocks and return the file's ``last_doc_id, n_docs, n_tokens``."""
    table, n_tokens = [], 0
    for block in blocks:
        entries = np.zeros(len(block.doc_ids), ENTRY_DTYPE)
        entries["doc_id"] = block.doc_ids.fill_null(_NO_ID)
        entries["has_id"] = block.doc_ids.is_valid()
        entries["end"] = block.offsets[1:]
        table.append((file.tell(), n_tokens, len(entries), entries["doc_id"][-1]))
        file.write(entries.tobytes())
        file.write(pack_bits(block.ids, bits))
        n_tokens += len(block.ids)
    table = np.array(table, BLOCK_DTYPE)
    file.write(table.tobytes())
    file.write(np.array((len(table), bits, MAGIC), TRAILER_DTYPE).tobytes())
    return {
        "last_doc_id": int(table["last_doc_id"][-1]),
        "n_docs": int(table["n_docs"].sum()),
        "n_tokens": n_tokens,
    }


class TokenFile:
    """Reads blocks or individual documents from a seekable token file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        trailer_offset = file.seek(0, 2) - TRAILER_DTYPE.itemsize
        trailer = (
            self._records(trailer_offset, TRAILER_DTYPE, 1)[0]
            if trailer_offset >= 0
            else None
        )
        if trailer is None or trailer["magic"] != MAGIC:
            raise ValueError("Not a complete token file")
        self.bits = int(trailer["bits"])
        table_offset = trailer_offset - trailer["n_blocks"] * BLOCK_DTYPE.itemsize
        self.table = self._records(table_offset, BLOCK_DTYPE, trailer["n_blocks"])

    def block(self, block_index: int) -> Block:
        """Read all documents in a block."""
        entries, offsets = self._entries(block_index)
        doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
        return Block(doc_ids, self._ids(block_index, 0, offsets[-1]), offsets)

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with ``doc_id``, without unpacking others."""
        block_index = np.searchsorted(self.table["last_doc_id"], doc_id)
        if block_index < len(self.table):
            entries, offsets = self._entries(block_index)
            for row in np.flatnonzero(
                entries["has_id"] & (entries["doc_id"] == doc_id)
            ):
                return self._ids(block_index, offsets[row], offsets[row + 1])
        raise KeyError(doc_id)

    def _entries(self, block_index: int) -> tuple[np.ndarray, np.ndarray]:
        block = self.table[block_index]
        entries = self._records(block["byte_offset"], ENTRY_DTYPE, block["n_docs"])
        return entries, np.append(0, entries["end"].astype(np.int64))

    def _ids(self, block_index: int, start: int, end: int) -> np.ndarray:
        block = self.table[block_index]
        first_byte, bit_offset = divmod(int(start) * self.bits, 8)
        self._file.seek(
            int(block["byte_offset"] + block["n_docs"] * ENTRY_DTYPE.itemsize)
            + first_byte
        )
        data = self._file.read(-(-int(end) * self.bits // 8) - first_byte)
        return unpack_bits(data, self.bits, end - start, bit_offset)

    def _records(self, byte_offset: int, dtype: np.dtype, count: int) -> np.ndarray:
        self._file.seek(int(byte_offset))
        return np.frombuffer(self._file.read(int(count) * dtype.itemsize), dtype)
