"""Encoding many texts with a subword vocabulary, at the cost of their distinct words only."""

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gaugebook.llm.arrays import (
    to_binary_array,
    chunk_slices,
    flatten_bytes,
    to_list_array,
)

ID_LIST_TYPE = pa.list_(pa.int32())
CHUNK_BYTES = 8 << 20
CACHE_BYTES = 40 << 20

_LIBRARY_CALL_BYTES = 1 << 18


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names.

    The file is read where the job is submitted and broadcast, so executors need no copy.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def word_starts(data: np.ndarray) -> np.ndarray:
    """For each place in UTF-8 ``data``, its end included, whether a text may be cut there.

    That is before a space or line feed that follows a visible character of one or two bytes, and
    before a full stop or comma that follows an ASCII letter.
    """
    here, before = data[1:], data[:-1]
    after_visible = (before > 0x20) & (before < 0x7F)
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    after_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = after_visible & ((here == ord(" ")) | (here == ord("\n")))
    starts[1:-1] |= after_letter & ((here == ord(".")) | (here == ord(",")))
    return starts


class CachedWordEncoder:
    """Encodes texts word by word, and remembers the ids of up to ``MEMO_BYTES`` of words.

    It is exact for an encoder whose tokens never depend on anything across :func:`word_starts`.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        data, text_offsets = flatten_bytes(texts)
        starts = word_starts(data)
        starts[text_offsets] = True
        word_offsets = np.flatnonzero(starts)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        ids = self._look_up(words.dictionary).take(words.indices)
        first_words = np.searchsorted(word_offsets, text_offsets)
        return to_list_array(ids.values, ids.offsets.to_numpy()[first_words])

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        places = pc.index_in(self._words, value_set=words)
        in_use = places.is_valid()
        known = places.drop_null().to_numpy()
        new = np.delete(np.arange(len(words)), known)
        known_ids = self._ids.filter(in_use)
        new_words = words.take(new)
        new_ids = self._encode(new_words)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = self._words.filter(in_use), known_ids
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return pa.concat_arrays([known_ids, new_ids]).take(
            np.argsort(np.append(known, new))
        )


class DocumentEncoder:
    """Encodes documents with a file of the ``tokenizers`` library, and ends each with ``end_id``.

    No other special token is added, and their spellings in a text count as ordinary text.

    ``by_word`` is several times faster, but only right for a tokenizer that always splits at
    :func:`word_starts`, as those with the usual byte-level or word-end patterns do. Broadcast the
    encoder: a Python worker then keeps the words it has seen from one task to the next.
    """

    def __init__(self, path: str | Path, end_id: int, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets of the texts in them."""
        lists = self._memo.encode(texts) if self._by_word else self._call_library(texts)
        offsets = lists.offsets.to_numpy()
        ids = np.insert(lists.values.to_numpy(), offsets[1:], self.end_id)
        return ids.view("<u4"), offsets + np.arange(len(offsets))

    def _call_library(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], ID_LIST_TYPE)]
        for rows in chunk_slices(texts, _LIBRARY_CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
            )
        return pa.concat_arrays(parts)

    @cached_property
    def _memo(self) -> CachedWordEncoder:
        return CachedWordEncoder(self._call_library)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, and the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
