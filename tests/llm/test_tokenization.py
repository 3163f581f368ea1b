"""Tests that per-word encoding yields the same token IDs as the library's full-text encoding."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm.tokenization import ID_LIST_TYPE, DocumentEncoder, CachedWordEncoder
from tests.llm.corpus import edge_case_text_strategy
from tests.llm.plain_tokens import load_reference_encoder


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, tokenizer_dir):
    path = tokenizer_dir / request.param
    return DocumentEncoder(path, 7, by_word=True), load_reference_encoder(path, 7)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(edge_case_text_strategy, min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    assert [list(ids[a:b]) for a, b in zip(offsets, offsets[1:])] == list(
        map(reference_encode, texts)
    )


def test_full_cache_evicts_only_unused_words():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.append(words.to_pylist())
        return pa.array([[len(word)] for word in cache_misses[-1]], ID_LIST_TYPE)

    encoder = CachedWordEncoder(encode_as_lengths, max_bytes=1)
    actual = [
        encoder.encode(pa.array([text])).to_pylist()
        for text in ("a bb bb", "a ccc", "a bb")
    ]
    assert actual == [[[1, 3, 3]], [[1, 4]], [[1, 3]]]
    assert cache_misses == [["a", " bb"], [" ccc"], [" bb"]]
