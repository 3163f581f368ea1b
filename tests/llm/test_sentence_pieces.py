"""Tests comparing the PieceCodec transducer with the sentencepiece library."""

import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import (
    SentencePieceNormalizer,
    SentencePieceProcessor,
    sentencepiece_model_pb2,
)

from gaugebook.llm.sentence_pieces import (
    MODEL,
    PieceCodec,
    decode_documents,
    encode_documents,
    encode_sentence_pieces,
)
from gaugebook.llm.tokenization import ID_LIST_TYPE
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    edge_case_text_strategy,
)
from tests.support import assert_same_rows, table

# Characters that normalization expands, deletes, maps to spaces, or composes with their neighbors.
NORMALIZATION_CHARS = (
    " aAe▁ﬁ½㍿ｶﾞ¨\t\x00\x01\u00a0\u200b\u0301\u0302\u0308\u0323\u0344\u1100\u1161\u11a8"
)


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return PieceCodec(tokenizer_dir / MODEL)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(model_file=str(tokenizer_dir / MODEL))


@pytest.fixture
def model(tokenizer_dir):
    return sentencepiece_model_pb2.ModelProto.FromString(
        (tokenizer_dir / MODEL).read_bytes()
    )


@pytest.fixture(
    scope="module",
    params=[
        ("nmt_nfkc", True, True),
        ("nmt_nfkc", True, False),
        ("nfkc_cf", False, True),
        ("identity", True, True),
    ],
    ids=str,
)
def normalizing(request, tokenizer_dir, tmp_path_factory):
    """Return the path, codec and reference processor for the model with its normalizer replaced."""
    model = sentencepiece_model_pb2.ModelProto.FromString(
        (tokenizer_dir / MODEL).read_bytes()
    )
    spec = model.normalizer_spec
    rule_name, spec.add_dummy_prefix, spec.remove_extra_whitespaces = request.param
    built_in = model.FromString(
        SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
    )
    spec.precompiled_charsmap = built_in.normalizer_spec.precompiled_charsmap
    path = tmp_path_factory.mktemp("normalizing") / MODEL
    path.write_bytes(model.SerializeToString())
    return path, PieceCodec(path), SentencePieceProcessor(model_file=str(path))


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(edge_case_text_strategy | st.text(" a-=*▁", max_size=60), min_size=1)
)
def test_shortest_path_encoding_matches_library_bpe(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_repeated_character_merges_match_library(codec, library):
    texts = [f"x{character * length}y" for character in " .-a=" for length in range(70)]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    id_lists=st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1
    )
)
def test_decoding_arbitrary_ids_matches_library(codec, library, id_lists):
    decoded = codec.decode(pa.array(id_lists, ID_LIST_TYPE))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_decoding_space_byte_and_control_sequences_matches_library(codec, library):
    pieces = [
        "<unk>",
        "<s>",
        "▁",
        "▁▁",
        "▁the",
        "a",
        "<0x20>",
        "<0xE2>",
        "<0x96>",
        "<0x81>",
    ]
    ids = library.piece_to_id(pieces)
    id_lists = [
        list(seq)
        for length in range(5)
        for seq in itertools.product(ids, repeat=length)
    ]
    decoded = codec.decode(pa.array(id_lists, ID_LIST_TYPE))
    assert decoded.to_pylist() == [library.decode(seq) for seq in id_lists]


def test_unigram_segmentation_depends_only_on_scores(model, tmp_path):
    rng = random.Random(0)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    # Assign synthetic piece scores.
    for piece in model.pieces:
        piece.score = -rng.uniform(1, 15)
    (tmp_path / MODEL).write_bytes(model.SerializeToString())
    texts = [
        f"{generate_text(rng, 5, language)} 🦤" for language in ("en", "de", "fr") * 30
    ]

    actual = PieceCodec(tmp_path / MODEL).encode(pa.array(texts)).to_pylist()

    expected = SentencePieceProcessor(model_file=str(tmp_path / MODEL)).encode(texts)
    assert list(map(sorted, actual)) == list(map(sorted, expected))


@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(
        edge_case_text_strategy | st.text(NORMALIZATION_CHARS, max_size=30), min_size=1
    )
)
def test_character_and_whitespace_normalization_matches_library(normalizing, texts):
    _, codec, library = normalizing
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_decoding_leading_spaces_follows_normalizer_spec(normalizing):
    _, codec, library = normalizing
    ids = library.piece_to_id(
        ["<unk>", "<s>", "▁", "▁▁", "▁the", "a", "<0x20>", "<0xE2>"]
    )
    id_lists = [
        list(seq)
        for length in range(5)
        for seq in itertools.product(ids, repeat=length)
    ]
    decoded = codec.decode(pa.array(id_lists, ID_LIST_TYPE))
    assert decoded.to_pylist() == [library.decode(seq) for seq in id_lists]


def test_text_changed_by_normalization_is_flagged_as_lossy(spark, normalizing):
    path, _, library = normalizing
    rows = make_edge_case_rows("ﬁve  ½ " * 20_000)
    encoded = [
        (doc_id, text or "", library.encode(text or "")) for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, library.decode(ids) == text) for doc_id, text, ids in encoded
    ]
    assert {lossless for *_, lossless in expected} == {True, False}
    assert_same_rows(
        encode_documents(documents(spark, rows), PieceCodec(path)), expected
    )


def test_rejects_model_with_whitespace_as_suffix(model, tmp_path):
    model.trainer_spec.treat_whitespace_as_suffix = True
    (tmp_path / MODEL).write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="marks spaces unusually"):
        PieceCodec(tmp_path / MODEL)


def test_edge_case_rows_round_trip(spark, tokenizer_dir, library):
    codec = PieceCodec(tokenizer_dir / MODEL)
    rows = make_edge_case_rows(generate_text(random.Random(1), 50_000))
    encoded_df = encode_documents(documents(spark, [*rows, (99, "a▁b")]), codec)
    expected = [(doc_id, library.encode(text or ""), True) for doc_id, text in rows]
    assert_same_rows(encoded_df, [*expected, (99, library.encode("a b"), False)])

    id_rows = [row[:2] for row in expected] + [(97, None), (98, [None, -1, 32_000])]
    ids_df = table(spark, id_rows, "doc_id long, ids array<int>").coalesce(1)
    decoded_df = decode_documents(ids_df, codec)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_same_rows(decoded_df, [*texts, (97, ""), (98, library.decode([0, 0, 0]))])
    assert decode_documents(
        encode_documents(documents(spark, []), codec), codec
    ).isEmpty()


def test_sample_encoding_matches_library(spark, data_root, library):
    ids_by_doc = {
        i: library.encode(text)
        for i, text in load_sample_texts(data_root / "sf0.001").items()
    }
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in ids_by_doc.items()]
    assert_same_rows(encode_sentence_pieces(spark, f"{data_root}/sf0.001"), expected)
