"""Test that the packed sequences reflect every pipeline stage. The credential is synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tests.llm.plain_tokens import checksum, load_reference_encoder, pieces_of
from tests.support import assert_same_rows

OTHER_COLUMNS = ", lang string, source string, n_chars long"


def test_clean_documents_are_packed_and_others_dropped_or_masked(
    spark, tmp_path, tokenizer_dir
):
    rng = random.Random(0)
    languages = list(SYLLABLES) * 30
    clean_rows = [
        (i, generate_text(rng, 120, lang), lang, "web", None)
        for i, lang in enumerate(languages)
    ]
    clean_rows += [
        (90, generate_text(rng, 20_000), None, None, None),
        (None, generate_text(rng, 50), "en", None, 0),
    ]
    text_before_secret = generate_text(rng, 80)
    dirty_rows = [
        clean_rows[0],
        (100, clean_rows[1][1], "de", "web", 0),
        (101, clean_rows[2][1] + " ou", "fr", "web", 0),
        (102, f"{text_before_secret} password = hunter2hunter2", "en", "web", 0),
        *[
            (i, text, None, "web", 0)
            for i, text in enumerate([None, "", "1 2", "кириллица"], 103)
        ],
    ]
    documents(spark, clean_rows + dirty_rows, OTHER_COLUMNS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    encode = load_reference_encoder(tokenizer_dir / "byte_bpe_50k.json", 2)
    expected = [
        (doc_id, piece_index, checksum(ids))
        for doc_id, text, *_ in [*clean_rows, (102, f"{text_before_secret} [ASSIGN]")]
        for piece_index, *_, ids in pieces_of(encode(text), 1024)
    ]
    assert_same_rows(packed_df.select("doc_id", "piece", "ids_crc32"), expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, tokenizer_dir, name, stage):
    empty_df = documents(spark, [], OTHER_COLUMNS)
    result_df = stage(spark, empty_df, "unused")
    assert result_df.isEmpty() and (
        name == "packing" or result_df.dtypes == empty_df.dtypes
    )


def test_masking_updates_n_chars(spark, tokenizer_dir):
    rows = [(1, "é token=hunter2hunter2", "fr", None, 22), (2, None, None, None, None)]
    masked_df = corpus_pipeline.mask_secrets(
        spark, documents(spark, rows, OTHER_COLUMNS), "unused"
    )
    assert_same_rows(
        masked_df.select("text", "n_chars"), [("é [ASSIGN]", 10), (None, None)]
    )
