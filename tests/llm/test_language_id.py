"""Test language identification components and accuracy on held-out documents."""

import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gaugebook.llm.language_id import (
    count_ngrams,
    identify_languages,
    filter_by_language,
    predict_languages,
    train_language_classifier,
)
from gaugebook.llm.sparse_softmax import Ftrl, SparseRows, fit_temperature, softmax
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows


def test_ngrams_are_counted_within_each_text():
    texts = ["Banana Ünï", "", "日本日本"]
    counts = count_ngrams(pa.array(texts))
    for row, text in enumerate(f" {text.lower()} " for text in texts):
        ngrams = Counter(
            text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(counts.value[counts.row == row]) == sorted(ngrams.values())


def test_elastic_net_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=900)
    columns = np.column_stack([labels, rng.integers(3, 300, size=900)]).ravel()
    features = SparseRows(900, np.repeat(np.arange(900), 2), columns, np.ones(1800))
    optimizer = Ftrl(l1=1.5)
    state = np.zeros((2, 3, 300))

    optimizer.learn(state, features, labels)

    weights = optimizer.weights(state)
    assert (features.times(weights).argmax(axis=1) == labels).all() and not weights[
        :, 3:
    ].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, (20_000, 4))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((20_000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_prediction_handles_edge_cases_and_uses_full_text(spark):
    rng = random.Random(2)
    training_rows = [
        (None, generate_text(rng, 40, lang), lang)
        for lang in SYLLABLES
        for _ in range(60)
    ]
    training_rows += [
        (1, None, "xx"),
        (2, "unlabelled", None),
        *[training_rows[0]] * 100,
    ]
    classifier = train_language_classifier(
        documents(spark, training_rows, ", lang string"), epochs=2
    )
    mostly_german = (
        generate_text(rng, 2000, "en") + " " + generate_text(rng, 80_000, "de")
    )
    rows = make_edge_case_rows() + [
        (20, mostly_german),
        (21, generate_text(rng, 9, "fr")),
        (22, "только кириллица"),
    ]
    df = documents(spark, rows)

    predictions = collect_rows(predict_languages(df, classifier))

    assert classifier.languages == ["de", "en", "fr"] and len(predictions) == len(rows)
    assert all(0 <= score <= 1 for *_, score in predictions)
    undetermined = {
        doc_id: score for doc_id, lang, score in predictions if lang == "und"
    }
    assert undetermined == {0: 0, 1: 0, 2: 0, 5: 0}
    assert {(20, "de"), (21, "fr")} <= {row[:2] for row in predictions}
    filtered_df = filter_by_language(df.where("doc_id >= 20 OR doc_id < 3"), classifier)
    assert filtered_df.columns == df.columns
    assert_same_rows(filtered_df.select("doc_id"), [(20,), (21,)])


def test_filter_keeps_languages_with_one_training_example(spark):
    rows = [
        (n, generate_text(random.Random(n), 60, lang), lang)
        for n, lang in enumerate(SYLLABLES)
    ]
    df = documents(spark, rows, ", lang string")
    assert filter_by_language(df, train_language_classifier(df)).count() == len(rows)


def test_without_labeled_text_predicts_undetermined_and_filters_leniently(spark):
    df = documents(spark, [(1, "some text", None), (2, None, "en")], ", lang string")
    classifier = train_language_classifier(df)
    assert_same_rows(
        predict_languages(df, classifier), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_same_rows(filter_by_language(df, classifier).select("doc_id"), [(1,)])
    assert predict_languages(documents(spark, []), classifier).isEmpty()


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    result_pdf = identify_languages(spark, f"{data_root}/sf0.001").toPandas()
    result_pdf = result_pdf.merge(
        pd.read_parquet(data_root / "sf0.001/documents.parquet"), how="outer"
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(i).encode()) % 4 == 2 for i in result_pdf.doc_id
    ]
    held_out_pdf = result_pdf[result_pdf.held_out]
    accuracy = (held_out_pdf.lang_pred == held_out_pdf.lang).mean()
    assert accuracy >= 0.95 and held_out_pdf.score.mean() == pytest.approx(
        accuracy, abs=0.1
    )
