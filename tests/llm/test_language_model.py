"""Test the GRU against finite differences and reference loops, and scores against unigrams."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from gaugebook.llm.arrays import sizes_to_offsets
from gaugebook.llm.gru import Network
from gaugebook.llm.language_model import (
    Settings,
    score_documents,
    score_with_language_model,
    train_language_model,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
)
from tests.support import assert_same_rows, collect_rows

N_SYMBOLS = 9
NETWORK = Network(np.arange(N_SYMBOLS, 0, -1.0) ** 2, hidden_size=3)
PARAMETERS = np.random.default_rng(0).normal(0, 0.7, NETWORK.initial_parameters().size)


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), None]


def reference_scores(rows, training_rows):
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), base_score


def test_sequence_probabilities_sum_to_one():
    sequences = np.array(list(itertools.product(range(N_SYMBOLS), repeat=3)))
    offsets = sizes_to_offsets([3] * len(sequences))
    scores = NETWORK.log_likelihoods(PARAMETERS, sequences.ravel(), offsets)
    assert np.exp(scores).sum() == pytest.approx(1)


def test_backpropagation_matches_finite_differences():
    symbols = np.array([3, 0, 8, 1, 1, 5, 2, 7, 0, 4])
    offsets = np.array([0, 2, 5, 10])
    inputs = np.where(np.isin(np.arange(10), offsets), N_SYMBOLS, np.roll(symbols, 1))
    gradient, _ = NETWORK.gradient(
        PARAMETERS, inputs.reshape(2, 5).T, symbols.reshape(2, 5).T, np.zeros((3, 2))
    )

    def loss(delta):
        return -NETWORK.log_likelihoods(PARAMETERS + delta, symbols, offsets).sum()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in np.eye(len(PARAMETERS)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_score_is_independent_of_windowing_and_other_documents(monkeypatch):
    lengths = [1, 40, 7, 7, 19]
    symbols = np.random.default_rng(1).integers(N_SYMBOLS, size=sum(lengths))
    unbatched_scores = [
        NETWORK.log_likelihoods(
            PARAMETERS, symbols[start:end], np.array([0, end - start])
        )[0]
        for start, end in itertools.pairwise(sizes_to_offsets(lengths))
    ]
    monkeypatch.setattr("gaugebook.llm.gru._SCORED_AT_ONCE", 8)
    assert NETWORK.log_likelihoods(
        PARAMETERS, symbols, sizes_to_offsets(lengths)
    ) == pytest.approx(unbatched_scores)


def test_training_learns_dependencies_that_require_hidden_state():
    first_symbols = np.random.default_rng(2).integers(1, 3, size=6000)
    symbols = np.array([[first, 0, 0, 0, first] for first in first_symbols]).ravel()
    network = Network(np.array([3.0, 1, 1]), hidden_size=8)
    state = np.stack([network.initial_parameters(), 0 * network.initial_parameters()])
    for _ in range(3):
        network.train(
            state,
            symbols,
            sizes_to_offsets([5] * len(first_symbols)),
            window=8,
            rate=0.3,
        )

    eval_symbols = np.array([1, 0, 0, 0, 1, 1, 0, 0, 0, 2])
    p_correct, p_incorrect = np.exp(
        network.log_likelihoods(state[0], eval_symbols, np.array([0, 5, 10]))
    )
    assert p_correct > 0.4 and p_incorrect < 0.02


def test_edge_case_counts_are_exact_via_lookup_or_join(spark):
    rng = random.Random(3)
    rows = make_edge_case_rows(
        *(generate_text(rng, n_words) for n_words in (30, 20_000, 30, 300))
    )
    training_rows = rows[::2]
    settings = Settings(network_words=10, listed_words=50, rounds=1)
    model = train_language_model(documents(spark, training_rows), settings)

    scores = collect_rows(score_documents(documents(spark, rows), model))

    assert_same_rows([row[:4] for row in scores], reference_scores(rows, training_rows))
    assert all(-math.inf < row[4] < 0 for row in scores)


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(documents(spark, []), Settings(rounds=1))
    assert score_documents(documents(spark, []), model).isEmpty()
    ((*unigram_stats, score),) = collect_rows(
        score_documents(documents(spark, [(1, "new")]), model)
    )
    assert unigram_stats == [1, 2, 0, 0.0] and -10 < score < 0


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_root):
    rows = load_sample_texts(data_root / "sf0.001").items()
    training_texts = {
        i: text for i, text in rows if zlib.crc32(str(i).encode()) % 5 != 1
    }

    result_pdf = score_with_language_model(spark, f"{data_root}/sf0.001").toPandas()

    unigram_stats = result_pdf[
        ["doc_id", "n_tokens", "n_known", "base_score"]
    ].itertuples(False, None)
    assert_same_rows(unigram_stats, reference_scores(rows, training_texts.items()))
    assert set(result_pdf.doc_id[~result_pdf.held_out]) == set(training_texts)
    assert set(result_pdf.train_tokens) == {
        result_pdf.n_tokens[~result_pdf.held_out].sum()
    }
    held_out_totals = result_pdf[result_pdf.held_out].sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.1
