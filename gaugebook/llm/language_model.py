"""Document scoring with a recurrent language model trained on the corpus itself.

Texts are ASCII-lowercased and split on ASCII whitespace, and an end-of-document token is appended
to each. Every training token is both counted and used to train the network.

The :mod:`~gaugebook.llm.gru` network has a dedicated symbol for each of the most frequent words.
All other words share one symbol per prefix bucket and split its probability in proportion to their
counts, so the vocabulary is open. Counts use additive smoothing of 0.5, and all unseen words of a
symbol are treated as one event. A bounded list of counts is broadcast; the rest are joined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from gaugebook.llm.arrays import (
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    run_bounds,
    iter_text_chunks,
)
from gaugebook.llm.gru import Network
from gaugebook.llm.shuffles import mix_parameters, broadcast_model
from gaugebook.llm.tables import in_fold, read_documents, prepare_texts_for_arrow
from gaugebook.workspace import materialize_as_parquet

SMOOTHING = 0.5

_PREFIX_BUCKETS = 251
_MAX_LISTED_BYTES = 64
_CHUNK_BYTES = 8 << 20
_PARTIAL_SCORES_SCHEMA = (
    "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, "
    "word string, rows array<long>"
)


@dataclass(frozen=True)
class Settings:
    """Model size and training hyperparameters.

    Each round trains on a separate subset of the documents, on all partitions in parallel, and
    averages the results. ``listed_words`` limits the number of broadcast word counts. It must be
    at least ``network_words``, and otherwise has no effect on scores.
    """

    hidden_size: int = 16
    network_words: int = 2048
    window: int = 32
    learning_rate: float = 0.3
    rounds: int = 4
    listed_words: int = 400_000


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: distinct words, each token's word index, and text offsets."""

    words: pa.Array
    word: np.ndarray
    offsets: np.ndarray


class Vocabulary(NamedTuple):
    """The broadcast word counts and the mapping from words to network symbols."""

    n_tokens: int
    n_words: int
    words: pa.Array
    counts: np.ndarray
    word_symbols: np.ndarray
    beginning_symbols: np.ndarray
    symbol_masses: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count (0 if unlisted). ``words`` must be distinct."""
        symbols = self.beginning_symbols[_hash_prefixes(words)]
        counts = np.zeros(len(words), np.int64)
        positions = pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        matched = np.flatnonzero(positions >= 0)
        symbols[positions[matched]] = self.word_symbols[matched]
        counts[positions[matched]] = self.counts[matched]
        return symbols, counts


class LanguageModel(NamedTuple):
    """A trained language model.

    ``word_counts`` is a materialized table of ``word, beginning, count`` for all training words,
    where ``beginning`` is the word's prefix bucket.
    """

    word_counts: DataFrame
    vocabulary: Vocabulary
    network: Network
    parameters: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize texts. The end-of-document token is the empty string, which is never a real word."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    encoded = token_lists.flatten().dictionary_encode()
    offsets = sizes_to_offsets(token_lists.value_lengths().to_numpy())
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def train_language_model(
    documents: DataFrame, settings: Settings = Settings()
) -> LanguageModel:
    """Count words and train the network on all rows.

    A null or empty text contributes only an end-of-document token. With no input rows, the model
    assigns equal probability to all symbols.
    """
    texts = prepare_texts_for_arrow(documents)
    word_counts = materialize_as_parquet(_count_words(texts))
    vocabulary = _build_vocabulary(word_counts, settings)
    network = Network(vocabulary.symbol_masses, settings.hidden_size)
    vocabulary_bc = broadcast_model(documents.sparkSession, vocabulary)

    def train_partition(state: np.ndarray, batches: Iterator[pa.RecordBatch]) -> int:
        n_tokens = 0
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            tokens = tokenize(chunk["text"])
            symbols = vocabulary_bc.value.look_up(tokens.words)[0][tokens.word]
            network.train(
                state, symbols, tokens.offsets, settings.window, settings.learning_rate
            )
            n_tokens += len(symbols)
        return n_tokens

    parameters = network.initial_parameters()
    state = np.stack([parameters, np.zeros_like(parameters)])
    assigned_round = pmod(xxhash64("doc_id"), lit(settings.rounds))
    for round_ in range(settings.rounds):
        state = mix_parameters(
            texts.filter(assigned_round == round_), state, train_partition
        )
    return LanguageModel(word_counts, vocabulary, network, state[0])


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for each row.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is the smoothed
    unigram baseline. ``n_known`` counts the tokens seen in training. A null or empty text has only
    an end-of-document token. Rows are scored independently even if their ids are null or duplicated.
    """
    model_bc = broadcast_model(
        documents.sparkSession, (model.vocabulary, model.network, model.parameters)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            yield from _score_chunk(chunk, *model_bc.value).to_batches()

    # The same task writes the document scores and the unlisted words, so their row ids match.
    indexed_texts = prepare_texts_for_arrow(documents).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_scores = materialize_as_parquet(
        indexed_texts.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA)
    )
    score_correction = log10(1 + col("count") / SMOOTHING)
    unlisted_corrections = (
        partial_scores.join(model.word_counts.hint("shuffle_hash"), "word")
        .select(explode("rows").alias("row"), score_correction.alias("credit"))
        .groupBy("row")
        .agg(count("*").alias("n_unlisted"), F.sum("credit").alias("credit"))
    )
    return (
        partial_scores.filter(col("word").isNull())
        .join(unlisted_corrections, "row", "left")
        .fillna(0, ["n_unlisted", "credit"])
        .select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("n_unlisted")).alias("n_known"),
            (col("base_score") + col("credit")).alias("base_score"),
            (col("score") + col("credit")).alias("score"),
        )
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 80% of the documents and score every document."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(1, folds=5)
    model = train_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _hash_prefixes(words: pa.Array) -> np.ndarray:
    """Hash the first two bytes of each word to a prefix bucket."""
    data, offsets = flatten_bytes(words)
    padded = np.append(data, np.zeros(2, np.uint8))
    lengths = np.diff(offsets)
    first, second = (padded[offsets[:-1] + i] * (lengths > i) for i in (0, 1))
    return (first.astype(np.int32) * 31 + second) % _PREFIX_BUCKETS


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            words, word_ids, _ = tokenize(chunk["text"])
            yield pa.record_batch(
                {
                    "word": words,
                    "beginning": _hash_prefixes(words),
                    "count": np.bincount(word_ids),
                }
            )

    partial_counts = texts.mapInArrow(
        count_partition, "word string, beginning int, count long"
    )
    return partial_counts.groupBy("word", "beginning").agg(
        F.sum("count").alias("count")
    )


def _build_vocabulary(word_counts: DataFrame, settings: Settings) -> Vocabulary:
    prefix_totals = (
        word_counts.groupBy("beginning")
        .agg(count("*").alias("n_words"), F.sum("count").alias("n_tokens"))
        .toArrow()
    )
    buckets, n_words, n_tokens = (column.to_numpy() for column in prefix_totals.columns)
    top_words = _most_frequent_words(word_counts, settings.listed_words)
    counts = top_words["count"].to_numpy()
    word_buckets = top_words["beginning"].to_numpy()

    shortlist = slice(settings.network_words)
    bucket_masses = (
        np.bincount(buckets, n_tokens + SMOOTHING * n_words, _PREFIX_BUCKETS)
        + SMOOTHING
    )
    bucket_masses -= np.bincount(
        word_buckets[shortlist], counts[shortlist] + SMOOTHING, _PREFIX_BUCKETS
    )
    masses = np.append(bucket_masses, counts[shortlist] + SMOOTHING)
    order = np.argsort(-masses, kind="stable")
    symbols = np.argsort(order).astype(np.int32)
    word_symbols = symbols[word_buckets]
    word_symbols[shortlist] = symbols[_PREFIX_BUCKETS:]
    return Vocabulary(
        n_tokens=int(n_tokens.sum()),
        n_words=int(n_words.sum()),
        words=top_words["word"].combine_chunks().cast(pa.string()),
        counts=counts,
        word_symbols=word_symbols,
        beginning_symbols=symbols[:_PREFIX_BUCKETS],
        symbol_masses=masses[order],
    )


def _most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return the ``limit`` most frequent short words, breaking ties alphabetically.

    A log-scale histogram of the counts prunes the long tail of infrequent words before sorting.
    """
    short_words = word_counts.filter(octet_length("word") <= _MAX_LISTED_BYTES)
    magnitude = floor(log2("count"))
    min_magnitude, cumulative_words = 0, 0
    for min_magnitude, n_words in sorted(
        short_words.groupBy(magnitude).count().collect(), reverse=True
    ):
        cumulative_words += n_words
        if cumulative_words >= limit:
            break
    return (
        short_words.filter(magnitude >= min_magnitude)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _score_chunk(
    chunk: pa.RecordBatch,
    vocabulary: Vocabulary,
    network: Network,
    parameters: np.ndarray,
) -> pa.Table:
    """Score documents, treating words missing from the broadcast vocabulary as unseen.

    The scores are followed by one record per unlisted word, with the row id of each occurrence.
    """
    words, word_ids, offsets = tokenize(chunk["text"])
    symbols, counts = vocabulary.look_up(words)

    def sum_by_document(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[word_ids], offsets[:-1])

    total_mass = vocabulary.n_tokens + SMOOTHING * (vocabulary.n_words + 1)
    symbol_scores = network.log_likelihoods(
        parameters, symbols[word_ids], offsets
    ) / np.log(10)
    emission_scores = sum_by_document(
        np.log10((counts + SMOOTHING) / vocabulary.symbol_masses[symbols])
    )
    scores = {
        "row": chunk["row"],
        "doc_id": chunk["doc_id"],
        "n_tokens": np.diff(offsets),
        "n_known": sum_by_document(counts > 0),
        "base_score": sum_by_document(np.log10((counts + SMOOTHING) / total_mass)),
        "score": symbol_scores + emission_scores,
    }

    unlisted_positions = np.flatnonzero((counts == 0)[word_ids])
    row_ids = chunk["row"].to_numpy()[
        np.searchsorted(offsets, unlisted_positions, side="right") - 1
    ]
    order = np.argsort(word_ids[unlisted_positions])
    sorted_word_ids = word_ids[unlisted_positions][order]
    bounds = run_bounds(sorted_word_ids)
    unlisted = {
        "word": words.take(sorted_word_ids[bounds[:-1]]),
        "rows": to_list_array(row_ids[order], bounds),
    }
    return pa.concat_tables(
        [pa.table(scores), pa.table(unlisted)], promote_options="default"
    )
