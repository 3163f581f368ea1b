"""Language identification from the TF-IDF weights of hashed character n-grams.

Document frequencies are computed over all labelled documents. The classifier is trained on a
bounded sample by iterative parameter mixing: in each epoch, every partition trains a copy of the
model and the copies are averaged. Part of the sample is held out for probability calibration.
Prediction requires no shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, arrow_udf, col, lit, pmod, xxhash64

from gaugebook.llm.arrays import (
    chunk_slices,
    flatten_code_points,
    flatten_values,
    matrix_to_list_array,
    run_bounds,
    iter_text_chunks,
)
from gaugebook.llm.shuffles import mix_parameters, broadcast_model, sum_over_partitions
from gaugebook.llm.sparse_softmax import Ftrl, SparseRows, fit_temperature, softmax
from gaugebook.llm.tables import (
    limit_arrow_batch_size,
    in_fold,
    read_documents,
    sanitize_text,
)
from gaugebook.workspace import materialize_as_parquet

UNDETERMINED = "und"
SAMPLE_ROWS = 20_000
EPOCHS = 3
MAX_LANGUAGES = 256
MIN_SCORE = 0.5

_LONGEST_NGRAM = 3
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
# Small enough that a chunk's row indices fit in the high bits of a 32-bit key, above the bucket.
_CHUNK_BYTES = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# One fold of the sample is held out for calibration, except for languages with too few texts.
_CALIBRATION_FOLDS = 5
_MIN_TEXTS_FOR_HOLDOUT = 10
_TRAINING_SHARDS = 8
_SAMPLE_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class LanguageClassifier:
    """A softmax classifier over hashed character n-grams.

    ``columns`` maps each hash bucket to a column of ``weights``; unseen buckets share column 0.
    """

    languages: list[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalized TF-IDF features with logarithmic term frequency."""
        counts = count_ngrams(texts)
        values = (1 + np.log(counts.value)) * self.idf[counts.column]
        values /= np.sqrt(np.bincount(counts.row, values**2))[counts.row]
        return counts._replace(column=self.columns[counts.column], value=values)

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return a temperature-scaled logit for each text and language."""
        chunks = (texts[rows] for rows in chunk_slices(texts, _CHUNK_BYTES))
        chunk_logits = [self.features(chunk).times(self.weights) for chunk in chunks]
        return np.concatenate(chunk_logits) / self.temperature

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred, score`` for each text."""
        labels = pa.repeat(UNDETERMINED, len(texts))
        scores = np.zeros(len(texts))
        if self.languages and len(texts):
            probabilities = softmax(self.logits(texts))
            top_labels = pa.array(self.languages).take(probabilities.argmax(axis=1))
            has_letter = pc.match_substring_regex(texts, r"\pL")
            labels = pc.if_else(has_letter, top_labels, labels)
            scores = pc.if_else(has_letter, probabilities.max(axis=1), scores)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count character n-grams per hash bucket for each lowercased, space-padded text."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    code_points, offsets = flatten_code_points(padded)
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, np.diff(offsets)
    )
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for shift in range(_LONGEST_NGRAM):
        hashes = (hashes[:-1] + code_points[shift:]) * _HASH_MULTIPLIER
        in_same_text = rows[: len(hashes)] == rows[shift:]
        keys.append((rows[shift:] | hashes >> (32 - _BUCKET_BITS))[in_same_text])
    keys = np.sort(np.concatenate(keys))
    bounds = run_bounds(keys)
    unique_keys = keys[bounds[:-1]].astype(np.int64)
    row = unique_keys >> _BUCKET_BITS
    bucket = unique_keys & (_BUCKETS - 1)
    return SparseRows(len(texts), row, bucket, np.diff(bounds))


def train_language_classifier(
    documents: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    epochs: int = EPOCHS,
    optimizer: Ftrl = Ftrl(),
) -> LanguageClassifier:
    """Train a classifier on ``text`` and ``lang``, ignoring rows where either is null.

    The weights are fitted to a deduplicated, hash-based sample with an expected size of at most
    ``sample_rows`` and an equal quota per language. With no labelled rows, the classifier has no
    languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    limit_arrow_batch_size(documents.sparkSession)
    labelled = documents.filter(
        col("lang").isNotNull() & col("text").isNotNull()
    ).select(
        col("lang").cast("string").alias("lang"),
        sanitize_text(col("text")).alias("text"),
    )
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")

    frequencies = sum_over_partitions(labelled, _document_frequencies, _BUCKETS)
    columns = np.cumsum(frequencies > 0) * (frequencies > 0)
    untrained = LanguageClassifier(
        languages=sorted(lang_counts),
        idf=1 + np.log((1 + sum(lang_counts.values())) / (1 + frequencies)),
        columns=columns,
        weights=np.zeros((len(lang_counts), columns.max() + 1), np.float32),
    )
    if not lang_counts:
        return untrained
    sample = _balanced_sample(labelled, lang_counts, sample_rows)
    trained = _fit_weights(
        sample.filter(~col("held_back")), untrained, epochs, optimizer
    )
    return _calibrate(sample.filter("held_back"), trained)


def predict_languages(
    documents: DataFrame, classifier: LanguageClassifier
) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each row, based only on its full text.

    ``score`` is the calibrated probability of ``lang_pred``; ties are broken alphabetically.
    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    classifier has no languages.
    """
    predictions = documents.select(
        "doc_id", _prediction_column(documents, classifier).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame,
    classifier: LanguageClassifier,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    All columns are preserved. ``languages`` defaults to every language seen in training. If the
    classifier has no languages, only texts without letters are dropped.
    """
    if not classifier.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    prediction = _prediction_column(documents, classifier)
    allowed = set(classifier.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return documents.filter(
        prediction.lang_pred.isin(allowed) & (prediction.score >= min_score)
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents and predict the language of every document."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(2, folds=4)
    predictions = predict_languages(
        documents, train_language_classifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    frequencies = np.zeros(_BUCKETS, np.int64)
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        np.add.at(frequencies, count_ngrams(chunk["text"]).column, 1)
    return frequencies


def _balanced_sample(
    labelled: DataFrame, lang_counts: dict[str, int], sample_rows: int
) -> DataFrame:
    """Materialize a deduplicated stratified sample of ``label, text, held_back`` in random order."""
    languages = sorted(lang_counts)
    label = array_position(lit(languages), col("lang")).cast("int") - 1
    lang_count = lit([lang_counts[language] for language in languages])[col("label")]
    sample_hash = pmod(xxhash64("text"), lit(_SAMPLE_HASH_RANGE))
    row_hash = xxhash64("label", "text")
    is_holdout = (row_hash % _CALIBRATION_FOLDS == 0) & (
        lang_count >= _MIN_TEXTS_FOR_HOLDOUT
    )
    return materialize_as_parquet(
        labelled.select(label.alias("label"), "text")
        .filter(
            sample_hash
            < sample_rows / len(lang_counts) / lang_count * _SAMPLE_HASH_RANGE
        )
        .distinct()
        .repartition(_TRAINING_SHARDS, "text")
        .sortWithinPartitions(row_hash)
        .withColumn("held_back", is_holdout)
    )


def _fit_weights(
    sample: DataFrame, classifier: LanguageClassifier, epochs: int, optimizer: Ftrl
) -> LanguageClassifier:
    classifier_bc = broadcast_model(sample.sparkSession, classifier)

    def train_partition(state: np.ndarray, batches: Iterator[pa.RecordBatch]) -> int:
        n_examples = 0
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            optimizer.learn(
                state,
                classifier_bc.value.features(chunk["text"]),
                chunk["label"].to_numpy(),
            )
            n_examples += len(chunk)
        return n_examples

    state = np.stack([classifier.weights, classifier.weights])
    for _ in range(epochs):
        state = mix_parameters(sample, state, train_partition)
    return replace(classifier, weights=optimizer.weights(state))


def _calibrate(
    holdout: DataFrame, classifier: LanguageClassifier
) -> LanguageClassifier:
    classifier_bc = broadcast_model(holdout.sparkSession, classifier)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = matrix_to_list_array(classifier_bc.value.logits(batch["text"]))
            yield pa.record_batch({"label": batch["label"], "logits": logits})

    scored = holdout.mapInArrow(
        score_partition, "label int, logits array<double>"
    ).toArrow()
    logits = flatten_values(scored["logits"].combine_chunks())[0].reshape(
        -1, len(classifier.languages)
    )
    return replace(
        classifier, temperature=fit_temperature(logits, scored["label"].to_numpy())
    )


def _prediction_column(documents: DataFrame, classifier: LanguageClassifier) -> Column:
    limit_arrow_batch_size(documents.sparkSession)
    classifier_bc = broadcast_model(documents.sparkSession, classifier)

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return classifier_bc.value.predict(texts)

    return predict_language(sanitize_text(col("text")))
