"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a binary codeword at a large Hamming distance from the others. Each bit splits the
languages in two and has a naive Bayes classifier on hashed character n-grams. A text is assigned
the codeword that minimizes the loss of its margins, with each bit weighted by its training accuracy
for that language (Escalera et al., 2010), so predictions tolerate a few bit errors. The score is
low for texts that fall between codewords and is scaled by the fraction of their letters seen in
training, so evenly mixed texts and unknown scripts are flagged as ambiguous.
"""

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm import corpus, words
from starsift.llm.sampling import sample_training_data
from starsift.shipping import distribute_package
from starsift.sources.scratch import scratch_scope

UNDETERMINED = "und"
LONGEST_NGRAM = 4
FEATURE_BITS = 18

# The first feature indices are reserved for unigrams; longer n-grams are hashed into the rest.
_LETTER_TABLE_SIZE = 2**16
_SMOOTHING = 0.5
_SPACE_CODE = ord(" ")
_WINDOW_SIZE = 2**16
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """A trained language identification model."""

    languages: list[str]
    codewords: np.ndarray  # shape: (languages, bits)
    reliability: np.ndarray  # shape: (languages, bits)
    weights: np.ndarray  # shape: (features, bits)
    alphabet: np.ndarray  # mask of the letters seen in training


@scratch_scope()
def train_languages(docs: DataFrame, max_rows: int = 20_000) -> LanguageModel:
    """Train a model on the ``text`` of up to ``max_rows`` documents with a non-null ``lang``."""
    distribute_package(docs.sparkSession)
    projected = corpus.documents(
        docs.select("doc_id", "text", F.col("lang").cast("string"))
    )
    labels = projected.select("doc_id", F.col("lang").alias("label"))
    sample, available_labels = sample_training_data(
        corpus.select_texts(projected), labels, max_rows
    )
    languages = sorted(available_labels)
    codebook = codewords(len(languages))
    language_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("label")) - 1
    )
    sample = sample.select("text", language_idx.alias("language"))
    counts = _count_ngrams(sample, len(languages))
    weights = _fit_bit_classifiers(counts, codebook)
    alphabet = counts[:, :_LETTER_TABLE_SIZE].any(axis=0)
    return LanguageModel(
        languages,
        codebook,
        _compute_bit_reliability(sample, codebook, weights),
        weights,
        alphabet,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each document.

    A text is ambiguous if its score is below ``min_score``. Null texts and texts without letters
    get ``und`` with score 0, as do all texts if the model has no languages. Long texts are not
    truncated, identical texts get identical results, and ties go to the language that sorts first.
    See ``corpus.select_texts`` for input handling. Empty input returns no rows.
    """
    distribute_package(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in words.iter_slices(batches):
            languages, scores = predict(batch["text"], model_bc.value)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    schema = "doc_id long, lang_pred string, score double"
    predictions = corpus.select_texts(docs).mapInArrow(predict_partition, schema)
    return predictions.withColumn("ambiguous", F.col("score") < min_score)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Drop documents whose language is ambiguous, preserving all columns.

    A model with no languages cannot classify anything, so it only drops texts without letters.
    """
    if not model.languages:
        return corpus.documents(docs).filter(corpus.text_or_empty().rlike(r"\p{L}"))
    return corpus.exclude_documents(
        docs, identify_languages(docs, model, min_score).filter("ambiguous")
    )


def codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codebook: exhaustive for few languages, else the best of several random ones."""
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_splits = np.tile(2 * (np.arange(num_languages)[:, None] % 2) - 1, num_bits)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(num_languages, 1)
        ].max(),
    )


def predict(texts: pa.Array, model: LanguageModel) -> tuple[pa.Array, np.ndarray]:
    """Return the predicted languages and scores for a batch of texts."""
    if not model.languages:
        return pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))
    letters, offsets = _encode_letters(texts)
    margins = _compute_margins(letters, offsets, model.weights)
    best_idx, scores = decode(margins, model.codewords, model.reliability)
    num_known, num_letters = (
        np.add.reduceat(mask, offsets[:-1], dtype=np.int64)
        for mask in (
            model.alphabet[letters % _LETTER_TABLE_SIZE],
            letters != _SPACE_CODE,
        )
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    return labels.take(
        np.where(num_letters, best_idx, len(labels) - 1)
    ), scores * num_known / np.maximum(num_letters, 1)


def decode(
    margins: np.ndarray, codebook: np.ndarray, reliability: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and softmax score of the codeword with the lowest weighted logistic loss."""
    losses = np.logaddexp(0, -margins) @ (reliability * (codebook > 0)).T
    losses += np.logaddexp(0, margins) @ (reliability * (codebook < 0)).T
    relative_likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
    return losses.argmin(axis=1), 1 / relative_likelihoods.sum(axis=1)


def _count_ngrams(sample: DataFrame, num_languages: int) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.iter_slices(batches):
            language_offsets = batch["language"].to_numpy() << FEATURE_BITS
            for features, text_idx in _iter_ngram_features(
                *_encode_letters(batch["text"])
            ):
                flat_idx, counts = np.unique(
                    language_offsets[text_idx] + features, return_counts=True
                )
                yield pa.record_batch({"cell": flat_idx, "n": counts})

    partial_counts = sample.mapInArrow(count_features, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((num_languages, 2**FEATURE_BITS), np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    counts[:, 0] = 0
    return counts


def _fit_bit_classifiers(counts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Compute log-odds per feature and bit, weighting languages equally. Unseen features get 0."""
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    frequencies = counts / totals
    smoothing = _SMOOTHING * len(totals) / max(totals.sum(), 1)
    pos_probs, neg_probs = (
        frequencies.T @ (mask / mask.sum(axis=0))
        for mask in (codebook > 0, codebook < 0)
    )
    return np.log((pos_probs + smoothing) / (neg_probs + smoothing)).astype(np.float32)


def _compute_bit_reliability(
    sample: DataFrame, codebook: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each bit's accuracy for each language, normalized to a mean of 1 per language."""
    weights_bc = sample.sparkSession.sparkContext.broadcast(weights)

    def count_correct_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        num_correct = np.zeros(codebook.shape, np.int64)
        for batch in words.iter_slices(batches):
            language_idx = batch["language"].to_numpy()
            margins = _compute_margins(
                *_encode_letters(batch["text"]), weights_bc.value
            )
            np.add.at(num_correct, language_idx, margins * codebook[language_idx] > 0)
        yield pa.record_batch(
            {"cell": np.arange(num_correct.size), "n": num_correct.ravel()}
        )

    num_correct = np.ones(codebook.shape)
    for flat_idx, count in (
        sample.mapInArrow(count_correct_bits, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .collect()
    ):
        num_correct.ravel()[flat_idx] += count
    weights_bc.unpersist()
    return (
        num_correct
        * codebook.shape[1]
        / np.maximum(num_correct.sum(axis=1, keepdims=True), 1)
    )


def _compute_margins(
    letters: np.ndarray, offsets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the classifier margin for each text and bit.

    Overlapping n-grams are correlated, so the sums are divided by the square root of text length.
    """
    margins = np.zeros((len(offsets) - 1, weights.shape[1]))
    for features, text_idx in _iter_ngram_features(letters, offsets):
        log_odds = sum(weights.take(row, axis=0) for row in features)
        starts = np.flatnonzero(np.diff(text_idx, prepend=-1))
        margins[text_idx[starts]] += np.add.reduceat(log_odds, starts, dtype=np.float64)
    return margins / np.sqrt(np.diff(offsets))[:, None]


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points, with spaces around each run, and the text offsets."""
    lowercased = [
        f" {text.decode(errors='replace').lower()} "
        for text in words.to_utf8_bytes(texts)
    ]
    code_points = _build_letter_table()[
        np.frombuffer("".join(lowercased).encode("utf-32-le"), np.uint32)
    ]
    starts = words.sizes_to_offsets([len(text) for text in lowercased])[:-1]
    keep_mask = code_points != _SPACE_CODE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[starts] = True
    return code_points[keep_mask], words.sizes_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )


@functools.cache
def _build_letter_table() -> np.ndarray:
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(
        np.char.isalpha(code_points.view("U1")), code_points, np.uint32(_SPACE_CODE)
    )


def _iter_ngram_features(
    letters: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's feature matrix (one row per n-gram length) and each column's text index.

    Feature 0 has zero weight and is used as padding where an n-gram would cross a text boundary.
    """
    letters = np.concatenate([letters, np.zeros(LONGEST_NGRAM, np.uint32)])
    for start in range(0, offsets[-1], _WINDOW_SIZE):
        end = min(start + _WINDOW_SIZE, offsets[-1])
        text_idx = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.clip(offsets, start, end))
        )
        remaining_chars = offsets[1:][text_idx] - np.arange(start, end)
        features = np.empty((LONGEST_NGRAM, end - start), np.int64)
        # Ignore the space unigram, which would only encode word length.
        features[0] = (
            letters[start:end]
            % _LETTER_TABLE_SIZE
            * (letters[start:end] != _SPACE_CODE)
        )
        hashes = letters[start:end] * _GOLDEN_RATIO
        for i in range(1, LONGEST_NGRAM):
            hashes = (hashes + letters[start + i : end + i]) * _GOLDEN_RATIO
            feature_idx = _LETTER_TABLE_SIZE + (hashes >> 8) % (
                2**FEATURE_BITS - _LETTER_TABLE_SIZE
            )
            features[i] = feature_idx * (remaining_chars > i)
        yield features, text_idx
