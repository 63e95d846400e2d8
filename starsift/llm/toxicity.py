"""A toxicity classifier: sparse logistic regression on hashed word n-grams and skip-grams.

Long words also emit a stem feature, so the model generalises to word forms not seen in training.

The training sample is hash-partitioned into shards of bounded size. A task runs FTRL-proximal on
each, and Spark averages their weights (Mann et al., 2009). L1 regularisation keeps the model
sparse, so it is broadcast and texts are scored without a shuffle.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm import corpus, words
from starsift.llm.ftrl import Ftrl
from starsift.llm.sampling import sample_training_data
from starsift.operators.sizing import repartition_by_keys
from starsift.shipping import distribute_package
from starsift.sources.scratch import scratch_scope

SHARD_BYTES = 2**23
# Caps the size of the broadcast model. L1 regularisation usually leaves a few thousand weights.
MAX_WEIGHTS = 2**20
# Token offsets per feature type: unigrams, bigrams, and skip-grams that skip one or two words.
NGRAM_OFFSETS = [(0,), (0, 1), (0, 2), (0, 3)]
# Words are stemmed by truncating them to this many bytes, which is language-independent.
STEM_BYTES = 6
# Word pairs are scaled down, so they only get a weight where unigrams are not enough.
PAIR_VALUE, BIAS_VALUE = 0.3, 2.0
# Pseudo-count of neutral texts, for additive smoothing of each feature's log-count ratio.
NEUTRAL_TEXTS = 20

_BIAS = 0


class ToxicityModel(NamedTuple):
    """Log-odds weights indexed by feature hash, and the intercept."""

    weights: pd.Series
    bias: float


@scratch_scope()
def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, learner: Ftrl = Ftrl()
) -> ToxicityModel:
    """Train a model on at most ``max_rows`` documents that ``labels`` marks as ``toxic`` 1 or 0.

    Null labels and labels of unknown documents are ignored; a document with both labels is toxic.
    If there are no labels, the model scores every text 0.5.
    """
    distribute_package(docs.sparkSession)
    is_toxic = F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("label")
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(is_toxic)
    sample, total_counts = sample_training_data(
        corpus.select_texts(docs), labels, max_rows
    )
    num_shards = corpus.estimate_num_buckets(
        sample, F.octet_length("text") + 64, SHARD_BYTES
    )

    def fit(table: pa.Table) -> pa.Table:
        return _fit_shard(table.sort_by("doc_id"), learner)

    sharded = sample.withColumn(
        "shard", corpus.hash_bucket(num_shards, "doc_id", "label")
    )
    fitted = repartition_by_keys(sharded, "shard").groupBy("shard")
    fitted = fitted.applyInArrow(fit, "feature long, weight double, examples long")
    weight_sums = fitted.groupBy("feature").agg(
        F.sum(F.col("weight") * F.col("examples")).alias("sum")
    )

    sample_counts = dict(sample.groupBy("label").count().collect())
    top_features = weight_sums.orderBy(F.abs("sum").desc(), "feature").limit(
        MAX_WEIGHTS
    )
    weights = top_features.toArrow().to_pandas().set_index("feature")["sum"] / sum(
        sample_counts.values()
    )
    # Correct the intercept for sampling the two classes at different rates.
    rates = [
        sample_counts[label] / total_counts[label] if label in sample_counts else 1
        for label in (0, 1)
    ]
    bias = weights.get(_BIAS, 0.0) + math.log(rates[0] / rates[1])
    return ToxicityModel(weights.drop(_BIAS, errors="ignore").sort_index(), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the probability that it is toxic.

    Null and empty texts are scored by the intercept alone, long texts are not truncated, and
    identical texts get the same score. Rows are read with ``corpus.select_texts``; empty input
    returns no rows.
    """
    distribute_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.iter_slices(batches):
            scores = predict_probabilities(batch["text"], broadcast_model.value)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return corpus.select_texts(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def predict_probabilities(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Return the toxicity probability of each text in a batch."""
    num_features = max(len(model.weights), 1)
    matches = []
    for features, text_indices in _features(words.tokenize_alphanumeric(texts)):
        indices = model.weights.index.get_indexer(features)
        matches.append(
            text_indices[indices >= 0] * num_features + indices[indices >= 0]
        )
    text_indices, indices = np.divmod(
        words.distinct(np.concatenate(matches)), num_features
    )
    log_odds = model.bias + np.bincount(
        text_indices, model.weights.to_numpy()[indices], len(texts)
    )
    return np.exp(-np.logaddexp(0, -log_odds))


def _features(tokens: words.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature ids and their text indices for each n-gram pattern, then for the stems."""
    text_indices = tokens.owners()
    for pattern in NGRAM_OFFSETS:
        hashes = words.hash_ngrams(tokens.hashes, pattern)
        same_text = text_indices[: len(hashes)] == text_indices[pattern[-1] :]
        yield _to_feature_ids(hashes[same_text], len(pattern) > 1), text_indices[
            : len(hashes)
        ][same_text]
    stems = words.keep_first_bytes(tokens.openings, STEM_BYTES)
    is_long = stems != words.keep_first_bytes(stems, STEM_BYTES - 1)
    yield _to_feature_ids(words.mix(stems[is_long]), is_pair=False), text_indices[
        is_long
    ]


def _to_feature_ids(hashes: np.ndarray, is_pair: bool) -> np.ndarray:
    """Convert hashes to 40-bit feature ids whose lowest bit flags word pairs."""
    return 2 * (hashes >> np.uint64(25)).view(np.int64) + is_pair


def _fit_shard(table: pa.Table, learner: Ftrl) -> pa.Table:
    examples = []
    for batch in words.iter_slices([table]):
        by_pattern = [
            np.split(features, np.searchsorted(text_indices, np.arange(1, len(batch))))
            for features, text_indices in _features(
                words.tokenize_alphanumeric(batch["text"])
            )
        ]
        examples += [
            words.distinct(np.concatenate([[_BIAS], *feature_ids]))
            for feature_ids in zip(*by_pattern)
        ]

    # Drop features that occur in only one text, since they could only overfit to it.
    all_ids = np.sort(np.concatenate([[_BIAS], *examples]))
    features = pd.Index(words.distinct(all_ids[1:][all_ids[1:] == all_ids[:-1]]))
    examples = [
        indices[indices >= 0] for indices in map(features.get_indexer, examples)
    ]
    labels = table["label"].to_pylist()
    values = _compute_log_count_ratios(examples, labels, len(features)) * np.where(
        features % 2, PAIR_VALUE, 1
    )
    values[features.get_loc(_BIAS)] = BIAS_VALUE

    weights = learner.fit(examples, labels, values) * values
    nonzero = np.flatnonzero(weights)
    columns = (
        features[nonzero].to_numpy(),
        weights[nonzero],
        np.full(len(nonzero), len(table)),
    )
    return pa.table(list(columns), ["feature", "weight", "examples"])


def _compute_log_count_ratios(
    examples: list[np.ndarray], labels: list[int], num_features: int
) -> np.ndarray:
    """Return each feature's absolute log-count ratio between classes (Wang and Manning, 2012).

    Using this as the feature value keeps common words from dominating the weights.
    """
    counts = np.zeros((2, num_features))
    for example, label in zip(examples, labels):
        counts[label, example] += 1
    class_priors = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
    non_toxic, toxic = counts / class_priors[:, None] + NEUTRAL_TEXTS
    return np.abs(np.log(toxic / non_toxic))
