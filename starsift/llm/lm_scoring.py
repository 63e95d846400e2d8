"""Text scoring with a neural language model trained on the corpus.

Texts are split with ``tokenize_whitespace`` and each gets an end token. A softmax over millions of
words is too expensive, so the model is class-factored (Goodman, 2001): the most frequent words get
dedicated classes, and the rest are bucketed into shared classes by their two-byte prefix. The
``log_bilinear`` network predicts the probability of the class given the context, then that of the
member within the class. Each word with a dedicated symbol is a member. A class's remaining words
form one extra member, whose probability is split by smoothed counts among those words and an
out-of-vocabulary (OOV) placeholder, so word probabilities sum to 1 in every context.

Training runs for one epoch: shards of bounded size are trained in parallel over a few rounds, and
Spark averages their parameters after each round. The vocabulary stays in a DataFrame. A bounded set
of frequent words is broadcast; only rare words are joined, so the join has no hot keys.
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
from starsift.llm.log_bilinear import ClassMembership, Network, build_symbol_stream
from starsift.operators.sizing import repartition_by_keys
from starsift.shipping import distribute_package
from starsift.sources.scratch import scratch_scope

SMOOTHING = 0.1
# A word is frequent if its relative frequency exceeds 1 / this value, which bounds their number.
MAX_FREQUENT_WORDS = 2**22
# The top words get a dedicated embedding or class; the rest share buckets keyed by prefix.
OWN_SYMBOLS, OPENINGS = 4096, 1152
OWN_CLASSES, SHARED_CLASSES = 128, 192
SHARD_TOKENS, ROUNDS = 2**21, 4

_END_TOKEN = 0
_COUNT_BUFFER_TOKENS = 2**21
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, log_counts double, lift double, rare array<long>"
)


class Lexicon:
    """Frequent words and their counts, indexed by frequency rank."""

    def __init__(self, word_counts: pa.Table):
        word_counts = word_counts.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        self.index = pd.Index(word_counts["word"].to_numpy())
        self.counts = word_counts["count"].to_numpy()
        self.openings = word_counts["opening"].to_numpy()[:OWN_SYMBOLS]

    def encode(self, tokens: words.Words) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's rank (-1 if not frequent) and each text's network input symbols."""
        ranks = self.index.get_indexer(tokens.hashes)
        has_own_symbol = (ranks >= 0) & (ranks < len(self.openings))
        symbols = 1 + np.where(
            has_own_symbol, OPENINGS + ranks, tokens.openings
        ).astype(np.uint16)
        return ranks, np.split(symbols, tokens.offsets[1:-1])


class CorpusModel(NamedTuple):
    """A trained model. ``vocabulary`` holds each ``word`` hash and its training ``count``."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_words: int
    lexicon: Lexicon
    network: Network


def train_corpus_model(docs: DataFrame) -> CorpusModel:
    """Train on the full text of every document. With empty input, every word is OOV."""
    distribute_package(docs.sparkSession)
    texts = corpus.select_texts(docs)
    counts = texts.select("text").mapInArrow(
        _count_words, "word long, opening int, count long"
    )
    aggregates = F.min("opening").alias("opening"), F.sum("count").alias("count")
    vocabulary = corpus.materialize(counts.groupBy("word").agg(*aggregates))
    prefix_stats = (
        vocabulary.groupBy("opening").agg(F.sum("count"), F.count("*")).collect()
    )
    n_tokens, n_distinct = (
        sum(row[column] for row in prefix_stats) for column in (1, 2)
    )
    lexicon = Lexicon(
        vocabulary.where(F.col("count") > n_tokens // MAX_FREQUENT_WORDS).toArrow()
    )
    network = _train(texts, n_tokens, lexicon, _init_network(lexicon, prefix_stats))
    return CorpusModel(vocabulary, n_tokens, n_distinct, lexicon, network)


def score_texts(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per document.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is the same under
    a smoothed unigram baseline. A null or empty text is scored as just the end token, and long
    texts are not truncated. Rows are read with ``corpus.select_texts``; empty input returns no rows.
    """
    distribute_package(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast((model.lexicon, model.network))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_slice(batch, *model_bc.value) for batch in words.iter_slices(batches)
        )

    scored = corpus.materialize(
        corpus.select_texts(docs).mapInArrow(score_batches, _SCORES_SCHEMA)
    )
    # Rare words were scored as OOV above; correct those in the vocabulary using their counts.
    gain = F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain")
    known_rare = (
        scored.select("doc_id", F.explode("rare").alias("word"))
        .join(model.vocabulary, "word")
        .groupBy("doc_id")
        .agg(F.count("*").alias("known_rare"), gain)
    )
    n_tokens = F.col("n_tokens")
    log_counts = F.col("log_counts") + F.col("gain")

    def log_normalizer(oov_buckets: int) -> float:
        return math.log10(
            model.train_tokens + SMOOTHING * (model.distinct_words + oov_buckets)
        )

    joined = (
        scored.withColumn("rare", F.size("rare"))
        .join(known_rare, "doc_id", "left")
        .fillna(0)
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        (n_tokens - F.col("rare") + F.col("known_rare")).alias("n_known"),
        (log_counts - n_tokens * log_normalizer(1)).alias("base_score"),
        (log_counts - n_tokens * log_normalizer(SHARED_CLASSES) + F.col("lift")).alias(
            "score"
        ),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / n_tokens))


def _tokens(texts: pa.Array) -> words.Words:
    """Tokenise into signed hashes and prefix buckets below ``OPENINGS``, appending end tokens."""
    hashes, offsets, prefixes = words.tokenize_whitespace(texts)
    prefixes = (words.mix(words.keep_first_bytes(prefixes, 2)) >> np.uint64(40)).astype(
        np.int32
    )
    return words.Words(
        np.insert(hashes.view(np.int64), offsets[1:], _END_TOKEN),
        offsets + np.arange(len(offsets)),
        np.insert(prefixes % OPENINGS, offsets[1:], 0),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(chunks: list[words.Words]) -> pa.RecordBatch:
        codes, unique_hashes = pd.factorize(
            np.concatenate([chunk.hashes for chunk in chunks])
        )
        prefixes = np.empty(len(unique_hashes), np.int32)
        prefixes[codes] = np.concatenate([chunk.openings for chunk in chunks])
        counts = np.bincount(codes)
        return pa.record_batch(
            {"word": unique_hashes, "opening": prefixes, "count": counts}
        )

    buffer, buffered_tokens = [], 0
    for batch in words.iter_slices(batches):
        buffer.append(_tokens(batch["text"]))
        buffered_tokens += len(buffer[-1].hashes)
        if buffered_tokens >= _COUNT_BUFFER_TOKENS:
            yield aggregate_counts(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield aggregate_counts(buffer)


def _init_network(
    lexicon: Lexicon, prefix_stats: list[tuple[int, int, int]]
) -> Network:
    """Build an untrained network with its classes, members and priors.

    Symbols are ordered as the start symbol, the prefix buckets, then the most frequent words.
    """
    top_counts = lexicon.counts[:OWN_CLASSES] + SMOOTHING
    word_classes = lexicon.openings % SHARED_CLASSES
    class_counts = np.full(SHARED_CLASSES, SMOOTHING)
    for prefix, n_tokens, n_distinct in sorted(prefix_stats):
        class_counts[prefix % SHARED_CLASSES] += n_tokens + SMOOTHING * n_distinct
    np.subtract.at(class_counts, word_classes[: len(top_counts)], top_counts)
    word_classes[: len(top_counts)] = SHARED_CLASSES + np.arange(len(top_counts))
    class_of = np.concatenate([[0], np.arange(OPENINGS) % SHARED_CLASSES, word_classes])
    class_counts = np.concatenate([class_counts, top_counts])

    member_of = np.append(
        class_of[: 1 + OPENINGS], SHARED_CLASSES + np.arange(len(word_classes))
    )
    word_priors = (lexicon.counts[: len(word_classes)] + SMOOTHING) / class_counts[
        word_classes
    ]
    residual_priors = (
        1 - np.bincount(word_classes, word_priors, SHARED_CLASSES)[:SHARED_CLASSES]
    )
    member_classes = np.append(np.arange(SHARED_CLASSES), word_classes)
    members = ClassMembership(
        member_of, member_classes, np.append(residual_priors, word_priors)
    )
    return Network(class_of, class_counts / class_counts.sum(), members=members)


@scratch_scope()
def _train(
    texts: DataFrame, tokens: int, lexicon: Lexicon, network: Network
) -> Network:
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(lexicon)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.iter_slices(batches):
            _, encoded = lexicon_bc.value.encode(_tokens(batch["text"]))
            symbols = pa.array([text.tobytes() for text in encoded], pa.binary())
            yield pa.record_batch({"doc_id": batch["doc_id"], "symbols": symbols})

    n_shards = math.ceil(tokens / SHARD_TOKENS)
    encoded = corpus.materialize(
        texts.mapInArrow(encode, "doc_id long, symbols binary")
    )
    encoded = encoded.withColumn(
        "shard", corpus.hash_bucket(max(n_shards, 1), "doc_id")
    )
    lexicon_bc.unpersist()
    for round_idx in range(min(ROUNDS, n_shards)):
        network = _train_round(
            encoded.where(F.col("shard") % ROUNDS == round_idx), network
        )
    return network


def _train_round(encoded: DataFrame, network: Network) -> Network:
    def train_shard(table: pa.Table) -> pa.Table:
        buffers = words.to_utf8_bytes(table.sort_by("doc_id")["symbols"])
        stream = build_symbol_stream(
            [np.frombuffer(buffer, np.uint16) for buffer in buffers]
        )
        params = network.trained_on(stream, seed=table["shard"][0].as_py()).vector
        weights = np.full(len(params), float(len(stream)))
        return pa.table(
            {"place": np.arange(len(params)), "value": params, "weight": weights}
        )

    shards = repartition_by_keys(encoded, "shard").groupBy("shard")
    shard_params = shards.applyInArrow(
        train_shard, "place long, value float, weight double"
    )
    weighted_mean = F.sum(F.col("value") * F.col("weight")) / F.sum("weight")
    means = shard_params.groupBy("place").agg(weighted_mean.alias("mean")).toArrow()
    params = network.vector.copy()
    params[means["place"].to_numpy()] = means["mean"].to_numpy()
    return Network(network.class_of, network.priors, params, network.members)


def _score_slice(
    batch: pa.RecordBatch, lexicon: Lexicon, network: Network
) -> pa.RecordBatch:
    tokens = _tokens(batch["text"])
    (ranks, encoded), starts = lexicon.encode(tokens), tokens.offsets[:-1]
    rare_indices = np.flatnonzero(ranks < 0)
    counts = np.zeros(len(ranks))
    counts[ranks >= 0] = lexicon.counts[ranks[ranks >= 0]]
    rare_offsets = np.searchsorted(rare_indices, tokens.offsets).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(tokens.offsets),
            "log_counts": np.add.reduceat(np.log10(counts + SMOOTHING), starts),
            "lift": np.add.reduceat(
                network.log_lifts(build_symbol_stream(encoded)), starts
            )
            / math.log(10),
            "rare": pa.ListArray.from_arrays(rare_offsets, tokens.hashes[rare_indices]),
        }
    )
