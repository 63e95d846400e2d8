"""Topic models per product category, using latent Dirichlet allocation (LDA).

MLlib fits one model at a time and holds its whole topic matrix on one machine. Here all categories
are fitted in the same few jobs, and the model is stored as a table.

Each category's reviews are hash-partitioned by key into blocks of bounded size and encoded once.
Each block fits topics on all its documents, and the topics are then aligned across blocks and
summed. In each later pass, a block receives the model rows for its terms and updates its partial
counts, until the model converges. Results do not depend on the number of cores or partitions.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.functions.measures import mean, total_aggregates
from starsift.functions.text import split_terms
from starsift.learning.topic_block import (
    N_TOPICS,
    TOPIC_TERM_PRIOR,
    TOLERANCE,
    Block,
    align_topics,
    compute_topic_sizes,
    compute_term_weights,
)
from starsift.operators.joins import lookup_join
from starsift.operators.sizing import repartition_by_keys
from starsift.operators.vocabulary import MIN_REVIEWS
from starsift.shipping import distribute_package
from starsift.sources.scratch import stage

log = logging.getLogger(__name__)

MIN_DOCUMENTS = 50
MAX_BLOCK_SIZE = 50_000
MAX_PASSES = 50

_BLOCK_KEYS = ["categoria", "block"]
_TERM_KEYS = ["categoria", "term"]
# A block's contribution to the model: the expected count of each term in each topic.
_PARTIAL_COUNTS_SCHEMA = "categoria string, block long, term string, own array<double>"


@dataclass(frozen=True)
class TopicModel:
    """An LDA model stored as encoded ``blocks`` and their partial topic-term counts, ``parts``."""

    blocks: DataFrame
    parts: DataFrame

    @classmethod
    def fit(cls, reviews: DataFrame, seed: int = 42) -> "TopicModel":
        """Fit the model on all rows returned by ``select_processed_reviews``.

        A category's vocabulary is the terms found in at least five of its reviews, and its
        documents are the reviews with such a term. Categories with under fifty documents are skipped.
        """
        distribute_package(reviews.sparkSession)
        blocks = stage(_fit_each_block(stage(_assign_blocks(reviews)), seed))
        category_stats = stage(
            blocks.groupBy("categoria")
            .agg(F.sum("n_documents").alias("n"), (F.count("*") > 1).alias("is_split"))
            .where(F.col("n") >= MIN_DOCUMENTS)
        )
        blocks = lookup_join(blocks, category_stats, "categoria", "block", "inner")

        def build_model(fitted_blocks: DataFrame) -> "TopicModel":
            partials = fitted_blocks.select(
                *_BLOCK_KEYS, F.inline(F.arrays_zip("term", "own"))
            )
            return cls(fitted_blocks.select(*_BLOCK_KEYS, "encoded"), partials)

        # Single-block categories have already converged.
        if category_stats.where("is_split").isEmpty():
            return build_model(blocks)
        converged = build_model(blocks.where("is_split"))._numbered_alike()._converged()
        partials = converged.parts.unionByName(
            build_model(blocks.where("NOT is_split")).parts
        )
        return cls(build_model(blocks).blocks, partials)

    def weights(self) -> DataFrame:
        """Return the probability (``weight``) of each ``term`` per category and ``topic``."""
        weights = F.zip_with(
            "uses", "sizes", lambda count, size: (count + TOPIC_TERM_PRIOR) / size
        )
        by_topic = self._summed().select(
            *_TERM_KEYS, F.posexplode(weights).alias("topic", "weight")
        )
        return by_topic.select("categoria", "topic", "term", "weight")

    def mixtures(self) -> DataFrame:
        """Return each document's topic proportions (``shares``) and ``main_topic`` (lowest on ties)."""

        def infer_mixtures(blocks: pa.Table, terms: pa.Table) -> dict:
            block = Block.decode(blocks["encoded"][0].as_py())
            proportions = block.shares(
                compute_term_weights(
                    _lists_to_matrix(terms["uses"]),
                    _lists_to_matrix(terms["sizes"][:1]),
                )
            )
            main_topics = proportions.argmax(axis=0)
            return {
                "id_resena_sk": block.ids,
                "main_topic": main_topics,
                "shares": _matrix_to_lists(proportions),
            }

        schema = (
            "id_resena_sk long, categoria string, main_topic int, shares array<double>"
        )
        return _apply_per_block(
            _repartition_by_block(self.blocks),
            self._parts_with_sums(),
            infer_mixtures,
            schema,
        )

    def _numbered_alike(self) -> "TopicModel":
        """Align each block's topics with its category's first block, so topic ids are consistent."""

        def align_block(_: pa.Table, terms: pa.Table) -> dict:
            local_counts = align_topics(
                _lists_to_matrix(terms["own"]), _lists_to_matrix(terms["example"])
            )
            return {"term": terms["term"], "own": _matrix_to_lists(local_counts)}

        first_blocks = stage(
            self.blocks.groupBy("categoria").agg(F.min("block").alias("block"))
        )
        reference_df = self.parts.join(first_blocks, _BLOCK_KEYS).select(
            *_TERM_KEYS, F.col("own").alias("example")
        )
        reference_counts = F.coalesce("example", F.array_repeat(F.lit(0.0), N_TOPICS))
        joined = lookup_join(
            self.parts, stage(reference_df), _TERM_KEYS, "block"
        ).withColumn("example", reference_counts)
        partials = _apply_per_block(
            _repartition_by_block(self.blocks.select(_BLOCK_KEYS)),
            joined,
            align_block,
            _PARTIAL_COUNTS_SCHEMA,
        )
        return TopicModel(self.blocks, stage(partials))

    def _converged(self) -> "TopicModel":
        """Run EM passes until convergence. Blocks are cached, so a pass shuffles only the model."""

        def update_block(blocks: pa.Table, terms: pa.Table) -> dict:
            prev_counts, global_counts, topic_sizes = map(
                _lists_to_matrix, (terms["own"], terms["uses"], terms["sizes"][:1])
            )
            local_counts = Block.decode(blocks["encoded"][0].as_py()).settled_uses(
                prev_counts, global_counts, topic_sizes
            )
            reassigned = np.abs(local_counts - prev_counts).sum(axis=0) / 2
            return {
                "term": terms["term"],
                "own": _matrix_to_lists(local_counts),
                "moved": reassigned,
                "n": local_counts.sum(axis=0),
            }

        blocks = _repartition_by_block(self.blocks).persist()
        model = self
        try:
            for _ in range(MAX_PASSES):
                schema = f"{_PARTIAL_COUNTS_SCHEMA}, moved double, n double"
                partials = stage(
                    _apply_per_block(
                        blocks, model._parts_with_sums(), update_block, schema
                    )
                )
                model = TopicModel(self.blocks, partials.drop("moved", "n"))
                reassigned_fraction = (F.sum("moved") / F.sum("n")).alias("share")
                change_by_category = partials.groupBy("categoria").agg(
                    reassigned_fraction
                )
                if change_by_category.where(F.col("share") >= TOLERANCE).isEmpty():
                    return model
        finally:
            blocks.unpersist()
        log.warning("The topics still change after %d passes", MAX_PASSES)
        return model

    def _summed(self) -> DataFrame:
        """Sum partial counts per category and term (``uses``) and add topic totals (``sizes``)."""
        topics = range(N_TOPICS)
        global_counts = F.array(*(F.sum(F.col("own")[topic]) for topic in topics))
        topic_sizes = F.array(
            *(F.sum(F.col("uses")[topic] + TOPIC_TERM_PRIOR) for topic in topics)
        )
        terms = stage(self.parts.groupBy(*_TERM_KEYS).agg(global_counts.alias("uses")))
        categories = terms.groupBy("categoria").agg(topic_sizes.alias("sizes"))
        return lookup_join(terms, categories, "categoria", "term", "inner")

    def _parts_with_sums(self) -> DataFrame:
        return lookup_join(self.parts, self._summed(), _TERM_KEYS, "block", "inner")


def _assign_blocks(reviews: DataFrame) -> DataFrame:
    n_blocks = F.ceil(F.count("*") / MAX_BLOCK_SIZE)
    block_counts = stage(reviews.groupBy("categoria").agg(n_blocks.alias("n_blocks")))
    block_id = F.pmod(F.xxhash64("id_resena_sk"), F.col("n_blocks")).alias("block")
    return lookup_join(reviews, block_counts, "categoria", "id_resena_sk").select(
        *reviews.columns, block_id
    )


def _vocabulary_by_block(reviews: DataFrame) -> DataFrame:
    """Return the terms in each block that belong to its category's vocabulary."""
    terms = F.explode(F.array_distinct(split_terms(F.col("comentario_procesado"))))
    return (
        reviews.select(*_BLOCK_KEYS, terms.alias("term"))
        .groupBy(*_BLOCK_KEYS, "term")
        .count()
        .withColumn("n_reviews", F.sum("count").over(Window.partitionBy(*_TERM_KEYS)))
        .where(F.col("n_reviews") >= MIN_REVIEWS)
        .select(*_BLOCK_KEYS, "term")
    )


def _fit_each_block(reviews: DataFrame, seed: int) -> DataFrame:
    """Fit blocks independently, returning one row each of ``encoded`` documents, terms and counts."""

    def fit_block(block_reviews: pa.Table, terms: pa.Table) -> dict:
        block = Block.of(block_reviews, terms["term"])
        initial_counts = block.starting_uses(seed)
        return {
            "n_documents": [len(block.ids)],
            "encoded": [block.encode()],
            "term": [terms["term"].to_pylist()],
            "own": [
                block.settled_uses(
                    initial_counts, initial_counts, compute_topic_sizes(initial_counts)
                ).T.tolist()
            ],
        }

    schema = (
        "categoria string, block long, n_documents long, encoded array<binary>, "
        "term array<string>, own array<array<double>>"
    )
    return _apply_per_block(
        _repartition_by_block(reviews), _vocabulary_by_block(reviews), fit_block, schema
    )


def _repartition_by_block(df: DataFrame) -> DataFrame:
    # Re-alias the columns to avoid ambiguous references when both cogroup sides share lineage.
    return repartition_by_keys(df.toDF(*df.columns), *_BLOCK_KEYS)


def _apply_per_block(
    df: DataFrame,
    terms: DataFrame,
    func: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block's rows and sorted terms, adding the block keys to its result."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_block(block_rows, block_terms):
        if not len(block_terms):
            return arrow_schema.empty_table()
        result = pa.table(func(block_rows, block_terms.sort_by("term")))
        for key in _BLOCK_KEYS:
            result = result.append_column(
                key, pa.repeat(block_terms[key][0], len(result))
            )
        return result.select(arrow_schema.names).cast(arrow_schema)

    return (
        df.groupBy(*_BLOCK_KEYS)
        .cogroup(_repartition_by_block(terms).groupBy(*_BLOCK_KEYS))
        .applyInArrow(process_block, schema)
    )


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, N_TOPICS).T


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.T.ravel(), N_TOPICS)


def get_top_terms(weights: DataFrame, count: int = 8) -> DataFrame:
    """Return space-separated ``top_terms`` per category and topic, by descending weight."""
    by_weight = Window.partitionBy("categoria", "topic").orderBy(
        F.desc("weight"), "term"
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))
    return (
        weights.withColumn("rank", F.row_number().over(by_weight))
        .where(F.col("rank") <= count)
        .groupBy("categoria", "topic")
        .agg(F.array_join(ranked_terms["term"], " ").alias("top_terms"))
    )


def topic_sentiment(
    weights: DataFrame, mixtures: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the review count, mean valid rating and mean stored score per category and topic.

    Each review is attributed to its main topic.
    """
    valid_rating = F.when(F.col("rating").between(1, 5), F.col("rating")).alias(
        "rating"
    )
    review_scores = facts.select("id_resena_sk", valid_rating, "sentimiento_score")
    return (
        mixtures.join(review_scores, "id_resena_sk")
        .groupBy("categoria", F.col("main_topic").alias("topic"))
        .agg(*total_aggregates("rating", "sentimiento_score"))
        .join(get_top_terms(weights), ["categoria", "topic"])
        .select(
            "categoria",
            "topic",
            "top_terms",
            F.col("total_resenas").alias("n_resenas"),
            mean("rating"),
            mean("sentimiento_score"),
        )
    )
