"""Reports on the stored sentiment enrichment: label distribution, integrity checks and backlog."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.measures import (
    is_preaggregated,
    mean,
    percentage,
    sum_or_zero,
    total_aggregates,
    rollup_aggregates,
)
from starsift.functions.sentiment import sentiment_label
from starsift.operators.joins import lookup_join
from starsift.reports.logbook import memoize_step
from starsift.reports.reviews import aggregate_by_attributes
from starsift.sources.scratch import stage

LABEL = "sentimiento_etiqueta"
SCORE = "sentimiento_score"
EXCERPT_LENGTH = 100
EXAMPLE_SEED = 42


def compute_label_distribution(facts: DataFrame) -> DataFrame:
    """Return the count, percentage and mean score per label, ordered by descending count."""
    label_totals = (
        facts.filter(F.col(LABEL).isNotNull())
        .groupBy(LABEL)
        .agg(*rollup_aggregates(facts, SCORE))
    )
    # An unpartitioned window is safe here because there is only one row per label.
    labelled_count = F.sum("total_resenas").over(Window.partitionBy())
    return label_totals.select(
        LABEL,
        F.col("total_resenas").alias("total"),
        percentage(F.col("total_resenas"), labelled_count).alias("pct"),
        mean(SCORE),
    ).orderBy(F.desc("total"))


def by_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the mean score and the total and scored review counts per category."""
    category_totals = aggregate_by_attributes(
        facts, products, "id_producto_sk", ["categoria"], total_aggregates(SCORE)
    )
    scored_count = F.col(f"{SCORE}_count").alias("n_scored")
    return category_totals.select(
        "categoria", "total_resenas", scored_count, mean(SCORE)
    )


def crosstab_labels_by_rating(facts: DataFrame) -> DataFrame:
    """Cross-tabulate labels against star ratings to show where reviews are misclassified."""
    review_count = F.col("total_resenas")
    pct_of_rating = percentage(
        review_count, F.sum(review_count).over(Window.partitionBy("rating"))
    )
    return (
        facts.filter(F.col("rating").between(1, 5) & F.col(LABEL).isNotNull())
        .groupBy("rating", LABEL)
        .agg(*total_aggregates(SCORE))
        .select(
            "rating",
            LABEL,
            review_count.alias("n_resenas"),
            pct_of_rating.alias("pct_of_rating"),
            mean(SCORE),
        )
    )


def trace(
    facts: DataFrame,
    products: DataFrame,
    label: str = "NEG",
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Return the reviews with the given label and their full original text for manual auditing."""
    product_lookup = products.select("id_producto_sk", "nombre_producto", "categoria")
    if categories is not None:
        product_lookup = product_lookup.filter(
            F.col("categoria").isin(list(categories))
        )
    join_type = "left" if categories is None else "inner"
    reviews = facts.filter(F.col(LABEL) == label)
    return lookup_join(
        reviews, product_lookup, "id_producto_sk", "id_resena_sk", join_type
    ).select(
        "id_resena_sk",
        "id_registro_bk",
        "nombre_producto",
        "categoria",
        "resena_texto",
        SCORE,
        LABEL,
    )


def examples(
    facts: DataFrame, seed: int = EXAMPLE_SEED, winners: DataFrame | None = None
) -> DataFrame:
    """Sample one review with non-null text per label, with original and processed excerpts.

    Sampling uses a seeded hash of the key, so the result doesn't depend on partitioning.
    Only keys are sampled; the text of the three selected reviews is fetched afterwards. To reuse
    an earlier sample, pass its keys in the ``drawn`` column of ``winners``.
    """
    review_key = F.col("id_resena_sk")
    if winners is None:
        winners = (
            facts.filter(_is_sample_candidate())
            .groupBy(LABEL)
            .agg(_sample_review_key(seed))
        )
    sampled_keys = [row.drawn for row in winners.select("drawn").dropna().collect()]
    return facts.filter(review_key.isin(sampled_keys)).select(
        LABEL,
        review_key,
        F.substring("resena_texto", 1, EXCERPT_LENGTH).alias("original"),
        F.substring("comentario_procesado", 1, EXCERPT_LENGTH).alias("processed"),
        SCORE,
    )


def _is_sample_candidate() -> Column:
    return F.col(LABEL).isin("POS", "NEG", "NEU") & F.col("resena_texto").isNotNull()


def _sample_review_key(seed: int) -> Column:
    sample_hash = F.when(
        _is_sample_candidate(), F.xxhash64(F.lit(seed), "id_resena_sk")
    )
    return F.min_by("id_resena_sk", sample_hash).alias("drawn")


def check_integrity(facts: DataFrame) -> DataFrame:
    """Count facts, texts, processed texts without an original, and label/score mismatches."""
    counts = _integrity_counts()
    if is_preaggregated(facts):
        counts = {name: sum_or_zero(name) for name in counts}
    return facts.agg(*(count.alias(name) for name, count in counts.items()))


def _integrity_counts() -> dict[str, Column]:
    is_missing_original = (
        F.col("comentario_procesado").isNotNull() & F.col("resena_texto").isNull()
    )
    is_mislabelled = ~F.col(LABEL).eqNullSafe(sentiment_label(F.col(SCORE)))
    return {
        "n_facts": F.count("*"),
        "n_originales": F.count("resena_texto"),
        "n_procesados": F.count("comentario_procesado"),
        "n_without_original": F.count_if(is_missing_original),
        "n_label_mismatch": F.count_if(is_mislabelled),
    }


def summarize_backlog(facts: DataFrame) -> DataFrame:
    """Count pending reviews per load. Stuck reviews are labelled, but their text has no terms."""
    is_pending = F.col("comentario_procesado").isNull()
    return facts.groupBy("fecha_carga").agg(
        F.count("*").alias("n_facts"),
        F.count_if(is_pending).alias("n_pending"),
        F.count_if(is_pending & F.col(LABEL).isNull()).alias("n_unlabelled"),
        F.count_if(is_pending & F.col(LABEL).isNotNull()).alias("n_stuck"),
        F.min(F.when(is_pending, F.col("id_resena_sk"))).alias("first_pending_sk"),
    )


def count_label_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count label transitions and processed text changes between two fact table snapshots.

    Texts are hashed before the join to avoid shuffling them in full.
    """
    text_hash = F.unhex(F.md5("comentario_procesado"))
    old_label = F.coalesce(LABEL, F.lit("NONE")).alias("old_label")
    old_facts = before.select("id_resena_sk", old_label, text_hash.alias("old_text"))
    text_changed = ~F.col("new_text").eqNullSafe(F.col("old_text"))
    return (
        after.withColumn("new_text", text_hash)
        .join(old_facts, "id_resena_sk")
        .groupBy("old_label", F.col(LABEL).alias("new_label"))
        .agg(*total_aggregates(SCORE), F.count_if(text_changed).alias("n_text_changed"))
        .withColumnRenamed("total_resenas", "n_resenas")
        .select("old_label", "new_label", "n_resenas", "n_text_changed", mean(SCORE))
    )


def build_post_enrichment_reports(
    facts: DataFrame,
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the three enrichment validation reports, which share per-label totals."""
    get_label_totals = memoize_step(
        lambda: _compute_label_totals(facts), fallback=facts
    )
    return {
        "distribution": lambda: compute_label_distribution(get_label_totals()),
        "examples": lambda: examples(
            facts,
            winners=(
                get_label_totals() if is_preaggregated(get_label_totals()) else None
            ),
        ),
        "integrity": lambda: check_integrity(get_label_totals()),
    }


def _compute_label_totals(facts: DataFrame) -> DataFrame:
    counts = [count.alias(name) for name, count in _integrity_counts().items()]
    return stage(
        facts.groupBy(LABEL).agg(
            *total_aggregates(SCORE), *counts, _sample_review_key(EXAMPLE_SEED)
        )
    )
