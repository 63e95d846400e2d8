"""Text processing of the stored reviews, and enrichment runs on a working copy of the facts."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.measures import label_counts
from starsift.functions.text import strip_noise
from starsift.operators import enrichment, vocabulary
from starsift.operators.dictionary import (
    build_lemma_dictionary,
    build_sentiment_dictionary,
)
from starsift.operators.sizing import ensure_parallelism
from starsift.plans.enrich import (
    enrich_facts,
    merge_outputs,
    get_last_committed_batch,
    validate_enrichment,
    load_dictionary_enricher,
    process_backlog,
)
from starsift.plans.publish import publish_table
from starsift.queries.setting import (
    PlannedStop,
    create_empty_warehouse,
    was_updated,
    create_working_copy,
)
from starsift.reports.sentiment import count_label_transitions
from starsift.schemas import ENRICHMENT
from starsift.sources.saved_table import VersionedTable
from starsift.sources.tables import read_table, read_tables

KEY = "id_resena_sk"
TEXT = "resena_texto"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "fact_resenas"))


def _flag_updated(facts: VersionedTable, flag_column: str) -> DataFrame:
    """Return each fact's text and sentiment columns, flagging rows updated in the working copy."""
    return facts.read_with_history().select(
        KEY, TEXT, *ENRICHMENT.names, was_updated().alias(flag_column)
    )


def strip_text_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove links, mentions, hashtags and special characters from each review."""
    return _read_texts(spark, data_dir).select(
        KEY, strip_noise(F.col(TEXT)).alias("texto_limpio")
    )


def lemmatize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each review and remove stopwords, preserving word order."""
    dictionary = build_lemma_dictionary(
        *read_tables(spark, data_dir, "lemmas", "stopwords")
    )
    lemmatized = enrichment.lemmatize(
        _read_texts(spark, data_dir), dictionary, TEXT, KEY
    )
    return lemmatized.select(KEY, "comentario_procesado")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's sentiment score and label using the lexicon and its rules."""
    dictionary = build_sentiment_dictionary(
        *read_tables(spark, data_dir, "lexicon", "modifiers")
    )
    scored = enrichment.score_sentiment(
        _read_texts(spark, data_dir), dictionary, TEXT, KEY
    )
    return scored.select(KEY, "sentimiento_score", "sentimiento_etiqueta")


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words missing from the lexicon, with the mean rating of reviews using them."""
    lookup_tables = read_tables(spark, data_dir, "lexicon", "modifiers", "stopwords")
    return vocabulary.find_unknown_words(_read_texts(spark, data_dir), *lookup_tables)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the processed terms in each category."""
    products = read_table(spark, data_dir, "dim_productos")
    return vocabulary.rank_category_terms(_read_texts(spark, data_dir), products)


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the vocabulary index and use it to compute each review's sparse term counts."""
    facts = _read_texts(spark, data_dir)
    vocabulary_index = vocabulary.build_vocabulary_index(facts)
    saved_index = publish_table(
        create_empty_warehouse(spark), "vocabulary", vocabulary_index
    )
    return vocabulary.build_sparse_term_counts(facts, saved_index)


def enrich_pending_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full enrichment job and return all facts, flagging those that were pending."""
    facts = create_working_copy(spark, data_dir).facts
    enrich_facts(facts, load_dictionary_enricher(spark, data_dir))
    validate_enrichment(facts)
    return _flag_updated(facts, "was_pending")


def enrich_first_pending(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Enrich the first ``limit`` pending facts and return them with the remaining pending count."""
    facts = create_working_copy(spark, data_dir).facts
    enrich_facts(facts, load_dictionary_enricher(spark, data_dir), limit)
    n_pending = (
        facts.read().agg(F.count_if(F.col("comentario_procesado").isNull())).scalar()
    )
    enriched = facts.read_with_history().filter(was_updated())
    return enriched.select(KEY, *ENRICHMENT.names, n_pending.alias("pending_after"))


def reprocess_all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich all facts with the current lookup tables and count the label transitions."""
    facts = create_working_copy(spark, data_dir).facts
    original_df = facts.read()
    enrich_facts(facts, load_dictionary_enricher(spark, data_dir), reprocess=True)
    return count_label_transitions(original_df, facts.read())


def enrich_resume_until_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich unlabelled facts in four batches, aborting before the second commit and resuming.

    Return the key range and result counts of each committed batch.
    """

    def abort_second_batch(batch_number: int, written_df: DataFrame) -> None:
        if batch_number == 2:
            raise PlannedStop

    warehouse = create_working_copy(spark, data_dir)
    enricher = load_dictionary_enricher(spark, data_dir)
    with suppress(PlannedStop):
        process_backlog(warehouse.facts, enricher, audit=abort_second_batch)
    facts = warehouse.reopen().facts
    process_backlog(facts, enricher)
    batch_by_version = [
        get_last_committed_batch(facts, version)
        for version in range(facts.version.number + 1)
    ]
    return (
        facts.read_with_history()
        .filter(was_updated())
        .groupBy(
            F.lit(batch_by_version)
            .cast("array<int>")[F.col("updated_in")]
            .alias("round_no")
        )
        .agg(
            F.min(KEY).alias("first_sk"),
            F.max(KEY).alias("last_sk"),
            F.count("*").alias("n_resenas"),
            *label_counts(),
            F.count_if(F.col("comentario_procesado").isNull()).alias("n_empty"),
        )
        .drop("n_labelled")
    )


def merge_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch of model outputs into the facts and return all facts, flagging updated rows."""
    facts = create_working_copy(spark, data_dir).facts
    merge_outputs(facts, read_table(spark, data_dir, "model_outputs"))
    return _flag_updated(facts, "updated")
