"""Queries that train models on stored reviews and apply them to stored and new reviews."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.learning import anomalies, lexicon
from starsift.learning.ratings import (
    RatingModel,
    fill_ratings,
    evaluate_label_accuracy,
    evaluate_rating_mae,
)
from starsift.learning.topics import TopicModel, get_top_terms
from starsift.operators.cleaning import cast_records
from starsift.operators.enrichment import Enricher
from starsift.operators.sizing import ensure_parallelism
from starsift.operators.vocabulary import select_processed_reviews
from starsift.plans.enrich import enrich_facts
from starsift.plans.learn import publish_lexicon, publish_topics
from starsift.queries.setting import was_updated, create_working_copy
from starsift.reports.logbook import log_table
from starsift.schemas import ENRICHMENT
from starsift.sources.filesystem import FileSystem
from starsift.sources.scratch import get_shared_folder, stage
from starsift.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def _fit_topic_model(spark: SparkSession, data_dir: str) -> TopicModel:
    facts, products = read_tables(spark, data_dir, "fact_resenas", "dim_productos")
    return TopicModel.fit(select_processed_reviews(facts, products))


def _train_rating_model(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> RatingModel:
    facts = read_table(spark, data_dir, "fact_resenas")
    return RatingModel.train(ensure_parallelism(facts.filter(condition)))


def _read_staged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = ensure_parallelism(read_table(spark, data_dir, "staged_reviews"))
    return staged.select("linea", "rating", "resena")


def topics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five topics per category and return each vocabulary term's weight in each topic."""
    weights = _fit_topic_model(spark, data_dir).weights()
    log_table(
        "Heaviest terms per topic", get_top_terms(weights).orderBy("categoria", "topic")
    )
    return weights


def review_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each processed review's mixture of its category's topics and its dominant topic."""
    return _fit_topic_model(spark, data_dir).mixtures()


def topic_sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment and top-weighted terms for each category's topics."""
    return publish_topics(create_working_copy(spark, data_dir))


def learn_sentiment_model(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Train a sentiment model on the stored star ratings and classify the staged review texts.

    The model is saved to ``model_folder`` for use with ``RatingModel.load``. By default, it goes
    to a new subfolder of the cluster's shared folder. The path is logged.
    """
    if not model_folder:
        shared_folder = get_shared_folder(spark)
        model_folder = (
            FileSystem(spark, shared_folder)
            .new_folder(shared_folder, "sentiment-model")
            .path
        )
    model = _train_rating_model(spark, data_dir)
    model.save(model_folder)
    log.info("Saved the sentiment model in %s", model_folder)
    classified = stage(model.classify(_read_staged_texts(spark, data_dir), "resena"))
    log_table(
        "Accuracy on the staged reviews", evaluate_label_accuracy(classified, "resena")
    )
    return classified.select("linea", "sentimiento_etiqueta", "confidence")


def predict_rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and invalid ratings in the staged reviews by predicting from their text."""
    model = _train_rating_model(spark, data_dir)
    predictions = stage(model.predict(_read_staged_texts(spark, data_dir), "resena"))
    log_table(
        "Mean absolute error on the staged reviews",
        evaluate_rating_mae(predictions, "resena"),
    )
    return fill_ratings(predictions).select(
        "linea", "predicted", "was_filled", "rating_final"
    )


def enrich_with_external_model(
    spark: SparkSession, data_dir: str, enricher: Enricher | None = None
) -> DataFrame:
    """Enrich pending facts with a model instead of word lookups and return the updated rows.

    Wrap a pretrained model in ``python_model_enricher`` to pass it as ``enricher``. The default
    is a rating model trained on the already processed reviews.
    """
    facts = create_working_copy(spark, data_dir).facts
    is_processed = "comentario_procesado IS NOT NULL"
    enrich_facts(
        facts, enricher or _train_rating_model(spark, data_dir, is_processed).enrich
    )
    return (
        facts.read_with_history()
        .filter(was_updated())
        .select("id_resena_sk", *ENRICHMENT.names)
    )


def learn_lexicon_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a lexicon from the star ratings, save it and join it to the existing lexicon."""
    learned_lexicon = publish_lexicon(create_working_copy(spark, data_dir))
    return lexicon.join_known_valences(
        learned_lexicon, read_table(spark, data_dir, "lexicon")
    )


def learn_anomaly_types(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Train an anomaly classifier on records received before ``cutoff`` and classify later ones."""
    typed_records = cast_records(read_table(spark, data_dir, "raw_reviews"))
    is_before_cutoff = F.col("recibido") < F.lit(cutoff).cast("timestamp_ntz")
    tree = anomalies.train_tree(typed_records.filter(is_before_cutoff))
    classified = anomalies.classify(typed_records.filter(~is_before_cutoff), tree)
    predictions = stage(classified.select("linea", "anomaly_type", "predicted"))
    log_table(
        "Precision and recall per class", anomalies.precision_and_recall(predictions)
    )
    return predictions.drop("anomaly_type")
