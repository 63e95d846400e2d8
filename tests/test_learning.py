"""Tests that evaluate the trained models on held-out reviews."""

import logging
from collections import Counter
from statistics import mean

import pytest
import regex

from starsift.learning.ratings import RatingModel
from starsift.operators.cleaning import ANOMALY_KINDS
from starsift.operators.dictionary import build_sentiment_dictionary
from starsift.operators.enrichment import score_sentiment
from starsift.operators.vocabulary import filter_rated_texts
from starsift.plans.learn import publish_lexicon
from starsift.queries import learning
from starsift.queries.setting import create_working_copy
from starsift.sources.scratch import scratch_scope
from starsift.sources.tables import read_table, read_tables, table_path
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.rows import facts, collect_sorted

RATED_FILTER = "rating BETWEEN 1 AND 5 AND resena IS NOT NULL"


def rating_to_label(rating) -> str:
    return "NEG" if rating < 2.5 else "POS" if rating >= 3.5 else "NEU"


def accuracy_gain_over_baseline(predictions_df) -> float:
    rows = predictions_df.filter(RATED_FILTER).collect()
    num_correct = sum(
        row.sentimiento_etiqueta == rating_to_label(row.rating) for row in rows
    )
    return (
        num_correct - max(Counter(rating_to_label(row.rating) for row in rows).values())
    ) / len(rows)


def test_sentiment_model_beats_majority_class_baseline(spark, medium_dir):
    staged_df = read_table(spark, medium_dir, "staged_reviews")
    predictions_df = learning.learn_sentiment_model(spark, medium_dir)
    assert predictions_df.count() == staged_df.count()
    assert accuracy_gain_over_baseline(staged_df.join(predictions_df, "linea")) >= 0.12


def test_model_is_saved_to_logged_path(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, "starsift"), scratch_scope():
        expected = collect_sorted(learning.learn_sentiment_model(spark, small_dir))

    [model_path] = regex.findall("sentiment model in (.*)", "\n".join(caplog.messages))
    model = RatingModel.load(model_path)
    predictions_df = model.classify(
        read_table(spark, small_dir, "staged_reviews"), "resena"
    )
    assert (
        collect_sorted(predictions_df, "linea", "sentimiento_etiqueta", "confidence")
        == expected
    )


def test_model_trained_on_2000_reviews_beats_baseline(spark, medium_dir):
    facts_df, staged_df = read_tables(
        spark, medium_dir, "fact_resenas", "staged_reviews"
    )
    model = RatingModel.train(
        filter_rated_texts(facts_df).orderBy("id_resena_sk").limit(2_000)
    )
    assert accuracy_gain_over_baseline(model.classify(staged_df, "resena")) >= 0.12


def test_predictions_beat_baseline_and_impute_only_null_or_invalid_ratings(
    spark, medium_dir
):
    staged_df = read_table(spark, medium_dir, "staged_reviews")
    predictions_df = staged_df.join(
        learning.predict_rating_from_text(spark, medium_dir), "linea"
    )

    rating_pairs = [
        (float(row.rating), row.predicted)
        for row in predictions_df.filter(RATED_FILTER).collect()
    ]
    assert mean(abs(r - p) for r, p in rating_pairs) <= 0.85 * mean(
        abs(r - 3) for r, _ in rating_pairs
    )
    for row in predictions_df.collect():
        assert row.was_filled == (row.rating is None or not 1 <= row.rating <= 5)
        assert row.rating_final == (
            row.predicted if row.was_filled else float(row.rating)
        )
        assert 1 <= row.predicted <= 5


def test_reloaded_model_matches_original_with_missing_rating_classes(spark, tmp_path):
    reviews = [
        {"rating": 5, "resena_texto": "buena"},
        {"rating": 2, "resena_texto": "no es buena"},
    ]
    model = RatingModel.train(facts(spark, *reviews * 200))
    model.save(str(tmp_path / "model"))
    texts_df = spark.createDataFrame(
        enumerate(["BUENA", "ni buena", *EDGE_CASE_TEXTS]), "n int, t string"
    )

    predictions = collect_sorted(
        RatingModel.load(str(tmp_path / "model")).classify(texts_df, "t")
    )

    assert predictions == collect_sorted(model.classify(texts_df.repartition(3), "t"))
    assert [label for _, _, label, _ in predictions[:2]] == ["POS", "NEG"]
    for _, text, label, confidence in predictions:
        if text and text.strip():
            assert 1 / 3 <= confidence <= 1
        else:
            assert (label, confidence) == ("NEU", None)


def test_external_model_can_replace_lexicon_scoring(spark, medium_dir):
    pending_df = read_table(spark, medium_dir, "fact_resenas").filter(
        "comentario_procesado IS NULL"
    )
    enriched_df = learning.enrich_with_external_model(spark, medium_dir)

    assert collect_sorted(enriched_df, "id_resena_sk") == collect_sorted(
        pending_df, "id_resena_sk"
    )
    ratings_df = pending_df.filter("rating BETWEEN 1 AND 5").select(
        "id_resena_sk", "rating"
    )
    assert (
        enriched_df.join(ratings_df, "id_resena_sk").corr("rating", "sentimiento_score")
        > 0.5
    )


def test_external_model_has_no_label_leakage_from_pending_reviews(spark, tmp_path):
    processed = {"resena_texto": "olla", "rating": 1, "comentario_procesado": "olla"}
    pending = {"resena_texto": "olla", "rating": 5}
    facts_df = facts(spark, *[processed] * 50, *[pending] * 500)
    facts_df.write.parquet(table_path(str(tmp_path), "fact_resenas"))

    enriched_df = learning.enrich_with_external_model(spark, str(tmp_path))

    assert collect_sorted(enriched_df, "sentimiento_etiqueta") == [("NEG",)] * 500


def test_learned_valences_match_known_polarity(spark, medium_dir):
    words = learning.learn_lexicon_valences(spark, medium_dir).collect()
    strong_words = [word for word in words if abs(word.known_valence or 0) > 2]

    rated_df = read_table(spark, medium_dir, "fact_resenas").filter(
        "rating BETWEEN 1 AND 5"
    )
    tokenized_reviews = [
        regex.findall(r"\p{L}{3,}", text or "")
        for (text,) in collect_sorted(rated_df, "resena_texto")
    ]
    doc_freq = Counter(
        word for tokens in tokenized_reviews for word in set(map(str.lower, tokens))
    )
    expected_counts = {word: count for word, count in doc_freq.items() if count >= 5}
    assert {word.word: word.n_resenas for word in words} == expected_counts
    assert all(-4 <= word.valence <= 4 for word in words)
    assert (
        mean(word.valence * float(word.known_valence) > 0 for word in strong_words)
        >= 0.8
    )


def test_learned_lexicon_scores_new_reviews(spark, medium_dir):
    warehouse = create_working_copy(spark, medium_dir)
    publish_lexicon(warehouse)
    lexicon_df = warehouse.side_table("learned_lexicon").read()
    dictionary = build_sentiment_dictionary(
        lexicon_df, read_table(spark, medium_dir, "modifiers")
    )
    staged_df = read_table(spark, medium_dir, "staged_reviews").filter(RATED_FILTER)

    scored_df = score_sentiment(staged_df, dictionary, "resena", "linea")

    assert scored_df.corr("rating", "sentimiento_score") > 0.5


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_classifies_anomaly_types_in_temporal_holdout(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    holdout_df = read_table(spark, data_dir, "raw_reviews").filter(
        "year(recibido) >= 2024"
    )
    predictions_df = holdout_df.join(
        learning.learn_anomaly_types(spark, data_dir), "linea"
    )
    confusion_matrix = Counter(
        collect_sorted(predictions_df, "anomaly_type", "predicted")
    )

    def f1_score(label: str) -> float:
        return (
            2
            * confusion_matrix[label, label]
            / sum(n * pair.count(label) for pair, n in confusion_matrix.items())
        )

    assert confusion_matrix.total() == holdout_df.count()
    assert mean(map(f1_score, ANOMALY_KINDS)) >= 0.6
