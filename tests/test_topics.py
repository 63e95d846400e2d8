import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from starsift.learning import topics
from starsift.learning.topics import TopicModel, get_top_terms
from starsift.queries import learning
from starsift.sources.tables import read_table
from tests.duck import connect
from tests.rows import collect_sorted


@pytest.fixture(scope="module")
def documents(medium_dir) -> dict[str, dict[int, list[str]]]:
    """Brute-force each document's in-vocabulary terms for categories with enough documents."""
    reviews_by_category = defaultdict(dict)
    rows = connect(medium_dir).sql(
        """SELECT categoria, id_resena_sk, comentario_procesado
        FROM fact_resenas JOIN dim_productos USING (id_producto_sk)"""
    )
    for category, key, text in rows.fetchall():
        reviews_by_category[category][key] = [
            term for term in (text or "").split(" ") if term
        ]
    docs_by_category = {}
    for category, texts in reviews_by_category.items():
        doc_frequency = Counter(term for terms in texts.values() for term in set(terms))
        filtered_docs = {
            key: [t for t in terms if doc_frequency[t] >= 5]
            for key, terms in texts.items()
        }
        docs_by_category[category] = {
            key: terms for key, terms in filtered_docs.items() if terms
        }
    return {
        category: texts
        for category, texts in docs_by_category.items()
        if len(texts) >= 50
    }


def log_likelihood(texts) -> float:
    """Return the log-likelihood of the texts under a unigram model fitted to them."""
    term_counts = Counter(term for terms in texts for term in terms)
    return sum(n * math.log(n / term_counts.total()) for n in term_counts.values())


def log_likelihood_gain_per_token(
    model_log_likelihood: float, texts: dict[int, list[str]]
) -> float:
    return (model_log_likelihood - log_likelihood(texts.values())) / sum(
        map(len, texts.values())
    )


def test_topic_model_outperforms_unigram_baseline(spark, medium_dir, documents):
    weights = defaultdict(lambda: defaultdict(lambda: np.zeros(5)))
    for row in learning.topics_by_category(spark, medium_dir).collect():
        weights[row.categoria][row.term][row.topic] += row.weight

    assert weights.keys() == documents.keys()
    for category, texts in documents.items():
        term_weights = weights[category]
        assert term_weights.keys() == {
            term for terms in texts.values() for term in terms
        }
        assert np.min(list(term_weights.values())) > 0
        assert sum(term_weights.values()) == pytest.approx(np.ones(5), abs=1e-9)
        model_log_likelihood = sum(
            sum(np.log(term_weights[t]) for t in terms).max()
            for terms in texts.values()
        )
        assert log_likelihood_gain_per_token(model_log_likelihood, texts) >= 0.15


def test_reviews_with_same_main_topic_have_similar_terms(spark, medium_dir, documents):
    mixtures = learning.review_topic_mixtures(spark, medium_dir).collect()

    assert len(mixtures) == sum(map(len, documents.values()))
    clusters = defaultdict(lambda: defaultdict(list))
    for row in mixtures:
        assert min(row.shares) >= 0 and sum(row.shares) == pytest.approx(1, abs=1e-9)
        assert row.main_topic == np.argmax(row.shares)
        clusters[row.categoria][row.main_topic].append(
            documents[row.categoria][row.id_resena_sk]
        )
    for category, texts in documents.items():
        assert (
            log_likelihood_gain_per_token(
                sum(map(log_likelihood, clusters[category].values())), texts
            )
            >= 0.25
        )


def test_topic_sentiment_reports_exact_means_per_topic(spark, medium_dir, documents):
    def rounded_mean(values: list, precision: str) -> Decimal:
        return (Decimal(sum(values)) / len(values)).quantize(
            Decimal(precision), ROUND_HALF_UP
        )

    facts_by_key = {
        row[0]: row for row in read_table(spark, medium_dir, "fact_resenas").collect()
    }
    facts_by_topic = defaultdict(list)
    review_counts = Counter()
    for row in learning.review_topic_mixtures(spark, medium_dir).collect():
        facts_by_topic[row.categoria, row.main_topic].append(
            facts_by_key[row.id_resena_sk]
        )

    for row in learning.topic_sentiment_by_category(spark, medium_dir).collect():
        topic_facts = facts_by_topic[row.categoria, row.topic]
        ratings = [fact.rating for fact in topic_facts if fact.rating in range(1, 6)]
        scores = [
            fact.sentimiento_score
            for fact in topic_facts
            if fact.sentimiento_score is not None
        ]
        assert row[3:] == (
            len(topic_facts),
            rounded_mean(ratings, "0.01"),
            rounded_mean(scores, "0.0001"),
        )
        assert len(row.top_terms.split()) == 8
        review_counts[row.categoria] += row.n_resenas
    assert review_counts == {
        category: len(texts) for category, texts in documents.items()
    }


def test_multi_block_topics_are_independent_of_parallelism(
    spark, documents, settings, monkeypatch, caplog
):
    monkeypatch.setattr(topics, "MAX_BLOCK_SIZE", 450)
    rows = [
        (key, "Cocina", " ".join(terms)) for key, terms in documents["Cocina"].items()
    ]
    schema = "id_resena_sk long, categoria string, comentario_procesado string"

    def fit_weights(num_partitions: int) -> list[tuple]:
        settings("spark.sql.shuffle.partitions", str(num_partitions))
        monkeypatch.setattr(
            type(spark.sparkContext), "defaultParallelism", num_partitions
        )
        reviews_df = spark.createDataFrame(rows, schema).repartition(num_partitions)
        return collect_sorted(
            TopicModel.fit(reviews_df).weights(), "term", "topic", "weight"
        )

    serial_weights = fit_weights(1)
    parallel_weights = fit_weights(5)
    assert [row[:2] for row in serial_weights] == [row[:2] for row in parallel_weights]
    assert [row[2] for row in serial_weights] == pytest.approx(
        [row[2] for row in parallel_weights], rel=1e-9
    )
    assert "still change" not in caplog.text
    log_weights = {row[:2]: math.log(row[2]) for row in serial_weights}
    texts = documents["Cocina"]
    max_log_likelihoods = [
        max(sum(log_weights[t, topic] for t in terms) for topic in range(5))
        for terms in texts.values()
    ]
    assert log_likelihood_gain_per_token(sum(max_log_likelihoods), texts) >= 0.15


def test_recovers_synthetic_topics_across_many_blocks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(topics, "MAX_BLOCK_SIZE", 200)
    rng = np.random.default_rng(1)
    expected_topics = [[f"{prefix}{index}" for index in range(8)] for prefix in "abcde"]
    rows = [
        (key, "large", " ".join(rng.choice(expected_topics[key % 5], 6)))
        for key in range(1_000)
    ]
    rows += [(1_000 + key, "too small", "a0 a1") for key in range(49)]
    rows += [
        (2_000, "large", "rare words only"),
        (2_001, "large", ""),
        (2_002, "no terms", "x"),
    ]
    schema = "id_resena_sk long, categoria string, comentario_procesado string"

    model = TopicModel.fit(spark.createDataFrame(rows, schema))

    actual_topics = [
        sorted(row.top_terms.split())
        for row in get_top_terms(model.weights()).collect()
    ]
    assert sorted(actual_topics) == expected_topics
    main_topics = {
        row.id_resena_sk: row.main_topic for row in model.mixtures().collect()
    }
    assert main_topics == {key: main_topics[key % 5] for key in range(1_000)}
