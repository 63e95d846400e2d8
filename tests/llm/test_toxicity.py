import zlib

import numpy as np
import pytest

from starsift.llm import queries, toxicity
from starsift.llm.ftrl import Ftrl
from starsift.llm.sampling import sample_training_data
from tests.llm.made_up import (
    TextGenerator,
    collect_by_id,
    make_documents_df,
    read_sample_column,
)


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, toxic int")


def test_l1_regularization_keeps_only_predictive_feature():
    rng = np.random.default_rng(0)
    examples = [
        np.array([0, *rng.choice(range(1, 50), 10, replace=False)]) for _ in range(600)
    ]
    labels = [int(7 in example) for example in examples]
    weights = Ftrl(l1=5, dropout=0).fit(examples, labels, np.ones(50))
    assert (
        np.flatnonzero(weights).tolist() == [0, 7] and weights[7] > 3 > -2 > weights[0]
    )


def test_skip_grams_capture_word_order(spark, monkeypatch):
    # In this synthetic corpus, "blorf ... you" is toxic and "you ... blorf" is not.
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 40_000)
    gen = TextGenerator()
    phrases = [
        ("you {} blorf", "blorf {} you")[n % 2].format(gen.text(1)) for n in range(600)
    ]
    texts = {
        n: f"{gen.text(10)} {phrase} {gen.text(10)}" for n, phrase in enumerate(phrases)
    }
    docs_df = make_documents_df(spark, texts)
    model = toxicity.train_toxicity(
        docs_df, make_labels_df(spark, ((n, n % 2) for n in range(500)))
    )
    results = collect_by_id(toxicity.score_toxicity(docs_df, model))
    assert all((results[n].score >= 0.7) == n % 2 for n in range(500, 600))
    assert len(model.weights) < 500


def test_model_generalizes_to_unseen_word_forms(spark):
    # In this synthetic corpus, "snarkl" with any suffix is toxic and "snarfl" is not.
    gen = TextGenerator()
    forms = [("snarfl", "snarkl")[n % 2] + gen.vocabulary[n] for n in range(400)]
    docs_df = make_documents_df(
        spark, {n: f"{gen.text(20)} {form}" for n, form in enumerate(forms)}
    )
    model = toxicity.train_toxicity(
        docs_df, make_labels_df(spark, ((n, n % 2) for n in range(300)))
    )
    results = collect_by_id(toxicity.score_toxicity(docs_df, model))
    assert all((results[n].score >= 0.7) == n % 2 for n in range(300, 400))


def test_training_sample_is_bounded_and_keeps_minority_class(spark):
    docs_df = make_documents_df(spark, dict.fromkeys(range(1_000), "text"))
    sample_df, counts = sample_training_data(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 20) label"), 200
    )
    assert counts == {0: 980, 1: 20}
    assert dict(sample_df.groupBy("label").count().collect()) == {0: 180, 1: 20}


def test_model_meets_quality_thresholds_on_holdout_set(spark, large_dir):
    results = collect_by_id(queries.toxicity_scores(spark, large_dir))
    labels = read_sample_column(large_dir, "toxic", "labels")
    assert results.keys() == read_sample_column(large_dir, "lang").keys()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 3 == 1) for n, row in results.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in results.values())
    clean_scores, toxic_scores = (
        np.array(
            [
                results[n].score
                for n in labels
                if results[n].held_out and labels[n] == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.97
    assert (toxic_scores >= 0.7).mean() > 0.8 and (clean_scores >= 0.7).mean() < 0.01


def test_handles_edge_cases_and_empty_input(spark, odd_docs, odd_texts, no_docs):
    labels = [
        (0, 0),
        (1, 0),
        (3, None),
        (4, 0),
        (5, 0),
        (5, 1),
        (6, 1),
        (None, 1),
        (404, 1),
    ]
    model = toxicity.train_toxicity(odd_docs, make_labels_df(spark, labels))
    scores = dict(toxicity.score_toxicity(odd_docs, model).collect())
    assert scores.keys() == odd_texts.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] < scores[5] == scores[6]

    untrained_model = toxicity.train_toxicity(no_docs, make_labels_df(spark, labels))
    scores = dict(toxicity.score_toxicity(odd_docs, untrained_model).collect())
    assert scores == pytest.approx(dict.fromkeys(odd_texts, 0.5))
    assert toxicity.score_toxicity(no_docs, model).collect() == []
