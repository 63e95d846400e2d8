import zlib

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import lm_scoring, log_bilinear, queries
from starsift.llm.lm_scoring import score_texts, train_corpus_model
from starsift.llm.log_bilinear import (
    CONTEXT,
    NOISE_SAMPLES,
    Network,
    build_symbol_stream,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    TextGenerator,
    collect_by_id,
    make_documents_df,
    read_sample_column,
)


def assert_counts(actual: dict, train_texts: dict, texts: dict) -> None:
    expected = brute_force.unigram_scores(train_texts, texts)
    assert actual.keys() == expected.keys()
    for doc_id, row in actual.items():
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected[doc_id], abs=1e-6
        )


def test_contrastive_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(np.arange(9) % 4, np.full(4, 0.25))
    network.vector = rng.normal(0, 0.2, len(network.vector))
    rows = rng.integers(0, 9, (3, CONTEXT + 5))
    noise = rng.integers(0, 4, (3, NOISE_SAMPLES))

    def compute_loss(params):
        (inputs, context_weights, outputs, biases), total = network._parts(params), 0
        for row, negatives in zip(rows, noise):
            for pos in np.flatnonzero(row[CONTEXT:] != log_bilinear.START):
                predicted = sum(
                    inputs[row[pos + i]] @ context_weights[i] for i in range(CONTEXT)
                )
                logits = outputs @ predicted + biases - np.log(NOISE_SAMPLES)
                total += np.logaddexp(
                    0, [-logits[row[pos + CONTEXT] % 4], *logits[negatives]]
                ).sum()
        return total

    for step in rng.normal(0, 1e-6, (5, len(network.vector))):
        finite_diff = (
            compute_loss(network.vector + step) - compute_loss(network.vector - step)
        ) / 2
        assert network.gradient(rows, noise) @ step == pytest.approx(
            finite_diff, rel=1e-5
        )


def test_within_class_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    classes = np.arange(8) % 4
    membership = log_bilinear.ClassMembership(np.arange(8), classes, np.full(8, 0.5))
    network = Network(classes, np.full(4, 0.25), members=membership)
    network.vector = rng.normal(0, 0.2, len(network.vector))
    rows = rng.integers(1, 8, (1, CONTEXT + 9))
    noise = rng.integers(0, 4, (1, NOISE_SAMPLES))
    row = rows[0]
    in_class_negatives = network.rivals_for(rows, rng)
    assert (in_class_negatives % 4 == row[CONTEXT:, None] % 4).all()

    def compute_loss(params):
        (inputs, context_weights, _, _), total = network._parts(params), 0
        outputs, biases = network._member_parts(params)
        for pos, negatives in enumerate(in_class_negatives):
            predicted = sum(
                inputs[row[pos + i]] @ context_weights[i] for i in range(CONTEXT)
            )
            logits = outputs @ predicted + biases - np.log(len(negatives))
            total += np.logaddexp(
                0, [-logits[row[pos + CONTEXT]], *logits[negatives]]
            ).sum()
        return total

    in_class_gradient = network.gradient(
        rows, noise, in_class_negatives
    ) - network.gradient(rows, noise)
    for step in rng.normal(0, 1e-6, (5, len(network.vector))):
        finite_diff = (
            compute_loss(network.vector + step) - compute_loss(network.vector - step)
        ) / 2
        assert in_class_gradient @ step == pytest.approx(finite_diff, rel=1e-5)


def test_context_distinguishes_words_in_same_class(spark):
    # More frequent words fill every dedicated class, so "there" and "these" share the class of
    # the prefix "th".
    filler = " ".join(f"{i}x" for i in range(lm_scoring.OWN_CLASSES))
    train_texts = [filler] * 401 + ["over there", "all these"] * 400
    model = train_corpus_model(make_documents_df(spark, dict(enumerate(train_texts))))
    texts = dict(enumerate(["over there", "over these", "all these", "all there"]))
    tokens = lm_scoring._tokens(pa.array(texts.values()))
    log_lifts = model.network.log_lifts(
        build_symbol_stream(model.lexicon.encode(tokens)[1])
    )[1::3]
    assert log_lifts[0] > log_lifts[1] + 1 and log_lifts[2] > log_lifts[3] + 1
    actual = collect_by_id(score_texts(make_documents_df(spark, texts), model))
    assert actual[0].score > actual[1].score and actual[2].score > actual[3].score


def test_learns_word_order_across_shards_and_probabilities_sum_to_one(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "SHARD_TOKENS", 4_000)
    monkeypatch.setattr(lm_scoring, "MAX_FREQUENT_WORDS", 1_000)
    generator = TextGenerator()
    phrases = [generator.text(4) for _ in range(50)]
    texts = {
        doc_id: " ".join([*generator.choices(phrases, k=15), generator.text(3)])
        for doc_id in range(420)
    }
    texts |= {
        -doc_id: " ".join(reversed(texts[doc_id].split())) for doc_id in range(400, 420)
    }
    train_texts = {doc_id: texts[doc_id] for doc_id in range(400)}
    model = train_corpus_model(make_documents_df(spark, train_texts))
    actual = collect_by_id(score_texts(make_documents_df(spark, texts), model))

    assert_counts(actual, train_texts, texts)
    for doc_id in range(400, 420):
        assert (
            actual[doc_id].score
            > actual[doc_id].base_score + 20
            > actual[-doc_id].score
        )

    # For any context, probabilities sum to 1 over all known words plus one out-of-vocabulary
    # word per shared class.
    counts = {
        word: " ".join(train_texts.values()).split().count(word)
        for word in generator.vocabulary
    }
    counts = {word: count for word, count in counts.items() if count} | {
        "": len(train_texts)
    }
    oov_words = [f"{chr(a)}{chr(b)}?" for a in range(33, 127) for b in range(97, 123)]
    classes = (
        lm_scoring._tokens(pa.array(oov_words)).openings[::2]
        % lm_scoring.SHARED_CLASSES
    )
    counts |= dict.fromkeys(dict(zip(classes, oov_words)).values(), 0)
    tokens = lm_scoring._tokens(pa.array([f"{phrases[0]} {word}" for word in counts]))
    log_lifts = model.network.log_lifts(
        build_symbol_stream(model.lexicon.encode(tokens)[1])
    )
    smoothed_counts = np.array(list(counts.values())) + lm_scoring.SMOOTHING
    probabilities = (
        np.exp(log_lifts[tokens.offsets[:-1] + 4])
        * smoothed_counts
        / smoothed_counts.sum()
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_beats_unigram_baseline_on_held_out_sample_documents(spark, small_dir):
    actual = collect_by_id(queries.language_model_scores(spark, small_dir))
    texts = read_sample_column(small_dir)
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(b"%d" % doc_id) % 10
    }
    assert_counts(actual, train_texts, texts)
    assert {
        doc_id for doc_id, row in actual.items() if not row.held_out
    } == train_texts.keys()
    train_tokens = sum(actual[doc_id].n_tokens for doc_id in train_texts)
    assert {row.train_tokens for row in actual.values()} == {train_tokens}
    held_out = [row for row in actual.values() if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )


def test_handles_edge_case_rows(spark, odd_docs, odd_texts, no_docs):
    for train_df, train_texts in ((odd_docs, odd_texts), (no_docs, {})):
        model = train_corpus_model(train_df)
        actual = collect_by_id(score_texts(odd_docs, model))
        assert_counts(actual, train_texts, odd_texts)
        assert all(-1e7 < row.score < 0 for row in actual.values())
        assert actual[7].score == pytest.approx(actual[8].score)
    assert score_texts(no_docs, model).collect() == []
