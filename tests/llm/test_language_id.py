import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import language_id, queries
from starsift.llm.language_id import identify_languages, train_languages
from tests.llm.made_up import (
    TextGenerator,
    collect_by_id,
    make_documents_df,
    read_sample_column,
)


@pytest.mark.parametrize("languages, wrong_bits", [(4, 1), (6, 7), (20, 6), (100, 9)])
def test_decoding_corrects_bit_errors(languages, wrong_bits):
    codewords = language_id.codewords(languages)
    rng = np.random.default_rng(0)
    margins = 3.0 * codewords
    for row in margins:
        row[rng.choice(len(row), wrong_bits, replace=False)] *= -1
    predictions, _ = language_id.decode(margins, codewords, np.ones(codewords.shape))
    assert predictions.tolist() == list(range(languages))


def test_unreliable_bits_are_downweighted_and_ties_are_ambiguous():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([[4.0, -4, -4], [0, 0, 0]])
    assert language_id.decode(margins, codewords, np.ones((2, 3)))[0].tolist() == [1, 0]
    predictions, scores = language_id.decode(
        margins, codewords, np.array([[2.5, 0.25, 0.25]] * 2)
    )
    assert predictions.tolist() == [0, 0] and scores[1] == pytest.approx(0.5)


def test_distinguishes_similar_languages_and_drops_unknown_script(spark):
    generators = [TextGenerator(seed, size=300) for seed in range(9)]
    texts = {doc_id: generators[doc_id % 9].text(40) for doc_id in range(450)} | {
        999: "слова на чужом языке"
    }
    docs = make_documents_df(spark, texts).withColumn(
        "lang", F.format_string("l%d", F.col("doc_id") % 9)
    )
    model = train_languages(docs.filter("doc_id < 360"), max_rows=300)
    actual = collect_by_id(identify_languages(docs, model))
    assert all(
        actual[doc_id][1::2] == (f"l{doc_id % 9}", False) for doc_id in range(360, 450)
    )
    assert collect_by_id(language_id.drop_unidentified(docs, model)).keys() == set(
        range(450)
    )


def test_accuracy_on_held_out_sample_documents(spark, medium_dir):
    actual = collect_by_id(queries.document_languages(spark, medium_dir))
    labels = read_sample_column(medium_dir, "lang")
    assert all(
        actual[doc_id].held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id in labels
    )
    assert (
        np.mean(
            [
                row.lang_pred == labels[doc_id]
                for doc_id, row in actual.items()
                if row.held_out
            ]
        )
        >= 0.99
    )


def test_handles_edge_case_rows(spark, odd_docs, odd_texts, no_docs):
    model = train_languages(odd_docs)
    untrained_model = train_languages(no_docs)
    actual = {
        doc_id: row[1:]
        for doc_id, row in collect_by_id(identify_languages(odd_docs, model)).items()
    }
    non_alphabetic = dict.fromkeys(range(4), ("und", 0, True))
    assert actual == dict.fromkeys(odd_texts, ("en", 1, False)) | non_alphabetic
    assert identify_languages(no_docs, model).collect() == []
    assert {
        row.lang_pred for row in identify_languages(odd_docs, untrained_model).collect()
    } == {"und"}
    retained_rows = collect_by_id(
        language_id.drop_unidentified(odd_docs, untrained_model)
    )
    assert retained_rows.keys() == odd_texts.keys() - non_alphabetic.keys()
