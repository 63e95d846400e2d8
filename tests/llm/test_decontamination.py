import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import decontamination, queries
from starsift.llm.alignment import align
from starsift.llm.decontamination import find_leaks, flag_contaminated
from tests.llm import brute_force
from tests.llm.made_up import (
    TextGenerator,
    collect_by_id,
    make_documents_df,
    read_sample_column,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_score_matches_brute_force(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert score == brute_force.alignment_score(item, passage)
    assert score == brute_force.alignment_score(item, passage[start:end])


def test_seeded_search_matches_all_pairs_alignment(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 1_000)
    generator = TextGenerator()
    items = {
        item_id: generator.text(size)
        for item_id, size in enumerate([16, 20, 25, 30, 45, 70])
    }
    injected_leaks = [
        generator.edited(items[i % 6], i % 7) if i < 45 else "" for i in range(60)
    ]
    texts = {
        i: f"{generator.text(i)} {leak} {generator.text(20)}"
        for i, leak in enumerate(injected_leaks)
    }
    expected = {
        (doc_id, item_id): score
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if (score := brute_force.alignment_score(item.split(), text.split()))
        >= min(len(item.split()), 26)
    }
    actual = find_leaks(
        make_documents_df(spark, texts), make_documents_df(spark, items, "item_id")
    ).collect()
    assert (
        len(expected) >= 40
        and {(row.doc_id, row.item_id): row.score for row in actual} == expected
    )


@pytest.mark.parametrize("block_bytes", [2**24, 3_000], ids=["one block", "several"])
def test_flags_only_contaminated_documents(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    generator = TextGenerator()
    item = generator.text(20)
    long_item = generator.text(300)
    template = generator.text(14)
    filler = generator.text(50)
    items = {
        1: item,
        2: item,
        3: long_item,
        **{item_id: f"{template} {generator.text(20)}" for item_id in range(10, 40)},
    }
    texts = {
        1: f"{filler} “{item.upper().replace(' ', ', ')}”",
        2: " ".join(long_item.split()[100:113]),
        3: " ".join(long_item.split()[100:112]),
        4: " ".join(reversed(item.split())),
        5: f"{template} {filler}",
        6: " ".join(generator.vocabulary),
        **dict.fromkeys(range(100, 400), f"{item} {filler}"),
    }
    actual = collect_by_id(
        flag_contaminated(
            make_documents_df(spark, texts), make_documents_df(spark, items, "item_id")
        )
    )
    assert {doc_id for doc_id, row in actual.items() if row.contaminated} == {
        1,
        2,
        *range(100, 400),
    }
    assert actual[1] == (1, True, 2, 1, 40, 1.0, 50, 70)
    assert actual[4] == (4, False, 0, None, 0, 0.0, None, None)


@pytest.mark.parametrize("variants, portion", [(16, 2**20), (17, 2**20), (40, 500)])
def test_finds_all_variants_of_a_question(spark, monkeypatch, variants, portion):
    monkeypatch.setattr(decontamination, "PORTION_WORDS", portion)
    generator = TextGenerator(2)
    prefix = generator.text(15)
    suffix = generator.text(14)
    filler = generator.text(30)
    items = {item_id: f"{prefix} {item_id} {suffix}" for item_id in range(variants)}
    texts = {
        i: f"{filler} {generator.edited(f'{prefix} 999 {suffix}', i)}" for i in range(6)
    }
    texts |= {6: items[3], 7: f"{prefix} {filler}", 8: filler}
    expected = {
        (doc_id, item_id): score
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if (score := brute_force.alignment_score(item.split(), text.split())) >= 26
    }
    actual = find_leaks(
        make_documents_df(spark, texts), make_documents_df(spark, items, "item_id")
    ).collect()
    assert len(expected) == 8 * variants
    assert {(row.doc_id, row.item_id): row.score for row in actual} == expected


@pytest.mark.parametrize("question_words", [10, 90])
def test_flags_passage_shared_by_many_questions(spark, question_words):
    generator = TextGenerator(3)
    passage = generator.text(60)
    filler = generator.text(40)
    items = {
        item_id: f"{passage} {item_id} {generator.text(question_words)}"
        for item_id in range(20)
    }
    texts = {1: f"{filler} {passage}", 2: " ".join(passage.split()[20:33]), 3: filler}
    actual = collect_by_id(
        flag_contaminated(
            make_documents_df(spark, texts), make_documents_df(spark, items, "item_id")
        )
    )
    assert [(actual[doc_id].n_items, actual[doc_id].score) for doc_id in texts] == [
        (20, 120),
        (20, 26),
        (0, 0),
    ]


def test_finds_question_without_intact_seeds_via_shared_template(spark):
    generator = TextGenerator(4)
    template = generator.text(14)
    questions = [generator.text(21) for _ in range(20)]
    items = {
        item_id: f"{template} {question}" for item_id, question in enumerate(questions)
    }
    edited_question = " ".join(
        word if i % 3 else "0" for i, word in enumerate(questions[5].split())
    )
    texts = {1: f"{template} {edited_question}", 2: f"{template} {generator.text(21)}"}
    actual = find_leaks(
        make_documents_df(spark, texts), make_documents_df(spark, items, "item_id")
    ).collect()
    assert [(row.doc_id, row.item_id, row.score) for row in actual] == [(1, 5, 49)]


def test_sample_document_flags_match_shingle_overlap(spark, medium_dir):
    benchmark = read_sample_column(medium_dir, table="benchmark")
    item_shingles = [brute_force.shingles(item, 4) for item in benchmark.values()]
    doc_shingles = {
        doc_id: brute_force.shingles(text, 4)
        for doc_id, text in read_sample_column(medium_dir).items()
    }
    max_overlaps = {
        doc_id: max(len(item & shingles) / len(item) for item in item_shingles)
        for doc_id, shingles in doc_shingles.items()
    }
    flagged_ids = set(
        collect_by_id(queries.benchmark_leaks(spark, medium_dir).filter("contaminated"))
    )
    assert flagged_ids and flagged_ids == {
        doc_id for doc_id, overlap in max_overlaps.items() if overlap > 0.3
    }


def test_handles_edge_case_rows(spark, odd_docs, odd_texts, no_docs):
    suffix = odd_texts[7][-200:]
    rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, suffix),
        (4, suffix),
        (None, odd_texts[5]),
    ]
    benchmark_df = spark.createDataFrame(rows, "item_id long, text string")
    flagged = collect_by_id(flag_contaminated(odd_docs, benchmark_df))
    actual = {doc_id: (row.n_items, row.item_id) for doc_id, row in flagged.items()}
    expected_leaks = {5: (1, None), 6: (1, None), 7: (1, 4), 8: (1, 4)}
    assert actual == dict.fromkeys(odd_texts, (0, None)) | expected_leaks
    assert find_leaks(odd_docs, benchmark_df.limit(0)).collect() == []
    assert flag_contaminated(no_docs, benchmark_df).collect() == []
