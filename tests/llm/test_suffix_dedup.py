import functools
import hashlib

import pytest

from starsift.llm import prefix_doubling, queries, suffix_dedup
from starsift.llm.tally import tally_blocks
from tests.llm import brute_force
from tests.llm.made_up import (
    TextGenerator,
    collect_by_id,
    make_documents_df,
    read_sample_column,
)


def collect_dedup_results(df) -> dict:
    return {
        doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in collect_by_id(df).items()
    }


def tally_blocks_with(block_cls):
    """Wrap ``tally_blocks`` to build ``block_cls`` blocks from the same keyword arguments."""

    def wrapper(df, block_factory, *args):
        return tally_blocks(
            df, functools.partial(block_cls, **block_factory.keywords), *args
        )

    return wrapper


@pytest.mark.parametrize(
    "length, letters", [(3, "abcdefghñ"), (17, "aé"), (100, "abcñ")]
)
def test_matches_brute_force_across_piece_and_block_boundaries(
    spark, monkeypatch, length, letters
):
    monkeypatch.setattr(suffix_dedup, "PIECE_BYTES", 150)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 9_000)
    monkeypatch.setattr(prefix_doubling, "POSITIONS_PER_BLOCK", 5_000)
    generator = TextGenerator(length, letters)
    source = generator.text(300)
    excerpts = [
        source[pos : pos + generator.randint(60, 200)]
        for pos in generator.sample(range(1_500), 120)
    ]
    texts = [
        generator.text(generator.randrange(4)).join(generator.sample(excerpts, 3))
        for _ in range(50)
    ]
    texts += ["z" * 400, "xy" * 300, source + source, generator.edited(source, 8)]
    texts = dict(zip(generator.sample(range(-99, 99), len(texts)), texts))
    result_df = suffix_dedup.remove_repeats(make_documents_df(spark, texts), length)
    assert collect_dedup_results(result_df) == brute_force.find_repeated_spans(
        texts, length
    )


def test_respects_minimum_length_and_document_boundaries(spark):
    text = TextGenerator().text(60)
    texts = {1: text[:150], 2: text[150:300], 3: text[100:200], 4: f"<{text[:99]}>"}
    texts |= {5: f"[{text[:100]}]", 6: text[150:249] + "é", 7: text[150:249] + "è"}
    actual = collect_by_id(suffix_dedup.remove_repeats(make_documents_df(spark, texts)))
    assert {doc_id: row.text for doc_id, row in actual.items()} == texts | {
        5: "[]",
        7: "�",
    }


def test_prefix_doubling_alone_finds_all_repeated_spans(spark):
    generator = TextGenerator(3, "ab", size=5)
    texts = {doc_id: generator.text(40) for doc_id in range(12)}
    regions_df = make_documents_df(spark, texts).selectExpr(
        "doc_id", "0L start", "binary(text) content"
    )
    actual = prefix_doubling.later_occurrences(regions_df, 30).collect()
    expected = [
        (doc_id, *span)
        for doc_id, (doc_spans, _) in brute_force.find_repeated_spans(texts, 30).items()
        for span in doc_spans
    ]

    def get_covered_positions(spans):
        return {
            (doc_id, pos) for doc_id, start, end in spans for pos in range(start, end)
        }

    assert expected and get_covered_positions(actual) == get_covered_positions(expected)


def test_fingerprint_collisions_cause_no_false_positives(spark, monkeypatch):
    class CollidingSegmentBlock(suffix_dedup._SegmentBlock):
        def __init__(self, *args, **kwargs):
            super().__init__(*args, **kwargs)
            self.keys[:, : self.keys.shape[1] // 2] = 1

    monkeypatch.setattr(
        suffix_dedup, "tally_blocks", tally_blocks_with(CollidingSegmentBlock)
    )
    generator = TextGenerator()
    texts = {doc_id: generator.text(80) for doc_id in range(5)}
    texts[5] = texts[0][:100]
    assert suffix_dedup.repeated_spans(make_documents_df(spark, texts)).collect() == [
        (5, 0, 100)
    ]


def test_ranks_few_windows_for_duplicate_and_periodic_texts(spark, monkeypatch):
    window_counts = []

    def spy_later_occurrences(regions_df, length):
        window_counts.extend(
            len(row.content) - length + 1 for row in regions_df.collect()
        )
        return prefix_doubling.later_occurrences(regions_df, length)

    monkeypatch.setattr(suffix_dedup, "later_occurrences", spy_later_occurrences)
    texts = dict.fromkeys(range(30), TextGenerator().text(500)) | {
        30: "=" * 20_000,
        31: "abc " * 5_000,
    }
    assert collect_dedup_results(
        suffix_dedup.remove_repeats(make_documents_df(spark, texts))
    ) == brute_force.find_repeated_spans(texts, 100)
    assert sum(window_counts) < sum(map(len, texts.values())) / 80


def test_sample_documents_match_brute_force(spark, small_dir):
    actual = collect_by_id(queries.repeated_passages(spark, small_dir))
    for doc_id, (spans, retained_bytes) in brute_force.find_repeated_spans(
        read_sample_column(small_dir), 100
    ).items():
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained_bytes).hexdigest()
        assert actual[doc_id] == (
            doc_id,
            len(retained_bytes) + num_removed,
            num_removed,
            len(spans),
            digest,
        )


def test_handles_edge_case_rows(spark, odd_docs, odd_texts, no_docs):
    assert collect_dedup_results(
        suffix_dedup.remove_repeats(odd_docs)
    ) == brute_force.find_repeated_spans(odd_texts, 100)
    assert suffix_dedup.remove_repeats(no_docs).collect() == []
