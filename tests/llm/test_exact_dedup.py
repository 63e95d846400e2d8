import pytest

from starsift.llm import corpus, exact_dedup
from tests.llm import brute_force
from tests.llm.made_up import TextGenerator, collect_by_id, make_documents_df


def collect_duplicate_groups(df) -> dict:
    rows_by_id = collect_by_id(df)
    assert all(
        row.kept == (row.keep_id == doc_id) for doc_id, row in rows_by_id.items()
    )
    return {doc_id: (row.keep_id, row.group_size) for doc_id, row in rows_by_id.items()}


@pytest.mark.parametrize("chunk_bytes", [3, 1_000])
def test_combined_chunk_hashes_equal_full_text_hash(spark, chunk_bytes):
    texts = {1: "", 2: "abc", 3: "añb🙂" * 9, 4: TextGenerator().text(300)}
    actual = collect_by_id(
        exact_dedup.compute_fingerprints(make_documents_df(spark, texts), chunk_bytes)
    )
    for doc_id, text in texts.items():
        expected_hash = (
            sum(byte * 256**pos for pos, byte in enumerate(text.encode()))
            % exact_dedup.PRIME
        )
        assert (actual[doc_id].n_bytes, actual[doc_id].fingerprint) == (
            len(text.encode()),
            expected_hash,
        )


def test_normalises_only_ascii_whitespace(spark):
    texts = dict(
        enumerate(
            ["a b", "a\t\r\n b", "a\x0bb", " a b", "\na  b", "A b", "a\xa0b", "ab"]
        )
    )
    actual = collect_duplicate_groups(
        exact_dedup.find_exact_duplicates(make_documents_df(spark, texts))
    )
    assert [actual[doc_id][0] for doc_id in texts] == [0, 0, 0, 3, 3, 5, 6, 7]


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark):
    # Modulo 3 the fingerprint reduces to the byte sum, so all of these texts collide.
    texts = dict(
        enumerate(["xxxxabc", "xxxxcab", "xxxxabc", "abcxxxx", "xxxxcab", "abcxxxx"])
    )
    actual = collect_duplicate_groups(
        exact_dedup.find_exact_duplicates(
            make_documents_df(spark, texts), chunk_bytes=2, prime=3
        )
    )
    assert actual == brute_force.copy_groups(texts)


def test_handles_skewed_duplicate_groups(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_FILTER_WORDS", 2)
    generator = TextGenerator(size=12)
    texts = {i: generator.text(2) if i % 3 else "the one hot text" for i in range(300)}
    assert collect_duplicate_groups(
        exact_dedup.find_exact_duplicates(make_documents_df(spark, texts), 8)
    ) == brute_force.copy_groups(texts)


def test_handles_edge_case_rows(spark, odd_docs, odd_texts, no_docs):
    assert collect_duplicate_groups(
        exact_dedup.find_exact_duplicates(odd_docs)
    ) == brute_force.copy_groups(odd_texts)
    assert exact_dedup.find_exact_duplicates(no_docs).collect() == []
