import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import words
from tests.llm import brute_force


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé \t\n\x0b\x00\xa0", max_size=40), min_size=1))
def test_hashes_are_equal_iff_tokens_are_equal(texts):
    actual = words.tokenize_whitespace(pa.array(texts))
    expected = list(map(brute_force.words, texts))
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    pairs = set(zip(actual.hashes.tolist(), sum(expected, [])))
    assert (
        len(pairs)
        == len({token_hash for token_hash, _ in pairs})
        == len({token for _, token in pairs})
    )


def test_long_token_hash_depends_on_every_byte_position():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    assert len(set(words.tokenize_whitespace(pa.array(variants)).hashes)) == 100


def test_tokenize_alphanumeric_ignores_unicode_case_and_punctuation():
    punctuated, plain = (
        words.tokenize_alphanumeric(pa.array([text]))
        for text in ("«Été»—X2,\xa0ж!", "été x2 Ж")
    )
    assert (
        len(plain.hashes) == 3 and punctuated.hashes.tolist() == plain.hashes.tolist()
    )


def test_iter_slices_yields_each_row_exactly_once():
    texts = ["", "x" * 600_000, *["y" * 50_000] * 20, ""]
    slices = [
        batch["text"].to_pylist()
        for batch in words.iter_slices([pa.table({"text": texts})])
    ]
    assert sum(slices, []) == texts and len(slices) > 3 and all(slices)
