import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import packing, queries, tokens
from tests.llm.made_up import TextGenerator, make_documents_df, read_sample_column


def expected_token_ids(tokenizer_dir: str, texts: dict) -> dict:
    encode = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}").encode
    return {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }


def sum_contiguous_runs(runs) -> dict:
    """Sum (key, start, length) run lengths per key, asserting the runs are contiguous from 0."""
    end_offsets = defaultdict(int)
    for key, start, length in sorted(runs):
        assert start == end_offsets[key] and length > 0
        end_offsets[key] += length
    return end_offsets


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 100)))
def test_packs_each_token_once_with_at_most_one_partial_sequence(lengths):
    tiers = packing.pack_tiers(lengths, (8, 16, 32))
    pieces = [
        piece
        for sequences in tiers.values()
        for sequence in sequences
        for piece in sequence
    ]
    assert sum_contiguous_runs(pieces) == dict(enumerate(lengths))
    sequence_sizes = [
        (sum(piece.length for piece in sequence), window)
        for window in tiers
        for sequence in tiers[window]
    ]
    partial_sequences = [
        (size < window, window) for size, window in sequence_sizes if size != window
    ]
    assert partial_sequences in ([], [(True, 32)])


def test_assigns_documents_to_tiers_and_fills_longer_windows_without_splitting():
    tiers = packing.pack_tiers([20, 9, 3, 10, 6, 5, 3], (8, 16, 32))
    lengths = {
        window: [[piece.length for piece in sequence] for sequence in tiers[window]]
        for window in tiers
    }
    assert lengths == {32: [[20, 9, 3]], 16: [[10, 6]], 8: [[5, 3]]}


def test_steps_have_equal_token_counts_and_balanced_attention_cost():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(5, 1)) + 1 for _ in range(4_000)]
    tiers = packing.pack_tiers(lengths, (256, 512))
    steps = list(packing.group_steps(tiers, 4_096))
    assert sum(len(sequences) * window != 4_096 for window, sequences in steps) <= 2
    costs = [
        [sum(piece.length**2 for piece in sequence) for sequence in sequences]
        for _, sequences in steps
    ]
    assert sum(map(sum, costs)) > 0.98 * sum(
        max(step_costs) * len(step_costs) for step_costs in costs
    )


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_cached_encoding_matches_reference_tokenizer(
    tokenizer_dir, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokens, "MAX_MEMORY_BYTES", 5_000)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    rng = random.Random(0)
    encoder = tokens.Encoder(tokenizer.to_str())
    fragments = [*"aZ9.^'s \t\n\x0b\x1c\x00\xa0́ΣİÉ漢🙂", "'re", "<|endoftext|>", "  "]
    assert encoder.is_by_word == by_word
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)
        ]
        token_ids, offsets = encoder.encode(pa.chunked_array([texts[:50], texts[50:]]))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_token_ids.tolist()
            for doc_token_ids in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_packs_sample_documents(spark, small_dir, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_BYTES", 200_000)
    rows = queries.packed_pieces(spark, small_dir).collect()
    expected = expected_token_ids(tokenizer_dir, read_sample_column(small_dir))
    assert sum_contiguous_runs(row[:3] for row in rows) == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    for row in rows:
        token_ids = np.array(expected[row.doc_id], "<u4")
        assert row.ids_crc32 == zlib.crc32(token_ids[row.start :][: row.length])
        assert row.doc_tokens == len(token_ids)
    sizes = sum_contiguous_runs(
        (row.sequence_id, row.offset, row.length) for row in rows
    ).values()
    assert (
        max(sizes) == 4_096
        and sum(size not in (1_024, 2_048, 4_096) for size in sizes) <= 3
    )


def test_result_is_independent_of_partitioning(spark):
    generator = TextGenerator()
    docs = make_documents_df(
        spark, {i: generator.text(50 * (i % 9)) for i in range(60)}
    )
    expected, actual = (
        sorted(queries.pack(df).collect()) for df in (docs, docs.repartition(5))
    )
    assert expected == actual


def test_edge_case_rows_round_trip_through_sequences(
    spark, odd_docs, odd_texts, no_docs, tokenizer_dir
):
    pieces_df = queries.pack(odd_docs)
    actual = defaultdict(list)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(pieces_df).collect()
    }
    for row in sorted(pieces_df.collect()):
        token_ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        actual[row.doc_id] += token_ids[row.offset :][: row.length].tolist()
    assert actual == expected_token_ids(tokenizer_dir, odd_texts)
    assert queries.pack(no_docs).collect() == []
