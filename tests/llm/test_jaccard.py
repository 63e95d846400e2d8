import random

import numpy as np
import pytest

from starsift.llm import jaccard, queries
from starsift.llm.components import connected_components
from starsift.llm.count_tree import CountTree
from tests.llm import brute_force
from tests.llm.made_up import (
    TextGenerator,
    collect_by_id,
    make_documents_df,
    read_sample_column,
)


def collect_components(df) -> dict:
    return {
        doc_id: (row.n_shingles, row.component_id)
        for doc_id, row in collect_by_id(df).items()
    }


def make_near_duplicates(generator: TextGenerator) -> dict:
    """Generate near-duplicate texts keyed by id.

    Includes variants around the similarity threshold, a chain of successive edits, and texts
    dominated by one shared passage.
    """
    texts, chained_text, passage = [], generator.text(150), generator.text(70)
    for num_words, num_copies in [(8, 8), (30, 15), (100, 90), (400, 10)]:
        original = generator.text(num_words)
        texts += [
            generator.edited(original, generator.randint(1, 1 + num_words // 40))
            for _ in range(num_copies)
        ]
    texts += [chained_text := generator.edited(chained_text, 2) for _ in range(12)]
    texts += [f"{generator.text(i // 2)} {passage}" for i in range(6, 50)]
    generator.shuffle(texts)
    return dict(enumerate([*texts, *texts[:10]]))


@pytest.mark.parametrize("size, percent, part_weight", [(5, 80, 2**19), (4, 85, 2_000)])
def test_components_match_brute_force(spark, monkeypatch, size, percent, part_weight):
    monkeypatch.setattr(jaccard, "PART_WEIGHT", part_weight)
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(jaccard, "MEETING_GROWTH", 5)
    texts = make_near_duplicates(TextGenerator(size))
    expected = brute_force.near_copies(texts, size, percent)
    assert 10 < len({component_id for _, component_id in expected.values()}) < 150
    assert (
        collect_components(
            jaccard.find_near_copies(make_documents_df(spark, texts), size, percent)
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(40)]
    word_lists = [words[:20], words[:17], words[20:40], words[20:36]]
    result_df = jaccard.find_near_copies(
        make_documents_df(spark, dict(enumerate(map(" ".join, word_lists)))), 1, 85
    )
    assert collect_components(result_df) == {
        0: (20, 0),
        1: (17, 0),
        2: (20, 2),
        3: (16, 3),
    }


def test_count_tree_prunes_candidates_without_false_negatives():
    rng = np.random.default_rng(0)
    originals = [
        rng.integers(0, 2**63, rng.integers(5, 90), np.uint64) for _ in range(100)
    ]
    hash_arrays = [
        hashes[rng.random(len(hashes)) < 0.93] for hashes in originals for _ in range(3)
    ]
    tree = CountTree(hash_arrays)
    hash_sets = [set(hashes.tolist()) for hashes in hash_arrays]
    for probe_index, probe_set in enumerate(hash_sets):
        candidates = set(
            tree.candidates(probe_index, 80, np.ones(len(hash_arrays), bool)).tolist()
        )
        similar = {
            i
            for i, other_set in enumerate(hash_sets)
            if 5 * len(probe_set & other_set) >= 4 * len(probe_set | other_set)
        }
        assert similar <= candidates and len(candidates) <= 5


def test_connected_components_of_chain_and_star_graphs(spark):
    rng = random.Random(0)
    chain = random.Random(1).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((99, node) for node in range(30, 99)),
        (7, 7),
        (200, 200),
    ]
    edges += [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(30)]
    result_df = connected_components(
        spark.createDataFrame(edges, "doc_id long, other_id long")
    )
    expected = brute_force.components(range(201), edges)
    assert sorted(map(tuple, result_df.collect())) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]


def test_sample_documents_match_brute_force(spark, small_dir):
    expected = brute_force.near_copies(read_sample_column(small_dir), 4, 85)
    assert collect_components(queries.near_copies(spark, small_dir)) == expected


def test_handles_edge_case_rows(spark, odd_docs, odd_texts, no_docs, as_if_large):
    assert collect_components(
        jaccard.find_near_copies(odd_docs)
    ) == brute_force.near_copies(odd_texts, 5, 80)
    assert jaccard.find_near_copies(no_docs).collect() == []
