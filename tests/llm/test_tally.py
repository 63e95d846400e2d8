import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import tally


def test_pack_unpack_round_trip():
    matrix = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (3, 50))
    unpacked, offsets = tally.unpack(tally.pack(matrix, [0, 1, 9, 50]))
    assert np.array_equal(unpacked, matrix) and offsets.tolist() == [0, 1, 9, 50]


def test_key_groups_handle_hash_collisions(monkeypatch):
    monkeypatch.setattr(tally, "mix", lambda values: values & np.uint64(1))
    keys = np.random.default_rng(0).integers(0, 4, (2, 200))
    groups = tally._KeyGroups(keys)
    assert len(groups.sizes) == 16 and np.array_equal(
        groups.keys[:, groups.numbers()], keys
    )


@pytest.mark.parametrize("max_fanout", [100, 4, 3], ids=["one level", "two", "three"])
def test_tally_blocks_computes_count_min_and_rank_per_key(
    spark, monkeypatch, max_fanout
):
    class PassthroughBlock(tally.Block):
        def __init__(self, table):
            self.keys = table["key"].to_numpy()[None]
            self.marks = table["mark"].to_numpy()[None]

        def finish(self, stats):
            columns = self.keys[0], stats.counts, stats.least[0], stats.ranks[0]
            return pa.table(list(columns), ["key", "n", "least", "rank"])

    monkeypatch.setattr(tally, "MAX_FANOUT", max_fanout)
    rng = random.Random(0)
    marks_by_key = defaultdict(list)
    keys = [rng.randrange(400) if n % 3 else 0 for n in range(900)]
    rows = [(rng.randrange(11), key, rng.randint(-99, 99)) for key in keys]
    for _, key, mark in rows:
        marks_by_key[key].append(mark)
    blocks_df = spark.createDataFrame(rows, "block int, key long, mark long")

    schema = "key long, n long, least long, rank long"
    actual = tally.tally_blocks(
        blocks_df, PassthroughBlock, schema, 11, ranked=True
    ).collect()

    expected = [
        (key, len(marks_by_key[key]), min(marks_by_key[key])) for _, key, _ in rows
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert len({row.rank for row in actual}) == len(set(actual)) == len(marks_by_key)
