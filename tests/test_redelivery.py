import random
from datetime import timedelta

import pytest

from starsift.operators import redelivery
from tests.rows import NOON, collect_sorted

ONE_WEEK = timedelta(days=7)
SCHEMA = "linea long, id_registro_bk string, recibido timestamp_ntz"


def deduplicate_sequentially(arrivals: list[tuple]) -> list[tuple]:
    accepted, last_accepted_at = [], {}
    for linea, key, received_at in sorted(arrivals, key=lambda row: (row[2], row[0])):
        if (
            key not in last_accepted_at
            or received_at > last_accepted_at[key] + ONE_WEEK
        ):
            accepted.append((linea, key, received_at))
            last_accepted_at[key] = received_at
    return sorted(accepted)


@pytest.mark.parametrize("per_sweep", [1_000, 3])
def test_batched_deduplication_matches_sequential_reference(
    spark, monkeypatch, per_sweep
):
    monkeypatch.setattr(redelivery, "ARRIVALS_PER_SWEEP", per_sweep)
    rng = random.Random(5)
    keys = ["flood"] * 20 + [f"id {n}" for n in range(40)]
    timestamps = [NOON + timedelta(hours=6 * rng.randrange(150)) for _ in range(900)]
    arrivals = [
        (linea, rng.choice(keys), received_at)
        for linea, received_at in enumerate(timestamps)
    ]
    arrivals_df = spark.createDataFrame(arrivals, SCHEMA)

    assert collect_sorted(
        redelivery.deduplicate_arrivals(arrivals_df, arrivals_df.limit(0), ONE_WEEK)
    ) == deduplicate_sequentially(arrivals)


def test_deduplication_window_end_is_inclusive(spark):
    state_df = spark.createDataFrame([(1, "a", NOON), (2, "b", NOON)], SCHEMA)
    just_after_window = NOON + ONE_WEEK + timedelta(microseconds=1)
    arrivals_df = spark.createDataFrame(
        [(3, "a", NOON + ONE_WEEK), (4, "b", just_after_window)], SCHEMA
    )

    assert collect_sorted(
        redelivery.deduplicate_arrivals(arrivals_df, state_df, ONE_WEEK), "linea"
    ) == [(4,)]
