"""Tests for constraint validation of incoming facts in a bulk load. All keys are synthetic."""

import random
from collections import Counter

import pytest

from starsift.operators import constraints
from starsift.operators.constraints import validate_incoming_facts
from starsift.sources.scratch import stage
from starsift.sources.tables import StarSchema
from tests.rows import NOON, counting_reads

KEYS_SCHEMA = (
    "id_resena_sk long, id_registro_bk string, id_producto_sk long, id_usuario_sk long, "
    "id_fecha int, fecha_carga timestamp_ntz"
)


def make_star_schema(spark, num_keys: int) -> StarSchema:
    """Build a star schema whose tables hold each key below ``num_keys`` twice, plus a null."""
    keys_df = spark.range(-1, 2 * num_keys).selectExpr(
        f"nullif(id, -1) % {num_keys} AS id"
    )
    return StarSchema(
        keys_df.selectExpr("id AS id_resena_sk", "'R' || id AS id_registro_bk"),
        keys_df.selectExpr("id AS id_producto_sk"),
        keys_df.selectExpr("id AS id_usuario_sk"),
        keys_df.selectExpr("int(id) AS id_fecha"),
    )


def test_violation_counts_match_row_by_row_reference(spark, any_size):
    rng = random.Random(1)

    def random_key(upper_bound: int) -> int | None:
        return rng.randrange(upper_bound) if rng.random() < 0.9 else None

    ids = [None, "", "r1", "R1 ", "7", *(f"R{n}" for n in range(150))]
    rows = [
        (
            random_key(400),
            rng.choice(ids),
            random_key(24),
            random_key(24),
            random_key(24),
            NOON,
        )
        for _ in range(200)
    ]
    rows += (
        [(3, "hot", 99, 99, 1, NOON)] * 60
        + [(None,) * 6] * 2
        + [(-1, "X", 1, 1, 1, None)]
    )
    sk_counts, bk_counts = (
        Counter(row[n] for row in rows if row[n] is not None) for n in (0, 1)
    )

    assert validate_incoming_facts(
        spark.createDataFrame(rows, KEYS_SCHEMA), make_star_schema(spark, 20), True
    ) == (
        len(rows),
        sum(None in (*row[:4], row[5]) for row in rows),
        sum(sk_counts[row[0]] > 1 or bk_counts[row[1]] > 1 for row in rows),
        sum(sk_counts[n] for n in range(20)),
        sum(bk_counts[f"R{n}"] for n in range(20)),
        sum(any((value or 0) >= 20 for value in row[2:5]) for row in rows),
    )


@pytest.mark.parametrize(
    "last, verdict",
    [
        ((7, "B", 1, 1, None, NOON), (2, 0, 0, 0, 0, 0)),
        ((1, "A", None, 1, 9, NOON), (2, 1, 2, 1, 0, 1)),
    ],
)
def test_scans_incoming_facts_twice_and_existing_facts_once(
    spark, as_if_large, last, verdict
):
    incoming_df = spark.createDataFrame([(6, "A", 1, 1, 1, NOON), last], KEYS_SCHEMA)
    star = make_star_schema(spark, 5)
    (incoming_df, incoming_reads), (existing_df, existing_reads) = map(
        counting_reads, (incoming_df, star.facts)
    )

    assert (
        validate_incoming_facts(incoming_df, star._replace(facts=existing_df), True)
        == verdict
    )
    assert (incoming_reads.value, existing_reads.value) == (2 * 2, star.facts.count())


def test_small_batch_filters_large_tables_to_incoming_keys(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "20k")
    incoming_df = stage(
        spark.createDataFrame([(1, "R2", 3, -4, 5, NOON)], KEYS_SCHEMA).coalesce(1)
    )
    star = make_star_schema(spark, 20_000)

    assert validate_incoming_facts(incoming_df, star, True) == (1, 0, 0, 1, 1, 1)
    assert (
        constraints._count_key_values(incoming_df, star.facts, {})
        .filter("n_offered = 0")
        .isEmpty()
    )


@pytest.mark.parametrize("check_references", [True, False])
def test_empty_batch_and_empty_star_schema_have_no_violations(
    warehouse, check_references
):
    star = warehouse.star()
    assert (
        validate_incoming_facts(stage(star.facts), star, check_references) == (0,) * 6
    )
