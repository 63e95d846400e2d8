import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from starsift.operators.medians import exact_medians, median_prices
from starsift.sources.scratch import stage
from tests.rows import collect_sorted


def test_exact_medians_match_statistics_median(spark, any_size):
    rng = random.Random(3)
    groups = {
        "hot": [rng.uniform(-1e9, 1e9) for _ in range(4_000)],
        "ties": [float(rng.randrange(3)) for _ in range(1_001)],
        "gap": [1.0] * 500 + [9.0] * 500,
        **{f"size {n}": [rng.random() for _ in range(n)] for n in range(1, 60)},
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    rows += [("hot", None), ("no values", None), (None, 1.0)]
    values_df = stage(spark.createDataFrame(rows, "name string, value double"))

    medians_df = exact_medians(values_df, ["name"], F.col("value"))

    assert collect_sorted(medians_df) == sorted(
        (g, len(v), statistics.median(v)) for g, v in groups.items()
    )


def test_weighted_median_treats_weights_as_frequencies(spark, any_size):
    rows = [
        (1, 1.0, 3),
        (1, 2.0, 0),
        (1, 4.0, 2),
        (1, 5.0, 1),
        (2, 1.0, 1),
        (2, 7.0, 10**12),
    ]
    values_df = stage(spark.createDataFrame(rows, "name int, value double, n long"))
    medians_df = exact_medians(values_df, ["name"], F.col("value"), F.col("n"))
    assert collect_sorted(medians_df) == [(1, 6, 2.5), (2, 10**12 + 1, 7.0)]


def test_median_price_rounds_half_cent_away_from_zero(spark, any_size):
    pairs = [
        ("1.00", "1.01"),
        ("-0.01", "-0.02"),
        ("999999999999.98", "999999999999.99"),
    ]
    rows = [
        (product, Decimal(price))
        for product, pair in enumerate(pairs)
        for price in pair
    ]
    prices_df = stage(spark.createDataFrame(rows, "product int, precio decimal(14,2)"))
    expected = [
        (product, 2, Decimal(rounded)) for product, (_, rounded) in enumerate(pairs)
    ]
    assert collect_sorted(median_prices(prices_df, "product")) == expected
