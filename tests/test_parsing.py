from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starsift.functions import calendar, parsing
from starsift.functions.measures import rounded_ratio
from tests.rows import evaluate

CASES = {
    parsing.parse_number: (
        {" 5 ": 5.0, "+5.0": 5.0, ".5": 0.5, "5.": 5.0, "1e3": 1000.0, "-2E-1": -0.2},
        [
            "5d",
            "5f",
            "1,000",
            "$ 5",
            "inf",
            "NaN",
            "",
            ".",
            "\t5",
            "5\n",
            "0x1p3",
            "1e999",
            "٥",
        ],
    ),
    parsing.parse_day_first_date: (
        {"1/2/2023": date(2023, 2, 1), "29/02/2024": date(2024, 2, 29)},
        [
            "31/02/2023",
            "2023-01-05",
            "1/2/23",
            "1/2/2023 ",
            "1/2/2023\n",
            "1/1/0000",
            "001/2/2023",
        ],
    ),
    parsing.parse_any_date: (
        {"1/2/2023": date(2023, 2, 1), "2023-02-01": date(2023, 2, 1)},
        ["2023-2-1", "2023-02-01 10:00:00", "2023", "2023-02-29"],
    ),
    parsing.parse_iso_timestamp: (
        {
            "2023-02-01": datetime(2023, 2, 1),
            "2023-09-03T00:30:09": datetime(2023, 9, 3, 0, 30, 9),
        },
        [
            "2023-02-01 24:00:00",
            "2023-02-01 10:00",
            "2023-02-01T10:00:00Z",
            "now",
            "1/2/2023",
        ],
    ),
}


@pytest.mark.parametrize("parse", CASES)
def test_parses_valid_input_and_returns_null_otherwise(spark, parse):
    valid_cases, invalid_inputs = CASES[parse]
    assert evaluate(spark, parse, valid_cases) == list(valid_cases.values())
    assert set(evaluate(spark, parse, [*invalid_inputs, None])) == {None}


def parse_or_none(parse, text: str):
    try:
        return parse(text)
    except (ValueError, ArithmeticError):
        return None


def test_number_parsing_matches_python_for_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("05.e+- ", repeat=length)
    ]

    def parse_reference_decimal(text: str) -> Decimal:
        return min(Decimal(text), Decimal("999999.99")).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )

    assert evaluate(spark, parsing.parse_number, texts) == [
        parse_or_none(float, text) for text in texts
    ]
    decimals = evaluate(
        spark, lambda text: parsing.parse_decimal(text, DecimalType(8, 2)), texts
    )
    assert decimals == [parse_or_none(parse_reference_decimal, text) for text in texts]


def test_parses_only_valid_calendar_dates(spark):
    years = ("0004", "1500", "1582", "1900", "2000", "2023", "2024")
    texts = [
        f"{d}/{month:02}/{year}"
        for d, month, year in product(range(33), range(14), years)
    ]
    expected = [
        parse_or_none(lambda t: datetime.strptime(t, "%d/%m/%Y").date(), text)
        for text in texts
    ]
    assert evaluate(spark, parsing.parse_day_first_date, texts) == expected


def test_parse_decimal_rounds_exactly_and_clamps_on_overflow(spark):
    cases = {
        "1.005": "1.01",
        "-2.675": "-2.68",
        "1e-99": "0",
        "1e99": "99.99",
        "-99.995": "-99.99",
    }
    parsed = evaluate(
        spark, lambda text: parsing.parse_decimal(text, DecimalType(4, 2)), cases
    )
    assert parsed == [Decimal(value) for value in cases.values()]


def test_ratios_are_rounded_once_with_ties_away_from_zero(spark):
    cases = {
        (1, 8): Decimal("0.13"),
        (-1, 8): Decimal("-0.13"),
        (124_999_999, 1_000_000_000): Decimal("0.12"),
        (5, 0): None,
    }

    def compute_ratio(pair):
        return rounded_ratio(pair["total"], pair["n"], DecimalType(5, 2))

    assert evaluate(
        spark, compute_ratio, cases, "struct<total: long, n: long>"
    ) == list(cases.values())


def test_calendar_attributes_for_sunday(spark):
    def build_attributes(date_col):
        return F.struct(*calendar.calendar_attributes(date_col))

    sunday = date(2024, 1, 7)
    expected = (20240107, sunday, 2024, 1, 7, "Enero", 1, 6, "Domingo", 1)
    assert evaluate(spark, build_attributes, [sunday], "date") == [expected]


def test_fractional_epoch_days_convert_independently_of_time_zone(spark):
    assert evaluate(spark, calendar.from_epoch_days, [1.5], "double") == [
        datetime(1970, 1, 2, 12)
    ]
