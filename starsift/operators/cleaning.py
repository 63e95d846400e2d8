"""Cast raw records, deduplicate them and set invalid values to null."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.parsing import parse_day_first_date, parse_number
from starsift.schemas import RECORD_FIELDS

# The fields of a complete review; cleaning imputes missing values in these.
CONTENT_FIELDS = ("precio", "rating", "fecha_publicacion", "resena")

# The source's anomaly labels, in the order they are checked.
ANOMALY_KINDS = (
    "fecha_futura",
    "fecha_inverosimil",
    "rating_invalido",
    "precio_negativo",
    "null_cascade",
)


@dataclass(frozen=True)
class Rules:
    """Valid ranges (inclusive) for typed records, and defaults for missing values.

    If ``today`` is unset, the clock is read on each use so that long-running streams stay current.
    """

    today: date | None = None
    earliest_date: date = date(2000, 1, 1)
    min_price: int = 0
    min_rating: int = 1
    max_rating: int = 5
    default_rating: float = 3.0
    default_text: str = "Sin comentarios"

    @property
    def latest_date(self) -> date:
        """The latest valid date: ``today`` if set, otherwise the current UTC date."""
        return self.today or datetime.now(timezone.utc).date()

    def negative_price(self) -> Column:
        """Return whether the price is below ``min_price``. Like all range checks, null for null."""
        return F.col("precio") < self.min_price

    def rating_out_of_range(self) -> Column:
        """Return whether the rating is out of range. Fractional ratings are allowed."""
        return ~F.col("rating").between(self.min_rating, self.max_rating)

    def implausible_date(self, today: Column | None = None) -> Column:
        """Return whether the date is too early or in the future, relative to ``today`` if given."""
        latest = self.latest_date if today is None else today
        return ~F.col("fecha_publicacion").between(self.earliest_date, latest)

    def anomalies(self) -> dict[str, Column]:
        """Return a non-null boolean flag for each kind of anomaly."""
        conditions = (
            F.col("fecha_publicacion") > self.latest_date,
            F.col("fecha_publicacion") < self.earliest_date,
            self.rating_out_of_range(),
            self.negative_price(),
            count_null_fields() >= 2,
        )
        return {
            kind: F.coalesce(cond, F.lit(False))
            for kind, cond in zip(ANOMALY_KINDS, conditions)
        }


def count_null_fields() -> Column:
    """Count the null content fields of a typed record."""
    return sum(F.col(name).isNull().cast("int") for name in CONTENT_FIELDS)


def cast_records(
    records: DataFrame, parse_date: Callable[[Column], Column] = parse_day_first_date
) -> DataFrame:
    """Cast price and rating to double and parse the date. Unparseable values become null."""
    return records.withColumns(
        {
            "precio": parse_number(F.col("precio")),
            "rating": parse_number(F.col("rating")),
            "fecha_publicacion": parse_date(F.col("fecha_publicacion")),
        }
    )


def hash_review_texts(records: DataFrame) -> DataFrame:
    """Replace ``resena`` with its SHA-256, so jobs that only compare texts don't shuffle them."""
    return records.withColumn("resena", F.unhex(F.sha2("resena", 256)))


def deduplicate_records(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate typed records on all ten fields plus the ``within`` columns.

    ``linea`` and ``last_linea`` are each group's first and last position; ``n_copies`` is its size.
    """
    return records.groupBy(*within, *RECORD_FIELDS).agg(
        F.min("linea").alias("linea"),
        F.max("linea").alias("last_linea"),
        F.count("*").alias("n_copies"),
    )


def nullify_invalid_values(records: DataFrame, rules: Rules) -> DataFrame:
    """Set negative prices, out-of-range ratings and implausible dates in typed records to null."""
    is_invalid = {
        "precio": rules.negative_price(),
        "rating": rules.rating_out_of_range(),
        "fecha_publicacion": rules.implausible_date(),
    }
    return records.withColumns(
        {name: F.when(~cond, F.col(name)) for name, cond in is_invalid.items()}
    )
