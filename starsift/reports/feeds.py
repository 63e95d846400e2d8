"""Data quality reports on raw feeds and the effects of cleaning them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.measures import sum_or_zero
from starsift.operators.cleaning import (
    ANOMALY_KINDS,
    Rules,
    count_null_fields,
    cast_records,
)
from starsift.operators.columns import compute_once
from starsift.operators.imputation import impute_missing_values
from starsift.schemas import RECORD_FIELDS

_TYPED_FIELDS = ("precio", "rating", "fecha_publicacion")


def count_parse_failures(raw: DataFrame) -> DataFrame:
    """Return each record's typed values and the number of non-null inputs that failed to parse."""
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in _TYPED_FIELDS)
    typed = cast_records(raw.withColumn("n_given", non_null_count))
    return typed.select(
        "linea",
        *_TYPED_FIELDS,
        (F.col("n_given") - non_null_count).alias("n_unreadable")
    )


def filter_duplicated_records(deduplicated: DataFrame) -> DataFrame:
    """Filter the output of ``deduplicate_records`` to the records that had duplicates."""
    return deduplicated.filter(F.col("n_copies") > 1).select(
        F.col("linea").alias("first_linea"), "last_linea", "id_registro", "n_copies"
    )


def rule_counters(rules: Rules) -> list[Column]:
    """Build row count and rule violation aggregates for the output of ``deduplicate_records``."""
    rows_in = sum_or_zero("n_copies")
    rows_out = F.count("*")
    n_rating_out_of_range = F.count_if(rules.rating_out_of_range())
    n_rating_null = F.count_if(F.col("rating").isNull())
    return [
        rows_in.alias("rows_in"),
        rows_out.alias("rows_out"),
        (rows_in - rows_out).alias("n_repeats"),
        F.count_if(rules.negative_price()).alias("n_negative_price"),
        n_rating_out_of_range.alias("n_rating_out_of_range"),
        n_rating_null.alias("n_rating_null"),
        (n_rating_out_of_range + n_rating_null).alias("n_rating_invalid"),
        F.count_if(rules.implausible_date()).alias("n_implausible_date"),
    ]


def null_counters() -> list[Column]:
    """Build a null count aggregate for each record field, aliased to the field name."""
    return [F.count_if(F.col(name).isNull()).alias(name) for name in RECORD_FIELDS]


def compute_null_profile(nullified: DataFrame) -> DataFrame:
    """Count nulls before and after imputation for each field with nulls, without imputing.

    Default values are always available, and a median exists unless the field is entirely null.
    """
    field = F.col("field")
    nulls_before = F.col("nulls_before")
    has_median = field.isin("precio", "fecha_publicacion") & (
        nulls_before < F.col("n_rows")
    )
    nulls_after = F.when(field.isin("rating", "resena") | has_median, 0).otherwise(
        nulls_before
    )
    return (
        nullified.agg(F.count("*").alias("n_rows"), *null_counters())
        .unpivot("n_rows", list(RECORD_FIELDS), "field", "nulls_before")
        .filter(nulls_before > 0)
        .select(field, nulls_before, nulls_after.alias("nulls_after"))
    )


def count_rows_per_file(parsed: DataFrame, retained: DataFrame) -> DataFrame:
    """Count the input, malformed and output records for each file."""
    input_aggregates = [
        F.count("linea").alias("rows_in"),
        F.count("malformed").alias("n_malformed"),
    ]
    output_counts = retained.groupBy("file_id").agg(F.count("*").alias("rows_out"))
    counts = (
        parsed.groupBy("file_id", "file_name")
        .agg(*input_aggregates)
        .join(output_counts, "file_id", "left")
    )
    return counts.fillna(0, ["rows_out"])


def compute_imputation_effect(
    nullified: DataFrame, fill_values: DataFrame, rules: Rules
) -> DataFrame:
    """Compare each category's mean rating and price before and after imputation."""
    observed = nullified.withColumns(
        {"rating_seen": F.col("rating"), "precio_seen": F.col("precio")}
    )
    return (
        impute_missing_values(
            observed.filter(F.col("categoria").isNotNull()), fill_values, rules
        )
        .groupBy("categoria")
        .agg(
            F.count("*").alias("n_resenas"),
            F.count_if(F.col("rating_seen").isNull()).alias("n_rating_filled"),
            F.count_if(F.col("precio_seen").isNull()).alias("n_price_filled"),
            F.avg("rating_seen").alias("rating_observed"),
            F.avg("rating").alias("rating_all"),
            F.avg("precio_seen").alias("precio_observed"),
            F.avg("precio").alias("precio_all"),
        )
    )


def find_anomalous_records(typed: DataFrame, rules: Rules) -> DataFrame:
    """Return anomalous records with a flag per anomaly kind and the first kind that matched."""
    first_kind = F.coalesce(*(F.when(F.col(kind), kind) for kind in ANOMALY_KINDS))
    return (
        compute_once(typed, rules.anomalies())
        .select("linea", first_kind.alias("first_kind"), *ANOMALY_KINDS)
        .filter(F.col("first_kind").isNotNull())
    )


def compare_anomaly_labels(typed: DataFrame, rules: Rules) -> DataFrame:
    """Count records flagged by the rule only, the source label only, or both, per anomaly kind."""

    def summarize_agreement(kind: str) -> Column:
        is_detected = F.col(kind)
        is_labelled = F.col("anomaly_type").eqNullSafe(kind)
        return F.struct(
            F.lit(kind).alias("kind"),
            F.count_if(is_detected & is_labelled).alias("n_both"),
            F.count_if(is_detected & ~is_labelled).alias("n_rule_only"),
            F.count_if(~is_detected & is_labelled).alias("n_label_only"),
        )

    summaries = F.array(*map(summarize_agreement, ANOMALY_KINDS)).alias("kinds")
    return typed.withColumns(rules.anomalies()).agg(summaries).select(F.inline("kinds"))


def daily_quality(typed: DataFrame, rules: Rules) -> DataFrame:
    """Count rule violations per arrival date in a batch or streaming DataFrame.

    The arrival date serves as the current date when validating publication dates.
    """
    arrival_day = F.col("recibido").cast("date")
    return typed.groupBy(arrival_day.alias("arrival_day")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(rules.negative_price()).alias("n_negative_price"),
        F.count_if(rules.rating_out_of_range()).alias("n_rating_out_of_range"),
        F.count_if(rules.implausible_date(arrival_day)).alias("n_implausible_date"),
        F.count_if(count_null_fields() > 0).alias("n_incomplete"),
    )
