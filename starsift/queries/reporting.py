"""Reports and dashboard measures over the star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import sketches
from starsift.plans.publish import publish_wide_reviews, refresh_dashboard
from starsift.queries.setting import create_working_copy
from starsift.reports import dashboard, reviews, sentiment
from starsift.sources.tables import read_star, read_table, read_tables


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_resenas")


def _read_facts_and_dimensions(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "fact_resenas", *dimensions)


def total_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded reviews."""
    return reviews.count_reviews(_read_facts(spark, data_dir))


def reviews_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, mean rating and mean price per product category."""
    return reviews.by_category(
        *_read_facts_and_dimensions(spark, data_dir, "dim_productos")
    )


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated product names with at least three ratings."""
    return reviews.get_top_rated_products(
        *_read_facts_and_dimensions(spark, data_dir, "dim_productos")
    )


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded reviews by source anomaly label."""
    return reviews.count_by_anomaly_label(_read_facts(spark, data_dir))


def reviews_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by publication year."""
    return reviews.count_by_period(
        *_read_facts_and_dimensions(spark, data_dir, "dim_tiempo"), ["anio"]
    )


def reviews_by_month(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] | None = ("Electrónica", "Mascotas"),
) -> DataFrame:
    """Return the dashboard's monthly review counts for the given categories, or all if None."""
    facts, products, dates = _read_facts_and_dimensions(
        spark, data_dir, "dim_productos", "dim_tiempo"
    )
    filtered_facts = reviews.filter_by_categories(facts, products, categories)
    return reviews.count_by_period(filtered_facts, dates, ["anio", "mes", "nombre_mes"])


def reviews_by_quarter_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean rating by quarter, weekday and weekend flag."""
    return reviews.summarize_by_quarter_and_weekday(
        *_read_facts_and_dimensions(spark, data_dir, "dim_tiempo")
    )


def base_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's fixed base price with the exact median of all its loaded prices."""
    return reviews.compute_price_drift(
        *_read_facts_and_dimensions(spark, data_dir, "dim_productos")
    )


def approx_product_base_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median price in a single pass."""
    return sketches.estimate_base_prices(_read_facts(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reviewer count for each category, per year and overall."""
    return sketches.estimate_distinct_users(read_star(spark, data_dir))


def dashboard_kpis(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = ("Cocina", "Jardín")
) -> DataFrame:
    """Compute the dashboard KPIs for all reviews and for the given categories."""
    return dashboard.compute_kpis(
        *_read_facts_and_dimensions(spark, data_dir, "dim_productos"), categories
    )


def category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review and label counts, means, and distinct product/user/date counts by category."""
    return dashboard.summarize_categories(read_star(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the dashboard's measures: overall and per category, year and month."""
    return refresh_dashboard(create_working_copy(spark, data_dir))


def flatten_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return one denormalized row per review, for the dashboard and for modelling."""
    return publish_wide_reviews(create_working_copy(spark, data_dir))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, percentage and mean score per sentiment label."""
    return sentiment.compute_label_distribution(_read_facts(spark, data_dir))


def sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sentiment score per category."""
    return sentiment.by_category(
        *_read_facts_and_dimensions(spark, data_dir, "dim_productos")
    )


def sentiment_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sentiment labels and star ratings."""
    return sentiment.crosstab_labels_by_rating(_read_facts(spark, data_dir))


def negative_review_trace(
    spark: SparkSession,
    data_dir: str,
    label: str = "NEG",
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Return reviews with ``label`` (negative by default) and their full text for manual audit."""
    return sentiment.trace(
        *_read_facts_and_dimensions(spark, data_dir, "dim_productos"), label, categories
    )


def sentiment_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one random review per label, with its original and processed text."""
    return sentiment.examples(_read_facts(spark, data_dir))


def enrichment_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that processed reviews have their original text and that labels match their scores."""
    return sentiment.check_integrity(_read_facts(spark, data_dir))


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the enrichment backlog per load, breaking out labelled reviews still pending."""
    return sentiment.summarize_backlog(_read_facts(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which terms make up at least 0.5% of each sentiment label's processed text."""
    return sketches.estimate_frequent_terms(_read_facts(spark, data_dir))
