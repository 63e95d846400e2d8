"""Catalog of all warehouse reports, with a shared category filter."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starsift.operators import sketches
from starsift.reports import dashboard, reviews, sentiment
from starsift.sources.tables import StarSchema


def build_warehouse_reports(
    star: StarSchema, categories: Sequence[str] | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """Return report builders by name for ``run_reports``, optionally filtered to ``categories``."""
    facts = reviews.filter_by_categories(star.facts, star.products, categories)
    star = star._replace(facts=facts)
    return {
        **reviews.build_post_load_reports(star),
        **sentiment.build_post_enrichment_reports(facts),
        "headlines": lambda: dashboard.compute_overall_kpis(facts),
        "months": lambda: reviews.count_by_period(
            facts, star.days, ["anio", "mes", "nombre_mes"]
        ),
        "weekdays": lambda: reviews.summarize_by_quarter_and_weekday(facts, star.days),
        "price_drift": lambda: reviews.compute_price_drift(facts, star.products),
        "category_overview": lambda: dashboard.summarize_categories(star),
        "labels_by_rating": lambda: sentiment.crosstab_labels_by_rating(facts),
        "frequent_terms": lambda: sketches.estimate_frequent_terms(facts),
        "backlog": lambda: sentiment.summarize_backlog(facts),
    }
