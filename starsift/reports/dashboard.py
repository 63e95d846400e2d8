"""Measures for the dashboard's executive summary and sentiment pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.measures import (
    label_counts,
    mean,
    percentage,
    sum_or_zero,
    total_aggregates,
)
from starsift.operators.facts import join_dimensions
from starsift.operators.joins import lookup_join
from starsift.sources.tables import StarSchema

ALL_CATEGORIES = "(todas)"

# Grouping columns for each grain that the dashboard supports.
GRAINS = {
    "total": (),
    "categoria": ("categoria",),
    "anio": ("anio",),
    "mes": ("anio", "mes"),
    "categoria_anio": ("categoria", "anio"),
    "categoria_mes": ("categoria", "anio", "mes"),
}
FINEST_GRAIN = GRAINS["categoria_mes"]

WIDE_COLUMNS = (
    "id_resena_sk",
    "id_registro_bk",
    "id_producto_bk",
    "nombre_producto",
    "categoria",
    "precio_base",
    "id_usuario_bk",
    "fecha",
    "anio",
    "mes",
    "trimestre",
    "nombre_dia",
    "es_fin_semana",
    "precio",
    "rating",
    "resena_texto",
    "sentimiento_score",
    "sentimiento_etiqueta",
)

_MEASURE_COLUMNS = ("rating", "sentimiento_score", "sentimiento_etiqueta")


def _additive_aggregates() -> list[Column]:
    return [*total_aggregates("rating", "sentimiento_score"), *label_counts()]


def _kpi_columns() -> list[Column]:
    """Return KPI columns. The positive rate omits unlabelled reviews so a backlog can't lower it."""
    pct_positive = percentage(F.col("n_pos"), F.col("n_labelled")).alias(
        "pct_positivas"
    )
    return [pct_positive, mean("rating"), mean("sentimiento_score")]


def compute_overall_kpis(facts: DataFrame) -> DataFrame:
    """Return one row with the review count, positive rate, mean rating and mean sentiment score."""
    return facts.agg(*_additive_aggregates()).select("total_resenas", *_kpi_columns())


def compute_kpis(
    facts: DataFrame, products: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Return two KPI rows: one for ``all`` reviews and one ``filtered`` to the given categories."""
    selected_products = products.filter(
        F.col("categoria").isin(list(categories))
    ).select("id_producto_sk")
    product_flags = selected_products.distinct().withColumn("is_chosen", F.lit(True))
    flagged_facts = lookup_join(facts, product_flags, "id_producto_sk", "id_resena_sk")
    subtotals = flagged_facts.groupBy("is_chosen").agg(*_additive_aggregates())

    def sum_selection(selection: str, condition: Column) -> Column:
        sums = [
            sum_or_zero(F.when(condition, F.col(c))).alias(c)
            for c in subtotals.columns[1:]
        ]
        return F.struct(F.lit(selection).alias("selection"), *sums)

    selection_totals = F.array(
        sum_selection("all", F.lit(True)), sum_selection("filtered", F.col("is_chosen"))
    )
    selections = subtotals.agg(selection_totals.alias("both")).select(F.inline("both"))
    return selections.select("selection", "total_resenas", *_kpi_columns())


def compute_monthly_totals(star: StarSchema) -> DataFrame:
    """Compute additive totals per category, year and month. Undated reviews have a null period."""
    reviews = join_dimensions(
        star, *FINEST_GRAIN, *_MEASURE_COLUMNS, required=["id_producto_sk"]
    )
    return reviews.groupBy(*FINEST_GRAIN).agg(*_additive_aggregates())


def merge_monthly_totals(monthly_totals: DataFrame) -> DataFrame:
    """Sum the monthly totals that share a category, year and month."""
    return monthly_totals.groupBy(*FINEST_GRAIN).agg(*_sum_aggregates(monthly_totals))


def _sum_aggregates(totals: DataFrame) -> list[Column]:
    """Sum each measure, preserving its data type so the result can be re-aggregated repeatedly."""
    measure_fields = [
        field for field in totals.schema if field.name not in FINEST_GRAIN
    ]
    return [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in measure_fields
    ]


def with_monthly_means(monthly_totals: DataFrame) -> DataFrame:
    """Add the mean rating and mean sentiment score derived from the monthly totals."""
    return monthly_totals.select("*", mean("rating"), mean("sentimiento_score"))


def compute_measures(star: StarSchema) -> DataFrame:
    """Roll up all measures to every grain in a single pass over the facts.

    Grouping columns outside a grain hold ``(todas)`` or 0. Undated reviews are included only in
    grains without a time period.
    """
    placeholders = {"categoria": ALL_CATEGORIES, "anio": 0, "mes": 0}

    def build_group_key(grain: str) -> Column:
        keys = [
            F.col(name) if name in GRAINS[grain] else F.lit(placeholder).alias(name)
            for name, placeholder in placeholders.items()
        ]
        return F.struct(F.lit(grain).alias("grain"), *keys)

    monthly_totals = compute_monthly_totals(star)
    return (
        monthly_totals.withColumn(
            "group", F.explode(F.array(*map(build_group_key, GRAINS)))
        )
        .filter(F.col("group.anio").isNotNull())
        .groupBy("group")
        .agg(*_sum_aggregates(monthly_totals))
        .select("group.*", "total_resenas", "n_pos", "n_neu", "n_neg", *_kpi_columns())
    )


def denormalize_reviews(star: StarSchema) -> DataFrame:
    """Return one row per review with its product, user and date attributes."""
    return join_dimensions(star, *WIDE_COLUMNS)


def summarize_categories(star: StarSchema) -> DataFrame:
    """Summarize distinct counts, ratings, prices, sentiment and processed texts per category.

    Measures are pre-aggregated per product before the category join. Only the user and date keys
    are joined at the fact grain.
    """
    mean_cols = ("rating", "precio", "sentimiento_score")
    distinct_count_cols = ("n_usuarios", "n_dias")
    per_product = star.facts.groupBy("id_producto_sk").agg(
        *total_aggregates(*mean_cols),
        *label_counts(),
        F.count("comentario_procesado").alias("n_procesados"),
    )
    category_totals = (
        per_product.join(
            star.products.select("id_producto_sk", "categoria"), "id_producto_sk"
        )
        .groupBy("categoria")
        .agg(
            *_sum_aggregates(per_product.drop("id_producto_sk")),
            F.count_distinct("id_producto_sk").alias("n_productos"),
        )
    )
    keys = ("id_usuario_sk", "id_fecha")
    distinct_counts = (
        join_dimensions(star, "categoria", *keys, required=["id_producto_sk"])
        .groupBy(F.col("categoria").alias("counted_in"))
        .agg(
            *(
                F.count_distinct(key).alias(name)
                for key, name in zip(keys, distinct_count_cols)
            )
        )
    )
    return category_totals.join(
        distinct_counts, F.col("categoria").eqNullSafe(F.col("counted_in"))
    ).select(
        *(
            "categoria",
            "total_resenas",
            "n_productos",
            *distinct_count_cols,
            *map(mean, mean_cols),
        ),
        *("n_pos", "n_neg", "n_procesados"),
    )
