"""DuckDB reference SQL for the star schema reports."""

from starsift.queries.shared_sql import (
    MEAN_PRICE,
    MEAN_RATING,
    MEAN_SCORE,
    MEDIAN_PRICE,
    percentage,
)

_POSITIVES = "count(*) FILTER (sentimiento_etiqueta = 'POS')"
_KPI_COLUMNS = f"""
    {percentage(_POSITIVES, "count(sentimiento_etiqueta)")} AS pct_positivas,
    {MEAN_RATING} AS rating_promedio, {MEAN_SCORE} AS score_promedio"""

TOTAL_REVIEWS = "SELECT count(*) AS total_resenas FROM fact_resenas"

REVIEWS_BY_CATEGORY = f"""
SELECT categoria, count(*) AS total_resenas,
    {MEAN_RATING} AS rating_promedio, {MEAN_PRICE} AS precio_promedio
FROM fact_resenas JOIN dim_productos USING (id_producto_sk)
GROUP BY categoria ORDER BY total_resenas DESC
"""

TOP_RATED_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY rating_avg DESC, nombre_producto))::INT AS rank_no, *
FROM (
    SELECT nombre_producto, count(rating) AS n_resenas, {MEAN_RATING} AS rating_avg
    FROM fact_resenas JOIN dim_productos USING (id_producto_sk)
    GROUP BY nombre_producto HAVING count(rating) >= 3
)
ORDER BY rank_no LIMIT 5
"""

ANOMALY_COUNTS = """
SELECT anomaly_type, count(*) AS cantidad
FROM fact_resenas WHERE anomaly_type IS NOT NULL GROUP BY anomaly_type ORDER BY cantidad DESC
"""

REVIEWS_BY_YEAR = """
SELECT anio, count(*) AS total
FROM fact_resenas JOIN dim_tiempo USING (id_fecha) GROUP BY anio ORDER BY anio
"""

REVIEWS_BY_MONTH = """
SELECT anio, mes, nombre_mes, count(*) AS total
FROM fact_resenas JOIN dim_productos USING (id_producto_sk) JOIN dim_tiempo USING (id_fecha)
WHERE categoria IN ('Electrónica', 'Mascotas') GROUP BY ALL ORDER BY anio, mes
"""

REVIEWS_BY_QUARTER_AND_WEEKDAY = f"""
SELECT anio, trimestre, dia_semana, nombre_dia, es_fin_semana, count(*) AS total_resenas,
    {MEAN_RATING} AS rating_promedio
FROM fact_resenas JOIN dim_tiempo USING (id_fecha) GROUP BY ALL
"""

BASE_PRICE_DRIFT = f"""
SELECT id_producto_sk, id_producto_bk, count(*) AS n_prices, precio_base,
    {MEDIAN_PRICE} AS median_price, (median_price - precio_base)::DECIMAL(15, 2) AS drift
FROM fact_resenas JOIN dim_productos USING (id_producto_sk)
WHERE precio IS NOT NULL GROUP BY id_producto_sk, id_producto_bk, precio_base
"""

DASHBOARD_KPIS = f"""
SELECT 'all' AS selection, count(*) AS total_resenas, {_KPI_COLUMNS} FROM fact_resenas
UNION ALL
SELECT 'filtered', count(*), {_KPI_COLUMNS}
FROM fact_resenas JOIN dim_productos USING (id_producto_sk) WHERE categoria IN ('Cocina', 'Jardín')
"""

CATEGORY_OVERVIEW = f"""
SELECT categoria, count(*) AS total_resenas, count(DISTINCT id_producto_sk) AS n_productos,
    count(DISTINCT id_usuario_sk) AS n_usuarios, count(DISTINCT id_fecha) AS n_dias,
    {MEAN_RATING} AS rating_promedio, {MEAN_PRICE} AS precio_promedio,
    {MEAN_SCORE} AS score_promedio, {_POSITIVES} AS n_pos,
    count(*) FILTER (sentimiento_etiqueta = 'NEG') AS n_neg,
    count(comentario_procesado) AS n_procesados
FROM fact_resenas JOIN dim_productos USING (id_producto_sk) GROUP BY categoria
"""

DASHBOARD_MEASURES = f"""
SELECT grain, category AS categoria, year AS anio, month AS mes, count(*) AS total_resenas,
    {_POSITIVES} AS n_pos,
    count(*) FILTER (sentimiento_etiqueta = 'NEU') AS n_neu,
    count(*) FILTER (sentimiento_etiqueta = 'NEG') AS n_neg, {_KPI_COLUMNS}
FROM fact_resenas JOIN dim_productos USING (id_producto_sk) LEFT JOIN dim_tiempo USING (id_fecha),
    LATERAL (VALUES
        ('total', '(todas)', 0, 0),
        ('categoria', categoria, 0, 0),
        ('anio', '(todas)', anio, 0),
        ('mes', '(todas)', anio, mes),
        ('categoria_anio', categoria, anio, 0),
        ('categoria_mes', categoria, anio, mes)
    ) AS grains (grain, category, year, month)
WHERE year IS NOT NULL GROUP BY grain, category, year, month
"""

WIDE_REVIEWS = """
SELECT id_resena_sk, id_registro_bk, id_producto_bk, nombre_producto, categoria, precio_base,
    id_usuario_bk, fecha, anio, mes, trimestre, nombre_dia, es_fin_semana, precio, rating,
    resena_texto, sentimiento_score, sentimiento_etiqueta
FROM fact_resenas LEFT JOIN dim_productos USING (id_producto_sk)
LEFT JOIN dim_usuarios USING (id_usuario_sk) LEFT JOIN dim_tiempo USING (id_fecha)
"""

SENTIMENT_DISTRIBUTION = f"""
SELECT sentimiento_etiqueta, count(*) AS total,
    {percentage("count(*)", "sum(count(*)) OVER ()")} AS pct, {MEAN_SCORE} AS score_promedio
FROM fact_resenas WHERE sentimiento_etiqueta IS NOT NULL
GROUP BY sentimiento_etiqueta ORDER BY total DESC
"""

SENTIMENT_BY_CATEGORY = f"""
SELECT categoria, count(*) AS total_resenas, count(sentimiento_score) AS n_scored,
    {MEAN_SCORE} AS score_promedio
FROM fact_resenas JOIN dim_productos USING (id_producto_sk) GROUP BY categoria
"""

SENTIMENT_VS_RATING = f"""
SELECT rating, sentimiento_etiqueta, count(*) AS n_resenas,
    {percentage("count(*)", "sum(count(*)) OVER (PARTITION BY rating)")} AS pct_of_rating,
    {MEAN_SCORE} AS score_promedio
FROM fact_resenas WHERE rating BETWEEN 1 AND 5 AND sentimiento_etiqueta IS NOT NULL
GROUP BY rating, sentimiento_etiqueta
"""

NEGATIVE_REVIEWS = """
SELECT id_resena_sk, id_registro_bk, nombre_producto, categoria, resena_texto, sentimiento_score,
    sentimiento_etiqueta
FROM fact_resenas LEFT JOIN dim_productos USING (id_producto_sk) WHERE sentimiento_etiqueta = 'NEG'
"""

ENRICHMENT_INTEGRITY = """
SELECT count(*) AS n_facts, count(resena_texto) AS n_originales,
    count(comentario_procesado) AS n_procesados,
    count(comentario_procesado) FILTER (resena_texto IS NULL) AS n_without_original,
    count(*) FILTER (sentimiento_etiqueta IS DISTINCT FROM
        CASE WHEN sentimiento_score >= 0.05 THEN 'POS' WHEN sentimiento_score <= -0.05 THEN 'NEG'
            WHEN sentimiento_score IS NOT NULL THEN 'NEU' END) AS n_label_mismatch
FROM fact_resenas
"""

PENDING_BACKLOG = """
SELECT fecha_carga, count(*) AS n_facts, count(*) FILTER (pending) AS n_pending,
    count(*) FILTER (pending AND sentimiento_etiqueta IS NULL) AS n_unlabelled,
    count(sentimiento_etiqueta) FILTER (pending) AS n_stuck,
    min(id_resena_sk) FILTER (pending) AS first_pending_sk
FROM (SELECT *, comentario_procesado IS NULL AS pending FROM fact_resenas) GROUP BY fecha_carga
"""
