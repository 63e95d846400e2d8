"""DuckDB reference queries for the final output tables of the streaming jobs."""

from starsift.queries.admission_sql import VALIDATION_CTES
from starsift.queries.cleaning_sql import CLEANING_CTES, TYPED_CTE
from starsift.queries.enrichment_sql import ENRICHMENT_CTES, LATEST_OUTPUTS_CTE
from starsift.queries.loading_sql import LOADING_CTES
from starsift.queries.shared_sql import (
    MEAN_RATING,
    MEAN_SCORE,
    business_key,
    iso_timestamp,
)

CLEANED_RECORDS = f"""
WITH {TYPED_CTE}, {CLEANING_CTES},
stored AS (
    SELECT categoria, precio::DOUBLE AS price
    FROM fact_resenas LEFT JOIN dim_productos USING (id_producto_sk) WHERE precio >= 0
), medians AS (
    SELECT categoria, median(price) AS category_median FROM stored GROUP BY categoria
)
SELECT id_registro, id_producto, id_usuario, nombre_producto, categoria,
    coalesce(precio, category_median, (SELECT median(price) FROM stored)) AS precio,
    fecha_publicacion, coalesce(rating, 3) AS rating,
    coalesce(resena, 'Sin comentarios') AS resena, anomaly_type
FROM voided LEFT JOIN medians USING (categoria)
"""

DEDUPLICATED_REVIEW_IDS = f"""
WITH RECURSIVE arrivals AS (
    SELECT linea, {business_key("id_registro")} AS id_registro_bk, recibido
    FROM raw_reviews WHERE id_registro_bk IS NOT NULL
), passed AS (
    SELECT min_by(linea, (recibido, linea)) AS linea, id_registro_bk, min(recibido) AS recibido
    FROM arrivals GROUP BY id_registro_bk
    UNION ALL
    SELECT min_by(a.linea, (a.recibido, a.linea)), id_registro_bk, min(a.recibido)
    FROM arrivals a JOIN passed p USING (id_registro_bk)
    WHERE a.recibido > p.recibido + INTERVAL 168 HOURS GROUP BY id_registro_bk
)
SELECT * FROM passed
"""

DAILY_QUALITY = f"""
WITH {TYPED_CTE}
SELECT recibido::DATE AS arrival_day, count(*) AS n_rows,
    count(*) FILTER (precio < 0) AS n_negative_price,
    count(*) FILTER (rating < 1 OR rating > 5) AS n_rating_out_of_range,
    count(*) FILTER (fecha_publicacion < '2000-01-01' OR fecha_publicacion > recibido::DATE)
        AS n_implausible_date,
    count(*) FILTER (precio IS NULL OR rating IS NULL OR fecha_publicacion IS NULL
        OR resena IS NULL) AS n_incomplete
FROM typed GROUP BY arrival_day
"""

STREAMED_FACTS = f"""
WITH staged AS (
    SELECT *, (lote, linea) AS turn, {iso_timestamp("fecha_publicacion")} AS published
    FROM staged_reviews
), {VALIDATION_CTES}, {LOADING_CTES}
SELECT id_registro_bk, id_resena_sk, lote, id_producto_bk, categoria, id_usuario_bk, fecha
FROM added
"""

ENRICHED_REVIEWS = f"""
WITH texts AS (SELECT linea AS id_resena_sk, resena AS resena_texto FROM staged_reviews),
{ENRICHMENT_CTES}
SELECT linea, resena, comentario_procesado, sentimiento_score, sentimiento_etiqueta
FROM staged_reviews JOIN enriched ON linea = id_resena_sk
"""

APPLIED_OUTPUTS = f"""
WITH {LATEST_OUTPUTS_CTE}
SELECT id_resena_sk, seq AS applied_seq, comentario_procesado, sentimiento_score,
    sentimiento_etiqueta
FROM newest SEMI JOIN fact_resenas USING (id_resena_sk)
"""

MONTHLY_FIGURES = f"""
SELECT categoria, anio, mes, count(*) AS total_resenas, count(sentimiento_etiqueta) AS n_labelled,
    count(*) FILTER (sentimiento_etiqueta = 'POS') AS n_pos,
    {MEAN_RATING} AS rating_promedio, {MEAN_SCORE} AS score_promedio
FROM fact_resenas JOIN dim_productos USING (id_producto_sk) JOIN dim_tiempo USING (id_fecha)
GROUP BY categoria, anio, mes
"""
