"""DuckDB reference query for the end-to-end pipeline."""

from starsift.queries.admission_sql import VALIDATION_CTES, STAGED_CLEAN_CTE
from starsift.queries.cleaning_sql import CLEANING_CTES, TYPED_CTE
from starsift.queries.enrichment_sql import ENRICHMENT_CTES
from starsift.queries.shared_sql import MEAN_PRICE, MEAN_RATING, MEAN_SCORE

OVERVIEW_OF_RAW_REVIEWS = f"""
WITH {TYPED_CTE}, {CLEANING_CTES}, {STAGED_CLEAN_CTE}, {VALIDATION_CTES},
facts AS (
    SELECT linea AS id_resena_sk, id_producto_bk, id_usuario_bk, fecha, precio, resena,
        round(rating)::INT AS rating,
        first(categoria) OVER (PARTITION BY id_producto_bk ORDER BY linea) AS categoria
    FROM accepted QUALIFY linea = min(linea) OVER (PARTITION BY id_registro_bk)
), texts AS (
    SELECT id_resena_sk, resena AS resena_texto FROM facts
), {ENRICHMENT_CTES}
SELECT categoria, count(*) AS total_resenas, count(DISTINCT id_producto_bk) AS n_productos,
    count(DISTINCT id_usuario_bk) AS n_usuarios, count(DISTINCT fecha) AS n_dias,
    {MEAN_RATING} AS rating_promedio, {MEAN_PRICE} AS precio_promedio,
    {MEAN_SCORE} AS score_promedio,
    count(*) FILTER (sentimiento_etiqueta = 'POS') AS n_pos,
    count(*) FILTER (sentimiento_etiqueta = 'NEG') AS n_neg,
    count(comentario_procesado) AS n_procesados
FROM facts JOIN enriched USING (id_resena_sk) GROUP BY categoria
"""
