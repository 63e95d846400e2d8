"""DuckDB reference SQL for the loading queries."""

from starsift.queries.admission_sql import VALIDATION_CTES, STAGED_CTE, STAGED_CLEAN_CTE
from starsift.queries.files_sql import FILE_CLEANING_CTES, PARSING_CTES
from starsift.queries.shared_sql import (
    MEAN_PRICE,
    MEAN_RATING,
    MEDIAN_PRICE,
    any_date,
    number,
)

# Reads ``accepted`` and produces the upserted ``products`` and ``users`` and the ``added`` facts.
LOADING_CTES = f"""
products AS (
    SELECT id_producto_bk, id_producto_sk, nombre_producto, categoria, precio_base, false AS is_new
    FROM dim_productos
    UNION ALL
    SELECT id_producto_bk,
        (SELECT coalesce(max(id_producto_sk), 0) FROM dim_productos)
            + row_number() OVER (ORDER BY id_producto_bk),
        min_by(nombre_producto, turn), min_by(categoria, turn), {MEDIAN_PRICE}, true
    FROM accepted ANTI JOIN dim_productos USING (id_producto_bk) GROUP BY id_producto_bk
), users AS (
    SELECT id_usuario_bk, id_usuario_sk, false AS is_new FROM dim_usuarios
    UNION ALL
    SELECT id_usuario_bk,
        (SELECT coalesce(max(id_usuario_sk), 0) FROM dim_usuarios)
            + row_number() OVER (ORDER BY id_usuario_bk),
        true
    FROM accepted ANTI JOIN dim_usuarios USING (id_usuario_bk) GROUP BY id_usuario_bk
), winners AS (
    SELECT * FROM accepted ANTI JOIN fact_resenas USING (id_registro_bk)
    QUALIFY row_number() OVER (PARTITION BY id_registro_bk ORDER BY turn) = 1
), added AS (
    SELECT w.* REPLACE (p.categoria AS categoria, TRY_CAST(round(rating) AS INT) AS rating,
            precio::DECIMAL(14, 2) AS precio),
        (SELECT coalesce(max(id_resena_sk), 0) FROM fact_resenas)
            + row_number() OVER (ORDER BY turn) AS id_resena_sk,
        id_producto_sk, id_usuario_sk, resena AS resena_texto
    FROM winners w JOIN products p USING (id_producto_bk) JOIN users USING (id_usuario_bk)
)"""

_LOADED_CTES = f"{STAGED_CTE}, {VALIDATION_CTES}, {LOADING_CTES}"

ADDED_FACTS = f"""
WITH {_LOADED_CTES}
SELECT id_resena_sk, id_registro_bk, id_producto_sk, id_producto_bk, categoria, id_usuario_sk,
    id_usuario_bk, fecha, precio, rating, resena_texto, anomaly_type
FROM added
"""

FACTS_ADDED_FROM_FILES = f"""
WITH {PARSING_CTES},
staged AS (
    SELECT * REPLACE (
        if({number("precio")} IS NULL, NULL, TRY_CAST(precio AS DECIMAL(38, 2))) AS precio,
        if({number("rating")} IS NULL, NULL, TRY_CAST(rating AS DECIMAL(38, 0))) AS rating
    ), (file_id, linea) AS turn, {any_date("fecha_publicacion")} AS published
    FROM records
), {VALIDATION_CTES}, {LOADING_CTES}
SELECT id_registro_bk, file_id, id_producto_bk, categoria, id_usuario_bk, fecha, precio, rating,
    resena_texto, anomaly_type
FROM added
"""

FACTS_ADDED_FROM_CLEANED_FILES = f"""
WITH {FILE_CLEANING_CTES}, {STAGED_CLEAN_CTE}, {VALIDATION_CTES}, {LOADING_CTES}
SELECT id_registro_bk, id_producto_bk, id_usuario_bk, categoria, fecha, precio, rating,
    resena_texto, anomaly_type
FROM added
"""

POST_LOAD_REPORTS = f"""
WITH {_LOADED_CTES},
reviews AS (
    SELECT id_producto_sk, anio, precio, rating, anomaly_type
    FROM fact_resenas LEFT JOIN dim_tiempo USING (id_fecha)
    UNION ALL
    SELECT id_producto_sk, year(fecha), precio, rating, anomaly_type FROM added
)
SELECT 'categoria' AS report, categoria AS label, count(*) AS total,
    {MEAN_RATING} AS rating_promedio, {MEAN_PRICE} AS precio_promedio
FROM reviews JOIN products USING (id_producto_sk) GROUP BY categoria
UNION ALL
SELECT 'total', 'all', count(*), NULL, NULL FROM reviews
UNION ALL (
    SELECT 'top_producto', nombre_producto, count(rating), {MEAN_RATING} AS stars, NULL
    FROM reviews JOIN products USING (id_producto_sk)
    GROUP BY nombre_producto HAVING count(rating) >= 3 ORDER BY stars DESC, nombre_producto LIMIT 5
)
UNION ALL
SELECT 'anomalia', anomaly_type, count(*), NULL, NULL
FROM reviews WHERE anomaly_type IS NOT NULL GROUP BY anomaly_type
UNION ALL
SELECT 'anio', anio::VARCHAR, count(*), NULL, NULL FROM reviews WHERE anio IS NOT NULL GROUP BY anio
"""

ROWS_PER_RUN = f"""
WITH {_LOADED_CTES},
growth (table_name, saved_by, stored, fresh) AS (
    SELECT 'dim_tiempo', 1, (SELECT count(*) FROM dim_tiempo), count(DISTINCT fecha)
    FROM accepted ANTI JOIN dim_tiempo USING (fecha)
    UNION ALL
    SELECT 'dim_productos', 1, count(*) FILTER (NOT is_new), count(*) FILTER (is_new) FROM products
    UNION ALL
    SELECT 'dim_usuarios', 1, count(*) FILTER (NOT is_new), count(*) FILTER (is_new) FROM users
    UNION ALL
    SELECT 'fact_resenas', 2, (SELECT count(*) FROM fact_resenas), count(*) FROM added
)
SELECT run_no, table_name, if(run_no = saved_by, fresh, 0) AS inserted,
    stored + if(run_no >= saved_by, fresh, 0) AS total_rows
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM growth)
"""

BACKFILLED_PRODUCTS = f"""
WITH {STAGED_CTE}, {VALIDATION_CTES},
debuts AS (
    SELECT * FROM accepted QUALIFY lote = min(lote) OVER (PARTITION BY id_producto_bk)
), winners AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY id_registro_bk ORDER BY lote, linea) = 1
)
SELECT id_producto_bk, lote AS first_lote, min_by(nombre_producto, linea) AS nombre_producto,
    min_by(categoria, linea) AS categoria, {MEDIAN_PRICE} AS precio_base,
    (SELECT count(*) FROM winners WHERE id_producto_bk = debuts.id_producto_bk) AS n_resenas
FROM debuts GROUP BY id_producto_bk, lote
"""

NEW_DATES = f"""
WITH {STAGED_CTE}, {VALIDATION_CTES}
SELECT DISTINCT strftime(fecha, '%Y%m%d')::BIGINT AS id_fecha, fecha,
    year(fecha)::INT AS anio, month(fecha)::INT AS mes, day(fecha)::INT AS dia,
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(fecha)] AS nombre_mes,
    quarter(fecha)::INT AS trimestre, isodow(fecha)::INT - 1 AS dia_semana,
    ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(fecha)]
        AS nombre_dia,
    (isodow(fecha) >= 6)::INT AS es_fin_semana
FROM accepted ANTI JOIN dim_tiempo USING (fecha) WHERE fecha IS NOT NULL
"""

EXTENDED_PRODUCTS = f"WITH {_LOADED_CTES} SELECT * FROM products"

EXTENDED_USERS = f"WITH {_LOADED_CTES} SELECT * FROM users"

_UNIQUE_CHECKS = [
    f"SELECT 'unique_{key}', count({key}), count({key}) - count(DISTINCT {key}) FROM {table}"
    for table, keys in {
        "fact_resenas": ("id_resena_sk", "id_registro_bk"),
        "dim_productos": ("id_producto_sk", "id_producto_bk"),
        "dim_usuarios": ("id_usuario_sk", "id_usuario_bk"),
        "dim_tiempo": ("id_fecha", "fecha"),
    }.items()
    for key in keys
]
_FOREIGN_CHECKS = [
    f"SELECT 'fk_{key}', count({key}),"
    f" count({key}) FILTER ({key} NOT IN (SELECT {key} FROM {table})) FROM fact_resenas"
    for table, key in {
        "dim_productos": "id_producto_sk",
        "dim_usuarios": "id_usuario_sk",
        "dim_tiempo": "id_fecha",
    }.items()
]

STAR_AUDIT = f"""
SELECT 'range_rating' AS check_name, count(rating) AS rows_checked,
    count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS violations
FROM fact_resenas
UNION ALL
SELECT 'range_precio', count(precio), count(*) FILTER (precio < 0) FROM fact_resenas
UNION ALL
SELECT 'range_fecha', count(*), count(*) FILTER (fecha NOT BETWEEN '2000-01-01' AND '2025-01-01')
FROM fact_resenas JOIN dim_tiempo USING (id_fecha)
UNION ALL
{" UNION ALL ".join(_UNIQUE_CHECKS + _FOREIGN_CHECKS)}
"""

UNUSED_MEMBERS = """
SELECT 'dim_productos' AS table_name, id_producto_sk AS member_key, id_producto_bk AS business_key
FROM dim_productos ANTI JOIN fact_resenas USING (id_producto_sk)
UNION ALL
SELECT 'dim_usuarios', id_usuario_sk, id_usuario_bk
FROM dim_usuarios ANTI JOIN fact_resenas USING (id_usuario_sk)
UNION ALL
SELECT 'dim_tiempo', id_fecha, fecha::VARCHAR
FROM dim_tiempo ANTI JOIN fact_resenas USING (id_fecha)
"""
