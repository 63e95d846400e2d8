"""DuckDB reference SQL for the queries on delimited files."""

from starsift.queries.cleaning_sql import CLEANING_CTES
from starsift.queries.shared_sql import FIELDS, any_date, number, trimmed

# Parses the archived files into ``records``, keeping every field as a string.
PARSING_CTES = rf"""
split AS (
    SELECT file_id,
        regexp_extract_all(
            regexp_replace(contenido, '^\x{{FEFF}}', ''), '(?:"[^"]*"|\r[^\n]|[^"\r\n])+'
        ) AS lines
    FROM review_files
), lines AS (
    SELECT file_id, if(contains(lines[1], ';'), ';', ',') AS separator,
        unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS linea
    FROM split
), fields AS (
    SELECT file_id, separator, linea,
        if(separator = ';',
            regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)) AS fields
    FROM lines
), cells AS (
    SELECT file_id, separator, linea, width, place,
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS cell
    FROM (
        SELECT *, len(fields) AS width, unnest(fields) AS field,
            generate_subscripts(fields, 1) AS place
        FROM fields
    )
), headers AS (
    SELECT file_id, separator, width AS n_columns, place,
        if({trimmed("cell")} = 'Reseña', 'Resena', {trimmed("cell")}) AS name
    FROM cells WHERE linea = 0
), named AS (
    SELECT file_id, linea, name,
        if(cell IN ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NaN', 'nan', 'None', 'NULL', 'null'),
            NULL, cell) AS cell
    FROM cells JOIN headers USING (file_id, place)
    WHERE linea > 0 AND width <= n_columns
    QUALIFY place = min(place) OVER (PARTITION BY file_id, linea, name)
), records AS (
    SELECT file_id, linea,
        max(cell) FILTER (name = 'ID_Registro') AS id_registro,
        max(cell) FILTER (name = 'ID_Producto') AS id_producto,
        max(cell) FILTER (name = 'ID_Usuario') AS id_usuario,
        max(cell) FILTER (name = 'Nombre_Producto') AS nombre_producto,
        max(cell) FILTER (name = 'Categoria') AS categoria,
        max(cell) FILTER (name = 'Precio') AS precio,
        max(cell) FILTER (name = 'Fecha_Publicacion') AS fecha_publicacion,
        max(cell) FILTER (name = 'Rating') AS rating,
        max(cell) FILTER (name = 'Resena') AS resena,
        max(cell) FILTER (name = '_anomaly_type') AS anomaly_type
    FROM named GROUP BY file_id, linea
)"""

FILE_RECORDS = f"WITH {PARSING_CTES} SELECT file_id, {FIELDS} FROM records"

FILE_PROFILES = f"""
WITH {PARSING_CTES},
layouts AS (
    SELECT file_id, separator, n_columns,
        count(*) FILTER (name = '' OR starts_with(name, 'Unnamed')) AS n_unnamed,
        count(DISTINCT name) FILTER (name IN (
            'ID_Registro', 'ID_Producto', 'ID_Usuario', 'Nombre_Producto', 'Categoria',
            'Precio', 'Fecha_Publicacion', 'Rating', 'Resena', '_anomaly_type')) AS n_known
    FROM headers GROUP BY ALL
), shapes AS (
    SELECT file_id, len(fields) AS width FROM fields WHERE linea > 0
)
SELECT file_id, separator, coalesce(n_columns, 0)::INT AS n_columns,
    coalesce(n_unnamed, 0)::INT AS n_unnamed, (10 - coalesce(n_known, 0))::INT AS n_absent,
    count(width) AS n_records,
    count(*) FILTER (width < layouts.n_columns) AS n_short,
    count(*) FILTER (width > layouts.n_columns) AS n_long
FROM review_files LEFT JOIN layouts USING (file_id) LEFT JOIN shapes USING (file_id)
GROUP BY ALL
"""

FILE_CLEANING_CTES = f"""
{PARSING_CTES},
typed AS (
    SELECT * REPLACE (
        {number("precio")} AS precio,
        {number("rating")} AS rating,
        {any_date("fecha_publicacion")} AS fecha_publicacion
    )
    FROM records
), {CLEANING_CTES}"""

CLEAN_FILE_RECORDS = f"WITH {FILE_CLEANING_CTES} SELECT file_id, {FIELDS} FROM clean"

SOURCE_RECORDS = """
SELECT nullif(COLUMNS(*)::VARCHAR, '') AS '\\0'
FROM (
    SELECT id_registro_bk AS id_registro, id_producto_bk AS id_producto,
        id_usuario_bk AS id_usuario, nombre_producto, categoria, precio,
        fecha AS fecha_publicacion, rating, resena_texto AS resena, anomaly_type
    FROM fact_resenas JOIN dim_productos USING (id_producto_sk)
    JOIN dim_usuarios USING (id_usuario_sk) LEFT JOIN dim_tiempo USING (id_fecha)
)
"""

BULK_COPIED_FACTS = r"""
SELECT id_resena_sk, nullif(id_registro_bk, '\N') AS id_registro_bk, id_producto_sk, id_usuario_sk,
    id_fecha, precio, rating, nullif(resena_texto, '\N') AS resena_texto,
    nullif(anomaly_type, '\N') AS anomaly_type, fecha_carga
FROM fact_resenas
"""
