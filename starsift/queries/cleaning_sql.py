"""DuckDB reference queries for cleaning."""

from starsift.queries.shared_sql import FIELDS, day_first_date, number

TYPED_CTE = f"""
typed AS (
    SELECT * REPLACE (
        {number("precio")} AS precio,
        {number("rating")} AS rating,
        {day_first_date("fecha_publicacion")} AS fecha_publicacion
    ), 0 AS file_id
    FROM raw_reviews
)"""

# Transform ``typed`` records into ``clean`` records, processing each file independently.
CLEANING_CTES = f"""
kept AS (
    SELECT file_id, {FIELDS}, min(linea) AS linea, max(linea) AS last_linea, count(*) AS n_copies
    FROM typed GROUP BY ALL
), voided AS (
    SELECT * REPLACE (
        if(precio >= 0, precio, NULL) AS precio,
        if(rating BETWEEN 1 AND 5, rating, NULL) AS rating,
        if(fecha_publicacion BETWEEN '2000-01-01' AND '2025-01-01', fecha_publicacion, NULL)
            AS fecha_publicacion
    )
    FROM kept
), by_category AS (
    SELECT *,
        if(categoria IS NULL, NULL, median(precio) OVER (PARTITION BY file_id, categoria))
            AS category_median
    FROM voided
), by_file AS (
    SELECT *,
        median(coalesce(precio, category_median)) OVER (PARTITION BY file_id) AS overall_median,
        median(fecha_publicacion::TIMESTAMP) OVER (PARTITION BY file_id) AS median_date
    FROM by_category
), clean AS (
    SELECT * REPLACE (
        coalesce(precio, category_median, overall_median) AS precio,
        coalesce(fecha_publicacion::TIMESTAMP, median_date) AS fecha_publicacion,
        coalesce(rating, 3) AS rating,
        coalesce(resena, 'Sin comentarios') AS resena
    ), precio AS precio_seen, rating AS rating_seen
    FROM by_file
)"""

_ANOMALIES_CTE = """
anomalies AS (
    SELECT linea, anomaly_type,
        coalesce(fecha_publicacion > '2025-01-01', false) AS fecha_futura,
        coalesce(fecha_publicacion < '2000-01-01', false) AS fecha_inverosimil,
        coalesce(rating < 1 OR rating > 5, false) AS rating_invalido,
        coalesce(precio < 0, false) AS precio_negativo,
        (precio IS NULL)::INT + (rating IS NULL)::INT + (fecha_publicacion IS NULL)::INT
            + (resena IS NULL)::INT >= 2 AS null_cascade
    FROM typed
)"""

CLEAN_REVIEWS = f"WITH {TYPED_CTE}, {CLEANING_CTES} SELECT linea, {FIELDS} FROM clean"

PARSED_FIELDS = f"""
WITH {TYPED_CTE}
SELECT linea, t.precio, t.rating, t.fecha_publicacion,
    (r.precio IS NOT NULL AND t.precio IS NULL)::INT
        + (r.rating IS NOT NULL AND t.rating IS NULL)::INT
        + (r.fecha_publicacion IS NOT NULL AND t.fecha_publicacion IS NULL)::INT AS n_unreadable
FROM typed t JOIN raw_reviews r USING (linea)
"""

DUPLICATE_REVIEWS = f"""
WITH {TYPED_CTE}, {CLEANING_CTES}
SELECT linea AS first_linea, last_linea, id_registro, n_copies FROM kept WHERE n_copies > 1
"""

RULE_COUNTS = f"""
WITH {TYPED_CTE}, {CLEANING_CTES}
SELECT (SELECT count(*) FROM raw_reviews) AS rows_in,
    count(*) AS rows_out,
    (SELECT count(*) FROM raw_reviews) - count(*) AS n_repeats,
    count(*) FILTER (precio < 0) AS n_negative_price,
    count(*) FILTER (rating < 1 OR rating > 5) AS n_rating_out_of_range,
    count(*) FILTER (rating IS NULL) AS n_rating_null,
    count(*) FILTER (rating IS NULL OR rating < 1 OR rating > 5) AS n_rating_invalid,
    count(*) FILTER (fecha_publicacion NOT BETWEEN '2000-01-01' AND '2025-01-01')
        AS n_implausible_date
FROM kept
"""

NULL_PROFILE = f"""
WITH {TYPED_CTE}, {CLEANING_CTES},
unfilled AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (SELECT {FIELDS} FROM voided))
    ON COLUMNS(*) INTO NAME field VALUE nulls_before
), filled AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (SELECT {FIELDS} FROM clean))
    ON COLUMNS(*) INTO NAME field VALUE nulls_after
)
SELECT * FROM unfilled JOIN filled USING (field) WHERE nulls_before > 0
"""

IMPUTATION_VALUES = f"""
WITH {TYPED_CTE}, {CLEANING_CTES}
SELECT categoria, count(precio) AS n_prices, count(*) - count(precio) AS n_missing,
    category_median, overall_median, median_date
FROM by_file WHERE categoria IS NOT NULL GROUP BY ALL
"""

IMPUTATION_EFFECT = f"""
WITH {TYPED_CTE}, {CLEANING_CTES}
SELECT categoria, count(*) AS n_resenas,
    count(*) - count(rating_seen) AS n_rating_filled,
    count(*) - count(precio_seen) AS n_price_filled,
    avg(rating_seen) AS rating_observed, avg(rating) AS rating_all,
    avg(precio_seen) AS precio_observed, avg(precio) AS precio_all
FROM clean WHERE categoria IS NOT NULL GROUP BY categoria
"""

FLAGGED_ANOMALIES = f"""
WITH {TYPED_CTE}, {_ANOMALIES_CTE}
SELECT linea,
    CASE WHEN fecha_futura THEN 'fecha_futura'
        WHEN fecha_inverosimil THEN 'fecha_inverosimil'
        WHEN rating_invalido THEN 'rating_invalido'
        WHEN precio_negativo THEN 'precio_negativo'
        WHEN null_cascade THEN 'null_cascade' END AS first_kind,
    * EXCLUDE (linea, anomaly_type)
FROM anomalies WHERE first_kind IS NOT NULL
"""

LABEL_AUDIT = f"""
WITH {TYPED_CTE}, {_ANOMALIES_CTE},
verdicts AS (
    UNPIVOT anomalies ON COLUMNS(* EXCLUDE (linea, anomaly_type)) INTO NAME kind VALUE detected
)
SELECT kind,
    count(*) FILTER (detected AND anomaly_type = kind) AS n_both,
    count(*) FILTER (detected AND anomaly_type IS DISTINCT FROM kind) AS n_rule_only,
    count(*) FILTER (NOT detected AND anomaly_type = kind) AS n_label_only
FROM unnest([
    'fecha_futura', 'fecha_inverosimil', 'rating_invalido', 'precio_negativo', 'null_cascade'
]) AS kinds (kind) LEFT JOIN verdicts USING (kind)
GROUP BY kind
"""
