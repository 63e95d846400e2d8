"""DuckDB reference queries for pre-load validation."""

from starsift.queries.shared_sql import business_key, iso_timestamp

STAGED_CTE = f"""
staged AS (
    SELECT *, linea AS turn, {iso_timestamp("fecha_publicacion")} AS published FROM staged_reviews
)"""

STAGED_CLEAN_CTE = """
staged AS (
    SELECT * REPLACE (precio::VARCHAR::DECIMAL(38, 2) AS precio), (file_id, linea) AS turn,
        fecha_publicacion AS published
    FROM clean
)"""

# Validate ``staged`` records, which are ordered by ``turn``, to produce ``accepted``.
VALIDATION_CTES = f"""
standard AS (
    SELECT *, published::DATE AS fecha,
        {business_key("id_registro")} AS id_registro_bk,
        {business_key("id_producto")} AS id_producto_bk,
        {business_key("id_usuario")} AS id_usuario_bk,
        (id_registro_bk || id_producto_bk || id_usuario_bk) IS NOT NULL AS has_keys
    FROM staged
), screened AS (
    SELECT *,
        CASE WHEN NOT has_keys THEN 'missing_key'
            WHEN nombre_producto IS NULL OR categoria IS NULL THEN 'missing_attribute'
            WHEN length(id_registro_bk) > 20 OR length(id_producto_bk) > 20
                OR length(id_usuario_bk) > 20 OR length(nombre_producto) > 200
                OR length(categoria) > 80 OR length(anomaly_type) > 40 THEN 'too_long'
            WHEN abs(precio) >= 1000000000000 THEN 'price_overflow' END AS reason
    FROM standard
), accepted AS (
    SELECT * FROM screened WHERE reason IS NULL
)"""

_VALIDATED_CTES = f"{STAGED_CTE}, {VALIDATION_CTES}"

STANDARDIZED_INPUT = f"""
WITH {_VALIDATED_CTES}
SELECT linea, id_registro_bk, id_producto_bk, id_usuario_bk, published, has_keys FROM standard
"""

REJECTED_REVIEWS = f"""
WITH {_VALIDATED_CTES}
SELECT linea, lote, id_registro, id_producto, id_usuario, reason
FROM screened WHERE reason IS NOT NULL
"""

CONSTRAINT_VIOLATIONS = f"""
WITH {_VALIDATED_CTES}
SELECT field, rule, count(linea) FILTER (broken) AS violations,
    min(linea) FILTER (broken) AS first_linea
FROM (SELECT 1) LEFT JOIN standard ON true, LATERAL (VALUES
    ('id_registro', 'not_null', id_registro_bk IS NULL),
    ('id_producto', 'not_null', id_producto_bk IS NULL),
    ('id_usuario', 'not_null', id_usuario_bk IS NULL),
    ('nombre_producto', 'not_null', nombre_producto IS NULL),
    ('categoria', 'not_null', categoria IS NULL),
    ('id_registro', 'fits', length(id_registro_bk) > 20),
    ('id_producto', 'fits', length(id_producto_bk) > 20),
    ('id_usuario', 'fits', length(id_usuario_bk) > 20),
    ('nombre_producto', 'fits', length(nombre_producto) > 200),
    ('categoria', 'fits', length(categoria) > 80),
    ('anomaly_type', 'fits', length(anomaly_type) > 40),
    ('precio', 'fits', abs(precio) >= 1000000000000)
) AS tests (field, rule, broken)
GROUP BY field, rule
"""

ALLOCATED_KEYS = f"""
WITH {_VALIDATED_CTES}
SELECT id_registro_bk, min(linea) AS linea,
    (SELECT coalesce(max(id_resena_sk), 0) FROM fact_resenas)
        + row_number() OVER (ORDER BY min(linea)) AS id_resena_sk
FROM accepted ANTI JOIN fact_resenas USING (id_registro_bk) GROUP BY id_registro_bk
"""

RESOLVED_KEYS = f"""
WITH {_VALIDATED_CTES}
SELECT linea, id_registro_bk, id_producto_sk, id_usuario_sk, id_fecha
FROM standard JOIN dim_productos USING (id_producto_bk) JOIN dim_usuarios USING (id_usuario_bk)
LEFT JOIN dim_tiempo USING (fecha)
WHERE has_keys
"""

FIRST_ORPHANS = f"""
WITH {_VALIDATED_CTES}
SELECT linea, id_registro_bk, id_producto_bk, id_usuario_bk,
    id_producto_sk IS NULL AS unknown_product, id_usuario_sk IS NULL AS unknown_user,
    count(*) OVER () AS total_orphans
FROM standard LEFT JOIN dim_productos USING (id_producto_bk)
LEFT JOIN dim_usuarios USING (id_usuario_bk)
WHERE has_keys AND (unknown_product OR unknown_user)
ORDER BY linea LIMIT 10
"""

DUPLICATE_KEYS = f"""
WITH {_VALIDATED_CTES}
SELECT * FROM (
    SELECT id_registro_bk, count(*) AS n_rows, min(linea) AS first_linea,
        count(DISTINCT (precio, rating, resena)) AS n_versions,
        id_registro_bk IN (SELECT id_registro_bk FROM fact_resenas) AS already_loaded
    FROM accepted GROUP BY id_registro_bk
)
WHERE n_rows > 1 OR already_loaded
"""

RECONCILIATION = f"""
WITH {_VALIDATED_CTES},
fates AS (
    SELECT lote,
        CASE WHEN reason = 'missing_key' THEN 'missing_key'
            WHEN reason IS NOT NULL THEN 'other_reject'
            WHEN id_registro_bk IN (SELECT id_registro_bk FROM fact_resenas) THEN 'already_loaded'
            WHEN linea > min(linea) OVER (PARTITION BY id_registro_bk, reason) THEN 'repeated'
            ELSE 'loaded' END AS fate
    FROM screened
)
SELECT lote, count(*) AS n_rows,
    count(*) FILTER (fate = 'missing_key') AS n_missing_key,
    count(*) FILTER (fate = 'other_reject') AS n_other_reject,
    count(*) FILTER (fate = 'already_loaded') AS n_already_loaded,
    count(*) FILTER (fate = 'repeated') AS n_repeated,
    count(*) FILTER (fate = 'loaded') AS n_loaded
FROM fates GROUP BY lote
"""

ATTRIBUTE_CONFLICTS = f"""
WITH {_VALIDATED_CTES},
compared AS (
    SELECT id_producto_bk, a.nombre_producto AS name_sent, a.categoria AS category_sent,
        coalesce(p.nombre_producto, first(a.nombre_producto) OVER in_order) AS nombre_producto,
        coalesce(p.categoria, first(a.categoria) OVER in_order) AS categoria,
        id_producto_sk IS NOT NULL AS is_stored
    FROM accepted a LEFT JOIN dim_productos p USING (id_producto_bk)
    WINDOW in_order AS (PARTITION BY id_producto_bk ORDER BY linea)
)
SELECT id_producto_bk, nombre_producto, categoria, is_stored, count(*) AS n_rows,
    count(*) FILTER (name_sent <> nombre_producto) AS n_name_conflicts,
    count(*) FILTER (category_sent <> categoria) AS n_category_conflicts
FROM compared GROUP BY ALL HAVING n_name_conflicts + n_category_conflicts > 0
"""
