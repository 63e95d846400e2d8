"""DuckDB reference SQL for the text and enrichment queries."""

from starsift.queries.shared_sql import (
    MEAN_RATING,
    MEAN_SCORE,
    WHITESPACE_CHARS,
    trimmed,
)

_WORD = r"\p{L}\p{N}_"

_WITHOUT_MARKUP = rf"""
resena_texto.regexp_replace('http[^{WHITESPACE_CHARS}]+', ' ', 'g')
    .regexp_replace('@[{_WORD}]+', ' ', 'g').regexp_replace('#[{_WORD}]+', ' ', 'g')"""

# Reads ``texts`` (``id_resena_sk``, ``resena_texto``) and produces ``enriched``.
ENRICHMENT_CTES = rf"""
forms AS (
    SELECT id_resena_sk, lower(unnest(words)) AS form, generate_subscripts(words, 1) AS place
    FROM (SELECT *, regexp_extract_all({_WITHOUT_MARKUP}, '[{_WORD}]+') AS words FROM texts)
), processed AS (
    SELECT id_resena_sk, string_agg(coalesce(lemma, form), ' ' ORDER BY place) AS terms
    FROM forms LEFT JOIN lemmas USING (form)
    WHERE form NOT IN (SELECT term FROM stopwords) AND length(coalesce(lemma, form)) >= 3
    GROUP BY id_resena_sk
), pieces AS (
    SELECT id_resena_sk, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, regexp_extract_all(resena_texto, '[^{WHITESPACE_CHARS}]+') AS pieces FROM texts)
), tokens AS (
    SELECT id_resena_sk, place, regexp_replace(piece, '^\pP+|\pP+$', '', 'g') AS core,
        if(length(core) < 3, piece, core) AS token,
        regexp_matches(token, '\p{{Lu}}') AND NOT regexp_matches(token, '\p{{Ll}}') AS shouted
    FROM pieces
), contexts AS (
    SELECT id_resena_sk, place, valence, kind,
        if(shouted AND NOT bool_and(shouted) OVER whole, 0.733, 0)
            + coalesce(lag(if(kind = 'booster', delta, 0), 1) OVER in_order, 0)
            + coalesce(lag(if(kind = 'booster', delta, 0), 2) OVER in_order, 0) * 0.95
            + coalesce(lag(if(kind = 'booster', delta, 0), 3) OVER in_order, 0) * 0.9 AS intensity,
        bool_or(kind = 'negation') OVER (in_order ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
            AS negated,
        min(if(lower(token) = 'pero', place, NULL)) OVER whole AS contrast
    FROM tokens LEFT JOIN lexicon ON lexicon.term = lower(token)
    LEFT JOIN modifiers ON modifiers.term = lower(token)
    WINDOW whole AS (PARTITION BY id_resena_sk),
        in_order AS (PARTITION BY id_resena_sk ORDER BY place)
), sums AS (
    SELECT id_resena_sk,
        sum((valence + sign(valence) * intensity)::DECIMAL(12, 5) * if(negated, -0.74, 1.0)
            * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1.0 END)
            AS total
    FROM contexts WHERE kind IS DISTINCT FROM 'booster' GROUP BY id_resena_sk
), emphasised AS (
    SELECT id_resena_sk, len(regexp_extract_all(resena_texto, '\?')) AS questions,
        (total + sign(total) * (
            0.292 * least(len(regexp_extract_all(resena_texto, '!')), 4)
            + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END
        ))::DOUBLE AS strength
    FROM texts JOIN sums USING (id_resena_sk)
), enriched AS (
    SELECT id_resena_sk, terms AS comentario_procesado,
        coalesce(strength / sqrt(strength * strength + 15), 0)::DECIMAL(6, 4) AS sentimiento_score,
        CASE WHEN sentimiento_score >= 0.05 THEN 'POS'
            WHEN sentimiento_score <= -0.05 THEN 'NEG' ELSE 'NEU' END AS sentimiento_etiqueta
    FROM texts LEFT JOIN processed USING (id_resena_sk) LEFT JOIN emphasised USING (id_resena_sk)
)"""

LATEST_OUTPUTS_CTE = """
newest AS (
    SELECT * REPLACE (nullif(comentario_procesado, '') AS comentario_procesado) FROM model_outputs
    QUALIFY row_number() OVER (PARTITION BY id_resena_sk ORDER BY seq DESC) = 1
)"""

_ENRICHED_CTES = (
    f"texts AS (SELECT id_resena_sk, resena_texto FROM fact_resenas), {ENRICHMENT_CTES}"
)

_TERM_OCCURRENCES_CTE = """
uses AS (
    SELECT id_resena_sk, id_producto_sk, term
    FROM (SELECT *, unnest(string_split(comentario_procesado, ' ')) AS term FROM fact_resenas)
    WHERE term <> ''
)"""

CLEANED_TEXTS = f"""
SELECT id_resena_sk, coalesce({trimmed("plain")}, '') AS texto_limpio
FROM (
    SELECT *, {_WITHOUT_MARKUP}.regexp_replace('[^{_WORD}{WHITESPACE_CHARS}!?.,]', ' ', 'g')
        .regexp_replace('[{WHITESPACE_CHARS}]{{2,}}', ' ', 'g') AS plain
    FROM fact_resenas
)
"""

LEMMATIZED_REVIEWS = (
    f"WITH {_ENRICHED_CTES} SELECT id_resena_sk, comentario_procesado FROM enriched"
)

SENTIMENT_SCORES = (
    f"WITH {_ENRICHED_CTES} SELECT * EXCLUDE (comentario_procesado) FROM enriched"
)

LEXICON_GAPS = rf"""
WITH words AS (
    SELECT DISTINCT id_resena_sk, rating,
        lower(unnest(regexp_extract_all(resena_texto, '\pL+'))) AS word
    FROM fact_resenas WHERE rating BETWEEN 1 AND 5
)
SELECT word, count(*) AS n_resenas, {MEAN_RATING} AS rating_promedio
FROM words
WHERE length(word) >= 3 AND word NOT IN (
    SELECT term FROM lexicon UNION SELECT term FROM modifiers UNION SELECT term FROM stopwords
)
GROUP BY word HAVING count(*) >= 5
"""

CATEGORY_VOCABULARY = f"""
WITH {_TERM_OCCURRENCES_CTE}
SELECT categoria, term, count(*) AS occurrences, count(DISTINCT id_resena_sk) AS n_resenas,
    row_number() OVER (PARTITION BY categoria ORDER BY count(*) DESC, term) AS rank_no
FROM uses JOIN dim_productos USING (id_producto_sk) GROUP BY categoria, term
"""

REVIEW_TERM_COUNTS = f"""
WITH {_TERM_OCCURRENCES_CTE},
tallies AS (
    SELECT id_resena_sk, term, count(*)::INT AS n FROM uses GROUP BY ALL
), vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term))::INT - 1 AS term_id
    FROM tallies GROUP BY term HAVING count(*) >= 5
)
SELECT id_resena_sk, list(term_id ORDER BY term_id) AS term_ids,
    list(n ORDER BY term_id) AS term_counts
FROM tallies JOIN vocabulary USING (term) GROUP BY id_resena_sk
"""

FACTS_AFTER_ENRICHMENT = f"""
WITH {_ENRICHED_CTES}
SELECT id_resena_sk, resena_texto, comentario_procesado, sentimiento_score, sentimiento_etiqueta,
    false AS was_pending
FROM fact_resenas WHERE comentario_procesado IS NOT NULL
UNION ALL BY NAME
SELECT e.*, resena_texto, true AS was_pending
FROM fact_resenas f JOIN enriched e USING (id_resena_sk) WHERE f.comentario_procesado IS NULL
"""

FIRST_PENDING_ENRICHED = f"""
WITH texts AS (
    SELECT id_resena_sk, resena_texto FROM fact_resenas
    WHERE comentario_procesado IS NULL ORDER BY id_resena_sk LIMIT 100
), {ENRICHMENT_CTES}
SELECT *,
    (SELECT count(*) FROM fact_resenas WHERE comentario_procesado IS NULL)
        - count(comentario_procesado) OVER () AS pending_after
FROM enriched
"""

LABEL_TRANSITIONS = f"""
WITH {_ENRICHED_CTES},
moves AS (
    SELECT coalesce(f.sentimiento_etiqueta, 'NONE') AS old_label,
        e.sentimiento_etiqueta AS new_label, e.sentimiento_score,
        e.comentario_procesado IS DISTINCT FROM f.comentario_procesado AS text_changed
    FROM fact_resenas f JOIN enriched e USING (id_resena_sk)
)
SELECT old_label, new_label, count(*) AS n_resenas,
    count(*) FILTER (text_changed) AS n_text_changed, {MEAN_SCORE} AS score_promedio
FROM moves GROUP BY old_label, new_label
"""

BACKLOG_BATCHES = f"""
WITH {_ENRICHED_CTES},
portions AS (
    SELECT id_resena_sk,
        1 + (row_number() OVER (ORDER BY id_resena_sk) - 1) // ((count(*) OVER () + 3) // 4)
            AS portion
    FROM fact_resenas WHERE sentimiento_etiqueta IS NULL
)
SELECT portion::INT AS round_no, min(id_resena_sk) AS first_sk, max(id_resena_sk) AS last_sk,
    count(*) AS n_resenas,
    count(*) FILTER (sentimiento_etiqueta = 'POS') AS n_pos,
    count(*) FILTER (sentimiento_etiqueta = 'NEU') AS n_neu,
    count(*) FILTER (sentimiento_etiqueta = 'NEG') AS n_neg,
    count(*) FILTER (comentario_procesado IS NULL) AS n_empty
FROM portions JOIN enriched USING (id_resena_sk) GROUP BY portion
"""

FACTS_AFTER_MERGE = f"""
WITH {LATEST_OUTPUTS_CTE}
SELECT id_resena_sk, resena_texto, comentario_procesado, sentimiento_score, sentimiento_etiqueta,
    false AS updated
FROM fact_resenas ANTI JOIN newest USING (id_resena_sk)
UNION ALL BY NAME
SELECT newest.* EXCLUDE (seq), resena_texto, true AS updated
FROM fact_resenas JOIN newest USING (id_resena_sk)
"""
