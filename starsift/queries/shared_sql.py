"""DuckDB SQL fragments that the other ``*_sql`` modules use to build their reference queries.

The queries favour readability over speed and share no code with the Spark jobs, so the tests can
compare two independent implementations.
"""

# Body of a regex character class that matches Unicode whitespace.
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"

FIELDS = """id_registro, id_producto, id_usuario, nombre_producto, categoria,
    precio, fecha_publicacion, rating, resena, anomaly_type"""

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def number(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite double, or null if invalid."""
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{NUMBER_PATTERN}') AND isfinite({value}), {value}, NULL)"


def day_first_date(expr: str) -> str:
    """Build SQL that parses ``expr`` as a d/M/yyyy date, or null if invalid."""
    matches_format = f"regexp_full_match({expr}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')"
    return f"if({matches_format}, try_strptime({expr}, '%d/%m/%Y')::DATE, NULL)"


def iso_timestamp(
    expr: str, time: str = "([ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2})?"
) -> str:
    """Build SQL that parses ``expr`` as yyyy-MM-dd with an optional time, or null if invalid."""
    matches_format = (
        f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{time}')"
    )
    return f"if({matches_format}, TRY_CAST({expr} AS TIMESTAMP), NULL)"


def any_date(expr: str) -> str:
    """Build SQL that parses ``expr`` as a d/M/yyyy or yyyy-MM-dd date, or null if invalid."""
    return f"coalesce({day_first_date(expr)}, {iso_timestamp(expr, time='')}::DATE)"


def trimmed(expr: str) -> str:
    """Build SQL that strips leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def business_key(expr: str) -> str:
    """Build SQL that trims an id and converts empty or placeholder values to null."""
    return f"if({trimmed(expr)} IN ('', 'nan', 'None', 'NaN'), NULL, {trimmed(expr)})"


def ratio(total: str, count: str, precision: int, scale: int) -> str:
    """Build SQL for decimal ``total / count``, rounded half away from zero using integer math."""
    numerator = f"(abs({total})::DECIMAL(30, 4) * 10000)::HUGEINT * {10**scale}"
    denominator = f"nullif({count}, 0)::HUGEINT * 10000"
    unscaled = (
        f"sign({total}) * ((2 * {numerator} + {denominator}) // (2 * {denominator}))"
    )
    return f"(({unscaled})::DECIMAL(30, 0) * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def mean(column: str, precision: int, scale: int) -> str:
    """Build a SQL aggregate for the exactly rounded mean of ``column``."""
    return ratio(f"sum({column})", f"count({column})", precision, scale)


def percentage(part: str, total: str) -> str:
    """Build SQL for ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return ratio(f"100 * {part}", total, 5, 2)


MEAN_RATING = mean("rating", 12, 2)
MEAN_PRICE = mean("precio", 14, 0)
MEAN_SCORE = mean("sentimiento_score", 6, 4)
MEDIAN_PRICE = "round(median(precio::DECIMAL(24, 3)), 2)::DECIMAL(14, 2)"
