"""Parse delivered review files using each file's own CSV dialect and header.

Spark's CSV reader applies one separator and one column order to all files in a read, and doesn't
report a record's field count. Deliveries vary in all three, so they are read as text and split
into records and fields with column expressions, in the JVM and without a shuffle.

The separator is ``;`` if the header contains one, otherwise ``,``. Quoted fields may contain
separators, line breaks and doubled quotes. A quote inside an unquoted field, or one that is never
closed, is treated as a literal character. Lines end in LF or CRLF, and empty lines are skipped.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starsift.functions.text import trim
from starsift.schemas import RECORD_FIELDS, RECORD_HEADERS, SOURCE_HEADERS, TEXT_RECORD

# Strings that spreadsheets and data tools use for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "None",
    "NULL",
    "null",
)

# File-level metadata needed to parse each record.
LAYOUT_COLUMNS = ("separator", "header", "n_columns", "places")

_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_QUOTED = rf'(?:{_OPEN_QUOTE}")?+'
_HEADER_HAS_SEMICOLON = r'\A(?:\r?\n)*+(?:[^";\n]++|"[^";]*+"?+)*+;'


def _record_pattern(separator: str) -> str:
    field_regex = rf"{_QUOTED}(?:[^{separator}\r\n]++|\r(?!\n))*+"
    return rf"(?!\r?\n|\z)({field_regex}(?:{separator}{field_regex})*+)"


def _field_pattern(separator: str) -> str:
    return rf"({_QUOTED}[^{separator}]*+){separator}"


def _unclosed_quote_pattern(separator: str) -> str:
    field_regex = rf'(?:{_OPEN_QUOTE}"|(?!"))[^{separator}]*+'
    return rf"\A(?:{field_regex}{separator})*+{_OPEN_QUOTE}\z"


def _pattern_for_separator(build_pattern: Callable[[str], str]) -> Column:
    return F.when(F.col("separator") == ";", build_pattern(";")).otherwise(
        build_pattern(",")
    )


def _extract_matches(text: Column, build_pattern: Callable[[str], str]) -> Column:
    return F.regexp_extract_all(text, _pattern_for_separator(build_pattern), 1)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether the line ends inside a quoted field, using the row's ``separator``."""
    from_field_start = F.concat(F.lit('"'), line) if starts_in_quotes else line
    has_unclosed_quote = F.rlike(
        from_field_start, _pattern_for_separator(_unclosed_quote_pattern)
    )
    return F.when(line.contains('"'), has_unclosed_quote).otherwise(starts_in_quotes)


def can_close_quotes(line: Column) -> Column:
    """Return whether the line contains a quote that isn't escaped by doubling."""
    return line.contains('"') & line.rlike('(?<!")(?:"")*+"')


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"')
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    parsed_fields = F.transform(
        _extract_matches(F.concat(record, "separator"), _field_pattern), unquote
    )
    return F.when(record.contains('"'), parsed_fields).otherwise(
        F.split(record, F.col("separator"))
    )


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that spreadsheets add."""
    return F.ltrim(text, F.lit("\N{BYTE ORDER MARK}"))


def detect_separator(text: Column) -> Column:
    """Detect a file's separator from the header at the start of ``text``."""
    return F.when(text.rlike(_HEADER_HAS_SEMICOLON), ";").otherwise(",")


def parse_headers(files: DataFrame, header_line: Column) -> DataFrame:
    """Parse each file's header using its ``separator``.

    Adds ``header`` (the trimmed column names), ``n_columns`` (their count) and ``places`` (the
    header index of each of the ten record fields, or -1 if missing).
    """

    def normalize_name(field: Column) -> Column:
        name = trim(field)
        return F.when(
            name == SOURCE_HEADERS["resena"], RECORD_HEADERS["resena"]
        ).otherwise(name)

    header = F.col("header")
    expected_names = F.lit(list(RECORD_HEADERS.values()))
    field_indices = F.transform(
        expected_names, lambda name: F.array_position(header, name).cast("int") - 1
    )
    with_header = files.withColumn(
        "header", F.transform(_split_fields(header_line), normalize_name)
    )
    return with_header.withColumns(
        {"n_columns": F.array_size(header), "places": field_indices}
    )


def split_records(files: DataFrame) -> DataFrame:
    """Split each file's ``contenido`` into one row per unparsed ``record``.

    Rows keep the file's other columns and gain its ``LAYOUT_COLUMNS`` and their position ``linea``.
    A file without records produces one row with a null ``record``.
    """
    text, lines = F.col("contenido"), F.col("lines")
    passthrough_columns = [
        *(name for name in files.columns if name != "contenido"),
        *LAYOUT_COLUMNS,
    ]
    with_lines = (
        files.withColumn("contenido", strip_byte_order_mark(text))
        .withColumn("separator", detect_separator(text))
        .withColumn("lines", _extract_matches(text, _record_pattern))
    )
    return (
        parse_headers(with_lines, F.get(lines, 0))
        .select(*passthrough_columns, F.slice(lines, 2, F.size(lines)).alias("lines"))
        .select(
            *passthrough_columns, F.posexplode_outer(lines).alias("linea", "record")
        )
        .withColumn("linea", F.col("linea").cast("long") + 1)
    )


def parse_records(records: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Parse the output of ``split_records`` into the ten record fields, all as strings.

    Fields are mapped by header name. Unnamed and unknown columns are dropped; missing columns and
    the trailing fields of short records are null. Records with more fields than the header can't
    be mapped, and only these keep their raw text, in ``malformed``. With ``keep_empty_files``, a
    file without records produces one row with a null ``linea``.
    """
    fields = F.col("fields")
    null_markers = F.lit(list(NULL_MARKERS))

    def extract_field(index: int, schema_field: StructField) -> Column:
        value = F.get(fields, F.col("places")[index]).cast(schema_field.dataType)
        return F.when(~F.array_contains(null_markers, value), value).alias(
            schema_field.name
        )

    passthrough_columns = [
        name for name in records.columns if name not in (*LAYOUT_COLUMNS, "record")
    ]
    return (
        records.filter(F.col("record").isNotNull() | keep_empty_files)
        .withColumn("linea", F.when(F.col("record").isNotNull(), F.col("linea")))
        .withColumn("fields", _split_fields(F.col("record")))
        .select(
            *passthrough_columns,
            *(
                extract_field(index, schema_field)
                for index, schema_field in enumerate(TEXT_RECORD)
            ),
            F.when(F.size(fields) > F.col("n_columns"), F.col("record")).alias(
                "malformed"
            ),
        )
    )


def well_formed(parsed: DataFrame) -> DataFrame:
    """Return the parsed records, excluding malformed records and empty-file placeholders."""
    return parsed.filter("malformed IS NULL AND linea IS NOT NULL").drop("malformed")


def get_malformed_records(parsed: DataFrame) -> DataFrame:
    """Return malformed records to quarantine, with their position, raw text and ``reason``."""
    return (
        parsed.filter(F.col("malformed").isNotNull())
        .drop(*RECORD_FIELDS)
        .withColumnRenamed("malformed", "record")
        .withColumn("reason", F.lit("too_many_fields"))
    )


def profile_files(records: DataFrame) -> DataFrame:
    """Profile ``split_records`` output per file: dialect, header issues and short/long records."""
    header = F.coalesce("header", F.array().cast("array<string>"))
    unnamed_columns = F.filter(
        header, lambda name: (name == "") | name.startswith("Unnamed")
    )
    missing_columns = F.array_except(F.lit(list(RECORD_HEADERS.values())), header)
    field_count_diff = F.array_size(_split_fields(F.col("record"))) - F.size(header)
    return (
        records.withColumn("surplus", field_count_diff)
        .groupBy("file_id", "file_name", "separator", "header")
        .agg(
            F.count("record").alias("n_records"),
            F.count_if(F.col("surplus") < 0).alias("n_short"),
            F.count_if(F.col("surplus") > 0).alias("n_long"),
        )
        .select(
            "file_id",
            "file_name",
            F.when(F.col("header").isNotNull(), F.col("separator")).alias("separator"),
            F.size(header).alias("n_columns"),
            F.size(unnamed_columns).alias("n_unnamed"),
            F.size(missing_columns).alias("n_absent"),
            "n_records",
            "n_short",
            "n_long",
        )
    )
