"""Writers and readers for CSV exports: clean records, source records and bulk-load files."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starsift.operators.facts import join_dimensions
from starsift.operators.sizing import estimate_size_bytes, repartition_by_keys
from starsift.schemas import CLEAN_RECORD, RECORD_FIELDS, RECORD_HEADERS, SOURCE_HEADERS
from starsift.sources.folders import split_headerless_files
from starsift.sources.tables import StarSchema

NULL_MARKER = "\\N"

# Multiline CSV isn't splittable, so each file is read by one task. Small files keep reads parallel.
MAX_RECORDS_PER_FILE = 250_000
# Other systems may dump a whole table into one file.
MAX_BYTES_PER_TASK = 256 * 2**20

_CLEAN_HEADERS = {**RECORD_HEADERS, "file_id": "Archivo", "linea": "Linea"}

# Escape quotes by doubling, treat backslashes as literals and preserve whitespace.
_LOSSLESS_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which makes the reader drop NUL characters next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
}
_CLEAN_CSV_OPTIONS = {
    **_LOSSLESS_CSV_OPTIONS,
    "sep": ";",
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_SOURCE_CSV_OPTIONS = {**_LOSSLESS_CSV_OPTIONS, "header": True, "emptyValue": ""}
_BULK_CSV_OPTIONS = {
    **_LOSSLESS_CSV_OPTIONS,
    "nullValue": NULL_MARKER,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_clean_records(
    records: DataFrame, folder: str, separately: bool = False
) -> None:
    """Write semicolon-separated files with the delivery header to a new folder.

    The trailing lineage columns ``Archivo`` and ``Linea`` hold each record's source file and
    position, so part files can be sized independently of the input. With ``separately``, each input
    file gets a ``file_id=<id>`` partition with one part file (several if large) in original order.
    """
    partition_columns = ["file_id"] if separately else []
    if separately:
        with_part_number = records.withColumn(
            "part", F.floor(F.col("linea") / MAX_RECORDS_PER_FILE)
        )
        records = repartition_by_keys(
            with_part_number, "file_id", "part"
        ).sortWithinPartitions("file_id", "linea")
    output_columns = [
        F.col(name).alias(header) for name, header in _CLEAN_HEADERS.items()
    ]
    records.select(*output_columns, *partition_columns).write.options(
        **_CLEAN_CSV_OPTIONS
    ).partitionBy(*partition_columns).csv(folder)


def write_spreadsheet_csv(
    records: DataFrame, folder: str, order: Sequence[str]
) -> None:
    """Write spreadsheet-compatible CSV with a BOM, semicolons and only the ten record fields.

    Reading the files in filename order yields the records sorted by ``order``.
    """
    first_header, *other_headers = RECORD_HEADERS.values()
    sorted_records = records.repartitionByRange(*order).sortWithinPartitions(*order)
    output_df = sorted_records.select(*RECORD_FIELDS).toDF(
        f"\N{BYTE ORDER MARK}{first_header}", *other_headers
    )
    output_df.write.options(**_CLEAN_CSV_OPTIONS).csv(folder)


def has_lineage_columns(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder's files have the lineage columns added by ``write_clean_records``."""
    header = spark.read.text(folder, recursiveFileLookup=True).first()
    return bool(header) and header.value == ";".join(_CLEAN_HEADERS.values())


def read_clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_clean_records``. Records from a feed have ``file_id`` 0."""
    schema = StructType(
        [StructField(_CLEAN_HEADERS[f.name], f.dataType) for f in CLEAN_RECORD]
    )
    # A null marker that never occurs keeps quoted empty strings distinct from empty fields.
    options = {
        **_CLEAN_CSV_OPTIONS,
        "nullValue": uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    reader = spark.read.schema(schema).options(**options, recursiveFileLookup=True)
    return reader.csv(folder).toDF(*CLEAN_RECORD.names)


def to_source_records(star: StarSchema) -> DataFrame:
    """Convert facts with a matching product and user to the source's all-string record layout."""
    reviews = join_dimensions(
        star,
        "id_registro_bk",
        "id_producto_bk",
        "id_usuario_bk",
        "nombre_producto",
        "categoria",
        "precio",
        "fecha",
        "rating",
        "resena_texto",
        "anomaly_type",
        required=["id_producto_sk", "id_usuario_sk"],
    )
    return reviews.toDF(*RECORD_FIELDS).select(
        *(F.col(f).cast("string") for f in RECORD_FIELDS)
    )


def write_source_records(records: DataFrame, folder: str) -> None:
    """Write CSV in the source system's format, where nulls and empty strings look the same."""
    output_df = records.select(*RECORD_FIELDS).toDF(*SOURCE_HEADERS.values())
    output_df.write.options(**_SOURCE_CSV_OPTIONS).csv(folder)


def read_source_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_source_records``. Only empty fields are read as null."""
    schema = ", ".join(f"`{header}` string" for header in SOURCE_HEADERS.values())
    reader = spark.read.schema(schema).options(
        **_SOURCE_CSV_OPTIONS, enforceSchema=False
    )
    return reader.csv(folder).toDF(*RECORD_FIELDS)


def write_bulk_text(df: DataFrame, folder: str) -> None:
    """Write headerless CSV with a null marker, as used by a database's ``COPY ... CSV``."""
    df.write.options(**_BULK_CSV_OPTIONS).csv(folder)


def read_bulk_text(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read bulk-load CSV with the given schema. Any invalid value fails the entire read.

    Files larger than ``MAX_BYTES_PER_TASK`` are first split into records in parallel. Spark's CSV
    parser parses the fields in both cases.
    """
    options = {**_BULK_CSV_OPTIONS, "mode": "FAILFAST", "recursiveFileLookup": True}
    df = spark.read.schema(schema).options(**options).csv(folder)
    is_small_file = F.col("_metadata.file_size") <= MAX_BYTES_PER_TASK
    if (
        estimate_size_bytes(df) <= MAX_BYTES_PER_TASK
        or df.filter(~is_small_file).isEmpty()
    ):
        return df
    large_file_records = split_headerless_files(spark, folder, ",", MAX_BYTES_PER_TASK)
    parsed = F.from_csv("record", schema.toDDL(), options)
    return df.filter(is_small_file).unionByName(
        large_file_records.select(F.inline(F.array(parsed)))
    )
