"""Schema definitions for the feeds, the star schema and the dictionary tables.

Column names are in Spanish, as in the source systems. Timestamps are timezone-naive UTC values.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(14, 2)
SCORE = DecimalType(6, 4)
STAGED_MONEY = DecimalType(18, 2)

# The ten review record fields, in order, mapped to their headers in delimited files.
RECORD_HEADERS = {
    "id_registro": "ID_Registro",
    "id_producto": "ID_Producto",
    "id_usuario": "ID_Usuario",
    "nombre_producto": "Nombre_Producto",
    "categoria": "Categoria",
    "precio": "Precio",
    "fecha_publicacion": "Fecha_Publicacion",
    "rating": "Rating",
    "resena": "Resena",
    "anomaly_type": "_anomaly_type",
}
# The source system spells the review text header with a tilde.
SOURCE_HEADERS = {**RECORD_HEADERS, "resena": "Reseña"}
RECORD_FIELDS = tuple(RECORD_HEADERS)


class SchemaMismatchError(ValueError):
    """Raised when an expected input column is missing or has the wrong type."""


def _optional(
    name: str, data_type: DataType, comment: str | None = None
) -> StructField:
    return StructField(name, data_type, True, {"comment": comment} if comment else None)


def _required(
    name: str, data_type: DataType, comment: str | None = None
) -> StructField:
    return StructField(
        name, data_type, False, {"comment": comment} if comment else None
    )


def _record_fields(**type_overrides: DataType) -> list[StructField]:
    return [_optional(name, type_overrides.get(name, TEXT)) for name in RECORD_FIELDS]


TEXT_RECORD = StructType(_record_fields())

CLEAN_RECORD = StructType(
    [
        *_record_fields(
            precio=DoubleType(), rating=DoubleType(), fecha_publicacion=TIMESTAMP
        ),
        _required("file_id", LONG, "0 for a feed"),
        _required("linea", LONG, "Position in the feed or file that was cleaned"),
    ]
)

RAW_REVIEWS = StructType(
    [
        _required("linea", LONG, "Unique position in the feed; lower is earlier"),
        _required("recibido", TIMESTAMP, "Time of arrival"),
        *_record_fields(),
    ]
)

REVIEW_FILES = StructType(
    [
        _required("file_id", LONG),
        _required("file_name", TEXT),
        _required("contenido", TEXT, "The whole text of one delimited file"),
    ]
)

_FILE_POSITION_FIELDS = [
    _required("file_id", LONG),
    _required("file_name", TEXT),
    _required("linea", LONG, "Position of the record in its file"),
]

INGESTED_RECORDS = StructType([*_FILE_POSITION_FIELDS, *TEXT_RECORD])

MALFORMED_RECORDS = StructType(
    [
        *_FILE_POSITION_FIELDS,
        _required("record", TEXT, "As it was delivered"),
        _required("reason", TEXT),
    ]
)

STAGED_REVIEWS = StructType(
    [
        _required("linea", LONG, "Unique position in file order"),
        _required("lote", INT, "Number of the delivery"),
        *_record_fields(precio=STAGED_MONEY, rating=DecimalType(3, 1)),
    ]
)

DIM_PRODUCTOS = StructType(
    [
        _required("id_producto_sk", LONG, "Surrogate key, given by the load"),
        _required("id_producto_bk", TEXT, "The source's product id"),
        _required("nombre_producto", TEXT),
        _required("categoria", TEXT),
        _optional("precio_base", MONEY, "Median price in the product's first delivery"),
        _required("fecha_carga", TIMESTAMP, "Load time"),
    ]
)

DIM_USUARIOS = StructType(
    [
        _required("id_usuario_sk", LONG, "Surrogate key, given by the load"),
        _required("id_usuario_bk", TEXT, "The source's user id"),
        _required("fecha_carga", TIMESTAMP, "Load time"),
    ]
)

DIM_TIEMPO = StructType(
    [
        _required("id_fecha", LONG, "The day as the number yyyyMMdd"),
        _required("fecha", DateType()),
        _required("anio", INT),
        _required("mes", INT),
        _required("dia", INT),
        _required("nombre_mes", TEXT),
        _required("trimestre", INT),
        _required("dia_semana", INT, "0 is Monday, 6 is Sunday"),
        _required("nombre_dia", TEXT),
        _required("es_fin_semana", INT, "1 on Saturday and Sunday, else 0"),
    ]
)

LOADED_FACTS = StructType(
    [
        _required(
            "id_resena_sk", LONG, "Surrogate key, given by the load in file order"
        ),
        _required("id_registro_bk", TEXT, "The source's review id"),
        _required("id_producto_sk", LONG),
        _required("id_usuario_sk", LONG),
        _optional("id_fecha", LONG, "Day of publication; null if it was unreadable"),
        _optional("precio", MONEY),
        _optional("rating", INT),
        _optional("resena_texto", TEXT, "The original text; no job ever changes it"),
        _optional(
            "anomaly_type", TEXT, "The source's audit label; null for a regular record"
        ),
        _required("fecha_carga", TIMESTAMP, "Load time"),
    ]
)

ENRICHMENT = StructType(
    [
        _optional("comentario_procesado", TEXT, "Content lemmas, separated by blanks"),
        _optional("sentimiento_score", SCORE, "From -1 to 1"),
        _optional("sentimiento_etiqueta", TEXT, "POS, NEU or NEG"),
    ]
)

FACT_RESENAS = StructType([*LOADED_FACTS, *ENRICHMENT])

MODEL_OUTPUTS = StructType(
    [
        _required("seq", LONG, "Order of production; higher is newer"),
        _required("id_resena_sk", LONG),
        *ENRICHMENT,
    ]
)

LEXICON = StructType([_required("term", TEXT), _required("valence", DecimalType(3, 1))])

MODIFIERS = StructType(
    [
        _required("term", TEXT),
        _required("kind", TEXT, "booster or negation"),
        _required(
            "delta", DecimalType(4, 3), "A booster's strength; negative if it dampens"
        ),
    ]
)

LEMMAS = StructType([_required("form", TEXT), _required("lemma", TEXT)])

STOPWORDS = StructType([_required("term", TEXT)])

STAR_TABLES = {
    "fact_resenas": FACT_RESENAS,
    "dim_productos": DIM_PRODUCTOS,
    "dim_usuarios": DIM_USUARIOS,
    "dim_tiempo": DIM_TIEMPO,
}

DICTIONARY_TABLES = {
    "lemmas": LEMMAS,
    "stopwords": STOPWORDS,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
}

TABLES = {
    "raw_reviews": RAW_REVIEWS,
    "review_files": REVIEW_FILES,
    "staged_reviews": STAGED_REVIEWS,
    "model_outputs": MODEL_OUTPUTS,
    **STAR_TABLES,
    **DICTIONARY_TABLES,
}


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, or raise ``SchemaMismatchError`` listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*schema.names)
