"""Build a copy of the small dataset with additional edge-case rows and skewed keys.

All IDs, texts and corrupted values in this module are synthetic test data.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import cycle, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starsift.schemas import RECORD_FIELDS, RECORD_HEADERS, TABLES
from starsift.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\xa0\t\N{EM SPACE}\n",
    "de la que",
    "\\N",
    "NA",
    '"',
    '""',
    ' "citado", con; separadores\\ y \\" barras \\',
    "una\r\nlínea\rmás\n",
    "#empieza con almohadilla",
    "\N{BYTE ORDER MARK}marca al inicio",
    "@José #año http://x.example ¡ok! (a)",
    "xhttp://a.example/b http @userhttp://c.example #@d @#e HTTP://f.example",
    "sin\N{COMBINING ACUTE ACCENT}tesis m² ½ a_b ٣٤٥ 好好好 \U0001d400\U0001d401\U0001d402",
    "uno\x1cdos\x85tres\N{LINE SEPARATOR}cuatro\N{ZERO WIDTH SPACE}cinco\N{OGHAM SPACE MARK}seis",
    "😀😀 bueno😀 :) :( :-) ...bueno... «malo» ¿¿bueno?? (no) bueno no, bueno",
    "BUENO MALO EXCELENTE",
    "BUENO 123",
    "no es MUY bueno, PERO realmente muy poco EXCELENTE pero malo!!!!!",
    "no no no bueno ni nunca tan malo ???",
    "bien bien bueno ????",
    "bueno " * 3_000 + "pero MALO",
]

# All strings of up to four characters that have special meaning to a CSV parser.
ADVERSARIAL_TEXTS = [
    "".join(characters)
    for length in range(5)
    for characters in product('",;\n\r\0 #N\N{REVERSE SOLIDUS}', repeat=length)
]

EDGE_CASE_NUMBERS = [
    *(
        " 5 ",
        "+5.0",
        ".5",
        "5.",
        "1e3",
        "1E-2",
        "4.5",
        "5.01",
        "0",
        "-0",
        "-0.0",
        "-0.01",
        "2.675",
    ),
    *(
        "5d",
        "5f",
        "1,000",
        "$ 5",
        "inf",
        "-Infinity",
        "NaN",
        "",
        ".",
        "e3",
        "1e",
        "0x10",
        "1_0",
    ),
    *(
        "\t5",
        "5\n",
        "٥",
        "--5",
        "1e999",
        "1e-999",
        "999999999999.995",
        "3000000000",
        None,
    ),
]

EDGE_CASE_DATES = [
    *(
        "1/2/2023",
        "01/02/2023",
        "29/2/2024",
        "29/2/2023",
        "31/02/2023",
        "1/13/2023",
        "0/1/2023",
    ),
    *(
        "31/12/1999",
        "1/1/2000",
        "1/1/2025",
        "2/1/2025",
        "1/2/23",
        "1/2/2023 ",
        " 1/2/2023",
    ),
    *(
        "1/2/2023\n",
        "1/2/2023 10:00",
        "1/2/02023",
        "10/10/1582",
        "1/1/0001",
        "31/12/9999",
    ),
    *(
        "2023-01-05",
        "2023-1-5",
        "2023-02-30",
        "1582-10-10",
        "0001-01-01",
        "9999-12-31",
        "",
        None,
    ),
    *(
        "2023-09-03 00:30:00",
        "2023-01-05T23:59:59",
        "2023-01-05 24:00:00",
        "2023-01-05 10:00",
    ),
    *(
        "2023-01-05 10:00:60",
        "2023-01-05T10:00:00Z",
        "2023-01-05 10:00:00.5",
        "2023-01-05\n",
    ),
]

EDGE_CASE_IDS = [
    *(
        None,
        "",
        " ",
        "nan",
        " None\t",
        "NaN",
        "NAN",
        "null",
        "a b",
        "\x1cID",
        "id",
        "ID",
    ),
    *(
        "\xa0ID\N{IDEOGRAPHIC SPACE}",
        "\x85ID\N{NARROW NO-BREAK SPACE}\n",
        "\N{EN QUAD}ID\v",
    ),
    *("ñ" * 20, "😀" * 20, "x" * 21, " " + "x" * 20 + " "),
]

HEADER = ";".join(RECORD_HEADERS.values())
RECORD = "F-1;PROD-F;USR-F;Olla;Cocina;100;1/2/2023;4;buena;"

EDGE_CASE_FILES = [
    "",
    "\N{BYTE ORDER MARK}",
    "\r\n\n",
    HEADER,
    f"\N{BYTE ORDER MARK}{HEADER}\r\n\r\n{RECORD}\r\n{RECORD}\r\n",
    f"\n\n{HEADER}\n{RECORD};extra\nF-2;PROD-F\n \n;;;;;;;;;\n{RECORD}",
    f'{HEADER}\nF-3;P;U;"a;""b""";C;NA;"N/A";"";"dos\r\nlíneas\n\n";" nan"\n',
    f'{HEADER}\nF-4;P;U;"a\N{REVERSE SOLIDUS}";C;1;;;b\N{REVERSE SOLIDUS};""""',
    ' Reseña ,Unnamed: 1,ID_Registro,,Resena,"Precio",precio\n"x, y;",z,F-5,,second,7,8\n',
    "ID_Registro\nF-6\nF-7,too long\n",
]

_BASE_REVIEW = dict(
    zip(RECORD_FIELDS, ["ODD", "PROD-ODD", "USR-ODD", "Olla", "Cocina"])
)
_START_TIME = datetime(2023, 9, 1)


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy every table from ``source_dir`` to ``output_dir``, appending any edge-case rows."""
    edge_case_rows = {
        "raw_reviews": _raw_reviews(),
        "review_files": _review_files(),
        "staged_reviews": _staged_reviews(),
        "fact_resenas": _facts(),
        "dim_productos": _products(),
        "model_outputs": _model_outputs(),
    }
    for name in TABLES:
        table = pq.read_table(table_path(source_dir, name))
        edge_cases = pa.Table.from_pylist(edge_case_rows.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), table_path(str(output_dir), name)
        )


def _raw_reviews() -> list[dict]:
    overrides = [
        *({"precio": text, "rating": text} for text in EDGE_CASE_NUMBERS),
        *({"fecha_publicacion": text} for text in EDGE_CASE_DATES),
        *(
            {"resena": text, "id_registro": f"TEXT-{n}"}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *({"id_registro": text} for text in EDGE_CASE_IDS),
        *(
            {"categoria": name, "precio": price}
            for name in (None, "")
            for price in ("7", None)
        ),
        dict.fromkeys(RECORD_FIELDS),
        *[{"id_registro": "FLOOD", "categoria": "Sin precios", "precio": "-1"}] * 400,
    ]
    return [
        {
            **_BASE_REVIEW,
            **override,
            "linea": -n,
            "recibido": _START_TIME + timedelta(hours=12) * (n // 2),
        }
        for n, override in enumerate(overrides, start=1)
    ]


def _review_files() -> list[dict]:
    def quote_field(text: str | None) -> str:
        return '"' + (text or "").replace('"', '""') + '"'

    values = zip(cycle(EDGE_CASE_NUMBERS), EDGE_CASE_DATES, cycle(EDGE_CASE_TEXTS))
    records = [
        f"V-{n};PROD-V;USR-V;Olla;Cocina;"
        + ";".join(map(quote_field, (price, date, price, text)))
        for n, (price, date, text) in enumerate(values)
    ]
    return [
        {"file_id": -n, "file_name": "odd.csv", "contenido": text}
        for n, text in enumerate(
            [*EDGE_CASE_FILES, "\n".join([HEADER, *records])], start=1
        )
    ]


def _staged_reviews() -> list[dict]:
    prices = (
        "999999999999.99",
        "1000000000000.00",
        "-1000000000000.00",
        "-999999999999.99",
    )
    overrides = [
        *({field: text} for field in RECORD_FIELDS[:3] for text in EDGE_CASE_IDS),
        *({"fecha_publicacion": text} for text in EDGE_CASE_DATES),
        *({"resena": text} for text in EDGE_CASE_TEXTS),
        *({"precio": Decimal(price)} for price in prices),
        *(
            {"id_producto": "HALF", "precio": Decimal(price)}
            for price in ("-0.01", "-0.02")
        ),
        *({"rating": Decimal(rating)} for rating in ("2.5", "-0.5", "4.4", "99.9")),
        *({"nombre_producto": name} for name in (None, "", "é" * 200, "é" * 201)),
        *({"categoria": name} for name in (None, "", "c" * 80, "c" * 81)),
        *({"anomaly_type": label} for label in ("", "a" * 40, "a" * 41)),
        *[{"id_registro": "FLOOD"}] * 100,
        *(
            {"id_producto": "HOT", "id_usuario": "HOT", "precio": Decimal(n)}
            for n in range(200)
        ),
    ]
    return [
        {
            **_BASE_REVIEW,
            "id_registro": f"O-{n}",
            **override,
            "linea": 2**62 - 9**9 * n,
            "lote": 1 + n % 3,
        }
        for n, override in enumerate(overrides)
    ]


def _products() -> list[dict]:
    return [
        {
            "id_producto_sk": -n,
            "id_producto_bk": f"STORED-{n}",
            "nombre_producto": name,
            "categoria": category,
            "fecha_carga": _START_TIME,
        }
        for n, (name, category) in enumerate(
            [("", ""), ("NA", "cocina"), (" ", "Cocina ")], 1
        )
    ]


def _facts() -> list[dict]:
    scores = ("0.0500", "0.0499", "-0.0499", "-0.0500")
    overrides = [
        *({"resena_texto": text} for text in EDGE_CASE_TEXTS),
        *(
            {"comentario_procesado": text}
            for text in ("", " ", " a  b\ta b ", "a " * 50) * 5
        ),
        *(
            {"sentimiento_score": Decimal(score), "sentimiento_etiqueta": "NEU"}
            for score in scores
        ),
        *({"sentimiento_etiqueta": label} for label in ("pos", "", "NEG")),
        *({"anomaly_type": label} for label in ("", "\\N", " x")),
        *(
            {"id_producto_sk": key, "sentimiento_etiqueta": "NEG"}
            for key in (-2, -3, -99)
        ),
        *({"id_usuario_sk": -99}, {"id_fecha": -99}, {"id_fecha": None}),
        *(
            {"rating": rating, "precio": Decimal("-0.50")}
            for rating in (None, -1, 2**31 - 1)
        ),
        *({"precio": Decimal(n), "resena_texto": "muy buena"} for n in range(250)),
    ]
    defaults = {
        "id_producto_sk": -1,
        "id_usuario_sk": 1,
        "id_fecha": 20230903,
        "rating": 5,
    }
    load_time = datetime(2023, 9, 3, 0, 30, 0, 123456)
    return [
        {
            **defaults,
            **override,
            "id_resena_sk": -n,
            "id_registro_bk": f"S-{n}",
            "fecha_carga": load_time,
        }
        for n, override in enumerate(overrides, start=1)
    ]


def _model_outputs() -> list[dict]:
    outputs = [(-1, ""), (-2, None), (-3, " "), (-(10**6), "sin hecho")]
    outputs += [(-4, f"versión {n}") for n in range(50)]
    sentiment = {"sentimiento_score": Decimal("0.9"), "sentimiento_etiqueta": "NEG"}
    return 2 * [
        {"seq": -n, "id_resena_sk": key, "comentario_procesado": text, **sentiment}
        for n, (key, text) in enumerate(outputs, start=1)
    ]


def make_csv_with_bare_quotes(count: int) -> str:
    """Return a 60-record CSV where ``count`` (0-2) have a bare quote in an unquoted field."""
    names = [
        'TV 55" LED' if n in (7, 44)[:count] else '"Olla;\n\ngrande"' for n in range(60)
    ]
    return "\n\n".join([HEADER, *(RECORD.replace("Olla", name) for name in names)])
