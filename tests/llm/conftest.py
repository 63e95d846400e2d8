import os

import pytest

from tests.llm.made_up import TextGenerator

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "block shard slot score count label size start row unwanted_id kept a.b".split()
)


@pytest.fixture(autouse=True)
def few_partitions(request):
    if "spark" in request.fixturenames:
        request.getfixturevalue("settings")("spark.sql.shuffle.partitions", "3")


@pytest.fixture(scope="session")
def odd_texts() -> dict:
    """Expected text by id for ``odd_docs``, after dropping null ids and deduplicating by id."""
    generator = TextGenerator(7)
    typical_text = generator.text(60)
    long_text = generator.text(50_000)
    texts = [
        None,
        "",
        " \t\r\n",
        "12 + 34",
        "one",
        typical_text,
        typical_text,
        long_text,
        long_text,
        "ñu 漢字 🙂\x00 end",
    ]
    return {**dict(enumerate(texts)), -5: "z greater", 2**62: generator.text(30)}


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts, tmp_path_factory):
    """Edge-case documents.

    Covers null, empty, long and duplicate texts, null ids and languages, duplicate ids, and
    conflicting column names.
    """
    rows = [
        *odd_texts.items(),
        (5, odd_texts[5]),
        (-5, "a lesser"),
        (-5, None),
        (None, "no id"),
    ]
    rows = [
        (*row, None if row[0] == 4 else "en", *[None] * len(CONFLICTING_COLUMNS))
        for row in rows
    ]
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    path = str(tmp_path_factory.mktemp("odd_docs") / "documents.parquet")
    docs = spark.createDataFrame(
        rows, f"doc_id long, text string, lang string, {extra_schema}"
    )
    docs.coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id = 404")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
