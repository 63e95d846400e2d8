"""Helpers for small test corpora. All words and texts are synthetic."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.llm.brute_force import Texts


def make_documents_df(
    spark: SparkSession, texts: Texts, id_column: str = "doc_id"
) -> DataFrame:
    columns = pa.array(texts.keys(), pa.int64()), pa.array(texts.values(), pa.string())
    return spark.createDataFrame(pa.table(list(columns), [id_column, "text"]))


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def read_sample_column(
    data_dir: str, column: str = "text", table: str = "documents"
) -> dict:
    """Read a column of a sample table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


class TextGenerator(random.Random):
    """Generates random text from a fixed vocabulary."""

    def __init__(
        self, seed: int = 0, alphabet: str = string.ascii_lowercase, size: int = 2_000
    ):
        super().__init__(seed)
        lengths = (self.randint(2, 9) for _ in range(size))
        self.vocabulary = [
            "".join(self.choices(alphabet, k=length)) for length in lengths
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.choices(self.vocabulary, k=num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Apply ``num_edits`` random word substitutions, insertions or deletions to ``text``."""
        words = text.split()
        for _ in range(num_edits):
            pos, (num_removed, num_added) = self.randrange(len(words)), self.choice(
                [(1, 1), (0, 1), (1, 0)]
            )
            words[pos : pos + num_removed] = self.choices(self.vocabulary, k=num_added)
        return " ".join(words)
