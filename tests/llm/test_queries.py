import zlib

import pyarrow.parquet as pq
import pytest

from starsift.llm import queries, queries_sql
from tests.duck import connect
from tests.llm.made_up import collect_by_id, read_sample_column


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_copies, queries_sql.DUPLICATE_GROUPS_SQL),
        (queries.near_copies, queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL),
    ],
    ids=["exact_copies", "near_copies"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    connection = connect(medium_dir)
    connection.register("documents", pq.read_table(f"{medium_dir}/documents.parquet"))
    actual = query(spark, medium_dir).toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    )


def test_shard_rows_include_text_size_and_checksum(spark, small_dir):
    actual = collect_by_id(queries.ring_shards(spark, small_dir))
    encoded_texts = {
        doc_id: text.encode() for doc_id, text in read_sample_column(small_dir).items()
    }
    expected = {
        doc_id: (len(data) + 1, zlib.crc32(data), "rows")
        for doc_id, data in encoded_texts.items()
    }
    assert {doc_id: row[1:4] for doc_id, row in actual.items()} == expected
