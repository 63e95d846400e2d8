"""Tests that jobs handle empty input and an empty warehouse."""

import pyarrow.parquet as pq
import pytest

from starsift.queries import enrichment, learning, loading, streams, whole_run
from starsift.schemas import TABLES
from starsift.sources.tables import table_path


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        empty_table = pq.read_schema(table_path(small_dir, name)).empty_table()
        pq.write_table(empty_table, table_path(output_dir, name))
    return output_dir


@pytest.mark.parametrize(
    "query",
    [
        whole_run.reviews_end_to_end,
        loading.load_cleaned_files,
        loading.load_deliveries_in_order,
        enrichment.enrich_resume_until_done,
        enrichment.review_term_counts,
        streams.stream_review_files,
        streams.stream_dedupe_review_ids,
        streams.stream_load_star,
        learning.topic_sentiment_by_category,
        learning.learn_sentiment_model,
        learning.learn_anomaly_types,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_empty_star_schema_passes_all_constraint_checks(spark, empty_dir):
    checks = loading.audit_star_constraints(spark, empty_dir).collect()
    assert [(check.rows_checked, check.violations) for check in checks] == [(0, 0)] * 14
