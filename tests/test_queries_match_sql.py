"""Tests that compare every query expressible in SQL with its reference SQL statement."""

import pytest

from starsift.queries import (
    admission,
    admission_sql,
    cleaning,
    cleaning_sql,
    enrichment,
    enrichment_sql,
    files,
    files_sql,
    loading,
    loading_sql,
    reporting,
    reporting_sql,
    streams,
    streams_sql,
    whole_run,
    whole_run_sql,
)
from tests.duck import assert_matches_sql

STATEMENTS = {
    cleaning.clean_reviews: cleaning_sql.CLEAN_REVIEWS,
    cleaning.parse_review_fields: cleaning_sql.PARSED_FIELDS,
    cleaning.find_repeated_reviews: cleaning_sql.DUPLICATE_REVIEWS,
    cleaning.cleaning_rule_counts: cleaning_sql.RULE_COUNTS,
    cleaning.null_profile: cleaning_sql.NULL_PROFILE,
    cleaning.imputation_values: cleaning_sql.IMPUTATION_VALUES,
    cleaning.imputation_effect_by_category: cleaning_sql.IMPUTATION_EFFECT,
    cleaning.flag_anomalies: cleaning_sql.FLAGGED_ANOMALIES,
    cleaning.anomaly_label_audit: cleaning_sql.LABEL_AUDIT,
    files.read_review_files: files_sql.FILE_RECORDS,
    files.profile_review_files: files_sql.FILE_PROFILES,
    files.clean_review_files: files_sql.CLEAN_FILE_RECORDS,
    files.export_source_records: files_sql.SOURCE_RECORDS,
    files.bulk_copy_facts: files_sql.BULK_COPIED_FACTS,
    admission.standardize_loader_input: admission_sql.STANDARDIZED_INPUT,
    admission.reject_unloadable_reviews: admission_sql.REJECTED_REVIEWS,
    admission.check_column_constraints: admission_sql.CONSTRAINT_VIOLATIONS,
    admission.allocate_review_keys: admission_sql.ALLOCATED_KEYS,
    admission.resolve_fact_keys: admission_sql.RESOLVED_KEYS,
    admission.orphan_reviews: admission_sql.FIRST_ORPHANS,
    admission.duplicate_review_keys: admission_sql.DUPLICATE_KEYS,
    admission.load_reconciliation: admission_sql.RECONCILIATION,
    admission.product_attribute_conflicts: admission_sql.ATTRIBUTE_CONFLICTS,
    loading.load_star_schema: loading_sql.ADDED_FACTS,
    loading.load_review_files: loading_sql.FACTS_ADDED_FROM_FILES,
    loading.load_cleaned_files: loading_sql.FACTS_ADDED_FROM_CLEANED_FILES,
    loading.load_and_validate: loading_sql.POST_LOAD_REPORTS,
    loading.load_restart_after_stop: loading_sql.ROWS_PER_RUN,
    loading.load_deliveries_in_order: loading_sql.BACKFILLED_PRODUCTS,
    loading.upsert_dim_tiempo: loading_sql.NEW_DATES,
    loading.upsert_dim_productos: loading_sql.EXTENDED_PRODUCTS,
    loading.upsert_dim_usuarios: loading_sql.EXTENDED_USERS,
    loading.audit_star_constraints: loading_sql.STAR_AUDIT,
    loading.delete_unreferenced_members: loading_sql.UNUSED_MEMBERS,
    enrichment.strip_text_noise: enrichment_sql.CLEANED_TEXTS,
    enrichment.lemmatize_reviews: enrichment_sql.LEMMATIZED_REVIEWS,
    enrichment.score_sentiment: enrichment_sql.SENTIMENT_SCORES,
    enrichment.lexicon_gaps: enrichment_sql.LEXICON_GAPS,
    enrichment.category_vocabulary: enrichment_sql.CATEGORY_VOCABULARY,
    enrichment.review_term_counts: enrichment_sql.REVIEW_TERM_COUNTS,
    enrichment.enrich_pending_reviews: enrichment_sql.FACTS_AFTER_ENRICHMENT,
    enrichment.enrich_first_pending: enrichment_sql.FIRST_PENDING_ENRICHED,
    enrichment.reprocess_all_reviews: enrichment_sql.LABEL_TRANSITIONS,
    enrichment.enrich_resume_until_done: enrichment_sql.BACKLOG_BATCHES,
    enrichment.merge_model_outputs: enrichment_sql.FACTS_AFTER_MERGE,
    whole_run.reviews_end_to_end: whole_run_sql.OVERVIEW_OF_RAW_REVIEWS,
    reporting.total_reviews: reporting_sql.TOTAL_REVIEWS,
    reporting.reviews_by_category: reporting_sql.REVIEWS_BY_CATEGORY,
    reporting.top_rated_products: reporting_sql.TOP_RATED_PRODUCTS,
    reporting.anomaly_counts: reporting_sql.ANOMALY_COUNTS,
    reporting.reviews_by_year: reporting_sql.REVIEWS_BY_YEAR,
    reporting.reviews_by_month: reporting_sql.REVIEWS_BY_MONTH,
    reporting.reviews_by_quarter_and_weekday: reporting_sql.REVIEWS_BY_QUARTER_AND_WEEKDAY,
    reporting.base_price_drift: reporting_sql.BASE_PRICE_DRIFT,
    reporting.dashboard_kpis: reporting_sql.DASHBOARD_KPIS,
    reporting.category_overview: reporting_sql.CATEGORY_OVERVIEW,
    reporting.dashboard_refresh: reporting_sql.DASHBOARD_MEASURES,
    reporting.flatten_star: reporting_sql.WIDE_REVIEWS,
    reporting.sentiment_distribution: reporting_sql.SENTIMENT_DISTRIBUTION,
    reporting.sentiment_by_category: reporting_sql.SENTIMENT_BY_CATEGORY,
    reporting.sentiment_vs_rating: reporting_sql.SENTIMENT_VS_RATING,
    reporting.negative_review_trace: reporting_sql.NEGATIVE_REVIEWS,
    reporting.enrichment_integrity: reporting_sql.ENRICHMENT_INTEGRITY,
    reporting.pending_backlog: reporting_sql.PENDING_BACKLOG,
    streams.stream_review_files: files_sql.FILE_RECORDS,
    streams.stream_clean_reviews: streams_sql.CLEANED_RECORDS,
    streams.stream_dedupe_review_ids: streams_sql.DEDUPLICATED_REVIEW_IDS,
    streams.stream_quality_monitor: streams_sql.DAILY_QUALITY,
    streams.stream_load_star: streams_sql.STREAMED_FACTS,
    streams.stream_enrich_reviews: streams_sql.ENRICHED_REVIEWS,
    streams.stream_merge_model_outputs: streams_sql.APPLIED_OUTPUTS,
    streams.stream_monthly_dashboard: streams_sql.MONTHLY_FIGURES,
}

# Together, these queries cover every operator that has a separate plan for large inputs.
SIZE_DEPENDENT = (
    cleaning.imputation_values,
    files.clean_review_files,
    files.export_source_records,
    admission.resolve_fact_keys,
    loading.load_star_schema,
    loading.upsert_dim_productos,
    loading.audit_star_constraints,
    enrichment.category_vocabulary,
    enrichment.review_term_counts,
    reporting.base_price_drift,
    reporting.dashboard_kpis,
    reporting.flatten_star,
    streams.stream_clean_reviews,
    streams.stream_dedupe_review_ids,
    whole_run.reviews_end_to_end,
)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql_on_edge_case_tables(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), STATEMENTS[query], odd_dir)


@pytest.mark.parametrize("query", SIZE_DEPENDENT)
def test_query_matches_sql_with_large_input_plan(spark, odd_dir, as_if_large, query):
    assert_matches_sql(query(spark, odd_dir), STATEMENTS[query], odd_dir)
