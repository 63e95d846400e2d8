"""Cleaning job: cast, deduplicate, nullify invalid values, impute missing values and write."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from starsift.functions.parsing import parse_any_date
from starsift.operators.cleaning import (
    Rules,
    deduplicate_records,
    cast_records,
    nullify_invalid_values,
)
from starsift.operators.imputation import (
    with_single_file_id,
    compute_fill_values,
    impute_missing_values,
)
from starsift.reports.feeds import null_counters, count_rows_per_file, rule_counters
from starsift.reports.logbook import log_table
from starsift.schemas import RAW_REVIEWS, RECORD_FIELDS, enforce_schema
from starsift.sources.deliveries import (
    get_malformed_records,
    parse_records,
    well_formed,
)
from starsift.sources.exports import write_clean_records
from starsift.sources.scratch import stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningResult:
    """Cleaned records, including ``file_id`` and ``linea``, and their data quality metrics."""

    records: DataFrame
    counts: dict[str, int]
    nulls_before: dict[str, int]
    nulls_after: int


def clean_feed(raw: DataFrame, output_folder: str, rules: Rules) -> CleaningResult:
    """Clean a feed of raw records as a single dataset and write it to a new ``output_folder``."""
    typed = cast_records(enforce_schema(raw, RAW_REVIEWS))
    return _clean_and_write(
        with_single_file_id(deduplicate_records(typed)), output_folder, rules
    )


def clean_files(
    records: DataFrame, output_folder: str, rules: Rules, separately: bool = False
) -> CleaningResult:
    """Clean each input file independently, deduplicating and computing medians per file.

    ``records`` come from ``read_folder`` or ``split_records``. Writes three subfolders of
    ``output_folder``: ``clean`` for cleaned records (split by input file if ``separately``),
    ``quarantine`` for malformed records, and ``report`` for each file's name, id and input and
    output row counts.
    """
    parsed = stage(parse_records(records, keep_empty_files=True))
    get_malformed_records(parsed).write.parquet(f"{output_folder}/quarantine")
    deduplicated = deduplicate_records(
        cast_records(well_formed(parsed), parse_any_date), within=["file_id"]
    )
    result = _clean_and_write(deduplicated, f"{output_folder}/clean", rules, separately)
    report = stage(
        count_rows_per_file(parsed, result.records), f"{output_folder}/report"
    )
    log_table("Rows per file", report.orderBy("file_id"), f"{output_folder}/report")
    return result


def _clean_and_write(
    records: DataFrame, folder: str, rules: Rules, separately: bool = False
) -> CleaningResult:
    """Nullify invalid values in deduplicated records, impute missing values and write the result.

    Records are staged so that the medians scan only narrow columns. Metrics are observed during
    the two writes, so they need no extra pass.
    """
    rule_metrics = Observation()
    pre_impute_metrics = Observation()
    post_impute_metrics = Observation()
    validated = nullify_invalid_values(
        records.observe(rule_metrics, *rule_counters(rules)), rules
    )
    validated = validated.select("file_id", "linea", *RECORD_FIELDS)
    validated = stage(validated.observe(pre_impute_metrics, *null_counters()))
    cleaned = impute_missing_values(validated, compute_fill_values(validated), rules)
    write_clean_records(
        cleaned.observe(post_impute_metrics, *null_counters()), folder, separately
    )

    nulls_before = {
        name: count for name, count in pre_impute_metrics.get.items() if count
    }
    nulls_after = sum(post_impute_metrics.get.values()) if nulls_before else 0
    log.info("Cleaned into %s: %s", folder, rule_metrics.get)
    log.info("Nulls before filling: %s; left in total: %d", nulls_before, nulls_after)
    return CleaningResult(cleaned, rule_metrics.get, nulls_before, nulls_after)
