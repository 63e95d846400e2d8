"""End-to-end pipeline from raw records to an enriched and validated warehouse."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from starsift.operators.cleaning import Rules
from starsift.operators.enrichment import Enricher
from starsift.plans.clean import CleaningResult, clean_feed
from starsift.plans.enrich import enrich_facts
from starsift.plans.load import LoadResult, load_clean_records
from starsift.reports.logbook import ReportSet, run_reports
from starsift.reports.reviews import build_post_load_reports
from starsift.reports.sentiment import build_post_enrichment_reports
from starsift.sources.warehouse import Warehouse


@dataclass(frozen=True)
class PipelineResult:
    """Results of each pipeline stage."""

    cleaning: CleaningResult
    load: LoadResult
    reports: ReportSet


def run_pipeline(
    raw: DataFrame,
    clean_folder: str,
    warehouse: Warehouse,
    enricher: Enricher,
    rules: Rules,
) -> PipelineResult:
    """Clean, load, enrich and report. Rerunning after an interruption yields the same warehouse.

    Each run writes its cleaned files to a timestamped subfolder of ``clean_folder``. The load uses
    the typed records directly to avoid reparsing those files, and enriches them before writing.
    Facts left pending by earlier runs are enriched first.
    """
    run_folder = f"{clean_folder}/{datetime.now(timezone.utc):%Y%m%d-%H%M%S-%f}"
    cleaning = clean_feed(raw, run_folder, rules)
    enrich_facts(warehouse.facts, enricher)
    load = load_clean_records(cleaning.records, warehouse, enricher=enricher)
    star = warehouse.star()
    reports = {
        **build_post_load_reports(star),
        **build_post_enrichment_reports(star.facts),
    }
    return PipelineResult(cleaning, load, run_reports(warehouse.spark, reports))
