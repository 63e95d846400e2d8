"""Utilities for running reports and logging their results."""

import logging
from collections.abc import Callable, Mapping
from functools import cache, partial
from itertools import islice
from threading import Lock
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from starsift.concurrency import run_concurrently
from starsift.sources.scratch import checkpoint

log = logging.getLogger(__name__)

Shared = TypeVar("Shared")

# Saved reports log only a preview; all others are logged in full, one page at a time.
ROWS_SHOWN, ROWS_PER_PAGE = 40, 1_000


class ReportError(RuntimeError):
    """Raised when one or more post-job reports fail."""


class ReportSet(NamedTuple):
    """Full results of successful reports and errors of failed ones, keyed by report name."""

    results: dict[str, DataFrame]
    failures: dict[str, Exception]

    def require_success(self) -> None:
        """Raise ``ReportError`` if any report failed."""
        if self.failures:
            raise ReportError(f"These reports failed: {', '.join(self.failures)}")


def log_table(title: str, df: DataFrame, saved_path: str | None = None) -> None:
    """Log a full report as a text table, or only a preview if ``saved_path`` is given."""
    if saved_path:
        _log_page(
            f"{title}, saved whole in {saved_path}", df.columns, df.take(ROWS_SHOWN)
        )
    elif len(first_page := df.take(ROWS_PER_PAGE)) < ROWS_PER_PAGE:
        _log_page(title, df.columns, first_page)
    else:
        row_iterator = df.toLocalIterator()
        while page := list(islice(row_iterator, ROWS_PER_PAGE)):
            _log_page(title, df.columns, page)


def _log_page(title: str, columns: list[str], rows: list[tuple]) -> None:
    cells = [columns, *([str(value) for value in row] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = ["  ".join(map(str.ljust, line, widths)).rstrip() for line in cells]
    log.info("%s\n%s", title, "\n".join(lines))


def memoize_step(
    compute: Callable[[], Shared], fallback: Shared
) -> Callable[[], Shared]:
    """Memoize a step shared by several reports so that it runs once, on first use.

    If the step fails, callers receive ``fallback``, so only reports with errors of their own fail.
    """
    lock = Lock()

    @cache
    def compute_with_fallback() -> Shared:
        try:
            return compute()
        except Exception as error:
            log.warning(
                "Reports run separately, because a step they share failed: %s", error
            )
            return fallback

    def get_result() -> Shared:
        with lock:
            return compute_with_fallback()

    return get_result


def run_reports(
    spark: SparkSession,
    reports: Mapping[str, Callable[[], DataFrame]],
    output_dir: str | None = None,
) -> ReportSet:
    """Compute and log the reports concurrently, saving them to ``output_dir`` if given.

    A failed report does not stop the others.
    """

    def run_report(name: str) -> DataFrame | Exception:
        try:
            result = checkpoint(reports[name]())
            path = output_dir and f"{output_dir}/{name}"
            if path:
                result.write.parquet(path)
            log_table(f"Report {name}", result, path)
            return result
        except Exception as error:
            log.error("Report %s failed: %s", name, error)
            return error

    outcomes = run_concurrently(
        spark, {name: partial(run_report, name) for name in reports}
    )
    failures = {
        name: error for name, error in outcomes.items() if isinstance(error, Exception)
    }
    return ReportSet(
        {name: outcomes[name] for name in outcomes if name not in failures}, failures
    )
