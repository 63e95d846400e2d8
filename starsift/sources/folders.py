"""Read folders of delivered files, regardless of file count or size."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starsift.operators.joins import lookup_join
from starsift.operators.ordering import add_row_numbers
from starsift.sources.deliveries import (
    LAYOUT_COLUMNS,
    can_close_quotes,
    ends_in_quotes,
    detect_separator,
    split_records,
    parse_headers,
    strip_byte_order_mark,
)
from starsift.sources.filesystem import path_of
from starsift.sources.scratch import stage

MAX_WHOLE_FILE_BYTES = 32 * 2**20
MAX_RECORD_BYTES = 32 * 2**20
# Quoted column names may contain line breaks, so a header can span multiple lines.
MAX_HEADER_LINES = 1_000

_SPLIT_KEY = ["file_name", "split"]


class UnclosedQuoteError(ValueError):
    """Raised when a quoted field is too long for a single task to hold."""


def read_folder(spark: SparkSession, folder: str, numbered: bool = True) -> DataFrame:
    """Recursively read a folder's files into records, in the format of ``split_records``.

    ``file_name`` is the file's path. ``file_id`` is its position in path order if ``numbered``,
    otherwise a hash of the path. Small files are read whole by one task and large files in parallel
    splits, with the same result.
    """
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    # Spark lists zero-byte files but returns no rows for them.
    file_paths = pa.table(
        {"path": pa.array(map(path_of, files.inputFiles()), pa.string())}
    )
    file_paths = spark.createDataFrame(file_paths)
    empty_files = file_paths.join(files, "path", "left_anti").withColumn(
        "content", F.lit(b"")
    )
    records = split_whole_files(
        files.filter(~is_large()).select(empty_files.columns).union(empty_files)
    )
    if not files.filter(is_large()).select("path").isEmpty():
        records = records.unionByName(split_large_files(spark, [folder]))
    if not numbered:
        return records.withColumn("file_id", F.xxhash64("file_name"))
    file_ids = add_row_numbers(file_paths.toDF("file_name"), ["file_name"], "file_id")
    return lookup_join(records, file_ids, "file_name", "linea", "inner")


def is_large(size: str = "length") -> Column:
    """Return whether the file size in the ``size`` column exceeds the whole-file read limit."""
    return F.col(size) > MAX_WHOLE_FILE_BYTES


def split_whole_files(files: DataFrame) -> DataFrame:
    """Split files into records, given their ``path`` and binary ``content``."""
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return split_records(
        files.select(F.col("path").alias("file_name"), text.alias("contenido"))
    )


def split_large_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Split the large files at or under the given paths into records."""
    lines = _read_lines(spark, paths, is_large("_metadata.file_size"))
    records = _join_quoted_lines(
        lookup_join(lines, _detect_separators(lines), "file_name", "place", "inner")
    )
    records = records.withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    return _attach_headers(stage(records))


def split_headerless_files(
    spark: SparkSession, folder: str, separator: str, over_bytes: int
) -> DataFrame:
    """Read files larger than ``over_bytes`` in splits, returning one row per ``record``."""
    lines = _read_lines(spark, [folder], F.col("_metadata.file_size") > over_bytes)
    return _join_quoted_lines(lines.withColumn("separator", F.lit(separator))).select(
        "record"
    )


def _read_lines(
    spark: SparkSession, paths: Sequence[str], is_wanted: Column
) -> DataFrame:
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return stage(
        lines.filter(is_wanted).select(
            path.alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.make_valid_utf8("value").alias("line"),
        )
    )


def _concat_ordered_lines() -> Column:
    """Return an aggregate expression that concatenates lines in file order."""
    lines = F.sort_array(F.collect_list(F.struct("split", "place", "line")))["line"]
    return F.array_join(lines, "\n")


def _is_empty_line() -> Column:
    return F.col("line").isin("", "\r")


def _detect_separators(lines: DataFrame) -> DataFrame:
    line_number = F.row_number().over(
        Window.partitionBy("file_name").orderBy("split", "place")
    )
    first_splits = (
        lines.filter(~_is_empty_line())
        .groupBy("file_name")
        .agg(F.min("split").alias("split"))
    )
    first_split_lines = (
        lines.filter(~_is_empty_line())
        .join(stage(first_splits), _SPLIT_KEY)
        .withColumn("number", line_number)
    )
    separator = detect_separator(strip_byte_order_mark(_concat_ordered_lines())).alias(
        "separator"
    )
    return stage(
        first_split_lines.filter(f"number <= {MAX_HEADER_LINES}")
        .groupBy("file_name")
        .agg(separator)
    )


def _join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Reassemble lines into records across split boundaries, numbering the records from 0.

    A split may start inside or outside a quoted field, so both initial states are evaluated.
    Chaining the splits' end states in file order then determines each split's actual initial state.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("place")
    quote_states = [
        ends_in_quotes(F.col("line"), starts_in_quotes)
        for starts_in_quotes in (False, True)
    ]
    lines = lines.withColumns(
        {"open": F.array(*quote_states), "closes": can_close_quotes(F.col("line"))}
    )
    lines = _accumulate_quote_states(lines, split_window)

    position = F.struct("split", "place")
    file_window = Window.partitionBy("file_name")
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.max_by("open", "place").alias("open"),
        F.max(F.when(F.col("closes"), position)).alias("last_closing"),
    )
    splits = _accumulate_quote_states(splits, file_window.orderBy("split")).select(
        *_SPLIT_KEY,
        F.lag(F.col("open")[0].cast("int"), 1, 0)
        .over(file_window.orderBy("split"))
        .alias("case"),
        F.max("last_closing").over(file_window).alias("last_closing"),
    )
    # A quote that is never closed doesn't start a quoted field.
    record_continues = F.col("open")[F.col("case")] & (position < F.col("last_closing"))
    lines = lines.join(stage(splits), _SPLIT_KEY).withColumn(
        "ends", (~record_continues).cast("int")
    )
    lines = lines.filter(record_continues | ~_is_empty_line()).withColumn(
        "n_bytes", F.octet_length("line") + 1
    )

    split_counts = lines.groupBy(*_SPLIT_KEY).agg(
        F.sum("ends").alias("n"), F.sum("n_bytes").alias("n_bytes")
    )
    record_offset = F.sum("n").over(file_window.orderBy("split")) - F.col("n")
    split_counts = stage(split_counts.withColumn("n_before", record_offset))
    _check_record_size(split_counts.filter("n = 0"))
    return (
        lines.join(split_counts.select(*_SPLIT_KEY, "n_before"), _SPLIT_KEY)
        .withColumn(
            "linea",
            F.col("n_before") + F.sum("ends").over(split_window) - F.col("ends"),
        )
        .groupBy("file_name", "separator", "linea")
        .agg(_concat_ordered_lines().alias("record"))
    )


def _accumulate_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote-state transition in ``open`` with the cumulative transition.

    ``open`` holds the end states for starting outside and inside quotes. A transition either resets
    the state regardless of earlier rows, preserves it or toggles it.
    """
    from_outside = F.col("open")[0]
    from_inside = F.col("open")[1]
    is_toggled = F.col("swapped")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != is_toggled),
        ignorenulls=True,
    ).over(window)
    end_states = [
        F.coalesce("settled", F.lit(initial_state)) != is_toggled
        for initial_state in (False, True)
    ]
    return (
        transitions.withColumn(
            "swapped", F.count_if(from_outside & ~from_inside).over(window) % 2 == 1
        )
        .withColumn("settled", last_reset)
        .withColumn("open", F.array(*end_states))
        .drop("swapped", "settled")
    )


def _check_record_size(mid_record_splits: DataFrame) -> None:
    """Guard against oversized records caused by a stray quote that is only closed much later."""
    bytes_per_file = mid_record_splits.groupBy("file_name").agg(
        F.sum("n_bytes").alias("n_bytes")
    )
    if oversized := bytes_per_file.filter(F.col("n_bytes") > MAX_RECORD_BYTES).first():
        raise UnclosedQuoteError(
            f"A quote is opened and not closed in time in {oversized.file_name}"
        )


def _attach_headers(records: DataFrame) -> DataFrame:
    """Add layout columns parsed from each file's first record, and set that ``record`` to null."""
    headers = parse_headers(
        records.filter("linea = 0"), strip_byte_order_mark(F.col("record"))
    )
    layouts = stage(headers.select("file_name", *LAYOUT_COLUMNS))
    data_records = records.withColumn(
        "record", F.when(F.col("linea") > 0, F.col("record"))
    )
    return lookup_join(
        data_records.drop("separator"), layouts, "file_name", "linea", "inner"
    )
