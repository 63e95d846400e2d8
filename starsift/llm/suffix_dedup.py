"""Exact substring deduplication (Lee et al., 2022).

Duplicates are found by ``prefix_doubling``. It shuffles each position several times, so its input
is pruned to positions that can affect the result. Each window of the target length has an anchor
(minimizer): its half-length substring with the smallest hash (Schleimer et al., 2003). Adjacent
windows with the same anchor form a segment. Since equal windows have equal anchors:

* If all segments with a given anchor match, the first of them has no earlier occurrence.
* A segment that matches an earlier one only needs enough windows ranked to cover its bytes, along
  with the windows at the same offsets in the earlier segment.
* All other segments may match partially and are ranked at every position.

Hashes only select candidates; a byte is removed only when ranks are equal. Segments are considered
to match if they share a fingerprint of over 80 bits, whose width grows with the corpus size.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm import corpus, words
from starsift.llm.prefix_doubling import later_occurrences
from starsift.llm.tally import Block, Tally, key_shift, tally_blocks
from starsift.llm.words import (
    to_utf8_bytes,
    concat_ranges,
    mix,
    sizes_to_offsets,
    iter_slices,
)
from starsift.session import using

BLOCK_BYTES = 2**22
# Longer texts are split into overlapping chunks, which are distributed across blocks.
PIECE_BYTES = 2**17

_REGIONS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "content": pa.binary()}
)
# Use zstd because the regions stay on disk for all prefix doubling rounds.
_ZSTD_PARQUET_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove ``repeated_spans``; return ``doc_id``, ``n_bytes``, ``spans``, ``kept`` and ``text``.

    ``kept`` holds the remaining bytes. A span boundary may split a character, whose leftover bytes
    become U+FFFD in ``text``. There is one row per document. Null is treated as empty, and texts
    shorter than ``min_bytes`` are unchanged. Among identical texts, the one with the smallest id is
    kept and the others become empty. See ``corpus.select_texts`` for input handling. Empty input
    yields no rows.
    """
    texts = corpus.select_texts(docs)
    sorted_spans = F.array_sort(F.collect_list(F.struct("start", "end")))
    spans = (
        repeated_spans(texts, min_bytes)
        .groupBy("doc_id")
        .agg(sorted_spans.alias("spans"))
    )
    df = texts.withColumn("text", F.col("text").cast("binary")).join(
        spans, "doc_id", "left"
    )
    df = df.withColumns(
        {
            "spans": F.coalesce("spans", F.array()),
            "n_bytes": F.length("text").cast("long"),
        }
    )
    kept_parts = F.zip_with(
        F.concat(F.array(F.lit(0)), "spans.end"),
        F.concat("spans.start", F.array("n_bytes")),
        lambda start, end: F.substring("text", start + 1, end - start).cast("string"),
    )
    kept_bytes = F.array_join(kept_parts, "").cast("binary").alias("kept")
    valid_text = F.make_valid_utf8(F.col("kept").cast("string"))
    return df.select("doc_id", "n_bytes", "spans", kept_bytes).withColumn(
        "text", valid_text
    )


@corpus.keeps_only_result
def repeated_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return maximal spans of duplicate UTF-8 bytes: ``doc_id``, ``start`` and exclusive ``end``.

    A byte is a duplicate if it lies in a substring of ``min_bytes`` that also occurs earlier,
    either in a document with a smaller id or at a smaller offset in the same one. Substrings may
    overlap but never cross documents. Long texts are processed in chunks, without truncation.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be 2 or more")
    texts = corpus.select_texts(docs).where(F.octet_length("text") >= min_bytes)
    num_blocks = corpus.estimate_num_buckets(texts, F.octet_length("text"), BLOCK_BYTES)
    chunks = corpus.split_into_byte_chunks(
        texts, PIECE_BYTES, overlap=min_bytes - 1
    ).select(
        "doc_id",
        "start",
        "piece",
        corpus.hash_bucket(num_blocks, "doc_id", "start").alias("block"),
    )
    shift = key_shift(4 * num_blocks * BLOCK_BYTES // min_bytes)
    block_factory = functools.partial(
        _SegmentBlock, length=min_bytes, anchor_shift=shift
    )
    with using(docs.sparkSession, _ZSTD_PARQUET_CONF):
        regions = tally_blocks(
            chunks, block_factory, from_arrow_schema(_REGIONS_SCHEMA), num_blocks
        )
        regions = corpus.materialize(regions)
        earlier_windows = _extract_windows(
            regions.where(F.col("content").isNull()), texts, min_bytes
        )
    return _merge_spans(
        later_occurrences(regions.dropna().unionByName(earlier_windows), min_bytes)
    )


def _extract_windows(places: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Extract a ``length``-byte region at each distinct ``doc_id`` and ``start`` in ``places``."""

    def slice_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            starts, contents = batch["starts"].to_pylist(), to_utf8_bytes(batch["text"])
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(offsets) for offsets in starts]
            )
            windows = [
                text[i : i + length]
                for text, offsets in zip(contents, starts)
                for i in offsets
            ]
            yield pa.record_batch(
                [doc_ids, batch["starts"].flatten(), windows], schema=_REGIONS_SCHEMA
            )

    by_document = places.select("doc_id", "start").distinct().groupBy("doc_id")
    window_starts = corpus.materialize(
        by_document.agg(F.collect_list("start").alias("starts"))
    )
    joined = corpus.join_texts(window_starts, texts)
    return corpus.materialize(
        joined.mapInArrow(slice_windows, from_arrow_schema(_REGIONS_SCHEMA))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    max_prev_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("follows_gap", F.col("start") > max_prev_end)
        .withColumn("run", F.count_if("follows_gap").over(window_spec))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


class _SegmentBlock(Block):
    """A block's segments. ``keys`` holds all segment keys, followed by their anchor keys."""

    def __init__(self, table: pa.Table, length: int, anchor_shift: np.uint64):
        self._table = table
        self._length = length
        parts = []
        row_offset = 0
        for batch in iter_slices([table], "piece"):
            chunk_idx, *rest = _split_segments(to_utf8_bytes(batch["piece"]), length)
            parts.append((chunk_idx + row_offset, *rest))
            row_offset += len(batch)
        self._piece, self._starts, self._ends, fingerprints, anchors = map(
            np.concatenate, zip(*parts)
        )

        anchors >>= anchor_shift
        self.keys = np.block(
            [[fingerprints, np.zeros_like(fingerprints)], [anchors, anchors]]
        )
        doc_ids = table["doc_id"].to_numpy()
        chunk_starts = table["start"].to_numpy()
        self._places = np.stack(
            [doc_ids[self._piece], chunk_starts[self._piece] + self._starts]
        )
        self.marks = np.hstack([self._places, np.zeros_like(self._places)])

    def finish(self, tally: Tally) -> pa.Table:
        """Return the regions to rank.

        Earlier segments may be in other blocks, so their regions have null ``content``.
        """
        segment_counts, anchor_counts = np.split(tally.counts, 2)
        first_locations = tally.least[:, : len(segment_counts)]
        is_duplicate = (first_locations != self._places).any(axis=0)

        first_segments, sizes = self._joined(
            ~is_duplicate & (anchor_counts > segment_counts)
        )
        segments, offsets = self._covering_windows(is_duplicate)
        doc_ids, starts = first_locations[:, segments]
        regions = [
            self._regions(first_segments, 0, sizes),
            self._regions(segments, offsets, self._length),
            pa.table(
                [doc_ids, starts + offsets, pa.nulls(len(doc_ids), pa.binary())],
                schema=_REGIONS_SCHEMA,
            ),
        ]
        return pa.concat_tables(regions)

    def _regions(
        self, segments: np.ndarray, offsets: np.ndarray | int, sizes: np.ndarray | int
    ) -> pa.Table:
        """Extract regions of the given sizes, starting ``offsets`` bytes into the segments."""
        chunks = to_utf8_bytes(self._table["piece"])
        local_starts = self._starts[segments] + offsets
        slices = np.column_stack(
            [self._piece[segments], local_starts, local_starts + sizes]
        ).tolist()
        contents = [chunks[chunk_idx][start:end] for chunk_idx, start, end in slices]
        doc_ids, starts = self._places[:, segments]
        return pa.table([doc_ids, starts + offsets, contents], schema=_REGIONS_SCHEMA)

    def _joined(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge contiguous selected segments; return each run's first segment and size in bytes."""
        chunk_idx = self._piece[mask]
        starts = self._starts[mask]
        ends = self._ends[mask]
        is_boundary = np.ones(len(chunk_idx) + 1, bool)
        is_boundary[1:-1] = (chunk_idx[1:] != chunk_idx[:-1]) | (starts[1:] > ends[:-1])
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        return np.flatnonzero(mask)[is_first], ends[is_last] - starts[is_first]

    def _covering_windows(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tile each run of selected segments with windows; return their segments and offsets."""
        window_offsets = sizes_to_offsets(self._ends - self._starts - self._length + 1)
        is_boundary = np.ones(len(window_offsets), bool)
        is_boundary[1:-1] = (self._piece[1:] != self._piece[:-1]) | (
            mask[1:] != mask[:-1]
        )
        first_windows = window_offsets[:-1][is_boundary[:-1] & mask]
        last_windows = window_offsets[1:][is_boundary[1:] & mask] - 1

        counts = (last_windows - first_windows - 1) // self._length + 2
        strided_windows = np.repeat(
            first_windows, counts
        ) + self._length * concat_ranges(counts)
        windows = np.minimum(strided_windows, np.repeat(last_windows, counts))
        segments = np.searchsorted(window_offsets, windows, "right") - 1
        return segments, windows - window_offsets[segments]


def _split_segments(chunks: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Return each segment's chunk index, start and end in the chunk, fingerprint and anchor."""
    anchor_len = (length + 1) // 2
    offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
    hashes = _hash_substrings(b"".join(chunks), anchor_len)

    # Store the position in the low bits so the minimum also gives the argmin, leftmost on ties.
    position_mask = np.uint64(2**32 - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, length - anchor_len + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - length + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    ends = boundaries[1:] + length - 1
    chunk_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = ends <= offsets[chunk_idx + 1]
    chunk_idx = chunk_idx[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]

    # Three half-length substrings are enough to cover any segment.
    fingerprints = (ends - starts).view(np.uint64)
    for position in (starts, starts + length - anchor_len, ends - anchor_len):
        fingerprints = mix(fingerprints + hashes[position])
    anchors = mix(hashes[minimizers[starts] & position_mask])
    return (
        chunk_idx,
        starts - offsets[chunk_idx],
        ends - offsets[chunk_idx],
        fingerprints,
        anchors,
    )


def _hash_substrings(data: bytes, size: int) -> np.ndarray:
    """Hash every ``size``-byte substring of ``data``."""
    width = min(size, 8)
    hashes = words.keep_first_bytes(
        words.sliding_uint64(data)[: len(data) - width + 1], width
    )
    while step := min(width, size - width):
        hashes = mix(hashes[:-step]) + hashes[step:]
        width = width + step
    return mix(hashes)
