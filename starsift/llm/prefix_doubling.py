"""Distributed prefix doubling (Manber and Myers, 1993), with discarding (Dementiev et al., 2008).

Each position is ranked by the first ``h`` bytes of its suffix; initially the bytes themselves serve
as the rank. Each round pairs a rank with the one up to ``h`` positions ahead, sorts the pairs
across the cluster and uses the sort order as the rank for up to ``2 h`` bytes. A position with a
unique rank can't start a duplicate and is discarded. Iteration stops when no positions remain or
``h`` reaches the target length. Equal ranks then imply equal substrings, and every occurrence after
the first is a duplicate.

Ranks are only compared for equality, so the sort order is chosen to balance tasks and is not
lexicographic. Comparisons are exact and never rely on hashes. Only positions needed to build a
substring of the target length are ranked, e.g. eight for a single 100-byte substring.
"""

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import hash_bucket, materialize, estimate_num_buckets
from starsift.llm.tally import Block, Tally, pack, tally_blocks, unpack
from starsift.llm.words import (
    to_utf8_bytes,
    concat_ranges,
    sliding_uint64,
    keep_first_bytes,
    sizes_to_offsets,
)

POSITIONS_PER_BLOCK = 2**19
SPANS_SCHEMA = "doc_id long, start long, end long"

_RANKS_SCHEMA = "block int, ranks binary"


def later_occurrences(regions: DataFrame, length: int) -> DataFrame:
    """Return spans covering every ``length``-byte substring that occurs earlier in the regions.

    A region holds the ``content`` of document ``doc_id`` from byte offset ``start``. Occurrences
    are ordered by id, then by offset. The returned spans may overlap.
    """
    spark = regions.sparkSession
    num_substrings = F.length("content").cast("long") - length + 1
    num_positions = F.least(
        F.length("content"), num_substrings * len(_part_offsets(length))
    )
    regions = regions.filter(num_substrings > 0)
    num_blocks = estimate_num_buckets(regions, num_positions, POSITIONS_PER_BLOCK)
    state = regions.withColumn("block", hash_bucket(num_blocks, "doc_id", "start"))
    for known, wanted in itertools.pairwise(prefix_lengths(length)):
        is_last = wanted == length
        block_factory = functools.partial(
            _RankPairs, known=known, wanted=wanted, length=length
        )
        schema = SPANS_SCHEMA if is_last else _RANKS_SCHEMA
        state = materialize(
            tally_blocks(state, block_factory, schema, num_blocks, ranked=not is_last)
        )
        if state.isEmpty():
            return spark.createDataFrame([], SPANS_SCHEMA)
    return state


def prefix_lengths(length: int) -> list[int]:
    """Return prefix lengths from at most 8 bytes up to ``length``, e.g. 7, 13, 25, 50, 100."""
    lengths = [(length + 1) // 2, length]
    while lengths[0] > 8:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _part_offsets(length: int) -> np.ndarray:
    """Return the offsets of the substring parts ranked in the first round and paired later."""
    offsets = np.zeros(1, np.int64)
    for known, wanted in itertools.pairwise(prefix_lengths(length)[1:]):
        offsets = np.union1d(offsets, offsets + wanted - known)
    return offsets


class _RankPairs(Block):
    """A block's rank pairs for the round extending prefixes from ``known`` to ``wanted`` bytes."""

    def __init__(self, table: pa.Table, known: int, wanted: int, length: int):
        self._block = table["block"][0].as_py()
        self._wanted = wanted
        self._is_last = wanted == length
        if "content" in table.column_names:
            self._places, self.keys = _build_byte_pairs(
                table, known, wanted - known, length
            )
        else:
            self._places, self.keys = _build_rank_pairs(table, wanted - known)
        self.marks = self._places if self._is_last else self._places[:0]

    def finish(self, tally: Tally) -> pa.Table:
        if self._is_last:
            return self._spans((tally.least != self._places).any(axis=0))
        state = np.vstack([self._places, tally.ranks]).compress(
            tally.counts > 1, axis=1
        )
        ranks = pa.array(
            pack(state, [0, state.shape[1]]) if state.size else [], pa.binary()
        )
        return pa.table(
            {"block": np.full(len(ranks), self._block, np.int32), "ranks": ranks}
        )

    def _spans(self, is_duplicate: np.ndarray) -> pa.Table:
        doc_ids, positions = self._places.compress(is_duplicate, axis=1)
        is_boundary = np.ones(len(doc_ids) + 1, bool)
        is_boundary[1:-1] = (doc_ids[1:] != doc_ids[:-1]) | (np.diff(positions) != 1)
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        ends = positions[is_last] + self._wanted
        return pa.table(
            {"doc_id": doc_ids[is_first], "start": positions[is_first], "end": ends}
        )


def _build_byte_pairs(
    regions: pa.Table, known: int, offset: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the locations to rank, and the ``known`` bytes at each and ``offset`` bytes ahead."""
    contents = to_utf8_bytes(regions["content"])
    part_offsets = _part_offsets(length)
    sizes = np.array([len(content) for content in contents])
    # Each part contributes one position per substring in the region, stopping at the next part.
    counts = np.minimum(
        sizes[:, None] - length + 1, np.diff(part_offsets, append=sizes.max())
    )
    local_pos = np.repeat(
        np.tile(part_offsets, len(sizes)), counts.ravel()
    ) + concat_ranges(counts.ravel())
    region_idx = np.repeat(np.arange(len(sizes)), counts.sum(axis=1))

    doc_ids = regions["doc_id"].to_numpy()
    starts = regions["start"].to_numpy()
    windows = sliding_uint64(b"".join(contents))
    buffer_pos = sizes_to_offsets(sizes)[region_idx] + local_pos
    pairs = keep_first_bytes(
        np.stack([windows[buffer_pos], windows[buffer_pos + offset]]), known
    )
    return np.stack([doc_ids[region_idx], starts[region_idx] + local_pos]), pairs.view(
        np.int64
    )


def _build_rank_pairs(state: pa.Table, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the locations that still have a partner ``offset`` bytes ahead, and both ranks.

    If the partner was discarded as unique, the longer prefix is unique too.
    """
    (doc_ids, positions, ranks), _ = unpack(state["ranks"].to_pylist())
    # Map all regions onto one increasing axis, with gaps too wide for a pair to span.
    deltas = np.diff(positions)
    coords = sizes_to_offsets(
        np.where((doc_ids[1:] == doc_ids[:-1]) & (deltas > 0), deltas, offset + 1)
    )
    partner_idx = np.searchsorted(coords, coords + offset, "right") - 1
    paired_idx = np.flatnonzero(coords[partner_idx] == coords + offset)
    locations = np.stack([doc_ids[paired_idx], positions[paired_idx]])
    return locations, np.stack([ranks[paired_idx], ranks[partner_idx[paired_idx]]])
