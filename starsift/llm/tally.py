"""Compute the global count, first occurrence and rank of every key in a corpus.

This is logically a group-by joined back to its input. However, shingles and text positions
outnumber documents a thousand to one, and one Spark row for each would be many times larger than
the text. They are therefore shuffled as compressed columns:

1. Each input block sorts its keys and sends every distinct key, with its count, to the bucket that
   owns its range. Even a hot key is sent only once per block.
2. Each bucket sorts and aggregates the keys it receives, and responds to each block in request
   order.
3. Each block is cogrouped with its responses and computes its result.

With very many blocks, sending to every bucket would shrink messages to single keys. In that case,
each bucket owns a wider range for a subset of blocks and acts as a block for the next level of the
aggregation tree.

Keys are sorted by hash first to balance the ranges. They are compared in full, and nothing depends
on row arrival order, so any task is safe to retry.
"""

import abc
import itertools
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm.words import mix, sizes_to_offsets
from starsift.shipping import distribute_package

# Maximum number of buckets that one block writes to.
MAX_FANOUT = 2_048

_MESSAGE_SCHEMA = "block int, sender int, key_rows int, data binary"
_CODEC = pa.Codec("zstd")


class Tally(NamedTuple):
    """Corpus-wide aggregates for each key in a block."""

    counts: np.ndarray
    least: np.ndarray  # lexicographic minimum of the key's marks
    ranks: (
        np.ndarray
    )  # one row if requested; ranks are equal if and only if keys are equal


class Block(abc.ABC):
    """A block prepared for aggregation. ``keys`` and ``marks`` have one column per occurrence."""

    keys: np.ndarray  # 64-bit; a composite key spans several rows
    marks: np.ndarray  # signed 64-bit values to minimize per key; zero or more rows
    counts: np.ndarray | None = (
        None  # occurrences each column represents; None means one each
    )

    @abc.abstractmethod
    def finish(self, tally: Tally) -> pa.Table:
        """Compute the block's result from the corpus-wide aggregates."""


def tally_blocks(
    df: DataFrame,
    block_factory: Callable[[pa.Table], Block],
    schema: str,
    num_blocks: int,
    ranked: bool = False,
) -> DataFrame:
    """Aggregate keys across blocks and return the results of all blocks.

    Each row's ``block`` must be less than ``num_blocks``, and each block must fit in one task.
    """
    distribute_package(df.sparkSession)
    num_levels = max(math.ceil(math.log(num_blocks, MAX_FANOUT)), 1)
    fanout = math.ceil(num_blocks ** (1 / num_levels))

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        bucket = _Bucket(requests)
        return bucket.finish(bucket.own_tally(ranked))

    def exchange(
        df: DataFrame, block_factory: Callable, schema: str, level: int
    ) -> DataFrame:
        def emit_requests(table: pa.Table) -> pa.Table:
            return _build_requests(
                block_factory(table), table["block"][0].as_py(), fanout, level
            )

        def finish(table: pa.Table, responses: pa.Table) -> pa.Table:
            block = block_factory(table)
            return block.finish(_parse_responses(block, responses, ranked))

        requests = df.groupBy("block").applyInArrow(emit_requests, _MESSAGE_SCHEMA)
        if level + 1 < num_levels:
            responses = exchange(requests, _Bucket, _MESSAGE_SCHEMA, level + 1)
        else:
            responses = requests.groupBy("block").applyInArrow(
                aggregate_bucket, _MESSAGE_SCHEMA
            )
        return (
            df.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(finish, schema)
        )

    return exchange(df, block_factory, schema, 0)


def key_shift(expected_keys: int) -> np.uint64:
    """Return how many hash bits can be dropped while keeping the collision rate below 1%."""
    return np.uint64(max(64 - 7 - expected_keys.bit_length(), 0))


def pack(matrix: np.ndarray, offsets: Sequence[int]) -> list[bytes]:
    """Compress each column range between ``offsets``, grouping bytes of equal significance."""
    num_rows, num_cols = matrix.shape
    planes = (
        np.ascontiguousarray(matrix)
        .view(np.uint8)
        .reshape(num_rows, num_cols, 8)
        .swapaxes(1, 2)
    )
    return [
        np.array([num_rows, end - start], np.int32).tobytes()
        + _CODEC.compress(planes[:, :, start:end].ravel(), asbytes=True)
        for start, end in itertools.pairwise(offsets)
    ]


def unpack(parts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decompress and concatenate packed parts; return the int64 matrix and their column offsets."""
    row_counts, sizes = (
        np.frombuffer(b"".join(part[:8] for part in parts), np.int32).reshape(-1, 2).T
    )
    offsets = sizes_to_offsets(sizes)
    planes = np.empty((row_counts[0], 8, offsets[-1]), np.uint8)
    for part, (start, end) in zip(parts, itertools.pairwise(offsets.tolist())):
        out = planes[:, :, start:end]
        out[:] = np.frombuffer(_CODEC.decompress(part[8:], out.size), np.uint8).reshape(
            out.shape
        )
    matrix = np.empty((row_counts[0], offsets[-1], 8), np.uint8)
    for row, byte in np.ndindex(row_counts[0], 8):
        matrix[row, :, byte] = planes[row, byte]
    return matrix.view(np.int64)[:, :, 0], offsets


class _KeyGroups:
    """Sort-based grouping of equal keys."""

    def __init__(self, keys: np.ndarray):
        keys = keys.view(np.int64)
        hashes = np.zeros(keys.shape[1], np.uint64)
        for row in keys:
            hashes = mix(hashes + row.view(np.uint64))
        self._arrange(keys, hashes, np.argsort(hashes))
        if (self.scrambled[1:] == self.scrambled[:-1]).any():
            self._arrange(keys, hashes, np.lexsort([*keys, hashes]))

    def _arrange(self, keys: np.ndarray, hashes: np.ndarray, order: np.ndarray) -> None:
        sorted_keys = keys.take(order, axis=1)
        is_first = np.ones(len(order), bool)
        is_first[1:] = (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0)
        self._order, self._starts = order, np.flatnonzero(is_first)
        self.keys = sorted_keys.take(self._starts, axis=1)
        self.scrambled = hashes[order[self._starts]]
        self.sizes = np.diff(self._starts, append=len(order))

    def numbers(self) -> np.ndarray:
        """Return the group id of each key, in input order."""
        group_ids = np.empty(len(self._order), np.int64)
        group_ids[self._order] = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return group_ids

    def total(self, counts: np.ndarray | None) -> np.ndarray:
        """Sum ``counts`` per group, or return the group sizes if ``counts`` is None."""
        return (
            self.sizes
            if counts is None
            else np.add.reduceat(counts[self._order], self._starts)
        )

    def least(self, marks: np.ndarray) -> np.ndarray:
        """Return the lexicographically smallest column of ``marks`` in each group."""
        min_marks = np.empty((len(marks), len(self.sizes)), np.int64)
        is_tied = np.ones(len(self._order), bool)
        for row, values in enumerate(marks.take(self._order, axis=1)):
            candidates = np.where(is_tied, values, np.iinfo(np.int64).max)
            min_marks[row] = np.minimum.reduceat(candidates, self._starts)
            is_tied &= values == np.repeat(min_marks[row], self.sizes)
        return min_marks


class _Bucket(Block):
    """The keys one bucket has received in requests from upstream blocks."""

    def __init__(self, requests: pa.Table):
        self._number = requests["block"][0].as_py()
        self._askers = requests["sender"].to_numpy()
        payload, self._borders = unpack(requests["data"].to_pylist())
        key_rows = requests["key_rows"][0].as_py()
        self.keys = payload[:key_rows]
        self.counts = payload[key_rows]
        self.marks = payload[key_rows + 1 :]

    def own_tally(self, ranked: bool) -> Tally:
        """Compute the final aggregates. The bucket must hold all occurrences of its keys."""
        groups = _KeyGroups(self.keys)
        group_ids = groups.numbers()
        ranks = np.tile(group_ids + (self._number << 32), (int(ranked), 1))
        return Tally(
            groups.total(self.counts)[group_ids],
            groups.least(self.marks)[:, group_ids],
            ranks,
        )

    def finish(self, tally: Tally) -> pa.Table:
        return _build_messages(
            self._askers, self._number, 0, pack(np.vstack(tally), self._borders)
        )


def _build_requests(block: Block, number: int, fanout: int, level: int) -> pa.Table:
    """Pre-aggregate a block's keys and route them to buckets.

    A key's bucket id is the block's ``number``, with this level's base-``fanout`` digit replaced by
    that of the key's hash range.
    """
    groups = _KeyGroups(block.keys)
    stride = fanout**level
    ranges = (groups.scrambled >> np.uint64(32)).astype(np.int64) * (
        stride * fanout
    ) >> 32
    starts = np.flatnonzero(np.diff(ranges, prepend=-1))
    buckets = number + (ranges[starts] % fanout - number // stride % fanout) * stride
    payload = np.vstack(
        [groups.keys, groups.total(block.counts), groups.least(block.marks)]
    )
    return _build_messages(
        buckets, number, len(groups.keys), pack(payload, [*starts, len(ranges)])
    )


def _parse_responses(block: Block, responses: pa.Table, ranked: bool) -> Tally:
    mark_rows = len(block.marks)
    if len(responses):
        payload, _ = unpack(responses.sort_by("sender")["data"].to_pylist())
        payload = payload.take(_KeyGroups(block.keys).numbers(), axis=1)
    else:
        payload = np.empty((1 + mark_rows + ranked, 0), np.int64)
    return Tally(payload[0], payload[1 : 1 + mark_rows], payload[1 + mark_rows :])


def _build_messages(
    receivers: np.ndarray, sender: int, key_rows: int, data: list[bytes]
) -> pa.Table:
    return pa.table(
        {
            "block": receivers.astype(np.int32),
            "sender": np.full(len(data), sender, np.int32),
            "key_rows": np.full(len(data), key_rows, np.int32),
            "data": pa.array(data, pa.binary()),
        }
    )
