"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A document is assigned to the first node clockwise
from the hash of its id; if that node's shard is full, it overflows to the next node.

All documents on the arc between two adjacent nodes follow the same probe sequence, so the
allocation depends only on per-arc counts. Spark counts documents per arc and numbers them in ring
order. The driver computes the assignment from those counts, one per virtual node, and applies it as
a column expression. No Python runs on executors, and only ids are sorted.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.corpus import documents
from starsift.operators.ordering import add_row_numbers

# The ring is collected to the driver and embedded in the query plan as a literal.
MAX_RING_NODES = 2**17


class _ShardRange(NamedTuple):
    """A range of consecutive documents on the ring assigned to the same shard."""

    first_number: int
    shard: int
    first_slot: int
    hops: int


def assign_shards(
    docs: DataFrame, num_shards: int, virtual_nodes: int = 128, slack: float = 0.0
) -> DataFrame:
    """Add ``shard``, ``slot`` (contiguous from 0 per shard) and ``hops`` (full nodes skipped).

    Without ``slack``, shard row counts differ by at most one. With slack, no shard exceeds
    ``1 + slack`` times the mean, rounded up, and fewer documents move when a shard is added.

    Assignment depends only on ``doc_id``, so null, empty, long and duplicate texts need no special
    handling. Hash ties are broken by id. See ``corpus.documents`` for input handling. Existing
    columns with the three output names are replaced, and empty input yields an empty result.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"A ring has 1 to {MAX_RING_NODES} nodes, and slack can't be negative"
        )
    docs = documents(docs).drop("shard", "slot", "hops")
    node_hashes, node_shards = build_hash_ring(
        docs.sparkSession, num_shards, virtual_nodes
    )
    keys = docs.select(
        "doc_id", F.xxhash64(F.col("doc_id").cast("long")).alias("point")
    )
    numbered = add_row_numbers(keys, ["point", "doc_id"], "number", start=0)

    arc_sizes = sorted(
        numbered.groupBy(_count_below(node_hashes, F.col("point"))).count().collect()
    )
    capacities = _compute_shard_capacities(
        sum(size for _, size in arc_sizes), num_shards, slack
    )
    ranges = sorted(_assign_arcs_to_shards(arc_sizes, node_shards, capacities))

    range_idx = _count_below([r.first_number for r in ranges], F.col("number") + 1) - 1
    slot_offsets = [r.first_slot - r.first_number for r in ranges]
    assignments = numbered.withColumn("run", range_idx).select(
        "doc_id",
        _long_array_literal([r.shard for r in ranges])[F.col("run")]
        .cast("int")
        .alias("shard"),
        (_long_array_literal(slot_offsets)[F.col("run")] + F.col("number")).alias(
            "slot"
        ),
        _long_array_literal([r.hops for r in ranges])[F.col("run")]
        .cast("int")
        .alias("hops"),
    )
    return docs.join(assignments, "doc_id")


def write_shards(df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output partitioned by shard, one contiguous slot range per file."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> tuple[list[int], list[int]]:
    """Return sorted node hashes and their shards. Adding a shard never moves existing nodes."""
    shard = F.floor(F.col("id") / virtual_nodes)
    replica = F.col("id") % virtual_nodes
    nodes = spark.range(num_shards * virtual_nodes).select(
        F.xxhash64(shard, replica), shard
    )
    node_hashes, node_shards = zip(*sorted(nodes.collect()))
    return list(node_hashes), list(node_shards)


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _assign_arcs_to_shards(
    arc_sizes: Sequence[tuple[int, int]],
    node_shards: Sequence[int],
    capacities: list[int],
) -> list[_ShardRange]:
    """Assign arcs one hop per round, so each shard takes its own documents before any overflow."""
    pending, row_number = [], 0
    for arc, size in arc_sizes:
        pending.append((arc, row_number, size))
        row_number += size
    ranges, loads, hops = [], [0] * len(capacities), 0
    while pending:
        overflow = []
        for arc, row_number, size in pending:
            shard = node_shards[(arc + hops) % len(node_shards)]
            num_assigned = min(size, capacities[shard] - loads[shard])
            if num_assigned:
                ranges.append(_ShardRange(row_number, shard, loads[shard], hops))
                loads[shard] += num_assigned
            if num_assigned < size:
                overflow.append((arc, row_number + num_assigned, size - num_assigned))
        pending, hops = overflow, hops + 1
    return ranges


def _count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the entries of ``sorted_values`` less than ``value`` using binary search."""
    values_array = _long_array_literal(sorted_values)

    def advance(count: Column, step: Column) -> Column:
        is_below = F.get(values_array, (count + step - 1).cast("int")) < value
        return F.when(is_below, count + step).otherwise(count)

    steps = _long_array_literal(
        [2**bit for bit in reversed(range(len(sorted_values).bit_length()))]
    )
    return F.aggregate(steps, F.lit(0).cast("long"), advance)


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(str(list(values))), "array<long>")
