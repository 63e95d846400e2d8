"""Exact Jaccard similarity self-join on word shingles, indexed with count-vector R-trees.

A tree of the whole corpus does not fit in one task, so documents are first assigned to cells such
that any two similar documents share a cell:

1. Count all shingles. When sorted rarest first, two similar sets share a shingle in their prefixes
   (prefix filtering; Bayardo et al., 2007). Documents with no shared prefix shingle are pruned.
2. For each prefix shingle, assign its documents to the cell of the most typical one. The many
   shingles of a near-duplicate cluster therefore map to only a few cells.
3. Within each cell, bound the overlaps with a ``CountTree`` and verify the remaining pairs.

A cell too large for one task is split into partitions, with a few pivots replicated to each, which
connects a large cluster in linear time. Outliers, the members still outside the cell's largest
component, are then compared with a growing number of partitions until they join that component or
have been compared with all of them. No edge that could change a component is missed, and the cost
is quadratic only in the number of documents that narrowly miss a cluster.
"""

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm import corpus, words
from starsift.llm.components import connected_components
from starsift.llm.corpus import hash_bucket, materialize
from starsift.llm.count_tree import cluster_similar_sets
from starsift.llm.tally import Block, Tally, key_shift, tally_blocks
from starsift.operators.joins import lookup_join

BLOCK_BYTES = 2**22
# Capacity of one tree. Each set costs its shingle count plus a fixed overhead, capping the set count.
PART_WEIGHT, SET_WEIGHT = 2**19, 128
RANDOM_PIVOTS = 4
# Growth factor per iteration for the number of partitions an outlier has been compared with.
MEETING_GROWTH = 32

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "other_id": pa.int64(),
        "unshared": pa.int64(),
        "typicality": pa.float64(),
        "prefix": pa.list_(pa.int64()),
        "shingles": pa.binary(),
    }
)


@corpus.keeps_only_result
def find_near_copies(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Cluster near-duplicates, returning each ``doc_id`` with ``n_shingles`` and ``component_id``.

    Two documents are linked if their shingle sets (see ``build_shingle_sets``) have a Jaccard
    similarity of at least ``min_percent``. Each connected component is labeled with its smallest
    id. Null, empty and blank texts have no shingles and are never linked; other identical texts
    always are. Long texts are not truncated. See ``corpus.select_texts`` for input handling. Empty
    input returns no rows.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and min_percent must be from 1 to 100"
        )
    profiles = _build_profiles(corpus.select_texts(docs), shingle_words, min_percent)
    shingle_sets = profiles.where(F.col("unshared").isNotNull())

    # Identical sets match each other and have the same neighbors, so only one needs comparing.
    digests = shingle_sets.select(
        "doc_id", F.unhex(F.sha2("shingles", 256)).alias("digest")
    )
    canonical_ids = materialize(
        digests.groupBy("digest").agg(F.min("doc_id").alias("other_id"))
    )
    exact_edges = lookup_join(
        digests, canonical_ids, "digest", "doc_id", "inner"
    ).select("doc_id", "other_id")
    exact_edges = exact_edges.union(profiles.select(exact_edges.columns).dropna())
    distinct_sets = shingle_sets.join(
        canonical_ids.select(F.col("other_id").alias("doc_id")), "doc_id", "left_semi"
    )

    members, cells = _assign_cells(distinct_sets, min_percent)
    edges = _link_within_partitions(
        _with_pivots(members, cells), shingle_sets, min_percent
    )
    components = connected_components(edges.unionByName(exact_edges))
    if (max_partitions := cells.agg(F.max("parts")).first()[0] or 1) > 1:
        components = _link_across_partitions(
            members.where("parts > 1"),
            max_partitions,
            components,
            shingle_sets,
            min_percent,
        )
    labeled = _with_component_labels(profiles.select("doc_id", "size"), components)
    return labeled.toDF("doc_id", "n_shingles", "component_id")


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    components = find_near_copies(docs, shingle_words, min_percent)
    return corpus.exclude_documents(docs, components.where("doc_id != component_id"))


def build_shingle_sets(texts: pa.ChunkedArray, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes.

    Uses ``tokenize_whitespace``. A text shorter than ``shingle_words`` becomes a single shingle.
    """
    hashes, offsets, _ = words.tokenize_whitespace(texts)
    shingles = words.hash_ngrams(hashes, range(shingle_words))
    shingle_sets = []
    for start, end in itertools.pairwise(offsets.tolist()):
        if end - start >= shingle_words:
            shingle_sets.append(
                words.distinct(shingles[start : end - shingle_words + 1])
            )
        else:
            shingle_sets.append(
                words.hash_ngrams(hashes[start:end], range(max(end - start, 1)))
            )
    return shingle_sets


def _build_profiles(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    num_blocks = corpus.estimate_num_buckets(
        texts, F.octet_length("text") + 128, BLOCK_BYTES
    )
    shift = key_shift(num_blocks * BLOCK_BYTES // 4)
    block_factory = functools.partial(
        _ShingleBlock, n_words=shingle_words, percent=min_percent, shift=shift
    )
    bucketed = texts.withColumn("block", hash_bucket(num_blocks, "doc_id"))
    return materialize(
        tally_blocks(
            bucketed, block_factory, from_arrow_schema(_PROFILE_SCHEMA), num_blocks
        )
    )


class _ShingleBlock(Block):
    """Shingle sets for one block. Counts use truncated hashes, so they can only overestimate.

    Only the first of several identical sets is profiled; the rest reference it via ``other_id``.
    """

    def __init__(self, table: pa.Table, n_words: int, percent: int, shift: np.uint64):
        table = table.sort_by("doc_id")
        self._ids = table["doc_id"].to_pylist()
        self._percent = percent
        sets_by_batch = (
            build_shingle_sets(batch["text"], n_words)
            for batch in words.iter_slices([table])
        )
        self._sets = list(itertools.chain.from_iterable(sets_by_batch))
        self.keys = np.concatenate(self._sets)[None] >> shift
        self.marks = self.keys[:0].view(np.int64)

    def finish(self, tally: Tally) -> pa.Table:
        rows, canonical_ids, start = [], {}, 0
        for doc_id, shingles in zip(self._ids, self._sets):
            size = len(shingles)
            counts = tally.counts[start : start + size]
            start = start + size
            prefix_size = min(size * (100 - self._percent) // 100 + 1, size)
            num_unshared = np.count_nonzero(counts == 1)
            rows.append({"doc_id": doc_id, "size": size})
            if num_unshared >= prefix_size:
                continue
            if (
                canonical_id := canonical_ids.setdefault(shingles.tobytes(), doc_id)
            ) != doc_id:
                rows[-1]["other_id"] = canonical_id
            else:
                prefix = np.argsort(counts, kind="stable")[num_unshared:prefix_size]
                rows[-1] |= {
                    "unshared": num_unshared,
                    "typicality": np.log(counts[prefix]).sum() / prefix_size,
                    "prefix": shingles[prefix].view(np.int64),
                    "shingles": shingles.tobytes(),
                }
        return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)


def _assign_cells(
    shingle_sets: DataFrame, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the cell members with their ``part``, and the cells with ``parts`` and ``pivots``."""
    # Positional filter: the first shared shingle bounds the overlap, and thus the size of a match.
    remaining = F.col("size") - F.col("unshared") - F.col("position")
    max_match_size = F.floor(remaining * (100 + min_percent) / min_percent) - F.col(
        "size"
    )
    postings = materialize(
        shingle_sets.select(
            "*", F.posexplode("prefix").alias("position", "shingle")
        ).select(
            "shingle", "doc_id", "size", "typicality", max_match_size.alias("reach")
        )
    )
    shingles = materialize(
        postings.groupBy("shingle")
        .agg(
            F.min_by("doc_id", F.struct(-F.col("typicality"), "doc_id")).alias("cell"),
            F.min("size").alias("smallest"),
            ((F.count("*") > 1) & F.bool_or(F.col("reach") >= F.col("size"))).alias(
                "can_link"
            ),
        )
        .where("can_link")
    )
    members = materialize(
        lookup_join(postings, shingles, "shingle", "doc_id", "inner")
        .where("reach >= smallest")
        .select("cell", "doc_id", "size")
        .distinct()
    )
    random_pivots = [
        F.min_by("doc_id", F.xxhash64("doc_id", F.lit(seed)))
        for seed in range(RANDOM_PIVOTS)
    ]
    member_count = F.count("*").alias("n")
    cells = materialize(
        members.groupBy("cell")
        .agg(
            _parts().alias("parts"),
            F.array("cell", *random_pivots).alias("pivots"),
            member_count,
        )
        .where("n > 1")
    )
    members = lookup_join(
        members, cells.select("cell", "parts"), "cell", "doc_id", "inner"
    )
    return members.withColumn("part", hash_bucket(F.col("parts"), "doc_id")), cells


def _parts() -> Column:
    """Return a group's partition count by weight, capped so that pivots do not dominate."""
    by_weight = F.ceil(F.sum(F.col("size") + SET_WEIGHT) / PART_WEIGHT)
    return F.least(by_weight, F.ceil(F.count("*") / RANDOM_PIVOTS)).cast("int")


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _with_pivots(members: DataFrame, cells: DataFrame) -> DataFrame:
    pivots = cells.where("parts > 1").withColumn(
        "doc_id", F.explode(F.array_distinct("pivots"))
    )
    pivots = pivots.select("cell", _explode_range("parts").alias("part"), "doc_id")
    return (
        members.select(pivots.columns)
        .union(pivots)
        .withColumn("label", F.col("doc_id"))
    )


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    label = F.coalesce("other_id", "doc_id").alias("label")
    return df.join(components, "doc_id", "left").select(*df.columns, label)


def _link_across_partitions(
    members: DataFrame,
    max_partitions: int,
    components: DataFrame,
    shingle_sets: DataFrame,
    min_percent: int,
) -> DataFrame:
    """Return the connected components after adding the edges between each cell's partitions."""
    labeled = materialize(_with_component_labels(members, components))
    most_common_label = F.max_by("label", F.struct("count", "label")).alias("doc_id")
    largest_components = materialize(
        labeled.groupBy("cell", "label").count().groupBy("cell").agg(most_common_label)
    )
    partitions = range(MEETING_GROWTH)
    while partitions.start < max_partitions:
        main_labels = materialize(
            _with_component_labels(largest_components, components).select(
                "cell", F.col("label").alias("main")
            )
        )
        groups = _build_comparison_groups(
            labeled.where(F.col("parts") > partitions.start), main_labels, partitions
        )
        edges = materialize(_link_within_partitions(groups, shingle_sets, min_percent))
        if not edges.isEmpty():
            components = connected_components(components.unionByName(edges))
            labeled = materialize(_with_component_labels(members, components))
        partitions = range(partitions.stop, partitions.stop * MEETING_GROWTH)
    return components


def _build_comparison_groups(
    members: DataFrame, main_labels: DataFrame, partitions: range
) -> DataFrame:
    """Pair each given partition with each bucket of members outside the cell's main component."""
    outliers = lookup_join(members, main_labels, "cell", "doc_id", "inner").where(
        "label != main"
    )
    outliers = materialize(outliers.drop("main"))
    bucket_counts = materialize(
        outliers.groupBy("cell").agg(_parts().alias("portions"))
    )

    target_partitions = F.sequence(
        F.lit(partitions.start), F.least("parts", F.lit(partitions.stop)) - 1
    )
    replicated_outliers = lookup_join(
        outliers, bucket_counts, "cell", "doc_id", "inner"
    ).withColumns(
        {
            "part": F.explode(target_partitions),
            "portion": hash_bucket(F.col("portions"), "doc_id"),
        }
    )
    target_members = members.where(
        F.col("part").between(partitions.start, partitions.stop - 1)
    )
    target_members = lookup_join(
        target_members, bucket_counts, "cell", "doc_id", "inner"
    )
    groups = replicated_outliers.unionByName(
        target_members.withColumn("portion", _explode_range("portions"))
    )
    return groups.select("cell", "part", "portion", "doc_id", "label")


def _link_within_partitions(
    assignments: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return edges between the labels of similar documents in the same group.

    The grouping key is every column of ``assignments`` except ``doc_id`` and ``label``.
    """

    def find_edges(table: pa.Table) -> pa.Table:
        _, unique_idx = np.unique(table["doc_id"].to_numpy(), return_index=True)
        shingle_bytes = words.to_utf8_bytes(table["shingles"])
        labels = table["label"].to_numpy()[unique_idx]
        group_sets = [np.frombuffer(shingle_bytes[i], np.uint64) for i in unique_idx]
        new_labels = cluster_similar_sets(group_sets, labels, min_percent)
        return pa.table(
            {
                "doc_id": labels[labels != new_labels],
                "other_id": new_labels[labels != new_labels],
            }
        )

    group_cols = [
        name for name in assignments.columns if name not in ("doc_id", "label")
    ]
    with_shingles = assignments.join(
        shingle_sets.select("doc_id", "shingles"), "doc_id"
    )
    return with_shingles.groupBy(group_cols).applyInArrow(
        find_edges, "doc_id long, other_id long"
    )
