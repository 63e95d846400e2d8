"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import materialize
from starsift.operators.joins import lookup_join


def connected_components(links: DataFrame) -> DataFrame:
    """Reduce (``doc_id``, ``other_id``) edges to one per node, to its component's smallest id.

    The smallest node of a component gets no row. No step increases the edge count, a chain
    converges in logarithmically many steps, and joins are salted for high-degree nodes.
    """
    links = _canonicalize_edges(links)
    for step in itertools.cycle([_small_star, _large_star]):
        min_neighbours = materialize(
            links.groupBy("doc_id").agg(
                F.min("other_id").alias("lowest"), F.count("*").alias("n")
            )
        )
        parents = links.select(F.col("other_id").alias("doc_id")).distinct()
        unconverged = min_neighbours.filter("n > 1").unionByName(
            min_neighbours.join(parents, "doc_id", "left_semi")
        )
        if unconverged.isEmpty():
            return links
        links = _canonicalize_edges(step(links, min_neighbours.drop("n")))


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Orient edges from the larger id to the smaller, dropping self-loops and duplicates."""
    larger = F.greatest("doc_id", "other_id")
    smaller = F.least("doc_id", "other_id")
    oriented = links.select(larger.alias("doc_id"), smaller.alias("other_id"))
    return materialize(oriented.filter("doc_id != other_id").distinct())


def _small_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_id = F.expr("if(other_id = lowest, doc_id, other_id)")
    joined = lookup_join(links, lowest, "doc_id", "other_id", "inner")
    return joined.select(source_id.alias("doc_id"), F.col("lowest").alias("other_id"))


def _large_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among it and its neighbours."""
    joined = lookup_join(
        links, lowest.withColumnRenamed("doc_id", "other_id"), "other_id", "doc_id"
    )
    return joined.select("doc_id", F.coalesce("lowest", "other_id").alias("other_id"))
