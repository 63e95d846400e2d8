"""Look up review terms in a lookup table of any size."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from starsift.operators.joins import lookup_join
from starsift.sources.scratch import stage

# Together these limits keep the inlined literal within 10 MB.
MAX_INLINE_TERMS = 20_000
MAX_INLINE_ENTRY_BYTES = 500
# Memory limit for a broadcast table in a Python worker: about two million word forms.
MAX_BROADCAST_BYTES = 256 * 2**20
_BYTES_PER_ENTRY = 100


class TermTable:
    """A lookup table that maps each ``term`` to one ``entry`` of any type.

    Up to ``MAX_INLINE_TERMS`` entries are inlined in the query plan as a literal. A table of up to
    ``MAX_BROADCAST_BYTES``, such as all word forms of a language, is broadcast and queried in Arrow
    batches. Neither strategy explodes or shuffles the reviews. Larger tables are joined to the
    exploded terms, which are then regrouped by review.
    """

    def __init__(self, entries: DataFrame):
        entry_json = F.to_json(F.create_map("term", "entry"))
        inline_json = F.when(
            F.octet_length(entry_json) <= MAX_INLINE_ENTRY_BYTES, entry_json
        )
        sample = entries.select(F.hash("term"), inline_json).take(MAX_INLINE_TERMS + 1)
        self._entry_type = entries.schema["entry"].dataType
        self._broadcast = self._table = None
        if len(sample) <= MAX_INLINE_TERMS and all(text for _, text in sample):
            self._n_buckets = len(sample) // 2 + 1
            self._buckets = _bucketed_map_literal(
                sample, self._n_buckets, self._entry_type
            )
            return
        self._table = stage(entries)
        size_bytes = self._table.agg(
            F.sum(F.octet_length(entry_json) + _BYTES_PER_ENTRY)
        ).first()[0]
        if size_bytes <= MAX_BROADCAST_BYTES:
            arrow_table = self._table.toArrow()
            lookup = (
                pd.Index(arrow_table["term"].to_pandas()),
                arrow_table["entry"].combine_chunks(),
            )
            self._broadcast = entries.sparkSession.sparkContext.broadcast(lookup)

    def translate(
        self,
        df: DataFrame,
        key: str,
        terms: Column,
        output_col: str,
        keep_unknown: bool = False,
    ) -> DataFrame:
        """Add an array column ``output_col`` containing the entry for each of the ``terms``.

        Unknown terms map to null, or to themselves if ``keep_unknown`` is set. The ``key`` column
        must be unique.
        """

        def resolve_entry(term: Column, entry: Column) -> Column:
            return F.coalesce(entry, term) if keep_unknown else entry

        if self._broadcast:
            lookup_udf = _make_batch_lookup(
                self._broadcast, self._entry_type, keep_unknown
            )
            return df.withColumn(output_col, lookup_udf(terms))
        if self._table is None:
            values = F.transform(
                terms, lambda term: resolve_entry(term, self._inline_entry(term))
            )
            return df.withColumn(output_col, values)
        tokens = df.select(key, F.posexplode(terms).alias("place", "term"))
        indexed_value = F.struct(
            "place", resolve_entry(F.col("term"), F.col("entry")).alias("value")
        )
        values = (
            lookup_join(tokens, self._table, "term", [key, "place"])
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(indexed_value))["value"].alias(output_col))
        )
        return df.join(values, key, "left").select(*df.columns, output_col)

    def _inline_entry(self, term: Column) -> Column:
        return F.try_element_at(
            self._buckets[F.pmod(F.hash(term), self._n_buckets)], term
        )


def _make_batch_lookup(
    table: Broadcast, entry_type: DataType, keep_unknown: bool
) -> Callable:
    """Build an Arrow UDF mapping term arrays to entry arrays, with one lookup per term per batch."""

    @F.arrow_udf(ArrayType(entry_type))
    def search(term_arrays: pa.Array) -> pa.Array:
        (index, entries), terms = table.value, term_arrays.flatten().dictionary_encode()
        positions = index.get_indexer(terms.dictionary.to_pandas())
        values = entries.take(pa.array(positions, mask=positions < 0))
        if keep_unknown:
            values = pc.coalesce(values, terms.dictionary)
        offsets = np.cumsum(
            [0, *term_arrays.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, values.take(terms.indices), mask=term_arrays.is_null()
        )

    return search


def _bucketed_map_literal(
    entries: list[Row], n_buckets: int, entry_type: DataType
) -> Column:
    """Build an array of hash-bucketed maps. Spark scans maps linearly, so one large map is slow."""
    buckets: list[list[str]] = [[] for _ in range(n_buckets)]
    for term_hash, entry_json in entries:
        buckets[term_hash % n_buckets].append(entry_json[1:-1])
    maps = ",".join("{" + ",".join(bucket) + "}" for bucket in buckets)
    return F.from_json(F.lit(f"[{maps}]"), ArrayType(MapType(StringType(), entry_type)))
