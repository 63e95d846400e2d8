"""Exact deduplication using polynomial fingerprints (Karp and Rabin, 1987) and byte comparison.

The fingerprint of the bytes ``b`` is the sum of ``b[i] * 256**i`` modulo a prime. The fingerprint
of a concatenation is that of the first string plus that of the second times ``256**len(first)``,
so the chunks of a large document can be hashed in separate tasks and summed by Spark.

Fingerprints only identify candidates. Each candidate is compared chunk by chunk with the first
document that has the same fingerprint, so the result is exact even with hash collisions.
"""

import functools

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm import corpus
from starsift.llm.corpus import materialize
from starsift.operators.joins import lookup_join
from starsift.shipping import distribute_package

CHUNK_BYTES = 2**16
# A safe prime below 2**63, so the powers of 256 don't repeat within any text.
PRIME = 6364136223846799187

_FINGERPRINT_COLUMNS = ["n_bytes", "fingerprint"]


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " ")


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, prime: int = PRIME
) -> DataFrame:
    """Group documents whose texts are identical after ``normalize_whitespace``.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document; the smallest id
    in each group is kept. Null and empty texts form one group. Long texts are compared in full, and
    groups of any size are distributed across tasks. See ``corpus.select_texts`` for input handling.
    Empty input returns no rows.
    """
    texts = corpus.select_texts(docs)
    keep_id = F.coalesce("keep_id", "doc_id")
    return texts.join(
        _resolve_duplicate_groups(texts, chunk_bytes, prime), "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, preserving all columns."""
    return corpus.exclude_documents(
        docs, find_exact_duplicates(docs).filter(~F.col("kept"))
    )


def compute_fingerprints(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES, prime: int = PRIME
) -> DataFrame:
    """Compute each normalized text's ``n_bytes`` and ``fingerprint``, independent of chunk size."""
    distribute_package(texts.sparkSession)

    @F.arrow_udf("long")
    def hash_chunks(chunks: pa.Array, offsets: pa.Array) -> pa.Array:
        hashes = [
            None if chunk is None else _shifted_hash(chunk, offset, prime)
            for chunk, offset in zip(chunks.to_pylist(), offsets.to_pylist())
        ]
        return pa.array(hashes, pa.int64())

    # Hash single-chunk texts map-side so that only the chunks of longer texts are shuffled.
    is_single_chunk = F.col("n_bytes") <= chunk_bytes
    repartitioned = (
        _chunk_texts(texts, chunk_bytes)
        .withColumn(
            "term", hash_chunks(F.when(is_single_chunk, F.col("piece")), "start")
        )
        .withColumn("piece", F.when(~is_single_chunk, F.col("piece")))
        .repartition("doc_id", "start")
    )
    chunk_hashes = repartitioned.withColumn(
        "term", F.coalesce("term", hash_chunks("piece", "start"))
    )
    fingerprint = F.sum(F.col("term").cast("decimal(20, 0)")) % prime
    return chunk_hashes.groupBy("doc_id", "n_bytes").agg(
        fingerprint.cast("long").alias("fingerprint")
    )


def _shifted_hash(chunk: bytes, offset: int, prime: int) -> int:
    return int.from_bytes(chunk, "little") % prime * pow(256, offset, prime) % prime


def _chunk_texts(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    return corpus.split_into_byte_chunks(
        texts.withColumn("text", normalize_whitespace(F.col("text"))), chunk_bytes
    )


@corpus.keeps_only_result
def _resolve_duplicate_groups(
    texts: DataFrame, chunk_bytes: int, prime: int
) -> DataFrame:
    """Verify candidates against their group's canonical document, regrouping any collisions."""
    unresolved = materialize(compute_fingerprints(texts, chunk_bytes, prime))
    verified_dfs = []
    while True:
        canonical_ids = unresolved.groupBy(_FINGERPRINT_COLUMNS).agg(
            F.min("doc_id").alias("keep_id"), F.count("*").alias("suspects")
        )
        canonical_ids = materialize(
            canonical_ids.filter("suspects > 1").drop("suspects")
        )
        candidates = materialize(
            lookup_join(
                unresolved, canonical_ids, _FINGERPRINT_COLUMNS, "doc_id", "inner"
            )
        )
        collisions = _find_hash_collisions(
            texts, candidates.select("doc_id", "keep_id"), chunk_bytes
        )
        verified_dfs.append(candidates.join(collisions, "doc_id", "left_anti"))
        if collisions.isEmpty():
            break
        unresolved = candidates.drop("keep_id").join(collisions, "doc_id", "left_semi")

    members = functools.reduce(DataFrame.unionByName, verified_dfs).select(
        "doc_id", "keep_id"
    )
    group_sizes = materialize(
        members.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    )
    return lookup_join(members, group_sizes, "keep_id", "doc_id", "inner")


def _find_hash_collisions(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return candidates that differ from their ``keep_id``, comparing one chunk pair at a time."""
    chunks = materialize(
        _chunk_texts(corpus.join_texts(candidates, texts), chunk_bytes)
    )
    is_canonical = F.col("doc_id") == F.col("keep_id")
    canonical_chunks = chunks.filter(is_canonical).select(
        "keep_id", "start", F.col("piece").alias("original")
    )
    pairs = lookup_join(
        chunks.filter(~is_canonical),
        canonical_chunks,
        ["keep_id", "start"],
        "doc_id",
        "inner",
    )
    return materialize(pairs.filter("piece != original").select("doc_id").distinct())
