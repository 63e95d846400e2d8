"""Shared helpers for corpus operators: input normalization and staging of intermediate results."""

import functools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.session import using
from starsift.sources.scratch import create_scratch_folder, scratch_scope, stage

MAX_BROADCAST_IDS = 2**22
# Bloom filter size limit in 64-bit words, allocated at one word per four ids.
MAX_FILTER_WORDS = 2**23
# Once a step's result is written, its shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def documents(df: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping all columns.

    Rows with a null id are dropped. Among rows sharing an id, the one whose text sorts last is
    kept, with ties going to the greatest other values. The duplicate check reads only the ids; if
    they are unique, no other column is shuffled.
    """
    df = df.filter(F.col("doc_id").isNotNull())
    if df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return df
    row_struct = F.struct("*")
    sort_key = F.struct(*({"text"} & set(df.columns)), row_struct.cast("string"))
    return (
        df.groupBy("doc_id")
        .agg(F.max_by(row_struct, sort_key).alias("row"))
        .select("row.*")
    )


def select_texts(df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (empty if null), deduplicated as in ``documents``."""
    projected = df.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return documents(projected)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def exclude_documents(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the ``documents`` whose ``doc_id`` is not in ``excluded``, keeping all columns.

    The anti join broadcasts up to ``MAX_BROADCAST_IDS`` ids; larger sets require a shuffle.
    """
    ids = materialize(excluded.select(F.col("doc_id").alias("unwanted_id")))
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    df = documents(df)
    return df.join(ids, df["doc_id"] == ids["unwanted_id"], "left_anti")


def join_texts(selected: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the selected documents to their texts without shuffling the whole corpus.

    A Bloom filter of the selected ids, capped at ``MAX_FILTER_WORDS``, prefilters the texts during
    the scan. Its false positive rate is about 1% and rises gradually once the cap is reached.
    """
    n_words = min(selected.count() // 4 + 1, MAX_FILTER_WORDS)
    word_index = hash_bucket(n_words, "doc_id")
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int(xxhash64(doc_id, {n}) & 63))" for n in range(4))
    )
    bloom_filter = selected.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    might_contain = (word_index == F.col("word")) & (
        mask.bitwiseAND(F.col("bits")) == mask
    )
    candidates = texts.join(F.broadcast(bloom_filter), might_contain, "left_semi")
    return candidates.join(selected.hint("merge"), "doc_id")


def cv_fold(n_folds: int) -> Column:
    """Return the cross-validation fold: the CRC-32 of the ``doc_id`` string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def hash_bucket(n_buckets: int | Column, *columns: str) -> Column:
    """Hash the columns to a zero-based bucket, so assignment is deterministic on task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


def estimate_num_buckets(df: DataFrame, weight: Column, weight_per_bucket: int) -> int:
    """Return the number of buckets needed for each to hold about ``weight_per_bucket``."""
    return max(
        1, math.ceil((df.agg(F.sum(weight)).first()[0] or 0) / weight_per_bucket)
    )


def split_into_byte_chunks(
    texts: DataFrame, stride: int, overlap: int = 0
) -> DataFrame:
    """Split each text into UTF-8 byte chunks (``piece``) with a ``start`` every ``stride`` bytes.

    Each chunk overlaps the next by ``overlap`` bytes. An empty text yields one empty chunk.
    """
    binary_df = texts.withColumn("text", F.col("text").cast("binary"))
    starts = F.sequence(
        F.lit(0), F.greatest(F.length("text") - overlap - 1, F.lit(0)), F.lit(stride)
    )

    def build_chunk(start: Column) -> Column:
        content = F.substring("text", start + 1, stride + overlap)
        return F.struct(start.cast("long").alias("start"), content.alias("piece"))

    other_cols = [name for name in texts.columns if name != "text"]
    with_length = binary_df.withColumn("n_bytes", F.length("text").cast("long"))
    return with_length.select(
        *other_cols, "n_bytes", F.inline(F.transform(starts, build_chunk))
    )


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Stage ``df`` in shared storage, where it survives executor loss, and clean up shuffle files."""
    with using(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df, path)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate files."""

    @functools.wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_dir = create_scratch_folder(df.sparkSession, "result")
        with scratch_scope():
            return materialize(operator(df, *args, **kwargs), f"{result_dir}/rows")

    return wrapper
