"""Predefined queries that run the corpus operators on the tables in a data directory.

The queries read ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and ``benchmark``
(item_id, text), and return digests instead of full texts.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import (
    decontamination,
    exact_dedup,
    jaccard,
    language_id,
    licenses,
    lm_scoring,
    packing,
    sharding,
    suffix_dedup,
    toxicity,
)
from starsift.llm.corpus import cv_fold, select_texts
from starsift.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return licenses.scan_licenses(read(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity, setting ``predicted`` for scores >= 0.7. Holds out a third of the labels."""
    docs = read(spark, data_dir)
    is_held_out = cv_fold(3) == 1
    model = toxicity.train_toxicity(
        docs, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its normalized text."""
    texts = select_texts(read(spark, data_dir))
    digest = F.sha2(exact_dedup.normalize_whitespace(F.col("text")), 256).alias(
        "text_sha256"
    )
    return exact_dedup.find_exact_duplicates(texts).join(
        texts.select("doc_id", digest), "doc_id"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate connected components at 85% Jaccard similarity of four-word shingles."""
    return jaccard.find_near_copies(
        read(spark, data_dir), shingle_words=4, min_percent=85
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability. Training excludes a ``held_out`` tenth."""
    docs = read(spark, data_dir)
    is_held_out = cv_fold(10) == 0
    model = lm_scoring.train_corpus_model(docs.filter(~is_held_out))
    return lm_scoring.score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards whose row counts differ by at most one.

    ``law`` names the balance guarantee. ``grown_shard`` would be the assignment with 17 shards if
    it depended only on the id. Here it also depends on shard capacity, so the column is null.
    """
    text_bytes = F.col("text").cast("binary")
    digests = select_texts(read(spark, data_dir)).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(digests, 16).select(
        *digests.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "hops",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for substring deduplication with a 100-byte minimum."""
    return suffix_dedup.remove_repeats(read(spark, data_dir), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes a ``held_out`` fifth."""
    docs = read(spark, data_dir)
    is_held_out = cv_fold(5) == 0
    model = language_id.train_languages(docs.filter(~is_held_out))
    preds = language_id.identify_languages(docs, model)
    return preds.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document chunk in packed sequences of up to 4,096 tokens."""
    chunks = pack(read(spark, data_dir))
    return chunks.select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "window", "step_id"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and closest benchmark item."""
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read(spark, data_dir), benchmark)


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack with the word-level tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.pack_documents(
        docs, path, END_OF_DOCUMENT, windows=(1024, 2048, 4096)
    )
