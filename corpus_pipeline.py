"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and is materialized as Parquet in the shared
folder, so losing an executor recomputes at most part of one stage. The four filter stages preserve
all input columns, regardless of their names.

Every stage drops rows with a null ``doc_id``, treats rows with the same ``doc_id`` as one document,
processes long texts without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.llm import decontamination, exact_dedup, jaccard, language_id, queries
from starsift.llm.corpus import materialize
from starsift.sources.filesystem import FileSystem
from starsift.sources.scratch import scratch_scope, get_shared_folder


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no clearly identified language.

    The language model is trained on the documents with a non-null ``lang``.
    """
    return language_id.drop_unidentified(docs, language_id.train_languages(docs))


def keep_first_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the lowest id. Null is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_first_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are not clustered."""
    return jaccard.drop_near_copies(docs, shingle_words=5, min_percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts containing an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with token ids. A null or empty text yields one end token."""
    return queries.pack(docs)


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_first_copy),
    ("jaccard_join", keep_first_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. The result is kept until the application exits."""
    docs = queries.read(spark, sf_dir)
    previous_folder = None
    shared_dir = get_shared_folder(spark)
    for name, stage in STAGES:
        folder = FileSystem(spark, shared_dir).new_folder(
            shared_dir, f"starsift-{name}"
        )
        folder.remove_at_exit()
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), f"{folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
