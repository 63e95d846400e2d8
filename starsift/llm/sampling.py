"""Bounded stratified sampling of labeled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import materialize

MAX_LABELS = 256


def sample_training_data(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[DataFrame, dict]:
    """Return up to ``max_rows`` full texts with their ``label``, and the original label counts.

    ``labels`` must have one row per ``doc_id``. Rare labels keep all their rows, and the others
    split the remaining budget about evenly. Rows are sampled by id hash before any text is read,
    and the sampled ids are broadcast to avoid shuffling the corpus.
    """
    labels = materialize(
        labels.dropna().join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    counts_df = materialize(labels.groupBy("label").count())
    label_counts = dict(counts_df.take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"There may be {MAX_LABELS} different labels")
    # Estimate each row's rank within its label, and prune ranks too large to be sampled.
    rank = F.abs(F.xxhash64("doc_id") / 2.0**63) * F.col("count")
    candidates = labels.join(F.broadcast(counts_df), "label").filter(
        rank < 2 * max_rows + 100
    )
    sampled = candidates.orderBy(rank, "doc_id").limit(max_rows).drop("count")
    return materialize(texts.join(F.broadcast(sampled), "doc_id")), label_counts
