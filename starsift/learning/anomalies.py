"""Decision tree classifier for anomaly types, trained on noisy source labels."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.cleaning import ANOMALY_KINDS, CONTENT_FIELDS, count_null_fields
from starsift.sources.scratch import checkpoint

NORMAL_CLASS = "ninguna"
CLASSES = (NORMAL_CLASS, *ANOMALY_KINDS)

TREE_DEPTH = 8
# Minimum fraction of records per leaf, to avoid overfitting to occasional mislabelled records.
MIN_LEAF_SHARE = 0.001


def labelled_class() -> Column:
    """Return the record's source label, or ``NORMAL_CLASS`` if it is missing or unknown."""
    label = F.col("anomaly_type")
    return F.when(label.isin(*ANOMALY_KINDS), label).otherwise(NORMAL_CLASS)


def _signed_log_bucket(value: Column, base: float) -> Column:
    return F.signum(value) * F.ceil(F.log(base, 1 + F.abs(value)))


def _build_features() -> Column:
    """Build the bucketed feature array for a typed record, filling nulls with 0.

    The publication date is relative to the arrival date so the model generalises to later records.
    """
    days_ahead = F.datediff("fecha_publicacion", F.col("recibido").cast("date"))
    features = [
        _signed_log_bucket(F.col("precio"), 1000.0),
        _signed_log_bucket(days_ahead, 4.0),
        _signed_log_bucket(F.abs(F.col("rating") - 3), 1.5),
        count_null_fields(),
        *(F.col(name).isNull() for name in CONTENT_FIELDS),
    ]
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )


def train_tree(typed_df: DataFrame) -> DecisionTreeClassificationModel | None:
    """Fit a decision tree on typed records, returning None for empty input.

    Records are first counted by features and label in a single pass. Training then scans only a
    few hundred weighted rows per tree level, regardless of the feed size.
    """
    label = F.array_position(F.lit(list(CLASSES)), labelled_class()) - 1
    features_df = typed_df.select(
        _build_features().alias("features"), label.alias("label")
    )
    weighted_df = checkpoint(features_df.groupBy("features", "label").count())
    if weighted_df.isEmpty():
        return None
    classifier = DecisionTreeClassifier(
        weightCol="count",
        maxDepth=TREE_DEPTH,
        minWeightFractionPerNode=MIN_LEAF_SHARE,
        seed=0,
    )
    return classifier.fit(
        weighted_df.withColumn("features", array_to_vector("features"))
    )


def classify(
    typed_df: DataFrame, model: DecisionTreeClassificationModel | None
) -> DataFrame:
    """Add a ``predicted`` class column, defaulting to ``NORMAL_CLASS`` if ``model`` is None."""
    if model is None:
        return typed_df.withColumn("predicted", F.lit(NORMAL_CLASS))
    scored_df = model.transform(
        typed_df.withColumn("features", array_to_vector(_build_features()))
    )
    predicted = F.lit(list(CLASSES))[F.col("prediction").cast("int")]
    return scored_df.select(*typed_df.columns, predicted.alias("predicted"))


def precision_and_recall(classified_df: DataFrame) -> DataFrame:
    """Compute per-class precision and recall, using the source labels as ground truth."""
    class_name = F.col("class")
    predicted = F.col("predicted")
    labelled = F.col("labelled")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    true_positives = count_where(predicted == labelled)
    return (
        classified_df.groupBy(predicted, labelled_class().alias("labelled"))
        .count()
        .withColumn("class", F.explode(F.array_distinct(F.array(predicted, labelled))))
        .groupBy(class_name)
        .agg(
            count_where(labelled == class_name).alias("n_labelled"),
            F.try_divide(true_positives, count_where(predicted == class_name)).alias(
                "precision"
            ),
            F.try_divide(true_positives, count_where(labelled == class_name)).alias(
                "recall"
            ),
        )
        .orderBy(class_name)
    )
