"""A model that predicts a review's star rating from its text, trained on the stored reviews.

It is a naive Bayes classifier over the five ratings, with negation marking. Training is a single
counting pass. Feature hashing keeps the model a fixed size, and inference needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import has_text, join_terms, word_tokens
from starsift.operators.columns import compute_once
from starsift.operators.enrichment import with_sentiment
from starsift.operators.vocabulary import filter_rated_texts

RATINGS = (1, 2, 3, 4, 5)
NEUTRAL_RATING = 3.0
RATINGS_BY_LABEL = {"NEG": (1, 2), "NEU": (3,), "POS": (4, 5)}

N_FEATURES = 2**16
# Most hashed features never occur, so the usual add-one smoothing would swamp the observed counts.
SMOOTHING = 0.1

# Spanish negation words, with or without accents. Each negates the next three words.
_NEGATION = "jam[aá]s|nada|ni|ning[uú]n|ninguna|no|nunca|sin|tampoco"
_NEXT_WORD = r"\s++(\p{L}++)"
_NEGATED_WORDS = (
    rf"(?<!\p{{L}})(?:{_NEGATION}){_NEXT_WORD}(?:{_NEXT_WORD})?(?:{_NEXT_WORD})?"
)
# Words are stemmed to their first six letters. Emoji and emoticon parentheses are features too.
_FEATURE_PATTERN = r"([\p{L}_]{3,6}+|[\p{So}()])\p{L}*+ ?"


def text_features(text: Column) -> Column:
    """Extract word stems, skipping very short words and prefixing negated ones with ``_``."""
    marked = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), _NEGATED_WORDS, "_$1 _$2 _$3"
    )
    return F.regexp_extract_all(marked, F.lit(_FEATURE_PATTERN), 1)


def rating_to_label(rating: Column) -> Column:
    """Map a star rating to a sentiment label."""
    return F.when(rating < 2.5, "NEG").when(rating >= 3.5, "POS").otherwise("NEU")


def _with_features(df: DataFrame, text: str, n_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_stems", outputCol="_features", numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("_stems", text_features(F.col(text))))


class RatingModel:
    """A trained rating classifier. Blank texts are always treated as neutral."""

    def __init__(self, nb_model: NaiveBayesModel):
        self._bayes = nb_model

    @classmethod
    def train(cls, facts: DataFrame, n_features: int = N_FEATURES) -> "RatingModel":
        """Train on the fact rows that have text and a valid rating."""
        # Add one empty review per rating so that classes absent from the data stay in the model.
        all_ratings = facts.sparkSession.range(
            RATINGS[0], RATINGS[-1] + 1, numPartitions=1
        )
        training_df = (
            filter_rated_texts(facts)
            .select("rating", "resena_texto")
            .union(all_ratings.select("id", F.lit("")))
            .withColumn("label", F.col("rating") - RATINGS[0])
        )
        estimator = NaiveBayes(
            featuresCol="_features",
            probabilityCol="_probability",
            predictionCol="",
            rawPredictionCol="",
            smoothing=SMOOTHING,
        )
        return cls(
            estimator.fit(_with_features(training_df, "resena_texto", n_features))
        )

    @classmethod
    def load(cls, path: str) -> "RatingModel":
        """Load a saved model from ``path``."""
        return cls(NaiveBayesModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not exist yet."""
        self._bayes.save(path)

    def classify(self, df: DataFrame, text: str) -> DataFrame:
        """Add the likeliest ``sentimiento_etiqueta`` and its ``confidence``, null without text."""
        candidates = [
            F.struct(
                _rating_probability(ratings).alias("chance"),
                F.lit(label).alias("label"),
            )
            for label, ratings in RATINGS_BY_LABEL.items()
        ]
        best = F.when(F.col("_chances").isNotNull(), F.greatest(*candidates))
        output_cols = {
            "sentimiento_etiqueta": F.coalesce(best["label"], F.lit("NEU")),
            "confidence": F.round(best["chance"], 12),
        }
        return self._with_chances(df, text).withColumns(output_cols).drop("_chances")

    def predict(self, df: DataFrame, text: str) -> DataFrame:
        """Add the expected rating as ``predicted``."""
        expected = sum(rating * _rating_probability([rating]) for rating in RATINGS)
        predicted = F.coalesce(F.round(expected, 12), F.lit(NEUTRAL_RATING))
        return (
            self._with_chances(df, text)
            .withColumn("predicted", predicted)
            .drop("_chances")
        )

    def enrich(self, df: DataFrame, text: str, key: str) -> DataFrame:
        """Add sentiment and processed text, as an ``Enricher`` that needs no lexicon tables.

        The score is the expected rating scaled to -1..1. The processed text excludes Spark's
        default Spanish stop words.
        """
        stop_words = StopWordsRemover.loadDefaultStopWords("spanish")
        words = F.filter(word_tokens(F.col(text)), lambda word: ~word.isin(stop_words))
        rated = self.predict(df, text).withColumn(
            "comentario_procesado", join_terms(words)
        )
        return with_sentiment(rated, (F.col("predicted") - NEUTRAL_RATING) / 2).drop(
            "predicted"
        )

    def _with_chances(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``_chances``, the probability of each rating; null where there is no text."""
        scored = self._bayes.transform(
            _with_features(df, text, self._bayes.numFeatures)
        )
        probabilities = F.when(has_text(F.col(text)), vector_to_array("_probability"))
        return compute_once(scored, {"_chances": probabilities}).select(
            *df.columns, "_chances"
        )


def _rating_probability(ratings: Sequence[int]) -> Column:
    return sum(F.col("_chances")[RATINGS.index(rating)] for rating in ratings)


def _has_valid_rating() -> Column:
    return F.coalesce(F.col("rating").between(RATINGS[0], RATINGS[-1]), F.lit(False))


def fill_ratings(predictions: DataFrame) -> DataFrame:
    """Add ``rating_final``, imputing null or invalid ratings and flagging them ``was_filled``."""
    valid_rating = F.when(_has_valid_rating(), F.col("rating").cast("double"))
    return predictions.withColumns(
        {
            "was_filled": valid_rating.isNull(),
            "rating_final": F.coalesce(valid_rating, "predicted"),
        }
    )


def evaluate_label_accuracy(predictions: DataFrame, text: str) -> DataFrame:
    """Compute label accuracy against the star ratings, along with a majority-class baseline."""
    true_label = rating_to_label(F.col("rating"))
    class_frequencies = [
        F.avg((true_label == label).cast("int")) for label in RATINGS_BY_LABEL
    ]
    return predictions.filter(_has_valid_rating() & F.col(text).isNotNull()).agg(
        F.count("*").alias("n_rated"),
        F.avg((F.col("sentimiento_etiqueta") == true_label).cast("int")).alias(
            "accuracy"
        ),
        F.greatest(*class_frequencies).alias("baseline"),
    )


def evaluate_rating_mae(predictions: DataFrame, text: str) -> DataFrame:
    """Compute the mean absolute error of the predictions, along with an always-neutral baseline."""
    rating = F.col("rating").cast("double")
    return predictions.filter(_has_valid_rating() & F.col(text).isNotNull()).agg(
        F.count("*").alias("n_rated"),
        F.avg(F.abs(F.col("predicted") - rating)).alias("error"),
        F.avg(F.abs(NEUTRAL_RATING - rating)).alias("baseline"),
    )
