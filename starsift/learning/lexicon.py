"""Learn a sentiment lexicon, including slang and misspellings, from star ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.vocabulary import aggregate_word_ratings
from starsift.schemas import LEXICON
from starsift.sources.scratch import stage

MAX_VALENCE = 4.0
# Scaled so that a rating two stars above average maps to the maximum valence.
VALENCE_PER_STAR = 2.0
# Smoothing prior: add this many average-rated reviews per word to shrink rare words towards 0.
PRIOR_REVIEW_COUNT = 5


def learn_valences(facts: DataFrame) -> DataFrame:
    """Estimate each frequent word's ``valence`` from its reviews' deviation from the mean rating."""
    word_stats = stage(aggregate_word_ratings(facts))
    mean_rating = word_stats.agg(F.sum("rating_sum") / F.sum("n_resenas")).scalar()
    deviation_sum = F.col("rating_sum") - F.col("n_resenas") * mean_rating
    valence = (
        VALENCE_PER_STAR * deviation_sum / (F.col("n_resenas") + PRIOR_REVIEW_COUNT)
    )
    clamped = F.greatest(F.lit(-MAX_VALENCE), F.least(F.lit(MAX_VALENCE), valence))
    return word_stats.select("word", "n_resenas", clamped.alias("valence"))


def to_lexicon(learned_valences: DataFrame) -> DataFrame:
    """Convert learned valences to the lexicon schema used by the sentiment scorer."""
    valence = F.col("valence").cast(LEXICON["valence"].dataType)
    return learned_valences.select(F.col("word").alias("term"), valence)


def join_known_valences(learned_valences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Left join ``lexicon`` to add each word's ``known_valence``, which is null if unmatched."""
    known_valences = lexicon.selectExpr("term AS word", "valence AS known_valence")
    return learned_valences.join(known_valences, "word", "left")
