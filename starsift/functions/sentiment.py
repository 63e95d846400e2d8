"""Lexicon and rule-based sentiment scoring, based on VADER (Hutto and Gilbert, ICWSM 2014).

Implements the five published heuristics: capitalisation, boosters, negation, contrast and
punctuation. Idioms are not supported. Valences are summed as decimals, so a score never depends
on rounding order.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.arrays import evaluate_once
from starsift.schemas import SCORE

# Published heuristic weights.
ALL_CAPS_BOOST = Decimal("0.733")
BOOSTER_WEIGHT_BY_DISTANCE = {1: Decimal("1"), 2: Decimal("0.95"), 3: Decimal("0.9")}
NEGATION_FACTOR = Decimal("-0.74")
BEFORE_CONTRAST = Decimal("0.5")
AFTER_CONTRAST = Decimal("1.5")
PER_EXCLAMATION = Decimal("0.292")
MAX_EXCLAMATIONS = 4
PER_QUESTION = Decimal("0.18")
MANY_QUESTIONS = Decimal("0.96")
NORMALISATION_ALPHA = 15

# Inclusive score thresholds for the positive and negative labels.
POSITIVE_FROM = Decimal("0.05")
NEGATIVE_FROM = Decimal("-0.05")

_VALENCE_SUM_TYPE = "decimal(24,8)"


def sentiment_score(text: Column, tokens: Column, entries: Column) -> Column:
    """Score a text from -1 to 1, returning 0 if it is null or contains no lexicon words.

    ``entries`` holds the dictionary entry for each of the ``tokens``: a struct with ``valence``,
    ``boost``, ``negates`` and ``contrasts``, or null for an unknown token.
    """
    review = F.struct(
        tokens.alias("tokens"),
        entries.alias("entries"),
        F.exists(tokens, lambda token: ~_is_all_caps(token)).alias("mixed_case"),
        (F.nullif(F.array_position(entries["contrasts"], True), F.lit(0)) - 1).alias(
            "contrast"
        ),
    )

    def normalise(total: Column) -> Column:
        magnitude = (F.abs(total) + _punctuation_emphasis(text)).cast("double")
        return F.signum(total) * evaluate_once(
            magnitude, lambda x: x / F.sqrt(x * x + NORMALISATION_ALPHA)
        )

    score = evaluate_once(evaluate_once(review, _valence_sum), normalise)
    return F.coalesce(score, F.lit(0.0)).cast(SCORE)


def sentiment_label(
    score: Column,
    positive_from: Decimal = POSITIVE_FROM,
    negative_from: Decimal = NEGATIVE_FROM,
) -> Column:
    """Map a score to POS, NEG or NEU. A null score yields null."""
    return (
        F.when(score >= positive_from, "POS")
        .when(score <= negative_from, "NEG")
        .when(score.isNotNull(), "NEU")
    )


def _is_all_caps(token: Column) -> Column:
    return ~token.rlike(r"\p{Ll}") & token.rlike(r"\p{Lu}")


def _valence_sum(review: Column) -> Column:
    valences = F.transform(
        review["entries"],
        lambda entry, index: F.when(
            entry["valence"].isNotNull(),
            _valence_in_context(entry["valence"], index, review),
        ),
    )
    return F.aggregate(
        F.filter(valences, lambda valence: valence.isNotNull()),
        F.lit(0).cast(_VALENCE_SUM_TYPE),
        lambda acc, valence: (acc + valence).cast(_VALENCE_SUM_TYPE),
    )


def _valence_in_context(valence: Column, index: Column, review: Column) -> Column:
    has_caps_emphasis = review["mixed_case"] & _is_all_caps(review["tokens"][index])
    intensity = F.when(has_caps_emphasis, ALL_CAPS_BOOST).otherwise(Decimal(0))
    is_negated = F.lit(False)
    for distance, weight in BOOSTER_WEIGHT_BY_DISTANCE.items():
        preceding_entry = F.get(review["entries"], index - distance)
        intensity += F.coalesce(preceding_entry["boost"] * weight, F.lit(Decimal(0)))
        is_negated |= preceding_entry["negates"]
    negation = F.when(is_negated, NEGATION_FACTOR).otherwise(Decimal(1))
    contrast = (
        F.when(index < review["contrast"], BEFORE_CONTRAST)
        .when(index > review["contrast"], AFTER_CONTRAST)
        .otherwise(Decimal(1))
    )
    return (
        (valence + F.signum(valence).cast("decimal(1,0)") * intensity)
        * negation
        * contrast
    )


def _punctuation_emphasis(text: Column) -> Column:
    def count_char(char: str) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))

    exclamation_boost = (
        F.least(count_char("!"), F.lit(MAX_EXCLAMATIONS)) * PER_EXCLAMATION
    )
    question_boost = evaluate_once(
        count_char("?"),
        lambda n: F.when(n > 3, MANY_QUESTIONS)
        .when(n > 1, n * PER_QUESTION)
        .otherwise(0),
    )
    return exclamation_boost + question_boost
