"""Merge the four word tables into a lemma lookup and a sentiment lookup.

The lookups are separate because a language has far more word forms than sentiment terms: the
sentiment lookup can still be inlined as a literal when the lemma lookup is too large for that.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.terms import TermTable

# Contrastive conjunctions: the text that follows one carries the review's dominant sentiment.
CONTRAST_WORDS = ("pero",)


def build_lemma_dictionary(lemmas: DataFrame, stopwords: DataFrame) -> TermTable:
    """Map each known form to its lemma. Stop words map to ``''``, overriding ``lemmas``."""
    forms = lemmas.selectExpr("form AS term", "lemma").union(
        stopwords.selectExpr("term", "''")
    )
    return TermTable(forms.groupBy("term").agg(F.min("lemma").alias("entry")))


def build_sentiment_dictionary(
    lexicon: DataFrame,
    modifiers: DataFrame,
    contrast_words: Sequence[str] = CONTRAST_WORDS,
) -> TermTable:
    """Map each term to its ``valence``, ``boost``, and ``negates`` and ``contrasts`` flags.

    Boosters get a null valence, even if the lexicon defines one.
    """
    effects = modifiers.selectExpr(
        "term",
        "if(kind = 'booster', delta, NULL) AS boost",
        "kind = 'negation' AS negates",
    )
    contrasts = lexicon.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(contrast_words))).alias("term"),
        F.lit(True).alias("contrasts"),
    )
    entry = F.struct(
        F.when(F.max("boost").isNull(), F.max("valence")).alias("valence"),
        *(F.max(name).alias(name) for name in ("boost", "negates", "contrasts")),
    )
    return TermTable(
        lexicon.unionByName(effects, allowMissingColumns=True)
        .unionByName(contrasts, allowMissingColumns=True)
        .groupBy("term")
        .agg(entry.alias("entry"))
    )
