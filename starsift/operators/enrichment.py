"""Add processed text, sentiment score and label columns, leaving the original text unchanged."""

from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.sentiment import sentiment_label, sentiment_score
from starsift.functions.text import (
    has_text,
    join_terms,
    lowercase_tokens,
    sentiment_tokens,
    word_tokens,
)
from starsift.operators.sizing import ensure_parallelism
from starsift.operators.terms import TermTable
from starsift.schemas import ENRICHMENT, SCORE

# Takes a DataFrame and the names of its text and unique key columns; sets the enrichment columns.
Enricher = Callable[[DataFrame, str, str], DataFrame]
# Takes a list of texts; returns the processed text and a sentiment score in [-1, 1] for each.
TextModel = Callable[[list[str]], list[tuple[str, float]]]


def lemmatize(df: DataFrame, dictionary: TermTable, text: str, key: str) -> DataFrame:
    """Set ``comentario_procesado`` to the text's lemmas, without stop words and very short ones.

    An unknown form is its own lemma. The result is null if nothing is left.
    """
    lemmas = dictionary.translate(
        df, key, word_tokens(F.col(text)), "_lemmas", keep_unknown=True
    )
    return lemmas.withColumn("comentario_procesado", join_terms(F.col("_lemmas"))).drop(
        "_lemmas"
    )


def score_sentiment(
    df: DataFrame, dictionary: TermTable, text: str, key: str
) -> DataFrame:
    """Set the sentiment score and label from the original text.

    The processed text is unsuitable because it lacks capitalisation, negations and punctuation.
    """
    tokenized = df.withColumn("_tokens", sentiment_tokens(F.col(text)))
    annotated = dictionary.translate(
        tokenized, key, lowercase_tokens(F.col("_tokens")), "_entries"
    )
    return with_sentiment(annotated, _sentiment_score_expr(text)).drop(
        "_tokens", "_entries"
    )


@cache
def _sentiment_score_expr(text: str) -> Column:
    """Build the score expression. Cached, as rebuilding costs half a second per micro-batch."""
    return sentiment_score(F.col(text), F.col("_tokens"), F.col("_entries"))


def with_sentiment(df: DataFrame, score: Column) -> DataFrame:
    """Set ``sentimiento_score`` and derive the sentiment label from the rounded score."""
    scored = df.withColumn("sentimiento_score", score.cast(SCORE))
    return scored.withColumn(
        "sentimiento_etiqueta", sentiment_label(F.col("sentimiento_score"))
    )


def dictionary_enricher(lemmas: TermTable, sentiments: TermTable) -> Enricher:
    """Create an enricher backed by a lemma dictionary and a sentiment dictionary."""

    def enrich(df: DataFrame, text: str, key: str) -> DataFrame:
        return score_sentiment(lemmatize(df, lemmas, text, key), sentiments, text, key)

    return enrich


def python_model_enricher(load_model: Callable[[], TextModel]) -> Enricher:
    """Create an enricher that runs a pretrained Python model in batches, loading it once per task.

    Null and blank texts skip the model: they get null processed text, score 0 and label NEU.
    """

    @F.pandas_udf("processed string, score double")
    def analyse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for batch in batches:
            texts = batch.dropna()
            results = model(texts.tolist()) if len(texts) else []
            yield pd.DataFrame(results, texts.index, ["processed", "score"]).reindex(
                batch.index
            )

    def enrich(df: DataFrame, text: str, key: str) -> DataFrame:
        analysed = df.withColumn(
            "_result", analyse(F.when(has_text(F.col(text)), F.col(text)))
        )
        processed = F.nullif(F.col("_result.processed"), F.lit(""))
        score = F.coalesce("_result.score", F.lit(0.0))
        enriched = with_sentiment(
            analysed.withColumn("comentario_procesado", processed), score
        )
        return enriched.drop("_result")

    return enrich


def enrich_where(facts: DataFrame, condition: Column, enricher: Enricher) -> DataFrame:
    """Enrich the facts matching ``condition`` and flag them ``updated``; pass the rest through.

    The two groups are written to separate files. Facts with no processed text stay pending forever,
    and would otherwise force every later run to rewrite the enriched facts in the same files.
    """
    enriched = enricher(
        ensure_parallelism(facts.where(condition)), "resena_texto", "id_resena_sk"
    )
    unchanged = facts.where(~condition | condition.isNull()).withColumn(
        "updated", F.lit(False)
    )
    return enriched.select(*facts.columns, F.lit(True).alias("updated")).union(
        unchanged
    )


def get_latest_outputs(outputs: DataFrame) -> DataFrame:
    """Return the model output with the highest ``seq`` for each review."""
    latest = F.max_by(F.struct("seq", *ENRICHMENT.names), "seq").alias("newest")
    return (
        outputs.groupBy("id_resena_sk").agg(latest).select("id_resena_sk", "newest.*")
    )
