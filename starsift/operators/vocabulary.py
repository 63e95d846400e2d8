"""Build vocabularies and term counts from processed reviews as input for topic models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import tally
from starsift.functions.measures import mean, total_aggregates
from starsift.functions.text import distinct_words, split_terms
from starsift.operators.columns import compute_once
from starsift.operators.joins import lookup_join
from starsift.operators.ordering import add_row_numbers, rank_within_group
from starsift.operators.terms import TermTable

# Minimum document frequency; words that appear in fewer reviews are treated as typos.
MIN_REVIEWS = 5


def select_processed_reviews(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Select the key, category and processed text of facts with a product and a processed text."""
    texts = facts.select(
        "id_resena_sk", "id_producto_sk", "comentario_procesado"
    ).dropna()
    categories = products.select("id_producto_sk", "categoria")
    reviews = lookup_join(texts, categories, "id_producto_sk", "id_resena_sk", "inner")
    return reviews.drop("id_producto_sk")


def rank_category_terms(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute term and document frequencies per category, ranked from 1 by term frequency."""
    # Explode two arrays per review: all terms for term frequency, distinct for document frequency.
    terms = F.col("terms")
    is_occurrence = F.col("list") == 0
    counts = (
        select_processed_reviews(facts, products)
        .withColumn("terms", split_terms(F.col("comentario_procesado")))
        .select("categoria", F.posexplode(F.array(terms, F.array_distinct(terms))))
        .select("categoria", F.col("pos").alias("list"), F.explode("col").alias("term"))
        .groupBy("categoria", "term")
        .agg(
            F.count_if(is_occurrence).alias("occurrences"),
            F.count_if(~is_occurrence).alias("n_resenas"),
        )
    )
    return rank_within_group(
        counts, "categoria", [F.desc("occurrences"), "term"], "rank_no"
    )


def build_vocabulary_index(
    facts: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Assign a ``term_id`` from 0 to terms in at least ``min_reviews`` reviews, most common first."""
    terms = F.explode(F.array_distinct(split_terms(F.col("comentario_procesado"))))
    frequent_terms = (
        facts.select(terms.alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_resenas"))
        .filter(F.col("n_resenas") >= min_reviews)
    )
    indexed = add_row_numbers(
        frequent_terms, [F.desc("n_resenas"), "term"], "term_id", start=0
    )
    return indexed.select(F.col("term_id").cast("int"), "term", "n_resenas")


def build_sparse_term_counts(facts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ascending ``term_ids`` and their ``term_counts`` per review with a vocabulary term."""
    key = "id_resena_sk"
    terms = split_terms(F.col("comentario_procesado"))
    term_id_lookup = TermTable(vocabulary.selectExpr("term", "term_id AS entry"))
    reviews = facts.select(key, "comentario_procesado").dropna()
    encoded = term_id_lookup.translate(reviews, key, terms, "ids")
    return (
        compute_once(encoded, {"bag": tally(F.col("ids"))})
        .filter(F.size("bag") > 0)
        .selectExpr(key, "bag.term AS term_ids", "bag.uses AS term_counts")
    )


def filter_rated_texts(facts: DataFrame) -> DataFrame:
    """Return facts with review text and a rating from 1 to 5, used to learn word sentiment."""
    return facts.filter(
        F.col("rating").between(1, 5) & F.col("resena_texto").isNotNull()
    )


def aggregate_word_ratings(
    facts: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Aggregate ratings for each ``word`` in at least ``min_reviews`` rated original texts."""
    return (
        filter_rated_texts(facts)
        .select(
            "rating", F.explode(distinct_words(F.col("resena_texto"))).alias("word")
        )
        .groupBy("word")
        .agg(*total_aggregates("rating"))
        .withColumnRenamed("total_resenas", "n_resenas")
        .filter(F.col("n_resenas") >= min_reviews)
    )


def find_unknown_words(facts: DataFrame, *word_tables: DataFrame) -> DataFrame:
    """Return frequent words that match no ``term`` in any of the tables, with their mean rating."""
    words = aggregate_word_ratings(facts)
    for table in word_tables:
        words = words.join(
            table.select(F.col("term").alias("word")), "word", "left_anti"
        )
    return words.select("word", "n_resenas", mean("rating"))
