"""Jobs that train on the stored reviews and publish the results alongside the star schema."""

from pyspark.sql import DataFrame

from starsift.learning.lexicon import to_lexicon, learn_valences
from starsift.learning.topics import TopicModel, topic_sentiment
from starsift.operators.sizing import ensure_parallelism
from starsift.operators.vocabulary import select_processed_reviews
from starsift.plans.publish import publish_table
from starsift.reports.logbook import log_table
from starsift.sources.scratch import scratch_scope
from starsift.sources.warehouse import Warehouse


def publish_lexicon(warehouse: Warehouse) -> DataFrame:
    """Recompute the ``learned_lexicon`` table and return its words with unrounded valences."""
    valences = learn_valences(ensure_parallelism(warehouse.facts.read()))
    publish_table(warehouse, "learned_lexicon", to_lexicon(valences))
    return valences


@scratch_scope()
def publish_topics(warehouse: Warehouse) -> DataFrame:
    """Recompute ``topic_weights``, ``topic_mixtures`` and ``topic_sentiment``; return the last."""
    facts = warehouse.facts.read()
    model = TopicModel.fit(select_processed_reviews(facts, warehouse.products.read()))
    weights = publish_table(warehouse, "topic_weights", model.weights())
    mixtures = publish_table(warehouse, "topic_mixtures", model.mixtures())
    summary = publish_table(
        warehouse, "topic_sentiment", topic_sentiment(weights, mixtures, facts)
    )
    log_table(
        "Sentiment per topic", summary.orderBy("categoria", "topic"), warehouse.folder
    )
    return summary
