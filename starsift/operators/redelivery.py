"""Deduplicate reviews by id, suppressing redeliveries for a TTL after each emitted record."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.calendar import epoch_micros
from starsift.operators.admission import with_business_keys
from starsift.operators.joins import lookup_join
from starsift.sources.scratch import stage

KEY = "id_registro_bk"

# Maximum arrivals scanned per id and TTL window in one iteration. Up to this rank limit, Spark
# drops the remaining rows before the shuffle.
ARRIVALS_PER_SWEEP = 1_000


def extract_arrivals(raw: DataFrame) -> DataFrame:
    """Select the position, business key and arrival time of raw records with a review id."""
    return (
        with_business_keys(raw, "id_registro").select("linea", KEY, "recibido").dropna()
    )


def deduplicate_arrivals(
    arrivals: DataFrame, state: DataFrame, ttl: timedelta
) -> DataFrame:
    """Drop arrivals that come no more than ``ttl`` after their id was last emitted.

    ``state`` holds the last emitted arrival of each recent id. Each decision depends on the
    previous one, so an id's arrivals must be scanned in order, without collecting a hot key in one
    task. At most one arrival is emitted per TTL window, almost always an early one, so each
    iteration scans only the earliest arrivals per window. If that limit is reached too soon, the
    id's scan stops and resumes in the next iteration. The result is exact.
    """
    ttl_micros = ttl // timedelta(microseconds=1)
    distinct_arrivals = (
        arrivals.groupBy(KEY, "recibido")
        .agg(F.min("linea").alias("linea"))
        .withColumn("at", epoch_micros(F.col("recibido")))
    )
    last_emitted = state.select(KEY, epoch_micros(F.col("recibido")).alias("last_pass"))
    pending = lookup_join(distinct_arrivals, last_emitted, KEY, "linea")
    emitted_batches = []
    while True:
        scan_results = stage(_scan_arrivals(pending, ttl_micros))
        emitted_batches.append(
            scan_results.select(KEY, F.inline("passed")).select(*arrivals.columns)
        )
        unfinished = scan_results.filter("stopped").select(KEY, "last_pass")
        if unfinished.isEmpty():
            return reduce(DataFrame.union, emitted_batches)
        pending = lookup_join(distinct_arrivals, unfinished, KEY, "linea", "inner")


def get_latest_emitted(emitted: DataFrame) -> DataFrame:
    """Return the latest emitted arrival for each id."""
    latest = F.max(F.struct("recibido", "linea")).alias("latest")
    return (
        emitted.groupBy(KEY).agg(latest).select("latest.linea", KEY, "latest.recibido")
    )


def find_earlier_duplicates(arrivals: DataFrame, state: DataFrame) -> DataFrame:
    """Return arrivals that supersede an emitted one: same id and timestamp, lower position."""
    first_arrivals = arrivals.groupBy(KEY, "recibido").agg(
        F.min("linea").alias("linea")
    )
    duplicates = first_arrivals.join(
        state.withColumnRenamed("linea", "passed"), [KEY, "recibido"]
    )
    return duplicates.filter("linea < passed").select(*arrivals.columns)


def _scan_arrivals(pending: DataFrame, ttl_micros: int) -> DataFrame:
    """Run one deduplication iteration.

    Returns one row per id with the emitted arrivals (``passed``), the timestamp of the last one
    (``last_pass``) and whether the scan ended early (``stopped``).
    """
    arrived_at = F.col("at")
    last_emitted_at = F.col("last_pass")

    def scan_state(emitted: Column, latest: Column, stopped: Column) -> Column:
        return F.struct(
            emitted.alias("passed"), latest.alias("last_pass"), stopped.alias("stopped")
        )

    def update_state(acc: Column, arrival: Column) -> Column:
        emitted, latest = acc["passed"], acc["last_pass"]
        is_duplicate = arrival["at"] <= latest + ttl_micros
        limit_reached = (arrival["rank"] == ARRIVALS_PER_SWEEP) & (
            latest < arrival["period"]
        )
        row = F.struct(
            arrival["linea"].alias("linea"), arrival["recibido"].alias("recibido")
        )
        return (
            F.when(acc["stopped"], acc)
            .when(is_duplicate, scan_state(emitted, latest, limit_reached))
            .otherwise(
                scan_state(F.array_append(emitted, row), arrival["at"], F.lit(False))
            )
        )

    empty_array = F.array().cast("array<struct<linea: long, recibido: timestamp_ntz>>")
    initial_state = scan_state(empty_array, F.lit(None).cast("long"), F.lit(False))
    sorted_arrivals = F.sort_array(
        F.collect_list(F.struct(arrived_at, "linea", "recibido", "period", "rank"))
    )
    return (
        pending.filter(
            last_emitted_at.isNull() | (arrived_at > last_emitted_at + ttl_micros)
        )
        .withColumn(
            "period",
            arrived_at
            - F.pmod(
                arrived_at - F.coalesce(last_emitted_at, F.lit(0)) - 1,
                F.lit(ttl_micros),
            ),
        )
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(KEY, "period").orderBy(arrived_at)),
        )
        .filter(F.col("rank") <= ARRIVALS_PER_SWEEP)
        .groupBy(KEY)
        .agg(F.aggregate(sorted_arrivals, initial_state, update_state).alias("walk"))
        .select(KEY, "walk.*")
    )
