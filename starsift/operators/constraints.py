"""Unique and foreign key checks for the star schema, since file storage does not enforce them."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starsift.functions.measures import sum_or_zero
from starsift.operators.cleaning import Rules, hash_review_texts
from starsift.operators.facts import DIMENSIONS, get_dimensions, join_dimensions
from starsift.operators.joins import lookup_join, prefilter_lookup_table
from starsift.sources.scratch import stage
from starsift.sources.tables import StarSchema

_FACT_KEYS = ("id_resena_sk", "id_registro_bk")
_FOREIGN_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
_REQUIRED_KEYS = (*_FACT_KEYS, "id_producto_sk", "id_usuario_sk")
# Columns whose values a bulk load counts. ``incomplete`` flags rows missing a required value.
_COUNTED_KEYS = ("incomplete", *_FACT_KEYS, *_FOREIGN_KEYS)

# Per check type: SQL for one key value's contribution to (rows checked, violations). ``owners``
# counts the rows that define the value, and ``pointers`` counts the rows that reference it.
_KEY_CHECKS = {
    "not_null": ("owners + pointers", "if(value IS NULL, owners + pointers, 0)"),
    "unique": (
        "if(value IS NULL, 0, owners)",
        "if(value IS NULL OR owners = 0, 0, owners - 1)",
    ),
    "fk": (
        "if(value IS NULL, 0, pointers)",
        "if(value IS NULL OR owners > 0, 0, pointers)",
    ),
}


class ConstraintViolation(RuntimeError):
    """Rows violate a not-null, unique or foreign key constraint of the star schema."""


class DuplicateReviews(ConstraintViolation):
    """A strict load was rejected. ``conflicts`` is the ``find_conflicting_review_ids`` result."""

    def __init__(self, message: str, conflicts: DataFrame):
        super().__init__(message)
        self.conflicts = conflicts


class BulkValidationResult(NamedTuple):
    """Counts of incoming facts and of violations per constraint type. A row may violate several."""

    n_rows: int
    n_null_key: int
    n_repeated: int
    n_stored_sk: int
    n_stored_bk: int
    n_orphan: int


class BulkLoadRejected(ConstraintViolation):
    """Incoming facts violate a key constraint. ``verdict`` holds the violation counts."""

    def __init__(self, result: BulkValidationResult):
        super().__init__(
            "Bulk load refused, and nothing changed. Of {} facts, {} lack a required value, "
            "{} share a key with another, {} have a stored key, {} a stored review id, "
            "and {} point at a missing product, user or day.".format(*result)
        )
        self.verdict = result


def validate_incoming_facts(
    incoming: DataFrame, star: StarSchema, check_references: bool
) -> BulkValidationResult:
    """Count the incoming facts whose supplied keys violate the star schema's constraints.

    A single shuffle counts the violations per key. Rows are joined to the invalid values only when
    multiple unique keys or multiple foreign keys are violated, to avoid double-counting a row.
    """
    references = (
        {dim.key: dim_df for dim, dim_df in get_dimensions(star)}
        if check_references
        else {}
    )
    n_incoming = F.col("n_offered")
    is_stored = F.col("is_stored")
    value = F.col("value")

    def is_value_of(name: str) -> Column:
        return (F.col("key") == _COUNTED_KEYS.index(name)) & value.isNotNull()

    is_violation = {key: is_value_of(key) & (n_incoming > 1) for key in _FACT_KEYS}
    is_violation |= {key: is_value_of(key) & ~is_stored for key in references}
    conditions = {
        "n_rows": is_value_of("incomplete"),
        "n_null_key": is_value_of("incomplete") & (value == "true"),
        "n_stored_sk": is_value_of("id_resena_sk") & is_stored,
        "n_stored_bk": is_value_of("id_registro_bk") & is_stored,
    }
    metrics = [
        sum_or_zero(F.when(cond, n_incoming)).alias(name)
        for name, cond in (conditions | is_violation).items()
    ]
    observation = Observation()
    value_counts = _count_key_values(incoming, star.facts, references).observe(
        observation, *metrics
    )
    violations = stage(
        value_counts.filter(reduce(or_, is_violation.values())).select("key", "value")
    )
    counts = observation.get

    def get_invalid_values(key: str) -> DataFrame:
        typed_value = value.try_cast(incoming.schema[key].dataType)
        return violations.filter(is_value_of(key)).select(typed_value.alias(key))

    def count_violating_rows(keys: Sequence[str]) -> int:
        violated_keys = [key for key in keys if counts[key]]
        if len(violated_keys) < 2:
            return sum(counts[key] for key in violated_keys)
        return counts["n_rows"] - _count_rows_excluding(
            incoming, {k: get_invalid_values(k) for k in violated_keys}
        )

    return BulkValidationResult(
        **{name: counts[name] for name in conditions},
        n_repeated=count_violating_rows(_FACT_KEYS),
        n_orphan=count_violating_rows(list(references)),
    )


def audit_star(star: StarSchema, rules: Rules) -> DataFrame:
    """Audit the stored star schema, returning ``rows_checked`` and ``violations`` per check.

    ``unique_*`` and ``fk_*`` checks validate its keys; ``range_*`` checks count the invalid values
    that cleaning did not remove. Nulls never count as violations.
    """
    unique_keys = [*_FACT_KEYS]
    usages = [_key_uses(star.facts, _FACT_KEYS, _FOREIGN_KEYS)]
    for (_, key, business_key), dim_df in get_dimensions(star):
        unique_keys += [key, business_key]
        usages.append(_key_uses(dim_df, [key, business_key]))
    return _check_keys(usages, unique=unique_keys, fk=_FOREIGN_KEYS).union(
        _check_ranges(star, rules)
    )


def audit_new_facts(facts: DataFrame, star: StarSchema) -> DataFrame:
    """Run the not-null, unique and foreign key checks that new facts must pass before loading."""
    usages = [_key_uses(facts, _FACT_KEYS, _FOREIGN_KEYS)]
    for (_, key, _), dim_df in get_dimensions(star):
        usages.append(
            _key_uses(prefilter_lookup_table(facts, dim_df.select(key), key), [key])
        )
    return _check_keys(
        usages, not_null=_REQUIRED_KEYS, unique=_FACT_KEYS, fk=_FOREIGN_KEYS
    )


def require_valid_keys(audit: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if any audit check failed, ignoring range checks."""
    failed = audit.filter(
        (F.col("violations") > 0) & ~F.col("check_name").startswith("range_")
    )
    problems = [f"{row.check_name} ({row.violations} rows)" for row in failed.collect()]
    if problems:
        raise ConstraintViolation(f"Broken keys: {', '.join(problems)}")


def find_conflicting_review_ids(accepted: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the review ids that are duplicated in the input or already in the fact table.

    ``n_versions`` counts the distinct combinations of price, rating and text per id: one means a
    harmless duplicate, and more than one means the review was edited.
    """
    key = "id_registro_bk"
    existing_keys = prefilter_lookup_table(accepted, facts.select(key), key).distinct()
    return (
        hash_review_texts(accepted)
        .groupBy(key, "precio", "rating", "resena")
        .agg(F.count("*").alias("n_rows"), F.min("linea").alias("linea"))
        .groupBy(key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("linea").alias("first_linea"),
            F.count("*").alias("n_versions"),
        )
        .join(existing_keys.withColumn("already_loaded", F.lit(True)), key, "left")
        .fillna(False, ["already_loaded"])
        .filter((F.col("n_rows") > 1) | F.col("already_loaded"))
    )


def require_new_review_ids(accepted: DataFrame, facts: DataFrame) -> None:
    """Raise ``DuplicateReviews`` if any review id is duplicated or already in the fact table."""
    conflicts = stage(find_conflicting_review_ids(accepted, facts))
    count, example = conflicts.agg(F.count("*"), F.min("id_registro_bk")).first()
    if count:
        raise DuplicateReviews(
            f"Strict load refused: {count} review ids are repeated or already stored, "
            f"such as {example!r}. A load that is not strict skips them.",
            conflicts,
        )


def _count_key_values(
    incoming: DataFrame, facts: DataFrame, references: dict[str, DataFrame]
) -> DataFrame:
    """Count the incoming rows per key value, and flag values that already exist in their table.

    With partial aggregation, a hot key shuffles only one row per task. Unique and foreign keys are
    scanned separately; otherwise a task would hold up to five aggregation buffers per input row.
    """
    is_incomplete = reduce(
        or_, (F.col(name).isNull() for name in (*_REQUIRED_KEYS, "fecha_carga"))
    )
    flagged = incoming.withColumn("incomplete", is_incomplete)
    key_values = [_unpivot_keys(flagged, ["incomplete", *_FACT_KEYS], is_stored=False)]
    if references:
        key_values.append(_unpivot_keys(incoming, list(references), is_stored=False))
    key_values += _scan_stored_keys(incoming, facts, _FACT_KEYS)
    for key, dim_df in references.items():
        key_values += _scan_stored_keys(incoming, dim_df, [key])
    return (
        reduce(DataFrame.union, key_values)
        .groupBy("key", "value")
        .agg(
            F.count_if(~F.col("is_stored")).alias("n_offered"),
            F.bool_or("is_stored").alias("is_stored"),
        )
    )


def _scan_stored_keys(
    incoming: DataFrame, table: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Read all keys in one scan, or one scan per key if a small input prefilters a large table."""
    unfiltered = table.select(*keys)
    prefiltered = {
        key: prefilter_lookup_table(incoming, unfiltered, key) for key in keys
    }
    if all(df is unfiltered for df in prefiltered.values()):
        return [_unpivot_keys(unfiltered, keys, is_stored=True)]
    return [_unpivot_keys(df, [key], is_stored=True) for key, df in prefiltered.items()]


def _unpivot_keys(table: DataFrame, keys: Sequence[str], is_stored: bool) -> DataFrame:
    """Unpivot key columns, encoding each by its ``_COUNTED_KEYS`` index to keep rows narrow."""
    stack_args = ", ".join(
        f"{_COUNTED_KEYS.index(name)}, string({name})" for name in keys
    )
    unpivoted = table.selectExpr(f"stack({len(keys)}, {stack_args}) AS (key, value)")
    return unpivoted.withColumn("is_stored", F.lit(is_stored))


def _count_rows_excluding(
    incoming: DataFrame, excluded_values: dict[str, DataFrame]
) -> int:
    """Count the rows that have no excluded value in any key. Nulls never match."""
    keys = list(excluded_values)
    # Group by the keys first, so each combination is checked once and uniquely identifies a row.
    remaining = groups = stage(incoming.groupBy(keys).count())
    for key, values in excluded_values.items():
        remaining = lookup_join(
            remaining, values, key, keys, "left_anti", origin=groups
        )
    return remaining.agg(sum_or_zero("count")).first()[0]


def _key_uses(
    table: DataFrame, unique_keys: Sequence[str], foreign_keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the key columns so that all checks share one scan and one shuffle."""
    stack_args = ", ".join(
        f"'{name}', string({name}), {int(name in unique_keys)}, {int(name in foreign_keys)}"
        for name in (*unique_keys, *foreign_keys)
    )
    num_keys = len(unique_keys) + len(foreign_keys)
    return table.selectExpr(
        f"stack({num_keys}, {stack_args}) AS (key, value, owners, pointers)"
    )


def _check_keys(usages: list[DataFrame], **keys_by_kind: Sequence[str]) -> DataFrame:
    """Run each kind of check on the keys listed for it."""
    check_names = [
        f"{kind}_{key}" for kind, keys in keys_by_kind.items() for key in keys
    ]
    # Add a zero-count placeholder per key so its checks are reported even if its table is empty.
    all_keys = F.explode(F.lit(sorted(set().union(*keys_by_kind.values())))).alias(
        "key"
    )
    placeholders = usages[0].sparkSession.range(1, numPartitions=1).select(all_keys)
    results = [
        _check_result_struct(
            F.concat(F.lit(f"{kind}_"), "key"),
            *map(F.sum, map(F.expr, _KEY_CHECKS[kind])),
        )
        for kind in keys_by_kind
    ]
    return (
        reduce(
            DataFrame.union, [*usages, placeholders.selectExpr("key", "NULL", "0", "0")]
        )
        .groupBy("key", "value")
        .agg(F.sum("owners").alias("owners"), F.sum("pointers").alias("pointers"))
        .groupBy("key")
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
        .filter(F.col("check_name").isin(check_names))
    )


def _check_ranges(star: StarSchema, rules: Rules) -> DataFrame:
    conditions = {
        "rating": rules.rating_out_of_range(),
        "precio": rules.negative_price(),
        "fecha": rules.implausible_date(),
    }
    results = [
        _check_result_struct(F.lit(f"range_{name}"), F.count(name), F.count_if(cond))
        for name, cond in conditions.items()
    ]
    joined = join_dimensions(star, *conditions).withColumn(
        "fecha_publicacion", F.col("fecha")
    )
    return joined.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _check_result_struct(
    name: Column, rows_checked: Column, violations: Column
) -> Column:
    return F.struct(
        name.alias("check_name"),
        rows_checked.alias("rows_checked"),
        violations.alias("violations"),
    )
