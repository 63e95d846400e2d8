import pytest
from pyspark.sql import DataFrameWriter

from starsift.operators.constraints import (
    BulkLoadRejected,
    ConstraintViolation,
    require_valid_keys,
)
from starsift.plans.maintain import (
    import_star,
    audit_warehouse,
    bulk_load,
    prune_dimensions,
)
from starsift.plans.publish import copy_to_database, refresh_dashboard
from starsift.queries.setting import create_working_copy
from starsift.schemas import SchemaMismatchError
from tests.rows import RULES, collect_sorted


@pytest.fixture
def stored(spark, small_dir):
    return create_working_copy(spark, small_dir)


def test_import_star_rejects_hive_partitioned_table(spark, stored, tmp_path):
    stored.facts.read().write.partitionBy("rating").parquet(
        f"{tmp_path}/fact_resenas.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="rating"):
        import_star(spark, str(tmp_path), f"{tmp_path}/warehouse")
    assert not (tmp_path / "warehouse").exists()


def test_audit_allows_implausible_values_but_fails_on_duplicate_keys(stored):
    audit_df = audit_warehouse(stored, RULES)
    assert audit_df.filter("violations > 0").count() > 0
    require_valid_keys(audit_df)

    stored.users.append(stored.users.read().limit(2))
    with pytest.raises(ConstraintViolation, match=r"unique_id_usuario_bk \(2 rows\)"):
        require_valid_keys(audit_warehouse(stored, RULES))


def test_pruning_preserves_referential_integrity_and_is_idempotent(stored):
    assert prune_dimensions(stored).count() > 0
    assert prune_dimensions(stored.reopen()).count() == 0
    assert stored.reopen().facts.version.number == 0
    require_valid_keys(audit_warehouse(stored.reopen(), RULES))


def test_dashboard_refresh_is_idempotent(stored):
    assert collect_sorted(refresh_dashboard(stored)) == collect_sorted(
        refresh_dashboard(stored)
    )


def test_malformed_value_aborts_entire_bulk_load(warehouse, tmp_path):
    line_template = "{},R,1,1,\\N,9.90,5,texto,\\N,2024-06-01 12:00:00.000000\n"
    (tmp_path / "good.csv").write_text(line_template.format(1))
    (tmp_path / "bad.csv").write_text(
        line_template.format(2) + line_template.format("tres")
    )

    assert (
        bulk_load(warehouse, str(tmp_path / "good.csv"), check_references=False).n_rows
        == 1
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        bulk_load(warehouse, str(tmp_path / "bad.csv"))
    assert warehouse.reopen().facts.read().count() == 1


def test_key_violation_aborts_entire_bulk_load(stored, tmp_path):
    def try_bulk_load(*keys: str) -> tuple:
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.csv"
        path.write_text(
            "".join(
                f"{row_keys},1,5,x,\\N,2024-06-01 12:00:00.000000\n"
                for row_keys in keys
            )
        )
        try:
            return bulk_load(stored, str(path))
        except BulkLoadRejected as exc:
            return "refused", *exc.verdict

    fact = stored.facts.read().dropna().first()
    product_key = fact.id_producto_sk
    user_key = fact.id_usuario_sk
    date_key = fact.id_fecha
    valid_keys = (
        f"-1,A,{product_key},{user_key},{date_key}",
        f"-2,B,{product_key},{user_key},\\N",
    )

    assert try_bulk_load(*valid_keys) == (2, 0, 0, 0, 0, 0)
    version = stored.facts.version
    assert try_bulk_load(*valid_keys) == ("refused", 2, 0, 0, 2, 2, 0)
    assert try_bulk_load(
        *(
            f"{keys},{product_key},{user_key},{date_key}"
            for keys in ["-3,C", "-3,D", "-4,D", "-5,E", "-6,A"]
        ),
        f"-7,\\N,{product_key},-9,1",
        f"-8,\\N,\\N,{user_key},{date_key}",
    ) == ("refused", 7, 2, 3, 0, 1, 1)
    assert stored.reopen().facts.version == version


def test_jdbc_copy_writes_facts_last_and_does_not_overwrite_by_default(
    stored, monkeypatch
):
    # The JDBC writer is mocked, so no connection is made to the dummy URL.
    calls = []
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda _, *args: calls.append(args))

    copy_to_database(
        stored, "jdbc:postgresql://db.example/reviews", {"batchsize": "10"}
    )

    _, tables, modes, options = zip(*calls)
    assert tables == ("dim_tiempo", "dim_usuarios", "dim_productos", "fact_resenas")
    assert set(modes) == {"errorifexists"} and options[0]["batchsize"] == "10"
