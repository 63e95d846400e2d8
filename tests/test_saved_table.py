from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from starsift.schemas import SchemaMismatchError
from starsift.sources import saved_table
from starsift.sources.saved_table import ConcurrentWriteError, VersionedTable
from tests.rows import collect_sorted

SCHEMA = StructType(
    [StructField("key", IntegerType(), False), StructField("value", StringType())]
)


@pytest.fixture
def rows(spark):
    return lambda *keys: spark.createDataFrame(
        [(key, "old") for key in keys], SCHEMA
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path / "año [1] 5% + más"), SCHEMA)
    table.append(rows(1, 2))
    return table


def reopen_table(table: VersionedTable) -> VersionedTable:
    return VersionedTable(table.spark, table.folder)


def update_row(table: VersionedTable, key: int) -> int:
    matches_key = F.col("key") == key
    assignments = {
        "value": F.when(matches_key, "new").otherwise(F.col("value")),
        "updated": matches_key,
    }
    return table.update(
        lambda rows: rows.filter(matches_key),
        lambda rows: rows.withColumns(assignments),
    )


def test_committed_rows_and_notes_are_visible_to_new_readers(table, rows):
    snapshot_df = table.read()
    for key in range(3, 8):
        assert table.append(rows(key), notes={"last": key}) == 1

    assert reopen_table(table).read().count() == 7
    assert reopen_table(table).notes == {"last": 7}
    assert collect_sorted(table.read_written_since(5), "key") == [(7,)]
    assert snapshot_df.count() == 2


def test_replace_can_read_from_target_table(table):
    table.replace(table.read().filter("key = 2"))
    assert collect_sorted(reopen_table(table).read()) == [(2, "old")]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100, numPartitions=4).select(
        F.expr("int(1 DIV (99 - id)) AS key")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(failing_df)
    assert reopen_table(table).version == table.version and table.read().count() == 2


def test_rows_failing_audit_are_never_visible_to_readers(table, rows, tmp_path):
    def failing_audit(written_df):
        assert written_df.count() == 1 and reopen_table(table).read().count() == 2
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        table.append(rows(3), audit=failing_audit)
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_update_rewrites_only_affected_files(table, rows):
    unaffected_files = set(table.read().inputFiles())
    table.append(rows(3, 4, 5, 6).repartitionByRange(2, "key"))

    assert update_row(table, 3) == update_row(table, 4) == 1

    updated_by_key = {3: ("new", 3), 4: ("new", 4)}
    expected_history = [
        (key, *updated_by_key.get(key, ("old", 0))) for key in range(1, 7)
    ]
    assert collect_sorted(reopen_table(table).read_with_history()) == expected_history
    assert table.read().columns == SCHEMA.names
    assert unaffected_files < set(table.read().inputFiles())


def test_latest_patch_or_rewrite_takes_precedence(spark, table, rows, monkeypatch):
    def apply_patch(*pairs) -> int:
        return table.patch(spark.createDataFrame(list(pairs), SCHEMA), ["key"])

    monkeypatch.setattr(saved_table, "MAX_PATCHES", 2)
    assert apply_patch((1, "a"), (2, "a"), (3, "too early")) == 2
    table.append(rows(3, 4))
    update_row(table, 1)
    assert apply_patch((4, "b")) == apply_patch((4, None)) == 1

    expected_history = [(1, "new", 4), (2, "a", 2), (3, "old", 0), (4, None, 6)]
    assert collect_sorted(reopen_table(table).read_with_history()) == expected_history
    assert collect_sorted(table.read(version=2)) == [(1, "a"), (2, "a")]
    assert len(table.version.patches) == 1
    with pytest.raises(SchemaMismatchError, match="compact"):
        table.patch(rows(1), ["value"])

    table.compact()
    assert collect_sorted(reopen_table(table).read_with_history()) == expected_history
    assert (len(table.version.paths), table.version.patches) == (1, [])


def test_no_op_write_does_not_create_version(table, rows):
    initial_version = table.version
    assert table.append(rows()) == 0
    assert update_row(table, 9) == 0
    assert table.patch(rows(9), ["key"]) == 0
    assert reopen_table(table).version == initial_version


def test_stale_writer_raises_concurrent_write_error(table, rows):
    reopen_table(table).append(rows(3))
    with pytest.raises(ConcurrentWriteError):
        table.append(rows(4))
    assert collect_sorted(reopen_table(table).read(), "key") == [(1,), (2,), (3,)]


def test_add_columns_is_idempotent_and_defaults_to_null(table):
    new_field = StructField("extra", IntegerType())
    assert table.add_columns([new_field]) == ["extra"]
    assert table.add_columns([new_field]) == []
    assert collect_sorted(reopen_table(table).read()) == [
        (1, "old", None),
        (2, "old", None),
    ]
    with pytest.raises(SchemaMismatchError):
        table.add_columns([StructField("extra", StringType())])


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(SchemaMismatchError, match="key should be int but is absent"):
        table.append(rows(3).drop("key"))


def test_external_source_files_are_never_modified(spark, tmp_path, rows):
    def read_source_files() -> dict[Path, bytes]:
        return {path: path.read_bytes() for path in (tmp_path / "theirs").iterdir()}

    rows(1, 2).write.parquet(str(tmp_path / "theirs"))
    original_contents = read_source_files()
    table = VersionedTable(
        spark, str(tmp_path / "ours"), SCHEMA, str(tmp_path / "theirs")
    )
    update_row(table, 2)

    assert collect_sorted(table.read()) == [(1, "old"), (2, "new")]
    assert read_source_files() == original_contents
