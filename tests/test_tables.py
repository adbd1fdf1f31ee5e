"""Tests for idempotent table writes and recovery from partial writes, using simulated failures."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from kerbside.files import Folder
from kerbside.sinks.snapshots import Snapshot
from kerbside.sinks.tables import KeyedTable, Partitioning, Table
from tests.builders import make_df
from tests.compare import collect_values

SCHEMA = "day date, name string, amount int, revision int"
BY_DAY = Partitioning("day", "date")
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


@pytest.fixture
def rows(spark):
    def build_df(*values):
        columns = ("day", "name", "amount", "revision")
        return make_df(spark, SCHEMA, [dict(zip(columns, row)) for row in values])

    return build_df


@pytest.fixture
def table(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    return KeyedTable(
        "costs", folder, SCHEMA, BY_DAY, ["day", "name"], precedence=["revision"]
    )


def read_stored_rows(table):
    return collect_values(table.read(), "day", "name", "amount")


def get_file_mtimes(folder: Path):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def inject_write_failure(df):
    return df.repartition(2).withColumn("amount", raise_error("disk full").cast("int"))


def test_upsert_replaces_matching_rows_and_skips_other_partitions(
    table, rows, tmp_path
):
    table.upsert(rows((MONDAY, "a", 1), (TUESDAY, "a", 2), (TUESDAY, "b", 3)))
    monday_mtimes = get_file_mtimes(tmp_path / f"day={MONDAY}")
    for _ in range(2):
        write_stats = table.upsert(rows((TUESDAY, "a", None), (TUESDAY, "c", 4)))
        assert read_stored_rows(table) == [
            (MONDAY, "a", 1),
            (TUESDAY, "a", None),
            (TUESDAY, "b", 3),
            (TUESDAY, "c", 4),
        ]
    assert (write_stats.rows, write_stats.partitions) == (2, [str(TUESDAY)])
    assert get_file_mtimes(tmp_path / f"day={MONDAY}") == monday_mtimes
    assert not list(tmp_path.glob("*staging*"))


def test_upsert_writes_one_file_per_partition(table, rows, tmp_path):
    keys = [(date(2026, 4, day), name) for day in range(1, 13) for name in "abcd"]
    table.upsert(rows(*[(*key, 1) for key in keys]))
    table.upsert(rows(*[(*key, 2) for key in keys[::2]]))
    assert [amount for *_, amount in read_stored_rows(table)] == [2, 1] * 24
    assert len(get_file_mtimes(tmp_path)) == 12


def test_upsert_ignores_stale_revisions(table, rows):
    table.upsert(rows((MONDAY, "a", 20, 2), (MONDAY, "a", 99, 1)))
    table.upsert(rows((MONDAY, "a", 99, 1)))
    assert read_stored_rows(table) == [(MONDAY, "a", 20)]


def test_empty_input_writes_no_files(table, rows, tmp_path):
    assert table.upsert(rows()).rows == 0
    assert table.append_load(rows(), "first").rows == 0
    assert read_stored_rows(table) == []
    assert not get_file_mtimes(tmp_path)


def test_failed_upsert_leaves_table_unchanged(table, rows, tmp_path):
    table.upsert(rows((MONDAY, "a", 1)))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(inject_write_failure(rows((MONDAY, "a", 2))))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_crash_during_partition_overwrite_loses_no_rows(table, rows, monkeypatch):
    table.upsert(rows((MONDAY, "a", 1), (MONDAY, "b", 2)))
    original_overwrite = Table._overwrite

    def corrupt_partition_and_fail(self, merged_df):
        original_overwrite(self, rows((MONDAY, "debris", 0)))
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "_overwrite", corrupt_partition_and_fail)
        table.upsert(rows((MONDAY, "a", 10)))
    table.upsert(rows((MONDAY, "b", 20)))
    table.upsert(rows((TUESDAY, "c", 30)))
    assert read_stored_rows(table) == [
        (MONDAY, "a", 10),
        (MONDAY, "b", 20),
        (TUESDAY, "c", 30),
    ]


def test_append_load_is_idempotent_per_load_id(spark, rows, tmp_path):
    table = Table("log", Folder(spark, str(tmp_path)), SCHEMA, BY_DAY)
    for load_id in ("first", "second", "second"):
        write_stats = table.append_load(
            rows((MONDAY, load_id, 1), (TUESDAY, load_id, 2)), load_id
        )
    assert (write_stats.rows, write_stats.partitions) == (
        2,
        [str(MONDAY), str(TUESDAY)],
    )
    assert collect_values(table.read([TUESDAY, date.min]), "name") == [
        ("first",),
        ("second",),
    ]


def test_snapshot_supports_read_modify_write_and_survives_failed_write(
    spark, rows, tmp_path
):
    snapshot = Snapshot("state", Folder(spark, str(tmp_path)), SCHEMA)
    assert read_stored_rows(snapshot) == []
    snapshot.replace(rows((MONDAY, "a", 1)))
    for _ in range(2):
        with pytest.raises(PySparkException, match="disk full"):
            snapshot.replace(inject_write_failure(snapshot.read()))
        snapshot.replace(snapshot.read().withColumn("amount", col("amount") * 2))
    assert read_stored_rows(snapshot) == [(MONDAY, "a", 4)]
    assert snapshot.replace(rows()).rows == 0
    assert read_stored_rows(snapshot) == []
