"""Tests for the Table guarantees that jobs rely on: idempotent writes that leave only the current rows on disk."""

from dataclasses import replace
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loamlake.schemas import BIGINT, DATE, columns
from loamlake.session import run_concurrently
from loamlake.sources.files import escape_glob
from loamlake.sources.scratch import scratch_tables
from loamlake.sources.table import ConcurrentModificationError, Table
from tests.building import DAY, day, create_df
from tests.comparing import assert_same_rows

SCHEMA = columns(day=DATE, id=BIGINT)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark,
        str(tmp_path / "a store's [x]" / "things"),
        SCHEMA,
        partition="day",
        id_columns=["id"],
    )


def rows(table: Table, *values):
    return create_df(table.spark, SCHEMA, values)


def assert_table_rows(table: Table, *expected):
    """Assert that both the table and a direct Parquet read of its directory return the expected rows."""
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        table.spark.read.parquet(escape_glob(table.path)).select(*SCHEMA.names),
        expected,
    )


def doubled(stored):
    return stored.withColumn("id", F.col("id") * 2)


def test_new_table_is_empty_and_empty_write_adds_no_partition(table):
    assert (table.read().schema, table.read().count()) == (SCHEMA, 0)
    assert table.write(rows(table)).rows == 0
    assert (table.parts(), table.read().schema, table.read().count()) == ([], SCHEMA, 0)


def test_open_loads_table_from_path(table):
    with pytest.raises(FileNotFoundError):
        Table.open(table.spark, table.path)
    table.write(rows(table, (DAY, 1), (None, 2)))
    opened = Table.open(table.spark, table.path)
    assert_same_rows(
        opened.read(opened.parts()).select("day", "id"), [(DAY, 1), (None, 2)]
    )


def test_replace_rejects_directory_with_unrelated_files(table):
    Path(table.path).mkdir(parents=True)
    Path(table.path, "theirs.txt").touch()
    with pytest.raises(PySparkException, match="LOCATION_ALREADY_EXISTS"):
        table.replace(rows(table, (DAY, 1)))
    assert Path(table.path, "theirs.txt").exists()


def test_replace_preserves_other_partitions_and_id_high_water_mark(table):
    table.write(rows(table, (DAY, 1), (DAY, 9), (day(1), 3), (day(2), 5), (None, 6)))
    table.replace(rows(table, (DAY, 4)), keys=[day(2), None])
    assert_table_rows(table, (DAY, 4), (day(1), 3))
    assert table.highest("id") == 9


def test_failed_write_leaves_table_unchanged(table):
    table.write(rows(table, (DAY, 1)), "a")
    checked_id = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(PySparkException):
        table.write(
            table.spark.range(8).select(
                F.lit(DAY).alias("day"), checked_id.alias("id")
            ),
            "a",
            rebalance=False,
        )
    assert_table_rows(table, (DAY, 1))


def test_batch_replay_is_idempotent(table):
    for batch_id in ("a0", "a0", "a1"):
        table.write(rows(table, (DAY, 1), (day(1), 1)), batch_id)
    for batch_id in ("a2", "a2"):
        table.rewrite(doubled, [DAY], batch_id)
    assert_table_rows(table, (DAY, 2), (DAY, 2), (day(1), 1), (day(1), 1))


@pytest.mark.parametrize("stop_at", ["reserve_ids", "drop"])
def test_rewrite_interrupted_after_write_is_rolled_back_or_completed(
    table, monkeypatch, stop_at
):
    def simulate_crash(*_):
        raise SystemError("made-up crash")

    table.write(rows(table, (DAY, 1), (None, 2)))
    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(Table, stop_at, simulate_crash)
        table.swap(table.parts(), doubled(table.read()), "a")
    assert table.read().count() == 4
    table.rewrite(doubled, batch="a")
    assert_table_rows(table, (DAY, 2), (None, 4))


def test_changes_conflict_only_on_same_batch(table):
    table.write(rows(table, (DAY, 1)))
    initial_partitions = table.parts()
    table.write(rows(table, (DAY, 2)))
    table.drop(initial_partitions)
    with pytest.raises(ConcurrentModificationError):
        table.swap(initial_partitions, rows(table, (DAY, 1)), "a")
    assert_table_rows(table, (DAY, 2))


def test_concurrent_writes_preserve_all_rows(table):
    run_concurrently(
        table.spark, *(partial(table.write, rows(table, (DAY, n))) for n in range(12))
    )
    assert_table_rows(table, *((DAY, n) for n in range(12)))


def test_read_only_table_rejects_writes(table):
    with pytest.raises(PermissionError):
        replace(table, read_only=True).write(rows(table, (DAY, 1)))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark, "test") as materialise:
        [file_uri] = materialise(spark.range(3, numPartitions=1)).inputFiles()
        assert Path(urlparse(file_uri).path).exists()
    assert not Path(urlparse(file_uri).path).parents[1].exists()
