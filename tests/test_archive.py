"""Tests for the nightly jobs: only summarised or quarantined readings are purged, and final summaries are immutable."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loamlake.jobs import archive, catalogue, maintenance
from loamlake.plans.archiving.queries import reading_compaction
from loamlake.plans.workspace import run_with_read_only_readings
from loamlake.schemas import SUMMARY
from loamlake.sources.store import to_stored_schema
from loamlake.sources.table import Table
from tests.building import DAY, at, day, fleet, plants, readings
from tests.comparing import query_rows, assert_same_rows, collect_rows


@pytest.fixture
def store(store):
    store.copy_in(plants=plants(store.spark, 1))
    return store


def append_readings(store, *entries: tuple[int, int | None, float]) -> None:
    """Append readings given as (id, day offset, moisture) tuples."""
    records = [
        (id_, None if offset is None else at(days=offset), moisture)
        for id_, offset, moisture in entries
    ]
    rows = [
        {"id": id_, "recording_taken": time, "moisture": value, "temperature": 20}
        for id_, time, value in records
    ]
    store.readings.write(to_stored_schema(readings(store.spark, rows)))


def ids(table: Table) -> set[int]:
    """Return the table's ids, asserting that a direct Parquet read of its directory matches."""
    id_rows = collect_rows(table.read().select("id"))
    assert_same_rows(
        table.spark.read.schema("id long").parquet(table.path).select("id"), id_rows
    )
    return {id_ for (id_,) in id_rows}


def read_daily_moisture(store) -> list[tuple]:
    return sorted(
        collect_rows(store.summaries.read().select("summary_date", "avg_moisture"))
    )


def test_archive_writes_dated_csv_and_purges_all_readings(store):
    append_readings(store, (1, 0, 10), (2, -3, 20), (3, None, 30))
    metrics = archive.archive_everything(store, DAY).require_success().figures
    assert (metrics["summary_rows"], metrics["readings_purged"]) == (1, 3)
    assert metrics["folder"].endswith("summaries/2026/03/10")
    csv_path = Path(metrics["folder"], "summary.csv")
    assert csv_path.read_text().splitlines() == [
        ",".join(SUMMARY.names),
        "1,Plant 1,Planta 1,20.0,20.0,0,0",
    ]
    assert ids(store.readings) == set()
    assert catalogue.catalogue_files(store, store.summaries.root).figures["added"] == [
        DAY
    ]


def test_rerun_on_same_readings_overwrites_only_that_date(spark, store):
    append_readings(store, (9, -1, 5))
    archive.archive_everything(store, day(-1)).require_success()
    for name in ("Fern", "Moss"):
        plants_df = fleet(spark, plants=[(1, name, name, None)]).plants
        store.copy_in(
            plants=plants_df,
            readings=readings(spark, [{"moisture": 10, "temperature": 20}]),
        )
        assert (
            archive.archive_everything(store, DAY)
            .require_success()
            .figures["readings_purged"]
            == 1
        )
    names_df = store.summaries.read().select("summary_date", "common_name")
    assert_same_rows(names_df, [(day(-1), "Plant 1"), (DAY, "Moss")])


def test_edge_case_names_round_trip_through_csv(spark, store):
    names = ["", "  padded ", 'a, "b"', '"', '""', "back\\slash\\", '\\"']
    names += ["苔 🌿", "two\nlines", "cr\r\nlf", "#1", "null"]
    store.copy_in(
        plants=fleet(
            spark, plants=[(n, name, name, None) for n, name in enumerate(names)]
        ).plants
    )
    rows = [{"plant_id": n, "moisture": 1, "temperature": 1} for n in range(len(names))]
    store.copy_in(readings=readings(spark, rows))
    archive.archive_everything(store, DAY).require_success()
    actual_df = store.summaries.read().select(
        "plant_id", "common_name", "scientific_name"
    )
    assert_same_rows(actual_df, [(n, name, name) for n, name in enumerate(names)])


@pytest.mark.parametrize(
    "job", [archive.archive_everything, archive.archive_closed_days]
)
def test_failed_write_purges_nothing(store, job):
    append_readings(store, (1, -1, 10))
    assert not job(
        replace(store, summaries=replace(store.summaries, read_only=True)), DAY
    ).succeeded
    assert ids(store.readings) == {1}


def test_rerun_overwrites_summary_only_before_purge(store):
    append_readings(store, (1, -1, 5))
    archive.archive_everything(store, day(-1)).require_success()
    append_readings(store, (2, 0, 10))
    assert not run_with_read_only_readings(
        store, lambda ro_store: archive.archive_everything(ro_store, DAY)
    ).succeeded
    append_readings(store, (3, 0, 20))
    archive.archive_everything(store, DAY).require_success()
    assert (
        archive.archive_everything(store, DAY)
        .require_success()
        .figures["readings_purged"]
        == 0
    )

    append_readings(store, (4, 0, 90))
    assert isinstance(archive.archive_everything(store, DAY).error, ValueError)
    assert read_daily_moisture(store) == [(day(-1), 5.0), (DAY, 15.0)]
    assert ids(store.readings) == {4}


def test_next_run_does_not_resummarise_readings_from_interrupted_run(store):
    append_readings(store, (1, 0, 10))
    run_with_read_only_readings(
        store, lambda ro_store: archive.archive_everything(ro_store, DAY)
    )
    append_readings(store, (2, 1, 30))
    assert (
        archive.archive_everything(store, day(1))
        .require_success()
        .figures["readings_purged"]
        == 2
    )
    assert read_daily_moisture(store) == [(DAY, 10.0), (day(1), 30.0)]


def test_backfill_routes_every_reading_and_is_idempotent(store):
    append_readings(
        store,
        (1, -5, 10),
        (2, -2, 20),
        (3, -1, 30),
        (4, 0, 40),
        (5, 1, 50),
        (6, None, 60),
    )
    metrics = (
        archive.archive_closed_days(store, DAY, archived_elsewhere=[day(-5), DAY])
        .require_success()
        .figures
    )
    assert metrics == {
        "days": [day(-2), day(-1)],
        "summary_rows": 2,
        "late_readings": 1,
        "readings_purged": 3,
    }
    assert (ids(store.readings), ids(store.late_readings)) == ({4, 5, 6}, {1})

    states_before = [
        (table.parts(), table.notes()) for table in store.tables().values()
    ]
    archive.archive_closed_days(store, DAY).require_success()
    assert [
        (table.parts(), table.notes()) for table in store.tables().values()
    ] == states_before


def test_only_new_readings_count_as_late_after_interrupted_run(store):
    append_readings(store, (1, -1, 10), (2, -5, 10))
    report = run_with_read_only_readings(
        store, lambda ro_store: archive.archive_closed_days(ro_store, DAY, [day(-5)])
    )
    assert not report.succeeded and ids(store.readings) == {1, 2}

    append_readings(store, (3, -1, 90))
    maintenance.compact_readings(store).require_success()
    archive.archive_closed_days(store, DAY, [day(-5)]).require_success()
    assert read_daily_moisture(store) == [(day(-1), 10.0)]
    assert sorted(collect_rows(store.late_readings.read().select("id"))) == [(2,), (3,)]
    assert ids(store.readings) == set()


def test_new_summaries_are_catalogued_once(store):
    append_readings(store, (1, -1, 10))
    archive.archive_closed_days(store, DAY).require_success()
    assert catalogue.catalogue_summaries(store).figures["added"] == [day(-1)]
    assert catalogue.catalogue_summaries(store).figures == {
        "added": [],
        "replaced": [],
        "summary_rows": 0,
    }
    assert_same_rows(store.archive.read(), store.summaries.read())


def test_compaction_skips_single_file_partitions(store):
    append_readings(store, (1, 0, 1), (2, None, 1), (3, 1, 1))
    append_readings(store, (4, 0, 1), (5, None, 1))
    rows_before = collect_rows(store.readings.read())
    parts_before = store.readings.parts([day(1)])
    assert maintenance.compact_readings(store).figures == {
        "rows": 4,
        "files_merged": 4,
        "files_written": 2,
    }
    assert_same_rows(store.readings.read(), rows_before)
    assert store.readings.parts([day(1)]) == parts_before and ids(store.readings) == {
        1,
        2,
        3,
        4,
        5,
    }


def test_compaction_merges_small_files_in_partition_with_large_file(spark, store):
    df = to_stored_schema(
        readings(
            spark,
            [{"recording_taken": at(0), "moisture": n / 7} for n in range(60_000)],
        )
    )
    store.readings.write(
        df.repartitionById(11, F.least("id", F.lit(11)).cast("int")), rebalance=False
    )
    metrics = (
        maintenance.compact_readings(store, file_bytes=100_000)
        .require_success()
        .figures
    )
    assert metrics["files_merged"] == 11 > metrics["files_written"]
    assert len(ids(store.readings)) == 60_000


def test_unpartitioned_tables_are_compacted(spark, store):
    store.plants.write(plants(spark, 2))
    assert maintenance.compact_store(store).figures["plants"] == {
        "rows": 2,
        "files_merged": 2,
        "files_written": 1,
    }
    assert_same_rows(store.plants.read(), plants(spark, 1, 2))


def test_compaction_keeps_original_files_on_row_count_mismatch(store, monkeypatch):
    append_readings(store, (1, 0, 1))
    append_readings(store, (2, 0, 1))
    original_write = Table.write
    monkeypatch.setattr(
        Table,
        "write",
        lambda table, df, *args: original_write(table, df.limit(1), *args),
    )
    assert not maintenance.compact_readings(store).succeeded
    assert ids(store.readings) == {1, 2}


@pytest.mark.parametrize("stop_at", ["reserve_ids", "drop"])
def test_readings_are_not_double_counted_after_interrupted_compaction(
    store, monkeypatch, stop_at
):
    def simulate_crash(*_):
        raise SystemError("made-up crash")

    append_readings(store, (1, -1, 10))
    append_readings(store, (2, -1, 20))
    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(Table, stop_at, simulate_crash)
        maintenance.compact(store.readings, store.readings.parts())
    assert store.readings.read().count() == 4
    assert (
        archive.archive_closed_days(store, DAY)
        .require_success()
        .figures["readings_purged"]
        == 2
    )
    maintenance.compact_readings(store).require_success()
    assert ids(store.readings) == set()


def test_snapshot_compaction_merges_files_and_preserves_rows(spark, small_snapshot):
    daily_stats_df = reading_compaction(spark, small_snapshot)
    sql = """
        SELECT CAST(recording_taken AS DATE), count(*), count(DISTINCT plant_id), min(id), max(id), sum(moisture)
        FROM readings GROUP BY ALL
    """
    assert_same_rows(
        daily_stats_df.drop("files_before", "files_after"),
        query_rows(small_snapshot, sql),
    )
    file_counts = collect_rows(daily_stats_df.select("files_before", "files_after"))
    assert {after for _, after in file_counts} == {1} and max(
        before for before, _ in file_counts
    ) > 1
