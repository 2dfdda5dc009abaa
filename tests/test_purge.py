"""Tests that a purge reports the number of deleted readings without scanning them."""

from loamlake.jobs import archive
from loamlake.plans.workspace import run_with_read_only_readings
from loamlake.sources.store import Store
from tests.building import DAY, at, day, measured_work, plants, readings


def test_purge_counts_duplicate_and_incomplete_readings_without_scanning(spark, store):
    rows = [{"id": 7, "moisture": 50, "temperature": 20}] * 300 + [
        {"plant_id": None},
        {},
        {"recording_taken": None},
    ]
    store.copy_in(readings=readings(spark, rows).coalesce(1), plants=plants(spark, 1))
    run_with_read_only_readings(
        store, lambda locked_store: archive.archive_closed_days(locked_store, day(1))
    )
    with measured_work(spark) as spark_metrics:
        job_metrics = (
            archive.archive_closed_days(store, day(1)).require_success().figures
        )
    assert (job_metrics["readings_purged"], store.readings.read().count()) == (302, 1)
    assert spark_metrics["read"] < 10


def test_counts_rows_by_partition_and_preserves_session_config(spark, tmp_path):
    store = Store.at(spark, str(tmp_path / "glass house"))
    store.copy_in(
        readings=readings(
            spark, [{}, {}, {"recording_taken": None}, {"recording_taken": at(days=1)}]
        )
    )
    table = store.readings
    original_conf = spark.conf.getAll
    assert [table.count(table.parts(keys)) for keys in ([], [None], [DAY], None)] == [
        0,
        1,
        2,
        4,
    ]
    assert spark.conf.getAll == original_conf
