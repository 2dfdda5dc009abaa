"""Working copies of a snapshot for queries that write to tables."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from loamlake.jobs.report import JobReport
from loamlake.operators.batches import from_staged
from loamlake.session import scratch_folder
from loamlake.sources.snapshot import read_table
from loamlake.sources.store import Store


def create_working_store(spark: SparkSession, folder: str, *table_names: str) -> Store:
    """Create a store in the shared directory with copies of the given fleet tables from the snapshot."""
    store = Store.at(spark, scratch_folder(spark, "store"))
    store.copy_in(**{name: read_table(spark, folder, name) for name in table_names})
    return store


def run_with_read_only_readings(
    store: Store, job: Callable[[Store], JobReport]
) -> JobReport:
    """Run `job` with a read-only readings table to inject a write failure for recovery testing.

    Returns the failure report, or a success report if the job had no readings to change. Any other error is raised.
    """
    report = job(replace(store, readings=replace(store.readings, read_only=True)))
    return (
        report
        if isinstance(report.error, PermissionError)
        else report.require_success()
    )


def read_staged_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshot's staged readings as a single batch."""
    return from_staged(read_table(spark, folder, "staged_readings"))
