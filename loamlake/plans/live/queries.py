"""The current state of the fleet, for dashboards, alerts and work lists."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlake.functions.times import SECONDS_PER_HOUR
from loamlake.jobs.dashboard import refresh_dashboard
from loamlake.operators import care, live
from loamlake.operators.frames import union_all
from loamlake.operators.history import DEFAULT_TREND_DAYS
from loamlake.plans.defaults import (
    ARCHIVE_START,
    ARCHIVE_TODAY,
    LAST_ARCHIVED_DAY,
    NOW,
    TODAY,
)
from loamlake.session import scratch_folder
from loamlake.sources.snapshot import read_archive, read_fleet, read_table, read_tables
from loamlake.sources.table import Table


def plant_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return every plant with its location and country of origin."""
    return live.catalog(*read_tables(spark, folder, "plants", "locations", "countries"))


def denormalized_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return every reading joined to its plant, origin and botanist, as one wide table."""
    return live.denormalize(read_fleet(spark, folder))


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest readings for each plant, with its names, botanist and origin."""
    return live.latest_readings(read_fleet(spark, folder))


def today_stats(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Compute fleet-wide summary statistics for today's readings."""
    return live.day_stats(read_table(spark, folder, "readings"), today)


def origin_rollup(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Roll up today's conditions by location and country of origin, with a grand total for the fleet."""
    return live.origin_rollup(
        *read_tables(spark, folder, "readings", "plants", "locations"), today
    )


def status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's current condition as a traffic-light status."""
    return live.status_board(
        *read_tables(spark, folder, "readings", "plants", "botanists")
    )


def health_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of the latest readings across health classes."""
    return live.health_distribution(*read_tables(spark, folder, "readings", "plants"))


def current_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's current moisture and temperature, each ranked in ascending order."""
    return live.current_levels(*read_tables(spark, folder, "readings", "plants"))


def moisture_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the critical and warning alerts, with the responsible botanist."""
    return live.moisture_alerts(
        *read_tables(spark, folder, "readings", "plants", "botanists")
    )


def alert_totals(
    spark: SparkSession, folder: str, archived_day: date = LAST_ARCHIVED_DAY
) -> DataFrame:
    """Return the alert banner metrics: live counts, the all-clear flag and the critical count for `archived_day`."""
    readings, plants = read_tables(spark, folder, "readings", "plants")
    return live.alert_totals(
        readings,
        plants,
        read_archive(spark, folder, archived_day, archived_day),
        archived_day,
    )


def plant_profiles(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return a profile for each plant name: origin, coordinates, latest reading and health."""
    return live.plant_profiles(read_fleet(spark, folder), names)


def plant_comparison(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    chosen: str | None = None,
    compared: Sequence[str | None] | None = None,
) -> DataFrame:
    """Return today's time series for the `chosen` plant name and the names in `compared`."""
    return live.comparison(
        *read_tables(spark, folder, "readings", "plants"), today, chosen, compared
    )


def silent_plants(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    limit_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Find plants that have stopped reporting, whose stale readings could otherwise be mistaken for current ones."""
    return live.find_silent_plants(
        *read_tables(spark, folder, "readings", "plants"), now, limit_seconds
    )


def watering_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plants that each botanist needs to water, driest first."""
    return care.watering_queue(
        *read_tables(spark, folder, "readings", "plants", "botanists")
    )


def botanist_workload(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Count plants, open alerts and today's readings per botanist, for workload balancing."""
    return care.botanist_workloads(
        *read_tables(spark, folder, "readings", "plants", "botanists"), today
    )


def dashboard_refresh(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    archive_today: date = ARCHIVE_TODAY,
    days: int = DEFAULT_TREND_DAYS,
) -> DataFrame:
    """Publish the dashboard's eight datasets, and return the row and column count of each stored table."""
    root = scratch_folder(spark, "dashboard")
    fleet = read_fleet(spark, folder)
    archive = read_archive(spark, folder)
    report = refresh_dashboard(
        fleet, archive, root, today, ARCHIVE_START, days, archive_today
    ).require_success()
    datasets = {
        name: Table.open(spark, f"{root}/{name}").read() for name in report.figures
    }
    return union_all(
        df.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in datasets.items()
    )
