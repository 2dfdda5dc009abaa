"""Queries for duplicates, gaps, consecutive runs and watering events in each plant's readings."""

from pyspark.sql import DataFrame, SparkSession

from loamlake.operators import care, series
from loamlake.sources.snapshot import read_table


def reading_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate readings that were polled more than once and flag duplicates with conflicting values."""
    return series.deduplicate(read_table(spark, folder, "readings"))


def reading_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing moisture and temperature values from the plant's neighbouring readings."""
    return series.fill_gaps(read_table(spark, folder, "readings"))


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each plant's readings by hour for charts and heat maps."""
    return series.aggregate_hourly(read_table(spark, folder, "readings"))


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors stuck on a constant value, which IQR filtering cannot detect."""
    return series.find_stuck_sensors(read_table(spark, folder, "readings"))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each episode of critically low moisture with its severity and recovery time."""
    return series.alert_episodes(read_table(spark, folder, "readings"))


def time_in_health_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time spent in each health class per plant and day."""
    return series.time_in_health_class(read_table(spark, folder, "readings"))


def watering_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watering event with the time since the previous one and the moisture before and after."""
    return care.watering_events(read_table(spark, folder, "readings"))


def care_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start and end of each period in which a botanist was assigned to a plant."""
    return care.care_periods(read_table(spark, folder, "readings"))
