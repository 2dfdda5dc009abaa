"""Queries for sketch-based estimates and models evaluated on held-out days."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loamlake.models import drying, faults, forecast, stress, zones
from loamlake.operators import sketches
from loamlake.plans.defaults import NOW, TODAY
from loamlake.session import scratch_folder
from loamlake.sources.snapshot import read_archive, read_table
from loamlake.sources.table import Table


def approx_plant_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles and the median per plant and day in bounded memory."""
    return sketches.approximate_quartiles(read_table(spark, folder, "readings"))


def approx_plants_monitored(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct plant counts per day, week and month from persisted daily sketches."""
    sketches_df = sketches.build_daily_sketches(read_archive(spark, folder))
    table = Table(
        spark, f"{scratch_folder(spark, 'sketches')}/digests", sketches_df.schema
    )
    table.replace(sketches_df)
    return sketches.estimate_distinct_plants(table.read())


def approx_heavy_reporters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the plants and botanists that account for at least 1% of all readings (heavy hitters)."""
    return sketches.find_heavy_hitters(read_table(spark, folder, "readings"))


def drying_rate_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each plant's drying rate after watering and estimate the hours until its moisture is critical."""
    return drying.fit_drying_rates(read_table(spark, folder, "readings"))


def stress_prediction(
    spark: SparkSession, folder: str, first_test_day: date = TODAY
) -> DataFrame:
    """Predict, for each held-out hour, the risk that a plant is critically dry six hours later."""
    readings_df = read_table(spark, folder, "readings")
    return stress.backtest(
        readings_df, first_test_day, scratch_folder(spark, "stress-model")
    ).predictions


def moisture_forecast(
    spark: SparkSession, folder: str, first_test_day: date = date(2026, 5, 1)
) -> DataFrame:
    """Forecast each plant's mean moisture one day ahead for the held-out days."""
    return forecast.backtest(read_archive(spark, folder), first_test_day).predictions


def plant_condition_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster plants into care zones by long-term temperature and moisture."""
    return zones.cluster_care_zones(read_archive(spark, folder))


def sensor_fault_detection(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Classify each plant's readings as a sensor fault, a plant health problem or normal."""
    return faults.diagnose_sensors(
        read_table(spark, folder, "readings"),
        read_archive(spark, folder),
        now.date(),
        now=now,
    )
