"""Estimate each plant's drying rate after watering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlake.functions.health import CRITICAL_MOISTURE_THRESHOLD, is_plausible
from loamlake.functions.times import SECONDS_PER_HOUR, seconds_between


def hours_since_watering() -> Column:
    """Return the fractional hours from `last_watered` to `recording_taken`, or null if the interval is negative."""
    seconds = seconds_between(F.col("last_watered"), F.col("recording_taken"))
    return F.when(seconds >= 0, seconds / SECONDS_PER_HOUR)


def fit_drying_rates(readings: DataFrame, min_points: int = 10) -> DataFrame:
    """Regress moisture on hours since watering for each plant, and estimate when it becomes critical.

    The least-squares fit uses moments that are partially aggregated before the shuffle, so a plant's data points are
    never collected in one place.
    """
    slope = F.col("slope_per_hour")
    intercept = F.col("intercept")
    turns_critical = (slope < 0) & (intercept > CRITICAL_MOISTURE_THRESHOLD)
    return (
        readings.withColumn("hours", hours_since_watering())
        .filter(
            F.col("plant_id").isNotNull()
            & is_plausible("moisture")
            & F.col("hours").isNotNull()
        )
        .groupBy("plant_id")
        .agg(
            F.count("*").alias("point_count"),
            F.regr_slope("moisture", "hours").alias("slope_per_hour"),
            F.regr_intercept("moisture", "hours").alias("intercept"),
            F.regr_r2("moisture", "hours").alias("r_squared"),
            (
                (F.min("hours") < F.max("hours"))
                & (F.min("moisture") < F.max("moisture"))
            ).alias("varies"),
        )
        .filter((F.col("point_count") >= min_points) & F.col("varies"))
        .withColumn(
            "hours_to_critical",
            F.when(turns_critical, (CRITICAL_MOISTURE_THRESHOLD - intercept) / slope),
        )
        .drop("varies")
    )
