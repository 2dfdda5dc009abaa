"""Common filters and selections on the readings table, shared across reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamlake.functions.times import day_of, is_on_day
from loamlake.session import materialize

PLANT_DAY = ("reading_date", "plant_id")
TIME_ORDER = ("recording_taken", "id")


def drop_incomplete(readings: DataFrame, *required_columns: str) -> DataFrame:
    """Drop readings with a null plant id, a null timestamp or a null in any of `required_columns`."""
    for column in ("plant_id", "recording_taken", *required_columns):
        readings = readings.filter(F.col(column).isNotNull())
    return readings


def with_reading_date(readings: DataFrame) -> DataFrame:
    """Add `reading_date` unless it is already present, as it is in a date-partitioned table."""
    if "reading_date" in readings.columns:
        return readings
    return readings.withColumn("reading_date", day_of("recording_taken"))


def filter_by_day(readings: DataFrame, day: date) -> DataFrame:
    """Filter readings to one day, using partition pruning if the table is partitioned by date."""
    if "reading_date" in readings.columns:
        return readings.filter(F.col("reading_date") == day)
    return readings.filter(is_on_day(F.col("recording_taken"), day))


def get_latest_with_ties(
    readings: DataFrame, plants: DataFrame, *columns: str
) -> DataFrame:
    """Return each plant's latest readings, including ties, with the given `columns` and the columns of `plants`.

    The readings are scanned once, and each scan task emits only its own latest readings per plant. Ranking by plant
    and scan task avoids skew even with many ties. The candidates are then semi-joined to each plant's latest timestamp.
    """
    df = drop_incomplete(readings).select(
        "id",
        "plant_id",
        "recording_taken",
        *columns,
        F.spark_partition_id().alias("task")
    )
    rank = F.rank().over(
        Window.partitionBy("plant_id", "task").orderBy(F.desc("recording_taken"))
    )
    candidates = materialize(
        df.withColumn("rank", rank).filter(F.col("rank") == 1).drop("task", "rank")
    )
    latest_times = candidates.groupBy("plant_id").agg(
        F.max("recording_taken").alias("recording_taken")
    )
    latest_readings = candidates.join(
        latest_times, ["plant_id", "recording_taken"], "left_semi"
    )
    return latest_readings.join(plants, "plant_id").withColumnRenamed(
        "id", "reading_id"
    )


def get_latest_per_plant(readings: DataFrame) -> DataFrame:
    """Return the latest reading per plant, breaking ties by highest id. Also supports streaming DataFrames."""
    value_columns = [
        column for column in readings.columns if column not in ("plant_id", *TIME_ORDER)
    ]
    latest = F.max(F.struct(*TIME_ORDER, *value_columns)).alias("newest")
    return (
        drop_incomplete(readings)
        .groupBy("plant_id")
        .agg(latest)
        .select("plant_id", "newest.*")
    )
