"""Outlier-filtered daily summaries, which replace the raw readings once those are purged."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlake.functions.numbers import to_hundredths
from loamlake.operators.outliers import KEPT, classify_outliers, outlier_count_columns
from loamlake.operators.readings import PLANT_DAY, drop_incomplete, with_reading_date
from loamlake.schemas import DATED_SUMMARY, MEASURES


def summarise_days(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Compute mean temperature and moisture excluding outliers, plus outlier counts, per plant and day.

    A row requires at least one reading that passes outlier filtering, and both a common and a scientific name in
    `plants`.
    """
    summary = _summarise(
        with_reading_date(drop_incomplete(readings)), plants, PLANT_DAY
    )
    return summary.withColumnRenamed("reading_date", "summary_date").select(
        *DATED_SUMMARY.names
    )


def summarise_as_one_day(
    readings: DataFrame, plants: DataFrame, day: date
) -> DataFrame:
    """Summarise like `summarise_days`, but assign every reading to `day` regardless of its timestamp, even if null."""
    summary = _summarise(
        readings.filter(F.col("plant_id").isNotNull()), plants, ("plant_id",)
    )
    return summary.withColumn("summary_date", F.lit(day)).select(*DATED_SUMMARY.names)


def _summarise(
    readings: DataFrame, plants: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    is_valid = F.col("verdict") == KEPT
    means = [
        to_hundredths(F.avg(F.when(is_valid, F.col(measure)))).alias(f"avg_{measure}")
        for measure in MEASURES
    ]
    named_plants = plants.filter(
        F.col("common_name").isNotNull() & F.col("scientific_name").isNotNull()
    )
    # Join the names after aggregating to avoid shuffling them with the readings.
    return (
        classify_outliers(readings.select(*keys, *MEASURES), keys)
        .groupBy(*keys)
        .agg(
            *means, *outlier_count_columns(), F.bool_or(is_valid).alias("has_survivor")
        )
        .filter("has_survivor")
        .join(
            named_plants.select("plant_id", "common_name", "scientific_name"),
            "plant_id",
        )
    )
