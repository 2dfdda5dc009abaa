"""Queries for the daily summary and each step of its outlier removal."""

from pyspark.sql import DataFrame, SparkSession

from loamlake.operators import outliers, peeling, summary
from loamlake.operators.readings import PLANT_DAY, drop_incomplete, with_reading_date
from loamlake.sources.snapshot import read_table, read_tables


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean temperature and moisture excluding outliers, plus outlier counts, per plant and day."""
    return summary.summarise_days(*read_tables(spark, folder, "readings", "plants"))


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact quartiles and IQR fences applied to each plant and day."""
    return outliers.compute_applied_fences(read_table(spark, folder, "readings"))


def outlier_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Label each reading as kept, an outlier in one measure, or missing its grouping key."""
    return outliers.with_outlier_verdicts(read_table(spark, folder, "readings"))


def cleaned_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all columns of the readings that are within the IQR fences for both measures."""
    return outliers.remove_outliers(read_table(spark, folder, "readings"))


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count kept and rejected readings per plant and day, including plants excluded from the summary."""
    return outliers.counts(read_table(spark, folder, "readings"))


def outlier_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the outliers detected by the IQR rule and the three-sigma rule."""
    return outliers.compare_with_sigma_rule(read_table(spark, folder, "readings"))


def iqr_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the IQR filter to temperatures per plant and day repeatedly, until no more outliers are removed."""
    readings_df = with_reading_date(
        drop_incomplete(read_table(spark, folder, "readings"))
    )
    return peeling.trim_outliers_until_stable(readings_df, PLANT_DAY, "temperature")
