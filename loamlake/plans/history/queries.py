"""Trends, rankings and audits over the archived days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from loamlake.operators import history
from loamlake.operators.history import DEFAULT_TREND_DAYS
from loamlake.plans.defaults import ARCHIVE_START, ARCHIVE_TODAY, TODAY
from loamlake.sources.snapshot import read_archive, read_table, read_tables


def moisture_trend(
    spark: SparkSession, folder: str, days: int = DEFAULT_TREND_DAYS
) -> DataFrame:
    """Return fleet-wide daily moisture for the most recent archived days."""
    return history.trend(
        read_table(spark, folder, "archive_summaries"), "moisture", ARCHIVE_START, days
    )


def temperature_trend(
    spark: SparkSession, folder: str, days: int = DEFAULT_TREND_DAYS
) -> DataFrame:
    """Return fleet-wide daily temperature for the most recent archived days."""
    return history.trend(
        read_table(spark, folder, "archive_summaries"),
        "temperature",
        ARCHIVE_START,
        days,
    )


def period_stats(
    spark: SparkSession, folder: str, days: int = DEFAULT_TREND_DAYS
) -> DataFrame:
    """Compute the mean, minimum and maximum of both measures over the trend period."""
    return history.period_stats(
        read_table(spark, folder, "archive_summaries"), ARCHIVE_START, days
    )


def outlier_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty plants with the most outliers across the whole archive."""
    return history.outlier_leaderboard(read_archive(spark, folder))


def critical_yesterday(
    spark: SparkSession, folder: str, today: date = ARCHIVE_TODAY
) -> DataFrame:
    """Return the plants whose mean moisture was critical yesterday, driest first."""
    yesterday = today - timedelta(days=1)
    return history.critical_yesterday(
        read_archive(spark, folder, yesterday, yesterday), today
    )


def plant_week_history(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return seven days of history per plant, combining archived summaries and live readings."""
    week_summaries = read_archive(spark, folder, today - timedelta(days=6), today)
    return history.recent_history(
        week_summaries, read_table(spark, folder, "readings"), today, days=7
    )


def rolling_plant_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute seven-day moving averages of moisture and temperature per plant."""
    return history.rolling_means(read_archive(spark, folder))


def critical_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive days on which a plant's moisture was critically low."""
    return history.critical_streaks(read_archive(spark, folder))


def species_monthly_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise conditions and the critical share per species and month."""
    return history.species_by_month(read_archive(spark, folder))


def archive_coverage(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Audit the archive up to yesterday for missing days, missing plants and duplicate rows."""
    return history.audit_coverage(
        read_archive(spark, folder), ARCHIVE_START, today - timedelta(days=1)
    )


def baseline_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a plant deviated sharply from its own recent baseline."""
    return history.detect_baseline_anomalies(read_archive(spark, folder))


def late_readings(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Report the readings that arrived after their day was archived."""
    return history.late_readings(
        read_table(spark, folder, "readings"), read_archive(spark, folder), today
    )


def late_summary_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how each archived plant-day's means would change if its late-arriving readings were included."""
    readings, ledger = read_tables(spark, folder, "readings", "summary_ledger")
    return history.compute_late_revisions(readings, read_archive(spark, folder), ledger)
