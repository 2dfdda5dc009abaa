"""Read snapshots, such as exports from other systems, with one `<name>.parquet` file or directory per table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loamlake import schemas
from loamlake.fleet import Fleet
from loamlake.operators.frames import repartition_small_scan
from loamlake.operators.history import with_summary_date

SCHEMAS = {
    **schemas.FLEET_TABLES,
    "api_responses": schemas.API_RESPONSES,
    "staged_readings": schemas.STAGED_READINGS,
    "archive_summaries": schemas.CRAWLED_SUMMARY,
    "archive_lines": schemas.ARCHIVE_LINES,
    "summary_ledger": schemas.SUMMARY_LEDGER,
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read several snapshot tables, in the order of `table_names`."""
    return [read_table(spark, folder, name) for name in table_names]


def read_fleet(spark: SparkSession, folder: str) -> Fleet:
    """Read the snapshot's four dimension tables and its readings."""
    return Fleet(*read_tables(spark, folder, *Fleet._fields))


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshot's raw API responses, repartitioned across all cores because parsing is expensive."""
    return repartition_small_scan(
        read_table(spark, folder, "api_responses"), "response_id"
    )


def read_archive(
    spark: SparkSession,
    folder: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read the snapshot's daily summaries with their `summary_date`, optionally filtered to a date range."""
    return with_summary_date(
        read_table(spark, folder, "archive_summaries"), start_date, end_date
    )


def read_archived_days(spark: SparkSession, folder: str) -> set[date]:
    """Return the distinct dates in the archive. Safe to collect, as their number does not grow with fleet size."""
    partitions_df = read_table(spark, folder, "archive_summaries").select(
        *schemas.DATE_PARTITION_COLUMNS
    )
    return {day for (day,) in with_summary_date(partitions_df).distinct().collect()}
