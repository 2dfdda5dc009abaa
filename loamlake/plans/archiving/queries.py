"""Queries that run a nightly job and return its output."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlake.functions.times import is_in_days
from loamlake.jobs import archive, catalogue, maintenance, night
from loamlake.operators.frames import join_matching_nulls, join_per_key, union_all
from loamlake.plans.defaults import ARCHIVE_START, LAST_ARCHIVED_DAY, TODAY
from loamlake.plans.workspace import run_with_read_only_readings, create_working_store
from loamlake.schemas import DATED_SUMMARY, FLEET_TABLES
from loamlake.session import (
    materialize,
    scratch_folder,
    shuffle_partitions,
    run_concurrently,
)
from loamlake.sources import summary_files
from loamlake.sources.snapshot import (
    read_archive,
    read_archived_days,
    read_table,
    read_tables,
)
from loamlake.sources.store import to_stored_schema


def archive_run(spark: SparkSession, folder: str, run_date: date = TODAY) -> DataFrame:
    """Summarise all readings under the run date, purge them, and read the summary back from its CSV files."""
    store = create_working_store(spark, folder, "readings", "plants")
    archive.archive_everything(store, run_date).require_success()
    return store.summaries.read()


def archive_catch_up(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Backfill every closed day missing from the snapshot's archive, and read the new summaries back."""
    store = create_working_store(spark, folder, "readings", "plants")
    archive.archive_closed_days(
        store, today, read_archived_days(spark, folder)
    ).require_success()
    return store.summaries.read()


def archive_restart(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Simulate failure and recovery of the archive job, and reconcile the row counts per date.

    The first run writes its summaries but fails to purge, because the readings are temporarily read-only. The second
    run completes the work, and the third is a no-op.
    """
    store = create_working_store(spark, folder, "readings", "plants")
    archived_days = read_archived_days(spark, folder)
    original_readings = to_stored_schema(read_table(spark, folder, "readings"))

    run_with_read_only_readings(
        store,
        lambda read_only: archive.archive_closed_days(read_only, today, archived_days),
    )
    for _ in ("restart", "next night"):
        archive.archive_closed_days(store, today, archived_days).require_success()

    datasets = {
        "rows_before": original_readings,
        "rows_left": store.readings.read(),
        "rows_late": store.late_readings.read(),
        "summary_rows": store.summaries.read().withColumnRenamed(
            "summary_date", "reading_date"
        ),
    }
    day = F.col("reading_date")
    status = (
        F.when(day.isNull() | (day >= today), "kept")
        .when(is_in_days(day, archived_days), "late")
        .otherwise("archived")
    )
    return (
        union_all(
            df.select(day, F.lit(name).alias("place")) for name, df in datasets.items()
        )
        .groupBy(day)
        .agg(
            status.alias("fate"),
            *(F.count_if(F.col("place") == name).alias(name) for name in datasets)
        )
    )


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Discover the dated summary files in the snapshot's file dump, and read them as one typed table."""
    store = create_working_store(spark, folder)
    catalogue.catalogue_files(
        store, _extract_file_dump(spark, folder)
    ).require_success()
    return store.archive.read()


def archive_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the summary files into a copy of the archive, and return the merge action and statistics per day."""
    store = create_working_store(spark, folder)
    root, _ = run_concurrently(
        spark,
        lambda: _extract_file_dump(spark, folder),
        lambda: store.archive.replace(read_archive(spark, folder)),
    )
    changes = catalogue.catalogue_files(store, root).require_success().figures

    day = F.col("summary_date")
    action = F.when(is_in_days(day, changes["added"]), "added").when(
        is_in_days(day, changes["replaced"]), "replaced"
    )
    outliers = F.coalesce("temperature_outliers", F.lit(0)) + F.coalesce(
        "moisture_outliers", F.lit(0)
    )
    return (
        store.archive.read()
        .groupBy(day)
        .agg(
            action.otherwise("untouched").alias("action"),
            F.count("*").alias("row_count"),
            F.count_distinct("plant_id").alias("plant_count"),
            F.avg("avg_moisture").alias("avg_moisture"),
            F.sum(outliers).alias("total_outliers"),
        )
    )


def archive_day_export(
    spark: SparkSession, folder: str, day: date = LAST_ARCHIVED_DAY, today: date = TODAY
) -> DataFrame:
    """Export one archived day as CSV part files, and read the export back."""
    root = scratch_folder(spark, "export")
    summaries = read_archive(spark, folder, day, day)
    catalogue.export_day(
        summaries, day, root, ARCHIVE_START, today, in_parts=True
    ).require_success()
    return summary_files.SummaryFiles(spark, root).read([day]).drop("summary_date")


def archive_publish(
    spark: SparkSession, folder: str, run_date: date = TODAY
) -> DataFrame:
    """Publish the historical, run-date and corrected summaries under one root, and read all the files back."""
    store = create_working_store(spark, folder, "readings", "plants")
    corrections_root, _ = run_concurrently(
        spark,
        lambda: _extract_file_dump(spark, folder),
        lambda: catalogue.publish_archive(
            store, read_archive(spark, folder)
        ).require_success(),
    )
    archive.archive_everything(store, run_date).require_success()
    catalogue.publish_corrections(store, corrections_root).require_success()
    return store.summaries.read().select(
        F.substring_index("_metadata.file_path", "/", -4).alias("file_path"), "*"
    )


def overnight_cycle(
    spark: SparkSession, folder: str, today: date = TODAY + timedelta(days=1)
) -> DataFrame:
    """Run the nightly pipeline twice on one store and return the new summaries with each plant's live reading count."""
    store = create_working_store(spark, folder, *FLEET_TABLES)
    store.archive.replace(read_archive(spark, folder))
    feeds = read_tables(spark, folder, "staged_readings", "api_responses")
    first_report, _ = (
        night.run_night(store, *feeds, today).require_success()
        for _ in ("night", "redelivery")
    )
    new_summaries = store.archive.read(
        store.archive.parts(first_report.figures["days_catalogued"])
    )
    live_counts = (
        store.readings.read()
        .groupBy("plant_id")
        .agg(F.count("*").alias("live_readings"))
    )
    live_readings = F.coalesce("live_readings", F.lit(0)).alias("live_readings")
    return join_per_key(new_summaries, live_counts, ["plant_id"], "left").select(
        *DATED_SUMMARY.names, live_readings
    )


def reading_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write the readings as small files, one per task and day, then compact them and return statistics per day."""
    store = create_working_store(spark, folder)
    repartitioned = to_stored_schema(read_table(spark, folder, "readings")).repartition(
        shuffle_partitions(spark), "id"
    )
    store.readings.write(repartitioned, rebalance=False)
    file_count = F.count_distinct("_metadata.file_path")
    before = materialize(
        store.readings.read()
        .groupBy("reading_date")
        .agg(file_count.alias("files_before"))
    )
    maintenance.compact_readings(store).require_success()
    after = store.readings.read().groupBy("reading_date")
    after = after.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("plant_id").alias("plant_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.sum("moisture").alias("moisture_sum"),
        file_count.alias("files_after"),
    )
    comparison = join_matching_nulls(after, before, ["reading_date"], "inner")
    return comparison.select(*after.columns[:-1], "files_before", "files_after")


def _extract_file_dump(spark: SparkSession, folder: str) -> str:
    root = scratch_folder(spark, "summary-files")
    summary_files.write_dump_as_files(read_table(spark, folder, "archive_lines"), root)
    return root
