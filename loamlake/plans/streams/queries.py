"""Queries that replay a table as a stream in several batches, restarting between them, and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlake.operators.frames import union_all
from loamlake.plans.defaults import TODAY
from loamlake.plans.workspace import create_working_store
from loamlake.schemas import FLEET_TABLES
from loamlake.session import scratch_folder
from loamlake.sources.snapshot import read_archived_days, read_table
from loamlake.streaming import loading, views
from loamlake.streaming.replay import replay


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the API responses as a stream and summarise what was stored for each plant they reference."""
    store = create_working_store(spark, folder, *FLEET_TABLES)
    existing_plants_df = read_table(spark, folder, "plants").select(
        "plant_id", F.lit(False).alias("is_new")
    )
    responses_df = read_table(spark, folder, "api_responses")
    replay(
        responses_df,
        "polled_at",
        scratch_folder(spark, "replay"),
        lambda source: loading.start_ingest(source, store),
    )

    loaded_df = store.ingested_readings().select("plant_id", "id", "recording_taken")
    rejected_df = store.rejected_readings.read().select("plant_id")
    return (
        loaded_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("plant_id")
        .agg(
            F.count("id").alias("readings_added"),
            F.max("recording_taken").alias("latest_taken"),
        )
        .join(store.plants.read(), "plant_id")
        .join(existing_plants_df, "plant_id", "left")
        .join(store.locations.read(), "location_id", "left")
        .fillna(True, ["is_new"])
        .select(
            "plant_id",
            "is_new",
            "common_name",
            "city",
            "readings_added",
            "latest_taken",
        )
    )


def stream_late_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Route the readings to the live, late and undated tables and return each reading's destination."""
    store = create_working_store(spark, folder)
    archived_days = read_archived_days(spark, folder)
    readings_df = read_table(spark, folder, "readings")
    replay(
        readings_df,
        "id",
        scratch_folder(spark, "replay"),
        lambda source: loading.start_routing(source, store, archived_days),
    )
    return union_all(
        table.read().select(
            "id", "plant_id", "reading_date", F.lit(route).alias("route")
        )
        for route, table in loading.get_route_tables(store).items()
    )


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain outlier-filtered summaries for closed days, then close the remaining days when the replay ends."""
    plants_df = read_table(spark, folder, "plants")
    view = _replay_into_view(
        spark,
        folder,
        views.DailySummaries,
        read_plants=lambda: plants_df,
        today=lambda: TODAY,
    )
    view.close_days()
    return view.table.read()


def stream_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's latest reading and health class, updated as readings arrive."""
    return (
        _replay_into_view(spark, folder, views.LatestState).table.read().drop("bucket")
    )


def stream_day_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily summary statistics, updated as readings arrive."""
    return _replay_into_view(spark, folder, views.DayStats).table.read()


def stream_alert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one notification per change in a plant's health class."""
    return _replay_into_view(spark, folder, views.HealthChanges).table.read()


def stream_sliding_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Find sliding one-hour windows in which a plant stayed critically dry, so a single spike triggers no alert."""
    return (
        _replay_into_view(spark, folder, views.SustainedDryness)
        .table.read()
        .drop("window_date")
    )


def stream_reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each sensor's readings into periods of continuous reporting."""
    return (
        _replay_into_view(spark, folder, views.ReportingSessions)
        .table.read()
        .drop("last_date")
    )


def _replay_into_view(
    spark: SparkSession,
    folder: str,
    view_class: type[views.View],
    **view_kwargs: object
) -> views.View:
    view = view_class(spark, scratch_folder(spark, "view"), **view_kwargs)
    replay(
        read_table(spark, folder, "readings"),
        "id",
        scratch_folder(spark, "replay"),
        view.start,
    )
    return view
