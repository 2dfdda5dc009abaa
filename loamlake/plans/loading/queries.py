"""Queries that run the ingest job, or one of its steps, and return the rows written."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlake.functions.times import timestamp_literal
from loamlake.jobs import ingest
from loamlake.operators import batches, dimensions, live
from loamlake.operators.dimensions import Dimension
from loamlake.operators.frames import union_all
from loamlake.plans.workspace import (
    run_with_read_only_readings,
    read_staged_batch,
    create_working_store,
)
from loamlake.schemas import DIMENSIONS, FLEET_TABLES, primary_key
from loamlake.sources.snapshot import read_fleet, read_table
from loamlake.sources.table import Partition, Table


def ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw API responses end to end and return the new readings joined to their dimensions."""
    store = create_working_store(spark, folder, *FLEET_TABLES)
    ingest.ingest_responses(
        store, read_table(spark, folder, "api_responses")
    ).require_success()
    ingested_df = store.ingested_readings().withColumn("id", F.col("source_id"))
    return live.denormalize(store.fleet()._replace(readings=ingested_df)).select(
        F.col("id").alias("response_id"),
        "plant_id",
        *batches.TIME_COLUMNS,
        "moisture",
        "temperature",
        "botanist_name",
        "common_name",
        "city",
        "country",
    )


def ingest_restart(
    spark: SparkSession, folder: str, split_at: datetime = datetime(2026, 5, 13, 23, 48)
) -> DataFrame:
    """Simulate an ingest failure and restart, and return per-table counts to check for lost or duplicate rows.

    The staged rows are split into two batches at `split_at`. The second batch fails after syncing its dimensions
    because the readings table is read-only. It is then retried, and delivered once more to check idempotency.
    """
    store = create_working_store(spark, folder)
    initial_counts = store.copy_in(**read_fleet(spark, folder).by_name())
    staged_df = read_table(spark, folder, "staged_readings")
    is_before_split = F.col("polled_at") < timestamp_literal(split_at)
    first_batch_df = staged_df.filter(is_before_split)
    second_batch_df = staged_df.filter(~is_before_split)

    ingest.ingest_staged(store, first_batch_df).require_success()
    run_with_read_only_readings(
        store,
        lambda failing_store: ingest.ingest_staged(failing_store, second_batch_df),
    )
    for _ in ("restart", "repeated delivery"):
        ingest.ingest_staged(store, second_batch_df).require_success()

    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(initial_counts[name]).cast("long").alias("rows_before"),
            (F.count("*") - initial_counts[name]).alias("rows_added"),
            F.count("*").alias("rows_after"),
            F.count_distinct(primary_key(name)).alias("distinct_ids"),
        )
        for name, df in store.fleet().by_name().items()
    )


def dimension_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the staged batch's new keys into all four dimensions and return each new row with its parent key."""
    store = create_working_store(spark, folder, *DIMENSIONS)
    initial_partitions = {name: store.tables()[name].parts() for name in DIMENSIONS}
    ingest.sync_dimensions(store, read_staged_batch(spark, folder))

    def read_inserted_rows(dimension: Dimension) -> DataFrame:
        inserted_df = _read_added_rows(
            store.tables()[dimension.table], initial_partitions[dimension.table]
        )
        parent_key = F.lit(None)
        if parent := dimension.parent:
            inserted_df = inserted_df.join(
                store.tables()[parent.table].read(), parent.id_column, "left"
            )
            parent_key = F.col(*parent.natural_key)
        return inserted_df.select(
            F.lit(dimension.table).alias("dimension"),
            F.col(*dimension.natural_key).cast("string").alias("natural_key"),
            parent_key.cast("string").alias("parent_key"),
            F.col(dimension.id_column).alias("new_id"),
        )

    return union_all(map(read_inserted_rows, dimensions.ALL_DIMENSIONS))


def country_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new countries from the staged batch and return the inserted rows."""
    return _merge_dimension(spark, folder, dimensions.COUNTRIES).select(
        "country", "country_id"
    )


def location_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new cities from the staged batch, referencing existing countries, and return the inserted rows."""
    return _merge_dimension(spark, folder, dimensions.LOCATIONS).select(
        "city", "location_id", "country_id", "lat", "long"
    )


def plant_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new plants from the staged batch, referencing existing locations, and return the inserted rows."""
    return _merge_dimension(spark, folder, dimensions.PLANTS)


def botanist_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new botanists from the staged batch and return the inserted rows."""
    return _merge_dimension(spark, folder, dimensions.BOTANISTS).select(
        "botanist_name", "botanist_id", "email", "phone"
    )


def botanist_contact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert botanist contact details from the staged batch and return every row with its change type."""
    store = create_working_store(spark, folder, "botanists")
    original_df = read_table(spark, folder, "botanists")
    ingest.update_contacts(
        store, read_table(spark, folder, "staged_readings")
    ).require_success()
    return dimensions.classify_contact_changes(original_df, store.botanists.read())


def reading_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the staged readings without syncing dimensions and return the load outcome of every staged row."""
    store = create_working_store(spark, folder, "botanists", "readings")
    ingest.load_readings(store, read_staged_batch(spark, folder))
    reading_columns = [
        "plant_id",
        "botanist_id",
        *batches.TIME_COLUMNS,
        "moisture",
        "temperature",
    ]
    loaded_df = store.ingested_readings().select(
        "source_id", F.lit(batches.LOADED).alias("outcome"), *reading_columns
    )
    rejected_df = store.rejected_readings.read().select("source_id", "outcome")
    return loaded_df.unionByName(
        rejected_df, allowMissingColumns=True
    ).withColumnRenamed("source_id", "staged_id")


def _merge_dimension(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    required_tables = (
        [dimension.table, dimension.parent.table]
        if dimension.parent
        else [dimension.table]
    )
    store = create_working_store(spark, folder, *required_tables)
    table = store.tables()[dimension.table]
    initial_partitions = table.parts()
    ingest.sync_dimensions(store, read_staged_batch(spark, folder), [dimension])
    return _read_added_rows(table, initial_partitions)


def _read_added_rows(table: Table, initial_partitions: list[Partition]) -> DataFrame:
    return table.read(set(table.parts()).difference(initial_partitions))
