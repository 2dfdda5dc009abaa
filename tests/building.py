"""Helpers for building small test DataFrames. All names, emails and phone numbers in the tests are synthetic."""

import json
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loamlake import schemas
from loamlake.fleet import Fleet

DAY = date(2026, 3, 10)
MIDNIGHT = datetime(2026, 3, 10)


def at(minutes: float = 0, days: int = 0) -> datetime:
    """Return a timestamp relative to the start of `DAY`."""
    return MIDNIGHT + timedelta(days=days, minutes=minutes)


def day(offset: int = 0) -> date:
    """Return a date relative to `DAY`."""
    return DAY + timedelta(days=offset)


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def readings(spark: SparkSession, rows) -> DataFrame:
    """Create readings that default to plant 1, one-minute intervals and ascending ids."""
    records = [
        {"id": n, "plant_id": 1, "recording_taken": at(n), **row}
        for n, row in enumerate(rows, 1)
    ]
    return create_df(spark, schemas.READINGS, records)


def plants(spark: SparkSession, *plant_ids: int) -> DataFrame:
    """Create plants with both a scientific and a common name."""
    return create_df(
        spark,
        schemas.PLANTS,
        [(n, f"Planta {n}", f"Plant {n}", None) for n in plant_ids],
    )


def summaries(spark: SparkSession, rows) -> DataFrame:
    """Create summary rows that default to plant 1 on `DAY`."""
    return create_df(
        spark,
        schemas.DATED_SUMMARY,
        [{"summary_date": DAY, "plant_id": 1, **row} for row in rows],
    )


def staged(spark: SparkSession, rows, first_id: int = 1) -> DataFrame:
    """Create staged readings with valid defaults that each row can override."""
    defaults = {
        "polled_at": MIDNIGHT,
        "plant_id": 1,
        "common_name": "Fern",
        "scientific_name": ["Filix"],
        "moisture": 50.0,
        "temperature": 20.0,
        "recording_taken": "2026-03-10T08:00:00",
        "botanist_name": "Ada",
        "city": "Ayr",
        "country": "Utopia",
    }
    records = [
        {**defaults, "staged_id": n, **row} for n, row in enumerate(rows, first_id)
    ]
    return create_df(spark, schemas.STAGED_READINGS, records)


def responses(
    spark: SparkSession, bodies, first_id: int = 1, poll_id: int = 1
) -> DataFrame:
    """Create the API responses for one poll, with requested ids starting at 1. Dict bodies are serialised as JSON."""
    rows = [
        (
            first_id + n,
            poll_id,
            at(poll_id),
            n + 1,
            json.dumps(body) if isinstance(body, dict) else body,
        )
        for n, body in enumerate(bodies)
    ]
    return create_df(spark, schemas.API_RESPONSES, rows)


def fleet(spark: SparkSession, **tables) -> Fleet:
    """Create a fleet from DataFrames or lists of rows. Omitted tables are empty."""
    table_data = {name: tables.get(name, []) for name in schemas.FLEET_TABLES}
    return Fleet(
        **{
            name: (
                rows
                if isinstance(rows, DataFrame)
                else create_df(spark, schemas.FLEET_TABLES[name], rows)
            )
            for name, rows in table_data.items()
        }
    )


@contextmanager
def session_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows `read`, `shuffled` and `written` by the block's Spark jobs. The counter is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Spark may already have evicted skipped stages from the status store.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )
