"""All tables of a deployment, stored under one root directory."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlake import schemas
from loamlake.fleet import Fleet
from loamlake.operators.readings import with_reading_date
from loamlake.schemas import BIGINT, DATE, DOUBLE, TEXT, TIME, columns
from loamlake.session import run_concurrently
from loamlake.sources.summary_files import SummaryFiles
from loamlake.sources.table import (
    ConcurrentModificationError,
    Partition,
    Table,
    new_batch_id,
)

# Lineage columns that identify a stored row's feed and source record.
ORIGIN = columns(feed=TEXT, source_id=BIGINT)
STORED_READINGS = columns(schemas.READINGS, ORIGIN, reading_date=DATE)
REJECTED_RESPONSES = columns(schemas.API_RESPONSES, reason=TEXT, error_text=TEXT)
REJECTED_READINGS = columns(
    ORIGIN,
    outcome=TEXT,
    plant_id=BIGINT,
    botanist_name=TEXT,
    recording_taken=TEXT,
    last_watered=TEXT,
    moisture=DOUBLE,
    temperature=DOUBLE,
)
RECEIPTS = columns(ORIGIN, polled_at=TIME, poll_date=DATE)
ARCHIVED_BATCHES = columns(
    summary_date=DATE, reading_date=DATE, reading_batch=TEXT, fingerprint=TEXT
)
MALFORMED_LINES = columns(summary_date=DATE, file_path=TEXT, line=TEXT)
BATCH_VIOLATIONS = columns(staged_id=BIGINT, column_name=TEXT, rule=TEXT)
CONSTRAINT_VIOLATIONS = columns(
    table_name=TEXT, column_name=TEXT, kind=TEXT, row_id=BIGINT
)

# The tables that an ingest batch appends to.
INGEST_TABLES = (
    "readings",
    "late_readings",
    "undated_readings",
    "rejected_responses",
    "rejected_readings",
    "receipts",
)
_UNFINISHED_PREFIX = "unfinished."


@dataclass(frozen=True)
class Store:
    """The tables that the jobs read and write. A table that was never written reads as empty.

    Attributes:
        countries, locations, plants, botanists: The dimension tables.
        readings: The live readings, which the archive jobs purge.
        responses: The landing table for raw API responses that have been polled but not yet loaded.
        receipts: The log of processed source records per feed, retained after the readings are purged.
        summaries: The daily summaries, published by the archive jobs at `yyyy/MM/dd/summary.csv`.
        archived_batches: The batches of readings covered by each published summary.
        archive: All catalogued summaries with typed columns, for historical reporting.
        late_readings: Readings that arrived after their day was archived.
        undated_readings: Streamed readings without a timestamp.
        rejected_responses, rejected_readings, malformed_lines: Quarantined input, with the rejection reason.
        batch_violations, constraint_violations: Violations found by the latest data quality checks.
    """

    countries: Table
    locations: Table
    plants: Table
    botanists: Table
    readings: Table
    responses: Table
    receipts: Table
    summaries: SummaryFiles
    archived_batches: Table
    archive: Table
    late_readings: Table
    undated_readings: Table
    rejected_responses: Table
    rejected_readings: Table
    malformed_lines: Table
    batch_violations: Table
    constraint_violations: Table

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Self:
        """Open the store at `root`, which must be accessible to all executors."""
        table_configs = {
            "countries": dict(schema=schemas.COUNTRIES, id_columns=["country_id"]),
            "locations": dict(
                schema=schemas.LOCATIONS, id_columns=["location_id", "country_id"]
            ),
            "plants": dict(schema=schemas.PLANTS, id_columns=["location_id"]),
            "botanists": dict(schema=schemas.BOTANISTS, id_columns=["botanist_id"]),
            "readings": dict(
                schema=STORED_READINGS,
                partition="reading_date",
                id_columns=["id", "botanist_id"],
            ),
            "responses": dict(
                schema=schemas.API_RESPONSES, id_columns=["response_id", "poll_id"]
            ),
            "receipts": dict(schema=RECEIPTS, partition="poll_date"),
            "archived_batches": dict(schema=ARCHIVED_BATCHES, partition="summary_date"),
            "archive": dict(schema=schemas.DATED_SUMMARY, partition="summary_date"),
            "late_readings": dict(schema=STORED_READINGS, partition="reading_date"),
            "undated_readings": dict(schema=STORED_READINGS),
            "rejected_responses": dict(schema=REJECTED_RESPONSES),
            "rejected_readings": dict(schema=REJECTED_READINGS),
            "malformed_lines": dict(schema=MALFORMED_LINES, partition="summary_date"),
            "batch_violations": dict(schema=BATCH_VIOLATIONS),
            "constraint_violations": dict(schema=CONSTRAINT_VIOLATIONS),
        }
        root = root.rstrip("/")
        tables = {
            name: Table(spark, f"{root}/{name}", **config)
            for name, config in table_configs.items()
        }
        return cls(summaries=SummaryFiles(spark, f"{root}/summaries"), **tables)

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read and write the tables."""
        return self.readings.spark

    def tables(self) -> dict[str, Table]:
        """Return all tables, keyed by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def create(self) -> None:
        """Create the five fleet tables as empty tables if they do not exist."""
        for name in schemas.FLEET_TABLES:
            self.tables()[name].create()

    def fleet(self) -> Fleet:
        """Read the five fleet tables. The readings keep their partition column, `reading_date`."""
        return Fleet(
            **{
                name: self.tables()[name].read().drop(*ORIGIN.names)
                for name in schemas.FLEET_TABLES
            }
        )

    def ingested_readings(self) -> DataFrame:
        """Return the live readings ingested from a feed, with their `feed` and `source_id` lineage columns."""
        return self.readings.read().filter(F.col("source_id").isNotNull())

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for `spark.sql`."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def highest_id(self, table_name: str) -> int:
        """Return the highest ID ever stored in a fleet table or referenced by one of its child tables.

        A new row must not reuse the ID of a dangling foreign key, or unrelated orphaned rows would join to it.
        """
        key_column = schemas.primary_key(table_name)
        child_tables = [
            child
            for child, foreign_keys in schemas.FOREIGN_KEYS.items()
            if key_column in foreign_keys
        ]
        return max(
            self.tables()[name].highest(key_column)
            for name in (table_name, *child_tables)
        )

    def copy_in(self, **tables: DataFrame) -> dict[str, int]:
        """Overwrite the named fleet tables with the given DataFrames and return their row counts."""

        def overwrite_table(table: Table, df: DataFrame) -> int:
            df = to_stored_schema(df) if table is self.readings else df
            if not table.exists():
                return table.write(df, rebalance=False).rows
            table.settle()
            return table.swap(table.parts(), df, new_batch_id(), rebalance=False)

        write_actions = (
            partial(overwrite_table, self.tables()[name], df)
            for name, df in tables.items()
        )
        return dict(
            zip(tables, run_concurrently(self.spark, *write_actions), strict=True)
        )

    @contextmanager
    def delivery(
        self, job_name: str, progress: Mapping[str, Any] | None = None
    ) -> Iterator[str]:
        """Yield a batch ID for a job's appends to several tables, which are committed or rolled back together.

        The batch stays uncommitted until the block completes, when `progress` is saved in the receipts table's
        metadata. The job's next call first rolls back any uncommitted batches.
        """
        pending_key = _UNFINISHED_PREFIX + job_name
        batch = new_batch_id()
        pending_batches = self.receipts.notes().get(pending_key, [])
        self.receipts.note({pending_key: [*pending_batches, batch]})
        for pending_batch in pending_batches:
            self._take_back(pending_batch)
        if pending_batches:
            self.receipts.note({pending_key: [batch]})
        yield batch
        if self.receipts.notes()[pending_key] != [batch]:
            self._take_back(batch)
            raise ConcurrentModificationError(
                f"another {job_name} has started on this store"
            )
        self.receipts.note({pending_key: [], **(progress or {})})

    def finished_parts(self, table: Table) -> list[Partition]:
        """Return the committed partitions. Only these are safe from rollback and may be archived or compacted."""
        partitions = table.parts()
        surplus_partitions = table.surplus(partitions)
        metadata = self.receipts.notes()
        pending_batches = {
            batch
            for key in metadata
            if key.startswith(_UNFINISHED_PREFIX)
            for batch in metadata[key]
        }
        return [
            part
            for part in partitions
            if part.batch not in pending_batches and part not in surplus_partitions
        ]

    def _take_back(self, batch: str) -> None:
        for name in INGEST_TABLES:
            self.tables()[name].drop_batch(batch)


def to_stored_schema(readings_df: DataFrame) -> DataFrame:
    """Add `reading_date` and null lineage columns so that readings without a feed match the stored schema."""
    null_lineage_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in ORIGIN
    }
    return with_reading_date(readings_df).withColumns(null_lineage_columns)
