"""A partitioned Parquet table managed through the Spark session catalog.

Each write gets its own `batch` partition, nested under the table's day or bucket partition if it has one. Rewriting a
batch overwrites it, and a purge drops exactly the batches that were summarised. The table directory contains only
live rows, so any Parquet reader can read it. Spark refuses to create a managed table in a non-empty directory, so it
never drops files that it did not write for the table.
"""

import hashlib
import json
import secrets
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loamlake.schemas import DATE
from loamlake.sources.files import Files, escape_glob

BATCH = "batch"
_UNPARTITIONED = "whole"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PROPERTY_PREFIX = "loamlake."
_SWAP = "swap"
# Only the V2 Parquet source can compute a count from file footers, and catalog tables do not use it.
_COUNT_PUSHDOWN = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# A partition column value. None also represents the entire table when it has no such column.
PartitionKey = date | int | None


class ConcurrentModificationError(RuntimeError):
    """A write conflicted with another job and was rolled back. It is safe to retry."""


class Partition(NamedTuple):
    """Identifies the partition that one batch wrote for one day or bucket."""

    key: PartitionKey
    batch: str


class WriteResult(NamedTuple):
    """The row count and partition keys of a completed write."""

    rows: int
    keys: set[PartitionKey]


def new_batch_id() -> str:
    """Generate a unique batch ID."""
    return f"b{time.time_ns():x}{secrets.token_hex(3)}"


@dataclass(frozen=True)
class Table:
    """A table definition with its read and write operations. The table is created on first write.

    Attributes:
        path: The table directory. Tables with the same parent directory share a database.
        schema: All columns except `batch`.
        partition: An optional date or integer column to partition by.
        id_columns: Columns whose high-water mark is tracked, so that new IDs can be assigned without a scan.
        read_only: Whether to reject all modifications.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None
    id_columns: Sequence[str] = ()
    read_only: bool = False

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table as read-only, using its definition from the catalog."""
        table = cls(spark, path, StructType())
        if not table.exists():
            raise FileNotFoundError(f"the catalog has no table at {path}")
        schema = spark.table(table.name).drop(BATCH).schema
        return cls(spark, path, schema, table.notes().get("partition"), read_only=True)

    @cached_property
    def name(self) -> str:
        """The table's qualified name in the catalog."""
        database = f"loamlake_{hashlib.sha256(self._parent.encode()).hexdigest()[:16]}"
        return f"{database}.`{self.path.rpartition('/')[2]}`"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Create an empty table if none exists. Every modification calls this first, which enforces `read_only`."""
        if self.read_only:
            raise PermissionError(f"{self.path} was opened read-only")
        if not self.exists():
            database = self.name.partition(".")[0]
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_text(self._parent)}"
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toNullable().toDDL()}, {BATCH} STRING) "
                f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(self._folders)}) "
                f"TBLPROPERTIES ({_format_properties({'partition': self.partition})})"
            )

    def parts(self, keys: Collection[PartitionKey] | None = None) -> list[Partition]:
        """List the table's partitions, optionally filtered by partition key."""
        spec_rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            if self.exists()
            else []
        )
        parsed_specs = (
            dict(segment.split("=") for segment in spec.split("/"))
            for (spec,) in spec_rows
        )
        partitions = (
            Partition(self._key(values.get(self.partition)), values[BATCH])
            for values in parsed_specs
        )
        return [part for part in partitions if keys is None or part.key in keys]

    def keys_of(self, rows: DataFrame) -> set[PartitionKey]:
        """Return the distinct partition keys in `rows`."""
        return {key for (key,) in rows.select(self.partition).distinct().collect()}

    def read(
        self, partitions: Collection[Partition] | None = None, with_batch: bool = False
    ) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        column_names = [*self.schema.names, BATCH] if with_batch else self.schema.names
        if not self.exists() or (partitions is not None and not partitions):
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return (
                self.spark.range(0)
                .select(*null_columns, F.lit("").alias(BATCH))
                .select(*column_names)
                .limit(0)
            )
        # Any partition filter also makes Spark look up partition sizes, which it uses to choose a join strategy.
        predicate = F.col(BATCH).isNotNull()
        if partitions is not None:
            label = F.concat_ws("/", self._key_text, BATCH)
            predicate = label.isin(
                [
                    part.batch if part.key is None else f"{part.key}/{part.batch}"
                    for part in partitions
                ]
            )
        return self.spark.table(self.name).filter(predicate).select(*column_names)

    def count(self, partitions: Collection[Partition]) -> int:
        """Count the rows in the given partitions using Parquet footer metadata."""
        if not partitions:
            return 0
        # Use a separate session so these settings do not affect the caller's other queries.
        session = self.spark.newSession()
        for name, value in (
            self.spark.conf.getAll | _COUNT_PUSHDOWN
        ).items() - session.conf.getAll.items():
            session.conf.set(name, value)
        paths = (escape_glob(self._folder(part)) for part in partitions)
        return session.read.schema(self.schema).parquet(*paths).count()

    def write(
        self, rows: DataFrame, batch: str | Column | None = None, rebalance: bool = True
    ) -> WriteResult:
        """Append `rows` as a new batch, or overwrite the existing partitions of `batch` for the same keys.

        Rebalancing lets Spark size the output files by coalescing small partitions and splitting days that are too
        large for one task. Disable it when the input is already well partitioned.
        """
        self.create()
        ordered_fields = sorted(
            self.schema, key=lambda field: field.name == self.partition
        )
        typed_columns = [
            F.col(field.name).cast(field.dataType) for field in ordered_fields
        ]
        rows = rows.select(
            *typed_columns,
            F.lit(new_batch_id() if batch is None else batch).alias(BATCH),
        )
        if rebalance:
            # Hash by column instead of round-robin so that a retried task sends each row to the same partition.
            rows = rows.hint("rebalance", F.col(self.partition or self.schema.names[0]))
        observation = Observation()
        key_col = (
            F.col(self.partition) if self.partition else F.lit(None).cast("string")
        )
        # Cast only the distinct keys to strings, since casting every row would be slow.
        key_aggs = F.collect_set(key_col).cast("array<string>").alias("_keys"), F.count(
            key_col
        ).alias("_keyed")
        max_id_aggs = (F.max(column).alias(column) for column in self.id_columns)
        rows.observe(
            observation, F.count("*").alias("_rows"), *key_aggs, *max_id_aggs
        ).write.insertInto(self.name, overwrite=True)
        self.spark.catalog.refreshTable(self.name)
        metrics = observation.get
        self.reserve_ids(
            {
                column: metrics[column]
                for column in self.id_columns
                if metrics[column] is not None
            }
        )
        null_keys = {None} if metrics["_keyed"] < metrics["_rows"] else set()
        return WriteResult(
            metrics["_rows"], set(map(self._key, metrics["_keys"])) | null_keys
        )

    def drop(self, partitions: Collection[Partition]) -> None:
        """Drop the given partitions and their data files."""
        if partitions:
            self.create()
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(self._spec, partitions))}"
            )

    def drop_batch(self, batch: str) -> None:
        """Roll back a batch by dropping all of its partitions."""
        self.drop([part for part in self.parts() if part.batch == batch])

    def replace(
        self,
        rows: DataFrame,
        keys: Collection[PartitionKey] | None = None,
        rebalance: bool = True,
    ) -> WriteResult:
        """Overwrite the table, or only `keys` and the days in `rows`. Use only for data that can be recomputed."""
        result = self.write(rows, _UNPARTITIONED, rebalance)
        affected_partitions = self.parts(
            None if keys is None else {*keys, *result.keys}
        )
        self.drop(
            [
                part
                for part in affected_partitions
                if part.batch != _UNPARTITIONED or part.key not in result.keys
            ]
        )
        return result

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        keys: Collection[PartitionKey] | None = None,
        batch: str | None = None,
    ) -> int:
        """Rewrite the table, or only the partitions for `keys`, with `transform`. Idempotent for the same `batch`."""
        if self.settle() == (batch := batch or new_batch_id()):
            return 0
        old_partitions = self.parts(keys)
        return self.swap(old_partitions, transform(self.read(old_partitions)), batch)

    def swap(
        self,
        old_partitions: Sequence[Partition],
        rows: DataFrame,
        batch: str,
        expected: int | None = None,
        rebalance: bool = True,
    ) -> int:
        """Write `rows`, check the row count against `expected` if given, and only then drop `old_partitions`.

        The write and the drop are separate statements, so progress is recorded in a table property that `settle` uses
        to recover from a failure between them.
        """
        self.note({_SWAP: [batch, None]})
        row_count = self.write(rows, batch, rebalance).rows
        if expected not in (None, row_count):
            self.drop_batch(batch)
            raise RuntimeError(
                f"{row_count} of {expected} rows were rewritten, so {self.path} keeps its old files"
            )
        if self.notes()[_SWAP] != [batch, None] or (
            old_partitions and not set(old_partitions) <= set(self.parts())
        ):
            self.drop_batch(batch)
            raise ConcurrentModificationError(f"another job has changed {self.path}")
        self.note({_SWAP: [batch, old_partitions]})
        self.drop(old_partitions)
        return row_count

    def settle(self) -> str | None:
        """Roll back an uncommitted swap or finish a committed one. Return its batch ID if it was committed.

        Only the single job that swaps this table's partitions may call this, because an in-progress swap is
        indistinguishable from an interrupted one.
        """
        batch, old_partitions = self.notes().get(_SWAP) or (None, [])
        self.drop(self.surplus(self.parts()) if batch else [])
        return None if old_partitions is None else batch

    def surplus(self, partitions: Collection[Partition]) -> set[Partition]:
        """Return the subset of `partitions` that holds duplicate rows from an in-progress or interrupted swap."""
        batch, old_partitions = self.notes().get(_SWAP) or (None, [])
        if old_partitions is None:
            return {part for part in partitions if part.batch == batch}
        return {
            Partition(self._key(key), old_batch) for key, old_batch in old_partitions
        }.intersection(partitions)

    def notes(self) -> dict[str, Any]:
        """Return the job metadata stored in the table properties."""
        property_rows = (
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            if self.exists()
            else []
        )
        return {
            name.removeprefix(_PROPERTY_PREFIX): json.loads(value)
            for name, value in property_rows
            if name.startswith(_PROPERTY_PREFIX)
        }

    def note(self, properties: Mapping[str, Any]) -> None:
        """Add or update table properties in a single statement."""
        self.create()
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({_format_properties(properties)})"
        )

    def highest(self, column: str) -> int:
        """Return an ID column's high-water mark: the largest value ever written or reserved, and at least 0."""
        return self.notes().get(f"highest.{column}", 0)

    def reserve_ids(self, max_ids: Mapping[str, int]) -> None:
        """Mark IDs up to `max_ids` as used. Reserving them before the write prevents reuse after a job failure."""
        properties = self.notes() if max_ids else {}
        updates = {
            name: max_id
            for column, max_id in max_ids.items()
            if max_id > properties.get(name := f"highest.{column}", 0)
        }
        if updates:
            self.note(updates)

    @cached_property
    def _parent(self) -> str:
        return Files(self.spark, self.path.rpartition("/")[0]).qualified_root()

    @property
    def _folders(self) -> list[str]:
        return [self.partition, BATCH] if self.partition else [BATCH]

    @property
    def _key_text(self) -> Column:
        return (F.col(self.partition) if self.partition else F.lit(None)).cast("string")

    def _key(self, raw_key: str | None) -> PartitionKey:
        if raw_key in (None, _NULL_PARTITION):
            return None
        return (
            date.fromisoformat(raw_key)
            if self.schema[self.partition].dataType == DATE
            else int(raw_key)
        )

    def _folder(self, part: Partition) -> str:
        values = {
            self.partition: _NULL_PARTITION if part.key is None else part.key,
            BATCH: part.batch,
        }
        return "/".join(
            [self.path, *(f"{column}={values[column]}" for column in self._folders)]
        )

    def _spec(self, part: Partition) -> str:
        values = {
            self.partition: "NULL" if part.key is None else _text(str(part.key)),
            BATCH: _text(part.batch),
        }
        return f"PARTITION ({', '.join(f'{column} = {values[column]}' for column in self._folders)})"


def _format_properties(properties: Mapping[str, Any]) -> str:
    return ", ".join(
        f"{_text(_PROPERTY_PREFIX + name)} = {_text(json.dumps(value, default=str))}"
        for name, value in properties.items()
    )


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
