"""Table maintenance: compact small files and audit constraints that are not enforced on write."""

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loamlake.fleet import Fleet
from loamlake.jobs.archive import get_parts_pending_purge
from loamlake.jobs.report import reported
from loamlake.operators import quality
from loamlake.operators.frames import union_all
from loamlake.schemas import DIMENSIONS
from loamlake.sources.store import INGEST_TABLES, Store
from loamlake.sources.table import BATCH, Partition, Table, new_batch_id

TARGET_FILE_BYTES = 128 * 2**20
# Files larger than this fraction of the target size are not worth rewriting.
SMALL_FILE_RATIO = 0.25


@reported
def compact_readings(
    store: Store, file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Compact the small files in each date partition of the readings table.

    The old files are dropped only if the row counts match. Concurrently appended readings are unaffected.
    """
    return _compact_eligible_parts(store, ["readings"], file_bytes)["readings"]


@reported
def compact_store(store: Store) -> dict[str, dict[str, int]]:
    """Compact the readings and every other table that receives appends."""
    return _compact_eligible_parts(
        store, [*INGEST_TABLES, *DIMENSIONS], TARGET_FILE_BYTES
    )


def compact(
    table: Table, parts: list[Partition], file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """For each day with multiple small files, coalesce the batches that contain them without a shuffle.

    A batch of large files with one small leftover file is skipped, unless another small file needs to merge with it.
    """
    stats_by_day = defaultdict(dict)
    for part, stats in _collect_file_stats(
        table, parts, file_bytes * SMALL_FILE_RATIO
    ).items():
        if stats.small:
            stats_by_day[part.key][part] = stats
    compaction_groups = []
    for day_stats in stats_by_day.values():
        fragmented = {
            part: stats
            for part, stats in day_stats.items()
            if stats.small > 1 or stats.files == 1
        }
        selected = next(
            (
                group
                for group in (fragmented, day_stats)
                if sum(stats.small for stats in group.values()) > 1
            ),
            None,
        )
        compaction_groups += [selected] if selected else []
    if not compaction_groups:
        return {"rows": 0, "files_merged": 0, "files_written": 0}

    def coalesce_group(group: dict[Partition, Row]) -> DataFrame:
        total_bytes, file_count = (
            sum(stats[metric] for stats in group.values())
            for metric in ("bytes", "files")
        )
        return table.read(group).coalesce(
            min(math.ceil(total_bytes / file_bytes), file_count - 1)
        )

    source_parts = {
        part: stats for group in compaction_groups for part, stats in group.items()
    }
    batch_id = new_batch_id()
    row_count = sum(stats.rows for stats in source_parts.values())
    table.swap(
        list(source_parts),
        union_all(map(coalesce_group, compaction_groups)),
        batch_id,
        expected=row_count,
        rebalance=False,
    )
    return {
        "rows": row_count,
        "files_merged": sum(stats.files for stats in source_parts.values()),
        "files_written": len(
            table.read(
                [part for part in table.parts() if part.batch == batch_id]
            ).inputFiles()
        ),
    }


def _compact_eligible_parts(
    store: Store, table_names: list[str], file_bytes: int
) -> dict[str, dict[str, int]]:
    # An interrupted archive run tracks these batches by id, so they must not be rewritten before they are purged.
    pending_purge = set(get_parts_pending_purge(store))
    tables = store.tables()
    for name in table_names:
        tables[name].settle()
    eligible_parts = {
        name: [
            part
            for part in store.finished_parts(tables[name])
            if part not in pending_purge
        ]
        for name in table_names
    }
    return {
        name: compact(tables[name], parts, file_bytes)
        for name, parts in eligible_parts.items()
    }


def _collect_file_stats(
    table: Table, parts: list[Partition], small_file_bytes: float
) -> dict[Partition, Row]:
    """Return the `rows`, `bytes`, `files` and `small` file counts for each partition, read from the file footers."""
    if not parts:
        return {}
    partition_key = (F.col(table.partition) if table.partition else F.lit(None)).alias(
        "key"
    )
    file_stats = (
        table.read(parts, with_batch=True)
        .groupBy(partition_key, BATCH, "_metadata.file_name", "_metadata.file_size")
        .count()
    )
    partition_stats = file_stats.groupBy("key", BATCH).agg(
        F.sum("count").alias("rows"),
        F.sum("file_size").alias("bytes"),
        F.count("*").alias("files"),
        F.count_if(F.col("file_size") < small_file_bytes).alias("small"),
    )
    return {Partition(row.key, row[BATCH]): row for row in partition_stats.collect()}


def validate_batch(staged: DataFrame, violations_table: Table) -> DataFrame:
    """Validate a staged batch against the table definitions, write violations to `violations_table` and return them."""
    violations_table.replace(quality.batch_violations(staged))
    return violations_table.read()


def audit_constraints(fleet: Fleet, violations_table: Table) -> DataFrame:
    """Write all key and string length violations to `violations_table`, and return the count per constraint."""
    violations_table.replace(quality.constraint_violations(fleet))
    return quality.constraint_report(fleet, violations_table.read())
