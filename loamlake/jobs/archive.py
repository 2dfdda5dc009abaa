"""Aggregate readings into daily summaries and purge the archived readings.

Each run publishes its summaries, records which batches of readings they cover, and only then purges those batches.
A run interrupted before the purge is completed by the next one, and readings that arrive in between are never lost.
"""

from collections.abc import Collection, Mapping
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from loamlake.jobs.report import reported
from loamlake.operators.summary import summarise_as_one_day, summarise_days
from loamlake.schemas import READINGS
from loamlake.session import run_concurrently
from loamlake.sources.store import ARCHIVED_BATCHES, Store
from loamlake.sources.summary_files import Published
from loamlake.sources.table import BATCH, Partition


@reported
def archive_everything(store: Store, run_date: date) -> dict[str, Any]:
    """Summarise all live readings under `run_date`, regardless of reading date, and purge them.

    A rerun overwrites that date's summary only if no data would be lost: either the previous run has not purged yet,
    or identical readings have been reloaded. If the readings differ, it fails and leaves them for the next run date.
    If there are no readings, it is a no-op.
    """
    previous_parts = _get_latest_run_parts(
        store, store.archived_batches.parts([run_date])
    )
    is_purge_pending = any(previous_parts.values()) and previous_parts.keys() <= set(
        store.readings.parts()
    )
    purged_count = (
        0 if is_purge_pending else _purge(store, get_parts_pending_purge(store))
    )

    parts = store.finished_parts(store.readings)
    if not parts:
        return {"folder": None, "summary_rows": 0, "readings_purged": purged_count}
    readings = store.readings.read(parts)
    count, fingerprint = _compute_fingerprint(readings)
    if (
        not is_purge_pending
        and fingerprint not in previous_parts.values()
        and run_date in get_closed_days(store)
    ):
        raise ValueError(
            f"{run_date} was archived from other readings, which are purged, so it cannot be rebuilt"
        )

    summary = summarise_as_one_day(readings, store.plants.read(), run_date)
    paths, summary_count = _publish_summaries(
        store, summary, dict.fromkeys(parts, run_date), fingerprint
    )
    store.readings.drop(parts)
    summary_dir = paths[run_date].rpartition("/")[0]
    return {
        "folder": summary_dir,
        "summary_rows": summary_count,
        "readings_purged": purged_count + count,
    }


@reported
def archive_closed_days(
    store: Store, today: date, archived_elsewhere: Collection[date] = ()
) -> dict[str, Any]:
    """Summarise each unarchived day before `today` by reading date, then purge its readings.

    Archived days are never rewritten: late-arriving readings move to the late readings table instead. Readings with
    a null date, or dated `today` or later, stay in the live table.

    Args:
        store: The store containing the readings to archive.
        today: The first day that is still open.
        archived_elsewhere: Days to treat as archived even though their summaries are not in the store.
    """
    purged_count = _purge(store, get_parts_pending_purge(store))
    archived_days = get_closed_days(store) | set(archived_elsewhere)
    past_parts = [
        part
        for part in store.finished_parts(store.readings)
        if (part.key or today) < today
    ]
    late_parts = [part for part in past_parts if part.key in archived_days]
    new_parts = {part: part.key for part in past_parts if part.key not in archived_days}

    def write_late_readings() -> int:
        # Preserve the batch ids so that a later run can tell these batches have already been moved.
        return (
            store.late_readings.write(
                store.readings.read(late_parts, with_batch=True), F.col(BATCH)
            ).rows
            if late_parts
            else 0
        )

    def write_summaries() -> int:
        if not new_parts:
            return 0
        return _publish_summaries(
            store,
            summarise_days(store.readings.read(new_parts), store.plants.read()),
            new_parts,
        ).rows

    late_count, summary_count = run_concurrently(
        store.spark, write_late_readings, write_summaries
    )
    return {
        "days": sorted(set(new_parts.values())),
        "summary_rows": summary_count,
        "late_readings": late_count,
        "readings_purged": purged_count + _purge(store, past_parts),
    }


def get_closed_days(store: Store) -> set[date]:
    """Return the days that have been summarised or catalogued, including days with no summary rows."""
    return {
        part.key
        for table in (store.archived_batches, store.archive)
        for part in table.parts()
    }


def get_parts_pending_purge(store: Store) -> list[Partition]:
    """Return the live partitions that an interrupted run summarised or copied to the late table but did not purge."""
    processed_parts = {
        *_get_latest_run_parts(store, store.archived_batches.parts()),
        *store.late_readings.parts(),
    }
    return [part for part in store.readings.parts() if part in processed_parts]


def _get_latest_run_parts(
    store: Store, log_parts: list[Partition]
) -> dict[Partition, str | None]:
    """Return the readings partitions archived by the latest run in `log_parts`, mapped to their fingerprint.

    Each run first completes the previous run's purge, so older runs can be ignored.
    """
    if not log_parts:
        return {}
    latest_batch = max(part.batch for part in log_parts)
    rows = store.archived_batches.read(
        [part for part in log_parts if part.batch == latest_batch]
    ).collect()
    return {
        Partition(row.reading_date, row.reading_batch): row.fingerprint for row in rows
    }


def _publish_summaries(
    store: Store,
    summaries: DataFrame,
    day_by_part: Mapping[Partition, date],
    fingerprint: str | None = None,
) -> Published:
    """Publish summaries and record the summary date of each source batch."""
    published = store.summaries.publish(summaries, set(day_by_part.values()))
    records = [
        dict(zip(ARCHIVED_BATCHES.names, (day, *part, fingerprint), strict=True))
        for part, day in day_by_part.items()
    ]
    log_df = store.spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(ARCHIVED_BATCHES))
    )
    store.archived_batches.write(log_df.coalesce(1), rebalance=False)
    return published


def _compute_fingerprint(readings: DataFrame) -> tuple[int, str]:
    """Return the row count and a checksum that is independent of row order and file layout."""
    count, checksum = readings.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*READINGS.names))
    ).first()
    return count, f"{count}:{checksum}"


def _purge(store: Store, parts: list[Partition]) -> int:
    count = store.readings.count(parts)
    store.readings.drop(parts)
    return count
