"""Sync the typed archive table with the summary files, and export archived days back to files."""

import hashlib
from collections.abc import Collection
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlake.jobs.report import reported
from loamlake.session import cached
from loamlake.sources import summary_files
from loamlake.sources.store import Store
from loamlake.sources.summary_files import SummaryFiles


@reported
def catalogue_files(store: Store, root: str) -> dict[str, Any]:
    """Load new and modified summary files under `root` into the archive, and quarantine malformed lines.

    Each day with at least one valid line is fully overwritten. Other days are unchanged.
    """
    changed_days = _find_changed_files(store, root)
    with cached(summary_files.scan(store.spark, root, changed_days)) as lines:
        malformed_count = (
            store.malformed_lines.replace(
                summary_files.malformed_lines(lines), changed_days
            ).rows
            if changed_days
            else 0
        )
        return {
            **_replace_catalogue_days(
                store, root, changed_days, summary_files.select_valid_rows(lines)
            ),
            "malformed_lines": malformed_count,
        }


@reported
def catalogue_summaries(store: Store) -> dict[str, Any]:
    """Load the summaries published by the archive jobs since the last run into the archive table."""
    changed_days = _find_changed_files(store, store.summaries.root)
    return _replace_catalogue_days(
        store,
        store.summaries.root,
        changed_days,
        store.summaries.read(changed_days),
        emptied=changed_days,
    )


@reported
def export_day(
    archive: DataFrame,
    day: date,
    root: str,
    first_day: date,
    today: date,
    in_parts: bool = False,
) -> dict[str, str]:
    """Export one archived day as CSV under `root`, overwriting any previous export of that day.

    Requires `first_day <= day < today`. With `in_parts`, the output is a directory of part files written in parallel
    instead of a single file. A multi-part export cannot overwrite a previous export or be overwritten by a later one.
    """
    if not first_day <= day < today:
        raise ValueError(
            f"only days from {first_day} and before {today} can be exported, not {day}"
        )
    files = SummaryFiles(archive.sparkSession, root)
    day_df = archive.filter(F.col("summary_date") == day)
    return {
        "path": (
            files.publish_in_parts(day_df, day)
            if in_parts
            else files.publish(day_df, [day]).paths[day]
        )
    }


@reported
def publish_archive(store: Store, archive: DataFrame) -> dict[str, Any]:
    """Publish every day in `archive` to the store's summary files."""
    published = store.summaries.publish(archive)
    return {"paths": list(published.paths.values()), "summary_rows": published.rows}


@reported
def publish_corrections(store: Store, root: str) -> dict[str, Any]:
    """Overwrite each published day that has a valid line in a file under `root`, and quarantine malformed lines."""
    days = summary_files.discover_days(store.spark, root)
    with cached(summary_files.scan(store.spark, root, days)) as lines:
        malformed = store.malformed_lines.replace(
            summary_files.malformed_lines(lines), days
        )
        published = store.summaries.publish(summary_files.select_valid_rows(lines))
    return {
        "paths": list(published.paths.values()),
        "summary_rows": published.rows,
        "malformed_lines": malformed.rows,
    }


def _find_changed_files(store: Store, root: str) -> dict[date, int]:
    checkpoints = store.archive.notes()
    discovered_days = summary_files.discover_days(store.spark, root)
    return {
        day: modified_at
        for day, modified_at in discovered_days.items()
        if checkpoints.get(_checkpoint_key(root, day)) != modified_at
    }


def _replace_catalogue_days(
    store: Store,
    root: str,
    changed_days: dict[date, int],
    df: DataFrame,
    emptied: Collection[date] = (),
) -> dict[str, Any]:
    """Overwrite the date partitions present in `df`, and clear any days in `emptied` that have no rows in `df`."""
    if not changed_days:
        return {"added": [], "replaced": [], "summary_rows": 0}
    existing_days = {part.key for part in store.archive.parts()}
    count, days = store.archive.replace(df, emptied)
    store.archive.note(
        {
            _checkpoint_key(root, day): modified_at
            for day, modified_at in changed_days.items()
        }
    )
    return {
        "added": sorted(days - existing_days),
        "replaced": sorted(days & existing_days),
        "summary_rows": count,
    }


def _checkpoint_key(root: str, day: date) -> str:
    return f"catalogued.{hashlib.sha256(root.encode()).hexdigest()[:12]}.{day}"
