"""Run the nightly jobs in dependency order."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from loamlake.jobs.archive import archive_closed_days
from loamlake.jobs.catalogue import catalogue_summaries
from loamlake.jobs.ingest import ingest_responses, ingest_staged
from loamlake.jobs.report import reported
from loamlake.sources.store import Store


@reported
def run_night(
    store: Store, staged: DataFrame, responses: DataFrame, today: date
) -> dict[str, Any]:
    """Ingest both feeds, archive and purge the days before `today`, and catalogue their files.

    Every step is idempotent, so a failed run can be retried and rerunning a successful one is a no-op.
    """
    ingest_metrics = [
        ingest(store, df).require_success().figures
        for ingest, df in ((ingest_staged, staged), (ingest_responses, responses))
    ]
    archive_metrics = archive_closed_days(store, today).require_success().figures
    catalogue_metrics = catalogue_summaries(store).require_success().figures
    return {
        "readings_loaded": sum(metrics["readings"] for metrics in ingest_metrics),
        "replays_skipped": sum(
            metrics["replays_skipped"] for metrics in ingest_metrics
        ),
        "late_readings": archive_metrics["late_readings"],
        "readings_purged": archive_metrics["readings_purged"],
        "days_catalogued": catalogue_metrics["added"],
    }
