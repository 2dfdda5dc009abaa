"""Run a single job against a store from the command line, typically from a scheduler.

Each job prints its report as one line of JSON. The exit code is 0 on success and 1 on failure.
"""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from loamlake import schemas
from loamlake.jobs import (
    archive,
    catalogue,
    dashboard,
    extract,
    ingest,
    maintenance,
    night,
    poll,
)
from loamlake.jobs.report import JobReport
from loamlake.operators.history import DEFAULT_TREND_DAYS
from loamlake.session import DURABLE_CATALOG_SETTINGS, build_session
from loamlake.sources.database import Database
from loamlake.sources.endpoint import http_transport
from loamlake.sources.store import Store
from loamlake.streaming import loading, views
from loamlake.streaming.feed import Feed

LOADING_STREAMS = {"ingest": loading.start_ingest, "routing": loading.start_routing}
VIEWS = {
    "latest-state": views.LatestState,
    "day-stats": views.DayStats,
    "daily-summaries": views.DailySummaries,
    "health-changes": views.HealthChanges,
    "sustained-dryness": views.SustainedDryness,
    "reporting-sessions": views.ReportingSessions,
}

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command given in `argv` and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loamlake").setLevel(logging.INFO)
    spark = build_session(f"loamlake {options.command}", DURABLE_CATALOG_SETTINGS)
    try:
        report = options.run(Store.at(spark, options.store), options)
    except Exception as exc:
        log.exception("%s failed", options.command)
        report = JobReport(options.command, error=exc)
    error = {} if report.succeeded else {"error": str(report.error)}
    print(
        json.dumps(
            {
                "job": report.job,
                "succeeded": report.succeeded,
                **report.figures,
                **error,
            },
            default=str,
        )
    )
    return 0 if report.succeeded else 1


def _run_init(store: Store, _: Namespace) -> JobReport:
    """Create the five empty fleet tables."""
    store.create()
    return JobReport("init")


def _run_poll(store: Store, options: Namespace) -> JobReport:
    """Poll the sensor endpoint once and ingest the responses."""
    polled_at = datetime.now(UTC).replace(second=0, microsecond=0, tzinfo=None)
    return poll.poll_and_ingest(
        store, http_transport(options.url), polled_at, options.first_ids
    )


def _run_ingest(store: Store, options: Namespace) -> JobReport:
    """Ingest raw API responses or staged readings from Parquet files."""
    if options.staged:
        return ingest.ingest_staged(
            store,
            store.spark.read.schema(schemas.STAGED_READINGS).parquet(options.path),
        )
    return ingest.ingest_responses(
        store, store.spark.read.schema(schemas.API_RESPONSES).parquet(options.path)
    )


def _run_extract(store: Store, options: Namespace) -> JobReport:
    """Extract the five fleet tables from a relational database."""
    return extract.extract_database(
        Database(**json.loads(options.settings.read_text())), store
    )


def _run_archive(store: Store, options: Namespace) -> JobReport:
    """Summarise and purge the readings of closed days."""
    job = (
        archive.archive_everything
        if options.everything
        else archive.archive_closed_days
    )
    return job(store, options.today)


def _run_catalogue(store: Store, options: Namespace) -> JobReport:
    """Sync the archive table with the store's summaries or with a directory of summary files."""
    return (
        catalogue.catalogue_files(store, options.files)
        if options.files
        else catalogue.catalogue_summaries(store)
    )


def _run_export(store: Store, options: Namespace) -> JobReport:
    """Export one archived day as CSV."""
    return catalogue.export_day(
        store.archive.read(), options.day, options.to, options.since, options.today
    )


def _run_dashboard(store: Store, options: Namespace) -> JobReport:
    """Publish the dashboard datasets."""
    return dashboard.refresh_dashboard(
        store.fleet(),
        store.archive.read(),
        options.to,
        options.today,
        options.since,
        options.days,
    )


def _run_compact(store: Store, _: Namespace) -> JobReport:
    """Compact the small files created by appends."""
    return maintenance.compact_store(store)


def _run_audit(store: Store, _: Namespace) -> JobReport:
    """Check the key and string length constraints of the fleet tables."""
    constraints = maintenance.audit_constraints(
        store.fleet(), store.constraint_violations
    ).collect()
    violations = {
        f"{row.table_name}.{row.column_name} {row.kind}": row.violating_rows
        for row in constraints
    }
    return JobReport(
        "audit",
        {"violations": {name: count for name, count in violations.items() if count}},
    )


def _run_publish(store: Store, options: Namespace) -> JobReport:
    """Publish every archived day to the store's summary files, or overwrite selected days with corrections."""
    if options.corrections:
        return catalogue.publish_corrections(store, options.corrections)
    return catalogue.publish_archive(store, store.archive.read())


def _run_nightly(store: Store, options: Namespace) -> JobReport:
    """Ingest both feeds, archive the closed days and catalogue their summary files."""
    staged = store.spark.read.schema(schemas.STAGED_READINGS).parquet(options.staged)
    responses = store.spark.read.schema(schemas.API_RESPONSES).parquet(
        options.responses
    )
    return night.run_night(store, staged, responses, options.today)


def _run_stream(store: Store, options: Namespace) -> JobReport:
    """Run a streaming query over a Parquet landing directory."""
    stream_dir = f"{options.store}/streams/{options.name}"
    feed = Feed(
        store.spark,
        options.landing,
        f"{stream_dir}/checkpoint",
        None if options.once else options.interval,
    )
    if options.name in LOADING_STREAMS:
        query = LOADING_STREAMS[options.name](feed, store)
    elif VIEWS[options.name] is views.DailySummaries:
        query = views.DailySummaries(store.spark, stream_dir, store.plants.read).start(
            feed
        )
    else:
        query = VIEWS[options.name](store.spark, stream_dir).start(feed)
    query.awaitTermination()
    return JobReport("stream", {"folder": stream_dir})


def _build_parser() -> argparse.ArgumentParser:
    parse_date = date.fromisoformat
    parser = argparse.ArgumentParser(prog="loamlake", description=__doc__)
    parser.add_argument(
        "--store",
        required=True,
        help="the store's folder, which all executors must reach",
    )
    parser.add_argument(
        "--today",
        type=parse_date,
        default=datetime.now(UTC).date(),
        help="default: the date in UTC",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Store, Namespace], JobReport]
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_command("init", _run_init)

    add_argument = add_command("poll", _run_poll)
    add_argument(
        "url", help="the address of one plant's document, with {plant_id} for its id"
    )
    add_argument(
        "--first-ids",
        type=int,
        nargs="+",
        default=[1],
        help="where each range of ids begins",
    )

    add_argument = add_command("ingest", _run_ingest)
    add_argument("path")
    add_argument(
        "--staged",
        action="store_true",
        help="the files hold flat readings instead of raw answers",
    )

    add_argument = add_command("extract", _run_extract)
    add_argument(
        "settings",
        type=Path,
        help="a JSON file with the url, and optionally options and table_names",
    )

    add_argument = add_command("archive", _run_archive)
    add_argument(
        "--everything",
        action="store_true",
        help="file all live readings under today instead",
    )

    add_argument = add_command("catalogue", _run_catalogue)
    add_argument("--files", help="a folder with yyyy/MM/dd/summary.csv files")

    add_argument = add_command("export", _run_export)
    add_argument("day", type=parse_date)
    add_argument("to")
    add_argument(
        "--since",
        type=parse_date,
        default=date.min,
        help="the first day that may be handed out",
    )

    add_argument = add_command("dashboard", _run_dashboard)
    add_argument("to")
    add_argument(
        "--since",
        type=parse_date,
        default=date(1970, 1, 1),
        help="the first day that the trends may show",
    )
    add_argument(
        "--days",
        type=int,
        default=DEFAULT_TREND_DAYS,
        help="how many archived days the trends show",
    )

    add_command("compact", _run_compact)
    add_command("audit", _run_audit)

    add_argument = add_command("publish", _run_publish)
    add_argument(
        "--corrections",
        help="a folder with yyyy/MM/dd/summary.csv files that replace their days",
    )

    add_argument = add_command("night", _run_nightly)
    add_argument("staged", help="Parquet files of flat readings")
    add_argument("responses", help="Parquet files of raw answers")

    add_argument = add_command("stream", _run_stream)
    add_argument("name", choices=[*LOADING_STREAMS, *VIEWS])
    add_argument("landing")
    add_argument("--interval", default="1 minute")
    add_argument(
        "--once", action="store_true", help="process what has landed, then stop"
    )
    return parser
