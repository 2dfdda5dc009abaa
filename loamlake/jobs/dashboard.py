"""Precompute the dashboard datasets so that a page view reads a small serving table instead of running a full scan."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from loamlake.fleet import Fleet
from loamlake.jobs.report import reported
from loamlake.operators import history, live
from loamlake.session import materialize, run_concurrently
from loamlake.sources.table import Table


@reported
def refresh_dashboard(
    fleet: Fleet,
    archive: DataFrame,
    root: str,
    today: date,
    since: date,
    days: int = history.DEFAULT_TREND_DAYS,
    archive_today: date | None = None,
) -> dict[str, int]:
    """Overwrite the eight serving tables under `root` and return their row counts. Read them with `Table.open`.

    Args:
        fleet: Source tables for the live datasets.
        archive: Daily summaries for the historical datasets.
        root: Base directory of the serving tables.
        today: Reporting date for the live datasets.
        since: Earliest date to include in the trends.
        days: Number of archived days to include in the trends.
        archive_today: Reference date for computing yesterday, if the archive lags behind `today`.
    """
    spark = archive.sparkSession
    datasets = {
        "plant_catalog": partial(
            live.catalog, fleet.plants, fleet.locations, fleet.countries
        ),
        "latest_readings": partial(live.latest_readings, fleet),
        "today_stats": partial(live.day_stats, fleet.readings, today),
        "plant_comparison": partial(
            live.comparison, fleet.readings, fleet.plants, today
        ),
        "moisture_trend": partial(history.trend, archive, "moisture", since, days),
        "temperature_trend": partial(
            history.trend, archive, "temperature", since, days
        ),
        "outlier_leaderboard": partial(history.outlier_leaderboard, archive),
        "critical_yesterday": partial(
            history.critical_yesterday, archive, archive_today or today
        ),
    }

    def publish(name: str, df: DataFrame) -> int:
        # Skip rebalancing to preserve the dataset's sort order.
        return (
            Table(spark, f"{root}/{name}", df.schema).replace(df, rebalance=False).rows
        )

    # Materialize all eight datasets before publishing, so a failed computation leaves the previous refresh intact.
    materialized = run_concurrently(
        spark,
        *(lambda build=build: materialize(build()) for build in datasets.values()),
    )
    counts = run_concurrently(
        spark,
        *(
            partial(publish, name, df)
            for name, df in zip(datasets, materialized, strict=True)
        ),
    )
    return dict(zip(datasets, counts, strict=True))
