"""Tests for live and historical reports on edge cases that sample data rarely covers."""

from datetime import date

import pytest

from loamlake.jobs.dashboard import refresh_dashboard
from loamlake.operators import care, history, live
from loamlake.plans.history import queries as history_queries
from loamlake.plans.live import queries as live_queries
from loamlake.plans.statements import load_statement
from loamlake.schemas import CRAWLED_SUMMARY, DATE_PARTITION_COLUMNS
from loamlake.sources.table import Table
from tests.building import (
    DAY,
    at,
    day,
    fleet,
    create_df,
    plants,
    readings,
    staged,
    summaries,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql


def test_latest_readings_keep_ties_and_null_measures(spark):
    rows = [
        {"recording_taken": at(1), "moisture": 5},
        {"recording_taken": at(2)},
        {"recording_taken": at(2), "moisture": 20},
        {"recording_taken": None, "moisture": 5},
        {"plant_id": 2, "recording_taken": None},
        {"plant_id": 9, "moisture": 5},
    ]
    tables = fleet(spark, plants=plants(spark, 1, 2), readings=readings(spark, rows))
    assert collect_rows(
        live.latest_readings(tables).select("reading_id", "moisture")
    ) == [(2, None), (3, 20.0)]
    totals_df = live.alert_totals(
        tables.readings,
        tables.plants,
        summaries(spark, [{"avg_moisture": 19.99}] * 2),
        DAY,
    )
    assert collect_rows(totals_df) == [(0, 1, False, 2)]


def test_current_levels_rank_ties_equally_and_nulls_last(spark):
    rows = [
        {"plant_id": n, "moisture": moisture}
        for n, moisture in enumerate([5, 5, None, 7, None])
    ]
    ranked_df = live.current_levels(
        readings(spark, rows), plants(spark, *range(5))
    ).orderBy("plant_id")
    assert collect_rows(ranked_df.select("moisture_rank", "temperature_rank")) == [
        (1, 1),
        (1, 1),
        (4, 1),
        (3, 1),
        (4, 1),
    ]


def test_plant_profile_uses_lowest_plant_id_per_name(spark):
    tables = fleet(
        spark,
        locations=[(1, "Ayr", 9, 1.23456, None)],
        plants=[
            (5, "Later", "Fern", None),
            (2, "Earlier", "Fern", 1),
            (3, "x", "Moss", None),
            (4, "x", "", None),
        ],
        readings=readings(spark, [{"plant_id": 5, "moisture": 5}]),
    )
    assert collect_rows(live.plant_profiles(tables, ["Fern", ""])) == [
        ("Fern", 2, "Earlier", "Ayr", *[None] * 7)
    ]


@pytest.mark.parametrize(
    ("names", "choice", "expected"),
    [
        ([None, "Fern", "", "Moss", "Fern", None], {}, [0, 1, 2, 4, 5]),
        (["Fern", "Moss", "Moss", "Ivy"], {}, [0, 1, 2]),
        (["Fern", "Moss", "Ivy"], {"chosen": "Ivy", "compared": ["Moss"]}, [1, 2]),
        (["Fern", "Fern"], {}, []),
        ([None, ""], {}, []),
    ],
)
def test_comparison_selects_expected_plants(spark, names, choice, expected):
    plants_df = fleet(
        spark, plants=[(n, None, name, None) for n, name in enumerate(names)]
    ).plants
    readings_df = readings(spark, [{"plant_id": n} for n in range(len(names))])
    assert [
        row.plant_id
        for row in live.comparison(readings_df, plants_df, DAY, **choice).collect()
    ] == expected


def test_silent_plants_use_exclusive_threshold_and_ignore_future_readings(spark):
    timestamps = {1: at(-60), 2: at(-61), 3: at(1)}
    readings_df = readings(
        spark,
        [
            {"plant_id": plant_id, "recording_taken": ts}
            for plant_id, ts in timestamps.items()
        ],
    )
    silent_df = live.find_silent_plants(readings_df, plants(spark, 1, 2, 3), now=at(0))
    assert_same_rows(
        silent_df.select("plant_id", "silent_seconds"), [(2, 3660), (3, None)]
    )


def test_large_watering_queue_has_consecutive_positions(spark, both_group_sizes):
    rows = [
        {"plant_id": n, "moisture": n % 3, "last_watered": at(-n) if n % 2 else None}
        for n in range(150)
    ]
    queue_df = care.watering_queue(
        readings(spark, rows), plants(spark, *range(150)), fleet(spark).botanists
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row["moisture"],
            row["last_watered"] or at(1),
            row["plant_id"],
        ),
    )
    assert_same_rows(
        queue_df.select("position", "plant_id"),
        [(n, row["plant_id"]) for n, row in enumerate(sorted_rows, 1)],
    )


def test_summary_date_skips_malformed_partitions_and_uses_inclusive_bounds(spark):
    valid_paths = ["2025/12/30", "2025/12/31", "2026/01/01", "2026/02/01", "2026/02/02"]
    malformed_partitions = [
        ("2026", "1", "5"),
        ("2026", "01", "32"),
        ("2026", "01", None),
        ("2026", "01", "05 "),
        ("out", "a", "b"),
    ]
    partitions = [*(path.split("/") for path in valid_paths), *malformed_partitions]
    crawled_df = create_df(
        spark,
        CRAWLED_SUMMARY,
        [
            dict(zip(DATE_PARTITION_COLUMNS, values, strict=True))
            for values in partitions
        ],
    )
    assert history.with_summary_date(crawled_df).count() == len(valid_paths)
    filtered_df = history.with_summary_date(
        crawled_df, date(2025, 12, 31), date(2026, 2, 1)
    ).select("summary_date")
    assert collect_rows(filtered_df) == [
        (date(2025, 12, 31),),
        (date(2026, 1, 1),),
        (date(2026, 2, 1),),
    ]


def test_trends_count_archived_days_and_weight_them_equally(spark):
    values = [(1, 99), (2, 10), (9, 20), (9, 30), (9, 40)]
    archive_df = summaries(
        spark,
        [
            {"summary_date": day(offset), "avg_moisture": value}
            for offset, value in values
        ],
    )
    trend_df = history.trend(archive_df, "moisture", DAY, days=2)
    period_df = history.period_stats(archive_df, day(2))
    assert collect_rows(trend_df) == [(day(2), 10, 10, 10, 1), (day(9), 30, 20, 40, 1)]
    assert collect_rows(period_df) == [
        ("moisture", 20, 10, 40, 2),
        ("temperature", None, None, None, 0),
    ]
    for days in (0, 91):
        with pytest.raises(ValueError):
            history.trend(archive_df, "moisture", DAY, days)


def test_leaderboard_breaks_ties_by_plant_id_and_sorts_null_totals_last(spark):
    tied_rows = [
        {"plant_id": n, "temperature_outliers": 1, "moisture_outliers": 0}
        for n in (None, 3, 2)
    ]
    rows = [
        {"plant_id": 1, "temperature_outliers": 50},
        {"plant_id": 0, "moisture_outliers": 0},
        *tied_rows,
    ]
    leaderboard_df = history.outlier_leaderboard(summaries(spark, rows))
    assert collect_rows(leaderboard_df.select("position", "plant_id")) == [
        (1, 2),
        (2, 3),
        (3, None),
        (4, 1),
    ]


def test_constant_baseline_flags_no_anomalies(spark):
    rows = [
        {"summary_date": day(n), "avg_moisture": 0.1, "avg_temperature": 20 + n % 2}
        for n in range(10)
    ]
    rows.append({"summary_date": day(10), "avg_moisture": 90, "avg_temperature": 90})
    assert collect_rows(
        history.detect_baseline_anomalies(summaries(spark, rows)).select("measure")
    ) == [("temperature",)]


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (live_queries.plant_catalog, "plant_id", False),
        (live_queries.latest_readings, "plant_id", False),
        (live_queries.plant_comparison, "recording_taken", False),
        (live_queries.health_distribution, "reading_count", True),
        (history_queries.temperature_trend, "summary_date", False),
        (history_queries.critical_yesterday, "avg_moisture", False),
    ],
)
def test_reports_have_expected_sort_order(
    spark, medium_snapshot, query, column, descending
):
    values = [row[column] for row in query(spark, medium_snapshot).collect()]
    assert len(values) > 1 and values == sorted(values, reverse=descending)


def test_dashboard_table_shapes_match_individual_queries(spark, small_snapshot):
    published_tables = collect_rows(
        live_queries.dashboard_refresh(spark, small_snapshot)
    )
    assert len(published_tables) == 8
    for name, row_count, column_count in published_tables:
        query = getattr(live_queries, name, None) or getattr(history_queries, name)
        assert run_sql(small_snapshot, load_statement(query)).shape == (
            row_count,
            column_count,
        )


def test_dashboard_refresh_overwrites_atomically(spark, tmp_path):
    def refresh(*plant_ids: int, days: int = 30):
        tables = fleet(spark, plants=plants(spark, *plant_ids))
        return refresh_dashboard(
            tables, summaries(spark, []), str(tmp_path), DAY, DAY, days
        )

    refresh(1, 2).require_success()
    refresh(3).require_success()
    assert not refresh(4, days=0).succeeded
    assert collect_rows(
        Table.open(spark, f"{tmp_path}/plant_catalog").read().select("plant_id")
    ) == [(3,)]
    assert Table.open(spark, f"{tmp_path}/moisture_trend").read().isEmpty()


def test_constant_baseline_with_duplicate_days_flags_no_anomalies(spark):
    baseline_rows = [
        {"summary_date": day(offset), "avg_moisture": 42.7}
        for offset in (*range(-10, 0), -3, -3)
    ]
    assert history.detect_baseline_anomalies(
        summaries(spark, [*baseline_rows, {"avg_moisture": 42.71}])
    ).isEmpty()
