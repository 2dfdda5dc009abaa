"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlake.functions.times import timestamp_literal
from loamlake.operators import frames, history, live
from loamlake.operators.readings import get_latest_with_ties
from loamlake.plans.feeds import queries as feeds
from loamlake.plans.history import queries as history_queries
from loamlake.plans.outliers import queries as outliers
from loamlake.plans.series import queries as series
from tests.building import (
    DAY,
    fleet,
    measured_work,
    plants,
    readings,
    session_settings,
    summaries,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        outliers.daily_summary,
        outliers.iqr_fences,
        outliers.iqr_until_stable,
        series.alert_episodes,
        series.care_periods,
        series.stuck_sensors,
        series.time_in_health_class,
    ],
)
def test_query_shuffles_once_without_python_udfs(spark, small_snapshot, plan_of, query):
    plan = plan_of(query(spark, small_snapshot))
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_daily_summary_prunes_unused_columns(spark, small_snapshot, plan_of):
    plan = plan_of(outliers.daily_summary(spark, small_snapshot), "formatted")
    assert not re.search("last_watered|botanist_id|location_id", plan)


def test_each_response_is_parsed_once(spark, small_snapshot, plan_of):
    assert plan_of(feeds.payload_flatten(spark, small_snapshot)).count("from_json") == 1


def test_day_filter_is_pushed_down_to_crawled_archive_scan(
    spark, small_snapshot, plan_of
):
    plan = plan_of(
        history_queries.critical_yesterday(spark, small_snapshot), "formatted"
    )
    assert re.search(r"PushedFilters: .*EqualTo\(partition_2,10\)", plan)


@pytest.mark.parametrize(
    "query", [history_queries.moisture_trend, history_queries.period_stats]
)
def test_trend_date_filter_is_pushed_down(spark, small_snapshot, plan_of, query):
    assert re.search(
        r"PushedFilters: .*EqualTo\(partition_1,04\)",
        plan_of(query(spark, small_snapshot), "formatted"),
    )


def test_latest_readings_scan_once_and_shuffle_scales_with_plant_count(spark, tmp_path):
    timestamp_col = (
        F.timestamp_seconds(F.col("id")).cast("timestamp_ntz").alias("recording_taken")
    )
    spark.range(100_000, numPartitions=4).select(
        "id", (F.col("id") % 50).alias("plant_id"), timestamp_col
    ).write.parquet(path := str(tmp_path / "readings"))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), measured_work(spark) as metrics:
        assert (
            len(
                get_latest_with_ties(
                    spark.read.parquet(path), plants(spark, *range(50))
                ).collect()
            )
            == 50
        )
    assert metrics["read"] < 101_000 and metrics["shuffled"] < 1_000


def test_tied_readings_stay_distributed_across_partitions(spark):
    tied_df = spark.range(80_000, numPartitions=16).withColumns(
        {"plant_id": F.lit(1), "recording_taken": timestamp_literal(DAY)}
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = (
            get_latest_with_ties(tied_df, plants(spark, 1))
            .groupBy(F.spark_partition_id())
            .count()
            .toArrow()["count"]
            .to_pylist()
        )
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) <= 30_000


def test_single_day_reports_use_partition_pruning(spark, store, plan_of):
    store.copy_in(readings=readings(spark, [{}]))
    store.archive.write(summaries(spark, [{}]))
    for report_df in (
        live.day_stats(store.fleet().readings, DAY),
        history.filter_critical_on_day(store.archive.read(), DAY),
    ):
        assert re.search(
            r"PartitionFilters: .*= 2026-03-10", plan_of(report_df, "formatted")
        )


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where half the rows share a key, with auto-broadcast disabled and low AQE skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, settings):
        yield spark.range(60_000, numPartitions=8).withColumn(
            "key", F.col("id") % 2 * (F.col("id") % 1_000)
        )


def test_joining_hot_key_to_its_aggregate_uses_skew_join(skewed, plan_of):
    joined_df = frames.join_per_key(skewed, skewed.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    ("limit", "method"), [(501, "BroadcastHashJoin"), (500, "skew=true")]
)
def test_key_filter_is_broadcast_only_within_limit(
    skewed, plan_of, monkeypatch, limit, method
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", limit)
    filtered_df = skewed.join(
        frames.as_key_filter(skewed.select("key").distinct()), "key", "left_semi"
    )
    assert filtered_df.toArrow().num_rows == 60_000
    assert method in plan_of(filtered_df)


@pytest.mark.parametrize(
    ("limit", "method"), [(10_000, "BroadcastHashJoin"), (1_000, "ShuffledHashJoin")]
)
def test_plant_and_botanist_joins_avoid_sort_merge(
    spark, plan_of, monkeypatch, limit, method
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit, raising=False)
    name = "x" * 1_000
    tables = fleet(
        spark,
        plants=[{"plant_id": 1, "common_name": name}],
        botanists=[{"botanist_id": 1, "botanist_name": name}],
        readings=readings(
            spark, [{"botanist_id": 1}, {"botanist_id": 9}, {"plant_id": None}]
        ),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        denormalized_df = live.denormalize(tables)
        joins = re.findall(
            r"(\w+Join) \[(?:plant|botanist)_id", plan_of(denormalized_df)
        )
        assert joins == [method, method]
        result_df = denormalized_df.select("id", "common_name", "botanist_name")
        assert_same_rows(result_df, [(1, name, name), (2, name, None), (3, None, None)])
