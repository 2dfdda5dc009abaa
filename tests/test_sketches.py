"""Tests that estimates stay within their error bounds on inputs large enough to make the sketches lossy."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from loamlake.functions.times import timestamp_literal
from loamlake.operators import sketches
from loamlake.plans.models import queries
from tests.building import DAY, MIDNIGHT
from tests.comparing import query_rows, collect_rows


def test_quartile_rank_error_is_within_one_percent_per_group(spark, medium_snapshot):
    sql = """
        SELECT reading_date, plant_id, measure, list(value ORDER BY value)
        FROM placed_readings UNPIVOT (value FOR measure IN (temperature, moisture)) GROUP BY ALL
    """
    groups = {row[:3]: row[3] for row in query_rows(medium_snapshot, sql)}
    estimates = collect_rows(queries.approx_plant_quartiles(spark, medium_snapshot))
    assert sorted(row[:3] for row in estimates) == sorted(groups)
    for row in estimates:
        values, count = groups[row[:3]], row[3]
        assert count == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[4:], strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.01) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * count - 1


def test_approximate_quartiles_are_accurate_for_large_group(spark):
    df = spark.range(400_000).select(
        F.lit(1).alias("plant_id"),
        timestamp_literal(MIDNIGHT).alias("recording_taken"),
        (F.col("id") * 7_919 % 400_000 / 400_000).alias("moisture"),
        F.lit(None).cast("double").alias("temperature"),
    )
    [row] = sketches.approximate_quartiles(df).collect()
    assert max(abs(row.q1 - 0.25), abs(row.median - 0.5), abs(row.q3 - 0.75)) < 0.005


def test_estimates_distinct_plants_over_sliding_windows(spark):
    offsets = [0, 1, 6, 7, 29, 30, 90]
    # Each day has 20,000 plants with two rows each, and the plant ID range shifts by 1,000 per day.
    archive_df = (
        spark.range(40_000)
        .withColumn("offset", F.explode(F.lit(offsets)))
        .select(
            F.date_add(F.lit(DAY), "offset").alias("summary_date"),
            F.when(
                F.col("id") > 0, F.col("id") % 20_000 + F.col("offset") * 1_000
            ).alias("plant_id"),
        )
    )
    estimates = (
        sketches.estimate_distinct_plants(sketches.build_daily_sketches(archive_df))
        .orderBy("summary_date")
        .collect()
    )
    for offset, row in zip(offsets, estimates, strict=True):
        assert row.row_count == 39_999
        for days in (1, 7, 30):
            exact_count = len(
                {
                    n + 1_000 * other
                    for other in offsets
                    if 0 <= offset - other < days
                    for n in range(20_000)
                }
            )
            assert abs(row[f"plants_{days}d"] - exact_count) <= 0.03 * exact_count


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    plant_id = (
        F.when(bucket < 300, -1)
        .when(bucket < 310, -2)
        .when(bucket < 314, -3)
        .otherwise(F.col("id"))
    )
    df = spark.range(300_000).select(
        plant_id.alias("plant_id"),
        F.when(bucket == 0, 5).cast("long").alias("botanist_id"),
    )
    heavy_hitters = {
        row[:2]: row[2:] for row in collect_rows(sketches.find_heavy_hitters(df))
    }
    assert set(heavy_hitters) == {
        ("plant_id", -1),
        ("plant_id", -2),
        ("botanist_id", 5),
    }
    assert heavy_hitters["botanist_id", 5] == (300, 300)
    assert (
        abs(heavy_hitters["plant_id", -1][0] - 90_000) <= 300
        and abs(heavy_hitters["plant_id", -2][0] - 3_000) <= 300
    )
