"""Tests that window functions return the same results whether or not a group is split into slices."""

import random

import pytest
from pyspark.sql import functions as F

from loamlake.operators import hot_groups
from loamlake.operators.frames import with_row_numbers
from loamlake.operators.hot_groups import SLICE_ROWS_SETTING, HotGroups
from loamlake.operators.ordering import (
    SLICE,
    GroupOrdering,
    following,
    max_before,
    previous,
    sum_before,
)
from tests.building import create_df, session_settings
from tests.comparing import assert_same_rows, collect_rows


def brute_force_ordering(rows):
    for key in {row[0] for row in rows}:
        group = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] is not None, row[1], row[2]),
        )
        for index, row in enumerate(group):
            before = [other[3] for other in group[:index] if other[3] is not None]
            after = [other[3] for other in group[index + 1 :] if other[3] is not None]
            neighbours = (before[-1] if before else None, after[0] if after else None)
            yield *row, *neighbours, sum(before), max(before, default=None)


@pytest.mark.parametrize("null_share", [0.0, 0.95])
def test_window_functions_match_brute_force(spark, both_group_sizes, null_share):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([1, 1, 1, None, None, rng.randrange(50)]),
            rng.choice([None, 7, 7, rng.randrange(40)]),
            row_id,
            None if rng.random() < null_share else rng.randrange(-9, 9),
        )
        for row_id in range(500)
    ]
    df = create_df(spark, "key long, time long, id long, value long", rows)
    value = F.col("value")
    ordering = GroupOrdering.of(df, ["key"], ["time", "id"])
    assert bool(ordering.hot) == (both_group_sizes == "hot groups")
    windowed_df = ordering.look(
        df,
        last=previous(value),
        next=following(value),
        total=sum_before(value),
        top=max_before(value),
    )
    assert_same_rows(windowed_df.drop(SLICE), brute_force_ordering(rows))


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows share the same key and time."""
    is_hot = F.col("id") % 3 == 0
    with session_settings(spark, {SLICE_ROWS_SETTING: "500"}):
        yield spark.range(90_000).select(
            "id",
            F.when(is_hot, -1).otherwise(F.col("id") % 997).alias("key"),
            F.when(is_hot, 0).otherwise(F.col("id")).alias("time"),
        )


def test_only_large_group_is_detected_as_hot(skewed):
    hot = HotGroups.find(skewed, ["key"])
    assert collect_rows(hot.only(skewed).groupBy("key").count()) == [(-1, 30_000)]
    assert hot.without(skewed).count() == 60_000


def test_hot_group_with_identical_times_is_split(skewed):
    windowed_df = GroupOrdering.of(skewed, ["key"], ["time", "id"]).look(
        skewed, place=sum_before(F.lit(1))
    )
    max_slice_rows = (
        windowed_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 1_500
    assert windowed_df.filter(
        (F.col("key") == -1) & (F.col("place") * 3 != F.col("id"))
    ).isEmpty()


def test_all_hot_groups_are_split_when_broadcast_limit_is_exceeded(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(hot_groups, "MAX_BROADCAST_GROUPS", 2)
    df = spark.range(12_000).withColumn("key", F.col("id") % 20)
    windowed_df = GroupOrdering.of(df, ["key"], ["id"]).look(
        df, place=sum_before(F.lit(1))
    )
    assert windowed_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] < 50
    assert windowed_df.filter(
        F.col("place") * 20 + F.col("key") != F.col("id")
    ).isEmpty()


def test_row_numbers_are_consecutive_ordered_and_deterministic(spark):
    df = spark.range(5_000).select(F.col("id").cast("string").alias("name"))
    expected = list(zip(sorted(map(str, range(5_000))), range(41, 5_041), strict=True))
    assert_same_rows(with_row_numbers(df, "new_id", ["name"], above=40), expected)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            with_row_numbers(df.repartition(3), "new_id", ["name"], above=40), expected
        )
