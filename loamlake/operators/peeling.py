"""Apply the IQR filter iteratively to detect outliers masked by more extreme values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlake.functions.numbers import finite
from loamlake.operators.hot_groups import MIN_HOT_SLICES, HotGroups
from loamlake.operators.quartiles import (
    iqr_fences,
    hot_group_quartiles,
    interpolate_quartiles,
)
from loamlake.session import materialize


def trim_outliers_until_stable(
    rows: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    """Remove values outside each group's IQR fences until convergence, with no iteration limit.

    Returns one row per group that has a finite value, with `rounds` (the number of iterations that removed values),
    `removed_count`, `kept_count`, and the min, max and mean of the remaining values.
    """
    rows = rows.filter(finite(F.col(measure)).isNotNull())
    # Each non-hot group is collected into an array, which cannot spill. By default this caps it at about 200,000 values.
    hot_groups = HotGroups.find(rows, keys, most_slices=MIN_HOT_SLICES)
    trimmed_stats = _peel_in_place(hot_groups.without(rows), keys, measure)
    if hot_groups:
        trimmed_stats = trimmed_stats.unionByName(
            _trim_hot_groups(hot_groups.only(rows), hot_groups, measure)
        )
    return trimmed_stats.select(
        *keys,
        "rounds",
        (F.col("size") - F.col("kept_count")).alias("removed_count"),
        "kept_count",
        F.col("least").alias(f"min_{measure}"),
        F.col("greatest").alias(f"max_{measure}"),
        (F.col("total") / F.col("kept_count")).alias(f"avg_{measure}"),
    )


def _peel_in_place(rows: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Trim groups known to be small with a single shuffle, running all iterations on each group's sorted array.

    The remaining values are always a contiguous range of the array, so each iteration only updates its bounds.
    """
    values = F.col("values")

    def build_state(offset: Column, count: Column, rounds: Column) -> Column:
        fields = {
            "skipped": offset,
            "count": count,
            "rounds": rounds,
            "stable": F.lit(False),
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def get_remaining(state: Column) -> Column:
        return F.slice(values, state["skipped"] + 1, state["count"])

    def apply_fences(state: Column, lower: Column, upper: Column) -> Column:
        first = values[state["skipped"]]
        last = values[state["skipped"] + state["count"] - 1]
        below_count = F.when(
            first < lower,
            F.size(F.filter(get_remaining(state), lambda value: value < lower)),
        ).otherwise(0)
        inlier_count = F.size(
            F.filter(get_remaining(state), lambda value: value.between(lower, upper))
        )
        next_state = build_state(
            state["skipped"] + below_count, inlier_count, state["rounds"] + 1
        )
        return F.when((first < lower) | (last > upper), next_state).otherwise(
            state.withField("stable", F.lit(True))
        )

    def trim_once(state: Column, _: Column) -> Column:
        quartiles = interpolate_quartiles(
            state["count"], lambda index: values[(state["skipped"] + index).cast("int")]
        )
        # Bind these results to lambda variables via single-element arrays to avoid recomputing them for each value.
        fences = F.transform(F.array(quartiles), lambda q: F.array(*iqr_fences(q)))
        next_state = F.transform(
            fences, lambda bounds: apply_fences(state, bounds[0], bounds[1])
        )[0]
        return F.when(state["stable"], state).otherwise(next_state)

    # Every iteration before convergence removes at least one value, so one fold step per value is always enough.
    final_state = F.aggregate(
        values, build_state(F.lit(0), F.size(values), F.lit(0)), trim_once
    )
    inliers = get_remaining(F.col("peeled"))
    return (
        rows.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(measure)).alias("values"))
        .withColumn("peeled", final_state)
        .select(
            *keys,
            "peeled.rounds",
            F.size(values).cast("long").alias("size"),
            F.size(inliers).cast("long").alias("kept_count"),
            F.array_min(inliers).alias("least"),
            F.array_max(inliers).alias("greatest"),
            F.aggregate(inliers, F.lit(0.0), lambda total, value: total + value).alias(
                "total"
            ),
        )
    )


def _trim_hot_groups(rows: DataFrame, hot_groups: HotGroups, measure: str) -> DataFrame:
    """Trim hot groups. Value counts are computed once, and each iteration only narrows the remaining range."""
    value_counts = materialize(
        rows.groupBy(*hot_groups.keys, measure).agg(F.count("*").alias("copies"))
    )
    value = F.col(measure)
    agg_exprs = [
        F.sum("copies").alias("kept_count"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        F.sum(value * F.col("copies")).alias("total"),
    ]
    group_stats = materialize(value_counts.groupBy(*hot_groups.keys).agg(*agg_exprs))
    group_stats = group_stats.withColumns(
        {"size": F.col("kept_count"), "rounds": F.lit(0)}
    )
    while True:
        remaining = hot_groups.attach(value_counts, group_stats).filter(
            value.between(F.col("least"), F.col("greatest"))
        )
        group_stats = materialize(
            hot_groups.attach(
                remaining,
                hot_group_quartiles(remaining, hot_groups, measure, F.col("copies")),
            )
            .filter(value.between(*iqr_fences(F.col("quartiles"))))
            .groupBy(*hot_groups.keys, "size", "rounds", "value_count")
            .agg(*agg_exprs)
            .withColumn("shrank", F.col("kept_count") < F.col("value_count"))
            .withColumn("rounds", F.col("rounds") + F.col("shrank").cast("int"))
            .drop("value_count")
        )
        if group_stats.filter("shrank").isEmpty():
            return group_stats.drop("shrank")
