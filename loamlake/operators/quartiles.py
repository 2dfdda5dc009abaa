"""Exact, linearly interpolated quartiles for groups of any size.

Quartiles are represented as an array of two doubles. Regular groups compute them with a single window. Hot groups are
never collected or shuffled: the values at the quartile ranks are located with histograms. Non-finite values are
ignored, like nulls.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamlake.functions.numbers import finite
from loamlake.operators.hot_groups import HotGroups
from loamlake.session import materialize

QUARTILES = (0.25, 0.75)
# Distance from each quartile to its outlier fence, in interquartile ranges.
IQR_MULTIPLIER = 1.5

# These bound the number of histogram bins per hot group, regardless of its size.
BINS_PER_MAGNITUDE = 8_192
BINS_PER_PASS = 65_536


def iqr_fences(
    quartiles: Column, multiplier: float = IQR_MULTIPLIER
) -> tuple[Column, Column]:
    """Return the lower and upper IQR fences. A value equal to a fence is not an outlier."""
    q1, q3 = quartiles[0], quartiles[1]
    margin = (q3 - q1) * multiplier
    return q1 - margin, q3 + margin


def interpolate_quartiles(
    count: Column, value_at: Callable[[Column], Column]
) -> Column:
    """Interpolate the quartiles of `count` sorted values, using `value_at` to look up a value by zero-based index."""

    def quantile(fraction: float) -> Column:
        position = (count - 1) * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        weight = position - F.floor(position)
        return F.when(lower == upper, lower).otherwise(
            (1 - weight) * lower + weight * upper
        )

    # Sort because floating-point rounding between adjacent doubles could make Q1 exceed Q3.
    return F.sort_array(F.array(*(quantile(fraction) for fraction in QUARTILES)))


def hot_group_quartiles(
    df: DataFrame, hot: HotGroups, column: str, frequency: Column | int = 1
) -> DataFrame:
    """Compute the `value_count` and `quartiles` of `column` per hot group, counting each row `frequency` times.

    Builds a histogram of the values, then repeatedly subdivides the bin containing each target rank until it holds a
    single distinct value. Only bin counts are shuffled. Quantized sensor values take one or two passes, and
    continuous values a few more.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    values = df.select(
        *hot.keys,
        finite(F.col(column)).alias("value"),
        F.lit(frequency).alias("copies"),
    )
    values = values.filter(value.isNotNull())

    # The value range is unknown on the first pass, so start with log-scale bins.
    bins = _count_bins(
        values,
        hot.keys,
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * BINS_PER_MAGNITUDE),
    )
    count = F.sum("copies").over(Window.partitionBy(*hot.keys))
    ranks = [
        round_fn((F.col("value_count") - 1) * q)
        for q in QUARTILES
        for round_fn in (F.floor, F.ceil)
    ]
    searches = bins.withColumn("value_count", count).withColumn(
        "rank", F.explode(F.array_distinct(F.array(*ranks)))
    )
    searches = _narrow_to_bin(searches.withColumn("offset", F.col("rank")), hot.keys)

    while not searches.filter(low < high).isEmpty():
        in_range = hot.attach(
            values, searches.select(*hot.keys, low, high).distinct()
        ).filter(value.between(low, high))
        bins = _count_bins(
            in_range,
            (*hot.keys, "low"),
            F.floor(F.try_divide(value - low, high - low) * BINS_PER_PASS),
        )
        searches = _narrow_to_bin(hot.attach(bins, searches, ["low"]), hot.keys)

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("rank") == index, low))

    quartiles = interpolate_quartiles(F.col("value_count"), value_at).alias("quartiles")
    return materialize(searches.groupBy(*hot.keys, "value_count").agg(quartiles))


def _count_bins(
    values: DataFrame, keys: tuple[str, ...], bin_number: Column
) -> DataFrame:
    """Return each bin's count (`copies`), range (`least`, `greatest`) and total count of preceding bins (`before`)."""
    cumulative_window = Window.partitionBy(*keys).orderBy("bin")
    return (
        values.groupBy(*keys, bin_number.alias("bin"))
        .agg(
            F.sum("copies").alias("copies"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .withColumn("before", F.sum("copies").over(cumulative_window) - F.col("copies"))
    )


def _narrow_to_bin(candidates: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Narrow each search range to the bin containing its target, where `offset` is the target's index in the range."""
    offset = F.col("offset") - F.col("before")
    target_bins = candidates.filter((offset >= 0) & (offset < F.col("copies")))
    narrowed = target_bins.withColumns(
        {"offset": offset, "low": F.col("least"), "high": F.col("greatest")}
    )
    return materialize(
        narrowed.select(*keys, "value_count", "rank", "offset", "low", "high")
    )


class WindowStatistics:
    """Adds group statistics to the rows of ordinary groups. All calls share one shuffle."""

    def __init__(self, keys: tuple[str, ...]) -> None:
        self._group = Window.partitionBy(*keys)

    def with_aggregates(
        self, df: DataFrame, aggregates: dict[str, Column]
    ) -> DataFrame:
        """Add a column for each named aggregate, computed over the row's group."""
        return df.withColumns(
            {
                name: aggregate.over(self._group)
                for name, aggregate in aggregates.items()
            }
        )

    def with_quartiles(
        self, df: DataFrame, name: str, column: str, among: Column
    ) -> DataFrame:
        """Add the group's quartiles of `column`, computed over the rows matching the `among` condition."""
        values = F.when(among, finite(F.col(column)))
        return self.with_aggregates(df, {name: F.percentile(values, list(QUARTILES))})


class BroadcastStatistics:
    """Adds group statistics to the rows of hot groups using a broadcast join, to avoid shuffling the rows."""

    def __init__(self, hot: HotGroups) -> None:
        self._hot = hot

    def with_aggregates(
        self, df: DataFrame, aggregates: dict[str, Column]
    ) -> DataFrame:
        """Add a column for each named aggregate, computed over the row's group."""
        stats = df.groupBy(*self._hot.keys).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return self._hot.attach(df, materialize(stats))

    def with_quartiles(
        self, df: DataFrame, name: str, column: str, among: Column
    ) -> DataFrame:
        """Add the group's quartiles of `column`, computed over the rows matching the `among` condition."""
        quartiles = hot_group_quartiles(df.filter(among), self._hot, column)
        return self._hot.attach(
            df, quartiles.select(*self._hot.keys, F.col("quartiles").alias(name))
        )


GroupStatistics = WindowStatistics | BroadcastStatistics


def with_group_statistics(
    df: DataFrame,
    hot: HotGroups,
    transform: Callable[[DataFrame, GroupStatistics], DataFrame],
) -> DataFrame:
    """Apply `transform` with window statistics for regular groups and broadcast statistics for hot groups."""
    result = transform(hot.without(df), WindowStatistics(hot.keys))
    if hot:
        result = result.unionByName(transform(hot.only(df), BroadcastStatistics(hot)))
    return result
