"""Approximate aggregations using bounded-size sketches, which merge before the shuffle regardless of group size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlake.operators.readings import PLANT_DAY, drop_incomplete, with_reading_date
from loamlake.schemas import MEASURES

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000
# An HLL sketch has 2 ** 14 registers: at most 16 KiB, for a standard error of 0.8 percent.
HLL_PRECISION = 14
# A frequent-items sketch with c counters has a count error of at most 3.5 / c of the total item count.
COUNTER_ERROR_FACTOR = 3.5
COUNTERS_PER_HEAVY_HITTER = 100


def approximate_quartiles(
    readings: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the quartiles and median per plant, day and measure. Each estimate is an observed value."""

    def estimate_quantiles(measure: str) -> Column:
        quantiles = F.percentile_approx(measure, [0.25, 0.5, 0.75], accuracy)
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("q1", "median", "q3"))
            ),
        )

    return (
        with_reading_date(drop_incomplete(readings))
        .groupBy(*PLANT_DAY)
        .agg(F.array(*map(estimate_quantiles, MEASURES)).alias("measures"))
        .select(*PLANT_DAY, F.inline("measures"))
        .filter(F.col("value_count") > 0)
    )


def build_daily_sketches(archive: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of plant ids and an exact row count per archived day, ignoring null plant ids."""
    return (
        archive.filter(F.col("plant_id").isNotNull())
        .groupBy("summary_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("plant_id", HLL_PRECISION).alias("digest"),
        )
    )


def estimate_distinct_plants(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct plants over trailing windows of `window_days` ending on each `build_daily_sketches` day."""
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("digest")), True)
        ).alias(f"plants_{days}d")
        for days in window_days
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("summary_date", age).alias("summary_date"))
        .agg(F.sum(F.when(age == 0, F.col("row_count"))).alias("row_count"), *estimates)
        .filter(F.col("row_count").isNotNull())
    )


def find_heavy_hitters(
    readings: DataFrame,
    keys: Sequence[str] = ("plant_id", "botanist_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find the values that make up at least `min_share` of each key column's non-null rows, with estimated counts.

    A single pass keeps a fixed number of counters per column, avoiding a per-plant shuffle. To prevent false
    negatives, the result also includes values that fall below the threshold by less than the sketch's error bound.
    """
    num_counters = math.ceil(COUNTERS_PER_HEAVY_HITTER / min_share)
    adjusted_min_share = min_share - COUNTER_ERROR_FACTOR / num_counters
    # Add one because null may occupy a top-k slot.
    top_k = math.ceil(1 / adjusted_min_share) + 1
    sketches = [
        F.struct(
            F.lit(key).alias("key_name"),
            F.call_function(
                "approx_top_k", F.col(key), F.lit(top_k), F.lit(num_counters)
            ).alias("top"),
            F.count(key).alias("total_readings"),
        )
        for key in keys
    ]
    return (
        readings.agg(F.array(*sketches).alias("keys"))
        .select(F.inline("keys"))
        .select(
            "key_name",
            F.inline("top").alias("key_value", "estimated_readings"),
            "total_readings",
        )
        .filter(F.col("key_value").isNotNull())
        .filter(
            F.col("estimated_readings") >= F.col("total_readings") * adjusted_min_share
        )
    )
