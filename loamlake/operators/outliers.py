"""Detect outliers in sensor readings using interquartile range (IQR) fences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlake.operators.hot_groups import HotGroups
from loamlake.operators.quartiles import (
    IQR_MULTIPLIER,
    GroupStatistics,
    iqr_fences,
    with_group_statistics,
)
from loamlake.operators.readings import PLANT_DAY, drop_incomplete, with_reading_date
from loamlake.schemas import MEASURES

KEPT = "kept"
UNGROUPED = "ungrouped"


def _is_outlier_in(measure: str) -> Column:
    return F.col("verdict") == f"{measure}_outlier"


def outlier_count_columns(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return aggregate expressions that count each measure's outliers in classified rows."""
    return [
        F.count_if(_is_outlier_in(measure)).alias(f"{measure}_outliers")
        for measure in measures
    ]


def classify_outliers(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Add each row's `verdict` within its group: `kept`, or `<measure>_outlier` for the first measure that fails.

    Measures are checked in order, and each measure's fences are computed only from rows that passed the earlier
    checks. A null value fails the check. The applied quartiles are added as `<measure>_quartiles`.
    """
    is_kept = F.col("verdict") == KEPT

    def apply_fences(classified: DataFrame, statistics: GroupStatistics) -> DataFrame:
        classified = classified.withColumn("verdict", F.lit(KEPT))
        for measure in measures:
            quartiles = f"{measure}_quartiles"
            is_within_fences = F.col(measure).between(
                *iqr_fences(F.col(quartiles), iqr_multiplier)
            )
            verdict = F.when(~is_kept | is_within_fences, F.col("verdict")).otherwise(
                f"{measure}_outlier"
            )
            classified = statistics.with_quartiles(
                classified, quartiles, measure, among=is_kept
            ).withColumn("verdict", verdict)
        return classified

    return with_group_statistics(rows, HotGroups.find(rows, keys), apply_fences)


def _classify_by_plant_day(readings: DataFrame) -> DataFrame:
    return classify_outliers(with_reading_date(drop_incomplete(readings)), PLANT_DAY)


def with_outlier_verdicts(readings: DataFrame) -> DataFrame:
    """Classify readings per plant and day. A null plant id or timestamp gives the verdict `ungrouped`."""
    output_columns = ["id", "plant_id", "recording_taken", *MEASURES]
    ungrouped = readings.filter(
        F.col("plant_id").isNull() | F.col("recording_taken").isNull()
    )
    return (
        _classify_by_plant_day(readings)
        .select(*output_columns, "verdict")
        .unionByName(
            ungrouped.select(*output_columns, F.lit(UNGROUPED).alias("verdict"))
        )
    )


def remove_outliers(readings: DataFrame) -> DataFrame:
    """Return the readings with both measures within the IQR fences for their plant and day."""
    return (
        _classify_by_plant_day(readings)
        .filter(F.col("verdict") == KEPT)
        .select(*readings.columns)
    )


def counts(readings: DataFrame) -> DataFrame:
    """Count the kept readings and each measure's outliers per plant and day."""
    return (
        _classify_by_plant_day(readings)
        .groupBy(*PLANT_DAY)
        .agg(
            F.count_if(F.col("verdict") == KEPT).alias("kept_count"),
            *outlier_count_columns(),
        )
    )


def compute_applied_fences(readings: DataFrame) -> DataFrame:
    """Return the quartiles and fences used in classification for each plant, day and measure that has a value."""
    per_measure = []
    is_tested = F.lit(True)
    for measure in MEASURES:
        q1, q3 = (F.max(F.col(f"{measure}_quartiles")[index]) for index in (0, 1))
        lower, upper = iqr_fences(F.array(q1, q3))
        per_measure.append(
            F.struct(
                F.lit(measure).alias("measure"),
                F.count(F.when(is_tested, F.col(measure))).alias("value_count"),
                q1.alias("q1"),
                q3.alias("q3"),
                lower.alias("lower_fence"),
                upper.alias("upper_fence"),
            )
        )
        is_tested &= ~_is_outlier_in(measure)
    return (
        _classify_by_plant_day(readings)
        .groupBy(*PLANT_DAY)
        .agg(F.array(*per_measure).alias("measures"))
        .select(*PLANT_DAY, F.inline("measures"))
        .filter(F.col("value_count") > 0)
    )


def compare_with_sigma_rule(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Count the values flagged by the IQR fences and by a standard deviation threshold, per day and measure.

    Unlike in `classify_outliers`, each measure is evaluated independently so that both rules use the same values.
    """

    def add_statistics(rows: DataFrame, statistics: GroupStatistics) -> DataFrame:
        agg_funcs = {
            "mean": F.avg,
            "deviation": F.stddev_samp,
            "least": F.min,
            "greatest": F.max,
        }
        for measure in MEASURES:
            rows = statistics.with_quartiles(
                rows, f"{measure}_quartiles", measure, among=F.lit(True)
            )
        agg_exprs = {
            f"{measure}_{name}": func(measure)
            for measure in MEASURES
            for name, func in agg_funcs.items()
        }
        return statistics.with_aggregates(rows, agg_exprs)

    def build_outlier_flags(measure: str) -> Column:
        value = F.col(measure)
        has_variance = F.col(f"{measure}_least") < F.col(f"{measure}_greatest")
        exceeds_threshold = (
            F.abs(value - F.col(f"{measure}_mean"))
            > F.col(f"{measure}_deviation") * sigmas
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            value.alias("value"),
            (~value.between(*iqr_fences(F.col(f"{measure}_quartiles")))).alias(
                "by_fence"
            ),
            (has_variance & exceeds_threshold).alias("by_sigma"),
        )

    dated_readings = with_reading_date(drop_incomplete(readings))
    by_fence = F.col("by_fence")
    by_sigma = F.col("by_sigma")
    return (
        with_group_statistics(
            dated_readings, HotGroups.find(dated_readings, PLANT_DAY), add_statistics
        )
        .select("reading_date", F.inline(F.array(*map(build_outlier_flags, MEASURES))))
        .filter(F.col("value").isNotNull())
        .groupBy("reading_date", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.count_if(by_fence & by_sigma).alias("both_rules"),
            F.count_if(by_fence & ~by_sigma).alias("fence_only"),
            F.count_if(~by_fence & by_sigma).alias("sigma_only"),
            F.count_if(~by_fence & ~by_sigma).alias("neither_rule"),
        )
    )
