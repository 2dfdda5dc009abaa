"""Distinguish sensor faults from real plant stress.

Both produce anomalous values, but the accompanying signals differ. Plant stress cannot cause reporting gaps or null,
stuck or out-of-range values, nor a temperature shift that the rest of the fleet does not share. Real moisture also
decreases with time since watering, whereas sensor drift is unrelated to watering.
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlake.functions.health import is_critical, is_plausible
from loamlake.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    seconds_between,
)
from loamlake.models.drying import hours_since_watering
from loamlake.operators.history import daily_plant_means
from loamlake.operators.readings import drop_incomplete
from loamlake.operators.series import find_stuck_sensors
from loamlake.schemas import MEASURES
from loamlake.session import materialize

# Floor on the day-to-day standard deviation (Celsius, percent), so a short, stable history does not cause false alarms.
MIN_SPREADS = {"temperature": 0.5, "moisture": 2.0}


@dataclass(frozen=True)
class FaultThresholds:
    """Thresholds for classifying sensor faults.

    Attributes:
        silent_hours: Hours without a reading after which a probe is classified as dead.
        min_readings: Minimum number of readings required for a diagnosis.
        baseline_days: Lookback window, in days, for computing a sensor's baseline.
        min_baseline_days: Minimum number of archived days required for a baseline.
        missing_share: Null rate for any measure at which a probe is classified as dead.
        impossible_share: Out-of-range rate for any measure at which a probe is classified as erratic.
        frozen_share: Fraction of readings in constant-value runs at which a probe is classified as frozen.
        departure: Deviation from baseline, in the sensor's own standard deviations, above which a measure is anomalous.
        drying_correlation: Correlation with hours since watering below which moisture is considered to track watering.
    """

    silent_hours: float = 24.0
    min_readings: int = 12
    baseline_days: int = 28
    min_baseline_days: int = 7
    missing_share: float = 0.25
    impossible_share: float = 0.1
    frozen_share: float = 0.1
    departure: float = 4.0
    drying_correlation: float = -0.3


def diagnose_sensors(
    readings: DataFrame,
    archive: DataFrame,
    today: date,
    limits: FaultThresholds = FaultThresholds(),
    now: datetime | None = None,
) -> DataFrame:
    """Return a `verdict` and supporting metrics for each plant with live readings or recent summaries.

    A probe that has no live readings, or has stopped reporting as of `now`, is a `dead_probe`. `now` defaults to the
    end of `today`. Otherwise the verdict is the first match among `too_few_readings`, `dead_probe`, `erratic_probe`,
    `frozen_probe`, `drifting_probe`, `plant_in_trouble`, `sticking_probe` (frozen only briefly) and `normal`.
    """
    as_of = timestamp_literal(
        now or datetime.combine(today + timedelta(days=1), time())
    )
    stuck_counts = (
        find_stuck_sensors(readings)
        .groupBy("plant_id")
        .agg(F.sum("reading_count").alias("frozen_readings"))
    )
    stats = materialize(
        _aggregate_sensor_stats(readings, as_of)
        .join(stuck_counts, "plant_id", "left")
        .join(compute_baselines(archive, today, limits), "plant_id", "full")
        .fillna(0, ["reading_count", "frozen_readings"])
    )
    metrics = stats.select(
        "plant_id",
        "reading_count",
        (seconds_between(F.col("last_seen"), as_of) / SECONDS_PER_HOUR).alias(
            "silent_hours"
        ),
        "missing_share",
        "impossible_share",
        F.try_divide("frozen_readings", "reading_count").alias("frozen_share"),
        "median_moisture",
        *_baseline_deviations(stats),
        "drying_correlation",
    )
    return metrics.select(
        "plant_id", _classify_sensor(limits).alias("verdict"), *metrics.columns[1:]
    )


def compute_baselines(
    archive: DataFrame, today: date, limits: FaultThresholds = FaultThresholds()
) -> DataFrame:
    """Compute the mean and standard deviation of each sensor's daily values, per measure, from days before `today`."""
    is_recent = F.col("summary_date").between(
        today - timedelta(days=limits.baseline_days), today - timedelta(days=1)
    )
    agg_exprs = []
    for measure in MEASURES:
        has_enough_days = F.count(measure) >= limits.min_baseline_days
        agg_exprs.append(
            F.when(has_enough_days, F.avg(measure)).alias(f"usual_{measure}")
        )
        agg_exprs.append(
            F.greatest(F.stddev_samp(measure), F.lit(MIN_SPREADS[measure])).alias(
                f"{measure}_spread"
            )
        )
    return (
        daily_plant_means(archive.filter(is_recent)).groupBy("plant_id").agg(*agg_exprs)
    )


def _aggregate_sensor_stats(readings: DataFrame, now: Column) -> DataFrame:
    """Summarise each sensor's live readings using statistics that support partial aggregation before the shuffle."""

    def fraction_where(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    event_time = F.col("recording_taken")
    plausible = {
        measure: F.when(is_plausible(measure), F.col(measure)) for measure in MEASURES
    }
    regr_cols = (plausible["moisture"], hours_since_watering())
    correlation = F.try_divide(
        F.regr_sxy(*regr_cols), F.sqrt(F.regr_sxx(*regr_cols) * F.regr_syy(*regr_cols))
    )
    return (
        drop_incomplete(readings)
        .groupBy("plant_id")
        .agg(
            F.count("*").alias("reading_count"),
            # A future-dated reading caused by clock skew must not mask a reporting gap.
            F.coalesce(
                F.max(F.when(event_time <= now, event_time)), F.min(event_time)
            ).alias("last_seen"),
            F.greatest(
                *(fraction_where(F.col(measure).isNull()) for measure in MEASURES)
            ).alias("missing_share"),
            F.greatest(
                *(fraction_where(~is_plausible(measure)) for measure in MEASURES)
            ).alias("impossible_share"),
            *(
                F.percentile_approx(value, 0.5).alias(f"median_{measure}")
                for measure, value in plausible.items()
            ),
            correlation.alias("drying_correlation"),
        )
    )


def _baseline_deviations(stats: DataFrame) -> list[Column]:
    """Return each measure's z-score against its baseline, after subtracting the fleet-wide median offset."""
    offsets = {
        measure: F.col(f"median_{measure}") - F.col(f"usual_{measure}")
        for measure in MEASURES
    }
    fleet_shift = stats.agg(
        *(
            F.percentile_approx(offset, 0.5).alias(name)
            for name, offset in offsets.items()
        )
    ).first()
    return [
        ((offset - (fleet_shift[measure] or 0.0)) / F.col(f"{measure}_spread")).alias(
            f"{measure}_departure"
        )
        for measure, offset in offsets.items()
    ]


def _classify_sensor(limits: FaultThresholds) -> Column:
    is_anomalous = {
        measure: F.abs(f"{measure}_departure") > limits.departure
        for measure in MEASURES
    }
    lacks_drying_trend = F.col("drying_correlation") > limits.drying_correlation
    return (
        F.when(
            (F.col("reading_count") == 0)
            | (F.col("silent_hours") >= limits.silent_hours),
            "dead_probe",
        )
        .when(F.col("reading_count") < limits.min_readings, "too_few_readings")
        .when(F.col("missing_share") >= limits.missing_share, "dead_probe")
        .when(F.col("impossible_share") >= limits.impossible_share, "erratic_probe")
        .when(F.col("frozen_share") >= limits.frozen_share, "frozen_probe")
        .when(
            is_anomalous["temperature"]
            | (is_anomalous["moisture"] & lacks_drying_trend),
            "drifting_probe",
        )
        .when(
            is_anomalous["moisture"] | is_critical(F.col("median_moisture")),
            "plant_in_trouble",
        )
        .when(F.col("frozen_share") > 0, "sticking_probe")
        .otherwise("normal")
    )
