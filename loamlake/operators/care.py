"""Derive botanist assignments and watering history from sensor readings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlake.functions.health import is_critical, is_warning, needs_water
from loamlake.functions.times import seconds_between
from loamlake.operators.ordering import GroupOrdering, following, previous, sum_before
from loamlake.operators.readings import (
    TIME_ORDER,
    get_latest_per_plant,
    drop_incomplete,
    filter_by_day,
)
from loamlake.operators.series import find_state_runs
from loamlake.session import materialize


def watering_events(readings: DataFrame) -> DataFrame:
    """Return each distinct watering event with the time since the previous one and the moisture before and after."""
    waterings = readings.select(
        "plant_id", F.col("last_watered").alias("recording_taken")
    ).dropna()
    moisture_readings = drop_incomplete(readings, "moisture").select(
        "plant_id", *TIME_ORDER, "moisture"
    )

    def union_with_readings(events: DataFrame) -> DataFrame:
        # Watering events have a null id, so they sort before readings taken in the same second.
        return moisture_readings.unionByName(events, allowMissingColumns=True)

    is_watering = F.col("id").isNull()
    event_time = F.col("recording_taken")
    return (
        GroupOrdering.of(union_with_readings(waterings), ["plant_id"], TIME_ORDER)
        .look(
            union_with_readings(waterings.distinct()),
            watered_before=previous(F.when(is_watering, event_time)),
            moisture_before=previous(F.col("moisture")),
            moisture_after=following(F.col("moisture")),
        )
        .filter(is_watering)
        .select(
            "plant_id",
            event_time.alias("watered_at"),
            seconds_between(F.col("watered_before"), event_time).alias(
                "seconds_since_previous"
            ),
            "moisture_before",
            "moisture_after",
        )
    )


def watering_queue(
    readings: DataFrame, plants: DataFrame, botanists: DataFrame
) -> DataFrame:
    """Rank each botanist's plants that need water by lowest moisture, then by earliest `last_watered`."""
    plants_to_water = materialize(
        get_latest_per_plant(
            readings.select(
                "plant_id", *TIME_ORDER, "moisture", "last_watered", "botanist_id"
            )
        )
        .filter(needs_water(F.col("moisture")))
        .join(plants.select("plant_id", "common_name"), "plant_id")
        .withColumn("never_watered", F.col("last_watered").isNull())
    )
    return (
        GroupOrdering.of(
            plants_to_water,
            ["botanist_id"],
            ["moisture", "never_watered", "last_watered", "plant_id"],
        )
        .look(plants_to_water, ahead=sum_before(F.lit(1)))
        .join(botanists.select("botanist_id", "email"), "botanist_id", "left")
        .withColumn("position", F.col("ahead") + 1)
        .select(
            "plant_id",
            "botanist_id",
            "position",
            "common_name",
            "moisture",
            "last_watered",
            "email",
        )
    )


def botanist_workloads(
    readings: DataFrame, plants: DataFrame, botanists: DataFrame, day: date
) -> DataFrame:
    """Count each botanist's assigned plants, open alerts and readings on `day`, defaulting to zero."""
    plant_counts = (
        get_latest_per_plant(
            readings.select("plant_id", *TIME_ORDER, "moisture", "botanist_id")
        )
        .join(plants, "plant_id", "left_semi")
        .groupBy("botanist_id")
        .agg(
            F.count("*").alias("current_plants"),
            F.count_if(is_critical(F.col("moisture"))).alias("critical_plants"),
            F.count_if(is_warning(F.col("moisture"))).alias("warning_plants"),
        )
    )
    reading_counts = (
        filter_by_day(readings, day)
        .groupBy("botanist_id")
        .agg(F.count("*").alias("readings_today"))
    )
    return (
        botanists.select("botanist_id", "botanist_name")
        .join(plant_counts, "botanist_id", "left")
        .join(reading_counts, "botanist_id", "left")
        .fillna(
            0, ["current_plants", "critical_plants", "warning_plants", "readings_today"]
        )
    )


def care_periods(readings: DataFrame) -> DataFrame:
    """Return each plant's botanist assignment history (SCD Type 2). The current period has a null `valid_to`."""
    return find_state_runs(
        drop_incomplete(readings, "botanist_id"), F.col("botanist_id")
    ).select(
        "plant_id",
        F.col("run_number").alias("period_number"),
        F.col("state").alias("botanist_id"),
        F.col("started_at").alias("valid_from"),
        F.col("followed_at").alias("valid_to"),
        "reading_count",
    )
