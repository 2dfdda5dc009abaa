"""Per-plant time series operators: deduplication, gap filling, run detection and durations.

Readings are ordered by timestamp, then id. All lag and lead lookups go through `GroupOrdering`, so a plant with a very
large number of readings is distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamlake.functions.health import HEALTH_CLASSES, health_class, is_critical
from loamlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    clock_seconds,
    hour_start,
    seconds_between,
)
from loamlake.operators.frames import join_per_key
from loamlake.operators.ordering import (
    GroupOrdering,
    following,
    max_before,
    previous,
    sum_before,
)
from loamlake.operators.readings import TIME_ORDER, drop_incomplete
from loamlake.schemas import MEASURES


def deduplicate(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by plant and timestamp, keeping the lowest id and flagging conflicting duplicates."""

    def has_conflict(measure: str) -> Column:
        non_null_count = F.count(measure)
        return (non_null_count > 0) & (
            (non_null_count < F.count("*")) | (F.min(measure) < F.max(measure))
        )

    # A reading with a null plant id or timestamp is never a duplicate, so add its id to the grouping key.
    fallback_key = F.when(
        F.col("plant_id").isNull() | F.col("recording_taken").isNull(), F.col("id")
    )
    return (
        readings.groupBy("plant_id", "recording_taken", fallback_key.alias("alone"))
        .agg(
            F.min("id").alias("id"),
            *(F.min_by(measure, "id").alias(measure) for measure in MEASURES),
            F.count("*").alias("copies"),
            (has_conflict("moisture") | has_conflict("temperature")).alias(
                "conflicting"
            ),
        )
        .select(
            "id",
            "plant_id",
            "recording_taken",
            "moisture",
            "temperature",
            "copies",
            "conflicting",
        )
    )


def aggregate_hourly(readings: DataFrame) -> DataFrame:
    """Aggregate readings per plant and clock hour, including outliers. Hours without readings are omitted."""
    moisture_sort_key = F.when(F.col("moisture").isNotNull(), F.struct(*TIME_ORDER))
    return (
        drop_incomplete(readings)
        .groupBy("plant_id", hour_start(F.col("recording_taken")).alias("hour_start"))
        .agg(
            F.count("*").alias("reading_count"),
            F.avg("moisture").alias("avg_moisture"),
            F.min("moisture").alias("min_moisture"),
            F.max("moisture").alias("max_moisture"),
            F.max_by("moisture", moisture_sort_key).alias("last_moisture"),
            F.avg("temperature").alias("avg_temperature"),
        )
    )


def fill_gaps(readings: DataFrame) -> DataFrame:
    """Estimate each missing measure by linear interpolation between the plant's nearest non-null values in time."""
    readings = drop_incomplete(readings)
    time = F.col("recording_taken")

    def observed_point(measure: str) -> Column:
        value = F.col(f"mean_{measure}")
        return F.when(
            value.isNotNull(), F.struct(time.alias("time"), value.alias("value"))
        )

    def interpolate(measure: str) -> Column:
        before, after = (
            F.coalesce(observed_point(measure), f"{side}_{measure}")
            for side in ("before", "after")
        )
        weight = F.try_divide(
            seconds_between(before["time"], time),
            seconds_between(before["time"], after["time"]),
        )
        value = before["value"] + (after["value"] - before["value"]) * F.coalesce(
            weight, F.lit(0.0)
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            before["time"].alias("before_time"),
            after["time"].alias("after_time"),
            value.alias("estimate"),
        ).alias(f"{measure}_estimate")

    is_incomplete = F.col("moisture").isNull() | F.col("temperature").isNull()
    timestamp_means = readings.groupBy("plant_id", "recording_taken").agg(
        *(F.avg(measure).alias(f"mean_{measure}") for measure in MEASURES),
        F.bool_or(is_incomplete).alias("has_gap"),
    )
    neighbours = {
        f"{side}_{measure}": lookup(observed_point(measure))
        for side, lookup in (("before", previous), ("after", following))
        for measure in MEASURES
    }
    estimates = (
        GroupOrdering.of(readings, ["plant_id"], ["recording_taken"])
        .look(timestamp_means, **neighbours)
        .filter("has_gap")
        .select("plant_id", "recording_taken", *map(interpolate, MEASURES))
    )
    fill_values = F.array(
        *(
            F.when(F.col(measure).isNull(), F.col(f"{measure}_estimate"))
            for measure in MEASURES
        )
    )
    return (
        join_per_key(
            readings.filter(is_incomplete), estimates, ["plant_id", "recording_taken"]
        )
        .select(
            "id", "plant_id", "recording_taken", F.inline(F.array_compact(fill_values))
        )
        .select(
            "id",
            "measure",
            "plant_id",
            "recording_taken",
            "before_time",
            "after_time",
            "estimate",
        )
    )


def find_state_runs(
    readings: DataFrame,
    state: Column,
    wanted: Column | None = None,
    singles: bool = True,
) -> DataFrame:
    """Find each plant's maximal runs of consecutive readings with the same non-null `state` (gaps and islands).

    Args:
        readings: Readings with a non-null plant id and timestamp.
        state: The expression that must be constant within a run.
        wanted: A filter on the `state` column; runs that fail it are dropped before they are numbered.
        singles: Whether to include single-reading runs.

    Returns:
        One row per run, with its `state`, its `run_number` within the plant, its `first_id`, `started_at`,
        `ended_at`, `reading_count`, `distinct_times` and `lowest_moisture`, and `followed_at`, the timestamp of the
        plant's next reading.
    """
    ordering = GroupOrdering.of(readings, ["plant_id"], TIME_ORDER)
    time = F.col("recording_taken")
    current_state = F.col("state")
    df = ordering.look(
        readings.withColumn("state", state),
        state_before=previous(current_state),
        state_after=following(current_state),
        next_time=following(time),
    )
    is_first, is_last = (
        ~current_state.eqNullSafe(F.col(column))
        for column in ("state_before", "state_after")
    )
    if wanted is not None:
        df = df.filter(wanted)
    if not singles:
        df = df.filter(~(is_first & is_last))
    return (
        ordering.look(df, earlier_starts=sum_before(is_first.cast("long")))
        .groupBy(
            "plant_id",
            (F.col("earlier_starts") + is_first.cast("long")).alias("run_number"),
            "state",
        )
        .agg(
            F.max(F.when(is_first, F.col("id"))).alias("first_id"),
            F.min(time).alias("started_at"),
            F.max(time).alias("ended_at"),
            F.count("*").alias("reading_count"),
            F.count_if(is_last | (F.col("next_time") > time)).alias("distinct_times"),
            F.min("moisture").alias("lowest_moisture"),
            F.max(F.when(is_last, F.col("next_time"))).alias("followed_at"),
        )
    )


def find_stuck_sensors(
    readings: DataFrame, min_timestamps: int = 4, min_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find runs where both measures are constant for at least `min_timestamps` distinct times and `min_seconds`."""
    duration = seconds_between(F.col("started_at"), F.col("ended_at"))
    return (
        find_state_runs(
            drop_incomplete(readings, *MEASURES),
            F.struct("moisture", "temperature"),
            singles=False,
        )
        .filter((F.col("distinct_times") >= min_timestamps) & (duration >= min_seconds))
        .select("plant_id", "started_at", "ended_at", "reading_count", "state.*")
    )


def alert_episodes(readings: DataFrame) -> DataFrame:
    """Return each episode of critically low moisture, with its minimum moisture and, if resolved, time to recovery."""
    return find_state_runs(
        drop_incomplete(readings, "moisture"),
        is_critical(F.col("moisture")),
        wanted=F.col("state"),
    ).select(
        "first_id",
        "plant_id",
        "started_at",
        "reading_count",
        "lowest_moisture",
        F.col("followed_at").alias("recovered_at"),
        seconds_between(F.col("started_at"), F.col("followed_at")).alias(
            "seconds_to_recover"
        ),
    )


def time_in_health_class(
    readings: DataFrame, max_hold_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute the seconds spent in each health class per plant and day.

    A reading's class is carried forward to the next reading for at most `max_hold_seconds`, so outages are not
    attributed to any class. Intervals that cross midnight are split between the days.
    """
    readings = drop_incomplete(readings, "moisture")
    start = F.col("start")
    end = F.col("end")
    day = F.col("day")
    days_spanned = F.sequence(
        F.floor(start / SECONDS_PER_DAY), F.floor((end - 1) / SECONDS_PER_DAY)
    )
    seconds = F.least(end, (day + 1) * SECONDS_PER_DAY) - F.greatest(
        start, day * SECONDS_PER_DAY
    )
    status = health_class(F.col("moisture"))
    return (
        GroupOrdering.of(readings, ["plant_id"], TIME_ORDER)
        .look(
            readings.withColumn("start", clock_seconds(F.col("recording_taken"))),
            next_start=following(start),
        )
        .filter(F.col("next_start") > start)
        .withColumn("end", F.least("next_start", start + max_hold_seconds))
        .withColumn("day", F.explode(days_spanned))
        .groupBy(
            "plant_id", F.date_from_unix_date(day.cast("int")).alias("reading_date")
        )
        .agg(
            *(
                F.sum(F.when(status == label, seconds).otherwise(0)).alias(
                    f"{label.lower()}_seconds"
                )
                for label in HEALTH_CLASSES
            )
        )
    )


def health_changes(readings: DataFrame) -> DataFrame:
    """Return the readings that change their plant's health class, evaluated in load order.

    Every plant starts healthy. Out-of-order readings, which are older than a previously loaded one, are ignored.
    """
    readings = drop_incomplete(readings, "moisture")
    prior_reading = F.col("before")
    # The latest of the previously loaded readings is also the last one that arrived in order.
    return (
        GroupOrdering.of(readings, ["plant_id"], ["id"])
        .look(readings, before=max_before(F.struct(*TIME_ORDER, "moisture")))
        .filter(
            prior_reading.isNull()
            | (prior_reading["recording_taken"] <= F.col("recording_taken"))
        )
        .select(
            *readings.columns,
            health_class(prior_reading["moisture"]).alias("from_status"),
            health_class(F.col("moisture")).alias("to_status"),
        )
        .filter(F.col("from_status") != F.col("to_status"))
    )


def reporting_spans(
    readings: DataFrame, gap_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Build partial sessions for `merge_spans`, one per plant and `gap_seconds` bucket, so none spans a longer gap."""
    time_bucket = F.floor(clock_seconds(F.col("recording_taken")) / gap_seconds)
    return (
        drop_incomplete(readings)
        .groupBy("plant_id", time_bucket.alias("interval"))
        .agg(
            F.min("recording_taken").alias("first_reading"),
            F.max("recording_taken").alias("last_reading"),
            F.count("*").alias("reading_count"),
        )
        .drop("interval")
    )


def merge_spans(spans: DataFrame, gap_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Merge each plant's spans, or existing sessions, into sessions when they are at most `gap_seconds` apart.

    A plant has only one or two spans per time bucket, so the time range bounds the size of its window partition.
    """
    window = Window.partitionBy("plant_id").orderBy("first_reading", "last_reading")
    previous_end = F.max("last_reading").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "follows_gap",
            seconds_between(previous_end, F.col("first_reading")) > gap_seconds,
        )
        .withColumn("session", F.count_if("follows_gap").over(window))
        .groupBy("plant_id", "session")
        .agg(
            F.min("first_reading").alias("first_reading"),
            F.max("last_reading").alias("last_reading"),
            F.sum("reading_count").alias("reading_count"),
        )
        .drop("session")
    )
