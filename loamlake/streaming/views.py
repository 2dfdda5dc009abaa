"""Materialized views that are updated incrementally from a stream of readings.

Sensor data can arrive hours or days late, so by default no reading is dropped: late data updates the affected rows.
This state can never expire, so it is stored in tables rather than on the executors. The tables are partitioned by day
or by plant bucket, and a micro-batch reads and rewrites only the affected partitions.
"""

import operator
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loamlake.functions.health import health_class, is_critical
from loamlake.functions.times import (
    SECONDS_PER_HOUR,
    day_literal,
    day_of,
    is_in_days,
    timestamp_literal,
)
from loamlake.operators import live, series
from loamlake.operators.frames import as_key_filter
from loamlake.operators.readings import (
    PLANT_DAY,
    get_latest_per_plant,
    drop_incomplete,
    with_reading_date,
)
from loamlake.operators.summary import summarise_days
from loamlake.schemas import (
    BIGINT,
    DATE,
    DATED_SUMMARY,
    DOUBLE,
    READINGS,
    TEXT,
    TIME,
    columns,
)
from loamlake.session import materialize
from loamlake.sources.table import PartitionKey, Partition, Table
from loamlake.streaming.feed import Feed

MAX_BUCKETS = 1024
# Number of micro-batches that can append to a day's moisture totals before they are compacted.
MAX_BATCHES_PER_DAY = 16

LATEST_STATE = columns(
    plant_id=BIGINT,
    reading_id=BIGINT,
    recording_taken=TIME,
    moisture=DOUBLE,
    temperature=DOUBLE,
    last_watered=TIME,
    botanist_id=BIGINT,
    health_status=TEXT,
    bucket=BIGINT,
)
PLANT_TOTALS = columns(
    reading_date=DATE,
    plant_id=BIGINT,
    readings=BIGINT,
    temperature_sum=DOUBLE,
    moisture_sum=DOUBLE,
    temperature_count=BIGINT,
    moisture_count=BIGINT,
    first_reading=TIME,
    latest_reading=TIME,
)
DAY_STATS = columns(
    reading_date=DATE,
    total_plants=BIGINT,
    total_readings=BIGINT,
    avg_moisture=DOUBLE,
    avg_temperature=DOUBLE,
    first_reading=TIME,
    latest_reading=TIME,
)
MEASUREMENTS = columns(
    plant_id=BIGINT,
    recording_taken=TIME,
    temperature=DOUBLE,
    moisture=DOUBLE,
    reading_date=DATE,
)
CHANGED_PLANTS = columns(plant_id=BIGINT, reading_date=DATE)
MOISTURE_READING = columns(
    id=BIGINT, plant_id=BIGINT, recording_taken=TIME, moisture=DOUBLE
)
HEALTH_CHANGES = columns(MOISTURE_READING, from_status=TEXT, to_status=TEXT)
MOISTURE_TOTALS = columns(
    plant_id=BIGINT,
    reading_count=BIGINT,
    moisture_sum=DOUBLE,
    max_moisture=DOUBLE,
    first_reading=TIME,
    latest_reading=TIME,
    reading_date=DATE,
)
DRY_WINDOWS = columns(
    plant_id=BIGINT,
    window_start=TIME,
    reading_count=BIGINT,
    avg_moisture=DOUBLE,
    max_moisture=DOUBLE,
    window_date=DATE,
)
SESSIONS = columns(
    plant_id=BIGINT,
    first_reading=TIME,
    last_reading=TIME,
    reading_count=BIGINT,
    last_date=DATE,
)

# Merge functions for the partial aggregates that are not summed.
_MIN_MAX_AGGREGATES = {
    "first_reading": F.min,
    "latest_reading": F.max,
    "max_moisture": F.max,
}


def _merge_aggregates(totals_df: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = (
        _MIN_MAX_AGGREGATES.get(name, F.sum)(name).alias(name)
        for name in totals_df.columns
        if name not in keys
    )
    return totals_df.groupBy(*keys).agg(*agg_exprs)


@dataclass(frozen=True)
class View(ABC):
    """Base class for a materialized view over a stream of readings, stored under `folder`."""

    spark: SparkSession
    folder: str

    @property
    @abstractmethod
    def table(self) -> Table:
        """The output table."""

    @abstractmethod
    def update(self, readings: DataFrame, batch: str) -> None:
        """Process one micro-batch. Replaying the most recent batch is idempotent."""

    def start(self, feed: Feed) -> StreamingQuery:
        """Start the streaming query on a feed of readings, or resume it from the feed's checkpoint."""
        return feed.on_rows(feed.read(READINGS), self.update)

    def _table(
        self, name: str, schema: StructType, partition: str | None = None
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, partition)


@dataclass(frozen=True)
class PerPlantView(View):
    """A view that stores one row per plant.

    Attributes:
        plants_per_bucket: Number of consecutive plant ids that share a partition. Do not change for an existing table.
    """

    plants_per_bucket: int = 65_536

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "bucket",
            F.expr(f"pmod(plant_id div {self.plants_per_bucket}, {MAX_BUCKETS})"),
        )


@dataclass(frozen=True)
class WindowedView(View):
    """A view that stores partial aggregates per plant and time window, partitioned by day.

    Attributes:
        lateness: Watermark delay, such as "14 days". Readings further behind the maximum event time of earlier batches
            are dropped, so old days are never rewritten. A single fast clock advances the watermark for all sensors.
    """

    lateness: str | None = None

    def _add_totals(
        self,
        totals: Table,
        readings: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        batch: str,
    ) -> set[PartitionKey]:
        """Aggregate the readings, merge the result into the stored totals, and return the affected days."""
        readings = self._in_time(totals, readings)
        delta_df = aggregate(readings).select(*totals.schema.names)
        totals.rewrite(
            lambda df: _merge_aggregates(df.union(delta_df), *PLANT_DAY),
            totals.keys_of(delta_df),
            batch,
        )
        self._note_newest(totals, readings)
        return {part.key for part in totals.parts() if part.batch == batch}

    def _in_time(self, totals: Table, readings: DataFrame) -> DataFrame:
        if not (self.lateness and (max_event_time := totals.notes().get("newest"))):
            return readings
        watermark = timestamp_literal(datetime.fromisoformat(max_event_time)) - F.expr(
            f"INTERVAL {self.lateness}"
        )
        return readings.filter(F.col("recording_taken") >= watermark)

    def _note_newest(self, totals: Table, readings: DataFrame) -> None:
        if self.lateness and (
            max_event_time := readings.agg(F.max("recording_taken")).first()[0]
        ):
            totals.note(
                {
                    "newest": max(
                        max_event_time.isoformat(), totals.notes().get("newest", "")
                    )
                }
            )


class LatestState(PerPlantView):
    """The latest reading and health class per plant. Ties are broken by highest id, and plants never expire."""

    @property
    def table(self) -> Table:
        """The output table, with one row per plant."""
        return self._table("latest_state", LATEST_STATE, "bucket")

    def update(self, readings: DataFrame, batch: str) -> None:
        """Upsert the latest reading per plant, rewriting only the affected buckets."""
        incoming_df = self._in_buckets(drop_incomplete(readings))

        def upsert(stored_df: DataFrame) -> DataFrame:
            previous_df = stored_df.withColumnRenamed("reading_id", "id").drop(
                "health_status"
            )
            latest_df = get_latest_per_plant(
                previous_df.unionByName(incoming_df)
            ).withColumnRenamed("id", "reading_id")
            return latest_df.withColumn(
                "health_status", health_class(F.col("moisture"))
            )

        self.table.rewrite(upsert, self.table.keys_of(incoming_df), batch)


class DayStats(WindowedView):
    """Daily fleet metrics, including an exact distinct count of plants."""

    @property
    def table(self) -> Table:
        """The output table, with one row per day."""
        return self._table("day_stats", DAY_STATS, "reading_date")

    def update(self, readings: DataFrame, batch: str) -> None:
        """Pre-aggregate by plant and day so no task holds all of a day's plants, then roll up the affected days."""
        totals = self._table("plant_totals", PLANT_TOTALS, "reading_date")
        dated_df = with_reading_date(
            readings.filter(F.col("recording_taken").isNotNull())
        )
        days = self._add_totals(
            totals,
            dated_df,
            lambda rows: live.plant_totals(rows, ["reading_date"]),
            batch,
        )
        self.table.replace(
            live.fleet_metrics(totals.read(totals.parts(days)), ["reading_date"]), days
        )


@dataclass(frozen=True)
class DailySummaries(View):
    """Summaries per plant and closed day, with outliers removed.

    A new reading can shift the outlier bounds and reclassify any earlier reading, so each day's raw measurements are
    retained. While a day is open, micro-batches only append to it. The full day is summarised when it closes. After
    that, a late reading marks its plant as changed, and only the changed plants are recomputed.

    Attributes:
        read_plants: Returns the plants as of the current micro-batch.
        today: Returns the first day that is still open. Sensor clocks are not reliable enough to determine this.
        keep_days: Optional retention period in days. Older measurements are evicted, and late readings for those
            days are dropped.
    """

    read_plants: Callable[[], DataFrame]
    today: Callable[[], date] = lambda: datetime.now(UTC).date()
    keep_days: int | None = None

    @property
    def table(self) -> Table:
        """The output table, with one row per plant and day, partitioned by day."""
        return self._table("daily_summaries", DATED_SUMMARY, "summary_date")

    def update(self, readings: DataFrame, batch: str) -> None:
        """Append the measurements, refresh the affected summaries of closed days, and evict expired days."""
        today = self.today()
        measurements = self._measurements
        cutoff = (
            date.min
            if self.keep_days is None
            else today - timedelta(days=self.keep_days)
        )
        incoming_df = with_reading_date(drop_incomplete(readings)).filter(
            F.col("reading_date") >= day_literal(cutoff)
        )
        self._mark_changes(measurements.write(incoming_df, batch).keys, batch)
        self.close_days(today)
        if self.keep_days is not None:
            measurements.drop(
                [part for part in measurements.parts() if part.key < cutoff]
            )

    def close_days(self, before: date = date.max) -> None:
        """Summarise the changed plants for all days before `before`. After a replay, this closes the remaining days."""
        change_parts = [part for part in self._changed.parts() if part.key < before]
        measurements = self._measurements
        pending_days = self._unsummarised_days()
        closing_days = {day for day in pending_days if day < before}
        late_days = {part.key for part in change_parts} - closing_days
        if not closing_days and not late_days:
            return
        affected_df = measurements.read(measurements.parts(closing_days))
        if late_days:
            changed_df = as_key_filter(self._changed.read(change_parts).distinct())
            # Summarising takes several passes, so materialize the changed plants' rows to run the semi join only once.
            matched_df = measurements.read(measurements.parts(late_days)).join(
                changed_df, list(PLANT_DAY), "left_semi"
            )
            affected_df = affected_df.unionByName(materialize(matched_df))
        updates_df = summarise_days(affected_df, self.read_plants())

        def upsert(stored_df: DataFrame) -> DataFrame:
            if not late_days:
                return updates_df
            stale_df = changed_df.withColumnRenamed("reading_date", "summary_date")
            unchanged_df = stored_df.filter(
                is_in_days(F.col("summary_date"), late_days)
            ).join(stale_df, stale_df.columns, "left_anti")
            return unchanged_df.unionByName(updates_df)

        self.table.rewrite(upsert, closing_days | late_days)
        self._changed.drop(change_parts)
        if closing_days:
            measurements.note({"unsummarised": sorted(pending_days - closing_days)})

    def _mark_changes(self, days: set[date], batch: str) -> None:
        """Mark the batch's new days as pending, and track changed plants only for days that are already summarised."""
        measurements = self._measurements
        pending_days = self._unsummarised_days()
        existing_days = {
            part.key
            for part in (*measurements.parts(), *self.table.parts())
            if part.batch != batch
        }
        if new_days := days - existing_days:
            measurements.note({"unsummarised": sorted(pending_days | new_days)})
        if late_parts := [
            Partition(day, batch) for day in days - new_days - pending_days
        ]:
            self._changed.write(
                measurements.read(late_parts).select(*PLANT_DAY).distinct(), batch
            )

    def _unsummarised_days(self) -> set[date]:
        return set(
            map(date.fromisoformat, self._measurements.notes().get("unsummarised", []))
        )

    @property
    def _measurements(self) -> Table:
        return self._table("measurements", MEASUREMENTS, "reading_date")

    @property
    def _changed(self) -> Table:
        return self._table("changed_plants", CHANGED_PLANTS, "reading_date")


class HealthChanges(PerPlantView):
    """One notification per change in a plant's health class. Readings must arrive in ascending id order."""

    @property
    def table(self) -> Table:
        """The output table, to which each notification is appended exactly once."""
        return self._table("health_changes", HEALTH_CHANGES)

    def update(self, readings: DataFrame, batch: str) -> None:
        """Detect health changes, using the latest stored readings in the affected buckets as the baseline."""
        state_table = self._table(
            "newest_readings", columns(MOISTURE_READING, bucket=BIGINT), "bucket"
        )
        # The state is committed last, so a batch recorded there has been fully processed.
        if state_table.settle() == batch:
            return
        incoming_df = self._in_buckets(
            drop_incomplete(readings, "moisture").select(*MOISTURE_READING.names)
        )
        stale_parts = state_table.parts(state_table.keys_of(incoming_df))
        previous_df = state_table.read(stale_parts).withColumn("is_new", F.lit(False))
        history_df = previous_df.unionByName(
            incoming_df.withColumn("is_new", F.lit(True))
        )
        self.table.write(series.health_changes(history_df).filter("is_new"), batch)
        state_table.swap(stale_parts, get_latest_per_plant(history_df), batch)


@dataclass(frozen=True)
class SustainedDryness(WindowedView):
    """Sliding windows in which a plant's readings are all critically dry and have at least two distinct timestamps."""

    length: str = "60 minutes"
    step: str = "15 minutes"

    @property
    def table(self) -> Table:
        """The output table, with one row per plant and dry window, partitioned by window start date."""
        return self._table("dry_windows", DRY_WINDOWS, "window_date")

    def update(self, readings: DataFrame, batch: str) -> None:
        """Store the readings and recompute the affected days' windows, so that late data can retract a window."""
        totals = self._table("moisture_totals", MOISTURE_TOTALS, "reading_date")
        readings = self._in_time(totals, drop_incomplete(readings, "moisture"))
        if totals.settle() != batch:
            self._append(totals, readings, batch)
        self._note_newest(totals, readings)

        parts = totals.parts()
        affected_df = self._in_windows(
            totals.read([part for part in parts if part.batch == batch])
        )
        end_date = day_of(F.date_add("window_date", 1).cast(TIME) + self._length)
        date_ranges = dict(
            affected_df.select("window_date")
            .distinct()
            .withColumn("reach", end_date)
            .collect()
        )
        input_parts = [
            part
            for part in parts
            if any(start <= part.key <= end for start, end in date_ranges.items())
        ]
        windows_df = self._in_windows(
            self._near_dryness(totals.read(input_parts))
        ).filter(is_in_days(F.col("window_date"), date_ranges))
        is_dry = is_critical(F.col("max_moisture")) & (
            F.col("first_reading") < F.col("latest_reading")
        )
        dry_df = _merge_aggregates(
            windows_df, "plant_id", "window_start", "window_date"
        ).filter(is_dry)
        self.table.replace(
            dry_df.withColumn(
                "avg_moisture", F.col("moisture_sum") / F.col("reading_count")
            ),
            date_ranges,
        )

    @property
    def _length(self) -> Column:
        return F.lit(self.length).cast("interval")

    def _append(self, totals: Table, readings: DataFrame, batch: str) -> None:
        """Append each reading once, as its own partial aggregate. Compact a day only when it has too many batches."""
        event_time = F.col("recording_taken")
        moisture = F.col("moisture")
        parts = totals.parts()
        delta_df = readings.select(
            "plant_id",
            F.lit(1),
            moisture,
            moisture,
            event_time,
            event_time,
            day_of(event_time),
        )
        batch_counts = Counter(part.key for part in parts)
        parts_to_compact = [
            part for part in parts if batch_counts[part.key] >= MAX_BATCHES_PER_DAY
        ]
        output_df = delta_df.toDF(*MOISTURE_TOTALS.names)
        if parts_to_compact:
            output_df = output_df.unionByName(
                self._compacted(totals.read(parts_to_compact))
            )
        totals.swap(parts_to_compact, output_df, batch, rebalance=False)

    def _compacted(self, totals_df: DataFrame) -> DataFrame:
        """Merge a plant's partial aggregates that share a first and last window, and so fall in the same windows."""
        bounds = {
            "last_window": F.col("first_reading"),
            "last_ended": F.col("first_reading") - self._length,
        }
        for name, timestamp in bounds.items():
            totals_df = totals_df.withColumn(
                name, F.window(timestamp, self.step)["start"]
            )
        return _merge_aggregates(totals_df, *PLANT_DAY, *bounds).drop(*bounds)

    def _near_dryness(self, totals_df: DataFrame) -> DataFrame:
        """Filter to the partial aggregates that may share a window with a dry one. No other window can be dry.

        The result is rebalanced by plant so that a task can aggregate whole windows regardless of the file layout.
        """
        event_time = F.col("first_reading")
        ranges_df = (
            totals_df.filter(is_critical(F.col("max_moisture")))
            .groupBy(*PLANT_DAY)
            .agg(
                (F.min(event_time) - self._length).alias("since"),
                (F.max(event_time) + self._length).alias("until"),
            )
            .withColumn(
                "reading_date", F.explode(F.sequence(day_of("since"), day_of("until")))
            )
            .groupBy(*PLANT_DAY)
            .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        )
        candidates_df = totals_df.join(
            as_key_filter(ranges_df), list(PLANT_DAY)
        ).filter(event_time.between(F.col("since"), F.col("until")))
        return candidates_df.select(*totals_df.columns).hint(
            "rebalance", F.col("plant_id")
        )

    def _in_windows(self, totals_df: DataFrame) -> DataFrame:
        windows_df = totals_df.withColumn(
            "window_start", F.window("first_reading", self.length, self.step)["start"]
        )
        return windows_df.withColumn("window_date", day_of("window_start")).drop(
            "reading_date"
        )


@dataclass(frozen=True)
class ReportingSessions(View):
    """Sessions of continuous reporting per sensor. Gaps between sessions are outages."""

    gap_seconds: int = SECONDS_PER_HOUR

    @property
    def table(self) -> Table:
        """The output table, with one row per session (including open ones), partitioned by last reading date."""
        return self._table("sessions", SESSIONS, "last_date")

    def update(self, readings: DataFrame, batch: str) -> None:
        """Merge the micro-batch into overlapping or adjacent sessions, so that late data can bridge two sessions."""
        table = self.table
        if table.settle() == batch:
            return
        spans_df = series.reporting_spans(readings, self.gap_seconds)
        daily_ranges = drop_incomplete(readings).groupBy(day_of("recording_taken"))
        daily_ranges = daily_ranges.agg(
            F.min("recording_taken"), F.max("recording_taken")
        ).collect()
        gap = F.make_dt_interval(secs=F.lit(self.gap_seconds))
        # Partition pruning skips earlier days, and file statistics let the scan skip later sessions.
        predicates = (
            (F.col("last_date") >= day_of(timestamp_literal(start) - gap))
            & (F.col("last_reading") >= timestamp_literal(start) - gap)
            & (F.col("first_reading") <= timestamp_literal(end) + gap)
            for _, start, end in daily_ranges
        )
        within_gap = reduce(operator.or_, predicates, F.lit(False))
        stale_parts = table.parts(
            table.keys_of(table.read().filter(within_gap))
            | {day for day, _, _ in daily_ranges}
        )
        stored_df = table.read(stale_parts)
        merged_df = series.merge_spans(
            stored_df.filter(within_gap).drop("last_date").unionByName(spans_df),
            self.gap_seconds,
        )
        merged_df = merged_df.withColumn("last_date", day_of("last_reading"))
        table.swap(
            stale_parts, stored_df.filter(~within_gap).unionByName(merged_df), batch
        )
