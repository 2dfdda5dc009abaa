"""Reports over the archive of daily summaries.

The reports take summary rows with a `summary_date`. Rows are aggregated to one per plant and day before any per-plant
window is applied, so each window partition is bounded by the number of days, however many rows the plant has.
"""

import operator
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loamlake.functions.health import is_critical
from loamlake.functions.times import day_literal
from loamlake.operators.frames import join_per_key
from loamlake.operators.readings import drop_incomplete, with_reading_date
from loamlake.schemas import DATE_PARTITION_COLUMNS, MEASURES

DEFAULT_TREND_DAYS = 30
MAX_TREND_DAYS = 90
REPORTED_MEASURES = ("moisture", "temperature")

_TWO_DIGITS = [f"{number:02d}" for number in range(1, 32)]


def with_summary_date(
    summaries: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Replace the three date partition columns with `summary_date`, dropping rows from invalid partitions.

    The optional inclusive bounds are applied directly to the partition columns to allow partition pruning.
    """
    for bound, compare in ((start_date, operator.gt), (end_date, operator.lt)):
        if bound is not None:
            summaries = summaries.filter(_partition_date_filter(bound, compare))
    year, month, day_of_month = map(F.col, DATE_PARTITION_COLUMNS)
    # The cast rejects invalid dates, but it would accept missing zero padding and trailing text.
    is_padded = (
        (F.octet_length(year) == 4)
        & (year > "0000")
        & month.isin(_TWO_DIGITS)
        & day_of_month.isin(_TWO_DIGITS)
    )
    summary_date = F.concat(year, F.lit("-"), month, F.lit("-"), day_of_month).try_cast(
        "date"
    )
    valid_rows = summaries.filter(is_padded & summary_date.isNotNull())
    return valid_rows.select(summary_date.alias("summary_date"), "*").drop(
        *DATE_PARTITION_COLUMNS
    )


def _partition_date_filter(
    bound: date, compare: Callable[[Column, str], Column]
) -> Column:
    """Build a partition predicate for an inclusive date bound. Zero-padded partition values sort in date order."""
    predicate = F.lit(True)
    for column, value in reversed(
        list(zip(DATE_PARTITION_COLUMNS, bound.isoformat().split("-"), strict=True))
    ):
        predicate = compare(F.col(column), value) | (
            (F.col(column) == value) & predicate
        )
    return predicate


def _filter_from_day(archive: DataFrame, start_date: date) -> DataFrame:
    """Return summaries on or after `start_date`. Input without `summary_date` is pruned by its partition columns."""
    if "summary_date" not in archive.columns:
        return with_summary_date(archive, start_date)
    return archive.filter(F.col("summary_date") >= day_literal(start_date))


def _aggregate_latest_days(
    archive: DataFrame, since: date, days: int, aggregations: Sequence[Column]
) -> DataFrame:
    """Aggregate each of the latest `days` archived days, oldest first. The days need not be consecutive."""
    if not 1 <= days <= MAX_TREND_DAYS:
        raise ValueError(f"days must lie between 1 and {MAX_TREND_DAYS}, not {days}")
    # Finding the dates first reads only one column and avoids aggregating the older history.
    date_col = F.col("summary_date")
    latest_dates = (
        _filter_from_day(archive, since)
        .select(date_col)
        .distinct()
        .orderBy(date_col.desc())
        .take(days)
    )
    start_date = latest_dates[-1].summary_date if latest_dates else since
    return (
        _filter_from_day(archive, start_date)
        .groupBy(date_col)
        .agg(*aggregations)
        .orderBy(date_col)
        .limit(days)
    )


def _mean_min_max(measure: str) -> list[Column]:
    column = f"avg_{measure}"
    return [
        F.avg(column).alias(column),
        F.min(column).alias(f"min_{measure}"),
        F.max(column).alias(f"max_{measure}"),
    ]


def trend(
    archive: DataFrame, measure: str, since: date, days: int = DEFAULT_TREND_DAYS
) -> DataFrame:
    """Return the daily mean, min and max of `measure` across plants for the latest archived days, oldest first."""
    aggregations = [
        *_mean_min_max(measure),
        F.count_distinct("plant_id").alias("plants_monitored"),
    ]
    return _aggregate_latest_days(archive, since, days, aggregations)


def period_stats(
    archive: DataFrame, since: date, days: int = DEFAULT_TREND_DAYS
) -> DataFrame:
    """Return one row of statistics per measure for the days that `trend` covers. The mean weights days equally."""
    aggregations = [
        expr for measure in REPORTED_MEASURES for expr in _mean_min_max(measure)
    ]
    stats = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.avg(f"avg_{measure}").alias("period_mean"),
            F.min(f"min_{measure}").alias("period_min"),
            F.max(f"max_{measure}").alias("period_max"),
            F.count(f"avg_{measure}").alias("days_counted"),
        )
        for measure in REPORTED_MEASURES
    ]
    return (
        _aggregate_latest_days(archive, since, days, aggregations)
        .agg(F.array(*stats).alias("all"))
        .select(F.inline("all"))
    )


def outlier_leaderboard(archive: DataFrame, size: int = 20) -> DataFrame:
    """Return the plants with the most outlier readings across all history. A renamed plant is listed once per name."""
    plant_columns = ["plant_id", "common_name", "scientific_name"]
    temperature_outliers = F.col("total_temp_outliers")
    moisture_outliers = F.col("total_moisture_outliers")
    sort_order = [
        (temperature_outliers + moisture_outliers).desc_nulls_last(),
        *map(F.asc_nulls_last, plant_columns),
    ]
    top_plants = (
        archive.groupBy(*plant_columns)
        .agg(
            F.sum("temperature_outliers").alias("total_temp_outliers"),
            F.sum("moisture_outliers").alias("total_moisture_outliers"),
            F.count("*").alias("days_recorded"),
        )
        .filter((temperature_outliers > 0) | (moisture_outliers > 0))
        .orderBy(*sort_order)
        .limit(size)
    )
    return top_plants.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )


def filter_critical_on_day(archive: DataFrame, day: date) -> DataFrame:
    """Return the summary rows for `day` whose mean moisture was critical."""
    return archive.filter(
        (F.col("summary_date") == day) & is_critical(F.col("avg_moisture"))
    )


def critical_yesterday(archive: DataFrame, today: date) -> DataFrame:
    """Return the plants that were critically dry on the day before `today`, driest first."""
    return (
        filter_critical_on_day(archive, today - timedelta(days=1))
        .select(
            "plant_id",
            "common_name",
            "scientific_name",
            "avg_moisture",
            "avg_temperature",
            "moisture_outliers",
        )
        .orderBy("avg_moisture", "plant_id")
    )


def daily_plant_means(archive: DataFrame) -> DataFrame:
    """Aggregate to one row per plant and archived day, with that day's means as `moisture` and `temperature`."""

    def stable_mean(column: str) -> Column:
        # Averaging identical values can introduce floating-point error, so use the value itself in that case.
        return F.when(F.min(column) == F.max(column), F.min(column)).otherwise(
            F.avg(column)
        )

    return (
        archive.filter(F.col("plant_id").isNotNull())
        .groupBy("plant_id", "summary_date")
        .agg(
            *(
                stable_mean(f"avg_{measure}").alias(measure)
                for measure in REPORTED_MEASURES
            ),
            F.count("*").alias("rows"),
        )
    )


def calendar_window(start: int, end: int) -> WindowSpec:
    """Return a per-plant range window from `start` to `end` calendar days after the current row; negative is before."""
    return (
        Window.partitionBy("plant_id")
        .orderBy(F.unix_date("summary_date"))
        .rangeBetween(start, end)
    )


def recent_history(
    archive: DataFrame, readings: DataFrame, today: date, days: int = 7
) -> DataFrame:
    """Return each plant's daily means for the `days` days up to `today`, preferring the archive to live readings."""

    def aggregate_daily(
        df: DataFrame, date_col: str, prefix: str, source: str
    ) -> DataFrame:
        means = [
            F.avg(f"{prefix}{measure}").alias(f"avg_{measure}")
            for measure in REPORTED_MEASURES
        ]
        return (
            df.filter(
                F.col("plant_id").isNotNull()
                & F.col(date_col).between(today - timedelta(days=days - 1), today)
            )
            .groupBy("plant_id", F.col(date_col).alias("history_date"))
            .agg(F.struct(F.lit(source).alias("source"), *means).alias(source))
        )

    archived_means = aggregate_daily(archive, "summary_date", "avg_", "archive")
    live_means = aggregate_daily(
        with_reading_date(readings), "reading_date", "", "live"
    )
    return (
        archived_means.join(live_means, ["plant_id", "history_date"], "full")
        .withColumn("means", F.coalesce("archive", "live"))
        .select("plant_id", "history_date", "means.*")
    )


def rolling_means(archive: DataFrame, days: int = 7) -> DataFrame:
    """Compute each plant's rolling means over `days` calendar days. Missing days do not extend the window."""
    window = calendar_window(1 - days, 0)
    return daily_plant_means(archive).select(
        "plant_id",
        "summary_date",
        *(
            F.avg(measure).over(window).alias(f"{measure}_{days}d")
            for measure in REPORTED_MEASURES
        ),
        F.count("*").over(window).alias("days_in_window"),
    )


def critical_streaks(archive: DataFrame) -> DataFrame:
    """Return every maximal run of consecutive calendar days on which a plant was critically dry."""
    # Gaps and islands: the date minus the row number is constant within a streak, so it identifies the streak.
    streak_id = F.unix_date("summary_date") - F.row_number().over(
        Window.partitionBy("plant_id").orderBy("summary_date")
    )
    return (
        archive.filter(
            F.col("plant_id").isNotNull() & is_critical(F.col("avg_moisture"))
        )
        .groupBy("plant_id", "summary_date")
        .agg(F.min("avg_moisture").alias("moisture"))
        .withColumn("streak", streak_id)
        .groupBy("plant_id", "streak")
        .agg(
            F.min("summary_date").alias("first_date"),
            F.max("summary_date").alias("last_date"),
            F.count("*").alias("streak_days"),
            F.min("moisture").alias("lowest_moisture"),
        )
        .drop("streak")
    )


def species_by_month(archive: DataFrame) -> DataFrame:
    """Aggregate mean conditions and the fraction of critical summaries by species and calendar month."""
    return archive.groupBy(
        F.coalesce("scientific_name", F.lit("")).alias("scientific_name"),
        F.trunc("summary_date", "month").alias("month_start"),
    ).agg(
        F.count_distinct("plant_id").alias("plant_count"),
        F.count("*").alias("summary_rows"),
        F.avg("avg_moisture").alias("avg_moisture"),
        F.avg("avg_temperature").alias("avg_temperature"),
        F.avg(is_critical(F.col("avg_moisture")).cast("double")).alias(
            "critical_share"
        ),
    )


def audit_coverage(archive: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count the rows, plants, duplicated plants and missing plants for every calendar day in a range.

    A plant is missing on a day without a row if it has both earlier and later rows.
    """
    # Expand each row to cover its own date and any gap before the plant's next row.
    next_date = F.lead("summary_date").over(
        Window.partitionBy("plant_id").orderBy("summary_date")
    )
    span_end = F.coalesce(F.date_sub(next_date, 1), "summary_date")
    is_present = F.col("day") == F.col("summary_date")
    daily_counts = (
        daily_plant_means(archive)
        .withColumns(
            {
                "start": F.greatest("summary_date", F.lit(start_date)),
                "end": F.least(span_end, F.lit(end_date)),
            }
        )
        .filter(F.col("start") <= F.col("end"))
        .withColumn("day", F.explode(F.sequence("start", "end")))
        .groupBy("day")
        .agg(
            F.sum(F.when(is_present, F.col("rows"))).alias("row_count"),
            F.count_if(is_present).alias("plant_count"),
            F.count_if(is_present & (F.col("rows") > 1)).alias("doubled_plants"),
            F.count_if(~is_present).alias("missing_plants"),
        )
    )
    offsets = archive.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    date_spine = offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day")
    )
    return (
        date_spine.join(daily_counts, "day", "left")
        .fillna(0)
        .withColumnRenamed("day", "summary_date")
    )


def detect_baseline_anomalies(
    archive: DataFrame, days: int = 30, min_days: int = 10, z_threshold: float = 3.0
) -> DataFrame:
    """Find daily values whose absolute z-score against the plant's previous `days` days exceeds `z_threshold`."""
    baseline_window = calendar_window(-days, -1)

    def score_measure(measure: str) -> Column:
        mean = F.avg(measure).over(baseline_window)
        has_variance = F.min(measure).over(baseline_window) < F.max(measure).over(
            baseline_window
        )
        stddev = F.when(has_variance, F.stddev_samp(measure).over(baseline_window))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.col(measure).alias("daily_value"),
            F.count(measure).over(baseline_window).alias("baseline_days"),
            mean.alias("baseline_mean"),
            F.try_divide(F.col(measure) - mean, stddev).alias("z_score"),
        )

    return (
        daily_plant_means(archive)
        .withColumn("scores", F.array(*map(score_measure, REPORTED_MEASURES)))
        .select("plant_id", "summary_date", F.inline("scores"))
        .filter((F.col("baseline_days") >= min_days) & (F.abs("z_score") > z_threshold))
    )


def late_readings(readings: DataFrame, archive: DataFrame, today: date) -> DataFrame:
    """Return the readings whose day is already archived, flagging whether their plant has a summary for that day."""
    readings = with_reading_date(readings)
    archive = archive.withColumnRenamed("summary_date", "reading_date")
    late_rows = _filter_matching_dates(readings, archive)
    summary_keys = _filter_matching_dates(archive, readings).select(
        "plant_id", "reading_date", F.lit(True).alias("found")
    )
    return join_per_key(
        late_rows, summary_keys.distinct(), ["plant_id", "reading_date"], "left"
    ).select(
        "id",
        "plant_id",
        "reading_date",
        F.datediff(F.lit(today), "reading_date").alias("days_late"),
        F.col("found").isNotNull().alias("plant_was_summarised"),
    )


def compute_late_revisions(
    readings: DataFrame, archive: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute what the means of each archived plant and day would be with its late-arriving readings included.

    The original readings have been purged, so the day's latest `ledger` entry supplies their count and the outlier
    bounds, which are not recomputed. Without a complete entry that counts at least one reading, no late readings are
    accepted and the revised means are null.
    """
    keys = ["reading_date", "plant_id"]
    readings = with_reading_date(drop_incomplete(readings))
    archive, ledger = (
        df.withColumnRenamed("summary_date", "reading_date") for df in (archive, ledger)
    )
    ledger_columns = [
        "kept_readings",
        *(f"{measure}_{bound}" for measure in MEASURES for bound in ("low", "high")),
    ]
    entries = (
        _filter_matching_dates(ledger, readings)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*ledger_columns), "ledger_id").alias("entry"))
    )
    entries = (
        entries.select(*keys, "entry.*").dropna().filter(F.col("kept_readings") >= 1)
    )
    means = [
        F.avg(f"avg_{measure}").alias(f"archived_{measure}") for measure in MEASURES
    ]
    daily_stats = (
        _filter_matching_dates(archive, readings)
        .groupBy(*keys)
        .agg(*means)
        .join(entries, keys, "left")
    )

    in_bounds = [
        F.col(measure).between(F.col(f"{measure}_low"), F.col(f"{measure}_high"))
        for measure in MEASURES
    ]
    is_accepted = reduce(operator.and_, in_bounds)
    archived_count = F.first("kept_readings")
    accepted_count = F.when(archived_count.isNotNull(), F.count_if(is_accepted))
    aggregations = [
        F.count("*").alias("late_count"),
        accepted_count.alias("accepted_count"),
    ]
    for measure in MEASURES:
        archived_mean = F.first(f"archived_{measure}")
        accepted_sum = F.sum(F.when(is_accepted, F.col(measure)).otherwise(0))
        revised_mean = (archived_mean * archived_count + accepted_sum) / (
            archived_count + accepted_count
        )
        aggregations += archived_mean.alias(f"archived_{measure}"), revised_mean.alias(
            f"revised_{measure}"
        )
    revisions = (
        join_per_key(_filter_matching_dates(readings, archive), daily_stats, keys)
        .groupBy(*keys)
        .agg(*aggregations)
    )
    return revisions.withColumnRenamed("reading_date", "summary_date")


def _filter_matching_dates(df: DataFrame, other: DataFrame) -> DataFrame:
    """Keep the rows whose `reading_date` occurs in `other`. The broadcast is bounded to one row per date."""
    return df.join(
        F.broadcast(other.select("reading_date").distinct()),
        "reading_date",
        "left_semi",
    )
