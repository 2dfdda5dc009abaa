"""Reports on the current state of the fleet, used by the live dashboard pages."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlake.fleet import Fleet
from loamlake.functions.health import (
    HEALTH_CLASSES,
    TRAFFIC_LIGHTS,
    health_class,
    is_critical,
    is_warning,
    needs_water,
)
from loamlake.functions.text import coordinates_label, origin_label
from loamlake.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    seconds_between,
)
from loamlake.operators.frames import as_lookup, join_matching_nulls, sorted_result
from loamlake.operators.history import filter_critical_on_day
from loamlake.operators.ordering import GroupOrdering, sum_before
from loamlake.operators.readings import (
    get_latest_with_ties,
    drop_incomplete,
    filter_by_day,
)
from loamlake.schemas import MEASURES, READINGS
from loamlake.session import materialize


def _with_origin(
    plants: DataFrame, locations: DataFrame, countries: DataFrame
) -> DataFrame:
    return plants.join(
        locations.join(countries, "country_id", "left"), "location_id", "left"
    )


def _with_botanist_name(readings: DataFrame, botanists: DataFrame) -> DataFrame:
    return readings.join(
        botanists.select("botanist_id", "botanist_name"), "botanist_id", "left"
    )


def catalog(plants: DataFrame, locations: DataFrame, countries: DataFrame) -> DataFrame:
    """Return all plants with their origin location and country, ordered by id. Unmatched foreign keys yield nulls."""
    return (
        _with_origin(plants, locations, countries)
        .select(
            "plant_id",
            "common_name",
            "scientific_name",
            "city",
            "country",
            "lat",
            "long",
        )
        .orderBy("plant_id")
    )


def denormalize(fleet: Fleet) -> DataFrame:
    """Join the readings to all dimension tables. Unmatched foreign keys yield nulls.

    Plants, locations and countries are joined first, so the readings go through two joins instead of four.
    Plants are the first dimension to become too large to broadcast, so they are joined while the rows are still narrow.
    """
    plant_columns = [
        "scientific_name",
        "common_name",
        "location_id",
        "city",
        "country_id",
        "lat",
        "long",
        "country",
    ]
    plants = _with_origin(fleet.plants, fleet.locations, fleet.countries)
    return (
        fleet.readings.join(as_lookup(plants), "plant_id", "left")
        .join(as_lookup(fleet.botanists), "botanist_id", "left")
        .select(*READINGS.names, *plant_columns, "botanist_name", "email", "phone")
    )


def latest_readings(fleet: Fleet) -> DataFrame:
    """Return each known plant's latest readings with its names, botanist and origin, ordered by plant id."""
    latest = get_latest_with_ties(
        fleet.readings, fleet.plants, *MEASURES, "last_watered", "botanist_id"
    )
    latest = _with_origin(latest, fleet.locations, fleet.countries)
    return (
        _with_botanist_name(latest, fleet.botanists)
        .select(
            "reading_id",
            "plant_id",
            "common_name",
            "scientific_name",
            "moisture",
            "temperature",
            "recording_taken",
            "last_watered",
            "botanist_name",
            "city",
            "country",
        )
        .transform(sorted_result, "plant_id", "reading_id")
    )


def plant_totals(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate counts, sums and the time range per plant for `fleet_metrics`. Supports streaming input."""
    return readings.groupBy(*keys, "plant_id").agg(
        F.count("*").alias("readings"),
        *(F.sum(measure).alias(f"{measure}_sum") for measure in MEASURES),
        *(F.count(measure).alias(f"{measure}_count") for measure in MEASURES),
        F.min("recording_taken").alias("first_reading"),
        F.max("recording_taken").alias("latest_reading"),
        F.count_if(is_critical(F.col("moisture"))).alias("critical_readings"),
    )


def _overall_mean(measure: str) -> Column:
    return F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count")).alias(
        f"avg_{measure}"
    )


def fleet_metrics(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate `plant_totals` into fleet metrics. Outliers are included; `total_plants` excludes null plant ids."""
    return totals.groupBy(*keys).agg(
        F.count("plant_id").alias("total_plants"),
        F.coalesce(F.sum("readings"), F.lit(0)).alias("total_readings"),
        _overall_mean("moisture"),
        _overall_mean("temperature"),
        F.min("first_reading").alias("first_reading"),
        F.max("latest_reading").alias("latest_reading"),
    )


def day_stats(readings: DataFrame, day: date) -> DataFrame:
    """Return one row of fleet metrics for `day`, even if it has no readings."""
    return fleet_metrics(plant_totals(filter_by_day(readings, day)))


def origin_rollup(
    readings: DataFrame, plants: DataFrame, locations: DataFrame, day: date
) -> DataFrame:
    """Roll up the readings for `day` by location, country and fleet. `level` identifies the aggregation level."""
    level = F.get(
        F.lit(["location", "country", "fleet"]),
        F.grouping("country_id") + F.grouping("location_id"),
    )
    rolled_up = (
        plant_totals(filter_by_day(readings, day))
        .join(plants.select("plant_id", "location_id"), "plant_id", "left")
        .join(locations.select("location_id", "country_id"), "location_id", "left")
        .rollup("country_id", "location_id")
        .agg(
            F.sum("readings").alias("reading_count"),
            F.count("plant_id").alias("plant_count"),
            F.sum("critical_readings").alias("critical_readings"),
            _overall_mean("moisture"),
            _overall_mean("temperature"),
            level.alias("level"),
        )
    )
    return rolled_up.select("level", *rolled_up.columns[:-1])


def status_board(
    readings: DataFrame, plants: DataFrame, botanists: DataFrame
) -> DataFrame:
    """Return each known plant's latest readings with a red, yellow or green `status`."""
    return _with_botanist_name(
        get_latest_with_ties(readings, plants, *MEASURES, "botanist_id"), botanists
    ).select(
        "reading_id",
        "plant_id",
        "common_name",
        "moisture",
        "temperature",
        "recording_taken",
        "botanist_name",
        health_class(F.col("moisture"), TRAFFIC_LIGHTS).alias("status"),
    )


def health_distribution(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Return the count and share of latest readings per non-empty health class, largest class first."""
    status = health_class(F.col("moisture"))
    return (
        get_latest_with_ties(readings, plants, "moisture")
        .agg(
            F.count("*").alias("total"),
            *(F.count_if(status == label).alias(label) for label in HEALTH_CLASSES),
        )
        .unpivot("total", list(HEALTH_CLASSES), "health_status", "reading_count")
        .filter(F.col("reading_count") > 0)
        .select(
            "health_status",
            "reading_count",
            (F.col("reading_count") / F.col("total")).alias("share"),
        )
        .orderBy(F.desc("reading_count"), "health_status")
    )


def current_levels(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Rank the latest readings across the fleet by moisture and by temperature, ascending with nulls last.

    A rank is the number of lower values plus one, so it is computed from the counts per distinct value and
    joined back. This avoids sorting the whole fleet in a single task.
    """
    measures = ["moisture", "temperature"]
    output_columns = ["reading_id", "plant_id", "common_name", *measures]
    latest = materialize(
        get_latest_with_ties(readings, plants, *measures).select(*output_columns)
    )
    values = latest.unpivot([], measures, "measure", "value").withColumn(
        "is_missing", F.col("value").isNull()
    )
    counts = values.groupBy("measure", "is_missing", "value").count()
    ranks = GroupOrdering.of(values, ["measure"], ["is_missing", "value"]).look(
        counts, lower=sum_before(F.col("count"))
    )
    for measure in measures:
        rank_lookup = ranks.filter(F.col("measure") == measure).select(
            F.col("value").alias(measure), (F.col("lower") + 1).alias(f"{measure}_rank")
        )
        latest = join_matching_nulls(latest, rank_lookup, [measure], "inner")
    return latest


def moisture_alerts(
    readings: DataFrame, plants: DataFrame, botanists: DataFrame
) -> DataFrame:
    """Return the latest readings with low moisture, each with its botanist and a Critical or Warning `level`."""
    alerts = get_latest_with_ties(
        readings, plants, *MEASURES, "last_watered", "botanist_id"
    ).filter(needs_water(F.col("moisture")))
    return _with_botanist_name(alerts, botanists).select(
        "reading_id",
        "plant_id",
        health_class(F.col("moisture")).alias("level"),
        "common_name",
        "moisture",
        "temperature",
        "last_watered",
        "botanist_name",
    )


def alert_totals(
    readings: DataFrame, plants: DataFrame, archive: DataFrame, archived_day: date
) -> DataFrame:
    """Return one row with the live alert counts, the `all_clear` flag and the critical count for `archived_day`."""
    moisture = F.col("moisture")
    live = get_latest_with_ties(readings, plants, "moisture").select("moisture")
    archived = filter_critical_on_day(archive, archived_day).select("avg_moisture")
    return live.unionByName(archived, allowMissingColumns=True).agg(
        F.count_if(is_critical(moisture)).alias("critical_count"),
        F.count_if(is_warning(moisture)).alias("warning_count"),
        (F.count_if(needs_water(moisture)) == 0).alias("all_clear"),
        F.count("avg_moisture").alias("archived_critical_count"),
    )


def plant_profiles(fleet: Fleet, names: Sequence[str] | None = None) -> DataFrame:
    """Return one profile per common name, using the plant with the lowest id. Optionally filter to `names`."""
    named_plants = fleet.plants.filter(F.col("common_name") != "")
    if names is not None:
        named_plants = named_plants.filter(F.col("common_name").isin(*names))
    deduped_plants = (
        named_plants.groupBy("common_name")
        .agg(
            F.min(F.struct("plant_id", "scientific_name", "location_id")).alias("plant")
        )
        .select("common_name", "plant.*")
    )
    reading_columns = ["moisture", "temperature", "last_watered", "recording_taken"]
    # Bitwise NOT reverses the id's sort order, so ties on the latest timestamp resolve to the lowest id.
    recency_key = F.struct("recording_taken", F.bitwise_not("id"))
    readings = (
        drop_incomplete(fleet.readings)
        .groupBy("plant_id")
        .agg(
            F.max_by(F.struct(*reading_columns, "botanist_id"), recency_key).alias(
                "reading"
            )
        )
        .select("plant_id", "reading.*")
    )
    profiles = _with_origin(
        deduped_plants.join(readings, "plant_id", "left"),
        fleet.locations,
        fleet.countries,
    )
    return _with_botanist_name(profiles, fleet.botanists).select(
        "common_name",
        "plant_id",
        "scientific_name",
        origin_label(F.col("city"), F.col("country")).alias("origin"),
        coordinates_label(F.col("lat"), F.col("long")).alias("coordinates"),
        *reading_columns,
        "botanist_name",
        F.when(
            F.col("recording_taken").isNotNull(), health_class(F.col("moisture"))
        ).alias("health_status"),
    )


def comparison_candidates(plants: DataFrame, chosen: str | None) -> DataFrame:
    """Return the plants whose common name differs from `chosen` (null-safe), ordered by id."""
    return (
        plants.filter(~F.col("common_name").eqNullSafe(chosen))
        .select("plant_id", "common_name")
        .orderBy("plant_id")
    )


def comparison(
    readings: DataFrame,
    plants: DataFrame,
    day: date,
    chosen: str | None = None,
    compared: Sequence[str | None] | None = None,
) -> DataFrame:
    """Return the readings on `day` for plants whose name is `chosen` or in `compared`, ordered by time.

    `chosen` defaults to the first non-empty name by plant id, and `compared` to the names of the first two candidates.
    The result is empty if there is nothing to compare.
    """
    if chosen is None:
        first_named = (
            plants.filter(F.col("common_name") != "").orderBy("plant_id").first()
        )
        chosen = first_named.common_name if first_named else None
    if compared is None:
        compared = [
            plant.common_name for plant in comparison_candidates(plants, chosen).take(2)
        ]
    is_selected = F.lit(False)
    if chosen is not None and compared:
        for name in (chosen, *compared):
            is_selected |= F.col("common_name").eqNullSafe(name)
    return (
        filter_by_day(readings, day)
        .join(plants.filter(is_selected), "plant_id")
        .withColumnRenamed("id", "reading_id")
        .select(
            "reading_id",
            "plant_id",
            "common_name",
            "recording_taken",
            "moisture",
            "temperature",
        )
        .transform(sorted_result, "recording_taken", "reading_id")
    )


def find_silent_plants(
    readings: DataFrame,
    plants: DataFrame,
    now: datetime,
    threshold_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Return plants with no reading in the `threshold_seconds` before `now`. Future-dated readings are ignored."""
    last_seen = (
        readings.filter(F.col("recording_taken") <= timestamp_literal(now))
        .groupBy("plant_id")
        .agg(F.max("recording_taken").alias("last_seen"))
    )
    return (
        plants.select("plant_id", "common_name")
        .join(last_seen, "plant_id", "left")
        .withColumn(
            "silent_seconds",
            seconds_between(F.col("last_seen"), timestamp_literal(now)),
        )
        .filter(
            F.col("last_seen").isNull() | (F.col("silent_seconds") > threshold_seconds)
        )
    )
