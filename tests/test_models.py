"""Tests that the models outperform simple baselines on held-out data without leaking future data."""

import math
import random
from datetime import date, datetime

import pandas as pd
from pyspark.sql import functions as F

from loamlake.functions.times import timestamp_literal
from loamlake.models import drying, faults, forecast, stress, zones
from loamlake.plans.defaults import TODAY
from loamlake.sources.snapshot import read_archive, read_table
from tests.building import DAY, at, day, readings, summaries
from tests.comparing import query_rows, assert_same_rows, collect_rows

MAY = date(2026, 5, 1)


def test_fit_recovers_linear_drying_rate(spark):
    line = [
        {
            "recording_taken": at(60 * hour),
            "last_watered": at(0),
            "moisture": 80 - 2 * hour,
        }
        for hour in range(10)
    ]
    invalid = [
        {"last_watered": at(0), "moisture": 101},
        {"last_watered": at(days=1), "moisture": 5},
    ]
    flat = [{**row, "plant_id": 2, "moisture": 50} for row in line]
    assert_same_rows(
        drying.fit_drying_rates(readings(spark, line + invalid + flat)),
        [(1, 10, -2.0, 80.0, 1.0, 30.0)],
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_stress_model_outperforms_moisture_and_base_rate_baselines(
    spark, medium_snapshot, tmp_path
):
    sql = """
        WITH hours AS (
            SELECT plant_id, date_trunc('hour', recording_taken) AS hour, avg(moisture) AS moisture
            FROM placed_readings WHERE moisture BETWEEN 0 AND 100 GROUP BY ALL
        )
        SELECT now.plant_id, now.hour, later.moisture < 20, now.moisture
        FROM hours now JOIN hours later ON later.plant_id = now.plant_id AND later.hour = now.hour + INTERVAL 6 HOUR
        WHERE now.moisture >= 20
    """
    join_keys = ["plant_id", "hour_start", "turned_critical"]
    examples = pd.DataFrame(
        query_rows(medium_snapshot, sql), columns=[*join_keys, "moisture"]
    )
    result = stress.backtest(
        read_table(spark, medium_snapshot, "readings"), TODAY, str(tmp_path / "model")
    )
    predictions = result.predictions.toPandas()
    scored = predictions.merge(examples, on=join_keys)
    assert (
        len(scored) == len(predictions) == (examples.hour_start >= "2026-05-13").sum()
    )

    labels = scored.turned_critical
    base_rate = examples[
        examples.hour_start < "2026-05-12 18:00"
    ].turned_critical.mean()
    assert scored.risk.between(0, 1).all()
    assert area_under_roc(scored.risk, labels) > area_under_roc(
        -scored.moisture, labels
    )
    assert math.isclose(
        result.quality["area_under_roc"],
        area_under_roc(scored.risk, labels),
        abs_tol=0.005,
    )
    assert (
        result.quality["mean_squared_error"] < 0.7 * ((base_rate - labels) ** 2).mean()
    )


def test_stress_features_do_not_leak_future_readings(spark, small_snapshot):
    df = read_table(spark, small_snapshot, "readings")
    cutoff = timestamp_literal(datetime(2026, 5, 12, 12))

    def collect_features(readings_df):
        examples_df = stress.build_examples(readings_df).where(
            F.col("hour_start") < cutoff
        )
        return [
            (row.plant_id, row.hour_start, *map(float, row.features))
            for row in examples_df.collect()
        ]

    assert_same_rows(
        collect_features(df),
        collect_features(df.where(F.col("recording_taken") < cutoff)),
    )


def test_stress_backtest_handles_no_positive_labels(spark, tmp_path):
    df = readings(
        spark,
        [
            {"recording_taken": at(60 * hour), "moisture": 90 - hour}
            for hour in range(-12, 12)
        ],
    )
    result = stress.backtest(df, DAY, str(tmp_path / "model"))
    assert collect_rows(result.predictions.select("risk")) == [(0.0,)] * 6
    assert result.quality["area_under_roc"] is None


def test_forecast_outperforms_previous_day_baseline(spark, medium_snapshot):
    sql = """
        SELECT today.plant_id, today.summary_date, before.moisture, today.moisture
        FROM daily_values today
        JOIN daily_values before ON before.plant_id = today.plant_id AND before.summary_date = today.summary_date - 1
        WHERE today.summary_date >= DATE '2026-05-01' AND today.moisture + before.moisture IS NOT NULL
    """
    result = forecast.backtest(read_archive(spark, medium_snapshot), MAY)
    assert_same_rows(
        result.predictions.drop("forecast_moisture"), query_rows(medium_snapshot, sql)
    )
    predictions = result.predictions.toPandas()
    rmse = ((predictions.forecast_moisture - predictions.actual_moisture) ** 2).mean(
        skipna=False
    ) ** 0.5
    assert (
        math.isclose(rmse, result.quality["forecast_rmse"])
        and rmse < 0.9 * result.quality["previous_day_rmse"]
    )


def test_forecast_does_not_leak_target_or_future_days(spark, small_snapshot):
    archive_df = read_archive(spark, small_snapshot)
    shift = F.when(F.col("summary_date") >= MAY, 30).otherwise(0)
    shifted_df = archive_df.withColumn("avg_moisture", F.col("avg_moisture") + shift)

    def forecast_first_day(df):
        predictions = forecast.backtest(df, MAY).predictions
        return predictions.where(F.col("summary_date") == MAY).select(
            "plant_id", "forecast_moisture"
        )

    assert_same_rows(forecast_first_day(archive_df), forecast_first_day(shifted_df))


def test_constant_history_gives_constant_forecast(spark):
    archive_df = summaries(
        spark,
        [{"summary_date": day(offset), "avg_moisture": 40} for offset in range(-3, 1)],
    )
    assert_same_rows(
        forecast.backtest(archive_df, DAY).predictions, [(1, DAY, 40.0, 40.0, 40.0)]
    )


def test_zones_recover_clusters_not_separable_by_quadrant(spark):
    rng = random.Random(2)
    centroids = [(5, 10), (12, 30), (22, 55), (30, 85)]
    rows = [
        {
            "plant_id": n,
            "avg_temperature": rng.gauss(temperature, 0.3),
            "avg_moisture": rng.gauss(moisture, 1),
        }
        for n, (temperature, moisture) in enumerate(centroids * 50)
    ]
    incomplete = [
        {"plant_id": 900, "avg_moisture": 5},
        {"plant_id": None, "avg_moisture": 5, "avg_temperature": 5},
    ]
    assignments = zones.cluster_care_zones(
        summaries(spark, rows + incomplete)
    ).collect()
    assert len(assignments) == 200 and {row.cluster for row in assignments} == {
        0,
        1,
        2,
        3,
    }
    assert len({(row.plant_id % 4, row.cluster) for row in assignments}) == 4


def test_identical_plants_share_a_zone(spark):
    rows = [
        {"plant_id": n, "avg_temperature": 20.1, "avg_moisture": 0.1} for n in range(7)
    ]
    assert (
        zones.cluster_care_zones(summaries(spark, rows))
        .select("cluster")
        .distinct()
        .count()
        == 1
    )


def test_injected_sensor_faults_are_distinguished_from_plant_stress(spark):
    """Simulate a heat wave that affects all sensors equally, and inject different anomalies into a few plants."""
    rng = random.Random(4)
    anomalies = {
        0: ("dead_probe", lambda hour, m, t: (m, None if hour > 20 else t)),
        1: ("erratic_probe", lambda hour, m, t: (6500.0 if hour % 4 == 0 else m, t)),
        2: ("frozen_probe", lambda hour, m, t: (15.0, 21.0) if hour > 30 else (m, t)),
        3: ("drifting_probe", lambda hour, m, t: (m, t + 5)),
        4: ("drifting_probe", lambda hour, m, t: (rng.gauss(15, 1), t)),
        5: ("plant_in_trouble", lambda hour, m, t: (m / 4, t)),
        6: ("normal", lambda hour, m, t: (6500.0 if hour == 7 else m, t)),
        9: (
            "sticking_probe",
            lambda hour, m, t: (60.0, 21.0) if 8 <= hour < 12 else (m, t),
        ),
    }
    history, live, expected = (
        [],
        [{"plant_id": 99, "recording_taken": at(2800)}],
        {99: "too_few_readings"},
    )
    for plant_id in range(30):
        expected[plant_id], distort = anomalies.get(
            plant_id, ("normal", lambda hour, m, t: (m, t))
        )
        room_temp = rng.uniform(10, 28)
        for offset in range(-20, 0):
            baseline = {
                "avg_moisture": rng.gauss(57, 2),
                "avg_temperature": rng.gauss(room_temp, 0.5),
            }
            history.append(
                {"plant_id": plant_id, "summary_date": day(offset), **baseline}
            )
        for hour in range(48):
            moisture, temperature = distort(
                hour, rng.gauss(80 - 2 * (hour % 24), 1), rng.gauss(room_temp + 4, 1)
            )
            timestamps = {
                "recording_taken": at(60 * hour),
                "last_watered": at(days=hour // 24),
            }
            live.append(
                {
                    "plant_id": plant_id,
                    "moisture": moisture,
                    "temperature": temperature,
                    **timestamps,
                }
            )
    # Plant 7 stops reporting except for one future-dated reading (clock skew); plant 8 appears only in the archive.
    live = [
        row
        for row in live
        if row["plant_id"] != 8
        and (row["plant_id"] != 7 or row["recording_taken"] < at(1200))
    ]
    live.append({"plant_id": 7, "recording_taken": at(days=9)})
    expected |= {7: "dead_probe", 8: "dead_probe"}
    diagnoses_df = faults.diagnose_sensors(
        readings(spark, live), summaries(spark, history), DAY, now=at(days=2)
    )
    assert dict(collect_rows(diagnoses_df.select("plant_id", "verdict"))) == expected
