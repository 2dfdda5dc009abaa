"""Edge-case tests for the column expressions."""

import math
import random
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from loamlake.functions import health, numbers, text, times
from tests.building import create_df, session_settings
from tests.comparing import collect_rows


def apply_to_values(spark, column_fn, data_type: str, values) -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))]


def assert_maps(spark, column_fn, data_type: str, cases: dict):
    assert (
        dict(
            zip(cases, apply_to_values(spark, column_fn, data_type, cases), strict=True)
        )
        == cases
    )


def test_parse_sensor_time_drops_fractional_seconds_and_timezone(spark):
    expected = datetime(2026, 1, 27, 10, 33, 8)
    valid = [
        "2026-01-27T10:33:08",
        "2026-01-27 10:33:08.999999999Z",
        "2026-01-27T10:33:08.9+02:00",
    ]
    cases = {**dict.fromkeys(valid, expected), "2024-02-29": datetime(2024, 2, 29)}
    assert_maps(spark, times.parse_sensor_time, "string", cases)


def test_parse_sensor_time_returns_null_for_invalid_input(spark):
    invalid = [
        "",
        None,
        "2026-02-30",
        "2026-01-27T24:00:00",
        "2026-01-27T10:33:60",
        "2026-01-27T10:33",
        "2026-1-27",
    ]
    invalid += [" 2026-01-27", "2026-01-27\n", "2026-01-27Z"]
    invalid += ["2026-01-27T10:33:08.", "2026-01-27T10:33:08+0200", "0000-01-01"]
    assert_maps(spark, times.parse_sensor_time, "string", dict.fromkeys(invalid))


def test_timestamp_arithmetic_ignores_session_dst(spark):
    dst_gap_time = datetime(2026, 3, 29, 2, 30)
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert apply_to_values(
            spark, times.hour_start, "timestamp_ntz", [dst_gap_time]
        ) == [datetime(2026, 3, 29, 2)]
        before, after = apply_to_values(
            spark,
            times.clock_seconds,
            "timestamp_ntz",
            [datetime(2026, 3, 29, h) for h in (1, 4)],
        )
    assert after - before == 3 * 3600


def test_to_hundredths_rounds_ties_like_numpy(spark):
    values = np.arange(-20_000, 20_000, 5) / 1000
    assert (
        apply_to_values(spark, numbers.to_hundredths, "double", values.tolist())
        == np.round(values, 2).tolist()
    )


def test_four_decimals_matches_python_formatting(spark):
    rng = random.Random(1)
    near_ties = [float(f"{rng.uniform(-180, 180):.4f}5") for _ in range(2_000)]
    values = [*near_ties, 0.03125, -0.09375, 0.00015, -0.00001, 0.0, 179.99996, 12.0]
    assert apply_to_values(spark, numbers.four_decimals, "double", values) == [
        f"{value:.4f}" for value in values
    ]


def test_only_plain_decimals_are_parsed(spark):
    invalid_cases = dict.fromkeys(
        ["", "41,25", "1.", ".5", "1e3", "1d", "NaN", " 1", "١٢", None]
    )
    assert_maps(
        spark,
        numbers.parse_decimal,
        "string",
        {"-60.5": -60.5, "+7": 7.0, **invalid_cases},
    )


def test_non_finite_values_become_null(spark):
    assert apply_to_values(
        spark, numbers.finite, "double", [math.nan, math.inf, -math.inf, None, 1.5]
    ) == [None] * 4 + [1.5]


def test_health_class_thresholds(spark):
    cases = {
        -5.0: "Critical",
        19.99: "Critical",
        20.0: "Warning",
        39.99: "Warning",
        40.0: "Healthy",
        None: "Healthy",
    }
    assert_maps(spark, health.health_class, "double", cases)
    assert_maps(
        spark,
        lambda value: health.health_class(value, missing="Unknown"),
        "double",
        {None: "Unknown"},
    )


def test_first_name_of_extracts_first_array_element(spark):
    arrays = [["a", "b"], [], None, [None, "b"]]
    assert apply_to_values(spark, text.first_name_of, "array<string>", arrays) == [
        "a",
        "",
        None,
        None,
    ]


def test_phones_are_truncated_by_character_count(spark):
    assert_maps(
        spark,
        text.fit_phone,
        "string",
        {"📞" * 30: "📞" * 20, " 12 ": " 12 ", None: None},
    )


def test_email_normalisation_lowercases_ascii_only(spark):
    assert_maps(
        spark,
        text.comparable_email,
        "string",
        {"  ÄB@X.example ": "Äb@x.example", "\ta": "\ta"},
    )
