"""Boundary tests for time series runs, gaps and durations."""

from loamlake.operators import care, series
from tests.building import DAY, at, day, readings
from tests.comparing import assert_same_rows, collect_rows


def create_moisture_readings(spark, *points: tuple[float, float | None]):
    """Create readings for a single plant from (minute, moisture) pairs."""
    rows = [
        {"recording_taken": at(minute), "moisture": value, "temperature": 20}
        for minute, value in points
    ]
    return readings(spark, rows)


def test_deduplicate_flags_conflict_between_null_and_non_null_values(spark):
    df = create_moisture_readings(
        spark, (0, None), (0, 5), (1, None), (1, None)
    ).unionByName(
        readings(
            spark,
            [{"id": 8, "recording_taken": None}, {"id": 9, "recording_taken": None}],
        )
    )
    assert_same_rows(
        series.deduplicate(df).select("id", "moisture", "copies", "conflicting"),
        [
            (1, None, 2, True),
            (3, None, 2, False),
            (8, None, 1, False),
            (9, None, 1, False),
        ],
    )


def test_gaps_are_interpolated_but_never_extrapolated(spark):
    df = create_moisture_readings(
        spark,
        (0, None),
        (10, 8),
        (10, 12),
        (10, None),
        (20, None),
        (50, 50),
        (60, None),
    )
    assert_same_rows(
        series.fill_gaps(df).select("id", "before_time", "after_time", "estimate"),
        [
            (1, None, at(10), None),
            (4, at(10), at(10), 10.0),
            (5, at(10), at(50), 20.0),
            (7, at(50), None, None),
        ],
    )


def test_stuck_sensor_requires_four_distinct_timestamps_spanning_one_hour(spark):
    too_few_timestamps = [(0, 1), (0, 1), (30, 1), (90, 1)]
    too_short = [(100, 2), (110, 2), (120, 2), (159, 2)]
    stuck = [(200, 3), (210, None), (220, 3), (220, 3), (240, 3), (260, 3)]
    result_df = series.find_stuck_sensors(
        create_moisture_readings(spark, *too_few_timestamps, *too_short, *stuck)
    )
    assert collect_rows(result_df) == [(1, at(200), at(260), 5, 3.0, 20.0)]


def test_runs_are_not_split_at_slice_boundaries(spark, both_group_sizes):
    df = create_moisture_readings(
        spark, *((n // 2, 30 if n == 150 else 10) for n in range(300))
    )
    closed_episode = (1, 1, at(0), 150, 10.0, at(75), 4500)
    open_episode = (152, 1, at(75), 149, 10.0, None, None)
    assert_same_rows(series.alert_episodes(df), [closed_episode, open_episode])
    assert_same_rows(
        series.find_stuck_sensors(df).select("ended_at", "reading_count"),
        [(at(74), 150), (at(149), 149)],
    )


def test_health_class_duration_is_capped_and_split_at_midnight(spark):
    df = create_moisture_readings(spark, (-10, 50), (-10, 5), (120, 30), (125, 50))
    assert_same_rows(
        series.time_in_health_class(df),
        [(1, day(-1), 600, 0, 0), (1, DAY, 3000, 300, 0)],
    )


def test_reading_at_watering_timestamp_counts_as_after_watering(spark):
    rows = [
        {"recording_taken": at(0), "moisture": 10, "last_watered": at(-60)},
        {"recording_taken": at(5), "moisture": 80, "last_watered": at(5)},
        {"recording_taken": at(5), "moisture": 81, "last_watered": at(99)},
    ]
    assert_same_rows(
        care.watering_events(readings(spark, rows)),
        [
            (1, at(-60), None, None, 10.0),
            (1, at(5), 3900, 10.0, 80.0),
            (1, at(99), 5640, 81.0, None),
        ],
    )


def test_returning_botanist_starts_new_care_period(spark):
    rows = [{"botanist_id": botanist_id} for botanist_id in (7, None, 7, 8, 7)]
    assert_same_rows(
        care.care_periods(readings(spark, rows)),
        [
            (1, 1, 7, at(1), at(4), 2),
            (1, 2, 8, at(4), at(5), 1),
            (1, 3, 7, at(5), None, 1),
        ],
    )
