"""Tests for IQR bounds, outlier classification and summaries against worked examples and a NumPy reference."""

import math
import random
from collections import defaultdict
from statistics import fmean
from unittest.mock import Mock

import numpy as np
import pytest

from loamlake.operators import outliers, peeling, summary
from loamlake.operators.hot_groups import HotGroups
from loamlake.operators.quartiles import hot_group_quartiles
from tests.building import DAY, at, day, fleet, create_df, plants, readings
from tests.comparing import assert_same_rows, collect_rows

# Each case is (temperatures, moistures, expected summary). The summary lists both means, then both outlier counts.
EXAMPLES = {
    "a spike": ([14, 15, 16, 44, 13], [30, 31, 29, 32, 28], (14.5, 29.5, 1, 0)),
    "one outlier of each kind": (
        [14, 15, 16, 90, 13],
        [30, 31, 29, 32, -70],
        (15.0, 30.0, 1, 1),
    ),
    "three values never breach": ([1, 2, 900], [1, 2, 900], (301.0, 301.0, 0, 0)),
    "missing values are outliers": ([20, None, 22], [60, 61, None], (20.0, 60.0, 1, 1)),
    "so is NaN": ([20, math.nan, 22], [60, 61, math.nan], (20.0, 60.0, 1, 1)),
    "a row counts once": (
        [20, 21, 22, 100, 19],
        [60, 61, 59, 900, 58],
        (20.5, 59.5, 1, 0),
    ),
    "moisture fences come from survivors": (
        [20, 20, 20, 20, 90],
        [50, 50, 50, 60, 60],
        (20.0, 50.0, 1, 1),
    ),
    "a value on the fence is inside": (
        [10, 11, 12, 13, 16],
        [50] * 5,
        (12.4, 50.0, 0, 0),
    ),
    "ties go to the even hundredth": ([20, 20.25], [50, 50.75], (20.12, 50.38, 0, 0)),
    "no survivor, no row": ([None, None], [50, 51], None),
}


def test_daily_summary_matches_worked_examples(spark):
    rows = [
        {"plant_id": plant_id, "temperature": temperature, "moisture": moisture}
        for plant_id, (temperatures, moistures, _) in enumerate(EXAMPLES.values())
        for temperature, moisture in zip(temperatures, moistures, strict=True)
    ]
    summary_df = summary.summarise_days(
        readings(spark, rows), plants(spark, *range(len(EXAMPLES)))
    )
    stats_by_plant = {row[1]: row[4:] for row in collect_rows(summary_df)}
    assert {
        name: stats_by_plant.get(plant_id) for plant_id, name in enumerate(EXAMPLES)
    } == {name: expected for name, (_, _, expected) in EXAMPLES.items()}


def test_summary_includes_only_known_plants_with_non_null_names(spark):
    plants_df = fleet(
        spark,
        plants=[(1, "", "", None), (2, None, "Fern", None), (3, "Filix", None, None)],
    ).plants
    rows = [
        {"plant_id": plant_id, "temperature": 20, "moisture": 50}
        for plant_id in (1, 2, 3, 4, None)
    ]
    assert collect_rows(summary.summarise_days(readings(spark, rows), plants_df)) == [
        (DAY, 1, "", "", 20.0, 50.0, 0, 0)
    ]


def test_summarises_per_day_or_as_single_day(spark):
    timestamps = [at(days=1, minutes=-1), at(days=1), None]
    df = readings(
        spark,
        [
            {"recording_taken": ts, "temperature": 10 * n, "moisture": 1}
            for n, ts in enumerate(timestamps)
        ],
    )
    columns = ["summary_date", "avg_temperature"]
    assert_same_rows(
        summary.summarise_days(df, plants(spark, 1)).select(columns),
        [(DAY, 0.0), (day(1), 10.0)],
    )
    assert_same_rows(
        summary.summarise_as_one_day(df, plants(spark, 1), day(5)).select(columns),
        [(day(5), 10.0)],
    )


def remove_iqr_outliers(values: list[float]) -> list[float]:
    if not values:
        return []
    q1, q3 = np.percentile(values, [25, 75])
    return [
        value
        for value in values
        if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
    ]


@pytest.fixture(scope="module")
def noisy_rows() -> list[dict]:
    """Generate heavy-tailed readings with nulls and three large groups: continuous, discrete and near-constant."""
    rng = random.Random(11)

    def sample_value(plant_id: int) -> float | None:
        noise = rng.gauss(0, 1) / rng.uniform(0.02, 1)
        if rng.random() < 0.05:
            return None
        return {0: noise, 2: float(abs(noise) > 9)}.get(plant_id, round(noise * 2) / 2)

    plant_ids = (
        [0] * 400 + [1] * 200 + [2] * 200 + [rng.randrange(3, 60) for _ in range(300)]
    )
    return [
        {
            "id": n,
            "plant_id": plant_id,
            "temperature": sample_value(plant_id),
            "moisture": sample_value(plant_id),
        }
        for n, plant_id in enumerate(plant_ids)
    ]


def group_by_plant(rows: list[dict]) -> dict[int, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row["plant_id"]].append(row)
    return groups


def test_outlier_classification_matches_numpy_reference(
    spark, both_group_sizes, noisy_rows
):
    expected = []
    for group in group_by_plant(noisy_rows).values():
        for measure in ("temperature", "moisture"):
            inliers = set(
                remove_iqr_outliers(
                    [row[measure] for row in group if row[measure] is not None]
                )
            )
            expected += [
                (row["id"], f"{measure}_outlier")
                for row in group
                if row[measure] not in inliers
            ]
            group = [row for row in group if row[measure] in inliers]
        expected += [(row["id"], "kept") for row in group]
    assert_same_rows(
        outliers.with_outlier_verdicts(readings(spark, noisy_rows)).select(
            "id", "verdict"
        ),
        expected,
    )


def test_iterative_trimming_matches_numpy_reference(
    spark, both_group_sizes, noisy_rows
):
    expected = []
    for plant_id, group in group_by_plant(noisy_rows).items():
        values = retained = [
            row["temperature"] for row in group if row["temperature"] is not None
        ]
        passes = 0
        while len(inliers := remove_iqr_outliers(retained)) < len(retained):
            retained, passes = inliers, passes + 1
        if values:
            expected.append(
                (
                    plant_id,
                    passes,
                    len(values) - len(retained),
                    len(retained),
                    min(retained),
                    max(retained),
                    fmean(retained),
                )
            )
    assert max(row[1] for row in expected) >= 3
    assert_same_rows(
        peeling.trim_outliers_until_stable(
            readings(spark, noisy_rows), ["plant_id"], "temperature"
        ),
        expected,
    )


def test_iterative_trimming_does_not_collect_large_groups_even_without_skew(
    spark, tiny_slices, monkeypatch
):
    df = spark.range(6400).selectExpr(
        "id % 40 AS room", "double(if(id < 40, 1000, id div 40 % 2)) AS light"
    )
    assert not HotGroups.find(df, ["room"])
    in_place_spy = Mock(wraps=peeling._peel_in_place)
    monkeypatch.setattr(peeling, "_peel_in_place", in_place_spy)
    expected = [(room, 1, 1, 159, 0.0, 1.0, 80 / 159) for room in range(40)]
    assert_same_rows(
        peeling.trim_outliers_until_stable(df, ["room"], "light"), expected
    )
    assert in_place_spy.call_args.args[0].isEmpty()


def test_hot_group_quartiles_handle_edge_case_distributions(spark, tiny_slices):
    rng = random.Random(8)
    groups = {
        "crowded": [25 + rng.random() * 1e-13 for _ in range(150)] + [25.001],
        "vast": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(150)
        ],
        "around zero": [
            rng.choice([0.0, -0.0, 5e-324, -5e-324, 1e-200]) for _ in range(150)
        ],
        "constant": [7.0] * 150,
    }
    invalid_values = [None, math.nan, math.inf]
    df = create_df(
        spark,
        "kind string, light double",
        [(kind, x) for kind, xs in groups.items() for x in xs + invalid_values],
    )
    hot_groups = HotGroups.find(df, ["kind"])
    actual = hot_group_quartiles(hot_groups.only(df), hot_groups, "light").collect()
    assert {row.kind: (row.value_count, row.quartiles) for row in actual} == {
        kind: (
            len(values),
            pytest.approx(np.percentile(values, [25, 75]).tolist(), rel=1e-15, abs=0),
        )
        for kind, values in groups.items()
    }


def test_measures_and_iqr_multiplier_are_configurable(spark):
    df = create_df(
        spark,
        "room int, light double",
        [(1, light) for light in (10.0, 11.0, 12.0, 13.0, 18.0)],
    )

    def count_outliers(iqr_multiplier: float) -> int:
        return (
            outliers.classify_outliers(df, ["room"], ["light"], iqr_multiplier)
            .filter("verdict = 'light_outlier'")
            .count()
        )

    assert (count_outliers(1.5), count_outliers(3.0)) == (1, 0)
