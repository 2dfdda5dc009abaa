"""Tests for ingestion: insert-only dimensions, reconciliation of readings, and failure recovery."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loamlake.jobs import ingest, night
from loamlake.operators import batches, dimensions, live, payloads
from loamlake.plans.loading import queries
from loamlake.schemas import FLEET_TABLES
from loamlake.sources.store import to_stored_schema
from loamlake.sources.table import ConcurrentModificationError
from tests.building import (
    day,
    fleet,
    create_df,
    measured_work,
    readings,
    responses,
    session_settings,
    staged,
)
from tests.comparing import query_rows, assert_same_rows, collect_rows


def ingest_rows(store, rows, first_id=1) -> dict[str, int]:
    return (
        ingest.ingest_staged(store, staged(store.spark, rows, first_id))
        .require_success()
        .figures
    )


def test_dimensions_keep_first_occurrence_and_are_insert_only(store):
    first = {
        "staged_id": 1,
        "email": None,
        "phone": "1" * 30,
        "lat": "1.5",
        "scientific_name": [],
    }
    later = {
        "staged_id": 2,
        "email": "new@glass.example",
        "lat": "9",
        "country": "Erewhon",
        "common_name": "Moss",
    }
    metrics = ingest_rows(store, [later, first])
    assert [metrics[name] for name in FLEET_TABLES] == [2, 1, 1, 1, 2]
    metrics = ingest_rows(store, [{**later, "staged_id": 3}])
    assert [metrics[name] for name in FLEET_TABLES] == [0, 0, 0, 0, 1]

    columns = ["common_name", "scientific_name", "lat", "country", "email", "phone"]
    denormalized_df = live.denormalize(store.fleet()).select(columns)
    assert (
        collect_rows(denormalized_df)
        == [("Fern", "", 1.5, "Utopia", None, "1" * 20)] * 3
    )


def test_name_matching_is_exact_and_null_safe(store):
    names = ["Zoë", "Zoe\u0308", "zoë", "Zoë ", "", None]
    rows = [
        {"plant_id": n, "botanist_name": name, "city": name, "country": name}
        for n, name in enumerate(names)
    ]
    assert set(ingest_rows(store, rows).values()) == {6, 0}
    metrics = ingest_rows(store, rows, first_id=100)
    assert [metrics[name] for name in FLEET_TABLES] == [0, 0, 0, 0, 6]
    matched_df = live.denormalize(store.fleet()).dropna(
        subset=["botanist_id", "location_id", "country_id"]
    )
    assert_same_rows(
        matched_df.select("botanist_name", "city", "country"),
        [(name,) * 3 for name in names * 2],
    )


def test_small_batch_gets_consecutive_ids_in_name_order(spark, store):
    store.copy_in(countries=fleet(spark, countries=[(2, "Utopia")]).countries)
    batch = batches.from_staged(staged(spark, [{"country": "B"}, {"country": "A"}, {}]))
    assert ingest.sync_dimensions(store, batch, [dimensions.COUNTRIES]) == {
        "countries": 2
    }
    assert_same_rows(store.countries.read(), [(2, "Utopia"), (3, "A"), (4, "B")])


@pytest.mark.parametrize("size", [49_998, 50_000, 200_000])
def test_ids_follow_arrival_and_name_order_across_batch_sizes(spark, store, size):
    id_col = F.col("id")
    overrides = {
        "staged_id": id_col * 1_000_003,
        "country": (2 - id_col % 3).cast("string"),
        "moisture": id_col * 1.0,
    }
    staged_df = (
        spark.range(size)
        .repartition(5)
        .crossJoin(staged(spark, [{}]))
        .withColumns(overrides)
        .drop("id")
    )
    ingest.ingest_staged(store, staged_df).require_success()
    assert (
        store.readings.read().filter(F.col("id") == F.col("moisture") + 1).count()
        == size
    )
    assert_same_rows(store.countries.read(), [(1, "0"), (2, "1"), (3, "2")])


def test_foreign_keys_resolve_when_new_ids_span_many_partitions(spark, store):
    rows = [(n, f"City {n // 2}", f"Country {n // 4}") for n in range(200)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ingest_rows(
            store,
            [
                {"plant_id": plant, "city": city, "country": country}
                for plant, city, country in rows
            ],
        )
    assert_same_rows(
        live.denormalize(store.fleet()).select("plant_id", "city", "country"), rows
    )


def test_new_ids_skip_dangling_foreign_keys_and_duplicate_names_resolve_to_lowest_id(
    spark, store
):
    existing_fleet = fleet(
        spark,
        locations=[(3, "Old", 500, None, None)],
        plants=[(7, "a", "b", 600)],
        botanists=[(5, "Ada", None, None), (2, "Ada", None, None)],
        readings=readings(spark, [{"id": 800, "botanist_id": 700}]),
    )
    store.copy_in(**existing_fleet.by_name())
    ingest_rows(
        store, [{"staged_id": -(2**62)}, {"staged_id": 2**62, "botanist_name": "Bo"}]
    )

    new_rows = {
        row.botanist_name: row
        for row in live.denormalize(store.fleet()).filter("id <> 800").collect()
    }
    assert new_rows["Ada"].botanist_id == 2 and new_rows["Bo"].botanist_id > 700
    assert new_rows["Ada"].country_id > 500 and new_rows["Ada"].location_id > 600
    assert (
        800
        < min(row.id for row in new_rows.values())
        < max(row.id for row in new_rows.values())
    )


def test_every_row_is_loaded_or_quarantined_with_first_rejection_reason(spark, store):
    store.copy_in(botanists=fleet(spark, botanists=[(1, "Ada", None, None)]).botanists)
    rows = [
        {"plant_id": None, "botanist_name": "Bo", "recording_taken": ""},
        {"botanist_name": "Bo", "recording_taken": ""},
        {"last_watered": "2026-02-30"},
        {
            "recording_taken": None,
            "last_watered": "2026-03-09T07:00:01.9+02:00",
            "moisture": float("nan"),
        },
    ]
    metrics = ingest.load_readings(store, batches.from_staged(staged(spark, rows)))
    assert metrics == {"readings": 1, "rejected_readings": 3, "replays_skipped": 0}
    assert_same_rows(
        store.rejected_readings.read().select("source_id", "outcome"),
        [(1, "no_plant_id"), (2, "unknown_botanist"), (3, "bad_time")],
    )
    loaded_df = store.readings.read().select(
        "recording_taken", "last_watered", "moisture"
    )
    assert collect_rows(loaded_df) == [(None, datetime(2026, 3, 9, 7, 0, 1), None)]


@pytest.mark.parametrize(
    "unwritable", ["locations", "readings", "rejected_readings", "receipts"]
)
def test_failed_batch_is_reported_and_can_be_retried(spark, store, unwritable):
    rows = [{}, {}, {"plant_id": None}]
    failing_store = replace(
        store, **{unwritable: replace(store.tables()[unwritable], read_only=True)}
    )
    report = ingest.ingest_staged(failing_store, staged(spark, rows))
    assert not report.succeeded and isinstance(report.error, PermissionError)

    ingest_rows(store, [*rows, {}])
    counts = [
        store.tables()[name].read().count()
        for name in (*FLEET_TABLES, "rejected_readings")
    ]
    assert counts == [1, 1, 1, 1, 3, 1]


def test_responses_after_miss_limit_are_skipped_and_replay_is_idempotent(spark, store):
    poll_df = responses(
        spark,
        [
            {"plant_id": 1},
            "",
            {"plant_id": 3},
            {"error": "none"},
            None,
            {"plant_id": 6},
            "{}",
        ],
    )
    report = ingest.ingest_responses(store, poll_df, miss_limit=2).require_success()
    assert (report.figures["readings"], report.figures["rejected_responses"]) == (2, 3)
    assert_same_rows(store.plants.read().select("plant_id"), [(1,), (3,)])
    assert_same_rows(
        store.rejected_responses.read().select("body"),
        [("",), ('{"error": "none"}',), (None,)],
    )
    replay_metrics = dict(
        ingest.ingest_responses(store, poll_df, miss_limit=2).require_success().figures
    )
    assert replay_metrics.pop("replays_skipped") == 5 and set(
        replay_metrics.values()
    ) == {0}


def test_replay_parses_only_misses_that_ended_poll(spark, store, monkeypatch):
    stopped_poll_df = responses(
        spark, [{"plant_id": 1}, {"plant_id": 2}, "", "{}", {"plant_id": 5}]
    )
    polls_df = stopped_poll_df.unionByName(
        responses(spark, [{"plant_id": 1}], first_id=6, poll_id=2)
    )
    ingest.ingest_responses(store, polls_df, miss_limit=2).require_success()
    original_parse, parsed_ids = payloads.parse, []

    def spy_on_parse(df):
        parsed_ids.extend(row.response_id for row in df.collect())
        return original_parse(df)

    monkeypatch.setattr(payloads, "parse", spy_on_parse)
    replay_metrics = (
        ingest.ingest_responses(store, polls_df, miss_limit=2).require_success().figures
    )
    assert (replay_metrics["readings"], replay_metrics["replays_skipped"]) == (0, 5)
    assert sorted(parsed_ids) == [3, 4]


def test_replay_of_completed_polls_reads_receipts_once(spark, store):
    # Synthetic responses; the last one comes after the poll reaches its miss limit.
    poll_df = responses(spark, [{"plant_id": 1}] * 20 + [None, None, {"plant_id": 2}])
    ingest.ingest_responses(store, poll_df, miss_limit=2).require_success()
    with measured_work(spark) as spark_metrics:
        metrics = (
            ingest.ingest_responses(store, poll_df, miss_limit=2)
            .require_success()
            .figures
        )
    assert (metrics["readings"], metrics["replays_skipped"], spark_metrics["read"]) == (
        0,
        22,
        22,
    )


def test_replayed_miss_counts_towards_miss_limit_of_extended_poll(spark, store):
    bodies = [{"plant_id": 1}, "", "", {"plant_id": 4}]
    ingest.ingest_responses(
        store, responses(spark, bodies[:2]), miss_limit=2
    ).require_success()
    metrics = (
        ingest.ingest_responses(store, responses(spark, bodies), miss_limit=2)
        .require_success()
        .figures
    )
    assert (
        metrics["readings"],
        metrics["rejected_responses"],
        metrics["replays_skipped"],
    ) == (0, 1, 2)


def test_same_ids_from_different_poll_or_feed_are_not_deduplicated(spark, store):
    for poll_id, feed in ((1, "responses"), (2, "responses"), (2, "poller")):
        poll_df = responses(
            spark, [{"plant_id": n} for n in range(50)], poll_id=poll_id
        )
        assert (
            ingest.ingest_responses(store, poll_df, feed=feed)
            .require_success()
            .figures["readings"]
            == 50
        )


def test_replay_after_purge_leaves_tables_unchanged(spark, store):
    poll_df = responses(spark, [{"plant_id": 1, "recording_taken": "2026-03-10"}])
    feeds = staged(spark, [{}, {"plant_id": None}]), poll_df
    first_run = night.run_night(store, *feeds, day(1)).require_success().figures
    assert (
        first_run["readings_loaded"],
        first_run["replays_skipped"],
        first_run["readings_purged"],
    ) == (2, 0, 2)
    states_before = [
        (table.parts(), table.notes()) for table in store.tables().values()
    ]
    rerun = night.run_night(store, *feeds, day(1)).require_success().figures
    assert (
        rerun["readings_loaded"],
        rerun["replays_skipped"],
        rerun["late_readings"],
    ) == (0, 3, 0)
    assert [
        (table.parts(), table.notes()) for table in store.tables().values()
    ] == states_before


def test_earlier_concurrent_ingest_fails_without_committing_rows(spark, store):
    with pytest.raises(ConcurrentModificationError), store.delivery("ingest") as batch:
        ingest_rows(store, [{}])
        store.readings.write(to_stored_schema(readings(spark, [{"id": 99}])), batch)
    assert collect_rows(store.readings.read().select("id")) == [(1,)]


def test_fleet_tables_are_unchanged_without_valid_responses(spark, store):
    assert (
        ingest.ingest_responses(store, responses(spark, ["", "{}"]))
        .require_success()
        .figures["readings"]
        == 0
    )
    assert not any(store.tables()[name].parts() for name in FLEET_TABLES)


def test_contact_upsert_is_per_field_and_idempotent(spark, store):
    before_df = fleet(
        spark,
        botanists=[(1, "Ada", "a", "1"), (2, "Ada", "", "2"), (3, None, "n", None)],
    ).botanists
    store.copy_in(botanists=before_df)
    rows = [{"email": "old", "phone": "2"}, {"email": ""}, {}]
    rows += [{"botanist_name": None, "email": "x"}, {"botanist_name": "Bo"}]
    ingest.update_contacts(store, staged(spark, rows)).require_success()
    after_df = store.botanists.read()
    assert_same_rows(
        dimensions.classify_contact_changes(before_df, after_df),
        [
            (1, "Ada", "", "2", "updated"),
            (2, "Ada", "", "2", "unchanged"),
            (3, None, "n", None, "unchanged"),
            (None, "Bo", None, None, "inserted"),
        ],
    )
    ingest.update_contacts(store, staged(spark, rows)).require_success()
    assert_same_rows(store.botanists.read(), after_df)


def test_extract_first_names_applies_only_to_selected_array_columns(spark):
    df = create_df(
        spark, "a array<string>, b array<string>, c string", [(["x", "y"], [], "z")]
    )
    assert collect_rows(batches.extract_first_names(df)) == [("x", "", "z")]
    assert collect_rows(
        batches.extract_first_names(df, only=["b", "c", "unknown"])
    ) == [(["x", "y"], "", "z")]


def first_unmatched_rows_sql(key: str, table: str) -> str:
    return f"""
        SELECT * FROM staged_readings s ANTI JOIN {table} t ON s.{key} IS NOT DISTINCT FROM t.{key}
        QUALIFY staged_id = min(staged_id) OVER (PARTITION BY {key})
    """


MERGE_CASES = {
    "countries": (
        queries.country_merge,
        f"SELECT country FROM ({first_unmatched_rows_sql('country', 'countries')})",
    ),
    "botanists": (
        queries.botanist_merge,
        f"SELECT botanist_name, email, left(phone, 20) FROM ({first_unmatched_rows_sql('botanist_name', 'botanists')})",
    ),
    "locations": (
        queries.location_merge,
        f"""
        SELECT city, (SELECT min(country_id) FROM countries c WHERE c.country IS NOT DISTINCT FROM new.country),
            try_cast(lat AS DOUBLE), try_cast(long AS DOUBLE)
        FROM ({first_unmatched_rows_sql("city", "locations")}) new
        """,
    ),
}


@pytest.mark.parametrize("table", MERGE_CASES)
def test_merges_insert_unmatched_keys_with_new_ids(spark, medium_snapshot, table):
    query, expected_sql = MERGE_CASES[table]
    key = FLEET_TABLES[table].names[0]
    inserted_df = query(spark, medium_snapshot)
    assert_same_rows(inserted_df.drop(key), query_rows(medium_snapshot, expected_sql))
    ids = collect_rows(inserted_df.select(key))
    assert len(set(ids)) == len(ids) and [min(ids)] > query_rows(
        medium_snapshot, f"SELECT max({key}) FROM {table}"
    )


def test_dimension_sync_links_new_rows_to_staged_parents(spark, medium_snapshot):
    sql = f"""
        SELECT 'countries', country, NULL FROM ({first_unmatched_rows_sql("country", "countries")})
        UNION ALL SELECT 'botanists', botanist_name, NULL FROM ({first_unmatched_rows_sql("botanist_name", "botanists")})
        UNION ALL SELECT 'locations', city, country FROM ({first_unmatched_rows_sql("city", "locations")})
        UNION ALL SELECT 'plants', CAST(plant_id AS VARCHAR), city FROM ({first_unmatched_rows_sql("plant_id", "plants")})
        WHERE plant_id IS NOT NULL
    """
    assert_same_rows(
        queries.dimension_sync(spark, medium_snapshot).drop("new_id"),
        query_rows(medium_snapshot, sql),
    )
