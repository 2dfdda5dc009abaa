"""Each stream is stopped after every delivery, and is made to repeat its last micro-batch as after a crash."""

from dataclasses import dataclass
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from loamlake.jobs.archive import archive_closed_days
from loamlake.session import run_concurrently
from loamlake.streaming import loading, views
from loamlake.streaming.feed import Feed
from loamlake.streaming.replay import replay
from tests.building import DAY, at, day, measured_work, plants, readings, responses
from tests.comparing import assert_same_rows, collect_rows


@dataclass(frozen=True)
class CrashingFeed(Feed):
    """Fails after a micro-batch's tables are written and before Spark has recorded the batch as done."""

    def on_rows(self, stream, handle):
        def handle_and_crash(rows, batch):
            handle(rows, batch)
            raise SystemError("made-up crash")

        return super().on_rows(stream, handle_and_crash)


@pytest.fixture
def deliver(spark, tmp_path):
    places = (spark, str(tmp_path / "landing"), str(tmp_path / "checkpoint"), None)

    def land_and_run(start, rows, crash=False, meanwhile=lambda: None):
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        if crash:
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                start(CrashingFeed(*places)).awaitTermination()
        meanwhile()
        start(Feed(*places)).awaitTermination()

    return land_and_run


def create_moisture_readings(spark, *entries: tuple[int, float, float]):
    """Readings of one plant, each given as its id, its minute and its moisture."""
    rows = [
        {"id": n, "recording_taken": at(minute), "moisture": value}
        for n, minute, value in entries
    ]
    return readings(spark, [{**row, "temperature": 20} for row in rows])


def test_a_late_reading_never_replaces_a_newer_one(spark, tmp_path, deliver):
    view = views.LatestState(spark, str(tmp_path))
    deliver(view.start, create_moisture_readings(spark, (5, 10, 50)))
    deliver(
        view.start,
        create_moisture_readings(spark, (9, 0, 30), (6, 10, 10), (4, 10, 90)),
        crash=True,
    )
    assert collect_rows(view.table.read().select("reading_id", "health_status")) == [
        (6, "Critical")
    ]


def test_day_figures_are_published_after_each_batch(spark, tmp_path, deliver):
    view = views.DayStats(spark, str(tmp_path))
    shown = ["reading_date", "total_plants", "total_readings", "avg_moisture"]
    deliver(view.start, create_moisture_readings(spark, (1, -5, 70), (2, 10, 10)))
    assert_same_rows(
        view.table.read().select(shown), [(day(-1), 1, 1, 70.0), (DAY, 1, 1, 10.0)]
    )
    deliver(view.start, create_moisture_readings(spark, (3, 20, 30)), crash=True)
    assert_same_rows(
        view.table.read().select(shown), [(day(-1), 1, 1, 70.0), (DAY, 1, 2, 20.0)]
    )


def test_later_readings_turn_an_earlier_one_into_an_outlier(spark, tmp_path, deliver):
    view = views.DailySummaries(spark, str(tmp_path), lambda: plants(spark, 1))
    deliver(view.start, create_moisture_readings(spark, (1, 1, 90)))
    deliver(
        view.start,
        create_moisture_readings(spark, *((n, n, 10) for n in range(2, 6))),
        crash=True,
    )
    assert collect_rows(
        view.table.read().select("avg_moisture", "moisture_outliers")
    ) == [(10.0, 1)]


def test_a_summary_is_withdrawn_when_its_last_survivor_falls(spark, tmp_path, deliver):
    view = views.DailySummaries(spark, str(tmp_path), lambda: plants(spark, 1))
    deliver(view.start, create_moisture_readings(spark, (9, 1, 50)))
    assert view.table.read().count() == 1
    deliver(view.start, readings(spark, [{"temperature": 5}] * 4))
    assert view.table.read().isEmpty()


def test_a_batch_of_an_open_day_is_read_and_written_once(spark, tmp_path):
    view = views.DailySummaries(
        spark, str(tmp_path), lambda: plants(spark, 1), today=lambda: DAY
    )
    create_moisture_readings(spark, *((n, n, 10) for n in range(40))).coalesce(
        1
    ).write.parquet(str(tmp_path / "landed"))
    landed = spark.read.parquet(str(tmp_path / "landed"))
    for batch in ("b0", "b1"):
        with measured_work(spark) as work:
            view.update(landed, batch)
        assert (work["read"], work["written"]) == (40, 40)


def test_a_repeated_batch_with_odd_rows_closes_one_day_and_corrects_another(
    spark, tmp_path
):
    view = views.DailySummaries(spark, str(tmp_path), lambda: plants(spark, 1, 2))
    usual = {"id": 1, "temperature": 20, "moisture": 10}
    view.update(readings(spark, [usual, {**usual, "plant_id": 2}]), "b0")
    odd = [
        {"plant_id": None},
        {"recording_taken": None},
        {"temperature": None},
        {"moisture": 30},
    ]
    for _ in range(2):
        view.update(
            readings(
                spark,
                [{**usual, **row} for row in (*odd, {"recording_taken": at(days=1)})],
            ),
            "b1",
        )
    view.update(readings(spark, []), "b2")
    shown = view.table.read().select(
        "summary_date", "plant_id", "avg_moisture", "temperature_outliers"
    )
    assert_same_rows(
        shown, [(DAY, 1, 20.0, 1), (DAY, 2, 10.0, 0), (day(1), 1, 10.0, 0)]
    )


def test_each_change_is_notified_once_and_stale_readings_change_nothing(
    spark, tmp_path, deliver
):
    view = views.HealthChanges(spark, str(tmp_path))
    deliver(view.start, create_moisture_readings(spark, (1, 0, 50), (2, 10, 10)))
    deliver(
        view.start,
        create_moisture_readings(spark, (3, 5, 90), (4, 10, 15), (5, 10, 30)),
        crash=True,
    )
    changes = view.table.read().select("id", "from_status", "to_status")
    assert_same_rows(changes, [(2, "Healthy", "Critical"), (5, "Critical", "Warning")])


def test_a_wet_late_reading_withdraws_its_windows(spark, tmp_path, deliver):
    view = views.SustainedDryness(spark, str(tmp_path))
    deliver(
        view.start,
        create_moisture_readings(
            spark, (1, 0, 10), (2, 14, 12), (3, 300, 5), (4, 300, 5)
        ),
    )
    assert view.table.read().count() == 4
    deliver(view.start, create_moisture_readings(spark, (5, 15, 20)), crash=True)
    assert collect_rows(view.table.read()) == [(1, at(-45), 2, 11.0, 12.0, day(-1))]


def test_a_batch_writes_its_own_readings_once_and_shuffles_no_wet_plant(
    spark, tmp_path
):
    view = views.SustainedDryness(spark, str(tmp_path))
    for number in range(2):
        rows = [
            {"plant_id": n, "recording_taken": at(600 + 120 * number), "moisture": 50}
            for n in range(500)
        ]
        with measured_work(spark) as work:
            view.update(readings(spark, rows).coalesce(1), f"b{number}")
        assert work["written"] == 500 and work["shuffled"] < 50


@pytest.mark.parametrize(("length", "step"), [(60, 15), (50, 20)])
def test_dry_windows_stay_exact_across_midnight_when_batches_are_merged(
    spark, tmp_path, monkeypatch, length, step
):
    monkeypatch.setattr(views, "MAX_BATCHES_PER_DAY", 2)
    view = views.SustainedDryness(
        spark, str(tmp_path), length=f"{length} minutes", step=f"{step} minutes"
    )
    deliveries = [
        {-99: 8, -88: 4, -19: 10},
        {-98: 12, -8: 16},
        {-55: 2},
        {12: 70, -97: 6},
    ]
    for number, values in enumerate(deliveries):
        view.update(
            create_moisture_readings(
                spark, *((number, *entry) for entry in values.items())
            ),
            f"b{number}",
        )
    expected = []
    for start in range(-180, 60, step):
        inside = [
            value
            for values in deliveries
            for minute, value in values.items()
            if 0 <= minute - start < length
        ]
        if len(inside) > 1 and max(inside) < 20:
            expected.append(
                (
                    1,
                    at(start),
                    len(inside),
                    sum(inside) / len(inside),
                    float(max(inside)),
                    day(-1),
                )
            )
    assert_same_rows(view.table.read(), expected)
    assert (
        len(
            list(
                (tmp_path / "moisture_totals" / f"reading_date={day(-1)}").glob(
                    "batch=*"
                )
            )
        )
        <= 2
    )


def test_a_repeated_batch_keeps_the_dry_windows_that_it_made_late_itself(
    spark, tmp_path
):
    view = views.SustainedDryness(spark, str(tmp_path), lateness="2 hours")
    for _ in range(2):
        view.update(
            create_moisture_readings(spark, (1, 60, 10), (2, 61, 12), (3, 600, 50)),
            "b0",
        )
    view.update(create_moisture_readings(spark, (4, 62, 90)), "b1")
    assert collect_rows(view.table.read().select("reading_count")) == [(2,)] * 4


def test_with_a_limit_on_lateness_old_windows_are_closed(spark, tmp_path, deliver):
    view = views.DayStats(spark, str(tmp_path), lateness="2 days")
    minutes_per_day = 24 * 60
    deliver(
        view.start,
        create_moisture_readings(spark, (1, -5 * minutes_per_day, 1), (2, 0, 1)),
    )
    deliver(
        view.start,
        create_moisture_readings(
            spark, (3, -5 * minutes_per_day, 1), (4, -minutes_per_day, 1)
        ),
    )
    assert_same_rows(
        view.table.read().select("reading_date", "total_readings"),
        [(day(-5), 1), (day(-1), 1), (DAY, 1)],
    )


def test_a_late_reading_joins_two_sessions(spark, tmp_path, deliver):
    view = views.ReportingSessions(spark, str(tmp_path))
    deliver(
        view.start, create_moisture_readings(spark, (1, 0, 1), (2, 120, 1), (3, 181, 1))
    )
    assert view.table.read().count() == 3
    deliver(view.start, create_moisture_readings(spark, (4, 60, 1)), crash=True)
    assert_same_rows(
        view.table.read(), [(1, at(0), at(120), 3, DAY), (1, at(181), at(181), 1, DAY)]
    )


def test_a_session_moves_to_the_day_of_its_last_reading(spark, tmp_path):
    view = views.ReportingSessions(spark, str(tmp_path))
    for number, minute in enumerate((-30, 20, -90)):
        view.update(create_moisture_readings(spark, (number, minute, 1)), f"b{number}")
    assert collect_rows(view.table.read()) == [(1, at(-90), at(20), 3, DAY)]


def test_a_day_is_summarised_when_it_closes_and_is_evicted_later(spark, tmp_path):
    def view_on(offset: int) -> views.DailySummaries:
        return views.DailySummaries(
            spark,
            str(tmp_path),
            lambda: plants(spark, 1),
            lambda: day(offset),
            keep_days=2,
        )

    def means_after(offset: int, *entries) -> list[tuple]:
        view_on(offset).update(create_moisture_readings(spark, *entries), f"b{offset}")
        return collect_rows(view_on(offset).table.read().select("avg_moisture"))

    assert means_after(0, (1, 1, 10)) == []
    assert means_after(1) == [(10.0,)]
    assert means_after(2, (2, 2, 20)) == [(15.0,)]
    assert means_after(3, (3, 3, 90)) == [(15.0,)]
    assert not list((tmp_path / "measurements").rglob("*.parquet"))


def test_the_rows_that_a_batch_reads_and_writes_do_not_grow_with_earlier_days(
    spark, tmp_path
):
    """Each of twenty batches brings a new day and new plants, and the same small amount of work."""

    def costs_of(view: views.View) -> list[tuple[int, int]]:
        costs = []
        for number in range(20):
            rows = [
                {
                    "id": 99 * number + n,
                    "plant_id": 4 * number + n % 4,
                    "recording_taken": at(600 + n, days=number),
                }
                for n in range(12)
            ]
            arrived = readings(
                spark, [{**row, "moisture": 10, "temperature": 20} for row in rows]
            ).coalesce(1)
            with measured_work(spark) as work:
                view.update(arrived, f"b{number}")
            costs.append((work["read"], work["written"]))
        return costs

    kinds = {
        views.LatestState: {"plants_per_bucket": 4},
        views.HealthChanges: {"plants_per_bucket": 4},
        views.DailySummaries: {"read_plants": lambda: plants(spark, *range(80))},
    } | dict.fromkeys(
        (views.DayStats, views.SustainedDryness, views.ReportingSessions), {}
    )
    runs = (
        partial(costs_of, kind(spark, str(tmp_path), **settings))
        for kind, settings in kinds.items()
    )
    for kind, costs in zip(kinds, run_concurrently(spark, *runs), strict=True):
        assert costs[1][1] > 0 and costs[-1] == costs[1], kind.__name__


def test_routing_follows_the_days_that_the_store_closes(spark, store, deliver):
    def start(feed):
        return loading.start_routing(feed, store)

    deliver(start, create_moisture_readings(spark, (1, -5, 1)))
    archive_closed_days(store, DAY).require_success()
    undated = readings(spark, [{"id": 4, "recording_taken": None}])
    deliver(
        start,
        create_moisture_readings(spark, (2, -5, 1), (3, 5, 1)).unionByName(undated),
        crash=True,
    )
    routed = {
        route: collect_rows(table.read().select("id"))
        for route, table in loading.get_route_tables(store).items()
    }
    assert routed == {"late": [(2,)], "live": [(3,)], "undated": [(4,)]}


def test_streamed_answers_are_loaded_once_and_the_earlier_poll_names_a_plant(
    spark, store, deliver
):
    later_poll = responses(
        spark, [{"plant_id": 1, "name": "Moss"}, "{}"], first_id=1, poll_id=2
    )
    earlier_poll = responses(
        spark, [{"plant_id": 1, "name": "Fern"}, {"name": "Ivy"}], first_id=3, poll_id=1
    )
    deliver(
        lambda feed: loading.start_ingest(feed, store),
        later_poll.unionByName(earlier_poll),
        crash=True,
    )
    assert collect_rows(store.plants.read().select("common_name")) == [("Fern",)]
    written = (store.readings, store.rejected_readings, store.rejected_responses)
    assert [table.read().count() for table in written] == [2, 1, 1]


def test_a_batch_that_is_purged_before_its_replay_stays_purged(spark, store, deliver):
    def purge():
        assert (
            archive_closed_days(store, DAY).require_success().figures["readings_purged"]
            == 1
        )

    answers = responses(spark, [{"plant_id": 1, "recording_taken": "2026-03-09"}])
    deliver(
        lambda feed: loading.start_ingest(feed, store),
        answers,
        crash=True,
        meanwhile=purge,
    )
    assert store.readings.read().isEmpty()


def test_a_replay_delivers_every_row_once_in_ascending_ranges(spark, tmp_path):
    rows, seen = spark.range(90), []

    def note(batch, _):
        seen.append(sorted(row.id for row in batch.collect()))

    replay(
        rows,
        "id",
        str(tmp_path),
        lambda feed: feed.on_rows(feed.read(rows.schema), note),
    )
    assert len(seen) == 3 and [value for batch in seen for value in batch] == list(
        range(90)
    )
