"""Tests for the ID sweep and the poller that runs it. No test opens a network connection."""

import io
import json
import urllib.error
import urllib.request

import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark import TaskContext

from loamlake.jobs.poll import poll_and_ingest, poll_endpoint
from loamlake.operators import payloads, polls
from loamlake.sources.endpoint import http_transport
from tests.building import MIDNIGHT, at, create_df, session_settings
from tests.comparing import assert_same_rows, collect_rows

RESPONSE_SCHEMA = "response_id long, poll_id long, polled_at timestamp_ntz, request_id long, is_hit boolean"


@example(
    outcomes=[
        [symbol == "+" for symbol in pattern]
        for pattern in ("---------", "--+---+", "+--" * 60 + "-+")
    ]
)
@given(
    outcomes=st.lists(
        st.lists(st.booleans(), min_size=30, max_size=60), min_size=3, max_size=6
    )
)
def test_sweep_matches_sequential_reference(spark, both_group_sizes, outcomes):
    rows, expected = [], []
    for poll_id, hits in enumerate(outcomes):
        # Only even request IDs have a response, and the responses arrive in reverse order.
        responses = [
            (-1000 * poll_id - n, poll_id, MIDNIGHT, 2 * n, is_hit)
            for n, is_hit in enumerate(hits)
        ]
        rows += responses
        consecutive_misses = 0
        for response_id, _, _, request_id, is_hit in responses:
            if is_hit:
                expected.append((response_id, poll_id, request_id, consecutive_misses))
            consecutive_misses = 0 if is_hit else consecutive_misses + 1
            if consecutive_misses == 3:
                break
    assert_same_rows(
        polls.get_sweep_hits(create_df(spark, RESPONSE_SCHEMA, rows), miss_limit=3),
        expected,
    )


def test_availability_counts_misses_since_last_hit(spark):
    rows = [
        (9, 1, at(1), 7, False),
        (4, 2, at(2), 7, False),
        (5, 3, at(2), 7, True),
        (6, 4, at(2), 7, False),
    ]
    result_df = polls.compute_availability(
        create_df(spark, RESPONSE_SCHEMA, [*rows, (1, 1, at(1), 8, False)])
    )
    assert_same_rows(result_df, [(7, 4, 1, 0.25, at(2), 1), (8, 1, 0, 0.0, None, 1)])


def make_fake_transport(plant_ids: set[int], fail_from_id: int | None = None):
    def transport(requests: pd.DataFrame) -> list[str]:
        if fail_from_id and requests["request_id"].max() >= fail_from_id:
            raise ConnectionError("made-up outage")
        return [
            json.dumps({"plant_id": n} if n in plant_ids else {"error": "none"})
            for n in requests["request_id"]
        ]

    return transport


def test_poller_resumes_after_outage_without_duplicates(spark, store):
    plant_ids = {1, 6, 11, 16, 22, 102}
    sweeps_df = create_df(
        spark,
        "poll_id long, polled_at timestamp_ntz, first_id long",
        [(1, MIDNIGHT, 1)],
    )

    assert not poll_endpoint(
        sweeps_df,
        make_fake_transport(plant_ids, 5),
        store.responses,
        miss_limit=5,
        block_size=4,
    ).succeeded
    assert store.responses.read().count() == 4
    poll_endpoint(
        sweeps_df,
        make_fake_transport(plant_ids),
        store.responses,
        miss_limit=5,
        block_size=8,
    ).require_success()

    responses_df = store.responses.read()
    assert sorted(collect_rows(responses_df.select("request_id"))) == [
        (n,) for n in range(1, 29)
    ]
    assert responses_df.select("response_id").distinct().count() == 28
    assert_same_rows(
        polls.get_sweep_hits(payloads.with_hit_flag(responses_df), 5).select(
            "request_id"
        ),
        [(1,), (6,), (11,), (16,)],
    )


def test_task_retries_do_not_duplicate_or_double_count_responses(spark, store):
    def flaky_transport(requests: pd.DataFrame) -> list[str]:
        if (
            TaskContext.get().attemptNumber() == 0
            and (requests["request_id"] % 20 == 0).any()
        ):
            raise ConnectionError("made-up loss of a task")
        return ["{}"] * len(requests)

    sweeps_df = create_df(
        spark,
        "poll_id long, polled_at timestamp_ntz, first_id long",
        [(1, MIDNIGHT, 1)],
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        report = poll_endpoint(
            sweeps_df, flaky_transport, store.responses, block_size=200
        ).require_success()
    assert report.figures == {"responses": 200}
    assert_same_rows(
        store.responses.read().select("response_id", "request_id"),
        [(n, n) for n in range(1, 201)],
    )


def test_poll_and_ingest_loads_two_id_ranges_and_clears_responses(store):
    report = poll_and_ingest(
        store, make_fake_transport({1, 51, 102, 9_000}), MIDNIGHT, first_ids=[1, 9_000]
    )
    assert report.require_success().figures["readings"] == 3
    assert_same_rows(store.plants.read().select("plant_id"), [(1,), (51,), (9_000,)])
    assert store.responses.read().isEmpty()


@pytest.fixture
def scripted_http(monkeypatch):
    """Patch `urlopen` to consume one outcome per request from the returned list."""
    outcomes = []

    def fake_urlopen(url, timeout):
        outcome = outcomes.pop(0)
        if isinstance(outcome, int):
            raise urllib.error.HTTPError(
                url, outcome, "refused", None, io.BytesIO(b'{"error": "none"}')
            )
        if isinstance(outcome, Exception):
            raise outcome
        return io.BytesIO(url.encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return outcomes


def request(*request_ids: int) -> list[str]:
    transport = http_transport(
        "https://sensors.example/{plant_id}", backoff=0, concurrency=1
    )
    return transport(pd.DataFrame({"request_id": request_ids}))


def test_http_retries_transient_failures_and_returns_error_bodies(scripted_http):
    scripted_http += [TimeoutError(), 503, "ok", 404]
    assert request(7, 8) == ["https://sensors.example/7", '{"error": "none"}']


def test_http_raises_when_retries_are_exhausted(scripted_http):
    scripted_http += [503, 503, 503]
    with pytest.raises(urllib.error.HTTPError):
        request(7)
