"""Streaming queries that load incoming rows into the store."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loamlake.functions.times import is_in_days
from loamlake.jobs.archive import get_closed_days
from loamlake.jobs.ingest import ingest_responses
from loamlake.schemas import API_RESPONSES, READINGS
from loamlake.session import run_concurrently
from loamlake.sources.store import Store, to_stored_schema
from loamlake.sources.table import Table
from loamlake.streaming.feed import Feed


def start_ingest(feed: Feed, store: Store) -> StreamingQuery:
    """Start a query that ingests API responses as they arrive.

    The dimension and receipt tables track what has been processed, so the query keeps no other state. A micro-batch
    may contain only part of a poll, so every valid response is loaded and the miss limit is disabled.
    """

    def ingest_batch(responses_df: DataFrame, _: str) -> None:
        ingest_responses(
            store, responses_df, miss_limit=None, arrival=("polled_at", "response_id")
        ).require_success()

    return feed.on_rows(feed.read(API_RESPONSES), ingest_batch)


def get_route_tables(store: Store) -> dict[str, Table]:
    """Return the target table for each reading route."""
    return {
        "live": store.readings,
        "late": store.late_readings,
        "undated": store.undated_readings,
    }


def start_routing(
    feed: Feed, store: Store, archived_elsewhere: Collection[date] = ()
) -> StreamingQuery:
    """Start a query that routes each reading to its target table exactly once, leaving archived days unchanged.

    A reading is late if its day is closed in the store at processing time or is listed in `archived_elsewhere`.
    """

    def route_batch(readings_df: DataFrame, micro_batch_id: str) -> None:
        if store.receipts.notes().get("routed") == micro_batch_id:
            return
        day = F.col("reading_date")
        archived_days = get_closed_days(store) | set(archived_elsewhere)
        route = (
            F.when(day.isNull(), "undated")
            .when(is_in_days(day, archived_days), "late")
            .otherwise("live")
        )
        output_df = to_stored_schema(readings_df)
        with store.delivery("routing", {"routed": micro_batch_id}) as batch:
            writes = [
                partial(table.write, output_df.filter(route == name), batch)
                for name, table in get_route_tables(store).items()
            ]
            run_concurrently(store.spark, *writes)

    return feed.on_rows(feed.read(READINGS), route_batch)
