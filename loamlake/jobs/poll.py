"""Poll the sensor endpoint over open-ended id ranges and write every response to a landing table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlake.functions.times import timestamp_literal
from loamlake.jobs.ingest import ingest_responses
from loamlake.jobs.report import reported
from loamlake.operators import payloads, polls
from loamlake.operators.frames import MAX_BROADCAST_KEYS, number_sorted_rows
from loamlake.sources.endpoint import Transport, fetch
from loamlake.sources.store import Store
from loamlake.sources.table import Table

FIRST_BLOCK_SIZE = 128
MAX_BLOCK_SIZE = 2**22


@reported
def poll_and_ingest(
    store: Store,
    transport: Transport,
    polled_at: datetime,
    first_ids: Sequence[int] = (1,),
) -> dict[str, int]:
    """Poll the endpoint starting from each of `first_ids` and ingest the responses. Intended to run every minute.

    Responses are removed from the landing table only after ingestion, so the next run picks up any left by a failure.
    """
    first_poll_id = store.responses.highest("poll_id") + 1
    start_ids = store.spark.tvf.posexplode(
        F.lit(list(first_ids)).cast("array<bigint>")
    ).toDF("offset", "first_id")
    sweeps = start_ids.withColumns(
        {
            "poll_id": F.col("offset").cast("long") + first_poll_id,
            "polled_at": timestamp_literal(polled_at),
        }
    )
    poll_report = poll_endpoint(sweeps, transport, store.responses).require_success()
    pending_parts = store.responses.parts()
    ingest_report = ingest_responses(
        store, store.responses.read(pending_parts), feed="poller"
    ).require_success()
    store.responses.drop(pending_parts)
    return {**poll_report.figures, **ingest_report.figures}


@reported
def poll_endpoint(
    sweeps: DataFrame,
    transport: Transport,
    landing: Table,
    miss_limit: int = polls.MISS_LIMIT,
    block_size: int = FIRST_BLOCK_SIZE,
) -> dict[str, int]:
    """Request ascending ids for each sweep until `miss_limit` consecutive misses, appending responses to `landing`.

    The end of a sweep is not known in advance, so ids are requested in blocks that are distributed across executors
    and double in size. The last block overshoots the end; ingestion discards those extra responses. A retried task
    may repeat requests, but only one response per id is written, and an interrupted run resumes from `landing`.

    Args:
        sweeps: One row per sweep, with its `poll_id`, `polled_at` and `first_id`.
        transport: The transport used to request a block of ids.
        landing: A table of raw responses whose id column is `response_id`.
        miss_limit: The number of consecutive misses that ends a sweep.
        block_size: The number of ids in each sweep's first block.
    """
    spark = sweeps.sparkSession
    active_sweeps = sweeps.select(
        "poll_id",
        "polled_at",
        (F.col("first_id") - 1).alias("last_hit"),
        F.col("first_id").alias("next_id"),
    )
    response_count = 0
    while True:
        advanced_sweeps = _advance_sweeps(active_sweeps, landing.read(), miss_limit)
        indexed_sweeps, sweep_count = number_sorted_rows(
            advanced_sweeps.orderBy("poll_id"), "turn", above=-1
        )
        if not sweep_count:
            return {"responses": response_count}
        active_sweeps = indexed_sweeps.drop("turn")
        max_response_id = landing.highest("response_id")
        slot = F.col("id")
        slots = spark.range(sweep_count * block_size).withColumn(
            "turn", F.expr(f"id div {block_size}")
        )
        requests = slots.join(
            (
                F.broadcast(indexed_sweeps)
                if sweep_count <= MAX_BROADCAST_KEYS
                else indexed_sweeps
            ),
            "turn",
        ).select(
            (slot + (max_response_id + 1)).alias("response_id"),
            "poll_id",
            "polled_at",
            (F.col("next_id") + slot % block_size).alias("request_id"),
        )
        landing.reserve_ids({"response_id": max_response_id + sweep_count * block_size})
        # Do not shuffle after the fetch: it is nondeterministic, and responses from different attempts must not mix.
        response_count += landing.write(
            fetch(requests, transport), rebalance=False
        ).rows
        block_size = min(2 * block_size, MAX_BLOCK_SIZE)


def _advance_sweeps(
    sweeps: DataFrame, responses: DataFrame, miss_limit: int
) -> DataFrame:
    """Advance each sweep past its stored responses and return those with fewer than `miss_limit` consecutive misses."""
    new_responses = responses.join(
        sweeps.select("poll_id", "last_hit"), "poll_id"
    ).filter(F.col("request_id") > F.col("last_hit"))
    last_requests = new_responses.groupBy("poll_id").agg(
        F.max("request_id").alias("asked")
    )
    hits = polls.get_sweep_hits(payloads.with_hit_flag(new_responses), miss_limit)
    last_hits = hits.groupBy("poll_id").agg(F.max("request_id").alias("found"))
    return (
        sweeps.join(last_requests, "poll_id", "left")
        .join(last_hits, "poll_id", "left")
        .withColumn("last_hit", F.coalesce("found", "last_hit"))
        .withColumn("next_id", F.coalesce(F.col("asked") + 1, "next_id"))
        .filter(F.col("next_id") - F.col("last_hit") <= miss_limit)
        .select(*sweeps.columns)
    )
