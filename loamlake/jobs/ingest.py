"""Ingest sensor documents: insert new dimension rows, then append the readings.

Ingestion is idempotent: every input row is recorded in the receipts table, and its receipt is retained after the
reading is purged. A partially failed or redelivered batch can therefore be reloaded safely. Only one ingest may run
against a store at a time, because it assigns the new ids. An ingest that detects a concurrent one fails and rolls back.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlake.functions.times import day_of
from loamlake.jobs.report import reported
from loamlake.operators import batches, payloads, polls
from loamlake.operators.dimensions import (
    ALL_DIMENSIONS,
    Dimension,
    with_newest_contacts,
)
from loamlake.operators.frames import (
    CountedFrame,
    as_key_filter,
    join_matching_nulls,
    number_sorted_rows,
)
from loamlake.operators.readings import with_reading_date
from loamlake.session import materialize, run_concurrently
from loamlake.sources.store import Store
from loamlake.sources.table import ConcurrentModificationError

_RECEIPT_KEY = ("feed", "polled_at", "source_id")

log = logging.getLogger(__name__)


@reported
def ingest_responses(
    store: Store,
    responses: DataFrame,
    miss_limit: int | None = polls.MISS_LIMIT,
    arrival: Sequence[str] = ("response_id",),
    feed: str = "responses",
) -> dict[str, int]:
    """Ingest raw sensor API responses and quarantine the invalid ones.

    Args:
        store: The target store.
        responses: Raw API responses. Must contain complete polls if `miss_limit` is set.
        miss_limit: Number of consecutive misses after which a poll is truncated, or None to use every response.
            Responses past the cutoff are neither loaded nor quarantined.
        arrival: Columns that define arrival order, which determines the first occurrence of a new name.
        feed: Source feed name. A replay has the same feed, `polled_at` and `response_id` as an earlier response.

    Returns:
        Inserted row counts keyed by table name, plus the `replays_skipped` count.
    """
    batch = _parse_new_rows(
        store,
        batches.from_documents(responses, arrival, feed),
        payloads.unpack,
        miss_limit,
    )
    if miss_limit is not None and batch.ids:
        flagged_responses = batch.rows.withColumn("is_hit", F.col("reason").isNull())
        batch = batch._replace(
            rows=polls.truncate_at_miss_limit(flagged_responses, miss_limit)
        )
    return _load_batch(store, batch, ALL_DIMENSIONS)


@reported
def ingest_staged(store: Store, staged: DataFrame) -> dict[str, int]:
    """Ingest already flattened documents. Returns the same metrics as `ingest_responses`."""
    return _load_batch(
        store, _parse_new_rows(store, batches.from_staged(staged)), ALL_DIMENSIONS
    )


def load_readings(store: Store, batch: DataFrame) -> dict[str, int]:
    """Append the batch's readings with ids assigned in arrival order, and quarantine rows that yield no reading.

    Deduplication is by source row: replays are skipped, but identical measurements in distinct rows are all stored.
    """
    return _load_batch(store, _parse_new_rows(store, batch), dimensions=())


def sync_dimensions(
    store: Store, batch: DataFrame, dimensions: Sequence[Dimension] = ALL_DIMENSIONS
) -> dict[str, int]:
    """Insert missing keys into `dimensions` and return the insert count per table. Existing rows are never updated.

    New rows are computed concurrently for all dimensions, then written in dependency order (parents first).
    """
    tables = store.tables()

    def find_new_rows(dimension: Dimension) -> CountedFrame:
        return dimension.unseen(
            batch, tables[dimension.table].read(), store.highest_id(dimension.table)
        )

    pending_inserts = run_concurrently(
        store.spark, *(partial(find_new_rows, dimension) for dimension in dimensions)
    )
    insert_counts = {}
    for dimension, (df, count) in zip(dimensions, pending_inserts, strict=True):
        table = tables[dimension.table]
        parent = dimension.parent
        if count and dimension.has_own_ids:
            table.reserve_ids(
                {dimension.id_column: store.highest_id(dimension.table) + count}
            )
        if count:
            table.write(
                parent.resolve(df, tables[parent.table].read()) if parent else df,
                rebalance=False,
            )
        insert_counts[dimension.table] = count
    log.info("inserted into the dimensions: %s", insert_counts)
    return insert_counts


@reported
def update_contacts(store: Store, staged: DataFrame) -> dict[str, int]:
    """Update botanists with the latest emails and phone numbers in the feed, as `sync_dimensions` is insert-only."""
    merge = partial(
        with_newest_contacts,
        batch=batches.from_staged(staged),
        above_id=store.highest_id("botanists"),
    )
    return {"botanists": store.botanists.rewrite(merge)}


class _ParsedBatch(NamedTuple):
    """Parsed, materialized rows required for a load, each with an `is_replay` flag and a reading `id`.

    `rows` is empty if the batch has no new rows. `replays` is the replay count for the entire input batch.
    """

    rows: DataFrame
    ids: range
    replays: int


def _parse_new_rows(
    store: Store,
    batch: DataFrame,
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
    miss_limit: int | None = None,
) -> _ParsedBatch:
    """Detect replays by key and parse only the new rows.

    With a `miss_limit`, polls that may still have rows to load are parsed in full to determine their cutoff.
    """
    max_id = store.highest_id("readings")
    receipts = _read_batch_receipts(store, batch)
    is_replay = F.col("is_replay")

    def flag_replays(df: DataFrame) -> DataFrame:
        return join_matching_nulls(df, receipts, _RECEIPT_KEY, "left").fillna(
            False, ["is_replay"]
        )

    rows_to_parse = batch.withColumn("is_replay", F.lit(False))
    replay_count = 0
    if receipts is not None:
        keys = materialize(
            flag_replays(batch).select(
                is_replay, *(() if miss_limit is None else polls.RESPONSE_KEY)
            )
        )
        replay_count, new_count = keys.agg(
            F.count_if(is_replay), F.count_if(~is_replay)
        ).first()
        if not new_count:
            return _ParsedBatch(parse(rows_to_parse.limit(0)), range(0), replay_count)
        if replay_count and miss_limit is None:
            rows_to_parse = flag_replays(batch).filter(~is_replay)
        elif replay_count:
            unfinished_polls = _find_unfinished_polls(batch, keys, miss_limit)
            if unfinished_polls.isEmpty():
                return _ParsedBatch(
                    parse(rows_to_parse.limit(0)), range(0), replay_count
                )
            rows_to_parse = flag_replays(
                batch.join(unfinished_polls, "poll_id", "left_semi")
            )
    parsed_df, count = number_sorted_rows(
        batches.with_parsed_times(parse(rows_to_parse.orderBy("arrival"))), "id", max_id
    )
    return _ParsedBatch(parsed_df, range(max_id + 1, max_id + count + 1), replay_count)


def _find_unfinished_polls(
    responses: DataFrame, keys: DataFrame, miss_limit: int
) -> DataFrame:
    """Return the ids of polls that may have new responses before their miss-limit cutoff.

    Responses past the cutoff get no receipt, so they appear new on every redelivery. Checking the `miss_limit`
    responses preceding the first new one is enough to detect that case.
    """
    new_keys = keys.filter(~F.col("is_replay"))
    preceding_keys = as_key_filter(polls.get_preceding_keys(keys, new_keys, miss_limit))
    finished_polls = (
        payloads.parse(
            responses.join(preceding_keys, list(polls.RESPONSE_KEY), "left_semi")
        )
        .groupBy("poll_id")
        .agg(
            ((F.count("*") >= miss_limit) & F.every(F.col("reason").isNotNull())).alias(
                "has_stopped"
            )
        )
        .filter("has_stopped")
    )
    return as_key_filter(
        new_keys.select("poll_id")
        .distinct()
        .join(finished_polls, "poll_id", "left_anti")
    )


def _read_batch_receipts(store: Store, batch: DataFrame) -> DataFrame | None:
    """Return the receipts for the batch's poll dates, or None. Partition pruning bounds the lookup as history grows."""
    receipts = store.receipts
    days = (
        receipts.keys_of(batch.select(day_of("polled_at").alias("poll_date")))
        if receipts.exists()
        else ()
    )
    parts = [part for part in store.finished_parts(receipts) if part.key in days]
    return (
        receipts.read(parts)
        .select(*_RECEIPT_KEY, F.lit(True).alias("is_replay"))
        .distinct()
        if parts
        else None
    )


def _load_batch(
    store: Store, batch: _ParsedBatch, dimensions: Sequence[Dimension]
) -> dict[str, int]:
    """Sync the dimensions before appending the readings, so a reading never references a missing plant."""
    new_rows = batch.rows.filter(~F.col("is_replay"))
    has_raw_responses = "reason" in new_rows.columns
    documents = payloads.filter_accepted(new_rows) if has_raw_responses else new_rows
    writes = (
        {"rejected_responses": payloads.filter_rejected(new_rows)}
        if has_raw_responses
        else {}
    )
    reported_tables = [
        *(dimension.table for dimension in dimensions),
        "readings",
        "rejected_readings",
        *writes,
    ]
    if not batch.ids:
        return dict.fromkeys(reported_tables, 0) | {"replays_skipped": batch.replays}

    with store.delivery("ingest") as batch_id:
        if store.highest_id("readings") >= batch.ids[0]:
            raise ConcurrentModificationError(
                "another ingest has used the ids that were meant for this batch"
            )
        insert_counts = sync_dimensions(store, documents, dimensions)
        outcomes_df = batches.with_outcomes(documents, store.botanists.read())
        is_loaded = F.col("outcome") == batches.LOADED
        writes |= {
            "readings": with_reading_date(
                outcomes_df.filter(is_loaded)
                .drop(*batches.TIME_COLUMNS)
                .select("*", "times.*")
            ),
            "rejected_readings": outcomes_df.filter(~is_loaded),
            "receipts": new_rows.withColumn("poll_date", day_of("polled_at")),
        }
        store.readings.reserve_ids({"id": batch.ids[-1]})
        write_tasks = (
            partial(store.tables()[table].write, df, batch_id)
            for table, df in writes.items()
        )
        insert_counts |= {
            table: result.rows
            for table, result in zip(
                writes, run_concurrently(store.spark, *write_tasks), strict=True
            )
        }
    return {table: insert_counts[table] for table in reported_tables} | {
        "replays_skipped": batch.replays
    }
