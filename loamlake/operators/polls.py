"""Reports on API polling. Input responses must have the `is_hit` column added by `payloads.with_hit_flag`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamlake.operators.frames import as_key_filter
from loamlake.operators.ordering import (
    GroupOrdering,
    following,
    max_before,
    previous,
    sum_before,
)

# The endpoint does not expose its maximum id, so this many consecutive misses are treated as the end of the range.
MISS_LIMIT = 50
RESPONSE_KEY = ("poll_id", "request_id", "response_id")


def take_until_miss_limit(
    responses: DataFrame, miss_limit: int = MISS_LIMIT
) -> DataFrame:
    """Take each poll's responses in ascending `request_id` order until `miss_limit` consecutive misses are reached.

    Adds `misses_before`, the number of consecutive misses just before a response. Ids with no response are ignored.
    """
    ordering = GroupOrdering.of(responses, ["poll_id"], ["request_id", "response_id"])
    is_hit = F.col("is_hit")
    is_miss = (~is_hit).cast("long")
    rows = ordering.look(responses, misses=sum_before(is_miss))
    rows = ordering.look(
        rows, misses_at_last_hit=previous(F.when(is_hit, F.col("misses")))
    )
    rows = rows.withColumn(
        "misses_before", F.col("misses") - F.coalesce("misses_at_last_hit", F.lit(0))
    )
    return (
        ordering.look(rows, longest_run=max_before(F.col("misses_before") + is_miss))
        .filter(F.coalesce("longest_run", F.lit(0)) < miss_limit)
        .select(*responses.columns, "misses_before")
    )


def truncate_at_miss_limit(
    responses: DataFrame, miss_limit: int = MISS_LIMIT
) -> DataFrame:
    """Return the same rows as `take_until_miss_limit`, shuffling only the ids and joining back one cutoff per poll."""
    ids = responses.select("poll_id", "request_id", "response_id", "is_hit")
    sort_key = F.struct("request_id", "response_id")
    cutoffs = (
        take_until_miss_limit(ids, miss_limit)
        .groupBy("poll_id")
        .agg(F.max(sort_key).alias("stop"))
    )
    return (
        responses.join(as_key_filter(cutoffs), "poll_id")
        .filter(sort_key <= F.col("stop"))
        .drop("stop")
    )


def get_preceding_keys(
    responses: DataFrame, selected: DataFrame, count: int
) -> DataFrame:
    """Return the keys of the `count` responses immediately before the first `selected` response in each poll."""
    sort_key = F.struct("request_id", "response_id")
    first_keys = selected.groupBy("poll_id").agg(F.min(sort_key).alias("first"))
    descending_window = Window.partitionBy("poll_id").orderBy(
        F.desc("request_id"), F.desc("response_id")
    )
    return (
        responses.select(*RESPONSE_KEY)
        .join(as_key_filter(first_keys), "poll_id")
        .filter(sort_key < F.col("first"))
        .withColumn("distance", F.row_number().over(descending_window))
        .filter(F.col("distance") <= count)
        .select(*RESPONSE_KEY)
    )


def get_sweep_hits(responses: DataFrame, miss_limit: int = MISS_LIMIT) -> DataFrame:
    """Return each poll's hits up to the miss limit, discarding any that a parallel poller fetched past the cutoff."""
    id_columns = ["response_id", "poll_id", "request_id"]
    return (
        take_until_miss_limit(responses.select(*id_columns, "is_hit"), miss_limit)
        .filter("is_hit")
        .select(*id_columns, "misses_before")
    )


def compute_availability(responses: DataFrame) -> DataFrame:
    """Compute the hit rate, last hit time and number of misses since the last hit for each request id."""
    is_hit = F.col("is_hit")
    ordering = GroupOrdering.of(responses, ["request_id"], ["polled_at", "response_id"])
    return (
        ordering.look(responses, later_hit=following(F.when(is_hit, True)))
        .groupBy("request_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_hit).alias("hits"),
            (F.count_if(is_hit) / F.count("*")).alias("hit_share"),
            F.max(F.when(is_hit, F.col("polled_at"))).alias("last_hit_at"),
            F.count_if(~is_hit & F.col("later_hit").isNull()).alias("trailing_misses"),
        )
    )
