"""Replay a stored table through a new streaming query to backfill its output tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loamlake.streaming.feed import Feed

DEFAULT_DELIVERIES = 3


def replay(
    df: DataFrame,
    order_column: str,
    work_dir: str,
    start_query: Callable[[Feed], StreamingQuery],
    num_ranges: int = DEFAULT_DELIVERIES,
) -> None:
    """Write `df` to a landing directory in ascending ranges of `order_column`, running the query after each range.

    The query stops after each range and resumes from its checkpoint for the next. This keeps the ranges in order even
    though each one is written by many parallel tasks.

    Args:
        df: The rows to replay.
        order_column: A non-null numeric or time column that defines the arrival order.
        work_dir: A new shared directory for the landing files and the checkpoint.
        start_query: Starts the streaming query on the given feed.
        num_ranges: The number of ranges, which are roughly equal in size.
    """
    feed = Feed(
        df.sparkSession, f"{work_dir}/landing", f"{work_dir}/checkpoint", interval=None
    )
    for in_range in _range_conditions(df, order_column, num_ranges):
        df.filter(in_range).write.mode("append").parquet(feed.landing)
        start_query(feed).awaitTermination()


def _range_conditions(df: DataFrame, column: str, num_ranges: int) -> list[Column]:
    """Build filter conditions that split `df` into at most `num_ranges` consecutive ranges of `column`."""
    probabilities = [(i + 1) / num_ranges for i in range(num_ranges)]
    quantiles = (
        df.agg(
            F.percentile_approx(column, probabilities, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    boundaries = [
        F.lit(quantile).cast(df.schema[column].dataType)
        for quantile in dict.fromkeys(quantiles[:-1])
    ]
    lower_conditions = [
        F.lit(True),
        *(F.col(column) > boundary for boundary in boundaries),
    ]
    upper_conditions = [
        *(F.col(column) <= boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        lower & upper
        for lower, upper in zip(lower_conditions, upper_conditions, strict=True)
    ]
