"""DataFrame helpers for unions, lookups and surrogate keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loamlake.session import materialize

# About 100 MB as a hash table.
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
# Number of low bits that `monotonically_increasing_id` uses for the row index. The upper bits hold the partition id.
_ROW_BITS = 33
# Approximate size of a field in a hash table, excluding string data.
_FIELD_BYTES = 12


class CountedFrame(NamedTuple):
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    count: int


def materialize_and_count(rows: DataFrame) -> CountedFrame:
    """Materialize a DataFrame and count its rows in the same pass."""
    observation = Observation()
    return CountedFrame(
        materialize(rows.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores if it would leave most of them idle. A large scan is returned unchanged."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, key)
        if scan.rdd.getNumPartitions() < parallelism / 2
        else scan
    )


def join_matching_nulls(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join. The result takes its key columns from `rows` only."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(other_key))
        for key, other_key in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_per_key(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a DataFrame that was just aggregated by the same `keys`.

    Adaptive query execution splits a skewed partition only if both sides of a join come directly from a shuffle. An
    aggregate is already partitioned by its keys and would skip that shuffle, so it is repartitioned first. This is
    cheap because it is by far the smaller side.
    """
    return rows.join(_repartition_by_hash(per_key, keys), list(keys), how)


def as_key_filter(keys: DataFrame) -> DataFrame:
    """Prepare a DataFrame of id, date or timestamp join keys for filtering a much larger table.

    Spark cannot estimate how small an aggregate is, and would start shuffling the large table while computing it. The
    keys are therefore materialized and counted first. They are broadcast if there are few enough, and otherwise
    repartitioned as in `join_per_key`.
    """
    keys, key_count = materialize_and_count(keys)
    return (
        F.broadcast(keys)
        if key_count <= MAX_BROADCAST_KEYS
        else _repartition_by_hash(keys, keys.columns)
    )


def as_lookup(dimension: DataFrame) -> DataFrame:
    """Add a join hint to a table of numeric, time and string columns to avoid sorting the much larger side.

    A sort-merge join would hold all rows of a hot key in one task's memory. The dimension is broadcast if its
    estimated size is small. Otherwise a shuffle hash join builds a hash table from each of its partitions and streams
    the other table's rows.
    """
    string_sizes = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in dimension.dtypes
        if dtype == "string"
    )
    size_bytes = (
        dimension.agg(
            F.sum(sum(string_sizes, F.lit(_FIELD_BYTES * len(dimension.columns))))
        ).first()[0]
        or 0
    )
    return dimension.hint(
        "broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )


def sorted_result(rows: DataFrame, *order: str) -> DataFrame:
    """Sort a small result of a large scan. A sort reads its input twice, so shuffle first to avoid a second scan."""
    return rows.repartition(*order).orderBy(*order)


def with_row_numbers(
    rows: DataFrame, name: str, order: Sequence[str | Column], above: int = 0
) -> DataFrame:
    """Add a column of consecutive row numbers, sorted by `order` and starting at `above` + 1."""
    return number_sorted_rows(rows.orderBy(*order), name, above).rows


def number_sorted_rows(rows: DataFrame, name: str, above: int = 0) -> CountedFrame:
    """Add row numbers like `with_row_numbers`, to rows that are already sorted and have only been projected since.

    The sorted range partitions are materialized. Each numbers its own rows, offset by the row count of the preceding
    partitions, so only one count per partition is collected and the result does not depend on the data volume or the
    partition boundaries.
    """
    indexed = materialize(rows.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    row_index = F.col(name) % (1 << _ROW_BITS)
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
        initial=above + 1,
    )
    offset = F.from_json(F.lit(str(list(offsets))), "array<long>")[partition_id]
    return CountedFrame(
        indexed.withColumn(name, offset + row_index), sum(row_counts.values())
    )


def _repartition_by_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.repartition(F.xxhash64(*keys))
