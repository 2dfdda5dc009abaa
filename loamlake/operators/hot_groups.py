"""Detect data skew: the few hot groups that are too large for one task, such as a plant with thousands of probes.

Partial aggregation shrinks such a group before the shuffle, and adaptive query execution splits it in joins. Neither
helps windows or exact quartiles, so those operators use this module to find the groups that need a distributed method.

Detection only selects between exact methods. Every row is processed either way, and the results are the same.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loamlake.operators.frames import MAX_BROADCAST_KEYS, join_matching_nulls
from loamlake.session import materialize, shuffle_partitions

SLICE_ROWS_SETTING = "spark.loamlake.sliceRows"
DEFAULT_SLICE_ROWS = 32_768

# A group is hot once it reaches the average shuffle partition size, with the threshold clamped to this range of slices.
MIN_HOT_SLICES = 6
MAX_ORDINARY_SLICES = 64
# Hot group statistics are broadcast up to these group and slice counts, and use a sort-merge join beyond them.
MAX_BROADCAST_GROUPS = 20_000
MAX_BROADCAST_SLICES = 2**21


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the number of rows in one slice of a hot group, which is also the unit of group size estimates."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class HotGroups:
    """The oversized groups of a DataFrame. Falsy if there are none.

    Attributes:
        keys: The grouping columns. Null is treated as a regular key value.
        hashes: The `_hash` of each hot group's keys.
        count: The number of hot groups.
        slices: Their estimated total size, in slices.
        has_null_key: Whether joins need the slower null-safe comparison.
    """

    keys: tuple[str, ...]
    hashes: DataFrame | None = None
    count: int = 0
    slices: int = 0
    has_null_key: bool = False

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        most_slices: int = MAX_ORDINARY_SLICES,
    ) -> Self:
        """Find the hot groups, estimating group sizes by sampling about one row per slice in one pass over `keys`.

        A group that reaches `most_slices` is hot regardless of the other groups' sizes. Lower it for a method that
        cannot spill a group to disk.
        """
        spark = rows.sparkSession
        observation = Observation()
        sizes = (
            rows.select(*keys)
            .sample(fraction=1 / get_rows_per_slice(spark), seed=1)
            .groupBy(_hash_keys(keys).alias("_hash"))
            .agg(
                F.count("*").alias("slices"),
                F.bool_or(_has_null(keys)).alias("has_null"),
            )
        )
        sizes = materialize(
            sizes.observe(
                observation, F.sum("slices").alias("all"), F.max("slices").alias("most")
            )
        )
        avg_partition_slices = (observation.get["all"] or 0) / shuffle_partitions(spark)
        threshold = max(min(avg_partition_slices, most_slices), MIN_HOT_SLICES)
        if (observation.get["most"] or 0) < threshold:
            return cls(tuple(keys))
        hot_groups = sizes.filter(F.col("slices") >= threshold)
        totals = hot_groups.agg(
            F.count("*"), F.sum("slices"), F.bool_or("has_null")
        ).first()
        return cls(tuple(keys), hot_groups.select("_hash"), *totals)

    def __bool__(self) -> bool:
        return self.count > 0

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows that belong to a hot group."""
        return self._matched(rows, "left_semi") if self else rows.limit(0)

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a hot group."""
        return self._matched(rows, "left_anti") if self else rows

    def attach(
        self, rows: DataFrame, group_stats: DataFrame, extra_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Left-join `group_stats`, which holds only a few rows per hot group or slice."""
        join = join_matching_nulls if self.has_null_key else DataFrame.join
        return join(rows, self._hinted(group_stats), [*self.keys, *extra_keys], "left")

    def _matched(self, rows: DataFrame, how: str) -> DataFrame:
        hashes = (
            F.broadcast(self.hashes)
            if self.count <= MAX_BROADCAST_KEYS
            else self.hashes
        )
        return rows.join(hashes, _hash_keys(self.keys) == F.col("_hash"), how)

    def _hinted(self, group_stats: DataFrame) -> DataFrame:
        can_broadcast = (
            self.count <= MAX_BROADCAST_GROUPS and self.slices <= MAX_BROADCAST_SLICES
        )
        return F.broadcast(group_stats) if can_broadcast else group_stats.hint("merge")


def _has_null(keys: Sequence[str]) -> Column:
    return reduce(operator.or_, map(F.isnull, keys))


def _hash_keys(keys: Sequence[str]) -> Column:
    # `xxhash64` skips nulls, so include a null indicator in the hash.
    return F.xxhash64(*keys, _has_null(keys))
