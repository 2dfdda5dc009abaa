"""Skew-aware running aggregates that avoid sorting a hot group in a single task.

Each hot group is range-partitioned into slices. The window is evaluated per slice, then combined with carry-over
values from a small summary table with one row per slice. If there are no hot groups, a plain window is used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loamlake.operators.hot_groups import HotGroups, get_rows_per_slice
from loamlake.session import materialize

SLICE = "_slice"
# Soft limit on the slice count. Slices grow to meet it, by at most MAX_GROWTH times so every hot group is still split.
MAX_SLICES = 65_536
MAX_GROWTH = 32
# Oversampling the boundaries gives more evenly sized slices.
SAMPLES_PER_BOUNDARY = 8


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of `value` over the preceding or following rows, ignoring nulls.

    Attributes:
        value: The input expression to aggregate.
        in_window: Aggregates the named column over the preceding or following rows in a window.
        of_slice: Aggregates a whole slice, given the value and each row's sort key.
        combine: Merges the result within the row's slice with the carry-over from the other slices.
    """

    value: Column
    in_window: Callable[[str, WindowSpec], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        in_window=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        of_slice=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def following(value: Column) -> RunningAggregate:
    """Build an aggregate for the first non-null value in the following rows."""
    return RunningAggregate(
        value,
        # Spark recomputes `first` for every row over an unbounded following frame, whereas `lead` takes one pass.
        in_window=lambda name, window: F.expr(f"lead(`{name}`) IGNORE NULLS").over(
            window
        ),
        of_slice=lambda column, sort_key: F.min_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        value,
        in_window=lambda name, window: F.coalesce(
            F.sum(name).over(_preceding_rows(window)), F.lit(0)
        ),
        of_slice=lambda column, _: F.sum(column),
        combine=lambda partial_sum, carry: partial_sum + F.coalesce(carry, F.lit(0)),
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding rows."""
    return RunningAggregate(
        value,
        in_window=lambda name, window: F.max(name).over(_preceding_rows(window)),
        of_slice=lambda column, _: F.max(column),
        combine=F.greatest,
    )


@dataclass(frozen=True)
class GroupOrdering:
    """A sort order within each group: ascending, nulls first. The sort key must be unique within a group.

    An ordering works on any DataFrame that has its columns, so it can be built from a cheap scan and reused on
    DataFrames derived from that scan. Consecutive `look` calls share one shuffle.
    """

    hot: HotGroups
    order: tuple[str, ...]
    cuts: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Build an ordering with one pass over `rows` to detect hot groups and, if any exist, one to split them."""
        hot_groups = HotGroups.find(rows, keys)
        return cls(
            hot_groups,
            tuple(order_by),
            (
                _choose_slice_boundaries(rows, hot_groups, order_by)
                if hot_groups
                else None
            ),
        )

    def look(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per named running aggregate. The slice column may be retained for reuse by the next call."""
        rows = rows.withColumns({name: agg.value for name, agg in aggregates.items()})
        if not self.hot:
            return _apply_running_aggregates(
                rows,
                aggregates,
                Window.partitionBy(*self.hot.keys).orderBy(*self.order),
            )

        if SLICE not in rows.columns:
            rows = self._with_slices(rows)
        partials = _apply_running_aggregates(
            rows,
            aggregates,
            Window.partitionBy(*self.hot.keys, SLICE).orderBy(*self.order),
        )
        carry_columns = {name: f"_carried_{name}" for name in aggregates}
        return (
            self.hot.attach(
                partials,
                self._beyond_slices(rows, aggregates).withColumnsRenamed(carry_columns),
                [SLICE],
            )
            .withColumns(
                {
                    name: agg.combine(F.col(name), F.col(carry_columns[name]))
                    for name, agg in aggregates.items()
                }
            )
            .drop(*carry_columns.values())
        )

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice index by binary search: the number of its group's boundaries at or before it."""
        max_boundaries = self.cuts.agg(F.max(F.size("_cuts"))).first()[0] or 0
        rows = self.hot.attach(rows, self.cuts).withColumns(
            {"_position": F.struct(*self.order), SLICE: F.lit(0)}
        )
        for bit in reversed(range(max_boundaries.bit_length())):
            candidate_slice = F.col(SLICE) + 2**bit
            reaches_boundary = F.try_element_at("_cuts", candidate_slice) <= F.col(
                "_position"
            )
            rows = rows.withColumn(
                SLICE, F.when(reaches_boundary, candidate_slice).otherwise(F.col(SLICE))
            )
        return rows.drop("_cuts", "_position")

    def _beyond_slices(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute each hot group slice's carry-over values from the preceding or following slices."""
        sort_key = F.struct(*self.order)
        slices = (
            self.hot.only(rows)
            .groupBy(*self.hot.keys, SLICE)
            .agg(
                *(
                    agg.of_slice(F.col(name), sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        return materialize(
            _apply_running_aggregates(
                slices, aggregates, Window.partitionBy(*self.hot.keys).orderBy(SLICE)
            )
        )


def _choose_slice_boundaries(
    rows: DataFrame, hot_groups: HotGroups, order_by: Sequence[str]
) -> DataFrame:
    """Sample the ascending sort keys that start a new slice in each hot group. The choice does not affect results."""
    sampling_scale = min(1, max(MAX_SLICES / hot_groups.slices, 1 / MAX_GROWTH))
    fraction = min(
        1.0,
        sampling_scale * SAMPLES_PER_BOUNDARY / get_rows_per_slice(rows.sparkSession),
    )
    sampled = (
        hot_groups.only(rows)
        .select(*hot_groups.keys, *order_by)
        .sample(fraction=fraction, seed=2)
    )
    sort_keys = F.sort_array(F.collect_list(F.struct(*order_by)))
    boundaries = F.filter(
        sort_keys, lambda _, index: (index + 1) % SAMPLES_PER_BOUNDARY == 0
    )
    return materialize(sampled.groupBy(*hot_groups.keys).agg(boundaries.alias("_cuts")))


def _apply_running_aggregates(
    rows: DataFrame, aggregates: dict[str, RunningAggregate], window: WindowSpec
) -> DataFrame:
    return rows.withColumns(
        {name: agg.in_window(name, window) for name, agg in aggregates.items()}
    )
