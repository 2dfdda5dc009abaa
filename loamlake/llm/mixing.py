"""Mix sources according to a curriculum whose weights change during training.

A schedule gives a source's weight at evenly spaced points from the start to the end of training, with linear
interpolation between them. Its integral determines the source's share of the word budget, and its running integral is
the source's cumulative demand. Each source repeats its documents in the same pseudo-random order every epoch. A copy's
training position, from 0 to 1, is found by inverting the cumulative demand at that copy's midpoint.

Cumulative word counts are computed per hash range of that order and offset by the totals of the preceding ranges, so
a source of any size is distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamlake.llm.documents import word_count
from loamlake.operators.frames import join_matching_nulls, with_row_numbers
from loamlake.session import materialize, shuffle_partitions

_RANGES_PER_PARTITION = 4


def assign_schedules_round_robin(
    documents: DataFrame, patterns: Sequence[Sequence[float]]
) -> DataFrame:
    """Return schedules (`source`, `weights`), assigning patterns round-robin in code point order with null last."""
    sources = with_row_numbers(
        documents.select("source").distinct(),
        "turn",
        [F.col("source").asc_nulls_last()],
        above=-1,
    )
    choices = F.array(
        *(F.lit([float(weight) for weight in pattern]) for pattern in patterns)
    )
    return sources.select(
        "source", choices[(F.col("turn") % len(patterns)).cast("int")].alias("weights")
    )


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan, with one row per document, sorted by first training position.

    The columns are `doc_id`, `size` in words, `source_size`, the source's `target`, the words `taken`, `source` and the
    `positions` of the document's copies. `budget` times the total word count is allocated to the sources by weight.
    Each target is capped at `max_repeats` times the source size, and the excess is redistributed. Documents are never
    split, so a source misses its target by at most half a document. The result depends on the rows and `seed`, but not
    on row order or partitioning.

    Null is treated as a regular source. Null or wordless texts and sources without a schedule are never sampled.
    Duplicate rows count as separate documents, other columns are ignored, and empty input returns no rows.
    """
    sized_docs = materialize(_measure_documents(documents, F.col("doc_id"), seed))
    plan = _assign_positions(sized_docs, schedules, budget, max_repeats).select(
        F.col("document").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        "source",
        "positions",
    )
    return plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def mix_sources(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the mix that `plan_mix` describes: one row per copy, all columns, range-sorted by training position."""
    plan = _assign_positions(
        _measure_documents(documents, F.struct("*"), seed),
        schedules,
        budget,
        max_repeats,
    )
    copies = plan.select("document", "draw", F.explode("positions").alias("position"))
    return copies.orderBy("position", "draw").select("document.*")


def _measure_documents(documents: DataFrame, payload: Column, seed: int) -> DataFrame:
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    return documents.select(
        payload.alias("document"),
        "source",
        word_count().alias("size"),
        sort_key.alias("draw"),
    )


def _assign_positions(
    sized_docs: DataFrame, schedules: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    range_bits = (
        _RANGES_PER_PARTITION * shuffle_partitions(sized_docs.sparkSession)
    ).bit_length()
    # Wrapping the source in a struct makes the join key null-safe, so the join and the window share one shuffle.
    range_key = F.struct(
        "source", F.shiftright("draw", 64 - range_bits).alias("range")
    ).alias("stretch")
    ranges = materialize(
        sized_docs.groupBy(range_key)
        .agg(F.sum("size").alias("words"))
        .select("*", "stretch.*")
    )
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("range")
    ) - F.col("words")
    range_offsets = join_matching_nulls(
        ranges.select("stretch", "source", preceding_words.alias("earlier")),
        _with_targets(sizes, schedules, budget, max_repeats),
        ["source"],
        "inner",
    )
    df = sized_docs.select("*", range_key).join(
        materialize(range_offsets.drop("source")), "stretch"
    )
    running_window = (
        Window.partitionBy("stretch")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    df = df.withColumn(
        "middle",
        F.col("earlier") + F.sum("size").over(running_window) - F.col("size") / 2,
    )

    midpoint = F.col("middle")
    source_size = F.col("source_size")
    target = F.col("target")
    epochs = F.sequence(
        F.lit(0), F.ceil(F.try_divide(target - midpoint, source_size)) - 1
    )
    positions = F.transform(
        epochs,
        lambda epoch: _invert_cumulative_demand(
            (epoch * source_size + midpoint) / target
        ),
    )
    is_sampled = (F.col("size") > 0) & (midpoint < target)
    return df.withColumn(
        "positions", F.when(is_sampled, positions).otherwise(F.array())
    )


def _with_targets(
    sizes: DataFrame, schedules: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    sources = materialize(
        join_matching_nulls(
            sizes, _integrate_schedules(schedules), ["source"], "left"
        ).fillna({"weight": 0})
    )
    weight = F.col("weight")
    max_words = F.col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_words
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_scale = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(max_words, weight * scale))
        scale = next_scale


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add `areas`, the cumulative integral at each schedule point, and `weight`, the schedule's mean.

    A single weight defines a constant schedule. Null and negative weights are treated as 0. If a source has several
    schedules, the lexicographically greatest is used.
    """
    clamped_weights = F.transform(
        F.max("weights"), lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    schedules = (
        schedules.filter(F.size("weights") > 0)
        .groupBy("source")
        .agg(clamped_weights.alias("weights"))
    )
    weights = F.col("weights")
    padded_weights = F.when(F.size(weights) > 1, weights).otherwise(
        F.concat(weights, weights)
    )
    schedules = schedules.withColumn("weights", padded_weights)
    num_segments = F.size(weights) - 1
    areas = F.aggregate(
        F.sequence(F.lit(1), num_segments),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )
    return schedules.withColumn("areas", areas).withColumn(
        "weight", F.element_at("areas", -1) / num_segments
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the position where cumulative demand, which is piecewise quadratic, reaches `fraction` of its total."""
    weights, areas = F.col("weights"), F.col("areas")
    num_segments = F.size(areas) - 1
    target_area = fraction * F.element_at(areas, -1)
    segment = (
        F.least(F.size(F.filter(areas, lambda area: area <= target_area)), num_segments)
        - 1
    )
    remaining_area = target_area - areas[segment]
    w0 = weights[segment]
    w_target = F.sqrt(
        F.greatest(
            w0 * w0 + 2 * (weights[segment + 1] - w0) * remaining_area, F.lit(0.0)
        )
    )
    return (
        segment
        + F.coalesce(F.try_divide(2 * remaining_area, w0 + w_target), F.lit(0.0))
    ) / num_segments
