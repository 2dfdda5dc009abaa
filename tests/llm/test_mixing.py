"""Tests for curriculum-based source mixing against hand-computed targets and demand."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loamlake.llm import queries
from loamlake.llm.mixing import assign_schedules_round_robin, mix_sources, plan_mix
from tests.building import create_df, session_settings
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import create_documents, prose, with_clashing_columns

SCHEDULE_SCHEMA = "source string, weights array<double>"


def create_corpus(spark, **counts: int):
    """Create the given number of ten-word documents for each source."""
    rng = random.Random(1)
    sources = Counter(counts).elements()
    return create_documents(
        spark, [(n, prose(rng, 10), source) for n, source in enumerate(sources)]
    )


def test_schedules_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = create_documents(
        spark, [(1, "", source) for source in (None, "a", "B", "\uffee", "🌿", "a")]
    )
    expected = [
        ("B", [5.0]),
        ("a", [2.0]),
        ("\uffee", [1.0]),
        ("🌿", [5.0]),
        (None, [2.0]),
    ]
    assert_same_rows(assign_schedules_round_robin(docs_df, [[5], [2], [1]]), expected)


def test_excess_budget_of_capped_sources_is_redistributed_iteratively(spark):
    docs_df = create_corpus(spark, a=10, b=40, c=50)
    plan_df = plan_mix(
        docs_df,
        assign_schedules_round_robin(docs_df, queries.CURRICULUM),
        budget=1.5,
        max_repeats=2,
    )
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("taken")
    )
    assert_same_rows(
        totals_df,
        [
            ("a", 100, 200.0, 200, 20),
            ("b", 400, 800.0, 800, 20),
            ("c", 500, 500.0, 500, 10),
        ],
    )


def test_positions_invert_the_cumulative_demand(spark):
    schedules_df = create_df(
        spark,
        SCHEDULE_SCHEMA,
        [("up", [0.0, 2.0]), ("flat", [1.0]), ("early", [4.0, 0.0, 0.0])],
    )
    plan_df = plan_mix(
        create_corpus(spark, up=50, flat=50, early=50), schedules_df, budget=2
    )
    demand_cdfs = {
        "up": lambda t: t * t,
        "flat": lambda t: t,
        "early": lambda t: 1 - (1 - 2 * t) ** 2,
    }
    for source, positions in collect_rows(
        plan_df.groupBy("source").agg(F.flatten(F.collect_list("positions")))
    ):
        assert [demand_cdfs[source](t) for t in sorted(positions)] == pytest.approx(
            [(n + 0.5) / 100 for n in range(100)]
        )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = with_clashing_columns(create_corpus(spark, a=20, b=150, c=30))
    schedules_df = assign_schedules_round_robin(docs_df, queries.CURRICULUM)
    plan_df = plan_mix(docs_df, schedules_df, budget=1.5).select(
        F.explode("positions").alias("at"), "doc_id"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        mixed_df = mix_sources(docs_df.repartition(5), schedules_df, budget=1.5)
        assert mixed_df.columns == docs_df.columns
        assert mixed_df.toArrow()["doc_id"].to_pylist() == [
            doc_id for _, doc_id in sorted(collect_rows(plan_df))
        ]


def test_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, " \t", None),
        (3, "a\xa0b\x0bc", None),
        (3, "a\xa0b\x0bc", None),
    ]
    rows += [
        (None, "w " * 300_000, None),
        (4, "a b", "unscheduled"),
        (5, "a", "negative"),
    ]
    schedules_df = create_df(
        spark,
        SCHEDULE_SCHEMA,
        [(None, [1.0, None]), ("empty", [1.0]), ("negative", [-1.0]), ("other", None)],
    )
    plan_df = plan_mix(
        with_clashing_columns(create_documents(spark, rows)), schedules_df, budget=3
    )
    expected = [
        (1, 0, 0, 0),
        (2, 0, 300_004, 0),
        (3, 2, 300_004, 4),
        (3, 2, 300_004, 4),
        (4, 2, 2, 0),
        (5, 1, 1, 0),
    ]
    expected += [(None, 300_000, 300_004, 600_000)]
    assert_same_rows(plan_df.select("doc_id", "size", "source_size", "taken"), expected)


def test_empty_input(spark):
    empty_df = create_documents(spark, [])
    assert mix_sources(
        empty_df, assign_schedules_round_robin(empty_df, queries.CURRICULUM)
    ).isEmpty()


def test_snapshot_source_totals_are_within_half_a_document_of_target(
    spark, medium_snapshot
):
    plan_pdf = queries.source_mix(spark, medium_snapshot).toPandas()
    source_stats = plan_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()
    assert source_stats["target"].sum() == pytest.approx(1.5 * plan_pdf["size"].sum())
    assert (plan_pdf["taken"] <= 2 * plan_pdf["size"]).all()
