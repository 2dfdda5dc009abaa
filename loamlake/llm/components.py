"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018), using only joins and aggregations."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlake.sources.scratch import Stored


def connected_components(input_edges: DataFrame, checkpoint: Stored) -> DataFrame:
    """Return the `component` of each `node` with an edge to another. `input_edges` is a two-column undirected edge list.

    Each component is labelled with one of its node ids. Each level ranks the nodes by a reseeded hash and merges those
    with the same lowest-ranked node within two hops. This collapses stars and cliques in one step and shrinks a chain
    to about a third, so the number of levels is logarithmic in the component size. Edges of high-degree nodes are
    partially aggregated before each shuffle and split across tasks in each join.
    """
    edges = checkpoint(_symmetrize_edges(input_edges))
    labels_by_level = []
    for level in count():
        if edges.isEmpty():
            break
        labels = checkpoint(_min_label_within_two_hops(edges, level, checkpoint))
        labels_by_level.append(labels)
        labelled_edges = edges.join(labels, "node").join(
            labels.toDF("other", "other_component"), "other"
        )
        edges = checkpoint(
            _symmetrize_edges(labelled_edges.select("component", "other_component"))
        )

    components = (
        labels_by_level.pop()
        if labels_by_level
        else edges.toDF("node", "component").limit(0)
    )
    for labels in reversed(labels_by_level):
        merged = labels.join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", "other")
    reverse = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    non_loop_edges = edges.toDF("node", "other").filter(F.col("node") != F.col("other"))
    return non_loop_edges.select(F.inline(F.array(forward, reverse))).distinct()


def _min_label_within_two_hops(
    edges: DataFrame, level: int, checkpoint: Stored
) -> DataFrame:
    def rank(column: str) -> Column:
        return F.xxhash64(F.lit(level), column)

    min_neighbours = edges.groupBy("node").agg(
        F.min_by("other", rank("other")).alias("other")
    )
    min_label = F.when(rank("other") < rank("node"), F.col("other")).otherwise(
        F.col("node")
    )
    one_hop_labels = checkpoint(
        min_neighbours.select(F.col("node").alias("other"), min_label.alias("offer"))
    )
    return (
        edges.join(one_hop_labels, "other")
        .groupBy("node")
        .agg(F.min_by("offer", rank("offer")).alias("component"))
    )
