"""Entity resolution for botanists, using connected components over shared contact details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlake.functions.text import comparable_email, normalize_phone
from loamlake.operators.frames import join_per_key
from loamlake.session import materialize


def resolve_identities(botanists: DataFrame) -> DataFrame:
    """Group botanists transitively by matching email or phone, and return each with its group's lowest id and size."""
    contacts = (
        botanists.select(
            F.col("botanist_id").alias("node"),
            comparable_email(F.col("email")).alias("email"),
            normalize_phone(F.col("phone")).alias("phone"),
        )
        .unpivot("node", ["email", "phone"], "kind", "contact")
        .filter(F.col("contact") != "")
    )
    # Link each row only to the lowest id with the same contact, so a widely shared number adds just one edge per row.
    min_ids = contacts.groupBy("kind", "contact").agg(F.min("node").alias("lower"))
    edges = join_per_key(contacts, min_ids, ["kind", "contact"]).filter(
        F.col("lower") < F.col("node")
    )

    members = connected_components(edges.select("node", "lower")).toDF(
        "botanist_id", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        botanists.join(members, "botanist_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "botanist_id"))
        .transform(join_per_key, group_sizes, ["group_id"], "left")
        .select(
            "botanist_id",
            "group_id",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite (`node`, `lower`) edges until each points directly to the lowest node in its connected component.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The number of edges never grows, and a chain converges in a logarithmic number of iterations.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's lowest neighbour, if it has a lower one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    return join_per_key(edges, min_neighbours, ["lower"], "left").select(
        "node", F.coalesce("lowest", "lower").alias("lower")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node, and each of its lower neighbours, to the lowest of those neighbours."""
    source_node = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    edges_with_min = join_per_key(edges, _min_neighbours(edges), ["node"])
    return edges_with_min.select(
        source_node.alias("node"), F.col("lowest").alias("lower")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    return (
        edges.unpivot([], ["node", "lower"], "end", "id")
        .groupBy("id")
        .agg(
            F.bool_or(F.col("end") == "node").alias("points_down"),
            F.count("*").alias("edges"),
        )
        .filter(F.col("points_down") & (F.col("edges") > 1))
        .isEmpty()
    )
