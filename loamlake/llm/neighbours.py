"""Approximate nearest neighbour search by inner product, using one robustly pruned proximity graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so dense regions and heavily duplicated vectors do not
cause skew. Queries are partitioned into bounded blocks, every block searches every shard, and the top results are
merged per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamlake.llm.arrays import (
    ragged_to_list_array,
    matrix_to_list_array,
    sizes_to_offsets,
)
from loamlake.llm.proximity_graph import NO_NODE, build_graph, search_graph
from loamlake.session import materialize, shuffle_partitions

_NODES_SCHEMA = "dimension int, shard long, node int, vec_ids array<long>, vector array<double>, links array<int>"
_RESULTS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class GraphIndex:
    """A sharded index. `nodes` has one row per distinct vector per shard and can be saved as a table for later search."""

    nodes: DataFrame
    shards: int


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 10_000,
    degree: int = 32,
    beam_width: int = 48,
    relaxation: float = 1.2,
) -> GraphIndex:
    """Build a graph index over the valid rows of `embeddings` (`vec_id`, `embedding`).

    A row is skipped if its id is null, or its vector is null, empty, all zeros, or has a null or non-finite component.
    Other columns are ignored.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        unique_vectors, inverse = np.unique(
            _to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        vectors = unique_vectors[permutation]
        node_ids = np.argsort(permutation)[inverse.ravel()]
        vec_ids = rows["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
        return pa.table(
            {
                "dimension": rows["dimension"][: len(vectors)],
                "shard": rows["shard"][: len(vectors)],
                "node": np.arange(len(vectors), dtype=np.int32),
                "vec_ids": ragged_to_list_array(
                    vec_ids, sizes_to_offsets(np.bincount(node_ids))
                ),
                "vector": matrix_to_list_array(vectors),
                "links": matrix_to_list_array(
                    build_graph(vectors, degree, beam_width, relaxation)
                ),
            }
        )

    vectors_df, num_shards = _partition_embeddings(embeddings, "shard", shard_rows)
    shard_keys = ["dimension", "shard"]
    groups = vectors_df.repartition(
        _num_tasks(vectors_df, num_shards), *shard_keys
    ).groupBy(*shard_keys)
    return GraphIndex(
        materialize(groups.applyInArrow(build_shard, _NODES_SCHEMA)), num_shards
    )


def search_index(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 128,
    block_rows: int = 10_000,
) -> DataFrame:
    """Return the top `k` neighbours found per query (`vec_id`, `embedding`) as `query_id`, `rank`, `vec_id`, `score`.

    The score is the inner product of the original vectors in double precision, with ties broken by the smaller id.
    Results exclude the query's own id and vectors of a different dimension. If there are fewer than `k` candidates, all
    are returned. Duplicate ids count once, with their best score. Invalid queries and an empty index produce no rows.
    """

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        nodes = nodes.sort_by("node")
        vectors = _to_matrix(nodes["vector"])
        query_vectors = _to_matrix(query_block["vector"])
        # Rescore twice as many candidates as needed, since the graph search ranks them in single precision.
        candidates = search_graph(
            _to_matrix(nodes["links"]),
            vectors,
            query_vectors,
            max(beam_width, 2 * k + 2),
        )[:, : 2 * k + 2]
        query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)
        node_ids = candidates[query_idx, candidate_idx]
        scores = _inner_products(query_vectors, query_idx, vectors, node_ids)
        vec_ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1).take(
            node_ids
        )
        pair_idx = pc.list_parent_indices(vec_ids).to_numpy()
        query_ids = query_block["vec_id"].to_numpy()[query_idx[pair_idx]]
        return _select_top_k(
            pa.table(
                {
                    "query_id": query_ids,
                    "vec_id": vec_ids.flatten(),
                    "score": scores[pair_idx],
                }
            ),
            k,
        )

    queries_df, num_blocks = _partition_embeddings(queries, "block", block_rows)
    group_keys = ["dimension", "shard", "block"]
    num_tasks = _num_tasks(queries_df, index.shards * num_blocks)
    nodes_df = index.nodes.withColumn("block", _explode_range(num_blocks)).repartition(
        num_tasks, *group_keys
    )
    queries_df = queries_df.withColumn(
        "shard", _explode_range(index.shards)
    ).repartition(num_tasks, *group_keys)
    results = (
        nodes_df.groupBy(*group_keys)
        .cogroup(queries_df.groupBy(*group_keys))
        .applyInArrow(search_shard, _RESULTS_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _partition_embeddings(
    embeddings: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with their dimension and partition id, along with the number of partitions."""
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    num_partitions = max(1, math.ceil(embeddings.count() / rows_per_partition))
    key_columns = {
        "dimension": F.size("vector"),
        partition_col: F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)),
    }
    return valid_df.distinct().withColumns(key_columns), num_partitions


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _num_tasks(df: DataFrame, num_groups: int) -> int:
    """Return an explicit partition count, so Spark does not coalesce groups that are small but compute-heavy."""
    return min(4 * num_groups, 4 * shuffle_partitions(df.sparkSession))


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing in component order so that equal vectors tie exactly across shards."""
    scores = np.zeros(len(left_rows))
    for left_col, right_col in zip(
        np.ascontiguousarray(left.T), np.ascontiguousarray(right.T), strict=True
    ):
        scores += left_col[left_rows] * right_col[right_rows]
    return scores


def _select_top_k(results: pa.Table, k: int) -> pa.Table:
    non_self_matches = results.filter(
        pc.not_equal(results["query_id"], results["vec_id"])
    )
    pairs = non_self_matches.group_by(
        ["query_id", "vec_id"], use_threads=False
    ).aggregate([("score", "max")])
    pairs = pairs.rename_columns({"score_max": "score"})
    ranked = pairs.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    query_ids = ranked["query_id"].to_numpy()
    return ranked.filter(
        np.arange(len(ranked)) - np.searchsorted(query_ids, query_ids) < k
    )
