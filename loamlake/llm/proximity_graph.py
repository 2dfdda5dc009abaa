"""A directed proximity graph with robust pruning (Subramanya et al., 2019), for one shard of vectors.

A graph is stored as a matrix with one adjacency list per row, padded with `NO_NODE`. Search and pruning are batched
so that each step is a single vectorised operation.
"""

import numpy as np

from loamlake.llm.arrays import ragged_indices

NO_NODE = -1
# The first nodes of a graph are a random sample, and every search uses all of them as entry points.
_ENTRY_NODES = 32
_EXPANDED_PER_STEP = 4
_NODE_BATCH_SIZE = 64
# Norms are clipped to within these factors of the median. This stops a few high-norm vectors from occluding all other
# neighbours during the build, and keeps outliers within float32 range during search.
_BUILD_RANGE, _SEARCH_RANGE = 2.0, 1e15


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, relaxation: float
) -> np.ndarray:
    """Build a graph for maximum inner product search. The vectors must be distinct and in random order.

    Each new node searches the current graph, keeps up to `degree` diverse candidates as neighbours, and gets reverse
    edges from them. A node with more than `2 * degree` edges is pruned again. A ring keeps all nodes reachable.

    Distances are computed after inversion in the unit sphere (Zhou et al., 2019). This has no effect if all norms are
    equal, and otherwise moves high-norm vectors, which dominate inner products, to the well-connected centre.
    """
    directions, norms = _to_polar(vectors, _BUILD_RANGE)
    points = directions / norms
    # With this bias added, maximising the inner product is equivalent to minimising the Euclidean distance.
    biases = -0.5 * np.einsum("nd,nd->n", points, points)
    graph = np.full((len(points), 2 * degree), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = np.arange(
            n_inserted,
            min(n_inserted + min(1 + n_inserted // 8, _NODE_BATCH_SIZE), len(points)),
        )
        candidates = _beam_search(
            graph[:n_inserted], points, biases, points[new_nodes], beam
        )
        graph[new_nodes, :degree] = robust_prune(
            points, new_nodes, candidates, degree, relaxation
        )
        _add_reverse_edges(graph, points, new_nodes, degree, relaxation)
        n_inserted += len(new_nodes)
    successors = np.roll(np.arange(len(points), dtype=np.int32), -1)[:, None]
    return np.hstack([np.where(graph == successors, NO_NODE, graph), successors])


def search_graph(
    graph: np.ndarray, vectors: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Run a beam search for each query and return the top `beam` nodes found, by descending inner product."""
    points, (queries, _) = np.multiply(*_to_polar(vectors, _SEARCH_RANGE)), _to_polar(
        queries, _SEARCH_RANGE
    )
    biases = np.zeros(len(points), np.float32)
    batches = np.split(queries, range(_NODE_BATCH_SIZE, len(queries), _NODE_BATCH_SIZE))
    return np.concatenate(
        [_beam_search(graph, points, biases, batch, beam) for batch in batches]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select up to `degree` neighbours from each node's candidates, nearest first.

    A candidate is occluded if it is closer to a selected neighbour than to the node. Occluded candidates are selected
    only when no others remain, and never if that neighbour is `relaxation` times closer.
    """
    rows = np.arange(len(nodes))
    deltas = points.take(candidates, axis=0) - points[nodes, None]
    gram = deltas @ deltas.transpose(0, 2, 1)
    sq_dists = np.einsum("ncc->nc", gram)
    node_dists = np.where(candidates == NO_NODE, np.inf, sq_dists)
    selected_dists = np.full(candidates.shape, np.inf, np.float32)
    selected = np.full((len(nodes), degree), NO_NODE, np.int32)
    for slot in range(degree):
        unoccluded = selected_dists > node_dists
        eligible = np.where(
            unoccluded.any(axis=1, keepdims=True),
            unoccluded,
            relaxation**2 * selected_dists > node_dists,
        )
        nearest = np.where(eligible, node_dists, np.inf).argmin(axis=1)
        selected[:, slot] = np.where(
            eligible[rows, nearest], candidates[rows, nearest], NO_NODE
        )
        selected_dists = np.minimum(
            selected_dists,
            sq_dists + sq_dists[rows, nearest, None] - 2 * gram[rows, nearest],
        )
        node_dists[rows, nearest] = np.inf
    return selected


def _to_polar(vectors: np.ndarray, max_ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit directions of the vectors and their clipped norms relative to the median."""
    norms = np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0.0)
    relative_norms = np.clip(norms / np.median(norms), 1 / max_ratio, max_ratio)
    return (vectors / norms).astype(np.float32), relative_norms.astype(np.float32)


def _beam_search(
    graph: np.ndarray,
    points: np.ndarray,
    biases: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> np.ndarray:
    rows = np.arange(len(queries))[:, None]
    # One row of flags per query. Column 0 is reserved for `NO_NODE`.
    unvisited = np.ones((len(queries), len(graph) + 1), bool)
    unvisited[:, : 1 + _ENTRY_NODES] = False
    unvisited = unvisited.ravel()
    row_offsets = rows * (len(graph) + 1) + 1
    candidates = np.tile(
        np.arange(min(_ENTRY_NODES, len(graph)), dtype=np.int32), (len(queries), 1)
    )
    is_new = np.ones(candidates.shape, bool)
    nodes = np.full((len(queries), beam), NO_NODE, np.int32)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    expanded = np.ones(nodes.shape, bool)
    while True:
        candidate_scores = (points.take(candidates, axis=0) @ queries[:, :, None])[
            :, :, 0
        ] + biases.take(candidates)
        scores = np.hstack([scores, np.where(is_new, candidate_scores, -np.inf)])
        top_idx = np.argsort(-scores, axis=1)[:, :beam] + rows * scores.shape[1]
        scores = scores.take(top_idx)
        nodes = np.hstack([nodes, np.where(is_new, candidates, NO_NODE)]).take(top_idx)
        expanded = np.hstack([expanded, ~is_new]).take(top_idx)
        if expanded.all():
            return nodes
        frontier = np.argsort(expanded, axis=1, kind="stable")[:, :_EXPANDED_PER_STEP]
        expanded[rows, frontier] = True
        neighbours = [graph[parents] for parents in nodes[rows, frontier].T]
        is_new_masks = []
        for flag_idx in (node_ids + row_offsets for node_ids in neighbours):
            is_new_masks.append(unvisited.take(flag_idx))
            unvisited[flag_idx] = False
        candidates = np.hstack(neighbours)
        is_new = np.hstack(is_new_masks)


def _add_reverse_edges(
    graph: np.ndarray,
    points: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    has_edge = graph[new_nodes] != NO_NODE
    sources = np.repeat(new_nodes, has_edge.sum(axis=1))
    targets = graph[new_nodes][has_edge]
    affected, counts = np.unique(targets, return_counts=True)
    incoming = np.full((len(affected), counts.max()), NO_NODE, np.int32)
    incoming[ragged_indices(counts)] = sources[np.argsort(targets, kind="stable")]
    edges = -np.sort(-np.hstack([graph[affected], incoming]), axis=1)
    graph[affected] = edges[:, : graph.shape[1]]
    overflow_idx = np.flatnonzero(edges[:, graph.shape[1]] != NO_NODE)
    graph[affected[overflow_idx]] = NO_NODE
    for batch in np.split(
        overflow_idx, range(_NODE_BATCH_SIZE, len(overflow_idx), _NODE_BATCH_SIZE)
    ):
        graph[affected[batch], :degree] = robust_prune(
            points, affected[batch], edges[batch], degree, relaxation
        )
