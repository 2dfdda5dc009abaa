"""Tests for identity resolution, with connected components checked against a union-find reference."""

import random

from loamlake.operators.identity import connected_components, resolve_identities
from tests.building import fleet, create_df
from tests.comparing import assert_same_rows


def test_identities_match_on_normalised_non_empty_contacts(spark):
    botanists = [
        (4, "A", " ADA@glass.example", None),
        (2, "B", "ada@glass.example ", "+1 (23)"),
        (9, "C", "123", "1-2-3"),
        (5, "D", "", "none"),
        (6, "D", " ", "-"),
        (7, "E", "456", None),
        (8, "F", None, "456"),
    ]
    linked = [(n, 2, 3) for n in (2, 4, 9)]
    singletons = [(n, n, 1) for n in (5, 6, 7, 8)]
    assert_same_rows(
        resolve_identities(fleet(spark, botanists=botanists).botanists),
        linked + singletons,
    )


def test_components_match_union_find_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1_000, n) for n in range(900, 1_000))]
    edges += [tuple(rng.sample(range(2_000, 2_200), 2)) for _ in range(120)]

    parents = {}

    def find_root(node: int) -> int:
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        lower, higher = sorted(map(find_root, edge))
        if lower != higher:
            parents[higher] = lower
    edges_df = create_df(
        spark, "node long, lower long", [(max(edge), min(edge)) for edge in edges]
    )
    assert_same_rows(
        connected_components(edges_df), [(node, find_root(node)) for node in parents]
    )
