"""Tests for exact deduplication against dict-based and SQL reference implementations."""

import hashlib
import random
from collections import Counter, defaultdict

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loamlake.llm import queries
from loamlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from loamlake.llm.patricia import PatriciaTrie
from loamlake.plans.statements import load_statement
from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpus import create_documents, prose, with_clashing_columns


@settings(max_examples=200)
@given(
    keys=st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=60),
    budget=st.integers(0, 20_000),
)
def test_trie_preserves_rows_and_marks_only_full_groups_complete(keys, budget):
    trie, terminals = PatriciaTrie(), []
    for index, key in enumerate(keys):
        trie.insert(key, index)
        terminals += trie.spill(budget)
    terminals += trie.terminals()
    assert Counter(
        key for key, _, row_count, _ in terminals for _ in range(row_count)
    ) == Counter(keys)
    for key, keep_id, row_count, is_complete in terminals:
        assert keys[keep_id] == key
        assert not is_complete or (keep_id, row_count) == (
            keys.index(key),
            keys.count(key),
        )


@pytest.mark.parametrize(
    ("keep", "choose", "trie_bytes"),
    [("smallest", min, 1 << 20), ("largest", max, 12_000)],
)
def test_duplicate_groups_match_reference_with_and_without_spill(
    spark, keep, choose, trie_bytes
):
    rng = random.Random(1)
    texts = [prose(rng, 5) for _ in range(300)]
    texts += rng.choices(texts, k=100) + [texts[0]] * 200
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text].append(doc_id)
    expected = [
        (n, choose(ids), len(ids), n == choose(ids))
        for ids in ids_by_text.values()
        for n in ids
    ]
    groups_df = find_exact_duplicate_groups(
        create_documents(spark, texts).repartition(3), keep, trie_bytes
    )
    assert_same_rows(
        groups_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )


def test_handles_edge_case_rows(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a"),
        (4, "a"),
        (None, "a"),
        (4, "A"),
        (None, "b"),
        (None, "b"),
    ]
    rows += [(-(2**63), long_text), (2**63 - 1, long_text), (7, long_text + ".")]
    input_df = with_clashing_columns(create_documents(spark, rows))
    groups_df = find_exact_duplicate_groups(input_df, keep="largest")
    expected = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 3, True),
        (4, 4, 3, False),
    ]
    expected += [
        (None, 4, 3, False),
        (4, 4, 1, True),
        (None, None, 2, True),
        (None, None, 2, False),
        (7, 7, 1, True),
    ]
    expected += [(-(2**63), 2**63 - 1, 2, False), (2**63 - 1, 2**63 - 1, 2, True)]
    assert_same_rows(
        groups_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )
    assert (
        groups_df.filter("doc_id = 1").first().text_sha256
        == hashlib.sha256(b"").hexdigest()
    )

    deduplicated_df = drop_exact_duplicates(input_df, keep="largest")
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[n] for n in (1, 2, 3, 6, 7, 10, 11)],
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(create_documents(spark, [])).isEmpty()


def test_exact_duplicates_query_matches_reference_sql(spark, medium_snapshot):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_snapshot}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            load_statement(queries.exact_duplicates)
        ).to_arrow_table()
    assert_same_table(queries.exact_duplicates(spark, medium_snapshot), expected)
