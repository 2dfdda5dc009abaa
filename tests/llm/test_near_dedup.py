"""Tests for near-duplicate detection against brute-force pairwise alignment."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loamlake.llm.alignment import meets_similarity_threshold, count_banded_matches
from loamlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from loamlake.llm.order_minhash import hash_labelled_shingles, sketch_keys
from tests.comparing import assert_same_rows
from tests.llm.corpus import create_documents, prose, with_clashing_columns, words


def lcs_length(left: list, right: list) -> int:
    prev_row = [0] * (len(right) + 1)
    for left_item in left:
        row = [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(row[-1], prev_row[j + 1])
            )
        prev_row = row
    return prev_row[-1]


def get_shingles(text: str) -> list[tuple]:
    tokens = text.lower().split()
    return [
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    ]


def brute_force_clusters(texts: list[str]) -> list[int]:
    labels, shingles = list(range(len(texts))), [get_shingles(text) for text in texts]
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        min_matches = 4 * (len(left) + len(right)) / 9
        if (Counter(left) & Counter(right)).total() >= min_matches and lcs_length(
            left, right
        ) >= min_matches:
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return " ".join(tokens)


@settings(max_examples=200)
@given(
    columns=st.permutations(range(14)),
    band=st.integers(0, 14),
    strip_width=st.integers(1, 16),
)
def test_banded_alignment_is_optimal_within_band_for_any_strip_width(
    columns, band, strip_width
):
    in_band = [
        column if abs(column - row) <= band else None
        for row, column in enumerate(columns)
    ]
    actual = count_banded_matches(np.array(columns), np.arange(14), band, strip_width)
    assert actual == lcs_length(in_band, list(range(14)))


@settings(max_examples=300)
@given(
    pair=st.tuples(*[st.lists(st.integers(0, 9), min_size=1, unique=True)] * 2),
    tenths=st.integers(1, 10),
)
def test_banded_threshold_check_matches_full_alignment(pair, tenths):
    matches = lcs_length(*pair)
    expected = 10 * matches >= tenths * (sum(map(len, pair)) - matches)
    assert meets_similarity_threshold(*map(np.array, pair), tenths / 10) == expected


@settings(max_examples=500)
@given(
    pair=st.tuples(*[st.lists(st.integers(0, 3), min_size=1, max_size=30)] * 2),
    strip_width=st.integers(1, 16),
)
def test_repeated_shingle_can_match_any_occurrence(pair, strip_width):
    matches = lcs_length(*pair)
    assert (
        count_banded_matches(
            *map(np.array, pair), max(map(len, pair)) - matches, strip_width
        )
        == matches
    )
    for tenths in range(1, 11):
        assert meets_similarity_threshold(*map(np.array, pair), tenths / 10) == (
            10 * matches >= tenths * (sum(map(len, pair)) - matches)
        )


def test_detects_near_duplicate_when_first_repeated_line_is_edited(spark):
    # The texts and their edits are synthetic.
    rng = random.Random(4)
    prefix, line = words(rng, 200), words(rng, 10)
    edited_line = [*line[:5], "changed", *line[6:]]
    texts = [
        " ".join(tokens)
        for tokens in (
            prefix + line * 20,
            prefix + edited_line + line * 19,
            line * 20 + prefix,
        )
    ]
    labels = brute_force_clusters(texts)
    assert labels == [0, 0, 2]
    result_df = find_near_duplicate_classes(create_documents(spark, texts))
    assert_same_rows(result_df.select("doc_id", "class_id"), list(enumerate(labels)))


def test_sketches_depend_on_order_and_repetition_but_not_case_whitespace_or_batch():
    rng = random.Random(1)
    first, second = prose(rng, 200), prose(rng, 200)
    texts = [
        f"{first} {second}",
        f"\t{first.replace('a', 'A')}\n {second} ",
        f"{second} {first}",
    ]
    texts += [f"{first} {second} " * 2]
    keys = sketch_keys(
        *hash_labelled_shingles(pa.array(texts), 5), sketches=400, samples=3
    )
    reformatted_rate, swapped_rate, doubled_rate = (keys[1:] == keys[0]).mean(axis=1)
    assert (reformatted_rate, swapped_rate, doubled_rate) == (
        1,
        pytest.approx(1 / 4, abs=0.08),
        pytest.approx(1 / 8, abs=0.06),
    )
    assert (
        sketch_keys(*hash_labelled_shingles(pa.array(["", texts[3]]), 5), 400, 3)[1]
        == keys[3]
    ).all()


@pytest.mark.parametrize("block_shingles", [250_000, 2_000])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_shingles):
    rng = random.Random(2)
    originals = [prose(rng, rng.randint(20, 120)) for _ in range(30)]
    edited_copies = [
        apply_random_edits(rng, text, rng.randint(0, 3)) for text in originals
    ]
    large_cluster = [
        apply_random_edits(rng, max(originals, key=len), rng.randint(1, 4))
        for _ in range(70)
    ]
    prefix = prose(rng, 60)
    shared_prefix_texts = [
        f"{prefix} {prose(rng, rng.randint(2, 40))}" for _ in range(60)
    ]
    edit_chain = [prose(rng, 90)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = (
        originals
        + edited_copies
        + large_cluster
        + shared_prefix_texts
        + edit_chain
        + [f"{originals[0]} {originals[1]}", f"{originals[1]} {originals[0]}"]
    )
    rng.shuffle(texts)

    labels = brute_force_clusters(texts)
    expected = [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]
    result_df = find_near_duplicate_classes(
        create_documents(spark, texts), SimilarityConfig(block_shingles=block_shingles)
    )
    assert_same_rows(result_df.drop("text_hash"), expected)


def test_edge_case_rows(spark):
    rng = random.Random(3)
    long_text = prose(rng, 150_000)
    other_text = prose(rng, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (None, "A  b"),
        (4, "a c"),
        (None, "x" * 100_000),
    ]
    rows += [
        (5, long_text),
        (6, apply_random_edits(rng, long_text, 50)),
        (7, f"{long_text[: len(long_text) // 2]} {other_text}"),
    ]
    docs_df = with_clashing_columns(create_documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [rows[n] for n in (0, 3, 6, 7, 8, 10)]
    )


def test_empty_input(spark):
    assert find_near_duplicate_classes(create_documents(spark, [])).isEmpty()
