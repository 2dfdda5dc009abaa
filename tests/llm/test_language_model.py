"""Tests for the language model against manual token counts and a reference GRU implementation."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loamlake.llm import queries, recurrent_network
from loamlake.llm.arrays import sizes_to_offsets
from loamlake.llm.language_model import score_likelihood, train_language_model
from loamlake.llm.recurrent_network import CLASS_SIZE, END, SYMBOLS
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import create_documents, prose, with_clashing_columns
from tests.llm.gradients import assert_gradients_match_numerical, perturb_weights

WEIGHTS = perturb_weights(
    recurrent_network.init_weights(np.ones(SYMBOLS), width=6, seed=0)
)


def tokenize(text: str | None) -> list[bytes | None]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def reference_log_likelihood(symbols: np.ndarray) -> float:
    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return logits - np.logaddexp.reduce(logits)

    state, prev_symbol, total = np.zeros(6), END, 0.0
    for symbol in symbols:
        input_proj = (
            WEIGHTS["embedding"][prev_symbol] @ WEIGHTS["input"]
            + WEIGHTS["gate_bias"][:, 0]
        )
        hidden_proj = state @ WEIGHTS["recurrent"]
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, offset = divmod(symbol, CLASS_SIZE)
        total += log_softmax(state @ WEIGHTS["class_output"] + WEIGHTS["class_bias"])[
            class_id
        ]
        total += log_softmax(
            state @ WEIGHTS["symbol_output"][class_id]
            + WEIGHTS["symbol_bias"][class_id]
        )[offset]
        prev_symbol = symbol
    return total


def test_backpropagation_through_time():
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(SYMBOLS, size=(2, 7, 3), dtype=np.uint16)
    inputs[3, 1], state, mask = END, rng.normal(size=(3, 6)), rng.random((7, 3)) < 0.9
    window = state, inputs, targets, mask
    assert_gradients_match_numerical(
        lambda params: recurrent_network.compute_loss_and_gradients(params, *window),
        WEIGHTS,
    )


def test_hidden_state_persists_across_windows_and_resets_between_texts():
    rng = np.random.default_rng(2)
    texts = [
        np.append(rng.integers(1, SYMBOLS, length), END)
        for length in (0, 2500, 3, 2000, 0, 900, 40)
    ]
    symbols = np.concatenate(texts).astype(np.uint16)
    offsets = sizes_to_offsets([len(text) for text in texts])
    actual = recurrent_network.log_likelihoods(WEIGHTS, symbols, offsets)
    assert actual.tolist() == pytest.approx(
        [reference_log_likelihood(text) for text in texts], rel=1e-5
    )


@pytest.mark.parametrize("lexicon_bytes", [0, 300, 1 << 20])
def test_counts_are_exact_for_edge_case_rows_at_any_lexicon_size(spark, lexicon_bytes):
    rng = random.Random(1)
    train_rows = [(n, prose(rng, 40)) for n in range(40)] + [
        (None, None),
        (7, "É é\x0bA\xa0a a\0"),
        (7, "É é"),
    ] * 2
    eval_rows = train_rows + [(50, ""), (51, " \r\n"), (52, "unseen unseen É")]
    eval_rows += [(53, prose(rng, 30_000)), (54, "w" * 99_999)]
    model = train_language_model(
        with_clashing_columns(create_documents(spark, train_rows)),
        lexicon_bytes=lexicon_bytes,
    )
    scores_df = score_likelihood(
        with_clashing_columns(create_documents(spark, eval_rows)), model
    )

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total, expected = counts.total(), []
    for doc_id, text in eval_rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, base_score)
        )
    assert_same_rows(scores_df.drop("score"), expected)
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scores_df.select("score"))
    )
    assert model.lexicon.masses.sum() == total + len(counts) + 251


def test_model_scores_training_word_order_higher(spark):
    cycle = "one two three four five six seven".split()
    model = train_language_model(
        create_documents(spark, [" ".join(cycle * 20)] * 150).coalesce(2)
    )
    scores_df = score_likelihood(
        create_documents(spark, [" ".join(cycle * 5), " ".join(cycle[::-1] * 5)]), model
    )
    training_order, reversed_order = scores_df.orderBy("doc_id").collect()
    assert training_order.base_score == pytest.approx(reversed_order.base_score)
    assert (
        training_order.score > training_order.base_score / 3
        and reversed_order.score < reversed_order.base_score
    )


def test_empty_input(spark):
    model = train_language_model(create_documents(spark, []))
    assert score_likelihood(create_documents(spark, []), model).isEmpty()
    assert collect_rows(
        score_likelihood(create_documents(spark, ["a b"]), model).drop("score")
    ) == [(0, 3, 0, 0, 0.0)]


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_snapshot
):
    held_out_df = queries.likelihood_scores(spark, medium_snapshot).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.95 * base_score
