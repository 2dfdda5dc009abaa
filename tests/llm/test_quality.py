"""Tests for the quality classifier. The low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loamlake.llm import byte_network, queries
from loamlake.llm.byte_network import FILTER_BYTES, Chunks
from loamlake.llm.documents import in_fold
from loamlake.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.building import create_df
from tests.comparing import collect_rows
from tests.llm.corpus import create_documents, prose, with_clashing_columns
from tests.llm.gradients import assert_gradients_match_numerical, perturb_weights

LABEL_SCHEMA = "doc_id long, quality int"


def junk(chance: random.Random, count: int) -> str:
    return prose(chance, count).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [(prose if n % 2 else junk)(rng, rng.randint(3, 200)) for n in range(80)]
    labels = [(n, n % 2) for n in range(80)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    train_df = with_clashing_columns(
        create_documents(spark, [*texts, (None, "x"), (5, None)])
    )
    return fit_quality_model(
        train_df, create_df(spark, LABEL_SCHEMA, labels), steps=150
    )


@pytest.mark.parametrize("length", [5, 255, 256, 257, 508, 509, 5000])
def test_chunks_cover_every_filter_window(length):
    text = random.Random(length).randbytes(length)
    chunks = Chunks(pa.array([b"before", text, b""]))
    text_chunks = [
        chunk.tobytes() for chunk in chunks[chunks.offsets[1] : chunks.offsets[2]]
    ]
    assert all(
        any(text[start : start + FILTER_BYTES] in chunk for chunk in text_chunks)
        for start in range(length)
    )


def test_backpropagation():
    chunks = Chunks(pa.array([prose(random.Random(2), 90), "short"]))[:]
    labels = np.arange(len(chunks)) % 2
    weights = perturb_weights(byte_network.init_weights(np.random.default_rng(0)))
    assert_gradients_match_numerical(
        lambda params: byte_network.compute_loss_and_gradients(params, chunks, labels),
        weights,
    )


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    rng = random.Random(3)
    clean_text = prose(rng, 2000)
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text),
        (4, f"{clean_text} {junk(rng, 400_000)}"),
    ]
    docs_df = with_clashing_columns(create_documents(spark, rows))
    scores = collect_rows(score_quality(docs_df, model))
    assert scores[0][1:] == scores[1][1:] and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    assert [(doc_id, predicted) for doc_id, _, predicted in scores[2:]] == [
        (3, 1),
        (3, 1),
        (None, 1),
        (4, 0),
    ]
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        predicted for *_, predicted in scores
    )


def test_empty_documents_and_labels(spark, model):
    assert score_quality(create_documents(spark, []), model).isEmpty()
    untrained_model = fit_quality_model(
        create_documents(spark, []), create_df(spark, LABEL_SCHEMA, [])
    )
    assert collect_rows(
        score_quality(create_documents(spark, ["any"]), untrained_model)
    ) == [(0, pytest.approx(0.9), 1)]


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, medium_snapshot, tmp_path
):
    labels_df = queries.read_table(spark, medium_snapshot, "labels")
    flipped_quality = F.when(in_fold(2, 4), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    queries.read_table(spark, medium_snapshot, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    scores_df = queries.quality_scores(spark, medium_snapshot)
    assert sorted(collect_rows(scores_df)) == sorted(
        collect_rows(queries.quality_scores(spark, str(tmp_path)))
    )
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    acceptance_rates = dict(
        collect_rows(held_out_df.groupBy("quality").agg(F.avg("predicted")))
    )
    assert acceptance_rates[1] >= 0.97 and acceptance_rates[0] <= 0.2
