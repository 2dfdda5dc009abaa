"""End-to-end tests for the five-stage corpus pipeline."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loamlake.llm import pieces, queries
from tests.building import create_df, session_settings
from tests.comparing import collect_rows
from tests.llm.corpus import create_documents, prose, with_clashing_columns


@pytest.fixture
def unlabelled(spark, tmp_path) -> str:
    create_df(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def run_stages(df, snapshot_dir: str, tmp_path) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(df.sparkSession, df, snapshot_dir).write.parquet(str(tmp_path / name))
        results.append(df := df.sparkSession.read.parquet(str(tmp_path / name)))
    return results


def test_each_stage_produces_expected_output(spark, medium_snapshot, tmp_path):
    docs_df, labels_df = (
        queries.read_table(spark, medium_snapshot, name)
        for name in ("documents", "labels")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}
    ):
        filtered_df, exact_deduped_df, near_deduped_df, mixed_df, encoded_df = (
            run_stages(docs_df, medium_snapshot, tmp_path)
        )
    assert all(
        df.columns == docs_df.columns and df.subtract(docs_df).isEmpty()
        for df in (filtered_df, mixed_df)
    )

    retention_rates = dict(
        collect_rows(
            labels_df.join(filtered_df, "doc_id", "left")
            .groupBy("quality")
            .agg(F.count("text") / F.count("*"))
        )
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1
    assert sorted(collect_rows(exact_deduped_df.select("text", "doc_id"))) == sorted(
        collect_rows(filtered_df.groupBy("text").max("doc_id"))
    )
    assert (
        0.95 * exact_deduped_df.count()
        < near_deduped_df.count()
        < exact_deduped_df.count()
    )
    assert mixed_df.count() == pytest.approx(1.5 * near_deduped_df.count(), rel=0.1)

    partition_dfs = map(spark.read.parquet, sorted(mixed_df.inputFiles()))
    ordered_texts = [
        text
        for partition_df in partition_dfs
        for text in collect_rows(partition_df.select("text"))
    ]
    decoded_df = pieces.decode(encoded_df, pieces.load_model(queries.PIECE_MODEL))
    assert (
        collect_rows(decoded_df.orderBy("mix_part", "mix_row").select("decoded"))
        == ordered_texts
    )


def test_all_stages_handle_edge_case_rows(spark, unlabelled, tmp_path):
    long_text = prose(random.Random(1), 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "no id"),
        (4, long_text),
        (5, f"{long_text} more"),
    ]
    docs_df = with_clashing_columns(create_documents(spark, rows))
    filtered_df, exact_deduped_df, near_deduped_df, mixed_df, encoded_df = run_stages(
        docs_df, unlabelled, tmp_path
    )
    assert [df.count() for df in (filtered_df, exact_deduped_df, near_deduped_df)] == [
        7,
        5,
        4,
    ]
    assert mixed_df.columns == docs_df.columns
    assert set(collect_rows(encoded_df.select("doc_id"))) == {(3,), (None,), (4,)}
    assert (
        corpus_pipeline.encode_and_decode(spark, docs_df, unlabelled)
        .filter("mix_row IS NULL")
        .count()
        == 7
    )


def test_empty_input(spark, unlabelled):
    create_documents(spark, []).write.parquet(f"{unlabelled}/documents.parquet")
    assert corpus_pipeline.run(spark, unlabelled).isEmpty()
