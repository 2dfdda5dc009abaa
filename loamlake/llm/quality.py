"""Classify document quality with a byte-level convolutional network.

The network is fitted on a bounded sample of the labelled documents. Scoring reads every byte of every document and
runs in the scan stage, without a shuffle. Scores depend only on the text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlake.llm import byte_network
from loamlake.llm.arrays import ragged_to_binary_array, to_ragged_bytes, slice_by_bytes
from loamlake.llm.byte_network import CHUNK_BYTES, Chunks, predict_probabilities
from loamlake.llm.documents import text_or_empty
from loamlake.llm.learning import Weights
from loamlake.sources.scratch import scratch_tables

THRESHOLD = 0.7
_BATCH_BYTES = 4 << 20


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 8000,
    chunks_per_document: int = 8,
    steps: int = 1500,
    seed: int = 0,
) -> Weights:
    """Fit the network to `labels` (`doc_id`, `quality`), using only the labels that are passed in.

    Training uses the `sample_size` labelled documents with the smallest hashes, and up to `chunks_per_document`
    chunks spread across each: at most 16 MB by default. Labels other than 0 and 1, and labels with no matching
    document, are ignored; multiple labels for one id are averaged. With no labels, the model scores every text 0.9.
    """

    @F.arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks = Chunks(texts, at_most=chunks_per_document)
        return ragged_to_binary_array(chunks[:].ravel(), chunks.offsets * CHUNK_BYTES)

    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    targets = labels.select("doc_id", F.col("quality").cast("float")).filter(
        F.col("quality").isin(0, 1)
    )
    targets = targets.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    targets = (
        targets.join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_key)
        .limit(sample_size)
    )
    with scratch_tables(documents.sparkSession, "quality-sample") as materialize:
        texts = documents.select("doc_id", "text").join(
            F.broadcast(materialize(targets)), "doc_id"
        )
        examples = texts.select(
            "doc_id", "quality", sample_chunks(text_or_empty()).alias("chunks")
        )
        sample = (
            examples.groupBy("doc_id", "quality")
            .agg(F.min("chunks").alias("chunks"))
            .toArrow()
            .sort_by("doc_id")
        )
    data, offsets = to_ragged_bytes(sample["chunks"].combine_chunks())
    sample_labels = sample["quality"].to_numpy().astype(np.float32)
    return byte_network.fit(
        data.reshape(-1, CHUNK_BYTES),
        offsets // CHUNK_BYTES,
        sample_labels,
        steps,
        seed,
    )


def quality_score(model: Weights, column: str = "text") -> Column:
    """Return the probability that a whole text of any length is high quality. Null is scored as an empty string."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for batch_slice in slice_by_bytes(texts, _BATCH_BYTES):
            scores[batch_slice] = predict_probabilities(model, texts[batch_slice])
        return pa.array(scores)

    return score(text_or_empty(column))


def score_quality(
    documents: DataFrame, model: Weights, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`) for each document, including duplicates.

    Other columns are ignored, and empty input returns no rows.
    """
    scored = documents.select("doc_id", quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: Weights, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to documents that score at least `threshold`, preserving all columns."""
    return documents.filter(quality_score(model) >= threshold)
