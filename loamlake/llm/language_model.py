"""Score whole documents with a gated recurrent language model and an add-one smoothed unigram baseline.

No sampling is used. Word counts cover the full training corpus and remain distributed: the most frequent words are
broadcast and the rest are looked up with a join. The network trains for one epoch using parameter averaging. In each
round, tasks train local replicas on a subset of the texts, and their average initialises the next, larger round.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlake.llm.arrays import (
    ragged_to_binary_array,
    to_ragged_bytes,
    ragged_to_list_array,
    split_lowercase_words,
    row_sums,
    split_batches,
)
from loamlake.llm.documents import text_or_empty
from loamlake.llm.learning import Adam, Weights
from loamlake.llm.lexicon import BATCH_BYTES, Lexicon, build_lexicon, count_tokens
from loamlake.llm.recurrent_network import END, init_weights, log_likelihoods, train
from loamlake.session import materialize
from loamlake.sources.scratch import scratch_tables

# Learning rate per training round. Each round uses twice as many texts as the previous one.
_LEARNING_RATES = (0.03, 0.02, 0.01, 0.005)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the `count` of every training `word`, the lexicon to broadcast, and the network weights."""

    counts: DataFrame
    lexicon: Lexicon
    network: Weights


def train_language_model(
    documents: DataFrame, width: int = 16, lexicon_bytes: int = 8 << 20, seed: int = 0
) -> LanguageModel:
    """Train a model on the `text` of all documents. Nulls are treated as empty, and rows are not deduplicated.

    Each text is tokenized into ASCII-lowercased words followed by an end-of-text token. `width` is the hidden state
    size. `lexicon_bytes` limits the size of the broadcast counts; counts of rarer words are still used.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    counts = materialize(count_tokens(texts.select("text")))
    lexicon = build_lexicon(counts, lexicon_bytes)
    network = init_weights(lexicon.masses, width, seed)
    hash_bucket = (
        F.pmod(
            F.xxhash64(F.lit(seed), "doc_id", "text"),
            F.lit(2 ** len(_LEARNING_RATES) - 1),
        )
        + 1
    )
    with scratch_tables(documents.sparkSession, "training-symbols") as write_scratch:
        encoded = write_scratch(
            _encode_symbols(texts.select(hash_bucket.alias("draw"), "text"), lexicon)
        )
        for round_index, learning_rate in enumerate(_LEARNING_RATES):
            network = _train_and_average(
                network,
                encoded.filter(F.shiftright("draw", round_index) == 1).select(
                    "symbols"
                ),
                learning_rate,
            )
    return LanguageModel(counts, lexicon, network)


def score_likelihood(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document: `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    `score` is the model's log10 probability of the untruncated text. `base_score` is the sum over its tokens of
    log10((c + 1) / (N + V + 1)), for a token seen c times among N training tokens of which V are distinct. Null or
    empty text has only the end-of-text token. Duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows. For a model trained on an empty corpus, `n_known` and `base_score` are 0.
    """
    with scratch_tables(documents.sparkSession, "likelihoods") as write_scratch:
        partial_scores = _score_with_lexicon(
            documents.select("doc_id", text_or_empty().alias("text")), model
        )
        partial_scores = write_scratch(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        # Frequent words are broadcast, so only unseen words can be hot join keys. Spark splits the skewed partitions.
        rare_counts = partial_scores.select(
            "row", F.explode("unlisted").alias("word")
        ).join(model.counts.hint("merge"), "word")
        rare_totals = rare_counts.groupBy("row").agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
        log_count_sum = F.col("count_logs") + F.coalesce("rare_logs", F.lit(0.0))
        smoothed_total = model.lexicon.tokens + model.lexicon.distinct_tokens + 1
        scores = partial_scores.join(rare_totals, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(model.lexicon.tokens).cast("long").alias("train_tokens"),
            (log_count_sum - F.col("n_tokens") * math.log10(smoothed_total)).alias(
                "base_score"
            ),
            (log_count_sum + F.col("network_logs")).alias("score"),
        )
        return materialize(scores)


def _encode_symbols(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(tuple(lexicon))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*broadcast_lexicon.value)
        for batch in split_batches(batches, BATCH_BYTES):
            words, offsets = split_lowercase_words(batch["text"])
            symbols, offsets = lexicon.symbols(words, lexicon.places(words), offsets)
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "symbols": ragged_to_binary_array(
                        symbols, symbols.itemsize * offsets
                    ),
                }
            )

    return texts.mapInArrow(encode, "draw long, symbols binary")


def _train_and_average(
    network: Weights, encoded: DataFrame, learning_rate: float
) -> Weights:
    """Train one network replica per task and average the replicas, weighted by the number of symbols processed."""

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = {name: value.copy() for name, value in network.items()}
        optimiser, num_symbols = Adam(replica), 0
        for batch in split_batches(batches, BATCH_BYTES, "symbols"):
            symbols = to_ragged_bytes(batch["symbols"])[0].view(np.uint16)
            train(replica, optimiser, symbols, learning_rate)
            num_symbols += len(symbols)
        if num_symbols:
            flat_weights = np.concatenate(
                [value.ravel() for value in replica.values()], dtype=np.float64
            )
            indices = np.arange(len(flat_weights))
            yield pa.record_batch(
                {
                    "place": indices,
                    "value": flat_weights,
                    "read": np.full_like(indices, num_symbols),
                }
            )

    replicas = encoded.mapInArrow(train_replica, "place long, value double, read long")
    weighted_mean = F.sum(F.col("value") * F.col("read")) / F.sum("read")
    avg_weights = (
        replicas.groupBy("place")
        .agg(weighted_mean.alias("value"))
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
    if not len(avg_weights):
        return network
    parts = np.split(
        avg_weights.astype(np.float32),
        np.cumsum([value.size for value in network.values()])[:-1],
    )
    return {
        name: part.reshape(value.shape)
        for (name, value), part in zip(network.items(), parts, strict=True)
    }


def _score_with_lexicon(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores for each text, excluding the counts of words outside the lexicon (`unlisted`).

    A token's probability is P(symbol) / mass(symbol) * (count + 1). `network_logs` sums the log10 of the ratio, and
    `count_logs` sums log10(count + 1) for the tokens in the lexicon.
    """
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(tuple(model.lexicon))
    network = model.network

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*broadcast_lexicon.value)
        log_counts = np.log10(np.append(lexicon.counts, 0) + 1)
        log_masses = np.log10(np.maximum(lexicon.masses, 1))
        for batch in split_batches(batches, BATCH_BYTES):
            words, word_offsets = split_lowercase_words(batch["text"])
            word_indices = lexicon.places(words)
            symbols, offsets = lexicon.symbols(words, word_indices, word_offsets)
            unlisted_positions = np.flatnonzero(word_indices == len(lexicon.words))
            unlisted_offsets = np.searchsorted(unlisted_positions, word_offsets)
            symbol_log_probs = log_likelihoods(network, symbols, offsets) / math.log(10)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(word_offsets)
                - np.diff(unlisted_offsets)
                + (lexicon.tokens > 0),
                "count_logs": row_sums(log_counts[word_indices], word_offsets)
                + log_masses[END],
                "network_logs": symbol_log_probs
                - row_sums(log_masses[symbols], offsets),
                "unlisted": ragged_to_list_array(
                    words.take(unlisted_positions), unlisted_offsets
                ),
            }
            yield pa.record_batch(columns)

    totals_schema = (
        "n_tokens long, n_known long, count_logs double, network_logs double"
    )
    return texts.mapInArrow(
        score,
        f"{texts.select('doc_id').schema.toDDL()}, {totals_schema}, unlisted array<string>",
    )
