"""Count the words in a corpus and encode them as symbols for the recurrent network.

The most frequent words each have a dedicated symbol. All other words, seen or unseen, are hashed by prefix into shared
out-of-vocabulary (OOV) buckets. A bucket's probability is split among its words in proportion to count + 1.
"""

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlake.llm.arrays import to_ragged_bytes, split_lowercase_words, split_batches
from loamlake.llm.recurrent_network import END, SYMBOLS

# Sentinel for the end-of-text token. It cannot collide with a real word.
END_WORD = ""
BATCH_BYTES = 8 << 20
_OOV_BUCKETS = 251
_FIRST_OOV_SYMBOL = SYMBOLS - _OOV_BUCKETS


class Lexicon(NamedTuple):
    """The size-limited subset of word counts that is broadcast to every task."""

    # Sorted by descending frequency. The top words have dedicated symbols, numbered from 1.
    words: pa.Array
    counts: np.ndarray
    # Per symbol, the sum of count + 1 over its words. Each OOV bucket adds 1 to account for unseen words.
    masses: np.ndarray
    tokens: int
    distinct_tokens: int

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or the lexicon size if the word is missing."""
        return (
            pc.index_in(words, value_set=self.words.cast(words.type))
            .fill_null(len(self.words))
            .to_numpy()
        )

    def symbols(
        self, words: pa.Array, word_indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a ragged array of words as symbols and offsets, appending `END` to each text."""
        has_dedicated_symbol = word_indices < min(
            len(self.words), _FIRST_OOV_SYMBOL - 1
        )
        symbols = np.where(
            has_dedicated_symbol,
            word_indices + 1,
            _FIRST_OOV_SYMBOL + _oov_bucket_array(words),
        ).astype(np.uint16)
        return np.insert(symbols, offsets[1:], END), offsets + np.arange(len(offsets))


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return the `count` of each distinct `word` in the `text` column, including one `END_WORD` per text."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            word_counts = pa.record_batch(
                split_lowercase_words(batch["text"])[0].value_counts().flatten(),
                ["word", "count"],
            )
            yield word_counts
            yield pa.record_batch([[END_WORD], [len(batch)]], schema=word_counts.schema)

    return (
        texts.mapInArrow(count_partition, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def build_lexicon(counts: DataFrame, max_bytes: int) -> Lexicon:
    """Collect the most frequent words that fit in `max_bytes`, and aggregate the rest by OOV bucket."""
    word_counts = counts.filter(F.col("word") != END_WORD)
    top_entries = word_counts.filter(
        F.col("count") > _find_count_threshold(word_counts, max_bytes)
    ).toArrow()
    top_entries = top_entries.sort_by([("count", "descending"), ("word", "ascending")])
    top_words = top_entries["word"].combine_chunks()
    top_counts = top_entries["count"].to_numpy()

    symbol = F.when(F.col("word") == END_WORD, END).otherwise(
        _FIRST_OOV_SYMBOL + _oov_bucket_column(F.col("word"))
    )
    totals = counts.groupBy(symbol).agg(F.sum("count"), F.count("*")).collect()
    masses = np.zeros(SYMBOLS)
    masses[END], masses[_FIRST_OOV_SYMBOL:] = 1, 1
    for symbol_id, num_tokens, num_distinct in totals:
        masses[symbol_id] += num_tokens + (0 if symbol_id == END else num_distinct)
    dedicated_masses = top_counts[: _FIRST_OOV_SYMBOL - 1] + 1
    masses[1 : 1 + len(dedicated_masses)] = dedicated_masses
    masses[_FIRST_OOV_SYMBOL:] -= np.bincount(
        _oov_bucket_array(top_words[: len(dedicated_masses)]),
        dedicated_masses,
        _OOV_BUCKETS,
    )
    return Lexicon(
        top_words,
        top_counts,
        masses,
        sum(row[1] for row in totals),
        sum(row[2] for row in totals),
    )


def _find_count_threshold(word_counts: DataFrame, max_bytes: int) -> int:
    """Find the count cutoff for `max_bytes` from a log-scale histogram (8 bins per doubling, about 500 at most)."""
    bins = word_counts.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.max("count"), F.sum(F.octet_length("word") + 12)
    )
    bins = sorted(bins.collect(), reverse=True)
    cumulative_bytes = accumulate(size for _, _, size in bins)
    return next(
        (
            count
            for (_, count, _), size in zip(bins, cumulative_bytes, strict=True)
            if size > max_bytes
        ),
        0,
    )


def _oov_bucket_column(word: Column) -> Column:
    """Return a word's OOV bucket: its first two bytes as an integer, modulo `_OOV_BUCKETS`."""
    return (
        F.conv(F.hex(F.substring(word.cast("binary"), 1, 2)), 16, 10).try_cast("int")
        % _OOV_BUCKETS
    )


def _oov_bucket_array(words: pa.Array) -> np.ndarray:
    """Compute the same buckets as `_oov_bucket_column` for an Arrow array."""
    if not len(words):
        return np.zeros(0, np.uint16)
    data, offsets = to_ragged_bytes(words)
    first_byte = data.take(offsets[:-1]).astype(np.uint16)
    second_byte = data.take(offsets[:-1] + 1, mode="clip")
    return (
        np.where(np.diff(offsets) > 1, first_byte << 8 | second_byte, first_byte)
        % _OOV_BUCKETS
    )
