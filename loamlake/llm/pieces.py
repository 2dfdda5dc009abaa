"""Encode texts into SentencePiece ids with source byte offsets, and decode ids back to text.

Normalisation happens here so that the alignment to the source can be tracked. The sentencepiece library runs with its
own normalisation disabled and only tokenises the result. Piece widths are then mapped through the alignment to source
byte offsets. Encoding and decoding both run in the scan stage, without a shuffle.
"""

import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loamlake.llm.arrays import (
    ragged_to_binary_array,
    ragged_to_list_array,
    sizes_to_offsets,
    split_batches,
)
from loamlake.llm.documents import text_or_empty
from loamlake.llm.normalizer import SPACE_MARK, Normalizer
from loamlake.llm.piece_model import parse_model, with_normalizer

_BATCH_BYTES = 3 << 19
_DECODE_BATCH_ROWS = 256
_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"


def load_model(name: str, folder: str | None = None) -> bytes:
    """Read a model file from `folder`, which defaults to `TOKENIZER_DIR`. Executors do not need access to it."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode(
    documents: DataFrame,
    model: bytes,
    keep_cols: tuple[str, ...] = ("doc_id",),
    decoded: bool = False,
) -> DataFrame:
    """Tokenise each document, including duplicates, and return `keep_cols` followed by `ids`, `starts` and `ends`.

    The ids match the sentencepiece library's output for the whole text, without BOS or EOS ids. Piece `i` covers the
    UTF-8 bytes of the text from `starts[i]` up to `ends[i]`; if one character produces several pieces, the last one
    covers it. If `decoded` is set, an extra column holds the decoded text. Null or empty text produces no pieces, and
    invalid bytes are replaced with U+FFFD. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, _BATCH_BYTES):
            encoder = encoder or Encoder(broadcast_model.value)
            columns = encoder.encode(batch["text"].to_pylist())
            if decoded:
                columns["decoded"] = _decode_ids(encoder.processor, columns["ids"])
            yield pa.record_batch({name: batch[name] for name in keep_cols} | columns)

    texts = documents.select(
        *keep_cols, F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    )
    schema = f"{texts.drop('text').schema.toDDL()}, {_ENCODED_SCHEMA}" + (
        ", decoded string" if decoded else ""
    )
    return texts.mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode `ids` into a new or replaced `decoded` column. Null ids are skipped; null arrays give empty strings."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        return (_decode_ids(processor, ids) for ids in batches)

    return encoded.withColumn(
        "decoded",
        decode_batches(
            F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
        ),
    )


class Encoder:
    """Encodes batches of texts for one model."""

    def __init__(self, model_proto: bytes) -> None:
        model = parse_model(model_proto)
        self.processor = SentencePieceProcessor(model_proto=model_proto)
        self._normalizer = Normalizer(model)
        self._cutter = SentencePieceProcessor(
            model_proto=with_normalizer(model_proto, b"", False, False)
        )
        self._widths = np.array(model.widths, np.int32)
        self._covers_every_byte = model.has_byte_pieces
        # If no BPE merge can cross a word boundary, each distinct word in a batch is tokenised only once.
        crosses_words = any(
            re.search("[^▁]▁", piece.decode()) for piece in model.pieces
        )
        self._cuts_by_word = (
            model.is_bpe and model.has_byte_pieces and not crosses_words
        )

    def encode(self, texts: list[bytes]) -> dict[str, pa.Array]:
        """Return the `ids`, `starts` and `ends` columns for a non-empty batch of texts."""
        normalized, alignments = zip(
            *map(self._normalizer.normalize, texts), strict=True
        )
        text_bounds = sizes_to_offsets([len(text) for text in normalized])
        ids, widths = self._cut(b"".join(normalized), text_bounds)
        piece_bounds = sizes_to_offsets(widths)
        offsets = np.searchsorted(piece_bounds, text_bounds)
        # Each alignment has one more entry than its normalised text has bytes.
        start_idx = piece_bounds[:-1] + np.repeat(
            np.arange(len(texts)), np.diff(offsets)
        )
        alignments = np.concatenate(alignments)
        columns = {
            "ids": ids,
            "starts": alignments[start_idx],
            "ends": alignments[start_idx + widths],
        }
        return {
            name: ragged_to_list_array(values, offsets)
            for name, values in columns.items()
        }

    def _cut(
        self, normalized: bytes, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise concatenated texts and return the id and byte width of each piece."""
        if self._cuts_by_word:
            bounds = np.sort(
                np.concatenate([bounds, _word_starts(normalized)]), kind="stable"
            )
        segments = ragged_to_binary_array(normalized, bounds).dictionary_encode()
        distinct_segments = (
            segments.dictionary.cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

        def flatten_in_text_order(per_segment: list[list[int]]) -> np.ndarray:
            return (
                pa.array(per_segment, pa.list_(pa.int32()))
                .take(segments.indices)
                .flatten()
                .to_numpy()
            )

        ids = flatten_in_text_order(
            self._cutter.encode(distinct_segments, num_threads=1)
        )
        if self._covers_every_byte:
            return ids, self._widths[ids]
        surface_forms = self._cutter.encode(
            distinct_segments, out_type=str, num_threads=1
        )
        return ids, flatten_in_text_order(
            [[len(piece.encode()) for piece in segment] for segment in surface_forms]
        )


def _word_starts(normalized: bytes) -> np.ndarray:
    """Return the start offset of each run of space markers."""
    data = np.frombuffer(normalized, np.uint8)
    positions = np.flatnonzero(data[:-2] == SPACE_MARK[0])
    positions = positions[
        (data[positions + 1] == SPACE_MARK[1]) & (data[positions + 2] == SPACE_MARK[2])
    ]
    return positions[np.diff(positions, prepend=positions[:1]) != len(SPACE_MARK)]


def _decode_ids(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten().to_numpy()
    offsets = sizes_to_offsets(pc.list_value_length(ids).to_numpy())
    texts = []
    for batch_start in range(0, len(ids), _DECODE_BATCH_ROWS):
        bounds = pairwise(offsets[batch_start : batch_start + _DECODE_BATCH_ROWS + 1])
        texts += processor.decode(
            [flat_ids[start:stop].tolist() for start, stop in bounds], num_threads=1
        )
    return pa.array(texts, pa.string())
