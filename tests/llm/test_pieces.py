"""Tests for token IDs and spans against SentencePiece. The malformed and mixed-script texts are synthetic."""

import hashlib

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from loamlake.llm import pieces, queries
from loamlake.llm.piece_model import parse_model, with_normalizer
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import create_documents, with_clashing_columns

FRAGMENTS = [" ", "  ", "the", "\n", "\t", "\0", "\x07", "▁", "<s>", "42"]
FRAGMENTS += ["e\u0301", "ﬁ", "Ａ", "ｶﾞ", "㍿", "\xa0", "¨", "𝄞"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.load_model(queries.PIECE_MODEL)


@pytest.fixture(
    scope="module", params=[None, ("nmt_nfkc", True, True), ("nfkc_cf", False, False)]
)
def encoder(request, model) -> pieces.Encoder:
    """Return an encoder for the model, unmodified or with one of two precompiled SentencePiece character maps."""
    if request.param:
        rule_name, *flags = request.param
        character_map = parse_model(
            SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
        ).character_map
        model = with_normalizer(model, character_map, *flags)
    return pieces.Encoder(model)


@settings(max_examples=300)
@example(texts=["", " ", "\x07", " \x07 a ▁ "])
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_ids_and_spans_match_sentencepiece(encoder, texts):
    actual = {
        name: column.to_pylist()
        for name, column in encoder.encode([text.encode() for text in texts]).items()
    }
    for text, ids, starts, ends in zip(texts, *actual.values(), strict=True):
        expected = encoder.processor.encode_as_offset_mapping(text)
        assert ids == expected["ids"]
        byte_spans = [
            tuple(len(text[:offset].encode()) for offset in span)
            for span in expected["offsets"]
        ]
        assert list(zip(starts, ends, strict=True)) == byte_spans


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "  two  spaces "),
        (3, "  two  spaces "),
        (None, "𝄞\0\r\n"),
    ]
    rows += [(4, "lengthy é " * 400_000)]
    encoded_df = pieces.encode(
        with_clashing_columns(create_documents(spark, rows)), model
    )
    decoded_df = pieces.decode(encoded_df, model).select(
        "doc_id", "decoded", F.try_element_at("ends", F.lit(-1))
    )
    assert_same_rows(
        decoded_df,
        [
            (doc_id, text or "", len((text or "").encode()) or None)
            for doc_id, text in rows
        ],
    )


def test_invalid_utf8_and_missing_ids(spark, model):
    malformed_df = create_documents(spark, [""]).withColumn(
        "text", F.lit(b"a\xffb").cast("string")
    )
    assert (
        pieces.encode(malformed_df, model, decoded=True).first().decoded == "a\ufffdb"
    )
    ids_df = create_df(spark, "ids array<long>", [(None,), ([],), ([None, 264],)])
    assert collect_rows(pieces.decode(ids_df, model).select("decoded")) == [
        ("",),
        ("",),
        ("a",),
    ]


def test_empty_input(spark, model):
    assert pieces.decode(
        pieces.encode(create_documents(spark, []), model), model
    ).isEmpty()


def test_query_digests_match_sentencepiece(spark, small_snapshot, model):
    processor = SentencePieceProcessor(model_proto=model)
    expected = []
    for row in pq.read_table(f"{small_snapshot}/documents.parquet").to_pylist():
        ids = processor.encode(row["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), processor.decode(ids))
        ]
        expected.append((row["doc_id"], len(ids), *digests, len(row["text"].encode())))
    assert_same_rows(queries.piece_digests(spark, small_snapshot), expected)
