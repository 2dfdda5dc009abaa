"""Find exact duplicate texts by inserting their full bytes into Patricia tries.

Each scan task first deduplicates its own rows in a trie (a map-side combine), so even a text that makes up a third of
the corpus is shuffled only about once per task. The results are partitioned by length and content hash and merged in a
second trie, whose terminal nodes hold each text's `owner`, which identifies the document to keep. A trie that exceeds
its memory budget spills whole subtrees to shared storage. These are repartitioned according to their measured size.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import count, islice
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlake.llm.arrays import split_batches
from loamlake.llm.documents import filter_by_verdicts, text_hash, text_or_empty
from loamlake.llm.patricia import BYTES_PER_STRING, PatriciaTrie, Terminal
from loamlake.operators.frames import union_all
from loamlake.session import materialize, shuffle_partitions
from loamlake.sources.scratch import Stored, scratch_tables

TRIE_BYTES = 96 << 20
_BATCH_BYTES = 4 << 20
_TERMINALS_PER_BATCH = 1024
_REPEATS_PER_ARRAY = 1 << 16

_CLAIMS_SCHEMA = pa.schema(
    {"text": pa.binary(), "owner": pa.int64(), "rows": pa.int64()}
)
_OWNERS_SCHEMA = _CLAIMS_SCHEMA.append(pa.field("text_sha256", pa.string()))


def find_exact_duplicate_groups(
    documents: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    max_trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return one row per document: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash`.

    Texts are compared byte for byte regardless of length, with null treated as empty. Exactly one row per group is
    `kept`: the one with the smallest or largest id, depending on `keep`. Null ids rank last, and at most one of the
    rows with the same id and text is kept. Other columns are ignored, and empty input produces empty output.
    """
    transform_id = {"smallest": lambda column: column, "largest": F.bitwise_not}[keep]
    candidates = documents.select(
        text_or_empty().cast("binary").alias("text"),
        transform_id(F.col("doc_id").cast("long")).alias("owner"),
        F.lit(1).cast("long").alias("rows"),
    )
    digests = documents.select(
        "doc_id",
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
        text_hash().alias("text_hash"),
    )
    keep_id = transform_id(F.col("owner"))
    with scratch_tables(documents.sparkSession, "exact-duplicates") as checkpoint:
        owners = _resolve_owners(candidates, max_trie_bytes, checkpoint)
        doc_counts = checkpoint(
            digests.groupBy(*digests.columns).agg(F.count("*").alias("repeats"))
        )
        verdicts = _explode_counts(doc_counts.join(owners, "text_sha256")).select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.col("rows").alias("group_size"),
            (F.col("doc_id").eqNullSafe(keep_id) & (F.col("repeat") == 1)).alias(
                "kept"
            ),
            "text_sha256",
            "text_hash",
        )
        return materialize(verdicts)


def drop_exact_duplicates(
    documents: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return one document per distinct text, preserving all columns."""
    return filter_by_verdicts(documents, find_exact_duplicate_groups(documents, keep))


def _resolve_owners(
    candidates: DataFrame, max_trie_bytes: int, checkpoint: Stored
) -> DataFrame:
    """Return the `owner` and `rows` count of each distinct text, with `text_sha256` as the join key."""

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                (key, owner, row_count)
                for key, owner, row_count, _ in _merge_in_trie(batches, max_trie_bytes)
            ),
            _CLAIMS_SCHEMA,
        )

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            (
                (None, owner, row_count, hashlib.sha256(key).hexdigest())
                if is_complete
                else (key, owner, row_count, None)
            )
            for key, owner, row_count, is_complete in _merge_in_trie(
                batches, max_trie_bytes
            )
        )
        return _to_record_batches(results, _OWNERS_SCHEMA)

    candidates = candidates.mapInArrow(
        combine_partition, "text binary, owner long, rows long"
    )
    num_partitions = shuffle_partitions(candidates.sparkSession)
    resolved_dfs = []
    for iteration in count():
        repartitioned = candidates.repartition(
            num_partitions, F.length("text"), F.xxhash64(F.lit(iteration), "text")
        )
        results = checkpoint(
            repartitioned.mapInArrow(
                resolve_partition,
                "text binary, owner long, rows long, text_sha256 string",
            )
        )
        resolved_dfs.append(
            results.filter(F.col("text_sha256").isNotNull()).drop("text")
        )
        candidates = results.filter(F.col("text_sha256").isNull()).drop("text_sha256")
        spilled_bytes = candidates.select(
            F.sum(F.length("text") + BYTES_PER_STRING)
        ).first()[0]
        if not spilled_bytes:
            return union_all(resolved_dfs)
        num_partitions = math.ceil(2 * spilled_bytes / max_trie_bytes)


def _merge_in_trie(
    batches: Iterable[pa.RecordBatch], max_trie_bytes: int
) -> Iterator[Terminal]:
    trie = PatriciaTrie()
    for batch in split_batches(batches, _BATCH_BYTES):
        for row in zip(
            *(batch[name].to_pylist() for name in _CLAIMS_SCHEMA.names), strict=True
        ):
            trie.insert(*row)
        yield from trie.spill(max_trie_bytes)
    yield from trie.terminals()


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _TERMINALS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows, strict=True)], schema=schema
        )


def _explode_counts(df: DataFrame) -> DataFrame:
    """Expand each row into `repeats` numbered copies, exploding in two steps to limit array sizes."""
    chunk_start = F.explode(F.sequence(F.lit(1), "repeats", F.lit(_REPEATS_PER_ARRAY)))
    chunk_end = F.least(F.col("first") + (_REPEATS_PER_ARRAY - 1), "repeats")
    return df.withColumn("first", chunk_start).withColumn(
        "repeat", F.explode(F.sequence("first", chunk_end))
    )
