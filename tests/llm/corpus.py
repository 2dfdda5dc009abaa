"""Helpers for building small test corpora. All texts, addresses and labels are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGE_SCHEMA = "page_id long, url string, html string"
# Names that the operators use for output and intermediate columns.
CLASHING_NAMES = (
    "address",
    "bucket",
    "class_id",
    "document",
    "draw",
    "findings",
    "host",
    "ids",
    "kept",
    "label",
    "node",
    "owner",
    "path",
    "position",
    "quality",
    "rank",
    "row",
    "rows",
    "rule",
    "score",
    "shard",
    "size",
    "target",
    "text_hash",
    "vector",
    "verdict",
    "word",
    "wrapper",
)
_SYLLABLES = "ba ko ri tu men sal ve dor in as lé ßu".split()


def words(chance: random.Random, count: int) -> list[str]:
    """Generate `count` random words of one to four syllables."""
    return [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    """Generate a text of `count` random words."""
    return " ".join(words(chance, count))


def create_documents(
    spark: SparkSession, rows: Iterable[str | tuple | None]
) -> DataFrame:
    """Create documents from texts (assigned ids from 0) or from `(id, text[, source])` tuples."""
    records = [
        (*row, None)[:3] if isinstance(row, tuple) else (index, row, None)
        for index, row in enumerate(rows)
    ]
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, None, source, None) for doc_id, text, source in records],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns of an incompatible type whose names collide with those used by the operators."""
    return df.withColumns(
        {name: F.array(F.lit(name)) for name in (*CLASHING_NAMES, "odd.name")}
    )
