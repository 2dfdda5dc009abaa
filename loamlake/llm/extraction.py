"""Extract the main text of web pages with one inferred wrapper per host.

Each wrapper is inferred from all pages of its host without shuffling the pages. Scan tasks pre-aggregate pages with
the same host and structure. The resulting expressions are aligned in a fixed order, first within each host's salt
buckets and then across buckets, which mitigates host skew and keeps the result independent of partitioning.
A wrapper retains every term of every page, so it grows with the number of distinct page structures on its host.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlake.llm.arrays import split_batches
from loamlake.llm.article import main_text
from loamlake.llm.documents import text_or_empty
from loamlake.llm.markup import tokenize
from loamlake.llm.urls import extract_host
from loamlake.llm.wrappers import (
    Term,
    build_page_expression,
    from_json,
    generalise,
    to_json,
)
from loamlake.session import materialize, shuffle_partitions

MAX_BROADCAST_BYTES = 32 << 20
# Larger wrappers are sent once per shard of their host's pages instead of once per page. The output is unaffected.
MAX_COPIED_BYTES = 64 << 10
_SALT_BUCKETS = 16
_BATCH_BYTES = 4 << 20
_MAX_BUFFERED_EXPRESSIONS = 1024
_EXPRESSIONS_SCHEMA = "host string, pattern string, wrapper string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per `host` in pages (`url`, `html`), with a readable `pattern` and an extraction `wrapper`."""
    expressions = (
        _with_hosts(pages)
        .filter(F.col("host") != "")
        .mapInArrow(_merge_pages, _EXPRESSIONS_SCHEMA)
    )
    partial_wrappers = _merge_expressions(
        expressions.withColumn(
            "lane", F.pmod(F.xxhash64("pattern"), F.lit(_SALT_BUCKETS))
        )
    )
    return materialize(
        _merge_expressions(partial_wrappers.withColumn("lane", F.lit(0)))
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return one row per page: `page_id`, `url`, the article `text` and its length `n_chars` in code points.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    HTML entities are decoded, whitespace within a block is collapsed, and blocks are separated by two line feeds.
    `wrappers` are inferred from `pages` by default. They are broadcast if small, and sort-merge joined otherwise.
    Pages of a host with a large wrapper are split into shards, and the wrapper is sent once per shard.

    Pages are never truncated, and null HTML yields empty text. Pages with no host or wrapper fall back to their own
    structure. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    wrappers = (infer_wrappers(pages) if wrappers is None else wrappers).select(
        "host", "wrapper"
    )
    is_large = F.octet_length("wrapper") > MAX_COPIED_BYTES
    lookup = wrappers.select(
        "host",
        is_large.alias("is_large"),
        F.when(~is_large, F.col("wrapper")).alias("wrapper"),
    )
    row_bytes = F.octet_length("host") + F.coalesce(F.octet_length("wrapper"), F.lit(0))
    lookup_bytes, has_large_wrappers = lookup.select(
        F.sum(row_bytes), F.max("is_large")
    ).first()
    lookup = (
        F.broadcast(lookup)
        if (lookup_bytes or 0) <= MAX_BROADCAST_BYTES
        else lookup.hint("merge")
    )
    joined = (
        _with_hosts(pages, "page_id", "url")
        .join(lookup, "host", "left")
        .fillna(False, ["is_large"])
    )
    schema = f"{joined.select('page_id', 'url').schema.toDDL()}, text string"
    texts = (
        joined.filter(~F.col("is_large"))
        .drop("host", "is_large")
        .mapInArrow(_extract_batches, schema)
    )
    if has_large_wrappers:
        shards = _shard_pages_by_host(
            joined.filter("is_large").drop("is_large"), wrappers.filter(is_large)
        )
        texts = texts.union(shards.mapInArrow(_extract_shards, schema))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _shard_pages_by_host(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Hash each host's pages into shards, each preceded by a header row with the wrapper and no HTML."""
    num_shards = F.lit(shuffle_partitions(pages.sparkSession))
    pages = pages.withColumn("share", F.pmod(F.xxhash64("page_id", "url"), num_shards))
    header_rows = (
        pages.select("host", "share").distinct().join(wrappers.hint("merge"), "host")
    )
    rows = pages.unionByName(header_rows, allowMissingColumns=True)
    return rows.repartition("host", "share").sortWithinPartitions(
        "host", "share", F.isnull("wrapper")
    )


def _with_hosts(pages: DataFrame, *keep: str) -> DataFrame:
    return pages.select(
        *keep,
        extract_host(F.col("url")).alias("host"),
        text_or_empty("html").cast("binary").alias("html"),
    )


def _decode_pages(batch: pa.RecordBatch) -> Iterator[str]:
    return (page.decode(errors="replace") for page in batch["html"].to_pylist())


def _merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: dict[tuple[str, str], Term] = {}
    for batch in split_batches(batches, _BATCH_BYTES, "html"):
        for host, page in zip(
            batch["host"].to_pylist(), _decode_pages(batch), strict=True
        ):
            expression = build_page_expression(tokenize(page))
            key = host, str(expression)
            buffer[key] = (
                generalise(buffer[key], expression) if key in buffer else expression
            )
        if len(buffer) >= _MAX_BUFFERED_EXPRESSIONS:
            yield from _to_record_batches(
                (*key, expression) for key, expression in buffer.items()
            )
            buffer.clear()
    yield from _to_record_batches(
        (*key, expression) for key, expression in buffer.items()
    )


def _merge_expressions(expressions: DataFrame) -> DataFrame:
    """Merge expressions into one per `host` and salt bucket (`lane`)."""

    def merge_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, str, Term]]:
        rows = (
            row
            for batch in split_batches(batches, _BATCH_BYTES, "wrapper")
            for row in batch.to_pylist()
        )
        for (host, _), bucket_rows in groupby(rows, key=itemgetter("host", "lane")):
            wrapper = build_page_expression([])
            for _, pattern_rows in groupby(bucket_rows, key=itemgetter("pattern")):
                wrapper = _extend_wrapper(
                    wrapper,
                    reduce(
                        generalise, (from_json(row["wrapper"]) for row in pattern_rows)
                    ),
                )
            yield host, str(wrapper), wrapper

    ordered = expressions.repartition("host", "lane").sortWithinPartitions(
        "host", "lane", "pattern"
    )
    return ordered.mapInArrow(
        lambda batches: _to_record_batches(merge_partition(batches)),
        _EXPRESSIONS_SCHEMA,
    )


def _extend_wrapper(wrapper: Term, expression: Term) -> Term:
    return generalise(wrapper, expression) if wrapper.inside else expression


def _to_record_batches(
    expressions: Iterable[tuple[str, str, Term]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        {"host": host, "pattern": pattern, "wrapper": to_json(term)}
        for host, pattern, term in expressions
    )
    while chunk := list(islice(rows, _MAX_BUFFERED_EXPRESSIONS)):
        yield pa.RecordBatch.from_pylist(chunk)


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parse_wrapper = lru_cache(maxsize=256)(from_json)
    for batch in split_batches(batches, _BATCH_BYTES, "html"):
        wrappers = (
            parse_wrapper(wrapper.as_py()) if wrapper.is_valid else None
            for wrapper in batch["wrapper"]
        )
        texts = pa.array(map(main_text, _decode_pages(batch), wrappers), pa.string())
        yield batch.select(["page_id", "url"]).append_column("text", texts)


def _extract_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parse_wrapper = lru_cache(maxsize=1)(from_json)
    wrapper = None
    for batch in split_batches(batches, _BATCH_BYTES, "html"):
        pages = batch.filter(batch["wrapper"].is_null())
        texts = []
        decoded_pages = _decode_pages(pages)
        for wrapper_json in batch["wrapper"]:
            if wrapper_json.is_valid:
                wrapper = parse_wrapper(wrapper_json.as_py())
            else:
                texts.append(main_text(next(decoded_pages), wrapper))
        yield pages.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
