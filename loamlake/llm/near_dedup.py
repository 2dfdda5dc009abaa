"""Cluster near duplicates, using Order MinHash for candidate buckets and banded alignment to verify matches.

Candidate pairs are never materialized. Texts are compared in blocks of bounded size, and each block emits only the
edges that merge separate classes.

1. Collapse exact duplicates into one node, and skip nodes that share no bucket.
2. Shuffle each remaining text to its `home` group, keyed by the smallest node in its buckets. Most classes are resolved
   there. An oversized group is split into blocks by two independent hashes, and its most representative text is
   replicated to every block of one split. This connects a large class in linear time.
3. A bucket is open (unresolved) if it contains several classes that have not all been compared. Blocks of its smaller
   classes are then compared with all its other blocks, so no edge is missed. Texts in oversized buckets are first
   rebucketed by their rarest shingles (prefix filtering). Similar texts must share one of those, while texts that only
   share a common passage are separated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamlake.llm.alignment import merge_similar_classes
from loamlake.llm.arrays import matrix_to_list_array, split_batches
from loamlake.llm.components import connected_components
from loamlake.llm.documents import filter_by_verdicts, text_hash, text_or_empty
from loamlake.llm.order_minhash import (
    hash_labelled_shingles,
    hash_shingles,
    sketch_keys,
    with_occurrence_labels,
)
from loamlake.operators.frames import as_key_filter
from loamlake.session import materialize
from loamlake.sources.scratch import Stored, scratch_tables

# Two independent 64-bit hashes identify a text.
_FINGERPRINT_COLUMNS = ["text_hash", "text_check"]
_MEMBER_COLUMNS = ["bucket", "node", "shingles", "label", "met_at"]
_BATCH_BYTES = 1 << 19
# Every text counts as at least this many shingles, which bounds the number of texts in a block.
_MIN_WEIGHT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity `s` collides on a given sketch with a probability of about `s ** samples`. With the defaults,
    fewer than one in 100,000 pairs at the threshold are missed. Edits within repeated passages raise this false
    negative rate, because they shift the occurrence labels that the sketches use. `block_shingles` bounds memory per
    task and does not affect the results.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    samples: int = 3
    sketches: int = 18
    block_shingles: int = 250_000


def find_near_duplicate_classes(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `class_id`, `class_size`, `kept` and `text_hash`.

    A class is a connected component of the similarity graph. `class_id` is its smallest id, and exactly one row with
    that id is marked `kept`, even if rows are duplicated. Null ids sort last. Full texts are compared by their words,
    with ASCII letters lowercased. A text shorter than one shingle matches only texts with the same words, and all null,
    empty and blank texts form one class. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        "doc_id",
        text_hash().alias("text_hash"),
        F.xxhash64(F.lit(1), text_or_empty()).alias("text_check"),
        text_or_empty().alias("text"),
    )
    with scratch_tables(documents.sparkSession, "near-duplicates") as store:
        rows = store(
            _compute_sketches(texts, config).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        sketch_aggs = [F.first(name).alias(name) for name in ("shingles", "buckets")]
        by_fingerprint = rows.groupBy(*_FINGERPRINT_COLUMNS)
        nodes = store(
            by_fingerprint.agg(
                F.min("row").alias("node"), F.count("*").alias("copies"), *sketch_aggs
            )
        )
        classes = _NearDuplicateSearch(config, store).classes(nodes, texts)
        labels = nodes.join(classes, "node", "left").select(
            *_FINGERPRINT_COLUMNS, F.coalesce("label", "node").alias("label")
        )
        labelled = store(
            rows.join(labels, _FINGERPRINT_COLUMNS).select(
                "doc_id", "text_hash", "row", "label"
            )
        )
        precedence = F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "row")
        class_stats = labelled.groupBy("label").agg(
            F.min("doc_id").alias("class_id"),
            F.count("*").alias("class_size"),
            F.min_by("row", precedence).alias("kept_row"),
        )
        verdicts = labelled.join(store(class_stats), "label").withColumn(
            "kept", F.col("row") == F.col("kept_row")
        )
        return materialize(
            verdicts.select("doc_id", "class_id", "class_size", "kept", "text_hash")
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per near-duplicate class, preserving all columns."""
    return filter_by_verdicts(documents, find_near_duplicate_classes(documents, config))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace `text` with its shingle count (`shingles`) and LSH bucket keys (`buckets`)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            shingles, offsets = hash_labelled_shingles(
                batch["text"], config.shingle_words
            )
            buckets = matrix_to_list_array(
                sketch_keys(shingles, offsets, config.sketches, config.samples)
            )
            with_counts = batch.drop_columns("text").append_column(
                "shingles", pa.array(np.diff(offsets))
            )
            yield with_counts.append_column("buckets", buckets)

    return texts.mapInArrow(
        sketch_batches,
        f"{texts.drop('text').schema.toDDL()}, shingles long, buckets array<long>",
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Clusters sketched nodes into classes. Each class is identified by a `label`, which is one of its node ids."""

    likeness: SimilarityConfig
    stored: Stored

    def classes(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the class `label` of each `node` that shares a bucket with another."""
        members = self._members_of_shared_buckets(nodes)
        candidates = self._texts_with_homes(members, nodes, texts)
        singletons = candidates.withColumn("label", F.col("node"))
        merges = self._verified(
            singletons.withColumn("meeting", F.explode(_local_comparison_groups()))
        )

        # Texts have already been compared if they shared a `home` group that was not split into blocks.
        compared_in = (
            F.when(F.col("blocks") > 1, F.bitwise_not("node"))
            .otherwise(F.col("home"))
            .alias("met_at")
        )
        classes = self.stored(
            _apply_label_merges(singletons.select("node", "label", compared_in), merges)
        )
        assignments = self._seats_in_open_buckets(
            members.join(classes, "node"), candidates.select("node", "text")
        )
        return _apply_label_merges(
            classes.select("node", "label"), self._verified(assignments)
        )

    def _members_of_shared_buckets(self, nodes: DataFrame) -> DataFrame:
        members = nodes.select(
            "node", "shingles", "copies", F.explode("buckets").alias("bucket")
        )
        buckets = members.groupBy("bucket").agg(
            F.min("node").alias("smallest"), F.count("*").alias("nodes")
        )
        return self.stored(
            members.join(self.stored(buckets.filter(F.col("nodes") > 1)), "bucket")
        )

    def _texts_with_homes(
        self, members: DataFrame, nodes: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return one row per node in `members`, with its `text`, `home` group, and that group's `blocks` and `centre`."""
        node_groups = members.groupBy("node", "shingles", "copies")
        node_groups = self.stored(
            node_groups.agg(
                F.min("smallest").alias("home"), F.sum("nodes").alias("company")
            )
        )
        centre = F.max_by("node", F.struct("company", "copies")).alias("centre")
        sizes = self.stored(
            node_groups.groupBy("home").agg(
                self._blocks_for(_total_weight()).alias("blocks"), centre
            )
        )
        lookup = (
            node_groups.select("node", "home")
            .join(sizes, "home")
            .join(nodes.select("node", *_FINGERPRINT_COLUMNS), "node")
        )
        matched = texts.join(as_key_filter(lookup), _FINGERPRINT_COLUMNS).select(
            "node", "home", "blocks", "centre", "text"
        )
        return self.stored(matched.dropDuplicates(["node"]))

    def _seats_in_open_buckets(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Replicate each text in an unresolved bucket once per block pair (`meeting`) that it is compared in."""
        members = self._in_open_buckets(members)
        minor_blocks = F.col("minor_blocks")
        total_blocks = F.col("minor_blocks") + F.col("major_blocks")
        oversized = members.filter(total_blocks > 2)
        if not oversized.isEmpty():
            within_limit = members.filter(total_blocks <= 2).select(*_MEMBER_COLUMNS)
            members = self._in_open_buckets(
                within_limit.union(self._by_rare_shingles(oversized, texts))
            )

        in_major = F.col("label") == F.col("major_label")
        own_block = F.when(
            in_major, minor_blocks + _block_id(F.col("major_blocks"))
        ).otherwise(_block_id(minor_blocks))
        other_blocks = F.sequence(
            F.lit(0), F.when(in_major, minor_blocks).otherwise(total_blocks) - 1
        )
        assignments = members.select(
            "node",
            "label",
            "bucket",
            own_block.alias("own"),
            F.explode(other_blocks).alias("other"),
        )
        group_key = F.xxhash64(
            "bucket", F.least("own", "other"), F.greatest("own", "other")
        ).alias("meeting")
        return (
            assignments.filter(F.col("own") != F.col("other"))
            .select("node", "label", group_key)
            .join(texts, "node")
        )

    def _in_open_buckets(self, members: DataFrame) -> DataFrame:
        """Return the members of unresolved buckets, deduplicating buckets with identical members.

        Each row includes the label and block count of its bucket's largest class, and the block count of the rest.
        """
        members = self.stored(members.select(*_MEMBER_COLUMNS))
        class_stats = members.groupBy("bucket", "label").agg(
            _total_weight().alias("weight"),
            F.min("shingles").alias("shortest"),
            F.min("met_at").alias("first_place"),
            F.max("met_at").alias("last_place"),
            F.bit_xor(F.xxhash64("node")).alias("roll"),
        )
        bucket_stats = class_stats.groupBy("bucket").agg(
            F.max_by("label", "weight").alias("major_label"),
            self._blocks_for(F.max("weight")).alias("major_blocks"),
            self._blocks_for(F.sum("weight") - F.max("weight")).alias("minor_blocks"),
            F.min("shortest").alias("shortest"),
            (F.min("first_place") == F.max("last_place")).alias("all_met"),
            F.bit_xor("roll").alias("roll"),
        )
        unresolved = bucket_stats.filter(
            (F.col("minor_blocks") > 0) & ~F.col("all_met")
        ).dropDuplicates(["roll"])
        return self.stored(
            members.join(self.stored(unresolved.drop("all_met", "roll")), "bucket")
        )

    def _by_rare_shingles(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Rebucket texts by their rarest shingles, using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

        If two texts match, their rarest shared shingle precedes all their other shared shingles in frequency order.
        A text with too many shingles unique to its own class cannot match another class and is pruned before the lookup.
        """
        similarity = self.likeness.similarity
        size = F.col("shingles")
        min_overlap = (
            similarity * F.greatest(size, (size + F.min("shortest")) / (1 + similarity))
            - 1e-9
        )
        nodes = self.stored(
            members.groupBy(*_MEMBER_COLUMNS[1:]).agg(min_overlap.alias("needed"))
        )
        shingle_stats = self._shingles_of(nodes, texts).groupBy("shingle")
        spans_classes = (F.min("label") < F.max("label")).alias("crosses")
        shingle_stats = self.stored(
            shingle_stats.agg(
                F.count("*").alias("holders"),
                F.min("node").alias("node"),
                spans_classes,
            )
        )

        exclusive_counts = (
            shingle_stats.filter(~F.col("crosses"))
            .groupBy("node")
            .agg(F.count("*").alias("private"))
        )
        candidates = nodes.join(exclusive_counts, "node", "left").fillna(0, ["private"])
        candidates = self.stored(
            candidates.filter(size - F.col("private") >= F.col("needed"))
        )
        shared = self._shingles_of(candidates, texts).join(
            shingle_stats.filter("crosses").drop("node"), "shingle"
        )
        matches_left = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
        )
        ranked = shared.select(
            "node", F.col("shingle").alias("bucket"), matches_left.alias("matches_left")
        )
        return (
            ranked.join(candidates, "node")
            .filter(F.col("matches_left") >= F.col("needed"))
            .select(*_MEMBER_COLUMNS)
        )

    def _shingles_of(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        shingle_words = self.likeness.shingle_words

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _BATCH_BYTES):
                shingles, offsets = hash_labelled_shingles(batch["text"], shingle_words)
                node_rows = batch.select(["node", "label"]).take(
                    np.repeat(np.arange(len(batch)), np.diff(offsets))
                )
                yield node_rows.append_column(
                    "shingle", pa.array(shingles.view(np.int64))
                )

        node_texts = nodes.select("node", "label").join(texts, "node")
        return node_texts.mapInArrow(
            explode_shingles, "node long, label long, shingle long"
        )

    def _verified(self, assignments: DataFrame) -> DataFrame:
        """Align the texts in each comparison group (`meeting`) and return the `component` of each matched label."""
        config = self.likeness

        def iter_shingled_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
            for batch in split_batches(batches, _BATCH_BYTES):
                shingles, offsets = hash_shingles(batch["text"], config.shingle_words)
                sequences = np.split(shingles, offsets[1:-1])
                labelled = np.split(
                    with_occurrence_labels(shingles, offsets), offsets[1:-1]
                )
                keys = batch["meeting"].to_pylist(), batch["label"].to_pylist()
                yield from zip(*keys, sequences, labelled, strict=True)

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, group_rows in groupby(
                iter_shingled_rows(batches), key=itemgetter(0)
            ):
                _, labels, sequences, labelled = zip(*group_rows, strict=True)
                if edges := list(
                    merge_similar_classes(
                        labels, sequences, labelled, config.similarity
                    )
                ):
                    yield pa.record_batch(
                        list(np.array(edges).T), names=["label", "other"]
                    )

        groups = (
            assignments.select("meeting", "label", "text")
            .repartition("meeting")
            .sortWithinPartitions("meeting")
        )
        return connected_components(
            groups.mapInArrow(find_edges, "label long, other long"), self.stored
        )

    def _blocks_for(self, weight: Column) -> Column:
        return F.ceil(weight / self.likeness.block_shingles)


def _total_weight() -> Column:
    return F.sum(F.greatest("shingles", F.lit(_MIN_WEIGHT)))


def _block_id(num_blocks: Column, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "node"), num_blocks)


def _local_comparison_groups() -> Column:
    def group_key(salt: int, block: Column) -> Column:
        return F.xxhash64("home", F.lit(salt), block)

    num_blocks = F.col("blocks")
    all_block_keys = F.transform(
        F.sequence(F.lit(0), num_blocks - 1), lambda block: group_key(0, block)
    )
    salted_keys = F.array(
        *(group_key(salt, _block_id(num_blocks, salt)) for salt in (0, 1))
    )
    is_centre = F.col("node") == F.col("centre")
    return (
        F.when(num_blocks == 1, F.array("home"))
        .when(is_centre, all_block_keys)
        .otherwise(salted_keys)
    )


def _apply_label_merges(classes: DataFrame, merges: DataFrame) -> DataFrame:
    merged = classes.join(merges.toDF("label", "component"), "label", "left")
    return merged.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )
