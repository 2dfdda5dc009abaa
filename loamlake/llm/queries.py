"""Queries that run each corpus operator with its production settings over a full snapshot table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlake.llm import pieces
from loamlake.llm.documents import in_fold
from loamlake.llm.exact_dedup import find_exact_duplicate_groups
from loamlake.llm.extraction import extract_main_text
from loamlake.llm.language_model import score_likelihood, train_language_model
from loamlake.llm.learning import Weights
from loamlake.llm.licenses import scan_licenses
from loamlake.llm.mixing import assign_schedules_round_robin, plan_mix
from loamlake.llm.near_dedup import find_near_duplicate_classes
from loamlake.llm.neighbours import build_index, search_index
from loamlake.llm.quality import fit_quality_model, score_quality
from loamlake.llm.url_filter import ALLOW, BLOCK, evaluate_url_rules

QUERY_SPACING = 20
NEIGHBOURS = 20
HELD_OUT_FOLD = 2
QUALITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
PIECE_MODEL = "piece_bpe_32k.model"

# Source weights at the start, middle and end of training. They average 5, 2 and 1: high weights decay, low ones grow.
CURRICULUM = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))
MIX_BUDGET = 1.5
MAX_REPEATS = 2

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a snapshot table: `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_snapshot_quality_model(documents: DataFrame, folder: str) -> Weights:
    """Fit the quality classifier on `documents` using the snapshot's labels, excluding the held-out fold."""
    labels = read_table(documents.sparkSession, folder, "labels")
    return fit_quality_model(
        documents, labels.filter(~in_fold(HELD_OUT_FOLD, QUALITY_FOLDS))
    )


def with_piece_digests(encoded: DataFrame) -> DataFrame:
    """Add `n_tokens` and SHA-256 digests of the ids and the decoded text, for comparing encodings."""
    return encoded.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), ","), 256
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return search_index(
        build_index(embeddings),
        embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0),
        NEIGHBOURS,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out of training."""
    documents = read_table(spark, folder, "documents")
    scores = score_quality(documents, fit_snapshot_quality_model(documents, folder))
    return scores.select(
        "doc_id",
        in_fold(HELD_OUT_FOLD, QUALITY_FOLDS).alias("held_out"),
        "score",
        "predicted",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, choosing the largest id as the one to keep."""
    return find_exact_duplicate_groups(
        read_table(spark, folder, "documents"), keep="largest"
    ).drop("text_hash")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how many words to sample from each document, and when, for a curriculum 1.5 times the corpus size."""
    documents = read_table(spark, folder, "documents")
    return plan_mix(
        documents,
        assign_schedules_round_robin(documents, CURRICULUM),
        MIX_BUDGET,
        MAX_REPEATS,
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with a five-word shingle similarity of at least 0.8."""
    return find_near_duplicate_classes(read_table(spark, folder, "documents")).drop(
        "text_hash"
    )


def piece_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its ids and decoded text, and number of source bytes spanned."""
    model = pieces.load_model(PIECE_MODEL, tokenizer_folder)
    encoded = with_piece_digests(
        pieces.encode(read_table(spark, folder, "documents"), model, decoded=True)
    )
    span_length = F.coalesce(
        F.try_element_at("ends", F.lit(-1)) - F.get("starts", 0), F.lit(0)
    ).cast("long")
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        span_length.alias("spanned_bytes"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed or blocked, based on its URL and its aliases."""
    rule_structs = (F.struct(*map(F.lit, rule)) for rule in URL_RULES)
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rule_structs)))
        .toDF("verdict", "host", "path")
    )
    return evaluate_url_rules(read_table(spark, folder, "pages"), rules)


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log-likelihood under recurrent and unigram models trained on six of seven folds."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(HELD_OUT_FOLD, LANGUAGE_MODEL_FOLDS)
    scores = score_likelihood(
        documents, train_language_model(documents.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, folder, "pages"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences in each document, with the location and quality of each match."""
    return scan_licenses(read_table(spark, folder, "documents"))
