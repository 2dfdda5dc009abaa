"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the output of the previous one. Stage outputs are checkpointed as Parquet on shared storage, so
losing an executor recomputes at most one stage. All stages but the last preserve their input columns. Null text is
treated as an empty string throughout, and empty input produces empty output.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamlake.llm import pieces, queries
from loamlake.llm.exact_dedup import drop_exact_duplicates
from loamlake.llm.mixing import assign_schedules_round_robin, mix_sources
from loamlake.llm.near_dedup import drop_near_duplicates
from loamlake.llm.quality import drop_low_quality
from loamlake.session import scratch_folder
from loamlake.sources.files import escape_glob
from loamlake.sources.scratch import scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`. Keep all if there are no labels."""
    return drop_low_quality(docs, queries.fit_snapshot_quality_model(docs, sf_dir))


def keep_one_of_each_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate cluster, keeping the row with the smallest id."""
    return drop_near_duplicates(docs)


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, in training order. Documents with no words are dropped."""
    return mix_sources(
        docs,
        assign_schedules_round_robin(docs, queries.CURRICULUM),
        queries.MIX_BUDGET,
        queries.MAX_REPEATS,
    )


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row of the mix, returning its token `ids` and hashes of the ids and the decoded text.

    Spark does not guarantee file read order, so sort by `mix_part` and `mix_row` to restore the training order.
    """
    positioned_docs = docs.select("doc_id", "text", *_file_position_columns(docs))
    model = pieces.load_model(queries.PIECE_MODEL)
    encoded = queries.with_piece_digests(
        pieces.encode(
            positioned_docs, model, ("doc_id", "mix_part", "mix_row"), decoded=True
        )
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
        "mix_part",
        "mix_row",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_of_each_text),
    ("near_dedup", keep_one_of_each_class),
    ("source_mixing", mix_by_curriculum),
    ("sentencepiece", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table of the snapshot in `sf_dir`.

    The result is written to `output_path`, which must not exist yet. It defaults to a shared scratch directory that
    is kept until the application exits. Intermediate outputs are cleaned up.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    output_path = output_path or scratch_folder(spark, "training-mix")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark, "corpus-stages") as checkpoint:
        for stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(escape_glob(output_path))


def _file_position_columns(docs: DataFrame) -> tuple[Column, Column]:
    """Return each row's Parquet part number and row index, or nulls for rows not read from a Parquet part file."""
    try:
        metadata = docs.metadataColumn("_metadata")
        part_number, row_index = (
            F.regexp_extract(metadata["file_name"], r"^part-(\d+)", 1),
            metadata["row_index"],
        )
        docs.select(part_number, row_index)
    except AnalysisException:
        part_number = row_index = F.lit(None)
    return part_number.try_cast("int").alias("mix_part"), row_index.cast("long").alias(
        "mix_row"
    )
