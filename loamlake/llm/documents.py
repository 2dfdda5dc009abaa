"""Document helpers shared by all operators: text access, word counts, fold assignment and filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlake.operators.frames import as_key_filter, join_matching_nulls

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Composite key that distinguishes rows even when an id is null or shared by different texts.
ROW_KEY = ("doc_id", "text_hash")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def text_hash() -> Column:
    """Return a 64-bit hash of the text."""
    return F.xxhash64(text_or_empty())


def word_count() -> Column:
    """Count the words in the text, splitting on ASCII whitespace only."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def filter_by_verdicts(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the documents marked as kept in `verdicts` (`doc_id`, `text_hash`, `kept`), preserving all columns.

    Rows with the same id and text are indistinguishable: if their verdicts conflict, exactly one is kept. Texts are
    shuffled only if there are too many dropped keys to broadcast.
    """
    verdicts_by_key = verdicts.groupBy(*ROW_KEY).agg(
        F.every("kept").alias("all_stay"), F.some("kept").alias("one_stays")
    )
    keys_with_drops = as_key_filter(
        verdicts_by_key.filter(~F.col("all_stay")).drop("all_stay")
    )
    keyed_docs = documents.select(
        "doc_id", text_hash().alias("text_hash"), F.struct("*").alias("document")
    )
    retained_docs = join_matching_nulls(
        keyed_docs, keys_with_drops, ROW_KEY, "left_anti"
    )
    duplicate_keys = keys_with_drops.filter("one_stays")
    if not duplicate_keys.isEmpty():
        retained_docs = retained_docs.union(
            join_matching_nulls(
                keyed_docs, duplicate_keys, ROW_KEY, "left_semi"
            ).dropDuplicates(list(ROW_KEY))
        )
    return retained_docs.select("document.*")
