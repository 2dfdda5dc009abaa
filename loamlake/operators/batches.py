"""Conform both feeds to a common batch schema and validate which rows can be loaded as readings.

A batch has the flattened columns of a sensor document, with both timestamps still as strings, plus three more: `feed`,
`source_id` (the row's identifier within its feed) and `arrival` (the sort key).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loamlake.functions.numbers import parse_decimal
from loamlake.functions.text import first_name_of
from loamlake.functions.times import parse_sensor_time
from loamlake.operators.dimensions import BOTANISTS
from loamlake.schemas import MEASURES

LOADED = "loaded"
TIME_COLUMNS = ("recording_taken", "last_watered")


def extract_first_names(df: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Replace each array column of names with its first name, limited to the columns in `only` if given."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns(
        {
            name: first_name_of(F.col(name))
            for name in array_cols
            if only is None or name in only
        }
    )


def from_staged(staged: DataFrame) -> DataFrame:
    """Convert staged rows to the batch schema, using `staged_id` as the arrival order."""
    return extract_first_names(staged).withColumns(
        {
            "feed": F.lit("staged"),
            "source_id": F.col("staged_id"),
            "arrival": F.col("staged_id"),
            **_nullify_nan_measures(),
            **{
                coordinate: parse_decimal(F.col(coordinate))
                for coordinate in ("lat", "long")
            },
        }
    )


def from_documents(
    documents: DataFrame, arrival_cols: Sequence[str], feed: str
) -> DataFrame:
    """Convert API responses to the batch schema, using `arrival_cols` as the arrival order."""
    return documents.withColumns(
        {
            "feed": F.lit(feed),
            "source_id": F.col("response_id"),
            "arrival": F.struct(*arrival_cols),
        }
    )


def with_parsed_times(batch: DataFrame) -> DataFrame:
    """Add a `times` struct with both parsed timestamps, keeping the raw string columns."""
    return batch.withColumn(
        "times",
        F.struct(
            *(parse_sensor_time(F.col(name)).alias(name) for name in TIME_COLUMNS)
        ),
    )


def with_outcomes(batch: DataFrame, botanists: DataFrame) -> DataFrame:
    """Add `botanist_id` and the validation `outcome` to a batch that already has the `times` column.

    The outcome is the first match among `no_plant_id`, `unknown_botanist`, `bad_time` and `loaded`. Null timestamps
    are accepted, but unparseable ones are not.
    """
    parse_failures = [
        F.col(name).isNotNull() & F.col("times")[name].isNull() for name in TIME_COLUMNS
    ]
    outcome = (
        F.when(F.col("plant_id").isNull(), "no_plant_id")
        .when(F.col("botanist_id").isNull(), "unknown_botanist")
        .when(F.greatest(*parse_failures), "bad_time")
        .otherwise(LOADED)
    )
    return BOTANISTS.resolve(batch, botanists).withColumn("outcome", outcome)


def get_driest_per_poll(staged: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` rows with the lowest moisture in each poll, ranking nulls last.

    Spark applies the per-poll limit within each input partition before the shuffle, which avoids shuffling whole polls.
    """
    by_moisture = Window.partitionBy("polled_at").orderBy(
        F.asc_nulls_last("moisture"), "staged_id"
    )
    return (
        staged.withColumns(_nullify_nan_measures())
        .withColumn("position", F.row_number().over(by_moisture))
        .filter(F.col("position") <= top_n)
        .select(
            "polled_at",
            "position",
            "staged_id",
            "plant_id",
            "botanist_name",
            *TIME_COLUMNS,
            "moisture",
            "temperature"
        )
    )


def _nullify_nan_measures() -> dict[str, Column]:
    return {measure: F.nanvl(measure, F.lit(None)) for measure in MEASURES}
