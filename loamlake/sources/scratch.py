"""Intermediate tables stored in the shared directory for the duration of a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from loamlake.session import shared_folder
from loamlake.sources.files import Files, escape_glob

# Writes a DataFrame as a table and returns a scan of that table.
Stored = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Stored]:
    """Yield a function that materializes DataFrames as temporary Parquet tables, which are deleted on exit.

    Like a checkpoint, a scratch table survives executor loss. It is also compressed and columnar, and gives Spark
    accurate size statistics, so joins broadcast it only if it is small and split its skewed partitions.
    Results needed after the `with` block must be materialized inside it.
    """
    root, table_ids = shared_folder(spark), count()
    with Files(spark, root).temporary_folder(purpose) as folder:

        def materialize_table(df: DataFrame) -> DataFrame:
            path = f"{root}/{folder}/{next(table_ids)}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(escape_glob(path))

        yield materialize_table
