"""Run a streaming query over a landing directory of Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Feed:
    """The source, checkpoint and trigger settings for one streaming query.

    Attributes:
        landing: The directory to watch for new files.
        checkpoint: This query's dedicated checkpoint directory. A restarted query resumes from it.
        interval: The trigger interval. If None, the query processes all available data and then stops.
        max_files_per_batch: The maximum number of files per micro-batch, used to split up a backlog.
    """

    spark: SparkSession
    landing: str
    checkpoint: str
    interval: str | None = "1 minute"
    max_files_per_batch: int | None = None

    def read(self, schema: StructType) -> DataFrame:
        """Read the landing directory as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.landing)

    def on_rows(self, stream_df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to `handler`. A failure may cause redelivery."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so it changes exactly when the batch IDs reset.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(batch_df, f"s{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        return writer.trigger(**trigger).foreachBatch(process_batch).start()
