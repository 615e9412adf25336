"""Run a streaming query until it has processed all available data or is stopped."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pickcast.sources.inputs import read_stream
from pickcast.sources.tables import Batch, KeyedTable


@dataclass(frozen=True)
class Pace:
    """Trigger settings: process all available data, or run every ``interval``, such as "5 minutes", until stopped.

    A running query deletes the files it wrote once they have been unreferenced for ``versions_kept`` batches.
    """

    files_per_batch: int | None = 10_000
    interval: str | None = None
    versions_kept: int = 500

    def read(self, spark: SparkSession, folder: str, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return read_stream(spark, folder, table, self.files_per_batch)

    def run(self, writer: DataStreamWriter, output_path: str) -> None:
        """Run a streaming query. The checkpoint is stored under the output path so that both are deleted together."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{output_path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def feed(
        self,
        df: DataFrame,
        table: KeyedTable,
        batch_fn: Callable[[DataFrame, Batch], None],
        *side_tables: KeyedTable,
    ) -> DataFrame:
        """Call ``batch_fn`` with each micro-batch and its identifier, then read back the updated table."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_fn(batch_df, Batch("stream", batch_id))
            for output_table in (table, *side_tables):
                output_table.expire(self.versions_kept)

        self.run(
            df.writeStream.outputMode("update").foreachBatch(process_batch), table.path
        )
        return table.read()


AVAILABLE_NOW = Pace()
