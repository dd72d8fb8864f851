"""Helpers to start streaming queries on an output folder and await their termination."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from zonescout.storage.datasets import OutputFolder

_POLL_SECONDS = 1


def run_streaming_queries(
    output: OutputFolder, every: str | None, **writers: DataStreamWriter
) -> None:
    """Run the writers concurrently, each checkpointed under its name. Stop all if one fails.

    ``every`` is the processing-time trigger interval. If None, the queries process all available
    data and then terminate.
    """
    trigger_options = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint_path = output.path(f"_checkpoints/{name}")
            queries.append(
                writer.trigger(**trigger_options).start(
                    checkpointLocation=checkpoint_path
                )
            )
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def build_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a Parquet append writer. The sink's commit log guarantees exactly-once output."""
    return stream_df.writeStream.format("parquet").option("path", path)


def read_appended_rows(stream_df: DataFrame, path: str) -> DataFrame:
    """Read the rows committed so far by a ``build_append_writer`` sink, using the stream's schema."""
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def create_empty_like(stream_df: DataFrame) -> DataFrame:
    """Create an empty DataFrame with the stream's schema, for use as the initial table state."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)
