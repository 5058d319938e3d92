"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, available_now: bool, processing_time: str | None = None) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def append_parquet(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                   processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream of rows to a Parquet folder, exactly once per row."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, available_now, processing_time).start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for bounded queries to drain their input; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
