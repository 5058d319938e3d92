"""New-order alerts and the quarantine of unreadable records, as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.alerts import alert_fields, alert_rows
from tidemark.operators.envelope import decode
from tidemark.plans.topic import rejected
from tidemark.schemas import POSITION
from tidemark.sources.tables import ORDERS_TOPIC
from tidemark.streaming.runs import append_parquet, with_trigger


def alert_stream(source: DataFrame, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Alert rows of a stream of change records; a position alerts once."""
    fields = alert_fields(decode(source.where(F.col("topic") == topic), keep=POSITION + ["timestamp"]))
    return alert_rows(fields.dropDuplicates(POSITION))


def run_alerts(source: DataFrame, alerts_path: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Write one alert per new-order record, on the stream's own position.

    ``fmt="parquet"`` writes rows (id, position, message); ``fmt="text"``
    writes one UTF-8 line per alert, the id and the message separated by a tab.
    Tombstones and unreadable records produce no alert and do not stop the
    stream; ids are deterministic, so a rerun writes the same alerts.
    """
    alerts = alert_stream(source)
    if fmt == "text":
        lines = alerts.select(F.concat_ws("\t", "alert_id", "message").alias("value"))
        writer = lines.writeStream.format("text").outputMode("append").option("path", alerts_path).option(
            "checkpointLocation", checkpoint
        )
        return with_trigger(writer, available_now, processing_time).start()
    return append_parquet(alerts, alerts_path, checkpoint, available_now, processing_time)


def run_rejected(source: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None, topic: str = ORDERS_TOPIC) -> StreamingQuery:
    """Write records that cannot be read correctly to their own table, with a reason."""
    return append_parquet(rejected(source.where(F.col("topic") == topic)), path, checkpoint, available_now,
                          processing_time)
