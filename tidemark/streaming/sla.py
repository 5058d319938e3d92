"""Alert service level: new orders alerted within an hour, by a stream-stream join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.alerts import alert_fields
from tidemark.operators.envelope import decode
from tidemark.schemas import POSITION
from tidemark.sources.tables import ORDERS_TOPIC
from tidemark.streaming.runs import append_parquet

SLA = "INTERVAL 1 HOUR"


def alertable_stream(source: DataFrame, topic: str = ORDERS_TOPIC, allowed_lateness: str | None = None) -> DataFrame:
    fields = alert_fields(decode(source.where(F.col("topic") == topic), keep=POSITION + ["timestamp"]))
    fields = fields.select(*POSITION, "timestamp")
    if allowed_lateness:
        return fields.withWatermark("timestamp", allowed_lateness).dropDuplicatesWithinWatermark(POSITION)
    return fields.dropDuplicates(POSITION)


def in_time_matches(alertable: DataFrame, deliveries: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Alertable positions with a sent delivery at most an hour after the record.

    An inner stream-stream join on the position with a time-range condition;
    by default both sides stay in the checkpointed join state, so a delivery or
    record arriving late still finds its partner.  With ``allowed_lateness``
    the deliveries get an event-time watermark, as ``alertable`` must have, and the
    time-range condition lets Spark drop join state older than that.
    """
    if allowed_lateness:
        deliveries = deliveries.withWatermark("delivered_at", allowed_lateness)
    d = deliveries.where(F.col("status") == "sent").select(
        F.col("topic").alias("d_topic"), F.col("partition").alias("d_partition"),
        F.col("offset").alias("d_offset"), "delivered_at",
    )
    cond = (
        (F.col("topic") == F.col("d_topic"))
        & (F.col("partition") == F.col("d_partition"))
        & (F.col("offset") == F.col("d_offset"))
        & (F.col("delivered_at") >= F.col("timestamp"))
        & (F.col("delivered_at") <= F.col("timestamp") + F.expr(SLA))
    )
    return alertable.join(d, cond).select(*POSITION)


def run_sla(source: DataFrame, deliveries: DataFrame, root: str, available_now: bool = True,
            allowed_lateness: str | None = None) -> list[StreamingQuery]:
    """Start the two streams: alertable positions, and in-time matches."""
    a = alertable_stream(source, allowed_lateness=allowed_lateness)
    q1 = append_parquet(a.select(*POSITION), f"{root}/alertable", f"{root}/_cp/alertable", available_now)
    matches = in_time_matches(a, deliveries, allowed_lateness)
    q2 = append_parquet(matches, f"{root}/in_time", f"{root}/_cp/in_time", available_now)
    return [q1, q2]


def read_sla(spark: SparkSession, root: str) -> DataFrame:
    """One row per alertable position with ``in_time``."""
    a = spark.read.parquet(f"{root}/alertable")
    m = spark.read.parquet(f"{root}/in_time").distinct().withColumn("in_time", F.lit(True))
    return a.join(m, POSITION, "left").select(*POSITION, F.coalesce("in_time", F.lit(False)).alias("in_time"))
