"""Windowed counts over the change stream, emitted as updates.

Each micro-batch's updated groups are appended to a result log together with
the batch id; the latest row per group is the result.  By default late records
update their window whenever they arrive, so the final result counts every
record and state is kept for every window and every deduplication key.  With
``allowed_lateness`` (such as ``"2 hours"``) an event-time watermark lets Spark
drop state older than that, bounding it at the price of ignoring records that
arrive later still.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.cleaning import clean_price, hour_of, millis_to_timestamp, total_value
from tidemark.operators.envelope import decode
from tidemark.schemas import POSITION
from tidemark.sources.tables import ORDERS_TOPIC
from tidemark.streaming.runs import with_trigger


def _append_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def run_updates(groups: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                processing_time: str | None = None) -> StreamingQuery:
    """Run an aggregating stream in update mode, logging the updated groups."""
    writer = (
        groups.writeStream.outputMode("update")
        .foreachBatch(_append_updates(path))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, processing_time).start()


def read_updates(spark: SparkSession, path: str, key: list[str], values: list[str]) -> DataFrame:
    """The latest emitted row of every group."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*key, *[F.col(f"v.{c}").alias(c) for c in values])


def changes_per_minute(source: DataFrame, topic: str = ORDERS_TOPIC, allowed_lateness: str | None = None) -> DataFrame:
    """Per UTC minute of record time and operation: records at distinct positions."""
    rec = decode(source.where(F.col("topic") == topic), keep=POSITION + ["timestamp"])
    ops = rec.where(F.col("has_payload") & F.col("payload.op").isNotNull()).select(
        *POSITION, "timestamp", F.col("payload.op").alias("op")
    )
    if allowed_lateness:
        ops = ops.withWatermark("timestamp", allowed_lateness).dropDuplicatesWithinWatermark(POSITION)
    else:
        ops = ops.dropDuplicates(POSITION)
    counts = ops.groupBy(F.window("timestamp", "1 minute"), "op").agg(F.count(F.lit(1)).alias("records"))
    return counts.select(F.col("window.start").alias("window_start"), "op", "records")


def hourly_insert_value(source: DataFrame, topic: str = ORDERS_TOPIC, allowed_lateness: str | None = None) -> DataFrame:
    """Per UTC hour of source commit: new orders and their value, redelivered
    copies of an insert removed across micro-batches."""
    rec = decode(source.where(F.col("topic") == topic), keep=[])
    p = F.col("payload")
    ins = rec.where(F.col("has_payload") & (p["op"] == "c") & p["after"]["id"].isNotNull()).select(
        p["after"]["id"].alias("id"),
        p["source"]["lsn"].alias("lsn"),
        p["source"]["ts_ms"].alias("ts_ms"),
        clean_price(p["after"]["price"]).alias("price"),
        p["after"]["quantity"].alias("quantity"),
    )
    totals = F.count(F.lit(1)).alias("inserts"), total_value(F.col("price"), F.col("quantity")).alias("order_value")
    if allowed_lateness:
        ins = ins.withColumn("committed", millis_to_timestamp(F.col("ts_ms"))).withWatermark(
            "committed", allowed_lateness
        ).dropDuplicatesWithinWatermark(["id", "lsn"])
        hours = ins.groupBy(F.window("committed", "1 hour")).agg(*totals)
        return hours.select(F.col("window.start").alias("hour"), "inserts", "order_value")
    ins = ins.dropDuplicates(["id", "lsn"])
    return ins.groupBy(hour_of(millis_to_timestamp(F.col("ts_ms"))).alias("hour")).agg(*totals)
