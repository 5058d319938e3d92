"""Alerts on new orders that are still unpaid some time after they were placed.

The first stream decodes the topic once and keeps the few columns that count.  The second
joins every new order with the changes its key had up to the order's due time; the join's
state waits for either side, so a change that arrives late still takes part.  The last
change found for an order decides, and it can only be replaced by a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.cleaning import millis_to_timestamp
from tidemark.operators.changes import keyed_changes
from tidemark.sources.tables import ORDERS_TOPIC
from tidemark.streaming.runs import append_parquet

MAX_WAIT = "24 hours"
CHANGE = "id int, lsn bigint, op string, committed timestamp, status string, customer_name string"
KEY = ["id", "lsn"]


def run_changes(source: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep id, log position, time, status and customer of every change, as they arrive."""
    changes = keyed_changes(source.where(F.col("topic") == ORDERS_TOPIC)).where("lsn IS NOT NULL AND ts_ms IS NOT NULL")
    kept = changes.select(
        "id", "lsn", "op", millis_to_timestamp(F.col("ts_ms")).alias("committed"), "after.status", "after.customer_name")
    return append_parquet(kept, f"{root}/changes", f"{root}/_cp/changes", available_now)


def run_states_at_due(
    spark: SparkSession, root: str, max_wait: str = MAX_WAIT, available_now: bool = True, allowed_lateness: str | None = None
) -> StreamingQuery:
    """For each new order, the changes of its key from then on until it was due.

    Without ``allowed_lateness`` all changes stay in the join's state and count however late they
    arrive; with it (such as ``"2 days"``) Spark drops those older than that.
    """
    changes = spark.readStream.schema(CHANGE).parquet(f"{root}/changes")
    if allowed_lateness:
        changes = changes.withWatermark("committed", allowed_lateness)
    placed = changes.where("op = 'c'").select(
        F.col("id").alias("order_id"), F.col("lsn").alias("placed_lsn"), F.col("committed").alias("placed_at"),
        F.col("customer_name").alias("placed_for"))
    until_due = (
        (F.col("id") == F.col("order_id")) & (F.col("lsn") >= F.col("placed_lsn"))
        & (F.col("committed") <= F.col("placed_at") + F.expr(f"INTERVAL {max_wait}")))
    if allowed_lateness:  # log positions rise with time; said again, it lets state expire
        until_due &= F.col("committed") >= F.col("placed_at")
    found = placed.join(changes, until_due).select(
        F.col("order_id").alias("id"), "placed_lsn", "placed_at", F.col("placed_for").alias("customer_name"), "lsn", "op", "status")
    return append_parquet(found, f"{root}/states", f"{root}/_cp/states", available_now)


def read_unpaid(spark: SparkSession, root: str, max_wait: str = MAX_WAIT) -> DataFrame:
    """Orders that were due by the newest change's time and then still pending."""
    now = spark.read.schema(CHANGE).parquet(f"{root}/changes").agg(F.max("committed")).scalar()
    last = spark.read.parquet(f"{root}/states").groupBy("id", "placed_lsn").agg(
        F.max_by(F.struct("op", "status"), "lsn").alias("last"), F.first("placed_at").alias("placed_at"),
        F.first("customer_name").alias("customer_name"))
    return last.where(
        (F.col("placed_at") + F.expr(f"INTERVAL {max_wait}") <= now) & (F.col("last.op") != "d")
        & (F.upper(F.trim("last.status")) == "PENDING")
    ).select("id", F.col("placed_lsn").alias("lsn"), "placed_at", "customer_name")


def write_unpaid_alerts(spark: SparkSession, root: str, max_wait: str = MAX_WAIT) -> DataFrame:
    """Add the unpaid orders that have no alert yet to ``alerts``; returns those added.

    A repeated run adds none again, and an order that turns out to be paid keeps its alert
    but leaves ``read_unpaid``.
    """
    schema = "id int, lsn bigint, placed_at timestamp, customer_name string"
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{root}/alerts")
    alerted = spark.read.schema(schema).parquet(f"{root}/alerts").select(KEY).checkpoint()
    new = read_unpaid(spark, root, max_wait).join(alerted, KEY, "left_anti").checkpoint()
    new.write.mode("append").parquet(f"{root}/alerts")
    return new
