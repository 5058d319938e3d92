"""New-order alerts and the legacy alert sender: reconciliation, latency, gaps,
backfill, and the positions of consumer groups on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleaning import hour_of, utc_date
from tidemark.operators.alerts import alert_rows, alertable
from tidemark.operators.sequence import with_previous
from tidemark.plans.common import distribution, once_per_position, orders_topic, positions
from tidemark.schemas import POSITION
from tidemark.session import run_folder, use_utc
from tidemark.sources.tables import ORDERS_TOPIC, read_alert_deliveries, read_consumer_offsets, read_topic


def alertable_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Alertable records of the orders topic, one per position."""
    return once_per_position(alertable(orders_topic(spark, folder)))


def deliveries_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Per record position: sent and failed attempts and the first sent time."""
    d = read_alert_deliveries(spark, folder)
    sent = F.col("status") == "sent"
    return d.groupBy(*POSITION).agg(
        F.count(F.when(sent, 1)).alias("sent"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.min(F.when(sent, F.col("delivered_at"))).alias("first_sent_at"),
    )


def alert_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Insert records against the legacy alert log: missing, duplicate and orphan alerts."""
    a = alertable_positions(spark, folder).select(*POSITION, F.lit(True).alias("alertable"))
    d = deliveries_by_position(spark, folder)
    j = a.join(d, POSITION, "full")
    sent = F.coalesce(F.col("sent"), F.lit(0))
    issue = (
        F.when(F.col("alertable").isNull(), F.lit("orphan"))
        .when(sent == 0, F.lit("missing"))
        .when(sent > 1, F.lit("duplicate"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        *POSITION, sent.cast("long").alias("sent"), F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        "first_sent_at", issue.alias("issue"),
    )


def backfill_missing_alerts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The alerts the legacy sender never delivered, written for sending."""
    sent = read_alert_deliveries(spark, folder).where(F.col("status") == "sent").select(*POSITION)
    missing = alertable_positions(spark, folder).join(sent, POSITION, "left_anti")
    out = out or run_folder(spark, "backfill_alerts")
    alert_rows(missing).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def _latencies(spark: SparkSession, folder: str) -> DataFrame:
    a = alertable_positions(spark, folder).select(*POSITION, "timestamp")
    d = deliveries_by_position(spark, folder).where(F.col("first_sent_at").isNotNull())
    j = a.join(d.select(*POSITION, "first_sent_at"), POSITION)
    ms = F.floor((F.unix_micros("first_sent_at") - F.unix_micros("timestamp")) / 1000).cast("long")
    return j.select("timestamp", ms.alias("latency_ms"))


def alert_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distribution of time from insert record to first delivered alert."""
    lat = _latencies(spark, folder).select(utc_date(F.col("timestamp")).alias("day"), "latency_ms")
    return distribution(lat, "day", "latency_ms", "alerts", (50, 95))


def alert_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with new orders but no delivered alert at all: a stopped sender."""
    a = alertable_positions(spark, folder).select(*POSITION, "timestamp")
    sent = read_alert_deliveries(spark, folder).where(F.col("status") == "sent").select(*POSITION).distinct()
    flagged = a.join(sent.withColumn("has_sent", F.lit(1)), POSITION, "left")
    per_hour = flagged.groupBy(hour_of(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("inserts"), F.max("has_sent").alias("any_sent")
    )
    return per_hour.where(F.col("any_sent").isNull()).select("hour", "inserts")


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Committed position per (group, topic, partition): the latest commit, the
    greatest offset among commits at the same time."""
    return offsets.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "offset"))["offset"].alias("committed_offset")
    )


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and partition: committed position, end of the topic and unread records.

    Commits are few (groups times partitions), so they are broadcast and every
    record is compared with its partition's commits where it lies.
    """
    use_utc(spark)
    commits = latest_commits(read_consumer_offsets(spark, folder))
    offsets = positions(read_topic(spark, folder), [])
    ends = offsets.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    # One row per group and partition: bounded by the consumer setup, not by data.
    unread = (
        offsets.join(F.broadcast(commits), ["topic", "partition"])
        .where(F.col("offset") >= F.col("committed_offset"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("lag"))
    )
    return (
        commits.join(ends, ["topic", "partition"], "left")
        .join(unread, ["group_id", "topic", "partition"], "left")
        .select("group_id", "topic", "partition", "committed_offset", "end_offset",
                F.coalesce("lag", F.lit(0)).cast("long").alias("lag"))
    )


def consumer_group_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a consumer group backwards, which cause reprocessing."""
    c = read_consumer_offsets(spark, folder).select("group_id", "topic", "partition", "committed_at", "offset")
    c = c.dropDuplicates()
    linked = with_previous(
        c, ["group_id", "topic", "partition"], [F.unix_micros("committed_at"), F.col("offset")], ["offset"], name="prev"
    )
    return linked.where(F.col("offset") < F.col("prev.offset")).select(
        "group_id", "topic", "partition", "committed_at", "offset", F.col("prev.offset").alias("previous_offset")
    )


def start_positions(spark: SparkSession, folder: str, group: str, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Where a consumer group resumes per partition: its latest committed offset."""
    c = read_consumer_offsets(spark, folder).where((F.col("group_id") == group) & (F.col("topic") == topic))
    return latest_commits(c).select("topic", "partition", F.col("committed_offset").alias("start_offset"))


def alert_backlog_by_partition(spark: SparkSession, folder: str, group: str = "order-alerts") -> DataFrame:
    """Per partition of the orders topic, the new-order records a consumer group
    has not consumed yet: how many, and the oldest and newest record times.

    Start offsets are one row per partition, so they are broadcast; partitions
    without a commit count from the beginning.
    """
    starts = start_positions(spark, folder, group)
    a = alertable_positions(spark, folder)
    pending = a.join(F.broadcast(starts), ["topic", "partition"], "left").where(
        F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    )
    return pending.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("pending"),
        F.min("timestamp").alias("oldest"),
        F.max("timestamp").alias("newest"),
    )
