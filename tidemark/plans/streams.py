"""Streaming jobs run as bounded runs over the topic table, returning what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.alerts import alert_fields, alert_rows
from tidemark.operators.envelope import decode
from tidemark.plans.alerts import start_positions
from tidemark.schemas import POSITION
from tidemark.session import checkpointable, run_folder, use_utc
from tidemark.sources.tables import ORDERS_TOPIC, read_topic_stream, stream_table, table_path
from tidemark.streaming import aggregates, mirror, sla, unpaid
from tidemark.streaming.alerts import run_alerts, run_rejected
from tidemark.streaming.runs import append_parquet, finish


def _source(spark: SparkSession, folder: str, topics=(ORDERS_TOPIC,)) -> DataFrame:
    use_utc(spark)
    return read_topic_stream(spark, table_path(folder, "order_changes"), topics=list(topics))


def order_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per new-order record, written by the alert stream on its own
    position; unreadable records go to the quarantine stream beside it."""
    root = run_folder(spark, "alerts")
    src = _source(spark, folder)
    finish(
        run_alerts(src, f"{root}/alerts", f"{root}/_cp/alerts"),
        run_rejected(src, f"{root}/rejected", f"{root}/_cp/rejected"),
    )
    return spark.read.parquet(f"{root}/alerts")


def rejected_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table written by the rejected-records stream."""
    root = run_folder(spark, "rejected")
    finish(run_rejected(_source(spark, folder), f"{root}/rejected", f"{root}/_cp/rejected"))
    return spark.read.parquet(f"{root}/rejected")


def resume_alerts_after_commit(spark: SparkSession, folder: str, group: str = "order-alerts") -> DataFrame:
    """Restart the alert job from a legacy consumer group's committed offsets.

    The start offset per partition is joined to the stream as a static table of
    one row per partition; partitions without a commit start at the beginning.
    The new job checkpoints its own position from then on.
    """
    starts = start_positions(spark, folder, group)
    fields = alert_fields(decode(_source(spark, folder), keep=POSITION + ["timestamp"]))
    # One row per partition of the topic.
    positioned = fields.join(F.broadcast(starts), ["topic", "partition"], "left").where(
        F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    ).drop("start_offset")
    rows = alert_rows(positioned.dropDuplicates(POSITION))
    root = run_folder(spark, "resumed_alerts")
    finish(append_parquet(rows, f"{root}/alerts", f"{root}/_cp/alerts"))
    return spark.read.parquet(f"{root}/alerts")


def upsert_order_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a keyed mirror of the source orders current from the change stream."""
    root = run_folder(spark, "mirror")
    finish(mirror.run_mirror(_source(spark, folder), f"{root}/table", f"{root}/_cp"))
    return mirror.read_mirror(spark, f"{root}/table")


def changes_per_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming count of change records per minute and operation."""
    root = run_folder(spark, "per_minute")
    groups = aggregates.changes_per_minute(_source(spark, folder))
    finish(aggregates.run_updates(groups, f"{root}/updates", f"{root}/_cp"))
    return aggregates.read_updates(spark, f"{root}/updates", ["window_start", "op"], ["records"])


def hourly_insert_value_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming count and value of new orders per hour of commit, copies removed."""
    root = run_folder(spark, "hourly_inserts")
    groups = aggregates.hourly_insert_value(_source(spark, folder))
    finish(aggregates.run_updates(groups, f"{root}/updates", f"{root}/_cp"))
    return aggregates.read_updates(spark, f"{root}/updates", ["hour"], ["inserts", "order_value"])


def alert_sla_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream-join inserts with alert deliveries; flag orders not alerted within an hour."""
    root = run_folder(spark, "alert_sla")
    src = _source(spark, folder)
    schema = spark.read.parquet(table_path(folder, "alert_deliveries")).schema
    deliveries = stream_table(spark, folder, "alert_deliveries", schema)
    finish(*sla.run_sla(src, deliveries, root))
    return sla.read_sla(spark, root)


def unpaid_orders_stream(spark: SparkSession, folder: str, max_wait: str = unpaid.MAX_WAIT, root: str | None = None) -> DataFrame:
    """New orders still unpaid ``max_wait`` after they were placed, so that someone can follow up.

    ``root`` keeps the streams' positions, their state and the alerts written; a later run with
    the same folder goes on from there.
    """
    root = root or run_folder(spark, "unpaid_orders")
    checkpointable(spark)
    finish(unpaid.run_changes(_source(spark, folder), root))
    finish(unpaid.run_states_at_due(spark, root, max_wait))
    unpaid.write_unpaid_alerts(spark, root, max_wait)
    return unpaid.read_unpaid(spark, root, max_wait)
