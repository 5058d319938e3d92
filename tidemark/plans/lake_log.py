"""Jobs that match the change topic with the log of what the lake ingest took from it.

The log (``lake_commits``) has a range of offsets for each micro-batch and partition; ranges may
overlap, repeat or leave gaps.  It tells which rows the lake held at any time, which records it
passed over and how far behind it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleaning import instant
from tidemark.operators.changes import cleaned
from tidemark.operators.lake import positioned_lake_rows
from tidemark.operators.offsets import match_ranges, merged_ranges, passed_over
from tidemark.operators.sequence import with_previous
from tidemark.plans.common import orders_topic, unique_changes
from tidemark.schemas import LAKE_COLUMNS, ORDER_COLUMNS, POSITION
from tidemark.session import run_folder
from tidemark.sources.lake import append_once, read_appended
from tidemark.sources.tables import ORDERS_TOPIC, read_table


def _taken(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lake_commits").where(F.col("topic") == ORDERS_TOPIC)


def lake_time_travel(spark: SparkSession, folder: str, as_of: str = "2026-03-26 00:00:00") -> DataFrame:
    """The lake's rows as they stood at a past moment, to repeat an earlier report or undo a bad load.

    A row shows once a batch that took its record was committed, and once only, however many
    batches took it.  As the rows come from the topic and the ingest log, compacting or
    rewriting the lake's files changes nothing; a Delta lake keeps its own versions
    (``read_lake(..., table_format="delta", as_of=...)``).
    """
    committed = _taken(spark, folder).where(F.col("committed_at") <= instant(as_of))
    rows = positioned_lake_rows(orders_topic(spark, folder))
    return match_ranges(rows, merged_ranges(committed)).select(*LAKE_COLUMNS)


def lake_freshness_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition, the newest record time in the topic against the newest that reached the lake.

    Tombstones and unreadable records count too: the ingest has read past them.
    """
    records = orders_topic(spark, folder).select(*POSITION, "timestamp")
    reached = match_ranges(records, merged_ranges(_taken(spark, folder)), "left")
    newest = reached.groupBy("partition").agg(
        F.max("timestamp").alias("topic_newest_at"), F.max(F.when(F.col("in_range"), F.col("timestamp"))).alias("lake_newest_at"))
    lag = F.unix_micros("topic_newest_at") - F.unix_micros("lake_newest_at")
    return newest.withColumn("lag_ms", F.floor(lag / F.lit(1000)))


def skipped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lake rows, with their positions, of records that the ingest passed over: no batch took
    them, though a later offset of their partition was taken."""
    return passed_over(positioned_lake_rows(orders_topic(spark, folder)), _taken(spark, folder))


def backfill_skipped_changes(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Append the rows the ingest passed over to ``lake`` (a new one by default) and return
    those appended, by this run or an earlier one; no position is appended twice."""
    lake = lake or run_folder(spark, "lake")
    append_once(spark, lake, skipped_rows(spark, folder), POSITION)
    return read_appended(spark, lake, POSITION).select("partition", "offset", *LAKE_COLUMNS)


def lost_versions(changes: DataFrame) -> DataFrame:
    """``(id, lsn)`` and the lake's columns of order versions that no change record shows.

    The before-image of an update or delete shows the order as it stood; if the change
    before it left the order otherwise, or is missing, the record of that version was lost.
    Of several lost in a row only the last comes back.  ``changes`` has one row per (id, lsn).
    """
    images = {name: F.when(F.col(name).isNotNull(), F.struct(*cleaned(name)[1:])).alias(name) for name in ("before", "after")}
    steps = changes.where(F.col("lsn").isNotNull()).select(
        "id", "lsn", "op", images["before"], F.when(F.col("op") != "d", images["after"]).alias("after"))
    linked = with_previous(steps, ["id"], [F.col("lsn")], ["after"])
    lost = F.col("op").isin("u", "d") & F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.col("prev.after"))
    return linked.where(lost).select("id", "lsn", "before.*")


def recover_lost_versions(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Append order versions whose change records were lost or damaged to ``lake`` (a new one by
    default) and return those appended, by this run or an earlier one; none is appended twice."""
    lake, key = lake or run_folder(spark, "lake"), ["id", "lsn"]
    append_once(spark, lake, lost_versions(unique_changes(spark, folder)), key)
    return read_appended(spark, lake, key).select(*key, *ORDER_COLUMNS)
