"""Inputs shared by the jobs, built from the folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.cleaning import instant as ts
from tidemark.operators.changes import current_state, distinct_changes, keyed_changes
from tidemark.operators.envelope import decode
from tidemark.schemas import POSITION
from tidemark.session import use_utc
from tidemark.sources.tables import ORDERS_TOPIC, read_topic


def orders_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the orders topic."""
    use_utc(spark)
    return read_topic(spark, folder, [ORDERS_TOPIC])


def positions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset), keeping ``columns``.

    Copies at one position are identical, so any one stands for all.  The
    shuffle is hashed on the position, which spreads even a busy partition.
    """
    cols = columns if columns is not None else [c for c in raw.columns if c not in POSITION]
    return once_per_position(raw.select(*POSITION, *cols))


def decoded(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Orders-topic records with their decoded envelope, copies included.

    Jobs project the few columns they need and then call ``once_per_position``,
    so the deduplicating shuffle carries narrow rows rather than raw JSON.
    """
    keep = keep if keep is not None else ["timestamp", "key", "value"]
    return decode(orders_topic(spark, folder), keep=POSITION + keep)


def once_per_position(df: DataFrame) -> DataFrame:
    """Rows of distinct positions.

    Copies at one position are identical, and so is everything derived from
    them, so a batch plan takes distinct rows: a hash aggregation that also
    collapses copies map-side.  A stream keeps one state entry per position.
    """
    return df.dropDuplicates(POSITION) if df.isStreaming else df.distinct()


def changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed changes of the orders topic, copies included."""
    return keyed_changes(orders_topic(spark, folder))


def unique_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed changes, one row per (id, lsn)."""
    return distinct_changes(changes(spark, folder))


def current(spark: SparkSession, folder: str) -> DataFrame:
    return current_state(changes(spark, folder))


def distribution(rows: DataFrame, group: str, value: str, count: str, percents: tuple[int, ...]) -> DataFrame:
    """Per ``group``: its rows as ``count``, the ``p50_ms``-like percentiles and ``max_ms`` of ``value``.

    A percentile is the smallest value with at least that share of the group at or
    below it.  Equal values are counted before the shuffle, and a running count over
    the distinct ones, which can spill, finds the ranks; no group is held in memory.
    """
    per_value = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    known = F.when(F.col(value).isNotNull(), F.col("_n"))
    ranked = per_value.select(
        group, value, "_n",
        F.sum(known).over(Window.partitionBy(group).orderBy(value)).alias("_seen"),
        F.sum(known).over(Window.partitionBy(group)).alias("_all"),
    )
    return ranked.groupBy(group).agg(
        F.sum("_n").alias(count),
        *[F.min(F.when(F.col("_seen") * 100 >= F.col("_all") * p, F.col(value))).alias(f"p{p}_ms") for p in percents],
        F.max(value).alias("max_ms"),
    )
