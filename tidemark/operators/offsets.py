"""Ranges of log offsets: merging them, matching records with them, and finding the records they pass over.

A range holds the offsets from ``start_offset`` up to, but not including, ``end_offset`` of one
partition of a topic.  Matching cuts ranges and offsets into blocks of equal length and joins
on the block, so a record meets the few ranges near it and a busy partition is spread over
all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]
BLOCK_OFFSETS = 1024


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that cover the same offsets without touching each other; repeated, overlapping
    and empty ones are welcome.

    A log of ranges has a row for each batch, not for each record, so its partitions are ordered whole.
    """
    known = ranges.where("start_offset < end_offset").select(*PARTITION, "start_offset", "end_offset").distinct()
    in_order = Window.partitionBy(*PARTITION).orderBy("start_offset", "end_offset")
    reached = F.max("end_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("start_offset") > reached).cast("int"), F.lit(1))
    numbered = known.withColumn("_opens", opens).withColumn("_range", F.sum("_opens").over(in_order))
    return numbered.groupBy(*PARTITION, "_range").agg(
        F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset")).drop("_range")


def _block(offset: str) -> F.Column:
    return F.floor(F.col(offset) / F.lit(BLOCK_OFFSETS))


def match_ranges(records: DataFrame, ranges: DataFrame, how: str = "left_semi") -> DataFrame:
    """``records (topic, partition, offset, ...)`` joined with the ranges that hold their offset.

    ``how`` is ``left_semi``, ``left_anti`` or ``left``; the last one adds ``in_range``.  The ranges
    must not overlap.
    """
    last = F.floor((F.col("end_offset") - 1) / F.lit(BLOCK_OFFSETS))
    pieces = ranges.select(
        F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "start_offset", "end_offset",
        F.explode(F.sequence(_block("start_offset"), last)).alias("_block"))
    holds = (
        (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")) & (_block("offset") == F.col("_block"))
        & (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset"))
    )
    joined = records.join(pieces, holds, how)
    return joined.select(*records.columns, F.col("_block").isNotNull().alias("in_range")) if how == "left" else joined


def passed_over(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """``records`` that no range holds, though one of their partition ends after them.

    What the ranges leave out is never written down: between two of them there may be billions of
    offsets with few records or none.  Ranges may repeat, overlap or be empty.
    """
    ends = ranges.groupBy(*PARTITION).agg(F.max("end_offset").alias("_end"))  # a row for each partition of the log
    behind = records.join(F.broadcast(ends), PARTITION).where(F.col("offset") < F.col("_end")).select(*records.columns)
    return match_ranges(behind, merged_ranges(ranges), "left_anti")
