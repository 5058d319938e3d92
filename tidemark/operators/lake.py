"""The lake table: one row per keyed after-image, as an append-only history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.envelope import after_image, decode, keep_keyed
from tidemark.schemas import LAKE_COLUMNS, POSITION
from tidemark.sources.tables import ORDERS_TOPIC


def positioned_lake_rows(raw: DataFrame, topic: str = ORDERS_TOPIC, dedupe: bool = True) -> DataFrame:
    """``lake_rows`` with the position of the record that gave each row."""
    recs = keep_keyed(decode(raw.where(F.col("topic") == topic), keep=POSITION))
    rows = recs.select(*POSITION, *after_image())
    if dedupe:
        # Copies at one position are identical: distinct rows in a batch (a hash
        # aggregation), one state entry per position in a stream.
        rows = rows.dropDuplicates(POSITION) if rows.isStreaming else rows.distinct()
    return rows


def lake_rows(raw: DataFrame, topic: str = ORDERS_TOPIC, dedupe: bool = True) -> DataFrame:
    """Lake rows of change records: one per readable record of ``topic`` whose
    after-image has a non-null integer id, whatever the operation (c, r and u
    alike).  Deletes, tombstones, flat rows and junk give none; updates add
    rows; nothing is merged.

    Repeats of one position count once (``dedupe``).  Duplicates are removed
    after the narrow projection, so only lake columns cross the shuffle.  On a
    stream this keeps one state entry per position.
    """
    return positioned_lake_rows(raw, topic, dedupe).select(*LAKE_COLUMNS)


def lake_rows_with_price_text(raw: DataFrame, topic: str = ORDERS_TOPIC) -> DataFrame:
    """``lake_rows`` plus ``price_text``, the price exactly as sent."""
    recs = keep_keyed(decode(raw.where(F.col("topic") == topic), keep=POSITION))
    rows = recs.select(*POSITION, *after_image(), F.col("payload.after.price").alias("price_text"))
    rows = rows.dropDuplicates(POSITION) if rows.isStreaming else rows.distinct()
    return rows.select(*LAKE_COLUMNS, "price_text")
