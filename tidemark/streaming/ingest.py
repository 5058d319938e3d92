"""Change topic to lake table, as a resumable stream (the lake ingest)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.lake import lake_rows
from tidemark.sources.lake import write_lake


def run_ingest(source: DataFrame, lake: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None, positions_unique: bool = False) -> StreamingQuery:
    """Decode, clean and append every keyed after-image of the orders topic.

    The checkpoint records the input position and the file sink's log makes
    each micro-batch appear at once, so a restart neither repeats nor loses
    rows.  Missing offsets are skipped (``failOnDataLoss=false`` on Kafka).
    File inputs may hold a record twice, so repeated positions are dropped
    with one state entry per position; a Kafka subscription delivers each
    position once (``positions_unique=True``) and the job is then stateless.
    """
    rows = lake_rows(source, dedupe=not positions_unique)
    return write_lake(rows, lake, checkpoint, available_now, processing_time)
