"""Publishing change records to a topic, or to a table where there is no broker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import exists


def publish_records(records: DataFrame, table: str, kafka: dict[str, str] | None = None) -> DataFrame:
    """Publish ``records (topic, timestamp, key, value, is_tombstone, ...)`` and return all published so far.

    ``table`` holds what was published; only records later than its newest are new, so a
    repeated run adds nothing.  Records of one key are written by one task in the order of time,
    a tombstone last.  With ``kafka`` (options such as ``kafka.bootstrap.servers``; the connector
    must be on the class path) they go to their topic first.  A run that stops between
    the two sends its records to Kafka again.
    """
    spark = records.sparkSession
    if exists(spark, table):
        records = records.where(F.col("timestamp") > spark.read.parquet(table).agg(
            F.coalesce(F.max("timestamp"), F.timestamp_seconds(F.lit(0)))).scalar())
    ordered = records.repartition("key").sortWithinPartitions("key", "timestamp", "is_tombstone")
    if kafka is not None:
        ordered.select("topic", "key", "value").write.format("kafka").options(**kafka).save()
    ordered.write.mode("append").parquet(table)
    return spark.read.schema(records.schema).parquet(table)
