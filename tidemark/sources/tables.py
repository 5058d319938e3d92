"""Batch and streaming readers.

A folder of tables holds one Parquet table per name (``<folder>/<name>.parquet``).
The change topic is stored with the columns of Spark's Kafka source, so the same
plans run on a Kafka subscription (``read_topic_stream(..., kafka=...)``) and
on files.  Readers select only the columns they are asked for, so Parquet scans
read no more than the plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import RAW_RECORD

ORDERS_TOPIC = "shopcdc.public.orders"
"""Topic that carries changes of the captured ``orders`` table."""

NOTES_TOPIC = "shopcdc.public.order_notes"
"""Topic that carries changes of the second captured table, ``order_notes``."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_topic(spark: SparkSession, folder: str, topics: list[str] | None = None,
               decode_partitions: int | None = None) -> DataFrame:
    """Batch scan of the change records, optionally of some topics only.

    The topic filter is a plain column predicate, so it reaches the Parquet scan.
    ``decode_partitions`` deals the records out to that many tasks before anything
    is decoded, for a small table stored in a few large row groups.
    """
    raw = spark.read.schema(RAW_RECORD).parquet(table_path(folder, "order_changes"))
    if topics is not None:
        raw = raw.where(F.col("topic").isin(*topics))
    return raw.repartition(decode_partitions) if decode_partitions else raw


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    topics: list[str] | None = None,
    max_files_per_trigger: int | None = None,
    kafka: dict[str, str] | None = None,
    decode_partitions: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Unbounded scan of change records.

    With ``kafka`` (options such as ``kafka.bootstrap.servers``) it subscribes to
    ``topics`` from the earliest offset and tolerates expired offsets; the Kafka
    connector must be on the class path, and ``minPartitions`` spreads a topic
    with few partitions.  Otherwise it streams Parquet files of raw records from
    ``path``, a folder or a single file; ``decode_partitions`` deals each micro-batch
    out to that many tasks before decoding.
    """
    if kafka is not None:
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", ",".join(topics or [ORDERS_TOPIC]))
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "false")
        )
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load().select(*RAW_RECORD.fieldNames())
    reader = spark.readStream.schema(RAW_RECORD)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = _as_folder(spark, path)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    raw = reader.parquet(folder)
    if topics is not None:
        raw = raw.where(F.col("topic").isin(*topics))
    return raw.repartition(decode_partitions) if decode_partitions else raw


def kafka_starting_offsets(starts: DataFrame, topic_col: str = "topic", partition_col: str = "partition",
                           offset_col: str = "start_offset") -> str:
    """Kafka ``startingOffsets`` JSON from a table of start offsets per partition.

    The table has one row per topic partition, so collecting it is bounded by
    the topic's configuration; partitions missing from it start at the earliest
    offset (-2).
    """
    import json

    spec: dict[str, dict[str, int]] = {}
    for r in starts.select(topic_col, partition_col, offset_col).collect():
        spec.setdefault(r[0], {})[str(r[1])] = int(r[2]) if r[2] is not None else -2
    return json.dumps(spec)


def _as_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream source watches a folder; a single file is watched through
    its folder with a file-name filter."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None


def stream_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """Unbounded scan of a Parquet table of the folder."""
    where, file_name = _as_folder(spark, table_path(folder, name))
    reader = spark.readStream.schema(schema)
    if file_name is not None:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(where)


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_snapshots")


def read_imports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_imports")


def read_alert_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alert_deliveries")


def read_consumer_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "consumer_offsets")
