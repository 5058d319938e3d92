"""The lake table: ingest, reports over its rows, compaction and SQL serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import keyed_changes, last_changes
from tidemark.operators.lake import lake_rows
from tidemark.operators.sequence import running_sum
from tidemark.plans.common import orders_topic
from tidemark.plans.summaries import value_by
from tidemark.schemas import LAKE, LAKE_COLUMNS
from tidemark.session import run_folder, use_utc
from tidemark.sources.lake import DEFAULT_TARGET_BYTES, compact, landing, purge, read_lake, register_table
from tidemark.sources.tables import ORDERS_TOPIC, read_topic_stream, table_path
from tidemark.streaming.ingest import run_ingest
from tidemark.streaming.runs import finish


def ingest(spark: SparkSession, folder: str, lake: str | None = None, checkpoint: str | None = None) -> str:
    """Run the lake ingest over the topic until drained; returns the lake folder."""
    use_utc(spark)
    lake = lake or run_folder(spark, "lake")
    checkpoint = checkpoint or f"{lake}/_checkpoints/ingest"
    source = read_topic_stream(spark, table_path(folder, "order_changes"), topics=[ORDERS_TOPIC])
    finish(run_ingest(source, lake, checkpoint, available_now=True))
    return lake


def ingest_changes_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the orders topic into an append-only lake table of row versions."""
    return read_lake(spark, ingest(spark, folder))


def batch_lake(spark: SparkSession, folder: str) -> DataFrame:
    """The lake rows the ingest produces, computed as one batch plan."""
    return lake_rows(orders_topic(spark, folder))


def lake_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Order versions and order value per status as stored in the lake."""
    return value_by(batch_lake(spark, folder), ["status"], "versions")


def lake_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of every lake column, in one pass over the rows."""
    rows = batch_lake(spark, folder)
    counts = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in LAKE_COLUMNS],
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in LAKE_COLUMNS]))
    return counts.select("rows", stacked.alias("s")).select("s.column_name", "rows", "s.nulls")


def lake_duplicate_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Lake rows stored more than once, with how many copies."""
    rows = batch_lake(spark, folder)
    return rows.groupBy(*LAKE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def compact_lake(spark: SparkSession, folder: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Ingest the topic, compact the lake's small files, and return the rows the
    compacted table holds (the same multiset as before)."""
    lake = ingest(spark, folder)
    compact(spark, lake, target_bytes)
    # The ingest stream resumes from its checkpoint after the compaction.
    ingest(spark, folder, lake=lake)
    return read_lake(spark, lake)


SERVING_SQL = """
CREATE OR REPLACE VIEW {db}.{view} AS
SELECT id,
       coalesce(date_trunc('SECOND', order_date), TIMESTAMP '1970-01-01 00:00:00+00:00') AS order_date,
       coalesce(customer_name, '') AS customer_name,
       coalesce(product_name, '') AS product_name,
       coalesce(price, 0.0D) AS price,
       coalesce(quantity, 0) AS quantity,
       coalesce(status, '') AS status
FROM ({rows})
"""


def serve(spark: SparkSession, lake: str, db: str = "shop", table: str = "orders_lake",
          view: str = "orders_serving", db_location: str | None = None) -> DataFrame:
    """Register the lake for SQL: database ``db``, ``db.table`` with all committed rows, and the
    serving view ``db.view`` over it with whole-second UTC times and no nulls (empty text,
    zero numbers, the epoch).

    Registration is idempotent and done once: rows that the lake gains later, by ingest or
    seeding, show up at once, and a compaction changes nothing.
    """
    use_utc(spark)
    register_table(spark, db, table, lake, db_location)
    spark.sql(SERVING_SQL.format(db=db, view=view, rows=f"SELECT * FROM {db}.{table}"))
    return spark.table(f"{db}.{view}")


def serve_orders_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic and expose the lake to SQL under serving types."""
    lake = ingest(spark, folder)
    db = "shop_" + lake.rsplit("-", 1)[-1][:12]
    return serve(spark, lake, db=db, db_location=f"{lake}/_catalog")


def purge_deleted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic and take every version of orders deleted at the source out of the lake.

    An order counts as deleted if its last change is a delete.  The files that held such rows were
    made by this run and are removed, so nothing of them can be read again.
    """
    lake = ingest(spark, folder)
    deleted = last_changes(keyed_changes(orders_topic(spark, folder)), ("op",)).where("op = 'd'")
    for path in purge(spark, lake, deleted.select("id")):
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
    # The ingest stream resumes from its checkpoint after the purge.
    ingest(spark, folder, lake=lake)
    return read_lake(spark, lake)


def compaction_bins(spark: SparkSession, folder: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Plan which landing files of the lake merge into which output file so each
    output is near ``target_bytes``: files are taken in commit order (then
    name) and cut at every multiple of ``target_bytes`` of running size, each
    file joining the bin in which it starts.

    Works on file metadata, one row per file; the running size is a sliced
    running sum, so a very long file list is spread over tasks.
    """
    lake = ingest(spark, folder)
    files = (
        spark.read.schema(LAKE).parquet(landing(lake))
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_size").alias("bytes"),
            F.col("_metadata.file_modification_time").alias("modified"),
        )
        .distinct()
        .withColumn("_all", F.lit(0))
    )
    order = [F.unix_micros("modified"), F.col("file")]
    cum = running_sum(files, ["_all"], order, F.col("bytes"), "before", inclusive=False)
    binned = cum.withColumn("bin", F.floor(F.col("before") / F.lit(target_bytes)).cast("long"))
    totals = binned.groupBy("bin").agg(F.sum("bytes").alias("bin_bytes"))
    return binned.join(totals, "bin").select("bin", "file", "bytes", "bin_bytes")
