"""Source-side jobs: bulk loads into the source table and its snapshots.

Rows proposed for loading get the source's defaults and are checked against
its constraints and existing keys; snapshots turn into change events, are
compared with each other and summarised, and can seed an empty lake table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import capture
from tidemark.plans.common import ts
from tidemark.schemas import ORDER_COLUMNS
from tidemark.session import run_folder, use_utc
from tidemark.sources.lake import append_rows, read_lake
from tidemark.sources.publish import publish_records
from tidemark.sources.tables import read_imports, read_snapshots

IMPORT_COLUMNS = ["import_id", "id"] + ORDER_COLUMNS


def _ntz(text: str):
    return F.lit(text).cast("timestamp_ntz")


def apply_defaults(spark: SparkSession, folder: str, load_time: str = "2026-04-01 00:00:00") -> DataFrame:
    """Import rows with the source defaults filled in (status PENDING, order_date
    the load time) where the row omitted the column."""
    rows = capture.apply_defaults(read_imports(spark, folder), _ntz(load_time))
    return rows.select(*IMPORT_COLUMNS)


def check_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Import rows the source table would refuse, with each rule broken."""
    return capture.check_contract(read_imports(spark, folder))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    snaps = read_snapshots(spark, folder)
    newest = snaps.agg(F.max("snapshot_at").alias("snapshot_at"))
    # ``newest`` is a single row.
    return snaps.join(F.broadcast(newest), "snapshot_at")


def import_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Import rows whose requested key already exists in the latest snapshot."""
    existing = latest_snapshot(spark, folder).dropDuplicates(["id"]).select(
        "id", F.col("status").alias("existing_status")
    )
    rows = read_imports(spark, folder).where(F.col("id").isNotNull()).select("import_id", "id").dropDuplicates(["import_id"])
    return rows.join(existing, "id").select("import_id", "id", "existing_status")


def prepare_import_load(spark: SparkSession, folder: str, load_time: str = "2026-04-01 00:00:00",
                        out: str | None = None) -> DataFrame:
    """Split an import into rows ready to load (defaults filled) and rows the
    source would refuse, with the rules they break; both are written out and
    the accepted rows returned."""
    rows = apply_defaults(spark, folder, load_time).dropDuplicates(["import_id"])
    broken = check_contract(spark, folder).unionByName(
        import_conflicts(spark, folder).select("import_id", F.lit("key_exists").alias("rule"))
    )
    accepted = rows.join(broken.select("import_id").distinct(), "import_id", "left_anti")
    refused = rows.join(
        broken.groupBy("import_id").agg(F.sort_array(F.collect_set("rule")).alias("rules")), "import_id"
    )
    out = out or run_folder(spark, "import_load")
    accepted.write.mode("errorifexists").parquet(f"{out}/accepted")
    refused.write.mode("errorifexists").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/accepted")


def _snapshot(spark: SparkSession, folder: str, at: str) -> DataFrame:
    use_utc(spark)
    return read_snapshots(spark, folder).where(F.col("snapshot_at") == ts(at))


def snapshot_changes(spark: SparkSession, folder: str, snapshot_at: str = "2026-03-12 00:00:00") -> DataFrame:
    """Initial-load change events of one source snapshot: one read event per row."""
    return capture.snapshot_changes(_snapshot(spark, folder, snapshot_at))


def diff_snapshots(spark: SparkSession, folder: str, old_at: str = "2026-03-12 00:00:00",
                   new_at: str = "2026-03-22 00:00:00") -> DataFrame:
    """Net inserts, updates and deletes between two source snapshots."""
    return capture.diff_changes(_snapshot(spark, folder, old_at), _snapshot(spark, folder, new_at))


def encode_changes(spark: SparkSession, folder: str, prefix: str = "shopcdc", schema: str = "public",
                   table: str = "orders") -> DataFrame:
    """The snapshot diff encoded as topic records, with a tombstone after each delete."""
    return capture.encode_changes(diff_snapshots(spark, folder), prefix, schema, table)


def snapshot_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and order value per status in each source snapshot."""
    snaps = read_snapshots(spark, folder).dropDuplicates(["id", "snapshot_at"])
    return snaps.groupBy("snapshot_at", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("order_value"),
    )


def snapshot_lake_rows(snapshot: DataFrame) -> DataFrame:
    """Lake rows of a snapshot: one per distinct id, order date read as UTC."""
    return snapshot.dropDuplicates(["id"]).select(
        F.col("id").cast("int").alias("id"),
        F.col("order_date").cast("timestamp").alias("order_date"),
        "customer_name", "product_name",
        F.col("price").cast("double").alias("price"),
        "quantity", "status",
    )


def bootstrap_lake_from_snapshot(spark: SparkSession, folder: str, snapshot_at: str = "2026-03-12 00:00:00",
                                 lake: str | None = None) -> DataFrame:
    """Seed a lake table from a source snapshot when the topic no longer holds
    the initial load; returns the lake's rows."""
    lake = lake or run_folder(spark, "lake")
    append_rows(spark, lake, snapshot_lake_rows(_snapshot(spark, folder, snapshot_at)))
    return read_lake(spark, lake)


def publish_source_changes(spark: SparkSession, folder: str, table: str | None = None,
                           kafka: dict[str, str] | None = None) -> DataFrame:
    """Publish the source table to its change topic: the first export as the initial load, then the
    changes from each export to the next, with a tombstone after each delete.

    Returns the records read back from ``table`` (a new one by default); see ``publish_records``.
    """
    use_utc(spark)
    changes = capture.chained_changes(read_snapshots(spark, folder)).withColumnRenamed("snapshot_at", "timestamp")
    records = capture.encode_changes(changes, "shopcdc", "public", "orders", keep=("timestamp",)).select(
        "topic", "timestamp", "id", "op", "is_tombstone", "key", "value")
    return publish_records(records, table or run_folder(spark, "published_changes"), kafka)
