"""A keyed mirror of the source table, kept current from the change stream.

Each micro-batch is reduced to the last change per key, merged with the
mirror's previous version by lsn (newer changes win, older and repeated ones
are ignored, deletes leave a marker so late older changes stay ignored) and
written as the next version, named by the batch id.  A retried batch rewrites
its own version, so a restart never applies a batch twice.  On Parquet every
batch rewrites the mirror; a table format with ``MERGE`` rewrites only the
touched files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.changes import cleaned, keyed_changes, last_changes
from tidemark.schemas import LAKE_COLUMNS
from tidemark.streaming.runs import with_trigger

MIRROR_COLUMNS = LAKE_COLUMNS + ["last_lsn", "deleted"]


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        full = st.getPath().toString()
        if name.startswith("v-") and fs.exists(jvm.org.apache.hadoop.fs.Path(full + "/_SUCCESS")):
            out.append((int(name[2:]), full))
    return sorted(out)


def _latest(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    done = [path for v, path in _versions(spark, root) if before is None or v < before]
    return done[-1] if done else None


def _batch_rows(batch: DataFrame) -> DataFrame:
    last = last_changes(batch)
    return last.select(
        "id", *cleaned("after")[1:], F.col("lsn").alias("last_lsn"), (F.col("op") == "d").alias("deleted")
    )


def merge_batch_delta(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Merge one micro-batch into a Delta table with ``MERGE``: newer changes
    replace or delete the key; older and repeated ones are ignored.  Deleted
    keys keep a marker row so that a late older change stays ignored."""
    from delta.tables import DeltaTable

    rows = _batch_rows(batch)
    if not DeltaTable.isDeltaTable(spark, path):
        rows.write.format("delta").save(path)
        return
    (
        DeltaTable.forPath(spark, path).alias("m")
        .merge(rows.alias("b"), "m.id = b.id")
        .whenMatchedUpdateAll(condition="b.last_lsn > m.last_lsn")
        .whenNotMatchedInsertAll()
        .execute()
    )


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int,
                written: list[str] | None = None, keep: int = 2) -> None:
    """Write the mirror's next version from the previous one and this batch.

    ``written`` lists the versions this running stream has written; all but
    the newest ``keep`` of those are removed, so storage stays bounded while a
    reader of the previous version can finish.  Versions from earlier runs are
    left in place.
    """
    rows = _batch_rows(batch)
    prev = _latest(spark, root, before=batch_id)
    if prev is not None:
        rows = rows.unionByName(spark.read.parquet(prev))
    merged = rows.groupBy("id").agg(F.max_by(F.struct(*MIRROR_COLUMNS[1:]), F.col("last_lsn")).alias("m"))
    target = f"{root}/v-{batch_id:020d}"
    merged.select("id", "m.*").write.mode("overwrite").parquet(target)
    if written is not None:
        if target not in written:
            written.append(target)
        while len(written) > keep:
            _remove(spark, written.pop(0))


def _remove(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def run_mirror(source: DataFrame, root: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None, table_format: str = "parquet") -> StreamingQuery:
    """Keep the mirror at ``root`` current; ``table_format="delta"`` merges in
    place (Delta Lake must be installed), otherwise versions are rewritten."""
    spark = source.sparkSession
    changes = keyed_changes(source)
    written: list[str] = []
    if table_format == "delta":
        step = lambda df, bid: merge_batch_delta(spark, root, df)
    else:
        step = lambda df, bid: merge_batch(spark, root, df, bid, written)
    writer = changes.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, processing_time).start()


def read_mirror(spark: SparkSession, root: str, table_format: str = "parquet") -> DataFrame:
    """Live rows of the mirror (its latest committed version on Parquet)."""
    if table_format == "delta":
        return spark.read.format("delta").load(root).where(~F.col("deleted")).select(*LAKE_COLUMNS, "last_lsn")
    latest = _latest(spark, root)
    if latest is None:
        from tidemark.schemas import LAKE
        from pyspark.sql import types as T

        return spark.createDataFrame([], T.StructType(LAKE.fields + [T.StructField("last_lsn", T.LongType())]))
    return spark.read.parquet(latest).where(~F.col("deleted")).select(*LAKE_COLUMNS, "last_lsn")
