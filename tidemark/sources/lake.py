"""The lake table on files: streaming appends, batch reads, compaction, catalog.

Layout under the lake folder:

* ``landing/`` — the streaming file sink; its ``_spark_metadata`` log lists the
  committed files, so readers never see a half-written batch.
* ``compacted/gen-*/`` — one folder per compaction run, holding large files
  made from a fixed list of landing files, and ``_consumed/`` listing those
  files.  The listing is written last, after the row count was checked; a
  generation without it is ignored.  A purge writes a generation as well and
  may list earlier ones, by name, that it stands for.

``read_lake`` opens only files that still count and returns every committed generation plus the landing rows not yet
compacted, so readers see each row once before, during and after a
compaction, and the ingest stream keeps appending to ``landing/`` throughout.
With Delta Lake installed, ``OPTIMIZE`` does the same job on a Delta table.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.schemas import LAKE, POSITION, RAW_RECORD
from tidemark.session import exists as _exists

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
"""Target file size of a compaction: Parquet's default block size."""

#: Columns that may be stored beside those of the lake, for rows appended under a key.
KEYS = [*(f for f in RAW_RECORD if f.name in POSITION), StructField("lsn", LongType())]


def landing(lake: str) -> str:
    return f"{lake.rstrip('/')}/landing"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _committed(spark: SparkSession, lake: str) -> tuple[list[str], set[str]]:
    """Committed generations, oldest first, and all that they consumed: a name for each file or generation."""
    root = f"{lake.rstrip('/')}/compacted"
    fs, p, _ = _fs(spark, root)
    folders = [status.getPath().toString() for status in fs.listStatus(p)] if fs.exists(p) else []
    found = sorted(path for path in folders if "/gen-" in path and _exists(spark, path + "/_consumed/_SUCCESS"))
    return found, {r.value for r in spark.read.text([gen + "/_consumed" for gen in found]).collect()} if found else set()


def generations(spark: SparkSession, lake: str) -> list[str]:
    """Committed generations that no later one replaces, oldest first."""
    found, consumed = _committed(spark, lake)
    return [gen for gen in found if _name(gen) not in consumed]


def _name(path: str) -> str:
    """The last part of a path; unique for files and generations, and the same however the path is written."""
    return path.rsplit("/", 1)[1]


def fresh_files(spark: SparkSession, lake: str) -> list[str]:
    """Committed landing files that no generation has consumed.

    Spark's file index lists the landing files on its driver anyway; none is opened here.
    """
    if not _exists(spark, landing(lake)):
        return []
    consumed = _committed(spark, lake)[1]
    return sorted(path for path in spark.read.schema(LAKE).parquet(landing(lake)).inputFiles() if _name(path) not in consumed)


def read_lake(spark: SparkSession, lake: str, table_format: str = "parquet", as_of: str | None = None) -> DataFrame:
    """Batch scan of all committed lake rows, each exactly once.

    With ``table_format="delta"`` (Delta Lake must be installed) ``lake`` is a Delta table, and
    ``as_of`` may name a past time whose version is read.
    """
    if table_format == "delta":
        reader = spark.read.format("delta")
        return (reader.option("timestampAsOf", as_of) if as_of else reader).load(lake)
    paths = [*generations(spark, lake), *fresh_files(spark, lake)]
    return spark.read.schema(LAKE).parquet(*paths) if paths else spark.createDataFrame([], LAKE)


def write_lake(rows: DataFrame, lake: str, checkpoint: str, available_now: bool = False,
               processing_time: str | None = None, table_format: str = "parquet"):
    """Start appending a stream of lake rows to the lake's landing folder, or to the Delta table ``lake``."""
    writer = (
        rows.writeStream.format(table_format)
        .outputMode("append")
        .option("path", lake if table_format == "delta" else landing(lake))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def compact(spark: SparkSession, lake: str, target_bytes: int = DEFAULT_TARGET_BYTES, table_format: str = "parquet") -> dict:
    """Merge the landing files not yet compacted into files near ``target_bytes``.

    The list of committed landing files to merge is fixed first, so files landing
    meanwhile are left for the next run.  Their rows are written to a new
    generation folder without a shuffle, the row count is checked, and the
    generation is committed by writing its list of consumed files; from then on
    readers open it instead of them.  Rows are neither filtered, sorted nor
    deduplicated.  Returns counts of files and rows.

    A Delta table is compacted by its own ``OPTIMIZE``, which picks the file size.
    """
    if table_format == "delta":
        stats = spark.sql(f"OPTIMIZE delta.`{lake}`").first()["metrics"]
        return {"files_in": stats["numFilesRemoved"], "files_out": stats["numFilesAdded"]}
    files = fresh_files(spark, lake)
    if not files:
        return {"files_in": 0, "files_out": 0, "rows": 0}
    rows = spark.read.schema(LAKE).parquet(*files)
    sizes = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
    n_out = max(1, math.ceil((sizes.agg(F.sum("file_size")).first()[0] or 0) / target_bytes))
    # Merging read partitions into n_out writers needs no shuffle.
    gen, written = _commit(spark, lake, rows.coalesce(n_out), files)
    return {"files_in": len(files), "files_out": n_out, "rows": written, "generation": gen}


def _commit(spark: SparkSession, lake: str, rows: DataFrame, consumed: list[str], replaces: list[str] = ()) -> tuple[str, int]:
    """Write ``rows`` as a generation that stands for the landing files ``consumed`` and the generations ``replaces``."""
    gen, expected = f"{lake.rstrip('/')}/compacted/gen-{_stamp()}", rows.count()
    rows.write.mode("errorifexists").parquet(gen)
    written = spark.read.schema(LAKE).parquet(gen).count()
    if written != expected:
        raise RuntimeError(f"{gen} has {written} rows, expected {expected}; it is left uncommitted")
    _mark_committed(spark, gen, [_name(path) for path in [*consumed, *replaces]])
    return gen, written


def _mark_committed(spark: SparkSession, gen: str, consumed: list[str]) -> None:
    """Write what a generation consumed, after a line that names it, as proof for SQL that it is committed."""
    lines = [(f"+{_name(gen)}",), *((name,) for name in consumed)]
    spark.createDataFrame(lines, "value string").coalesce(1).write.text(gen + "/_consumed")


def purge(spark: SparkSession, lake: str, ids: DataFrame) -> list[str]:
    """Take all rows of ``ids (id)`` out of the lake; returns the files and generations that held them.

    Only landing files and generations with such a row are rewritten.  Readers see the lake as it was
    until the new generation is committed, and ingest goes on from its checkpoint.  What is
    returned is no longer read, but still holds the rows: remove it from the store to erase them
    (SQL on the lake then needs ``spark.sql.files.ignoreMissingFiles``).

    The ids are worked out once, as several passes need them, and kept by Spark until the end.
    """
    files, gens = fresh_files(spark, lake), generations(spark, lake)
    if not files and not gens:
        return []
    gone = ids.select("id").distinct().persist()
    try:
        return _rewrite_without(spark, lake, gone, files, gens)
    finally:
        gone.unpersist()


def _rewrite_without(spark: SparkSession, lake: str, ids: DataFrame, files: list[str], gens: list[str]) -> list[str]:
    """Replace those of ``files`` and ``gens`` that hold rows of ``ids (id)``, each given once; returns them."""
    schema = StructType([*LAKE, *KEYS])  # some rows were appended under a key
    place = F.col("_metadata.file_path")
    held = spark.read.schema(schema).parquet(*gens, *files).select("id", place.alias("path")).join(
        ids, "id", "left_semi").select("path").distinct()
    touched = {r.path for r in held.collect()}  # one path for each file
    names = {_name(path) for path in touched}
    old_files = [path for path in files if _name(path) in names]
    old_gens = [gen for gen in gens if any(f"/{_name(gen)}/" in path for path in touched)]
    if old_files or old_gens:
        kept = spark.read.schema(schema).parquet(*old_gens, *old_files).join(ids, "id", "left_anti")
        _commit(spark, lake, kept.select(schema.fieldNames()), old_files, old_gens)
    return old_files + old_gens


def _stamp() -> str:
    import time

    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def register_table(spark: SparkSession, db: str, name: str, lake: str, db_location: str | None = None) -> None:
    """Idempotently create ``db`` (at ``db_location`` when given), the external table
    ``db.name_landing`` over the lake's landing files, and ``db.name`` with all committed rows.

    The latter is a view over file patterns, which every query lists afresh: rows landed,
    appended or compacted later need no new registration.  A lake that lacks landing files or
    a generation gets an empty one, so that the patterns match."""
    if not _exists(spark, landing(lake)):
        spark.createDataFrame([], LAKE).write.parquet(landing(lake))
    if not generations(spark, lake):
        append_rows(spark, lake, spark.createDataFrame([], LAKE))
    where = f" LOCATION '{db_location}'" if db_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LAKE.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name}_landing ({columns}) USING parquet LOCATION '{landing(lake)}'")
    gens, names = f"{lake.rstrip('/')}/compacted/gen-*", ", ".join(LAKE.fieldNames())
    spark.sql(f"""
        CREATE OR REPLACE VIEW {db}.{name} AS
        WITH marks AS (SELECT value FROM text.`{gens}/_consumed`),
        compacted AS (SELECT {names}, regexp_extract(_metadata.file_path, '/(gen-[^/]+)/', 1) AS _gen FROM parquet.`{gens}`),
        landed AS (SELECT {names}, _metadata.file_name AS _file FROM parquet.`{landing(lake)}`)
        SELECT {names} FROM compacted LEFT SEMI JOIN marks ON concat('+', _gen) = value LEFT ANTI JOIN marks ON _gen = value
        UNION ALL
        SELECT {names} FROM landed LEFT ANTI JOIN marks ON _file = value""")


def append_rows(spark: SparkSession, lake: str, rows: DataFrame, key: list[str] | None = None) -> str:
    """Append a batch of lake rows (such as a snapshot seed) as a generation of
    its own, committed by an empty list of consumed landing files.

    Columns in ``key`` are stored beside those of the lake, whose readers do not see them."""
    gen = f"{lake.rstrip('/')}/compacted/gen-{_stamp()}"
    rows.select(*LAKE.fieldNames(), *(c for c in key or [] if c not in LAKE.fieldNames())).write.mode("errorifexists").parquet(gen)
    _mark_committed(spark, gen, [])
    return gen


def read_appended(spark: SparkSession, lake: str, key: list[str]) -> DataFrame:
    """The rows appended under a ``key`` (record positions, or ``id`` and ``lsn``), with it."""
    schema = StructType([*LAKE, *(f for f in KEYS if f.name in key)])
    gens = generations(spark, lake)
    rows = spark.read.schema(schema).parquet(*gens) if gens else spark.createDataFrame([], schema)
    return rows.where(F.col(key[-1]).isNotNull())


def append_once(spark: SparkSession, lake: str, rows: DataFrame, key: list[str]) -> None:
    """``append_rows`` for the rows whose ``key`` no earlier call has appended.

    The key is stored with the rows, so both are committed together and a run that
    was stopped can simply be repeated.  Runs must not overlap.
    """
    new = rows.join(read_appended(spark, lake, key).select(key), key, "left_anti")
    append_rows(spark, lake, new, key)
