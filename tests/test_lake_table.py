"""The lake table: compaction keeps rows and resumes ingest; SQL serving types."""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from tidemark.operators.lake import lake_rows
from tidemark.plans import lake as lake_jobs
from tidemark.plans import lake_log
from tidemark.sources.lake import append_rows, compact, generations, landing, purge, read_lake
from tidemark.sources.tables import ORDERS_TOPIC, read_topic, read_topic_stream
from tidemark.streaming.ingest import run_ingest
from tidemark.streaming.runs import finish

from .compare import rows_of
from .conftest import data_dir


def landing_files(lake):
    return glob.glob(os.path.join(landing(lake), "*.parquet"))


def test_compaction_keeps_rows_and_ingest_resumes(spark):
    root = tempfile.mkdtemp(prefix="run-compact-")
    src = os.path.join(root, "src")
    raw = read_topic(spark, data_dir("sf0.001"))
    raw.where(F.col("offset") % 2 == 0).write.parquet(os.path.join(src, "a"))
    lake, cp = os.path.join(root, "lake"), os.path.join(root, "cp")

    def ingest():
        stream = read_topic_stream(spark, os.path.join(src, "*"), [ORDERS_TOPIC])
        finish(run_ingest(stream, lake, cp))

    ingest()
    before = rows_of(read_lake(spark, lake).collect())
    files_before = len(landing_files(lake))
    stats = compact(spark, lake, target_bytes=1 << 30)
    assert stats["rows"] == len(before) and stats["files_out"] <= files_before
    assert rows_of(read_lake(spark, lake).collect()) == before
    compacted = glob.glob(os.path.join(generations(spark, lake)[0].replace("file:", ""), "*.parquet"))
    assert len(compacted) <= files_before
    # Ingest continues into the landing folder; new rows appear once, old rows stay once.
    raw.where(F.col("offset") % 2 == 1).write.parquet(os.path.join(src, "b"))
    ingest()
    want = lake_rows(raw.where(F.col("topic") == ORDERS_TOPIC))
    assert rows_of(read_lake(spark, lake).collect()) == rows_of(want.collect())
    # A second compaction only takes the files landed since the first.
    stats2 = compact(spark, lake, target_bytes=1 << 30)
    assert 0 < stats2["rows"] < len(rows_of(want.collect()))
    assert rows_of(read_lake(spark, lake).collect()) == rows_of(want.collect())


def test_uncommitted_generation_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="run-gen-")
    lake = os.path.join(root, "lake")
    stream = read_topic_stream(spark, os.path.join(data_dir("sf0.001"), "order_changes.parquet"), [ORDERS_TOPIC])
    finish(run_ingest(stream, lake, os.path.join(root, "cp")))
    rows = read_lake(spark, lake).count()
    # A compaction that stopped before committing leaves a folder without its list.
    read_lake(spark, lake).write.parquet(os.path.join(lake, "compacted", "gen-0-interrupted"))
    assert read_lake(spark, lake).count() == rows


def test_serving_view(spark):
    root = tempfile.mkdtemp(prefix="run-serve-")
    lake = os.path.join(root, "lake")
    stream = read_topic_stream(spark, os.path.join(data_dir("odd"), "order_changes.parquet"), [ORDERS_TOPIC])
    finish(run_ingest(stream, lake, os.path.join(root, "cp")))
    view = lake_jobs.serve(spark, lake, db="serve_test")
    again = lake_jobs.serve(spark, lake, db="serve_test")  # idempotent
    assert view.count() == again.count() == read_lake(spark, lake).count()
    assert view.where(F.col("order_date").isNull() | F.col("customer_name").isNull() | F.col("price").isNull()
                      | F.col("quantity").isNull() | F.col("status").isNull()).count() == 0
    assert view.where(F.date_trunc("second", "order_date") != F.col("order_date")).count() == 0
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    nulls = read_lake(spark, lake).where(F.col("order_date").isNull()).count()
    assert view.where(F.col("order_date") == F.lit(epoch)).count() >= nulls


def test_serving_view_sees_new_and_compacted_rows_once(spark):
    root = tempfile.mkdtemp(prefix="run-serve2-")
    src = os.path.join(root, "src")
    raw = read_topic(spark, data_dir("sf0.001"))
    raw.where(F.col("offset") % 2 == 0).write.parquet(os.path.join(src, "a"))
    lake, cp = os.path.join(root, "lake"), os.path.join(root, "cp")

    def ingest():
        finish(run_ingest(read_topic_stream(spark, os.path.join(src, "*"), [ORDERS_TOPIC]), lake, cp))

    ingest()
    view = lake_jobs.serve(spark, lake, db="serve_two")
    first = view.count()
    assert first == read_lake(spark, lake).count()
    compact(spark, lake, target_bytes=1 << 30)
    assert spark.table("serve_two.orders_serving").count() == first  # before re-registering
    lake_jobs.serve(spark, lake, db="serve_two")
    assert spark.table("serve_two.orders_serving").count() == first  # pointed at the generation
    raw.where(F.col("offset") % 2 == 1).write.parquet(os.path.join(src, "b"))
    ingest()
    total = lake_rows(raw.where(F.col("topic") == ORDERS_TOPIC)).count()
    assert spark.table("serve_two.orders_serving").count() == total  # new rows without re-registering


def test_compaction_bins_match_a_plain_running_sum(spark):
    import math

    folder = data_dir("sf0.01")
    target = 20_000
    plan = lake_jobs.compaction_bins(spark, folder, target_bytes=target).collect()
    assert plan
    # Recompute from the planned files themselves: greedy cuts at multiples of the target.
    lake_dir = os.path.dirname(plan[0]["file"].replace("file:", "")).rsplit("/landing", 1)[0]
    meta = (
        spark.read.parquet(os.path.join(lake_dir, "landing"))
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"),
                F.col("_metadata.file_modification_time").alias("m"))
        .distinct().collect()
    )
    running, want = 0, {}
    for r in sorted(meta, key=lambda r: (r["m"], r["file"])):
        want[r["file"]] = math.floor(running / target)
        running += r["bytes"]
    assert {r["file"]: r["bin"] for r in plan} == want
    totals = {}
    for r in plan:
        totals[r["bin"]] = totals.get(r["bin"], 0) + r["bytes"]
    assert all(r["bin_bytes"] == totals[r["bin"]] for r in plan)


def test_seeded_lake_is_served_before_and_after_its_first_ingest(spark):
    lake = os.path.join(tempfile.mkdtemp(prefix="run-seeded-"), "lake")
    append_rows(spark, lake, lake_jobs.batch_lake(spark, data_dir("sf0.001")).limit(5))
    assert lake_jobs.serve(spark, lake, db="serve_seeded").count() == 5
    lake_jobs.ingest(spark, data_dir("sf0.001"), lake)
    rows = read_lake(spark, lake).count()
    assert rows > 5
    assert spark.table("serve_seeded.orders_serving").count() == rows  # without re-registering


def test_table_view_and_readers_agree_through_every_change(spark):
    root = tempfile.mkdtemp(prefix="run-changes-")
    src, lake, cp = (os.path.join(root, name) for name in ("src", "lake", "cp"))
    raw = read_topic(spark, data_dir("sf0.001")).where(F.col("topic") == ORDERS_TOPIC)

    def land(part):
        raw.where(F.col("offset") % 3 == part).repartition(4).write.parquet(os.path.join(src, str(part)))
        finish(run_ingest(read_topic_stream(spark, os.path.join(src, "*"), [ORDERS_TOPIC]), lake, cp))

    def agreed():
        """The lake's rows, seen alike by all readers, and the number of files that hold them."""
        rows = rows_of(read_lake(spark, lake).collect())
        assert rows == rows_of(spark.table("serve_all.orders_lake").collect())
        assert len(rows) == spark.table("serve_all.orders_serving").count()
        return rows, len(read_lake(spark, lake).inputFiles())

    land(0)
    lake_jobs.serve(spark, lake, db="serve_all")
    _, files = agreed()
    compact(spark, lake)
    rows, after = agreed()
    assert after < files
    append_rows(spark, lake, lake_rows(raw).limit(5))  # a late seed
    assert len(agreed()[0]) == len(rows) + 5
    land(1)
    seen, _ = agreed()
    ids = spark.createDataFrame([(7,)], "id int")
    replaced = purge(spark, lake, ids)
    left, _ = agreed()
    assert left == [r for r in seen if r[0] != ("i", 7)] and len(left) < len(seen)
    assert replaced and not set(read_lake(spark, lake).inputFiles()) & set(replaced)
    assert purge(spark, lake, ids) == []
    land(2)
    assert len(agreed()[0]) == len(left) + lake_rows(raw.where(F.col("offset") % 3 == 2)).count()


def test_skipped_changes_are_appended_once(spark):
    lake = os.path.join(tempfile.mkdtemp(prefix="run-backfill-"), "lake")
    append_rows(spark, lake, lake_jobs.batch_lake(spark, data_dir("sf0.01")).limit(5))
    first = rows_of(lake_log.backfill_skipped_changes(spark, data_dir("sf0.01"), lake).collect())
    again = rows_of(lake_log.backfill_skipped_changes(spark, data_dir("sf0.01"), lake).collect())
    assert first and first == again and read_lake(spark, lake).count() == len(first) + 5


def test_purge_works_out_its_ids_once(spark):
    lake = os.path.join(tempfile.mkdtemp(prefix="run-purge-"), "lake")
    append_rows(spark, lake, lake_jobs.batch_lake(spark, data_dir("sf0.001")))
    worked_out = spark.sparkContext.accumulator(0)

    def seen(i):
        worked_out.add(1)
        return i

    held = sorted({r.id for r in read_lake(spark, lake).collect()})
    ids = spark.createDataFrame([(i,) for i in held[:5]], "id int").select(F.udf(seen, "int")("id").alias("id"))
    assert purge(spark, lake, ids)
    assert worked_out.value == 5
    assert sorted({r.id for r in read_lake(spark, lake).collect()}) == held[5:]
