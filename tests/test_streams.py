"""Streams give the batch result for any split of the input, and restarts add nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.operators.changes import current_state, keyed_changes
from tidemark.operators.lake import lake_rows
from tidemark.sources.lake import read_lake
from tidemark.sources.tables import ORDERS_TOPIC, read_topic, read_topic_stream
from tidemark.streaming import aggregates, mirror
from tidemark.streaming.alerts import alert_stream, run_alerts
from tidemark.streaming.ingest import run_ingest
from tidemark.streaming.runs import finish

from .compare import rows_of
from .conftest import data_dir


@pytest.fixture(scope="module")
def topic_files(spark):
    """The small topic table split into six files by offset, delivered one per batch."""
    folder = tempfile.mkdtemp(prefix="run-topic-")
    raw = read_topic(spark, data_dir("sf0.001"))
    raw.repartitionByRange(6, "offset", "partition").write.parquet(os.path.join(folder, "all"))
    return folder


def split_dirs(spark, folder):
    """Move the files into two folders: the first four, and the rest."""
    files = sorted(f for f in os.listdir(os.path.join(folder, "all")) if f.endswith(".parquet"))
    first, rest = os.path.join(folder, "first"), os.path.join(folder, "rest")
    os.makedirs(first, exist_ok=True)
    os.makedirs(rest, exist_ok=True)
    for i, f in enumerate(files):
        target = first if i < 4 else rest
        os.link(os.path.join(folder, "all", f), os.path.join(target, f))
    return first, rest


def test_ingest_stream_equals_batch_and_restart_adds_nothing(spark, topic_files):
    root = tempfile.mkdtemp(prefix="run-lake-")
    src_dir = os.path.join(root, "src")
    os.makedirs(src_dir)
    first, rest = split_dirs(spark, topic_files)
    for f in os.listdir(first):
        os.link(os.path.join(first, f), os.path.join(src_dir, f))
    lake, cp = os.path.join(root, "lake"), os.path.join(root, "cp")

    def run():
        finish(run_ingest(read_topic_stream(spark, src_dir, [ORDERS_TOPIC], max_files_per_trigger=1), lake, cp))

    run()
    partial = read_lake(spark, lake).count()
    run()  # restart with no new input
    assert read_lake(spark, lake).count() == partial
    for f in os.listdir(rest):
        os.link(os.path.join(rest, f), os.path.join(src_dir, f))
    run()  # new files after the restart are read exactly once
    want = lake_rows(read_topic(spark, data_dir("sf0.001"), [ORDERS_TOPIC]))
    assert rows_of(read_lake(spark, lake).collect()) == rows_of(want.collect())


def test_alert_stream_equals_batch(spark, topic_files):
    root = tempfile.mkdtemp(prefix="run-alerts-")
    src = read_topic_stream(spark, os.path.join(topic_files, "all"), max_files_per_trigger=2)
    finish(run_alerts(src, os.path.join(root, "out"), os.path.join(root, "cp")))
    got = spark.read.parquet(os.path.join(root, "out"))
    want = alert_stream(read_topic(spark, data_dir("sf0.001")))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_mirror_equals_current_state(spark, topic_files):
    root = tempfile.mkdtemp(prefix="run-mirror-")
    src = read_topic_stream(spark, os.path.join(topic_files, "all"), [ORDERS_TOPIC], max_files_per_trigger=1)
    finish(mirror.run_mirror(src, os.path.join(root, "t"), os.path.join(root, "cp")))
    got = mirror.read_mirror(spark, os.path.join(root, "t"))
    want = current_state(keyed_changes(read_topic(spark, data_dir("sf0.001"), [ORDERS_TOPIC])))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_windowed_counts_equal_batch(spark, topic_files):
    root = tempfile.mkdtemp(prefix="run-windows-")
    src = read_topic_stream(spark, os.path.join(topic_files, "all"), max_files_per_trigger=1)
    finish(aggregates.run_updates(aggregates.hourly_insert_value(src), os.path.join(root, "u"), os.path.join(root, "cp")))
    got = aggregates.read_updates(spark, os.path.join(root, "u"), ["hour"], ["inserts", "order_value"])
    want = aggregates.hourly_insert_value(read_topic(spark, data_dir("sf0.001")))
    assert rows_of(got.collect()) == rows_of(want.collect())
    assert got.agg(F.sum("inserts")).first()[0] > 0


def test_bounded_state_variant_runs(spark, topic_files):
    """With a generous lateness bound nothing in the test data is late, so the
    bounded-state variant gives the exact result too."""
    root = tempfile.mkdtemp(prefix="run-bounded-")
    src = read_topic_stream(spark, os.path.join(topic_files, "all"), max_files_per_trigger=1)
    groups = aggregates.changes_per_minute(src, allowed_lateness="3650 days")
    finish(aggregates.run_updates(groups, os.path.join(root, "u"), os.path.join(root, "cp")))
    got = aggregates.read_updates(spark, os.path.join(root, "u"), ["window_start", "op"], ["records"])
    want = aggregates.changes_per_minute(read_topic(spark, data_dir("sf0.001")))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_alert_and_mirror_restarts_change_nothing(spark, topic_files):
    root = tempfile.mkdtemp(prefix="run-restart-")
    path = os.path.join(topic_files, "all")

    def alerts():
        finish(run_alerts(read_topic_stream(spark, path, max_files_per_trigger=3), os.path.join(root, "a"),
                          os.path.join(root, "cpa")))
        return rows_of(spark.read.parquet(os.path.join(root, "a")).collect())

    def mirrored():
        src = read_topic_stream(spark, path, [ORDERS_TOPIC], max_files_per_trigger=3)
        finish(mirror.run_mirror(src, os.path.join(root, "m"), os.path.join(root, "cpm")))
        return rows_of(mirror.read_mirror(spark, os.path.join(root, "m")).collect())

    first_alerts, first_mirror = alerts(), mirrored()
    assert alerts() == first_alerts
    assert mirrored() == first_mirror


def test_alerts_as_text_lines(spark, topic_files):
    root = tempfile.mkdtemp(prefix="run-alert-text-")
    src = read_topic_stream(spark, os.path.join(topic_files, "all"), max_files_per_trigger=2)
    finish(run_alerts(src, os.path.join(root, "out"), os.path.join(root, "cp"), fmt="text"))
    lines = [r["value"] for r in spark.read.text(os.path.join(root, "out")).collect()]
    want = alert_stream(read_topic(spark, data_dir("sf0.001"))).collect()
    assert sorted(lines) == sorted(f"{r['alert_id']}\t{r['message']}" for r in want)


def test_mirror_keeps_two_versions_of_its_run(spark, topic_files):
    root = tempfile.mkdtemp(prefix="run-mirror-keep-")
    src = read_topic_stream(spark, os.path.join(topic_files, "all"), [ORDERS_TOPIC], max_files_per_trigger=1)
    finish(mirror.run_mirror(src, os.path.join(root, "t"), os.path.join(root, "cp")))
    versions = [d for d in os.listdir(os.path.join(root, "t")) if d.startswith("v-")]
    assert len(versions) == 2
    want = current_state(keyed_changes(read_topic(spark, data_dir("sf0.001"), [ORDERS_TOPIC])))
    assert rows_of(mirror.read_mirror(spark, os.path.join(root, "t")).collect()) == rows_of(want.collect())


def test_sla_join_across_micro_batches(spark, topic_files):
    import duckdb

    from tidemark.plans.duckdb_sql import BY_JOB
    from tidemark.sources.tables import read_alert_deliveries
    from tidemark.streaming import sla

    from .compare import mismatch

    root = tempfile.mkdtemp(prefix="run-sla-")
    deliveries = read_alert_deliveries(spark, data_dir("sf0.001"))
    # Deliveries arrive in four files in reverse time order, records in six files.
    deliveries.repartitionByRange(4, F.col("delivered_at").desc()).write.parquet(os.path.join(root, "d"))
    d_stream = spark.readStream.schema(deliveries.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(root, "d"))
    src = read_topic_stream(spark, os.path.join(topic_files, "all"), max_files_per_trigger=1)
    finish(*sla.run_sla(src, d_stream, os.path.join(root, "out")))
    got = sla.read_sla(spark, os.path.join(root, "out")).collect()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = data_dir("sf0.001")
    for t in ("order_changes", "alert_deliveries"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(BY_JOB["alert_sla_stream"]).fetchall()
    assert any(r[3] for r in want) and not all(r[3] for r in want)
    diff = mismatch(got, want)
    assert not diff, diff
