"""Resuming the alert job from committed offsets, with commits made up for the test."""

import datetime as dt
import os
import tempfile

import duckdb

from tidemark.plans import streams
from tidemark.plans.duckdb_sql import BY_JOB

from .compare import mismatch
from .conftest import data_dir


def test_resume_from_early_commits(spark):
    source = data_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="run-resume-")
    os.symlink(os.path.join(source, "order_changes.parquet"), os.path.join(folder, "order_changes.parquet"))
    t = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
    # Invented commits: partitions 0-5 mid-log (one reset backwards), 6 and 7 never committed.
    commits = [("order-alerts", "shopcdc.public.orders", p, 300 + 10 * p, t, None) for p in range(6)]
    commits += [("order-alerts", "shopcdc.public.orders", 0, 900, t - dt.timedelta(hours=6), None),
                ("order-alerts", "shopcdc.public.orders", 1, 100, t, None),
                ("bi-export", "shopcdc.public.orders", 7, 5000, t, "x")]
    spark.createDataFrame(
        commits, "group_id string, topic string, partition int, offset bigint, committed_at timestamp, metadata string"
    ).write.parquet(os.path.join(folder, "consumer_offsets.parquet"))
    got = streams.resume_alerts_after_commit(spark, folder).collect()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW order_changes AS SELECT * FROM read_parquet('{folder}/order_changes.parquet')")
    con.execute(f"CREATE VIEW consumer_offsets AS SELECT * FROM read_parquet('{folder}/consumer_offsets.parquet/*.parquet')")
    want = con.execute(BY_JOB["resume_alerts_after_commit"]).fetchall()
    assert len(want) > 0
    diff = mismatch(got, want)
    assert not diff, diff
