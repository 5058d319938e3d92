"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

import pytest

from tidemark.plans import activity, alerts, state, topic, trends

from .conftest import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_current_orders_parses_once_and_prunes(spark):
    text = plan_text(state.current_orders(spark, data_dir("sf0.01")))
    assert text.count("from_json(") == 1
    assert "EqualTo(topic,shopcdc.public.orders)" in text
    assert "ReadSchema: struct<value:binary,topic:string>" in text
    assert "partial_max_by" in text


def test_key_jobs_do_not_read_values(spark):
    text = plan_text(topic.hot_keys(spark, data_dir("sf0.01")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("value" not in line for line in schemas)


@pytest.mark.parametrize(
    "job",
    [topic.hot_keys, state.reconcile_stream_with_snapshots, trends.status_daily_trend, alerts.consumer_lag,
     state.before_image_breaks],
)
def test_no_cartesian_or_nested_loop_joins(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("job", [topic.ingest_freshness, alerts.alert_latency])
def test_percentiles_hold_no_group_in_memory(spark, job):
    assert "percentile" not in plan_text(job(spark, data_dir("sf0.001")))


def test_each_pair_is_counted_in_one_task(spark):
    baskets = [(1, "a"), (1, "b"), (1, "c"), (2, "c"), (2, "b"), (3, "a")]
    pairs = activity.pairs_within(spark.createDataFrame(baskets, "basket int, item string"), ["basket"], "item")
    assert sorted(map(tuple, pairs.collect())) == [("a", "b", 1), ("a", "c", 1), ("b", "c", 2)]
    assert "hashpartitioning(a#" not in plan_text(pairs)  # no partial counts that would be sent on
