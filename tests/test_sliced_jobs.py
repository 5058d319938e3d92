"""Order-dependent jobs give the SQL answer when every busy key is sliced."""

import pytest

from tidemark.operators.sequence import SLICE_ROWS_CONF
from tidemark.plans import activity, alerts, state, topic, trends
from tidemark.plans.duckdb_sql import BY_JOB

from .compare import duck, mismatch
from .conftest import data_dir

JOBS = {
    "before_image_breaks": state.before_image_breaks,
    "status_durations": state.status_durations,
    "order_history_scd2": state.order_history_scd2,
    "late_records": topic.late_records,
    "customer_sessions": activity.customer_sessions,
    "consumer_group_resets": alerts.consumer_group_resets,
    "status_daily_trend": trends.status_daily_trend,
    "order_value_changes_daily": trends.order_value_changes_daily,
}


@pytest.fixture
def small_slices(spark):
    spark.conf.set(SLICE_ROWS_CONF, "7")
    yield
    spark.conf.unset(SLICE_ROWS_CONF)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_sliced_job_matches_sql(spark, small_slices, name):
    folder = data_dir("sf0.01")
    got = JOBS[name](spark, folder).collect()
    want = duck(folder).execute(BY_JOB[name]).fetchall()
    diff = mismatch(got, want)
    assert not diff, diff
