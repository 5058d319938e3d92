"""Approximate jobs stay within 5% of the exact answers."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions.cleaning import millis_to_timestamp, normalize_name, utc_date
from tidemark.plans import activity, state

from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers(spark, scale):
    folder = data_dir(scale)
    ins = activity.inserts(spark, folder).where(F.col("customer_name").isNotNull() & F.col("ts_ms").isNotNull())
    exact = {
        r["day"]: r["n"]
        for r in ins.groupBy(utc_date(millis_to_timestamp(F.col("ts_ms"))).alias("day"))
        .agg(F.countDistinct(normalize_name(F.col("customer_name"))).alias("n")).collect()
    }
    got = {r["day"]: r["customers"] for r in activity.approx_distinct_customers_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quantiles(spark, scale):
    folder = data_dir(scale)
    cur = state.current_orders(spark, folder).where(F.col("price").isNotNull())
    exact = {
        r["status"]: r
        for r in cur.groupBy("status").agg(
            *[F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY price)").alias(n)
              for p, n in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))]
        ).collect()
    }
    got = {r["status"]: r for r in state.approx_price_quantiles(spark, folder).collect()}
    assert set(got) == set(exact)
    for status, e in exact.items():
        for c in ("p50", "p90", "p99"):
            assert abs(got[status][c] - e[c]) <= 0.05 * abs(e[c]), (status, c, got[status][c], e[c])
