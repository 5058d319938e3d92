"""The parsed-envelope table agrees with the per-kind record counts."""

from pyspark.sql import functions as F

from tidemark.plans import stages, topic

from .conftest import data_dir


def test_parse_envelope_counts(spark):
    folder = data_dir("odd")
    env = stages.parse_envelope(spark, folder)
    kinds = {r["kind"]: r["n"] for r in topic.change_counts_by_op(spark, folder).groupBy("kind").agg(
        F.sum("records").alias("n")).collect()}
    assert env.count() == sum(kinds.values())
    assert env.where(~F.col("has_payload")).count() == kinds.get("unreadable", 0) + kinds.get("tombstone", 0)
    per_op = {r["op"]: r["count"] for r in env.where("has_payload").groupBy("op").count().collect()}
    for op, n in per_op.items():
        assert kinds[op if op is not None else "none"] == n


def test_value_changes_add_up_to_live_value(spark):
    from decimal import Decimal

    from tidemark.functions.cleaning import order_value
    from tidemark.plans import state, trends

    folder = data_dir("sf0.01")
    net = trends.order_value_changes_daily(spark, folder).agg(F.sum("value_change")).first()[0]
    live = state.current_orders(spark, folder).agg(
        F.sum(F.coalesce(order_value(F.col("price"), F.col("quantity")), F.lit(0)))
    ).first()[0]
    assert Decimal(net) == Decimal(live)
