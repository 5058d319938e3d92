"""Trends over the change log that the append-only lake cannot answer directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.cleaning import clean_price, millis_to_timestamp, order_value, utc_date
from tidemark.operators.sequence import with_previous
from tidemark.plans.common import unique_changes
from tidemark.plans.lake import batch_lake


def status_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Live orders and their value per status at the end of every UTC day.

    Each change adds the order's new state (unless it is a delete) on the day
    it was committed and retracts the state left by the key's previous change;
    the retractions telescope, so a running sum of these deltas per status
    over days gives the state at each day's end.  The work follows the number
    of changes, not keys times days, and the previous change of a key comes
    from the sliced ordered step, so a busy order does not stall a task.
    Days run from the first to the last day with a change.
    """
    ch = unique_changes(spark, folder).where(F.col("lsn").isNotNull()).select(
        "id", "lsn", "op", "ts_ms",
        F.col("after.status").alias("status"),
        order_value(clean_price(F.col("after.price")), F.col("after.quantity")).alias("value"),
    )
    linked = with_previous(ch, ["id"], [F.col("lsn")], ["op", "status", "value"], name="prev")
    day = utc_date(millis_to_timestamp(F.col("ts_ms")))
    live = F.col("op") != "d"
    was_live = F.col("prev").isNotNull() & (F.col("prev.op") != "d")
    deltas = linked.select(
        day.alias("day"),
        F.explode(
            F.array(
                F.when(live, F.struct(F.col("status").alias("status"), F.lit(1).alias("n"), F.col("value").alias("v"))),
                F.when(was_live, F.struct(F.col("prev.status").alias("status"), F.lit(-1).alias("n"),
                                          (-F.col("prev.value")).alias("v"))),
            )
        ).alias("d"),
    ).where(F.col("d").isNotNull())
    per_day = deltas.groupBy("day", F.col("d.status").alias("status")).agg(
        F.sum("d.n").alias("n"), F.sum("d.v").alias("v"),
        F.sum(F.when(F.col("d.v").isNotNull(), F.col("d.n"))).alias("valued"),
    )
    lo, hi = deltas.agg(F.min("day")).scalar(), deltas.agg(F.max("day")).scalar()
    # One row per status and day of the log's span: statuses are few and days follow time.
    grid = per_day.select("status").distinct().select("status", F.explode(F.sequence(lo, hi)).alias("day"))
    # A null status is a group of its own, so statuses are matched null-safely.
    p = per_day.select(F.col("day").alias("p_day"), F.col("status").alias("p_status"), "n", "v", "valued")
    filled = grid.join(p, (grid["day"] == p["p_day"]) & grid["status"].eqNullSafe(p["p_status"]), "left")
    w = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = filled.select(
        "day", "status",
        F.sum(F.coalesce("n", F.lit(0))).over(w).cast("long").alias("orders"),
        F.sum("v").over(w).alias("order_value"),
        F.sum(F.coalesce("valued", F.lit(0))).over(w).alias("valued"),
    )
    return running.where(F.col("orders") > 0).select(
        "day", "status", "orders",
        F.when(F.col("valued") > 0, F.col("order_value")).cast("decimal(38,2)").alias("order_value"),
    )


def lake_versions_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """How many row versions orders accumulate in the append-only lake: for each
    version count, the number of order ids with that many lake rows."""
    per_id = batch_lake(spark, folder).groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return per_id.groupBy("versions").agg(F.count(F.lit(1)).alias("orders"))


def order_value_changes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of commit and operation: how many changes there were and by how
    much they changed the value of live orders.

    A change's effect is its order's value after it (nothing for a delete)
    minus the value the key's previous change left (nothing if there was none
    or it was a delete); unknown values count as nothing.  Summed over all days
    and operations this is the value of the orders live today.
    """
    ch = unique_changes(spark, folder).where(F.col("lsn").isNotNull()).select(
        "id", "lsn", "op", "ts_ms",
        order_value(clean_price(F.col("after.price")), F.col("after.quantity")).alias("value"),
    )
    linked = with_previous(ch, ["id"], [F.col("lsn")], ["op", "value"], name="prev")
    now = F.when(F.col("op") != "d", F.coalesce(F.col("value"), F.lit(0)))
    before = F.when(F.col("prev").isNotNull() & (F.col("prev.op") != "d"), F.coalesce(F.col("prev.value"), F.lit(0)))
    effect = F.coalesce(now, F.lit(0)) - F.coalesce(before, F.lit(0))
    return linked.groupBy(utc_date(millis_to_timestamp(F.col("ts_ms"))).alias("day"), "op").agg(
        F.count(F.lit(1)).alias("changes"), F.sum(effect).cast("decimal(38,2)").alias("value_change")
    )
