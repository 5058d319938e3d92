"""Customer activity from new-order changes: sessions and distinct customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.cleaning import millis_to_timestamp, normalize_name, utc_date
from tidemark.operators.envelope import decode
from tidemark.operators.sequence import running_max, with_previous
from tidemark.plans.common import orders_topic
from tidemark.session import checkpointable, run_folder

SESSION_GAP_MS = 30 * 60 * 1000


def inserts(spark: SparkSession, folder: str) -> DataFrame:
    """New-order changes (op c with a keyed after-image), one per (id, lsn)."""
    rec = decode(orders_topic(spark, folder), keep=[])
    p = F.col("payload")
    return rec.where(F.col("has_payload") & (p["op"] == "c") & p["after"]["id"].isNotNull()).select(
        p["after"]["id"].alias("id"),
        p["source"]["lsn"].alias("lsn"),
        p["source"]["ts_ms"].alias("ts_ms"),
        p["after"]["customer_name"].alias("customer_name"),
        p["after"]["product_name"].alias("product_name"),
    ).dropDuplicates(["id", "lsn"])


def inserts_by_session(spark: SparkSession, folder: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """New orders with their ``customer`` and the time ``session_ms`` at which their session began.

    A session starts at an insert whose gap to the customer's previous insert
    is at least ``gap_ms``; every insert then belongs to the latest start at
    or before it.  Both steps are sliced per customer, so a customer with a
    third of all orders is spread over many tasks.
    """
    ins = inserts(spark, folder).where(F.col("customer_name").isNotNull() & F.col("ts_ms").isNotNull())
    ins = ins.withColumn("customer", normalize_name(F.col("customer_name")))
    order = [F.col("ts_ms"), F.col("id"), F.col("lsn")]
    linked = with_previous(ins, ["customer"], order, ["ts_ms"], name="prev")
    starts = F.col("prev").isNull() | (F.col("ts_ms") - F.col("prev.ts_ms") >= gap_ms)
    marked = linked.withColumn("start_ms", F.when(starts, F.col("ts_ms")))
    return running_max(marked, ["customer"], order, F.col("start_ms"), "session_ms", inclusive=True)


def customer_sessions(spark: SparkSession, folder: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each customer's new orders grouped into sessions separated by ``gap_ms`` of quiet."""
    sessions = inserts_by_session(spark, folder, gap_ms).groupBy("customer", "session_ms").agg(
        F.count(F.lit(1)).alias("orders"), F.max("ts_ms").alias("last_ms")
    )
    return sessions.select(
        "customer",
        millis_to_timestamp(F.col("session_ms")).alias("session_start"),
        millis_to_timestamp(F.col("last_ms") + gap_ms).alias("session_end"),
        "orders",
    )


def pairs_within(members: DataFrame, group: list[str], item: str, buckets: int = 16) -> DataFrame:
    """``(a, b, n)``: in how many groups two different items stand together, ``a`` before ``b``.

    ``members`` has each item of a group once.  Items are dealt into buckets, and all groups' pairs
    between two buckets are counted in one place.  No pair is counted in several tasks, so each
    holds only its own small part of all pairs, however many groups there are.
    """
    dealt = members.repartition(*group).groupBy(*group, F.pmod(F.xxhash64(item), F.lit(buckets)).alias("_i")).agg(
        F.collect_list(item).alias("_a"))
    met = dealt.join(dealt.select(*group, F.col("_i").alias("_j"), F.col("_a").alias("_b")), group).where(
        "_i < _j OR (_i = _j AND size(_a) > 1)")
    placed = met.select("_i", "_j", "_a", "_b").repartition(buckets * buckets, "_i", "_j")
    pairs = placed.select("_i", "_j", F.explode("_a").alias("_a"), "_b").select("_i", "_j", "_a", F.explode("_b").alias("_b"))
    # Counting by the buckets as well keeps the pairs where they are.
    return pairs.where("_i < _j OR _a < _b").groupBy(
        "_i", "_j", F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).agg(F.count("*").alias("n")).select("a", "b", "n")


def recommend_companion_products(spark: SparkSession, folder: str, companions: int = 5) -> DataFrame:
    """For each product, the products most often ordered with it in one customer session.

    Product names are compared exactly; several orders of a product in a session count once.
    Numbers in the order of the names stand for the products until the best companions are known.
    The recommendations are written as a table for the shop.
    """
    checkpointable(spark)
    bought = inserts_by_session(spark, folder).where("product_name IS NOT NULL").select(
        "customer", "session_ms", "product_name").distinct()
    names = bought.select("product_name").distinct().sort("product_name").select(
        F.monotonically_increasing_id().alias("no"), "product_name").checkpoint()
    pairs = pairs_within(bought.join(names, "product_name").drop("product_name"), ["customer", "session_ms"], "no")
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("no"), F.col("b").alias("other"), F.col("n").alias("sessions")),
        F.struct(F.col("b").alias("no"), F.col("a").alias("other"), F.col("n").alias("sessions")))))
    best = Window.partitionBy("no").orderBy(F.desc("sessions"), "other")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= companions)
    table = run_folder(spark, "companion_products")
    ranked.join(names, "no").join(names.select(F.col("no").alias("other"), F.col("product_name").alias("companion")), "other").select(
        "product_name", "rank", "companion", "sessions").write.parquet(table)
    return spark.read.parquet(table)


def approx_distinct_customers_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers placing new orders per UTC day.

    Stored spellings are made distinct per day first, so name normalization runs
    once per (day, spelling); HyperLogLog++ sketches then merge map-side.
    """
    ins = inserts(spark, folder).where(F.col("customer_name").isNotNull() & F.col("ts_ms").isNotNull())
    pairs = ins.select(utc_date(millis_to_timestamp(F.col("ts_ms"))).alias("day"), "customer_name").distinct()
    return pairs.groupBy("day").agg(
        F.approx_count_distinct(normalize_name(F.col("customer_name")), rsd).cast("double").alias("customers")
    )
