"""Health of the change topic: volume, skew, lateness, redeliveries, quarantine.

Each job works on positions — a (topic, partition, offset) counted once — and
reduces them with aggregations combined map-side, so busy keys and partitions
do not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.cleaning import hour_of, utc_date
from tidemark.operators.capture import select_tables as keep_tables
from tidemark.operators.envelope import after_field_mismatch, decode, is_one_object, value_text
from tidemark.operators.lake import lake_rows_with_price_text
from tidemark.operators.sequence import running_max
from tidemark.plans.common import decoded, distribution, once_per_position, orders_topic, positions, ts
from tidemark.schemas import POSITION
from tidemark.session import use_utc
from tidemark.sources.tables import ORDERS_TOPIC, read_topic

DECLARED_FIELDS = ["id", "order_date", "customer_name", "product_name", "price", "quantity", "status"]


def select_tables(spark: SparkSession, folder: str, prefix: str = "shopcdc",
                  tables: tuple[str, ...] = ("public.orders",)) -> DataFrame:
    """Change records of the listed source tables only, all columns unchanged."""
    return keep_tables(read_topic(spark, folder), prefix, list(tables))


def hot_keys(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` source keys with the most records in the orders topic, and their
    share of it (tombstones and unreadable values included)."""
    pos = positions(orders_topic(spark, folder), ["key"])
    key_text = F.col("key").cast("string")
    key_id = F.when(F.is_valid_utf8(key_text), F.from_json(key_text, "id long")["id"])
    per_key = pos.where(key_id.isNotNull()).groupBy(key_id.alias("id")).agg(F.count(F.lit(1)).alias("records"))
    total = pos.agg(F.count(F.lit(1))).scalar()
    top = per_key.orderBy(F.col("records").desc(), F.col("id").asc()).limit(n)
    w = Window.orderBy(F.col("records").desc(), F.col("id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "records",
        (F.col("records") / total).alias("share"),
    )


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Records, distinct keys and value bytes per topic partition, with each
    partition's share of its topic."""
    use_utc(spark)
    raw = read_topic(spark, folder)
    pos = once_per_position(raw.select(*POSITION, "key", F.octet_length("value").alias("bytes")))
    per = pos.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("key").alias("keys"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("value_bytes"),
    )
    return per.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy("topic")))


def late_records(spark: SparkSession, folder: str, max_lateness_ms: int = 10 * 60 * 1000) -> DataFrame:
    """Records appended behind newer ones in their partition by more than
    ``max_lateness_ms``: lateness is the greatest timestamp at a smaller offset
    of the partition minus the record's own."""
    use_utc(spark)
    pos = positions(read_topic(spark, folder), ["timestamp"])
    micros = F.unix_micros(F.col("timestamp"))
    seen = running_max(pos, ["topic", "partition"], [F.col("offset")], micros, "newest_before")
    lateness = F.floor((F.col("newest_before") - micros) / 1000).cast("long")
    return seen.select(*POSITION, "timestamp", lateness.alias("lateness_ms")).where(
        F.col("lateness_ms") > max_lateness_ms
    )


def record_kind() -> F.Column:
    return (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~F.col("has_payload"), F.lit("unreadable"))
        .otherwise(F.coalesce(F.col("payload.op"), F.lit("none")))
    )


def change_counts_by_op(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume of the orders topic by kind of record: each operation,
    tombstones and unreadable records."""
    rec = decoded(spark, folder, ["timestamp", "value"])
    kinds = once_per_position(rec.select(*POSITION, utc_date(F.col("timestamp")).alias("day"), record_kind().alias("kind")))
    return kinds.groupBy("day", "kind").agg(F.count(F.lit(1)).alias("records"))


def ingest_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly delay from source commit to topic record (capture latency)."""
    rec = decoded(spark, folder, ["timestamp"])
    rec = rec.where(F.col("has_payload") & F.col("payload.source.ts_ms").isNotNull())
    delay = (F.unix_millis(F.col("timestamp")) - F.col("payload.source.ts_ms")).alias("delay_ms")
    d = once_per_position(rec.select(*POSITION, hour_of(F.col("timestamp")).alias("hour"), delay))
    return distribution(d, "hour", "delay_ms", "records", (50,))


def schema_drift_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields seen in after-images, when first and last seen, and whether the
    declared row schema has them."""
    rec = decoded(spark, folder, ["timestamp", "value"]).where(F.col("has_payload"))
    after = F.get_json_object(value_text(F.col("value")), "$.payload.after")
    keys = once_per_position(rec.select(*POSITION, "timestamp", F.json_object_keys(after).alias("fields")))
    fields = keys.select("timestamp", F.explode("fields").alias("field"))
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ).withColumn("declared", F.col("field").isin(*DECLARED_FIELDS))


def unparsable_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Raw price texts the lake cleaning turns into null, with their frequency."""
    rows = lake_rows_with_price_text(orders_topic(spark, folder))
    bad = rows.where(F.col("price_text").isNotNull() & F.col("price").isNull())
    return bad.groupBy(F.col("price_text")).agg(F.count(F.lit(1)).alias("records"))


def tombstone_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose deletes and tombstones do not pair up, which breaks log compaction."""
    rec = decoded(spark, folder, ["key", "value"]).where(F.col("key").isNotNull())
    flags = once_per_position(rec.select(
        *POSITION, "key",
        (F.col("has_payload") & (F.col("payload.op") == "d")).alias("is_delete"),
        F.col("value").isNull().alias("is_tombstone"),
    ))
    per = flags.groupBy("key").agg(
        F.count(F.when(F.col("is_delete"), 1)).alias("deletes"),
        F.count(F.when(F.col("is_tombstone"), 1)).alias("tombstones"),
    )
    return per.where(F.col("deletes") != F.col("tombstones")).select(
        F.col("key").cast("string").alias("key"), "deletes", "tombstones"
    )


def compacted_topic_view(spark: SparkSession, folder: str) -> DataFrame:
    """What log compaction keeps: each key's record at the greatest (partition,
    offset), with keys whose latest record is a tombstone gone."""
    raw = orders_topic(spark, folder).where(F.col("key").isNotNull())
    latest = raw.groupBy("key").agg(
        F.max_by(F.struct("partition", "offset", "value"), F.struct("partition", "offset")).alias("r")
    )
    return latest.where(F.col("r.value").isNotNull()).select("key", "r.partition", "r.offset", "r.value")


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per change (id, lsn, op) with its first position and the number of
    positions that carried it."""
    rec = decode(orders_topic(spark, folder), keep=POSITION).where(F.col("has_payload"))
    p = F.col("payload")
    keyed = rec.select(
        F.coalesce(p["after"]["id"], p["before"]["id"]).alias("id"),
        p["source"]["lsn"].alias("lsn"), p["op"].alias("op"), "partition", "offset",
    ).where(F.col("id").isNotNull())
    return keyed.groupBy("id", "lsn", "op").agg(
        F.min(F.struct("partition", "offset")).alias("first"),
        F.countDistinct("partition", "offset").alias("copies"),
    ).select("id", "lsn", "op", "first.partition", "first.offset", "copies")


def replay_start_offsets(spark: SparkSession, folder: str, topic: str = ORDERS_TOPIC,
                         start_time: str = "2026-03-15 00:00:00") -> DataFrame:
    """Per partition, the first offset whose record time is at or after
    ``start_time``, to restart a consumer from a point in time."""
    use_utc(spark)
    raw = read_topic(spark, folder, [topic])
    return raw.groupBy("partition").agg(
        F.min(F.when(F.col("timestamp") >= ts(start_time), F.col("offset"))).alias("offset")
    )


def change_rate_anomalies(spark: SparkSession, folder: str, z_limit: float = 3.0) -> DataFrame:
    """Hours whose record count departs from the previous 24 hours by more than
    ``z_limit`` standard deviations.

    The hourly series has one row per hour of the topic's time span, so the
    rolling window runs over a series whose size follows time, not volume.
    """
    pos = positions(orders_topic(spark, folder), ["timestamp"])
    hourly = pos.groupBy(hour_of(F.col("timestamp")).alias("hour")).agg(F.count(F.lit(1)).alias("records"))
    span = hourly.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    series = hours.join(hourly, "hour", "left").select("hour", F.coalesce("records", F.lit(0)).alias("records"))
    w = Window.orderBy("hour").rowsBetween(-24, -1)
    stats = series.select(
        "hour", "records",
        F.count("records").over(w).alias("n"),
        F.avg("records").over(w).alias("mean"),
        F.stddev_pop("records").over(w).alias("std"),
    )
    z = (F.col("records") - F.col("mean")) / F.col("std")
    return stats.where((F.col("n") == 24) & (F.col("std") > 0)).select(
        "hour", "records", "mean", "std", z.alias("z")
    ).where(F.abs(F.col("z")) > z_limit)


def rejected_reason(text_col: str = "value") -> F.Column:
    """Why a record cannot be read correctly, or null when it can."""
    text = value_text(F.col(text_col))
    p = F.col("payload")
    return (
        F.when(~F.col("utf8"), F.lit("value is not valid UTF-8"))
        .when(p.isNull() & ~is_one_object(text), F.lit("value is not one complete JSON object"))
        .when(p.isNull(), F.lit("no payload object"))
        .when((p["op"] == "c") & p["after"].isNull(), F.lit("insert without an after-image"))
        .when(F.col("corrupt").isNotNull() & after_field_mismatch(text), F.lit("after-image field of the wrong type"))
    )


def rejected(raw: DataFrame) -> DataFrame:
    """Records with a value that cannot be read correctly, with the reason.

    Positions are made unique after the filter, so only rejected records
    cross the shuffle.
    """
    rec = decode(raw.where(F.col("value").isNotNull()), keep=POSITION + ["value"])
    bad = rec.select(*POSITION, "value", rejected_reason().alias("reason")).where(F.col("reason").isNotNull())
    return once_per_position(bad)


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of orders-topic records that cannot be read correctly."""
    return rejected(orders_topic(spark, folder))
