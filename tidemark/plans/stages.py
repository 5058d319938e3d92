"""The decoding stages of the orders topic as tables of their own, for inspecting
a feed: what each record parses to, which after-image it carries once cleaned,
and how every distinct price text is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleaning import clean_price
from tidemark.operators.envelope import after_image
from tidemark.plans.common import decoded, once_per_position
from tidemark.schemas import POSITION


def parse_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Every orders-topic position with its envelope: whether the value is
    valid UTF-8 and carries a payload object, the operation, log position,
    commit time and both row images as sent."""
    rec = decoded(spark, folder, ["timestamp"])
    p = F.col("payload")
    return once_per_position(
        rec.select(
            *POSITION, "timestamp",
            F.coalesce(F.col("utf8"), F.lit(False)).alias("utf8"),
            F.col("has_payload"),
            p["op"].alias("op"), p["source"]["lsn"].alias("lsn"), p["source"]["ts_ms"].alias("ts_ms"),
            p["before"].alias("before"), p["after"].alias("after"),
        )
    )


def after_images(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable orders-topic record whose after-image is an object, with
    its operation and the image cleaned into lake types (the id may be null)."""
    rec = decoded(spark, folder, []).where(F.col("has_payload") & F.col("payload.after").isNotNull())
    return once_per_position(rec.select(*POSITION, F.col("payload.op").alias("op"), *after_image()))


def price_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct price text in orders-topic after-images, with the number
    it cleans to (null when it is not a number) and how many records carry it."""
    rec = decoded(spark, folder, []).where(F.col("has_payload"))
    texts = once_per_position(rec.select(*POSITION, F.col("payload.after.price").alias("price_text")))
    counted = texts.where(F.col("price_text").isNotNull()).groupBy("price_text").agg(
        F.count(F.lit(1)).alias("records")
    )
    return counted.select("price_text", clean_price(F.col("price_text")).alias("price"), "records")
