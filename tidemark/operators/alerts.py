"""New-order alerts: which records alert, and the alert rows themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.alerts import alert_id, render_alert
from tidemark.operators.envelope import decode, filter_ops
from tidemark.schemas import POSITION


def alert_fields(decoded: DataFrame) -> DataFrame:
    """Alertable records — readable, ``payload.op = 'c'`` and an after-image
    object; the id is not checked — with the fields an alert shows."""
    a = F.col("payload.after")
    return filter_ops(decoded, ("c",)).where(a.isNotNull()).select(
        *POSITION, "timestamp",
        a["customer_name"].alias("customer_name"),
        a["product_name"].alias("product_name"),
        a["price"].alias("price_text"),
        a["order_date"].alias("order_micros"),
    )


def alertable(raw: DataFrame) -> DataFrame:
    """Alertable records of raw change records (positions must already be unique
    or be made unique by the caller)."""
    return alert_fields(decode(raw, keep=POSITION + ["timestamp"]))


def alert_rows(fields: DataFrame) -> DataFrame:
    """One alert per alertable record: a deterministic time-ordered id, the record
    position and the rendered message."""
    return fields.select(
        alert_id(F.col("timestamp"), F.col("topic"), F.col("partition"), F.col("offset")).alias("alert_id"),
        *POSITION,
        render_alert(F.col("customer_name"), F.col("product_name"), F.col("price_text"), F.col("order_micros")).alias(
            "message"
        ),
    )
