"""Alert text and alert ids for new orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The alert sentence sent for every new order, in Vietnamese: "Customer {c}
# bought product {p} for {price} at {t}".  Placeholders are filled in order.
ALERT_TEMPLATE = "Khách hàng %s đã mua sản phẩm %s với giá %s vào lúc %s"

NONE_TEXT = "None"
"""How a missing or null field prints in an alert."""


def _text_or_none(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NONE_TEXT))


def format_order_time(micros: Column) -> Column:
    """Order time for an alert: ``yyyy-MM-dd HH:mm:ss`` in UTC, rounded down to the
    second; 0 prints as ``0`` and null as ``None``."""
    shown = F.date_format(F.timestamp_micros(micros), "yyyy-MM-dd HH:mm:ss")
    return F.when(micros.isNull(), F.lit(NONE_TEXT)).when(micros == 0, F.lit("0")).otherwise(shown)


def render_alert(customer: Column, product: Column, price_text: Column, order_micros: Column,
                 template: str = ALERT_TEMPLATE) -> Column:
    """Fill the alert sentence; a null field prints as ``None``."""
    return F.format_string(
        template,
        _text_or_none(customer),
        _text_or_none(product),
        _text_or_none(price_text),
        format_order_time(order_micros),
    )


def alert_id(ts: Column, topic: Column, partition: Column, offset: Column) -> Column:
    """Deterministic version-7 UUID for the record at (topic, partition, offset).

    The 48-bit time prefix is the record timestamp in milliseconds, so ids sort
    by record time; the remaining bits come from an MD5 of the position, so a
    rerun gives the same id and different positions give different ids.
    """
    digest = F.md5(F.concat_ws("\u0000", topic, partition.cast("string"), offset.cast("string")))
    millis = F.lpad(F.lower(F.hex(F.unix_millis(ts))), 12, "0")
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(digest, 4, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(millis, 1, 8), F.lit("-"),
        F.substring(millis, 9, 4), F.lit("-7"),
        F.substring(digest, 1, 3), F.lit("-"),
        variant, F.substring(digest, 5, 3), F.lit("-"),
        F.substring(digest, 8, 12),
    )
