"""Column functions: cleaning of wire values, money, names and alert text."""

from tidemark.functions.cleaning import (
    cents,
    clean_price,
    hour_of,
    micros_to_timestamp,
    millis_to_timestamp,
    normalize_name,
    order_value,
    utc_date,
)
from tidemark.functions.alerts import alert_id, format_order_time, render_alert, ALERT_TEMPLATE

__all__ = [
    "ALERT_TEMPLATE",
    "alert_id",
    "cents",
    "clean_price",
    "format_order_time",
    "hour_of",
    "micros_to_timestamp",
    "millis_to_timestamp",
    "normalize_name",
    "order_value",
    "render_alert",
    "utc_date",
]
