"""Readers of the captured topic, the source exports and the lake table."""

from tidemark.sources.tables import (
    ORDERS_TOPIC,
    NOTES_TOPIC,
    read_alert_deliveries,
    read_consumer_offsets,
    read_imports,
    read_snapshots,
    read_table,
    read_topic,
    read_topic_stream,
)

__all__ = [
    "NOTES_TOPIC",
    "ORDERS_TOPIC",
    "read_alert_deliveries",
    "read_consumer_offsets",
    "read_imports",
    "read_snapshots",
    "read_table",
    "read_topic",
    "read_topic_stream",
]
