"""Schemas of the captured table, its change envelope and the lake table."""

from pyspark.sql import types as T

ORDER_COLUMNS = ["order_date", "customer_name", "product_name", "price", "quantity", "status"]
"""Non-key columns of the ``orders`` source table, in table order."""

LAKE_COLUMNS = ["id"] + ORDER_COLUMNS

# A row image as it travels inside the change envelope: times are epoch
# microseconds and the decimal price is sent as text.
WIRE_ROW = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("order_date", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

SOURCE_INFO = T.StructType(
    [
        T.StructField("ts_ms", T.LongType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("table", T.StringType()),
    ]
)

CORRUPT = "_corrupt"
"""Column that receives the raw text of a record that did not parse cleanly."""


def envelope_schema(row: T.StructType = WIRE_ROW) -> T.StructType:
    """Envelope ``{payload: {op, before, after, source, ts_ms}}`` around ``row``."""
    payload = T.StructType(
        [
            T.StructField("op", T.StringType()),
            T.StructField("before", row),
            T.StructField("after", row),
            T.StructField("source", SOURCE_INFO),
            T.StructField("ts_ms", T.LongType()),
        ]
    )
    return T.StructType([T.StructField("payload", payload), T.StructField(CORRUPT, T.StringType())])


# Records of a change topic, with the columns of Spark's Kafka source.
RAW_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

POSITION = ["topic", "partition", "offset"]
"""A record's position in the log; two rows at one position are copies."""

LAKE = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

# Row shape of a source snapshot, as exported by the source database.
SNAPSHOT_ROW = T.StructType(
    [
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)
