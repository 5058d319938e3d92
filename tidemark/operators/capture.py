"""Change capture computed from tables rather than from a database log.

Snapshots of the source become read events; two snapshots give net inserts,
updates and deletes; events are encoded as topic records.  Rows proposed for a
bulk load get the source's column defaults and are checked against the source
table's constraints before they are sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import ORDER_COLUMNS

# Limits of the source table ``orders``: VARCHAR lengths and NUMERIC(10, 2).
NAME_MAX_CHARS = 100
STATUS_MAX_CHARS = 20
PRICE_LIMIT = 10 ** 8
KEY_MAX = 2_147_483_647
DEFAULT_STATUS = "PENDING"


def apply_defaults(rows: DataFrame, load_time: Column, omitted: str = "omitted") -> DataFrame:
    """Fill the source defaults into columns a row did not supply: status becomes
    ``PENDING`` and order_date the load time.  An explicit null stays null."""
    missing = F.col(omitted)
    return rows.withColumns(
        {
            "status": F.when(F.array_contains(missing, "status"), F.lit(DEFAULT_STATUS)).otherwise(F.col("status")),
            "order_date": F.when(F.array_contains(missing, "order_date"), load_time).otherwise(F.col("order_date")),
        }
    )


def check_contract(rows: DataFrame, row_id: str = "import_id") -> DataFrame:
    """Rows the source table would refuse, one per (row_id, rule) broken.

    Rules: ``duplicate_key`` (a non-null id in more than one row, repeated rows
    included), ``key_range`` (id outside 1 to 2^31-1), ``customer_name_length``
    and ``product_name_length`` (over 100 characters), ``status_length`` (over
    20 characters) and ``price_overflow`` (absolute price of 10^8 or more).
    Lengths count Unicode code points as stored.
    """
    repeated = (
        rows.where(F.col("id").isNotNull()).groupBy("id").count().where(F.col("count") > 1).select("id")
    )
    per_row = rows.select(
        row_id,
        F.array_compact(
            F.array(
                F.when((F.col("id") < 1) | (F.col("id") > KEY_MAX), F.lit("key_range")),
                F.when(F.char_length("customer_name") > NAME_MAX_CHARS, F.lit("customer_name_length")),
                F.when(F.char_length("product_name") > NAME_MAX_CHARS, F.lit("product_name_length")),
                F.when(F.char_length("status") > STATUS_MAX_CHARS, F.lit("status_length")),
                F.when(F.abs(F.col("price")) >= PRICE_LIMIT, F.lit("price_overflow")),
            )
        ).alias("rules"),
    ).select(row_id, F.explode("rules").alias("rule"))
    dups = rows.join(repeated, "id", "left_semi").select(row_id, F.lit("duplicate_key").alias("rule"))
    return per_row.unionByName(dups).distinct()


def snapshot_changes(snapshot: DataFrame, key: str = "id") -> DataFrame:
    """One read event (``op = 'r'``) per distinct key of a snapshot."""
    return snapshot.dropDuplicates([key]).select(F.lit("r").alias("op"), key, *ORDER_COLUMNS)


def diff_changes(old: DataFrame, new: DataFrame, key: str = "id", columns: list[str] | None = None) -> DataFrame:
    """Net change events from ``old`` to ``new``, keyed by ``key``.

    ``c`` for keys only in new (before null), ``d`` for keys only in old (after
    null), ``u`` for keys whose columns differ, null equal to null and text
    compared exactly.  Applying the result to old gives new.  Both sides are
    hashed on the key once: the deduplication and the join share it.
    """
    columns = columns or ORDER_COLUMNS
    o = old.dropDuplicates([key]).select(key, F.struct(*columns).alias("before"))
    n = new.dropDuplicates([key]).select(key, F.struct(*columns).alias("after"))
    joined = o.join(n, key, "full")
    op = (
        F.when(F.col("before").isNull(), F.lit("c"))
        .when(F.col("after").isNull(), F.lit("d"))
        .otherwise(F.lit("u"))
    )
    return joined.where(~F.col("before").eqNullSafe(F.col("after"))).select(op.alias("op"), key, "before", "after")


def _wire_image(img: Column, key: Column) -> Column:
    return F.when(
        img.isNotNull(),
        F.struct(
            key.alias("id"),
            F.unix_micros(img["order_date"].cast("timestamp")).alias("order_date"),
            img["customer_name"].alias("customer_name"),
            img["product_name"].alias("product_name"),
            img["price"].cast("decimal(38,2)").cast("string").alias("price"),
            img["quantity"].alias("quantity"),
            img["status"].alias("status"),
        ),
    )


def topic_name(prefix: str, schema: str, table: str) -> str:
    return f"{prefix}.{schema}.{table}"


def chained_changes(snapshots: DataFrame, key: str = "id", at: str = "snapshot_at", columns: list[str] | None = None) -> DataFrame:
    """Changes over a whole series of snapshots: those of ``snapshot_changes`` for the first,
    then those of ``diff_changes`` from each to the next, with the time ``at`` of the newer one.

    One pass: every row stands once as the new image of its own snapshot and once as the old
    image of the next, and meets its counterpart there.
    """
    columns = columns or ORDER_COLUMNS
    times = snapshots.agg(F.sort_array(F.collect_set(at))).scalar()  # one entry for each snapshot
    image = F.struct(*columns)
    rows = snapshots.select(key, F.col(at), times.alias("_times"), image.alias("_image"))
    following = F.try_element_at(F.filter("_times", lambda t: t > F.col(at)), F.lit(1))
    sides = rows.select(key, F.element_at("_times", 1).alias("_first"), F.inline(F.array(
        F.struct(F.col(at), F.lit(None).cast(snapshots.select(image).schema[0].dataType).alias("before"), F.col("_image").alias("after")),
        F.struct(following.alias(at), F.col("_image").alias("before"), F.lit(None).alias("after")),
    ))).where(F.col(at).isNotNull())
    met = sides.groupBy(key, at, "_first").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    op = (
        F.when(F.col(at) == F.col("_first"), F.lit("r")).when(F.col("before").isNull(), F.lit("c"))
        .when(F.col("after").isNull(), F.lit("d")).otherwise(F.lit("u")))
    return met.where(~F.col("before").eqNullSafe(F.col("after"))).select(op.alias("op"), key, at, "before", "after")


def encode_changes(changes: DataFrame, prefix: str, schema: str, table: str, key: str = "id",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode change events as topic records.

    The value is ``{"payload": {"op", "before", "after"}}`` with times as epoch
    microseconds, prices as text with two decimals and nulls written out; the
    key is ``{"id": N}``.  Each delete is followed by a tombstone, a record
    with the same key and a null value, which lets log compaction drop the key.
    Times are read in the session zone (UTC for the jobs of this library).  Columns named in
    ``keep`` come first.
    """
    k = F.col(key)
    payload = F.struct(
        F.col("op").alias("op"),
        _wire_image(F.col("before"), k).alias("before"),
        _wire_image(F.col("after"), k).alias("after"),
    )
    value = F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})
    encoded = changes.select(
        *keep,
        F.lit(topic_name(prefix, schema, table)).alias("topic"),
        k.cast("bigint").alias("id"),
        F.col("op"),
        F.to_json(F.struct(k.alias("id"))).alias("key"),
        value.alias("value"),
    )
    # The tombstone flag is generated in a projection of its own: a generator in
    # the same projection as the nested structs would drop their field names.
    records = encoded.select(
        *keep, "topic", "id", "op",
        F.explode(
            F.when(F.col("op") == "d", F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
        ).alias("is_tombstone"),
        "key", "value",
    )
    return records.withColumn("value", F.when(~F.col("is_tombstone"), F.col("value")))


def select_tables(raw: DataFrame, prefix: str, tables: list[str]) -> DataFrame:
    """Change records of the listed ``schema.table`` names only, topics compared exactly."""
    return raw.where(F.col("topic").isin(*[f"{prefix}.{t}" for t in tables]))
