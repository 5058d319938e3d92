"""The source table rebuilt from its change log: current state, state at a past
instant, history, and reports over them.

The lake keeps every row version and loses deletes; these jobs go back to the
change topic, order each key's changes by the source log position ``lsn`` and
reduce them with map-side-combined aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cleaning import (
    cents,
    clean_price,
    micros_to_timestamp,
    millis_to_timestamp,
    normalize_name,
    order_value,
    utc_date,
)
from tidemark.operators.changes import cleaned, distinct_changes, last_changes, states_as_of
from tidemark.operators.envelope import decode
from tidemark.operators.sequence import running_max, with_previous
from tidemark.plans.common import changes, current, ts, unique_changes
from tidemark.plans.summaries import value_by
from tidemark.schemas import ORDER_COLUMNS
from tidemark.session import run_folder, use_utc
from tidemark.sources.tables import NOTES_TOPIC, read_snapshots, read_topic


# Column names compared between two row images, in alphabetical order.
COMPARED = sorted(ORDER_COLUMNS)


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every order: its last change by lsn, deleted keys removed."""
    return current(spark, folder)


def current_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Live orders and their value per current status, each order counted once."""
    return value_by(current(spark, folder), ["status"], "orders")


def daily_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Live orders and order value per UTC day of order date."""
    rows = current(spark, folder).withColumn("day", utc_date(F.col("order_date")))
    return value_by(rows, ["day"], "orders")


def product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Live orders and order value per product (name as stored)."""
    rows = current(spark, folder).where(F.col("product_name").isNotNull())
    return value_by(rows, ["product_name"], "orders")


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Live orders and order value per customer, spellings of a name merged.

    Rows are first combined per stored spelling, so name normalization runs
    once per spelling rather than once per order.
    """
    rows = current(spark, folder).where(F.col("customer_name").isNotNull())
    per_spelling = rows.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(order_value(F.col("price"), F.col("quantity"))).alias("v")
    )
    return (
        per_spelling.withColumn("customer", normalize_name(F.col("customer_name")))
        .groupBy("customer")
        .agg(F.sum("n").alias("orders"), F.sum("v").cast("decimal(38,2)").alias("order_value"))
    )


def top_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the most distinct orders created or loaded (c or r)."""
    ch = changes(spark, folder).where(F.col("op").isin("c", "r") & F.col("after.product_name").isNotNull())
    counts = ch.groupBy(F.col("after.product_name").alias("product_name")).agg(
        F.countDistinct("id").alias("orders")
    )
    top = counts.orderBy(F.col("orders").desc(), F.col("product_name").asc()).limit(n)
    # The ranking window sees only the n rows that survived the limit.
    w = Window.orderBy(F.col("orders").desc(), F.col("product_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_name", "orders")


def order_lifecycle_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per creation day, how many new orders were later paid, shipped, delivered
    or cancelled (statuses compared trimmed and upper-cased)."""
    ch = changes(spark, folder)
    st = F.upper(F.trim(F.col("after.status")))
    per_key = ch.groupBy("id").agg(
        F.min_by(F.col("ts_ms"), F.when(F.col("op") == "c", F.col("lsn"))).alias("created_ms"),
        F.max(F.when(F.col("op") == "c", 1)).alias("is_new"),
        *[F.max(F.when(st == s, 1).otherwise(0)).alias(s.lower()) for s in ("PAID", "SHIPPED", "DELIVERED", "CANCELLED")],
    )
    cohort = per_key.where(F.col("is_new") == 1).withColumn("day", utc_date(millis_to_timestamp(F.col("created_ms"))))
    return cohort.groupBy("day").agg(
        F.count(F.lit(1)).alias("created"),
        *[F.sum(c).cast("long").alias(c) for c in ("paid", "shipped", "delivered", "cancelled")],
    )


def orders_as_of(
    spark: SparkSession, folder: str,
    as_of: tuple[str, ...] = ("2026-03-12 00:00:00", "2026-03-22 00:00:00", "2026-04-01 00:00:00"),
) -> DataFrame:
    """State of all orders at past instants, each from the changes committed before it."""
    return states_as_of(changes(spark, folder), list(as_of))


def restore_source_orders(spark: SparkSession, folder: str, restore_to: str = "2026-03-31 12:00:00",
                          out: str | None = None) -> DataFrame:
    """The source table as it stood at ``restore_to``, written for a bulk load after a loss.

    The last export before that moment is the base; of the changes committed since, the last
    one for each key replaces or removes its row.  Without an export all changes count.
    """
    use_utc(spark)
    exports = read_snapshots(spark, folder).where(F.col("snapshot_at") <= ts(restore_to))
    taken_at = exports.agg(F.max("snapshot_at")).scalar()
    base = exports.where(F.col("snapshot_at") == taken_at).dropDuplicates(["id"]).select("id", F.struct(*ORDER_COLUMNS).alias("base"))
    committed = millis_to_timestamp(F.col("ts_ms"))
    since = changes(spark, folder).where((committed < ts(restore_to)) & (committed >= F.coalesce(taken_at, F.timestamp_seconds(F.lit(0)))))
    last = last_changes(since, ("op", "lsn", "after")).select(
        F.col("id").cast("bigint").alias("id"), "op", F.struct(*cleaned("after")[1:]).alias("new"))
    rows = base.join(last, "id", "full").where(F.col("op").isNull() | (F.col("op") != "d"))
    new = {"order_date": F.col("new.order_date").cast("timestamp_ntz"), "price": cents(F.col("new.price"))}
    restored = rows.select("id", *[
        F.when(F.col("op").isNull(), F.col(f"base.{c}")).otherwise(new.get(c, F.col(f"new.{c}"))).alias(c) for c in ORDER_COLUMNS])
    out = out or run_folder(spark, "restored_orders")
    restored.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def incremental_extract(spark: SparkSession, folder: str, since: str = "2026-03-25 00:00:00",
                        out: str | None = None) -> DataFrame:
    """Current state of every order changed at or after ``since``, deletions
    included, written to a folder for downstream incremental loads."""
    ch = changes(spark, folder).where(F.col("lsn").isNotNull())
    since_ms = F.unix_millis(ts(since))
    per_key = ch.groupBy("id").agg(
        F.max_by(F.struct("op", "lsn", "after"), F.col("lsn")).alias("last"),
        F.max(F.col("ts_ms") >= since_ms).alias("touched"),
    )
    deleted = F.col("last.op") == "d"
    after = F.col("last.after")
    cols = {
        "order_date": micros_to_timestamp(after["order_date"]),
        "customer_name": after["customer_name"],
        "product_name": after["product_name"],
        "price": clean_price(after["price"]),
        "quantity": after["quantity"],
        "status": after["status"],
    }
    result = per_key.where(F.col("touched")).select(
        "id", deleted.alias("deleted"),
        *[F.when(~deleted, c).alias(n) for n, c in cols.items()],
        F.col("last.lsn").alias("last_lsn"),
    )
    out = out or run_folder(spark, "incremental_extract")
    result.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def reconcile_stream_with_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Compare every source snapshot with the state the change topic gives at its
    time; report missing, extra and differing orders.

    Each change is placed in the first snapshot after its commit; the last
    change per key and snapshot is then carried forward to later snapshots,
    so the work is one pass over the log plus the per-snapshot states.
    """
    use_utc(spark)
    snaps = read_snapshots(spark, folder).dropDuplicates(["id", "snapshot_at"])
    # The few snapshot times, sorted, as a scalar subquery.
    times = snaps.agg(F.sort_array(F.collect_set("snapshot_at"))).scalar()
    ch = changes(spark, folder).where(F.col("lsn").isNotNull()).select(
        "id", "op", "lsn", "after", millis_to_timestamp(F.col("ts_ms")).alias("at"), times.alias("times")
    )
    ch = ch.withColumn("bucket", F.element_at(F.filter("times", lambda t: t > F.col("at")), 1)).where(
        F.col("bucket").isNotNull()
    )
    per_bucket = ch.groupBy("id", "bucket").agg(F.max_by(F.struct("op", "lsn", "after"), F.col("lsn")).alias("last"))
    # Carry each key's last change of a bucket forward to that and every later snapshot.
    carried = per_bucket.select("id", "bucket", "last", times.alias("times")).select(
        "id", "last", F.explode(F.filter("times", lambda t: t >= F.col("bucket"))).alias("snapshot_at")
    )
    state = (
        carried.groupBy("id", "snapshot_at")
        .agg(F.max_by(F.col("last"), F.col("last.lsn")).alias("last"))
        .where(F.col("last.op") != "d")
        .select(
            F.col("id").cast("bigint").alias("id"),
            "snapshot_at",
            F.struct(
                micros_to_timestamp(F.col("last.after.order_date")).alias("order_date"),
                F.col("last.after.customer_name").alias("customer_name"),
                F.col("last.after.product_name").alias("product_name"),
                cents(clean_price(F.col("last.after.price"))).alias("price"),
                F.col("last.after.quantity").alias("quantity"),
                F.col("last.after.status").alias("status"),
            ).alias("s"),
        )
    )
    src = snaps.select(
        "id", "snapshot_at",
        F.struct(
            F.col("order_date").cast("timestamp").alias("order_date"),
            "customer_name", "product_name", "price", "quantity", "status",
        ).alias("o"),
    )
    j = src.join(state, ["id", "snapshot_at"], "full")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}")), F.lit(c)) for c in COMPARED])
    )
    issue = (
        F.when(F.col("s").isNull(), F.lit("missing"))
        .when(F.col("o").isNull(), F.lit("extra"))
        .otherwise(F.lit("different"))
    )
    out = j.select(
        "snapshot_at", "id", issue.alias("issue"),
        F.when(F.col("s").isNotNull() & F.col("o").isNotNull(), differing)
        .otherwise(F.array().cast("array<string>")).alias("columns"),
    )
    return out.where((F.col("issue") != "different") | (F.size("columns") > 0))


def deleted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Deletions the append-only lake loses: which orders, when, in what status."""
    d = distinct_changes(changes(spark, folder).where(F.col("op") == "d"))
    return d.select(
        "id", "lsn", millis_to_timestamp(F.col("ts_ms")).alias("deleted_at"),
        F.col("before.status").alias("last_status"),
    )


def _with_next(ch: DataFrame) -> DataFrame:
    return with_previous(ch, ["id"], [F.col("lsn")], ["op", "lsn", "ts_ms"], name="next", reverse=True)


def order_history_scd2(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Versioned history of every order with validity intervals (a slowly changing
    dimension of type 2), written as a table."""
    ch = unique_changes(spark, folder).where(F.col("lsn").isNotNull())
    ch = _with_next(ch.select("id", "lsn", "op", "ts_ms", *cleaned("after")[1:]))
    valid_to = millis_to_timestamp(F.col("next.ts_ms"))
    hist = ch.where(F.col("op") != "d").select(
        "id", "lsn",
        millis_to_timestamp(F.col("ts_ms")).alias("valid_from"),
        valid_to.alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        "order_date", "customer_name", "product_name", "price", "quantity", "status",
    )
    out = out or run_folder(spark, "order_history")
    hist.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How orders move between statuses, from update before- and after-images."""
    u = distinct_changes(changes(spark, folder).where(
        (F.col("op") == "u") & ~F.col("before.status").eqNullSafe(F.col("after.status"))
    ))
    return u.groupBy(F.col("before.status").alias("from_status"), F.col("after.status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("changes")
    )


def status_durations(spark: SparkSession, folder: str) -> DataFrame:
    """How long orders stay in each status, between source commit times of
    consecutive changes of an order."""
    ch = unique_changes(spark, folder).where(F.col("lsn").isNotNull())
    ch = _with_next(ch.select("id", "lsn", "op", "ts_ms", F.struct(F.col("after.status").alias("status")).alias("after")))
    iv = ch.where((F.col("op") != "d") & F.col("next").isNotNull()).select(
        F.col("after.status").alias("status"), (F.col("next.ts_ms") - F.col("ts_ms")).alias("ms")
    )
    return iv.groupBy("status").agg(
        F.count(F.lit(1)).alias("intervals"), F.sum("ms").alias("total_ms"), F.max("ms").alias("max_ms")
    )


def price_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every update that changed an order's price, with old and new price."""
    old, new = clean_price(F.col("before.price")), clean_price(F.col("after.price"))
    u = distinct_changes(changes(spark, folder).where((F.col("op") == "u") & ~old.eqNullSafe(new)))
    return u.select(
        "id", "lsn", millis_to_timestamp(F.col("ts_ms")).alias("changed_at"),
        old.alias("old_price"), new.alias("new_price"),
    )


def undo_mass_repricing(spark: SparkSession, folder: str, since: str = "2026-03-25 14:00:00",
                        until: str = "2026-03-25 14:15:00", out: str | None = None) -> DataFrame:
    """The prices to load back into the source after a faulty mass re-pricing.

    An order gets back the price it had before its first price change from ``since`` to before
    ``until``.  Orders re-priced, deleted or created anew since then are left alone.  One
    aggregation over the changes finds all of this, combined before the shuffle.
    """
    old, new, lsn = clean_price(F.col("before.price")), clean_price(F.col("after.price")), F.col("lsn")
    changed_at = millis_to_timestamp(F.col("ts_ms"))
    repriced = (F.col("op") == "u") & ~old.eqNullSafe(new)
    faulty = repriced & (changed_at >= ts(since)) & (changed_at < ts(until))
    orders = changes(spark, folder).where(lsn.isNotNull()).groupBy("id").agg(
        F.max_by(F.struct("op", new.alias("price")), lsn).alias("last"),
        F.min_by(F.struct(old.alias("price")), F.when(faulty, lsn)).alias("first"),
        F.max(F.when(faulty, lsn)).alias("faulty_lsn"),
        F.max(F.when(repriced | (F.col("op") != "u"), lsn)).alias("decided_lsn"),
    )
    prices = orders.where((F.col("faulty_lsn") == F.col("decided_lsn")) & (F.col("last.op") != "d")).select(
        "id", cents(F.col("last.price")).alias("current_price"), cents(F.col("first.price")).alias("restored_price"))
    out = out or run_folder(spark, "restored_prices")
    prices.where(~F.col("current_price").eqNullSafe(F.col("restored_price"))).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def _image(img: str):
    i = F.col(img)
    return F.struct(
        micros_to_timestamp(i["order_date"]).alias("order_date"),
        i["customer_name"].alias("customer_name"),
        i["product_name"].alias("product_name"),
        clean_price(i["price"]).alias("price"),
        i["quantity"].alias("quantity"),
        i["status"].alias("status"),
    )


def before_image_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Updates and deletes whose before-image differs from the previous change's
    after-image of the same key: a sign of lost or reordered changes."""
    ch = unique_changes(spark, folder).where(F.col("lsn").isNotNull()).select(
        "id", "lsn", "op", _image("after").alias("img"), _image("before").alias("b")
    )
    linked = with_previous(ch, ["id"], [F.col("lsn")], ["lsn", "img"], name="prev")
    cand = linked.where(F.col("op").isin("u", "d") & F.col("prev").isNotNull())
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"prev.img.{c}")), F.lit(c)) for c in COMPARED])
    )
    return cand.select("id", "lsn", F.col("prev.lsn").alias("prev_lsn"), differing.alias("columns")).where(
        F.size("columns") > 0
    )


def approx_price_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price of live orders per status.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregation is combined map-side; rank error is at most 1 / accuracy.
    """
    rows = current(spark, folder).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("status").agg(q.alias("q")).select(
        "status", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


NOTE_ROW = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)


def order_notes_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Notes per order from the second captured table, and whether the order is live.

    A note counts once, in its latest version by lsn.
    """
    use_utc(spark)
    notes = decode(read_topic(spark, folder, [NOTES_TOPIC]), row=NOTE_ROW, keep=["partition", "offset"])
    notes = notes.where(
        F.col("has_payload") & F.col("payload.after.id").isNotNull() & F.col("payload.after.order_id").isNotNull()
    )
    latest = notes.groupBy(F.col("payload.after.id").alias("note_id")).agg(
        # Latest by log position; a record without one still counts, ordered by its position.
        F.max_by(F.col("payload.after"), F.struct(F.col("payload.source.lsn"), "partition", "offset")).alias("n")
    )
    per_order = latest.groupBy(F.col("n.order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("notes"),
        F.sum(F.coalesce(F.char_length("n.body"), F.lit(0))).cast("long").alias("body_chars"),
    )
    live = current(spark, folder).select(F.col("id").cast("long").alias("order_id"), F.lit(True).alias("live"))
    return per_order.join(live, "order_id", "left").select(
        "order_id", "notes", "body_chars", F.coalesce("live", F.lit(False)).alias("live")
    )


def notes_with_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each order note with the order as it stood when the note was written, for customer service.

    Both tables share one source log, so the order's last change with a smaller lsn than the
    note's tells its state.  An order that did not exist then shows nulls.  Notes and changes are
    laid in one sequence for each order, which is cut into slices where it is long.
    """
    use_utc(spark)
    records = decode(read_topic(spark, folder, [NOTES_TOPIC]), row=NOTE_ROW, keep=[])
    note = F.col("payload.after")
    notes = records.where(
        F.col("has_payload") & (F.col("payload.op") == "c") & note["id"].isNotNull() & note["order_id"].isNotNull()
        & F.col("payload.source.lsn").isNotNull()
    ).select(
        note["order_id"].alias("order_id"), F.col("payload.source.lsn").alias("lsn"), note["id"].alias("note_id"),
        millis_to_timestamp(F.col("payload.ts_ms")).alias("written_at"), note["body"].alias("body"),
    ).dropDuplicates(["note_id", "lsn"])
    shown = [c for c in ORDER_COLUMNS if c != "order_date"]
    states = unique_changes(spark, folder).where(F.col("lsn").isNotNull()).select(
        F.col("id").cast("long").alias("order_id"), "lsn", "op", F.struct(*cleaned("after")).alias("row"),
    ).join(notes.select("order_id").distinct(), "order_id", "left_semi").select(
        "order_id", "lsn", F.struct("lsn", "op", *[F.col(f"row.{c}").alias(c) for c in shown]).alias("state"))
    # A change with the note's own lsn comes after the note.
    steps = notes.unionByName(states, allowMissingColumns=True)
    order = [F.col("lsn"), F.col("note_id").isNull().cast("int"), F.coalesce("note_id", F.lit(0))]
    found = running_max(steps, ["order_id"], order, F.col("state"), "seen").where(F.col("note_id").isNotNull())
    return found.select(
        "note_id", "lsn", "order_id", "written_at", "body",
        *[F.when(F.col("seen.op") != "d", F.col(f"seen.{c}")).alias(c) for c in shown])


def customer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Customers stored under several spellings of one name, from the source
    snapshots, for clean-up at the source."""
    names = read_snapshots(spark, folder).where(F.col("customer_name").isNotNull()).select("customer_name").distinct()
    keyed = names.withColumn("customer", normalize_name(F.col("customer_name")))
    return (
        keyed.groupBy("customer")
        .agg(F.count(F.lit(1)).alias("variants"), F.sort_array(F.collect_list("customer_name")).alias("spellings"))
        .where(F.col("variants") >= 2)
    )
