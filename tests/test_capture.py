"""Change capture laws: a diff applied to the old snapshot gives the new one, and
encoding then decoding gives back every change."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators.capture import apply_defaults, check_contract, diff_changes, encode_changes
from tidemark.plans import imports
from tidemark.schemas import ORDER_COLUMNS

from .conftest import data_dir

SNAP = "id bigint, order_date timestamp_ntz, customer_name string, product_name string, price decimal(10,2), quantity int, status string"


def apply(old_rows: dict, changes) -> dict:
    out = dict(old_rows)
    for c in changes:
        if c["op"] == "d":
            del out[c["id"]]
        else:
            out[c["id"]] = tuple(c["after"])
    return out


def as_map(df):
    return {r["id"]: tuple(r[c] for c in ORDER_COLUMNS) for r in df.dropDuplicates(["id"]).collect()}


def test_diff_small(spark):
    old = spark.createDataFrame([(1, None, None, None, None, None, None), (2, None, "a", None, None, None, None),
                                 (3, None, None, None, None, None, None)], SNAP)
    new = spark.createDataFrame([(1, None, None, None, None, None, None), (3, None, "z", None, None, None, None),
                                 (4, None, "b", None, None, None, None)], SNAP)
    got = {r["id"]: r["op"] for r in diff_changes(old, new).collect()}
    assert got == {2: "d", 3: "u", 4: "c"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_diff_applied_to_old_gives_new(spark, scale):
    folder = data_dir(scale)
    times = [r[0] for r in spark.read.parquet(f"{folder}/order_snapshots.parquet").select("snapshot_at").distinct().orderBy("snapshot_at").collect()]
    snaps = spark.read.parquet(f"{folder}/order_snapshots.parquet")
    for a, b in zip(times, times[1:]):
        old = snaps.where(F.col("snapshot_at") == a)
        new = snaps.where(F.col("snapshot_at") == b)
        assert apply(as_map(old), diff_changes(old, new).collect()) == as_map(new)


def test_encode_round_trip(spark):
    folder = data_dir("sf0.01")
    changes = imports.diff_snapshots(spark, folder)
    rec = encode_changes(changes, "shopcdc", "public", "orders").collect()
    by_id = {r["id"]: r for r in changes.collect()}
    deletes = sum(1 for c in by_id.values() if c["op"] == "d")
    assert sum(1 for r in rec if r["is_tombstone"]) == deletes
    assert len(rec) == len(by_id) + deletes

    def image(img, key):
        if img is None:
            return None
        micros = img["order_date"]
        return (key, None if micros is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros),
                img["customer_name"], img["product_name"], None if img["price"] is None else Decimal(img["price"]),
                img["quantity"], img["status"])

    for r in rec:
        assert r["topic"] == "shopcdc.public.orders" and json.loads(r["key"]) == {"id": r["id"]}
        if r["is_tombstone"]:
            assert r["value"] is None and r["op"] == "d"
            continue
        p = json.loads(r["value"])["payload"]
        c = by_id[r["id"]]
        assert p["op"] == c["op"]
        for side in ("before", "after"):
            want = None if c[side] is None else (c["id"], *tuple(c[side]))
            assert image(p[side], r["id"]) == want
            if p[side] is not None and p[side]["price"] is not None:
                assert "." in p[side]["price"] and len(p[side]["price"].split(".")[1]) == 2


def test_defaults_and_contract_rules(spark):
    # Invented import rows.
    rows = spark.createDataFrame(
        [
            (1, 5, None, "x" * 101, "p", Decimal("100000000.00"), 1, "S" * 21, ["status", "order_date"]),
            (2, 5, dt.datetime(2026, 1, 1), "c", "p", Decimal("1.00"), 1, None, []),
            (3, 0, None, "c", "y" * 100, Decimal("-1.00"), -1, "OK", ["status"]),
            (4, None, None, None, None, None, None, None, ["Status"]),
        ],
        "import_id long, id long, order_date timestamp_ntz, customer_name string, product_name string, "
        "price decimal(14,2), quantity int, status string, omitted array<string>",
    )
    d = {r["import_id"]: r for r in apply_defaults(rows, F.lit("2026-04-01 00:00:00").cast("timestamp_ntz")).collect()}
    assert d[1]["status"] == "PENDING" and d[1]["order_date"] == dt.datetime(2026, 4, 1)
    assert d[2]["status"] is None and d[2]["order_date"] == dt.datetime(2026, 1, 1)
    assert d[4]["status"] is None
    rules = {(r["import_id"], r["rule"]) for r in check_contract(rows).collect()}
    assert rules == {(1, "duplicate_key"), (2, "duplicate_key"), (1, "customer_name_length"), (1, "price_overflow"),
                     (1, "status_length"), (3, "key_range")}
