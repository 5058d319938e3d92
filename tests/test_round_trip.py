"""Random snapshots (made up for the test): the diff applied to the old snapshot
gives the new one, and decoding the encoded changes gives the changes back."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.capture import diff_changes, encode_changes
from tidemark.operators.changes import keyed_changes

SNAP = ("id bigint, order_date timestamp_ntz, customer_name string, product_name string, "
        "price decimal(10,2), quantity int, status string")

texts = st.one_of(st.none(), st.text(alphabet="aAé é,Ω", max_size=4))
rows = st.tuples(
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1969, 12, 31), max_value=dt.datetime(2030, 1, 1))),
    texts, texts,
    st.one_of(st.none(), st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2)),
    st.one_of(st.none(), st.integers(-5, 5)),
    texts,
)
tables = st.dictionaries(st.integers(1, 30), rows, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=tables, new=tables)
def test_diff_and_encoding_round_trip(spark, old, new):
    o = spark.createDataFrame([(k, *v) for k, v in old.items()], SNAP)
    n = spark.createDataFrame([(k, *v) for k, v in new.items()], SNAP)
    changes = diff_changes(o, n).collect()
    state = dict(old)
    for c in changes:
        if c["op"] == "d":
            state.pop(c["id"])
        else:
            state[c["id"]] = tuple(c["after"])
    assert state == new

    enc = encode_changes(diff_changes(o, n), "p", "public", "orders")
    raw = enc.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    back = {r["id"]: r for r in keyed_changes(raw).collect()}
    assert set(back) == {c["id"] for c in changes}
    for c in changes:
        got = back[c["id"]]
        assert got["op"] == c["op"]
        for side in ("before", "after"):
            want, img = c[side], got[side]
            if want is None:
                assert img is None
                continue
            micros = None if want["order_date"] is None else int(
                (want["order_date"] - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
            assert img["order_date"] == micros
            assert img["customer_name"] == want["customer_name"] and img["product_name"] == want["product_name"]
            assert (None if img["price"] is None else Decimal(img["price"])) == want["price"]
            assert img["quantity"] == want["quantity"] and img["status"] == want["status"]
