"""Single change records with one odd property each, through lake, alerts and quarantine.

All records are made up for the test; names and prices are invented.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators.alerts import alert_rows, alertable
from tidemark.operators.envelope import decode
from tidemark.operators.lake import lake_rows
from tidemark.plans.topic import rejected
from tidemark.schemas import RAW_RECORD

TOPIC = "shopcdc.public.orders"
BASE_AFTER = {"id": 1, "order_date": 1700000000123456, "customer_name": "An", "product_name": "Pen",
              "price": "12.50", "quantity": 2, "status": "PENDING"}
BASE_TIME = dt.datetime(2026, 3, 2, 0, 0, 1, tzinfo=dt.timezone.utc)


def envelope(op="c", after=BASE_AFTER, **extra_after):
    a = None if after is None else {**after, **extra_after}
    return json.dumps({"payload": {"op": op, "after": a}}, ensure_ascii=False).encode()


CASES = {
    1: envelope(),
    2: envelope(op="r"),
    3: envelope(op="u", status="PAID"),
    4: envelope(op="d", after=None),
    5: None,
    6: b'{"payload":',
    7: json.dumps(BASE_AFTER).encode(),
    8: envelope(price="1,234.50"),
    9: envelope(price="abc"),
    10: envelope(price="12,5"),
    11: envelope(customer_name=None, price=None, order_date=None),
    12: envelope(order_date=0),
    13: envelope(id=None),
    14: envelope(quantity="x"),
    15: envelope(after=None),
    16: json.dumps({"payload": {"op": "c"}}).encode(),
    17: envelope(coupon_code="X1"),
    18: envelope(customer_name="Nguyễn Văn Á"),
    19: envelope(order_date=-1500000),
    20: b'\xff\xfe{"payload": {}}',
    21: envelope(price=" 99000.00 "),
    22: envelope(price=""),
    # Not one complete JSON object.
    23: envelope() + b" junk",
    24: envelope() + envelope(),
    25: envelope() + b"}",
    26: envelope().replace(b'"', b"'"),
    # Text fields that hold something else.
    27: envelope(customer_name=5),
    28: envelope(status=True),
    29: envelope(product_name={"name": "Pen"}),
    30: envelope(price=12.5),
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(b'{"id": 1}', v, TOPIC, 0, n, BASE_TIME) for n, v in CASES.items()]
    # The first record arrives twice at the same position.
    rows.append(rows[0])
    return spark.createDataFrame(rows, RAW_RECORD)


def by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_lake_rows(raw):
    lake = raw.withColumn("n", F.col("offset"))
    got = {}
    for n in CASES:
        got[n] = lake_rows(raw.where(F.col("offset") == n)).collect()
    assert got[1][0]["order_date"] == dt.datetime(2023, 11, 14, 22, 13, 20, 123456, tzinfo=got[1][0]["order_date"].tzinfo)
    assert got[1][0]["price"] == 12.5 and len(got[1]) == 1
    assert len(got[2]) == 1 and len(got[3]) == 1 and got[3][0]["status"] == "PAID"
    for n in (4, 5, 6, 7, 13, 15, 16, 20, 23, 24, 25, 26):
        assert got[n] == [], n
    assert got[8][0]["price"] == 1234.5
    assert got[9][0]["price"] is None
    assert got[10][0]["price"] == 125.0
    r11 = got[11][0]
    assert r11["customer_name"] is None and r11["price"] is None and r11["order_date"] is None
    assert got[12][0]["order_date"].replace(tzinfo=None) == dt.datetime(1970, 1, 1)
    assert got[14][0]["quantity"] is None and got[14][0]["id"] == 1
    assert got[17][0]["price"] == 12.5
    assert got[18][0]["customer_name"] == "Nguyễn Văn Á"
    assert got[19][0]["order_date"].replace(tzinfo=None) == dt.datetime(1969, 12, 31, 23, 59, 58, 500000)
    assert got[21][0]["price"] == 99000.0
    assert got[22][0]["price"] is None
    for n, field in ((27, "customer_name"), (28, "status"), (29, "product_name"), (30, "price")):
        assert got[n][0][field] is None and got[n][0]["quantity"] == 2
    # Repeated positions count once.
    assert lake_rows(raw).count() == sum(len(v) for v in got.values())


def test_alerts(raw):
    alerts = by_offset(alert_rows(alertable(raw).dropDuplicates(["topic", "partition", "offset"])))
    assert set(alerts) == {1, 8, 9, 10, 11, 12, 13, 14, 17, 18, 19, 21, 22, 27, 28, 29, 30}
    assert alerts[1]["message"] == "Khách hàng An đã mua sản phẩm Pen với giá 12.50 vào lúc 2023-11-14 22:13:20"
    assert "với giá 1,234.50 vào" in alerts[8]["message"]
    assert "với giá abc vào" in alerts[9]["message"]
    assert alerts[11]["message"] == "Khách hàng None đã mua sản phẩm Pen với giá None vào lúc None"
    assert alerts[12]["message"].endswith("vào lúc 0")
    assert alerts[19]["message"].endswith("vào lúc 1969-12-31 23:59:58")
    assert "Nguyễn Văn Á" in alerts[18]["message"]
    ids = [a["alert_id"] for a in alerts.values()]
    assert len(set(ids)) == len(ids)
    millis = int(BASE_TIME.timestamp() * 1000)
    for a in ids:
        assert len(a) == 36 and a[14] == "7" and a[19] in "89ab"
        assert int(a[:8] + a[9:13], 16) == millis


def test_alert_ids_repeat_on_rerun(raw):
    first = sorted(r["alert_id"] for r in alert_rows(alertable(raw)).collect())
    second = sorted(r["alert_id"] for r in alert_rows(alertable(raw)).collect())
    assert first == second


def test_rejected(raw):
    rej = by_offset(rejected(raw))
    assert set(rej) == {6, 7, 14, 15, 16, 20, *range(23, 31)}
    assert all(r["reason"] for r in rej.values())
    assert rej[6]["value"] == b'{"payload":'


def test_only_one_whole_json_value_is_read(spark):
    """Damaged values, made up for the test: text after a complete object, in forms that could hide behind it."""
    good = '{"payload":{"op":"c","after":{"id":1,"status":"A"}}}'
    damaged = [
        good + ',"x":1', good + ',"r":{"payload":{"op":"c","after":{"id":9}}}', good + " " + good, good + "," + good,
        good + '],"z":[1', good + ',"end":true}', good + "}", f"[{good}]", "5", good[:-1]]
    typed = ['{"payload":{"op":"c","after":{"id":1,"status":5}}}', '{"payload":{"op":"c","after":{"id":1,"st\\u0061tus":{}}}}']
    rows = [(i, v.encode()) for i, v in enumerate([*damaged, *typed, good, f"\n {good} "])]
    found = decode(spark.createDataFrame(rows, "offset int, value binary")).orderBy("offset").collect()
    assert not any(r.has_payload for r in found[:len(damaged)])
    assert [r.payload.after.status for r in found[len(damaged):]] == [None, None, "A", "A"]
    assert [r.corrupt is not None for r in found[len(damaged):]] == [True, True, False, False]
