"""Column functions against plain-Python statements of their rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.alerts import format_order_time
from tidemark.functions.cleaning import clean_price

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def python_price(text):
    if text is None:
        return None
    s = text.replace(",", "").strip(" \t\n\r\f\v")
    return float(s) if NUMBER.fullmatch(s) else None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789,. -+eEaN/\t", max_size=12)), min_size=1, max_size=40))
def test_clean_price_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["p"] for r in df.select("i", clean_price(F.col("t")).alias("p")).collect()}
    for i, t in enumerate(texts):
        want = python_price(t)
        assert got[i] == want or (want is not None and got[i] is not None and abs(got[i] - want) <= 1e-12 * abs(want)), (t, got[i], want)


def test_order_time_text(spark):
    micros = [0, None, -1_500_000, 1_700_000_000_123_456, 1, -1]
    df = spark.createDataFrame([(m,) for m in micros], "m long")
    got = [r[0] for r in df.select(format_order_time(F.col("m"))).collect()]
    epoch = dt.datetime(1970, 1, 1)

    def text(m):
        if m is None:
            return "None"
        if m == 0:
            return "0"
        return (epoch + dt.timedelta(seconds=m // 1_000_000)).strftime("%Y-%m-%d %H:%M:%S")

    assert got == [text(m) for m in micros]
