"""The sliced ordered steps equal a plain per-key window, whatever the slicing."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import running_max, with_previous


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    # Key 0 holds about a third of the rows; orders are unique per key.
    for k in range(12):
        n = 300 if k == 0 else rnd.randint(1, 40)
        orders = rnd.sample(range(10_000), n)
        for o in orders:
            data.append((k, o, rnd.choice([None, rnd.randint(-50, 50)])))
    data.append((None, 5, 1))  # a null key is a key of its own
    return spark.createDataFrame(data, "k int, o long, v int")


@pytest.mark.parametrize("slice_rows", [1, 7, 50, 1_000_000])
def test_previous_and_next(spark, rows, slice_rows):
    w = Window.partitionBy("k").orderBy("o")
    want = rows.select("k", "o", F.lag("v").over(w).alias("p"), F.lag("o").over(w).alias("po"),
                       F.lead("o").over(w).alias("no")).collect()
    got = with_previous(rows, ["k"], [F.col("o")], ["o", "v"], slice_rows=slice_rows)
    got = with_previous(got, ["k"], [F.col("o")], ["o"], name="nxt", reverse=True, slice_rows=slice_rows)
    got = got.select("k", "o", F.col("prev.v").alias("p"), F.col("prev.o").alias("po"), F.col("nxt.o").alias("no"))
    key = lambda r: (r["k"] is None, r["k"] or 0, r["o"])
    assert sorted(map(tuple, got.collect()), key=lambda t: (t[0] is None, t[0] or 0, t[1])) == sorted(
        map(tuple, want), key=lambda t: (t[0] is None, t[0] or 0, t[1]))


@pytest.mark.parametrize("slice_rows", [1, 9, 1_000_000])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_max(spark, rows, slice_rows, inclusive):
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, end)
    want = rows.select("k", "o", F.max("v").over(w).alias("m")).collect()
    got = running_max(rows, ["k"], [F.col("o")], F.col("v"), "m", inclusive=inclusive, slice_rows=slice_rows)
    norm = lambda rs: sorted(((r["k"], r["o"], r["m"]) for r in rs), key=lambda t: (t[0] is None, t[0] or 0, t[1]))
    assert norm(got.select("k", "o", "m").collect()) == norm(want)


@pytest.mark.parametrize("slice_rows", [1, 9, 1_000_000])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_sum(spark, rows, slice_rows, inclusive):
    from tidemark.operators.sequence import running_sum

    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, end)
    want = rows.select("k", "o", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("m")).collect()
    got = running_sum(rows, ["k"], [F.col("o")], F.col("v"), "m", inclusive=inclusive, slice_rows=slice_rows)
    norm = lambda rs: sorted(((r["k"], r["o"], r["m"]) for r in rs), key=lambda t: (t[0] is None, t[0] or 0, t[1]))
    assert norm(got.select("k", "o", "m").collect()) == norm(want)


def test_busy_key_is_cut_into_balanced_slices(spark, rows):
    from tidemark.operators.sequence import _sliced

    sliced = _sliced(rows, ["k"], [F.col("o")], 50)
    sizes = {(r["k"], r["_slice"]): r["count"] for r in sliced.groupBy("k", "_slice").count().collect()}
    busy = [n for (k, _), n in sizes.items() if k == 0]
    assert len(busy) == 6 and sum(busy) == 300 and max(busy) <= 100
    assert all(s == 0 for (k, s) in sizes if k != 0)
