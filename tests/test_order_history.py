"""Jobs on the history of single orders, compared with a plain walk through each order's changes."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.cleaning import clean_price
from tidemark.operators.changes import cleaned
from tidemark.operators.envelope import decode
from tidemark.plans import lake_log, state
from tidemark.plans.common import unique_changes
from tidemark.session import run_folder
from tidemark.sources.lake import read_lake
from tidemark.sources.tables import NOTES_TOPIC, read_topic

from .conftest import data_dir


def _histories(spark, folder):
    rows = unique_changes(spark, folder).where("lsn IS NOT NULL").select(
        "id", "lsn", "op", "ts_ms", F.struct(*cleaned("after")).alias("row"),
        clean_price(F.col("before.price")).alias("old"), clean_price(F.col("after.price")).alias("new")).collect()
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: r.lsn):
        found[row.id].append(row)
    return found


def _cents(price):
    value = None if price is None else Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return value if value is not None and abs(value) < 10**8 else None


@pytest.mark.parametrize("hours", [(14, 14.25), (0, 240)])
def test_faulty_prices_are_put_back_unless_changed_since(spark, hours):
    start = 1774396800  # 2026-03-25 UTC
    since, until = (start + hour * 3600 for hour in hours)
    text = [spark.range(1).select(F.date_format(F.timestamp_seconds(F.lit(t)), "yyyy-MM-dd HH:mm:ss")).first()[0] for t in (since, until)]
    expected = set()
    for order, steps in _histories(spark, data_dir("sf0.01")).items():
        repriced = [s for s in steps if s.op == "u" and s.old != s.new]
        faulty = [s for s in repriced if s.ts_ms is not None and since * 1000 <= s.ts_ms < until * 1000]
        if faulty and steps[-1].op != "d" and not any(
                s.lsn > faulty[-1].lsn and (s.op != "u" or s in repriced) for s in steps):
            prices = _cents(steps[-1].new), _cents(faulty[0].old)
            expected |= {(order, *prices)} if prices[0] != prices[1] else set()
    found = state.undo_mass_repricing(spark, data_dir("sf0.01"), *text).collect()
    assert len(found) == len(expected) > 0 and set(map(tuple, found)) == expected


@pytest.mark.parametrize("slice_rows", [None, 3])
def test_notes_show_the_order_as_it_stood(spark, slice_rows):
    if slice_rows:
        spark.conf.set("spark.tidemark.sliceRows", slice_rows)
    try:
        found = state.notes_with_order_state(spark, data_dir("sf0.01")).collect()
    finally:
        spark.conf.unset("spark.tidemark.sliceRows")
    records = decode(read_topic(spark, data_dir("sf0.01"), [NOTES_TOPIC]), row=state.NOTE_ROW, keep=[])
    notes = records.where("has_payload AND payload.op = 'c'").select("payload.after.*", "payload.source.lsn").distinct().collect()
    histories, expected = _histories(spark, data_dir("sf0.01")), set()
    for note in notes:
        if None not in (note.id, note.order_id, note.lsn):
            last = [s for s in histories.get(note.order_id, []) if s.lsn < note.lsn][-1:]
            row = last[0].row if last and last[0].op != "d" else None
            expected.add((note.id, note.lsn, note.order_id, note.body, *(
                row and row[c] for c in ("customer_name", "product_name", "price", "quantity", "status"))))
    assert len(found) == len(expected) > 0
    assert {(*r[:3], *r[4:]) for r in found} == expected


def test_lost_versions_are_appended_once(spark):
    rows = unique_changes(spark, data_dir("sf0.01")).where("lsn IS NOT NULL").select(
        "id", "lsn", "op", *(F.when(F.col(i).isNotNull(), F.struct(*cleaned(i)[1:])).alias(i) for i in ("before", "after"))).collect()
    expected, last = set(), {}
    for row in sorted(rows, key=lambda r: (r.id, r.lsn)):
        if row.op in "ud" and row.before is not None and row.before != last.get(row.id):
            expected.add((row.id, row.lsn, *row.before))
        last[row.id] = None if row.op == "d" else row.after
    lake = run_folder(spark, "lake")
    for _ in range(2):
        found = lake_log.recover_lost_versions(spark, data_dir("sf0.01"), lake).collect()
        assert len(found) == len(expected) > 0 and set(map(tuple, found)) == expected
    assert read_lake(spark, lake).count() == len(expected)
