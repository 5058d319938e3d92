"""Publishing a series of exports as change records; the exports are made up for the test."""

import datetime as dt
import json
import os
import tempfile

from tidemark.plans import imports

DAYS = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
SCHEMA = ("id long, snapshot_at timestamp, order_date timestamp_ntz, customer_name string, product_name string, "
          "price decimal(10,2), quantity int, status string")


def _export(folder, spark, days):
    rows = {
        1: [("A", 0), ("A", 1), ("B", 2)],  # changed on the third day
        2: [("A", 0), (None, 1)],  # changed, then deleted
        3: [("A", 1), ("A", 2)],  # new on the second day
        4: [("A", 0), ("A", 2)],  # deleted and back again
        5: [("A", 0), ("A", 0), ("A", 1), ("A", 2)],  # exported twice, never changed
    }
    out = [(i, DAYS[day], None, status, "pen", None, 1, status) for i, seen in rows.items() for status, day in seen if day < days]
    spark.createDataFrame(out, SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "order_snapshots.parquet"))


def _seen(records):
    return sorted((r.timestamp.day, r.id, r.is_tombstone, r.op) for r in records)


def test_each_change_is_published_once(spark):
    root = tempfile.mkdtemp(prefix="run-publish-")
    table = os.path.join(root, "topic")
    _export(root, spark, 2)
    first = imports.publish_source_changes(spark, root, table).collect()
    early = [(1, 1, False, "r"), (1, 2, False, "r"), (1, 4, False, "r"), (1, 5, False, "r"),
             (2, 2, False, "u"), (2, 3, False, "c"), (2, 4, False, "d"), (2, 4, True, "d")]
    assert _seen(first) == early
    _export(root, spark, 3)
    for _ in range(2):
        found = imports.publish_source_changes(spark, root, table).collect()
        assert _seen(found) == sorted([*early, (3, 1, False, "u"), (3, 2, False, "d"), (3, 2, True, "d"), (3, 4, False, "c")])
    assert {json.loads(r.key)["id"] for r in found} == {1, 2, 3, 4, 5}
    update = next(json.loads(r.value)["payload"] for r in found if (r.timestamp.day, r.id) == (3, 1))
    assert (update["op"], update["before"]["status"], update["after"]["status"]) == ("u", "A", "B")
    assert all(r.value is None for r in found if r.is_tombstone)
