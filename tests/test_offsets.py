"""Records are matched with ranges of log offsets, however far apart those lie."""

from tidemark.operators.offsets import passed_over

FAR = 10**12


def test_records_passed_over_between_ranges_that_lie_far_apart(spark):
    ranges = spark.createDataFrame(
        [("t", 0, 0, 10), ("t", 0, 5, 20), ("t", 0, FAR, FAR + 10), ("t", 1, FAR, FAR + 10), ("t", 1, FAR + 20, FAR + 20)],
        "topic string, partition int, start_offset long, end_offset long")
    offsets = [(0, 3), (0, 19), (0, 20), (0, FAR - 1), (0, FAR), (0, FAR + 10), (1, 0), (1, FAR + 9), (1, FAR + 10), (1, FAR + 20), (2, 0)]
    records = spark.createDataFrame([("t", *place) for place in offsets], "topic string, partition int, offset long")
    found = passed_over(records, ranges).select("partition", "offset").collect()
    assert sorted(map(tuple, found)) == [(0, 20), (0, FAR - 1), (1, 0), (1, FAR + 10)]
