"""Order counts and exact order value grouped by one column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cleaning import total_value


def value_by(rows: DataFrame, group: list, count_name: str) -> DataFrame:
    """Rows and order value per group.

    ``order_value`` sums price rounded half-up to cents times quantity as
    ``decimal(38,2)``; rows with a null price or quantity, or a price that
    does not fit ``decimal(10,2)``, add nothing, and a group with no such row
    has a null value.  The aggregation is combined map-side, so a dominant
    group costs one partial row per task.
    """
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias(count_name),
        total_value(F.col("price"), F.col("quantity")).alias("order_value"),
    )
