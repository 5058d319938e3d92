"""Order-dependent steps within a key that stay balanced when one key is huge.

A window partitioned by key puts every row of a key into one task, so a key
holding a third of the log would stall one executor.  These operators count
rows per key first (a partially aggregated, map-side combined step), cut each
key with more than ``slice_rows`` rows into ranges of its leading ordering
value ("slices"), run the window per (key, slice), and stitch neighbouring
slices together from one summary row per slice.  Large keys and slices number
at most rows / ``slice_rows``, which bounds what is broadcast.  The ordering
columns must be unique within a key; the first must be numeric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpointable

DEFAULT_SLICE_ROWS = 2_000_000
SLICE_ROWS_CONF = "spark.tidemark.sliceRows"
"""Session setting that overrides the row budget of one slice."""


def _budget(df: DataFrame, slice_rows: int | None) -> int:
    if slice_rows is not None:
        return slice_rows
    return int(df.sparkSession.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))


def _sliced(df: DataFrame, key: list[str], order: list[Column], slice_rows: int) -> DataFrame:
    """Adds ordering columns ``_o0..`` and ``_slice``: 0 for ordinary keys, and for
    a key with more than ``slice_rows`` rows the index of its leading-value range.

    The input is read twice (for the counts and for the rows), so it is first
    written once to the session's checkpoint folder, which also cuts its lineage.
    """
    checkpointable(df.sparkSession)
    df = df.withColumns({f"_o{i}": c for i, c in enumerate(order)}).checkpoint(eager=True)
    stats = (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_o0").alias("_lo"), F.max("_o0").alias("_hi"))
        .where(F.col("_n") > F.lit(slice_rows))
        .select(*key, "_lo", "_hi", F.ceil(F.col("_n") / F.lit(slice_rows)).alias("_slices"))
    )
    # At most rows / slice_rows keys qualify, so this side is small by construction.
    df = df.join(F.broadcast(stats), key, "left")
    span = (F.col("_hi") - F.col("_lo")).cast("double") + F.lit(1.0)
    position = (F.col("_o0") - F.col("_lo")).cast("double") / span * F.col("_slices")
    piece = F.least(F.floor(position), F.col("_slices") - 1)
    return df.withColumn("_slice", F.coalesce(piece, F.lit(0)).cast("long")).drop("_lo", "_hi")


def _order_names(order: list[Column]) -> list[str]:
    return [f"_o{i}" for i in range(len(order))]


def _drop(df: DataFrame, order: list[Column], *extra: str) -> DataFrame:
    return df.drop(*_order_names(order), "_slice", "_slices", *extra)


def with_previous(
    df: DataFrame,
    key: list[str],
    order: list[Column],
    carry: list[str],
    name: str = "prev",
    reverse: bool = False,
    slice_rows: int | None = None,
) -> DataFrame:
    """Adds a struct column ``name`` holding the ``carry`` columns of the previous
    row of the same key by ``order`` (the next row when ``reverse``); null for
    the first (last) row of a key."""
    if reverse:
        order = [-c for c in order]
    sliced = _sliced(df, key, order, _budget(df, slice_rows))
    names = _order_names(order)
    carried = F.struct(*[F.col(c) for c in carry])
    w = Window.partitionBy(*key, "_slice").orderBy(*names)
    linked = sliced.withColumn("_in", F.lag(carried).over(w))
    tails = (
        sliced.where(F.col("_slices").isNotNull())
        .groupBy(*key, "_slice")
        .agg(F.max_by(carried, F.struct(*names)).alias("_tail"))
    )
    entry = tails.select(
        *key, "_slice", F.lag("_tail").over(Window.partitionBy(*key).orderBy("_slice")).alias("_entry")
    )
    # One row per slice of a large key: at most rows / slice_rows rows.
    out = linked.join(F.broadcast(entry), key + ["_slice"], "left")
    return _drop(out.withColumn(name, F.coalesce("_in", "_entry")), order, "_in", "_entry")


def running_max(
    df: DataFrame,
    key: list[str],
    order: list[Column],
    value: Column,
    name: str,
    inclusive: bool = False,
    slice_rows: int | None = None,
) -> DataFrame:
    """Adds ``name`` = greatest ``value`` over rows of the same key that come before
    this row by ``order`` (and this row too when ``inclusive``); null if none."""
    return _running(df, key, order, value, name, inclusive, slice_rows, F.max, F.greatest)


def running_sum(
    df: DataFrame,
    key: list[str],
    order: list[Column],
    value: Column,
    name: str,
    inclusive: bool = True,
    slice_rows: int | None = None,
) -> DataFrame:
    """Adds ``name`` = sum of ``value`` over rows of the same key up to this row by
    ``order`` (excluding it unless ``inclusive``); 0 if none."""

    def plus(a: Column, b: Column) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    return _running(df, key, order, value, name, inclusive, slice_rows, F.sum, plus)


def _running(df, key, order, value, name, inclusive, slice_rows, agg, combine) -> DataFrame:
    sliced = _sliced(df.withColumn("_v", value), key, order, _budget(df, slice_rows))
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*key, "_slice").orderBy(*_order_names(order)).rowsBetween(Window.unboundedPreceding, end)
    inside = sliced.withColumn("_in", agg("_v").over(w))
    per_slice = sliced.where(F.col("_slices").isNotNull()).groupBy(*key, "_slice").agg(agg("_v").alias("_m"))
    before = Window.partitionBy(*key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    entry = per_slice.select(*key, "_slice", agg("_m").over(before).alias("_entry"))
    out = inside.join(F.broadcast(entry), key + ["_slice"], "left")
    return _drop(out.withColumn(name, combine(F.col("_in"), F.col("_entry"))), order, "_in", "_entry", "_v")
