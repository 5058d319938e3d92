"""Keyed changes of the ``orders`` table and the state they add up to.

The change log is ordered per key by the source log position ``lsn``; record
offsets and broker times play no part, so late and repeated records change
nothing.  Every reduction to one row per key is a ``max_by`` aggregation, which
Spark combines map-side before the shuffle, so a key with a third of the log
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cleaning import instant, millis_to_timestamp
from tidemark.operators.envelope import after_image, decode

CHANGE_OPS = ("c", "r", "u", "d")


def keyed_changes(raw: DataFrame) -> DataFrame:
    """Readable change records with an operation in c, r, u, d and a key.

    Columns: ``id`` (after.id, else before.id), ``lsn``, ``op``, ``ts_ms`` (the
    source commit time), ``before``, ``after`` and the record position.  One
    change may appear several times (redeliveries); see ``distinct_changes``.
    """
    recs = decode(raw, keep=["topic", "partition", "offset", "timestamp"])
    p = F.col("payload")
    return recs.where(F.col("has_payload") & p["op"].isin(*CHANGE_OPS)).select(
        F.coalesce(p["after"]["id"], p["before"]["id"]).alias("id"),
        p["source"]["lsn"].alias("lsn"),
        p["op"].alias("op"),
        p["source"]["ts_ms"].alias("ts_ms"),
        p["before"].alias("before"),
        p["after"].alias("after"),
        "topic", "partition", "offset", "timestamp",
    ).where(F.col("id").isNotNull())


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per (id, lsn): copies of one change collapse to one.

    The shuffle is hashed on (id, lsn), so a busy key spreads over all tasks.
    """
    return changes.dropDuplicates(["id", "lsn"])


def cleaned(img: str = "after") -> list[Column]:
    """The seven lake columns of ``before`` or ``after``, cleaned as the lake does."""
    return after_image(F.struct(F.col(img).alias(img)), img)


def last_changes(changes: DataFrame, fields: tuple[str, ...] = ("op", "lsn", "after")) -> DataFrame:
    """The change with the greatest lsn of every key: ``id`` and ``fields``.

    Only the named fields ride through the aggregation, so the shuffle carries
    one row image rather than the whole change.
    """
    last = F.max_by(F.struct(*fields), F.col("lsn"))
    return changes.where(F.col("lsn").isNotNull()).groupBy("id").agg(last.alias("last")).select(
        "id", *[F.col(f"last.{f}").alias(f) for f in fields]
    )


def current_state(changes: DataFrame) -> DataFrame:
    """One row per key whose last change is not a delete: its cleaned after-image
    and ``last_lsn``."""
    last = last_changes(changes).where(F.col("op") != "d")
    return last.select("id", *cleaned("after")[1:], F.col("lsn").alias("last_lsn"))


def states_as_of(changes: DataFrame, instants: list[str]) -> DataFrame:
    """``current_state`` at each of several UTC instants, from the changes committed (source
    ``ts_ms``) before it, with the instant as ``as_of``; one given twice counts once.

    One pass over the changes keeps the last one before every instant.
    """
    at = {f"at{i}": instant(text) for i, text in enumerate(sorted(set(instants)))}
    committed = millis_to_timestamp(F.col("ts_ms"))
    last = changes.where(F.col("lsn").isNotNull()).groupBy("id").agg(*[
        F.max_by(F.struct("op", "lsn", "after"), F.when(committed < when, F.col("lsn"))).alias(name)
        for name, when in at.items()])
    states = last.select("id", F.inline(F.array(*[
        F.struct(when.alias("as_of"), F.col(name).alias("last")) for name, when in at.items()])))
    live = states.where(F.col("last.op") != "d")
    return live.select("as_of", "id", "last.lsn", "last.after").select(
        "as_of", "id", *cleaned("after")[1:], F.col("lsn").alias("last_lsn"))


__all__ = [
    "CHANGE_OPS",
    "cleaned",
    "current_state",
    "distinct_changes",
    "keyed_changes",
    "last_changes",
    "states_as_of",
]
