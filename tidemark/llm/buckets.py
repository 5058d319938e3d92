"""Linking similar items that share a hash bucket, for buckets of any size.

Items carry a few bucket keys.  All items of a bucket are compared, but never in
one task and without writing out pairs: a large bucket is dealt into blocks, each
pair of blocks is one group, and a group returns one row per item with the number
of links found and the smallest item it hangs together with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import saved

#: Items and bytes of payload that one block of a bucket holds, about.
BLOCK_ITEMS = 1_000
BLOCK_BYTES = 8_000_000

Similar = Callable[[list[bytes], list[bytes]], np.ndarray]


def _local_components(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric link matrix, the first node it hangs together with."""
    label = np.full(len(linked), -1)
    for i in range(len(linked)):
        if label[i] < 0:
            label[i], front = i, [i]
            while front:
                new = linked[front].any(axis=0) & (label < 0)
                label[new] = i
                front = np.flatnonzero(new).tolist()
    return label


def _shared_earlier(keys: np.ndarray, key: int) -> np.ndarray:
    """Pairs of items that also meet in a bucket with a smaller key."""
    n = len(keys)
    out = np.zeros((n, n), dtype=bool)
    if n == 2:
        out[0, 1] = out[1, 0] = min(set(keys[0].tolist()) & set(keys[1].tolist())) < key
        return out
    item, flat = np.repeat(np.arange(n), keys.shape[1]), keys.ravel()
    item, flat = item[flat < key], flat[flat < key]
    order = np.argsort(flat, kind="stable")
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(flat[order])) + 1, [len(flat)]))
    for k in np.flatnonzero(np.diff(cuts) > 1):
        group = item[order[cuts[k]:cuts[k + 1]]]
        out[np.ix_(group, group)] = True
    return out


def _compare(similar: Similar):
    """Links within each group of rows that stand together: a pair of blocks of a bucket."""
    def compare(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, first = np.unique(rows["id"].to_numpy(), return_index=True)
        if len(ids) < 2:
            return ids, ids, np.zeros(len(ids), dtype=np.int64)
        rows = rows.take(pa.array(first)) if len(ids) < len(rows) or (np.diff(first) < 0).any() else rows
        key, low, high = (rows[name][0].as_py() for name in ("key", "low", "high"))
        block = rows["block"].to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        payload = rows["payload"].to_pylist()
        linked = np.zeros((len(ids), len(ids)), dtype=bool)
        if len(left) and len(right):
            linked[np.ix_(left, right)] = similar([payload[i] for i in left], [payload[i] for i in right])
        linked |= linked.T
        np.fill_diagonal(linked, False)
        if not linked.any():
            return ids, ids, np.zeros(len(ids), dtype=np.int64)
        keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        new = linked & ~_shared_earlier(keys, key)
        return ids, ids[_local_components(linked)], new.astype(np.int64) @ rows["copies"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches([batch]) if batch is not None else None
            rows = pa.concat_tables([t for t in (rest, rows) if t is not None]).combine_chunks() if rest or rows else None
            if rows is None or not len(rows):
                continue
            group = np.stack([rows[name].to_numpy().astype(np.int64) for name in ("key", "low", "high")])
            cuts = [0, *(np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1).tolist()]
            if batch is None:
                cuts.append(len(rows))
            rest = rows.slice(cuts[-1])  # may go on in the next batch
            found = [compare(rows.slice(a, b - a)) for a, b in zip(cuts[:-1], cuts[1:])]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column)) for column in zip(*found)], ["id", "root", "n_links"])

    return run


def bucket_links(items: DataFrame, payload: Callable[[DataFrame], DataFrame], similar: Similar) -> DataFrame:
    """``(id, n_links, component_id)`` for items that have a link.

    ``items``: ``id`` (distinct), ``copies`` (how many equal rows the item stands
    for), ``bytes`` (size of its payload) and ``keys`` (its buckets, array<bigint>, as many for each item).
    ``payload`` returns ``(id, payload)`` for the ids of a table, equal rows allowed;
    it is asked only for items that share a bucket.  ``similar`` gets two lists of payloads and
    returns the matrix that says which of them are linked.

    A pair that meets in several buckets is counted in the one with the smallest
    key.  Buckets with the same members are compared once, under that key.
    """
    placed = items.select("id", "bytes", F.explode(F.array_distinct("keys")).alias("key"))
    full = (
        placed.groupBy("key")
        .agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"),
             F.bit_xor(F.xxhash64("id")).alias("one"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("two"))
        .where("n > 1")
        .groupBy("n", "bytes", "one", "two").agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.greatest(F.col("n") / BLOCK_ITEMS, F.col("bytes") / BLOCK_BYTES))
                .cast("int").alias("blocks"))
    )
    members = saved(
        placed.join(full, "key")
        .select("key", "id", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block")),
        "bucket-members",
    )
    known = saved(payload(members.select("id").distinct()), "payloads")
    dealt = members.select(
        "key", "id", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select("key", "id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = saved(
        dealt.join(known, "id").join(items.select("id", "copies", "keys"), "id")
        .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
        .mapInArrow(_compare(similar), "id bigint, root bigint, n_links bigint")
        .where("n_links > 0 OR id <> root"),
        "links",
    )
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return counts.join(components, "id", "left").select("id", "n_links", F.coalesce("component_id", "id").alias("component_id"))
