"""Linking embeddings that point nearly the same way, by cross-polytope hashing.

A fast Hadamard rotation spreads a vector evenly; its hash is the axis it then lies
nearest to.  Several such hashes make a bucket key.  Each table also probes the keys in
which one hash takes the second nearest axis, so fewer tables are needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buckets import bucket_links
from tidemark.llm.ngrams import mixed
from tidemark.llm.tables import saved, table

#: Share of the pairs at the least cosine that share a bucket.
RECALL = 0.998
#: Vectors rotated together.
GROUP = 2_000


def _hadamard(rows: np.ndarray) -> np.ndarray:
    n, size, half = *rows.shape, 1
    while half < size:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2)
        rows, half = rows.reshape(n, size), 2 * half
    return rows / np.sqrt(size)


def polytope_keys(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """``tables * (1 + hashes)`` bucket keys for each row."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.pad(vectors / np.abs(vectors).max(axis=1, keepdims=True), ((0, 0), (0, size - vectors.shape[1])))
    keys = []
    for number in range(tables):
        draw, nearest = np.random.default_rng((number, size)), []
        for _ in range(hashes):
            turned = padded
            for _ in range(3):
                turned = _hadamard(turned * draw.choice([-1.0, 1.0], size))
            both = np.concatenate([turned, -turned], axis=1)
            nearest.append(np.argsort(-both, axis=1, kind="stable")[:, :2].astype(np.uint64))
        for probed in range(-1, hashes):
            key = np.full(len(vectors), vectors.shape[1] * tables + number, dtype=np.uint64)
            for k, axes in enumerate(nearest):
                key = mixed(key ^ axes[:, int(k == probed)])
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def tables_for(size: int, vectors: int, cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Tables, and hashes in each, to find pairs at ``cosine`` among so many vectors of ``size`` numbers.

    A table has about a thousand buckets or more for each vector, so that few meet by chance.  How often
    it finds a pair is tried out on pairs drawn at random, and the number of tables follows.
    """
    hashes = math.ceil(math.log(1_000 * max(vectors, 1)) / math.log(2 << max(1, (size - 1).bit_length())))
    draw, trials, pairs = np.random.default_rng(10), 16, max(100, 64_000 // max(size, 64))
    one, other = draw.normal(size=(2, pairs, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    pair = [polytope_keys(v, trials, hashes).reshape(pairs, trials, -1) for v in (one, cosine * one + math.sqrt(1 - cosine**2) * other)]
    found = (pair[0][:, :, :, None] == pair[1][:, :, None, :]).any(axis=(2, 3)).mean()
    return (1 if found == 1 else math.ceil(math.log(1 - recall) / math.log(1 - max(found, 1e-3)))), hashes


def _hashed(tables: int, hashes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) // 8 for v in batch.column(1).to_pylist()])
            for size in np.unique(sizes):
                for at in np.array_split(np.flatnonzero(sizes == size), len(sizes) // GROUP + 1):
                    if len(at):
                        rows = batch.take(pa.array(at))
                        keys = polytope_keys(np.frombuffer(b"".join(rows.column(1).to_pylist())).reshape(-1, size), tables, hashes)
                        cuts = pa.array(np.arange(0, keys.size + 1, keys.shape[1]), pa.int32())
                        yield pa.RecordBatch.from_arrays(
                            [*rows.columns, pa.ListArray.from_arrays(cuts, pa.array(keys.ravel()))],
                            ["id", "payload", "copies", "keys"])

    return run


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors that have a direction, as the bytes of their components."""
    for batch in batches:
        kept = []
        for i, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if vector and None not in vector:
                values = np.array(vector, dtype=float) + 0.0
                if np.isfinite(values).all() and values.any():
                    kept.append((i, values.tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in kept], pa.int64()), pa.array([v for _, v in kept], pa.binary())], ["id", "payload"])


def _cosine_at_least(least: float):
    def similar(left: list[bytes], right: list[bytes]) -> np.ndarray:
        sizes = np.array([len(v) for v in left])[:, None] == np.array([len(v) for v in right])
        longest = max(map(len, left + right))
        a, b = (np.frombuffer(b"".join(v.ljust(longest, b"\0") for v in side)).reshape(len(side), -1) for side in (left, right))
        a, b = (side / np.abs(side).max(axis=1, keepdims=True) for side in (a, b))
        return sizes & (a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)) >= least)

    return similar


def near_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every ``vec_id`` of ``vectors (vec_id, embedding)``.

    Vectors are linked if their cosine, in double precision, is at least
    ``least_cosine``; each pair found is checked.  ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest ``vec_id`` that links
    reach and ``kept`` marks the vector of that id.

    A vector that is null, empty or zero, or has a null, infinite or NaN component,
    links with nothing; so do vectors of different lengths.  Equal vectors are compared
    as one.  Rows without ``vec_id`` are left out; of several vectors under one
    ``vec_id`` one stands for it, the same one in every run.
    """
    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("bigint").alias("id"), "embedding")
    whole = saved(
        rows.mapInArrow(_packed, "id bigint, payload binary").groupBy("id").agg(F.min("payload").alias("payload")), "vectors")
    classes = whole.groupBy("payload").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    total, size = classes.agg(F.count("*"), F.percentile_approx(F.length("payload") / 8, 0.5)).first()
    tables, hashes = tables_for(int(size or 1), total, least_cosine)
    items = saved(
        classes.select(F.col("first_id").alias("id"), "payload", "copies")
        .mapInArrow(_hashed(tables, hashes), "id bigint, payload binary, copies bigint, keys array<bigint>")
        .withColumn("bytes", F.length("payload").cast("bigint")),
        "hashed-vectors",
    )
    linked = bucket_links(
        items, lambda wanted: items.join(wanted, "id", "left_semi").select("id", "payload"), _cosine_at_least(least_cosine))
    found = (
        whole.join(classes, "payload").drop("payload")
        .join(linked.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select("id", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
                F.coalesce("component_id", "first_id").alias("component_id"))
    )
    return (
        rows.select("id").distinct().join(found, "id", "left")
        .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at cosine 0.9."""
    return near_vectors(table(spark, folder, "embeddings"))
