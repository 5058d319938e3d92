"""Nearest neighbours through learned partitions.

On a bounded sample, a graph links each vector to its neighbours and is cut into parts of
about equal size with few links between them.  A small network then learns which parts
hold the neighbours of a vector.  All vectors are dealt to their likeliest part; a query
is compared with the vectors of several, and the distances decide.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.near_vectors import _packed
from tidemark.llm.tables import saved, table

#: Vectors the partitions are learned from, about, and how many of them only measure recall.
FIT_ROWS = 10_000
MEASURED = 500
#: Links of each vector in the neighbour graph.
LINKS = 10
HIDDEN = 128
#: Vectors compared in one task at a time, and queries at once.
BLOCK = 50_000
QUERIES = 200


def _matrix(vectors: list[bytes], size: int) -> np.ndarray:
    """Packed vectors as rows of ``size`` numbers; a shorter one ends in zeros."""
    return np.frombuffer(b"".join(v[:8 * size].ljust(8 * size, b"\0") for v in vectors)).reshape(-1, size)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T


def neighbour_graph(rows: np.ndarray, links: int = LINKS) -> np.ndarray:
    """For each row the indices of its ``links`` nearest others."""
    near = []
    for at in range(0, len(rows), 250):
        away = _squares(rows[at:at + 250], rows)
        away[np.arange(len(away)), at + np.arange(len(away))] = np.inf
        near.append(np.argpartition(away, links, axis=1)[:, :links])
    return np.concatenate(near)


def balanced_parts(near: np.ndarray, parts: int, passes: int = 15) -> np.ndarray:
    """A part for each node of the graph, none much above the average size.

    Parts begin as runs of a walk through the graph.  Then nodes move, a few at a time, to the
    part that most of their neighbours are in, less what its size costs.
    """
    n = len(near)
    ends = np.concatenate([near.ravel(), np.repeat(np.arange(n), near.shape[1])])
    begins = np.concatenate([np.repeat(np.arange(n), near.shape[1]), near.ravel()])
    order = np.argsort(begins, kind="stable")
    ends, cuts = ends[order], np.searchsorted(begins[order], np.arange(n + 1))
    seen, walk = np.zeros(n, dtype=bool), []
    for start in range(n):
        front = [] if seen[start] else [start]
        seen[start] = True
        for node in front:
            new = np.unique(ends[cuts[node]:cuts[node + 1]])
            new = new[~seen[new]]
            seen[new] = True
            front.extend(new.tolist())
        walk.extend(front)
    part = np.empty(n, dtype=np.int64)
    part[walk] = np.arange(n) * parts // n
    draw, room = np.random.default_rng(2), n / parts
    for _ in range(passes):
        for nodes in np.array_split(draw.permutation(n), max(1, n // 100)):
            size = np.bincount(part, minlength=parts)
            lists = [ends[cuts[i]:cuts[i + 1]] for i in nodes]
            row = np.repeat(np.arange(len(nodes)), [len(x) for x in lists])
            held = np.bincount(row * parts + part[np.concatenate(lists)], minlength=len(nodes) * parts).reshape(-1, parts)
            part[nodes] = np.argmax(held - near.shape[1] * (size / room) ** 2, axis=1)
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives each part a probability."""

    layers: list[np.ndarray]
    scale: float
    #: Parts a query is sent to.
    probes: int = 1

    @property
    def size(self) -> int:
        return len(self.layers[0])

    def hidden(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(rows * self.scale @ self.layers[0] + self.layers[1], 0)

    def ranked(self, rows: np.ndarray) -> np.ndarray:
        """The parts for each row, likeliest first."""
        return np.argsort(-(self.hidden(rows) @ self.layers[2] + self.layers[3]), axis=1, kind="stable")

    def fit(self, rows: np.ndarray, wanted: np.ndarray, passes: int = 30, rate: float = 2e-3) -> None:
        """Adam on the cross-entropy with ``wanted``, a distribution over the parts for each row."""
        draw, step = np.random.default_rng(4), 0
        means, sizes = [[np.zeros_like(w) for w in self.layers] for _ in range(2)]
        for _ in range(passes):
            for at in np.array_split(draw.permutation(len(rows)), len(rows) // 256 + 1):
                step += 1
                hidden = self.hidden(rows[at])
                out = hidden @ self.layers[2] + self.layers[3]
                out = np.exp(out - out.max(axis=1, keepdims=True))
                error = (out / out.sum(axis=1, keepdims=True) - wanted[at]) / len(at)
                back = error @ self.layers[2].T * (hidden > 0)
                slopes = [(rows[at] * self.scale).T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
                for w, slope, mean, size in zip(self.layers, slopes, means, sizes):
                    mean += 0.1 * (slope - mean)
                    size += 0.001 * (slope**2 - size)
                    w -= rate * mean / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)


def learned_router(rows: np.ndarray, parts: int, recall: float) -> Router:
    """Learn ``parts`` parts from ``rows``, and how many of them a query needs for ``recall``.

    The recall is measured on rows that the network has not seen.
    """
    size = rows.shape[1]
    if parts == 1:
        return Router([np.zeros((size, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)], 1.0)
    rows = rows[np.random.default_rng(6).permutation(len(rows))]
    held = min(MEASURED, len(rows) // 5)
    links = min(LINKS, len(rows) - held - 1)
    near = neighbour_graph(rows[held:], links)
    part = balanced_parts(near, parts)
    wanted = np.zeros((len(near), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(near)), links), part[near].ravel()), 1 / links)
    draw = np.random.default_rng(1)
    router = Router([
        draw.normal(0, np.sqrt(2 / size), (size, HIDDEN)), np.zeros(HIDDEN),
        draw.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, parts)), np.zeros(parts)], 1 / max(rows.std(), 1e-300))
    router.fit(rows[held:], wanted)
    near = np.argpartition(_squares(rows[:held], rows[held:]), links - 1, axis=1)[:, :links]
    place = np.argsort(router.ranked(rows[:held]), axis=1)  # of each part, for each query
    needed = np.sort(np.take_along_axis(place, router.ranked(rows[held:])[near, 0], axis=1).ravel())
    router.probes = int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1
    return router



def _learned(size: int, total: int, recall: float):
    """One row with the router learned from a sample, all of which comes to one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((i, v) for batch in batches for i, v in zip(*(column.to_pylist() for column in batch.columns)))
        known = _matrix([v for _, v in rows], size)
        router = learned_router(known, max(1, min(int(total**0.5 / 4), len(known) // 50)), recall)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(router)])], ["router"])

    return run


def _routed(router: Router, held: np.ndarray | None = None, wanted: int = 0):
    """``(id, payload, parts)``: the part a vector lies in or, given how many vectors each part
    has ``held``, the parts to search for it, at least ``wanted`` vectors together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                rows = batch[at:at + 2_000]
                ranked = router.ranked(_matrix(rows.column(1).to_pylist(), router.size))
                chosen = np.arange(ranked.shape[1])[None, :] < (1 if held is None else router.probes)
                if held is not None:
                    chosen = chosen | (np.cumsum(held[ranked], axis=1) - held[ranked] < wanted)
                parts = [row[some].tolist() for row, some in zip(ranked, np.broadcast_to(chosen, ranked.shape))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(parts, pa.list_(pa.int32()))], ["id", "payload", "parts"])

    return run


def _closest(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ``k`` nearest rows, ties to smaller ids, and their distances.

    Fast products choose the rows whose distance is then taken exactly.
    """
    scale = max(np.abs(queries).max(), np.abs(rows).max())
    away = _squares(queries / scale, rows / scale)
    limit = np.partition(away, min(k, len(rows)) - 1, axis=1)[:, min(k, len(rows)) - 1]
    slack = 1e-11 * queries.shape[1]
    for query, near in zip(queries, away <= limit[:, None] + slack):
        near = np.flatnonzero(near)
        score = np.linalg.norm(rows[near] - query, axis=1)
        order = np.lexsort((ids[near], score))[:k]
        yield ids[near][order], score[order]


def _searched(size: int, k: int):
    """The nearest vectors in each block; a block's vectors stand before the queries sent to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, rows = None, [], []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                part = batch[a:b]
                names, vectors = part.column(3).to_numpy(), _matrix(part.column(4).to_pylist(), size)
                if tuple(keys[a, :2]) != block:
                    block, ids, rows = tuple(keys[a, :2]), [], []
                if not keys[a, 2]:
                    ids, rows = [*ids, names], [*rows, vectors]
                    continue
                if len(rows) > 1:
                    ids, rows = [np.concatenate(ids)], [np.concatenate(rows)]
                for at in range(0, len(names) if rows else 0, QUERIES):
                    found = list(_closest(vectors[at:at + QUERIES], rows[0], ids[0], k))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(names[at:at + QUERIES], [len(near) for near, _ in found])),
                        pa.array(np.concatenate([near for near, _ in found])),
                        pa.array(np.concatenate([score for _, score in found])),
                    ], ["query", "vec_id", "score"])

    return run


def _first(rows: DataFrame, group: str, order: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``; Spark drops the others before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= k)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.95, fit_rows: int = FIT_ROWS
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest others of each query found, nearest first.

    ``vectors (vec_id, embedding)`` are searched for those of them that meet ``is_query``, a
    condition on ``vec_id``.  ``score`` is the Euclidean distance in double precision; ties go to the
    smaller ``vec_id``.  The partitions are learned from about ``fit_rows`` vectors, and as
    many are searched as ``recall`` takes among vectors held out from those; every vector is
    indexed.  Where neighbours are hardly nearer than others, that is most of the partitions.

    A vector that is null, empty or zero, or has a null, infinite or NaN component, takes no part, nor
    does a row without ``vec_id``; a shorter vector counts as ending in zeros.  Of several vectors
    under one ``vec_id`` one stands for it, the same one in every run.  Of equal vectors only
    the first ``k + 1`` are compared, as no others can be among the nearest.
    """
    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("bigint").alias("id"), "embedding")
    whole = saved(
        rows.mapInArrow(_packed, "id bigint, payload binary").groupBy("id").agg(F.min("payload").alias("payload")), "vectors")
    distinct = saved(_first(whole, "payload", ["id"], k + 1), "distinct-vectors")
    total, longest = distinct.where("rank = 1").agg(F.count("*"), F.max(F.length("payload"))).first()
    share = int(min(1.0, fit_rows / max(total, 1)) * 1_000_000)
    sample = distinct.where("rank = 1").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).select("id", "payload")
    size = (longest or 8) // 8
    router = pickle.loads(sample.repartition(1).mapInArrow(_learned(size, total, recall), "router binary").first().router)

    kinds = "id bigint, payload binary, parts array<int>"
    placed = saved(distinct.select("id", "payload").mapInArrow(_routed(router), kinds).select(
        F.col("parts")[0].alias("part"), "id", "payload"), "placed-vectors")
    sizes = placed.groupBy("part").count()
    held = np.zeros(router.layers[3].shape, dtype=np.int64)
    for row in sizes.collect():  # one for each part
        held[row.part] = row["count"]
    blocks = sizes.select("part", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))

    queries = whole.withColumnRenamed("id", "vec_id").where(is_query).withColumnRenamed("vec_id", "id")
    asked = queries.groupBy("payload").agg(F.min("id").alias("query"))
    sent = asked.select(F.col("query").alias("id"), "payload").mapInArrow(_routed(router, held, k + 1), kinds).select(
        F.explode("parts").alias("part"), "id", "payload").join(F.broadcast(blocks), "part").select(
        "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("asks"), "id", "payload")
    searched = placed.join(F.broadcast(blocks), "part").select(
        "part", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(0).alias("asks"), "id", "payload")
    found = searched.unionByName(sent).repartition("part", "block").sortWithinPartitions("part", "block", "asks").mapInArrow(
        _searched(size, k + 1), "query bigint, vec_id bigint, score double")
    best = saved(_first(found, "query", ["score", "vec_id"], k + 1).drop("rank"), "nearest")
    answers = queries.join(asked, "payload").select(F.col("id").alias("query_id"), "query").join(best, "query").where(
        "vec_id <> query_id")
    return _first(answers, "query_id", ["score", "vec_id"], k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
