"""Documents with nearly the same word n-grams, found by MinHash banding."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buckets import bucket_links
from tidemark.llm.ngrams import Words, chunks, mixed
from tidemark.llm.tables import saved, table

#: Shared n-grams counted at a time when two blocks are compared.
COLUMNS = 4096


def bands_for(threshold: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` minima needed to find a pair at ``threshold`` with ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def _minhash_keys(grams: np.ndarray, begins: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One bucket key per text and band; every text has at least one n-gram."""
    draw = np.random.default_rng(5)
    factors = draw.integers(1, 1 << 63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys, values = np.empty((len(begins) - 1, bands), dtype=np.uint64), np.empty_like(grams)
    for band in range(bands):
        key = np.full(len(keys), band, dtype=np.uint64)
        for factor in factors[band]:
            np.multiply(grams, factor, out=values)
            key = mixed(key ^ np.minimum.reduceat(values, begins[:-1]))
        keys[:, band] = key
    return keys.view(np.int64)


def _gram_sets(texts: list[str | None], n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By chunk: indices of the texts with words, their n-grams, and where each text's begin."""
    for start, stop in chunks(texts):
        grams, begins = Words(texts[start:stop]).ngrams(n)
        full = np.flatnonzero(np.diff(begins))
        if len(full):
            yield start + full, grams, np.append(begins[full], len(grams))


def _digest(grams: np.ndarray) -> tuple[int, int]:
    """Two 64-bit sums that tell a set of n-grams from any other."""
    sums = [np.add.reduce(mixed(grams)), np.add.reduce(mixed(grams ^ np.uint64(1)))]
    return tuple(np.array(sums, dtype=np.uint64).view(np.int64).tolist())


def _signatures(n: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, grams, begins in _gram_sets(batch.column(1).to_pylist(), n):
                keys = _minhash_keys(grams, begins, bands, rows)
                sets = [np.unique(grams[a:b]) for a, b in zip(begins[:-1], begins[1:])]
                one, two = zip(*map(_digest, sets))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(index)), pa.array(one), pa.array(two),
                    pa.array([s.nbytes for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, keys.size + 1, bands), pa.int32()), pa.array(keys.ravel())),
                ], ["id", "set_a", "set_b", "bytes", "keys"])

    return run


def _payloads(n: int):
    """The n-gram sets of ``(id, text, set_a, set_b)``, for texts that have that set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, *digests = (column.to_pylist() for column in batch.columns)
            digests = list(zip(*digests))
            for index, grams, begins in _gram_sets(texts, n):
                sets = [np.unique(grams[a:b]) for a, b in zip(begins[:-1], begins[1:])]
                kept = [(ids[i], s.tobytes()) for i, s in zip(index, sets) if _digest(s) == digests[i]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in kept], pa.int64()), pa.array([s for _, s in kept], pa.binary())],
                    ["id", "payload"])

    return run


def _jaccard_at_least(threshold: float):
    def similar(left: list[bytes], right: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in left + right]
        sizes = np.array([len(s) for s in sets])
        _, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = np.bincount(column) > 1
        column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        common = np.zeros((len(left), len(right)), dtype=np.float32)
        cuts = np.searchsorted(column, np.arange(0, shared.sum() + COLUMNS, COLUMNS))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            held = np.zeros((len(sets), COLUMNS), dtype=np.float32)
            held[row[a:b], column[a:b] - k * COLUMNS] = 1
            common += held[: len(left)] @ held[len(left):].T
        union = sizes[: len(left), None] + sizes[None, len(left):] - common.astype(np.float64)
        return common.astype(np.float64) / union >= threshold

    return similar


def near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999, rows: int = 4
) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for every document of ``docs (doc_id, text)``.

    Two documents are linked if the Jaccard similarity of their sets of ``n``-word
    runs is at least ``threshold``.  ``n_links`` counts the other documents linked
    directly, copies included; ``class_id`` is the smallest ``doc_id`` that links
    reach.  Band and row counts follow from ``recall`` at the threshold; every
    candidate pair is checked on the full sets.

    Documents with equal sets are compared as one.  A null, empty or blank text
    links with nothing.  Rows without ``doc_id`` are left out.  If a ``doc_id`` comes
    with several texts, one of them stands for it, the same one in every run.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string"))
    bands = bands_for(threshold, recall, rows)
    signed = saved(
        texts.mapInArrow(
            _signatures(n, bands, rows), "id bigint, set_a bigint, set_b bigint, bytes bigint, keys array<bigint>"),
        "signatures",
    )
    sets = signed.groupBy("id").agg(F.min(F.struct("set_a", "set_b")).alias("s")).select("id", "s.*")
    classes = sets.groupBy("set_a", "set_b").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    items = saved(
        signed.dropDuplicates(["id", "set_a", "set_b"])
        .join(classes.withColumnRenamed("first_id", "id"), ["id", "set_a", "set_b"])
        .select("id", "copies", "bytes", "keys", "set_a", "set_b"),
        "items",
    )

    def payload(wanted: DataFrame) -> DataFrame:
        wanted = items.join(wanted, "id", "left_semi").select("id", "set_a", "set_b")
        return texts.join(wanted, "id").mapInArrow(_payloads(n), "id bigint, payload binary")

    linked = bucket_links(items, payload, _jaccard_at_least(threshold)).withColumnRenamed("id", "first_id")
    found = (
        sets.join(classes, ["set_a", "set_b"])
        .join(linked, "first_id", "left")
        .select(
            F.col("id"),
            F.coalesce("component_id", "first_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        )
    )
    return (
        texts.select("id").distinct().join(found, "id", "left")
        .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that nearly repeat a document with a smaller id."""
    found = near_duplicates(docs)
    repeats = found.where("class_id <> doc_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)
