"""Toxicity scores from a factorization machine over hashed terms.

The model adds a weight per term and, for every pair of terms in a text, the product
of their factor vectors, so that two terms can mean more together than alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.ngrams import Words, chunks
from tidemark.llm.tables import table

#: Terms are hashed to so many bits; each has a weight and a factor vector.
BITS = 18
FACTORS = 4
#: Labelled documents the model is fitted on, about.
FIT_ROWS = 20_000
#: Terms take part if at least so many of these hold them and their chi-square with the label is
#: so large that chance alone would let in less than one of all terms.
LEAST_TEXTS = 3
LEAST_CHI_SQUARE = 25
REJECT_AT = 0.7

NOT_WORDS = re.compile(r"\W+")


def _plain(text: str | None) -> str:
    return NOT_WORDS.sub(" ", (text or "").lower()).strip()


def _terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(text, term)`` pairs: words and their first four and five bytes."""
    words = Words(texts, _plain)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    shift = np.uint64(64 - BITS)
    terms = [(h >> shift).astype(np.int64) for h in (words.hashes(), words.prefixes(4), words.prefixes(5))]
    return text, np.stack(terms)


class FactorizationMachine:
    """A weight and a factor vector for each hashed term; they stay 0 where the labels say nothing."""

    def __init__(self) -> None:
        self.bias = 0.0
        self.weights = np.zeros((1 << BITS, 1 + FACTORS), dtype=np.float32)

    def terms(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """``(text, term)``, each term once for each text."""
        text, terms = _terms(texts)
        pairs = np.unique(((text << BITS) | terms).ravel())
        return pairs >> BITS, pairs & ((1 << BITS) - 1)

    def logits(self, text: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        sums = np.stack([np.bincount(text, column, n) for column in rows.T], axis=1)
        squares = np.bincount(text, (rows[:, 1:] ** 2).sum(axis=1), n)
        return self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums

    def scores(self, texts: list[str | None]) -> np.ndarray:
        text, term = self.terms(texts)
        logits, _ = self.logits(text, self.weights[term], len(texts))
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, passes: int = 12, rate: float = 0.1) -> None:
        """AdaGrad on the log loss over shuffled groups of rows, each the terms of a text."""
        terms, share = np.concatenate(rows), labels.mean()
        texts = np.bincount(terms, minlength=1 << BITS)
        toxic = np.bincount(terms, np.repeat(labels, [len(row) for row in rows]), 1 << BITS)
        known = (texts >= LEAST_TEXTS) & ((toxic - texts * share) ** 2 >= LEAST_CHI_SQUARE * texts * share * (1 - share))
        rows = [row[known[row]] for row in rows]
        draw, size = np.random.default_rng(7), np.full(self.weights.shape, 1e-6)
        self.weights[known, 1:] = draw.normal(0, 0.02, (known.sum(), FACTORS))
        self.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        for _ in range(passes):
            for part in np.array_split(draw.permutation(len(rows)), len(rows) // 64 + 1):
                if not len(part):
                    continue
                terms, slot = np.unique(np.concatenate([rows[i] for i in part]), return_inverse=True)
                text = np.repeat(np.arange(len(part)), [len(rows[i]) for i in part])
                weights = self.weights[terms]
                logits, sums = self.logits(text, weights[slot], len(part))
                error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[part])[text, None]
                slope = np.concatenate([error, error * (sums[text, 1:] - weights[slot, 1:])], axis=1)
                total = np.stack([np.bincount(slot, s, len(terms)) for s in slope.T], axis=1) / len(part) + 1e-5 * weights
                size[terms] += total**2
                self.weights[terms] -= rate * total / np.sqrt(size[terms])


def fit_toxicity(labelled: DataFrame) -> FactorizationMachine:
    """Fit on ``labelled (toxic, text)``, a table of bounded size; labels other than 0 and 1 are left out."""
    model = FactorizationMachine()

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in chunks(texts):
                text, term = model.terms(texts[start:stop])
                cuts = np.searchsorted(text, np.arange(stop - start + 1))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[start:stop],
                    pa.array([term[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                ], ["toxic", "terms"])

    rows = labelled.where("toxic IN (0, 1)").select(F.col("toxic").cast("bigint").alias("toxic"), "text")
    order = sorted((r.toxic, bytes(r.terms)) for r in rows.mapInArrow(terms, "toxic bigint, terms binary").collect())
    if order:
        model.fit([np.frombuffer(terms, np.int32) for _, terms in order], np.array([toxic for toxic, _ in order], dtype=float))
    return model


def toxicity_scores(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``, score 0 to 1; a null or empty
    text gets the score of a text without known terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            scores = [model.scores(texts[start:stop]) for start, stop in chunks(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([*scores, np.empty(0)]))], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, score double")


def _held_out() -> F.Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def _fitted(spark: SparkSession, folder: str, fit_rows: int = FIT_ROWS) -> FactorizationMachine:
    """The model fitted on about ``fit_rows`` labelled documents, drawn by a hash of their ids.

    The drawn labels are few and go to every task, so that no other text is moved.
    """
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(~_held_out() & F.col("toxic").isin(0, 1))
    share = int(min(1.0, fit_rows / max(labels.count(), 1)) * 1_000_000)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    return fit_toxicity(table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from fitting."""
    scored = toxicity_scores(table(spark, folder, "documents"), _fitted(spark, folder))
    return scored.select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those scored toxic; null and empty texts stay, and so do repeated rows."""
    model = _fitted(spark, folder)

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        texts = texts.tolist()
        parts = [model.scores(texts[start:stop]) < REJECT_AT for start, stop in chunks(texts)]
        return pd.Series(np.concatenate([*parts, np.empty(0, dtype=bool)]))

    return docs.where(F.col("text").isNull() | clean("text"))
