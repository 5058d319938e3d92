"""The language of a text: first its family, then the language within the family.

Both choices are made by linear support vector machines, one for each pair of
families or of languages in a family, on the shares of hashed three-byte runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.ngrams import CHUNK_CHARS
from tidemark.llm.tables import saved, table

#: Families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa sd ur",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
BITS = 11
#: Labelled texts per language that the machines are fitted on, about.
FIT_ROWS = 1_000
UNKNOWN = "und"

NOT_LETTERS = re.compile(r"[\W\d_]+")


def _runs(text: str | None) -> np.ndarray:
    """Hashes of all three-byte runs of the letters in lower case; none without a letter."""
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not letters:
        return np.empty(0, dtype=np.uint32)
    data = np.frombuffer(f" {letters} ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    runs = data[:-2] | (data[1:-1] << np.uint32(8)) | (data[2:] << np.uint32(16))
    return (runs * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch[start:start + 500]
            counts = [np.bincount(_runs(t), minlength=1 << BITS) for t in part.column(1).to_pylist()]
            shares = [(c / max(1, c.sum())).tolist() for c in counts]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shares, pa.list_(pa.float64()))], ["lang", "shares"])


class LanguageModel:
    """Fitted machines: ``pairs[a, b]`` has weights and intercept, above 0 for ``b``."""

    def __init__(self, languages: list[str], pairs: dict[tuple[str, str], tuple[np.ndarray, float]]):
        self.pairs = pairs
        self.members: dict[str, list[str]] = {}
        for language in sorted(languages):
            self.members.setdefault(FAMILY.get(language, language), []).append(language)

    def _choose(self, names: list[str], shares: np.ndarray) -> tuple[str, float]:
        """The name with most pairwise wins, then the largest sum of margins, and how
        clearly it beats the closest other one."""
        wins, margins, least = dict.fromkeys(names, 0), dict.fromkeys(names, 0.0), dict.fromkeys(names, np.inf)
        for a, b in combinations(names, 2):
            weights, intercept = self.pairs[a, b]
            margin = float(weights @ shares + intercept)
            wins[b if margin > 0 else a] += 1
            for name, signed in ((a, -margin), (b, margin)):
                margins[name] += signed
                least[name] = min(least[name], signed)
        best = max(names, key=lambda name: (wins[name], margins[name]))
        return best, float(1 / (1 + np.exp(-2 * np.clip(least[best], -15, 15))))

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = np.zeros(1 << BITS)
        for start in range(0, len(text or ""), CHUNK_CHARS):
            counts += np.bincount(_runs(text[start:start + CHUNK_CHARS]), minlength=1 << BITS)
        if not counts.any() or not self.members:
            return UNKNOWN, 0.0
        family, sure = self._choose(sorted(self.members), counts / counts.sum())
        language, surer = self._choose(self.members[family], counts / counts.sum())
        return language, min(sure, surer)


def fit_languages(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Fit on ``labelled (doc_id, text, lang)``, about ``fit_rows`` texts a language,
    drawn by a hash of ``doc_id``; rows without text or language are passed over."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    drawn = F.lit(False)
    for language, n in counts.items():
        share = int(min(1.0, fit_rows / n) * 1_000_000)
        drawn |= (F.col("lang") == language) & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    sample = saved(labelled.where(drawn).select("lang", "text").mapInArrow(_shares, "lang string, shares array<double>"), "shares")
    family = F.coalesce(*[F.when(F.col("lang") == k, FAMILY.get(k, k)) for k in counts], F.col("lang"))
    rows = sample.withColumn("family", family).withColumn("features", array_to_vector("shares"))

    def machines(column: str, names: list[str]) -> dict[tuple[str, str], tuple[np.ndarray, float]]:
        found = {}
        for a, b in combinations(sorted(names), 2):
            pair = rows.where(F.col(column).isin(a, b)).withColumn("label", (F.col(column) == b).cast("double"))
            svm = LinearSVC(maxIter=20, regParam=0.01).fit(pair.select("label", "features"))
            found[a, b] = svm.coefficients.toArray(), svm.intercept
        return found

    model = LanguageModel(list(counts), {})
    model.pairs |= machines("family", list(model.members))
    for members in model.members.values():
        model.pairs |= machines("lang", members)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``, from its whole text.
    A text that is null or has no letter is ``und`` with score 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from fitting."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    found = predict_languages(docs, fit_languages(docs.where(~held_out & F.col("doc_id").isNotNull())))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
