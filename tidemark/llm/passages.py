"""Removing lines, runs of lines and passages inside them that other documents already hold.

Passages are compared through windows of words that begin at places chosen by the words
there, so two documents that share a passage choose the same places in it, wherever it
begins and however its lines are broken.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidemark.llm.ngrams import Words, chunks, normalized
from tidemark.llm.tables import saved, table

#: Of so many neighbouring windows at least one is compared.
NEIGHBOURS = 21
#: Bytes of a digest: among 10^12 lines and windows, two meet by chance once in 100,000 runs.
DIGEST = 12
WORD = re.compile(r"\S+")
SPANS = ArrayType(StructType().add("start", "integer").add("stop", "integer").add("first_doc_id", "long"))


def _units(text: str, min_words: int, min_run_words: int) -> Iterator[tuple[int, int, bytes]]:
    """``(start, stop, digest)`` of the long lines and of the runs of lines in ``text``.

    The runs are the shortest of enough words from each line on and up to each line.
    Together they cover every line of any longer run, wherever that begins and ends.
    Blank lines do not count.
    """
    lines, total, start = [], [0], 0
    for line in text.split("\n"):
        unit = normalized(line)
        if unit:
            lines.append((start, start + len(line), blake2b(unit.encode("utf-8", "replace"), digest_size=DIGEST).digest()))
            total.append(total[-1] + unit.count(" ") + 1)
        start += len(line) + 1
    n, long = len(lines), [b - a >= min_words for a, b in zip(total, total[1:])]
    runs = {(i, i + 1) for i in range(n) if long[i]}
    for i in range(n):
        end = bisect_left(total, total[i] + min_run_words)
        runs.add((i, end if end > i + 1 or long[i] else i + 2))
        begin = bisect_right(total, total[i + 1] - min_run_words) - 1
        runs.add((begin if begin < i or long[i] else i - 1, i + 1))
    for i, end in runs:
        if 0 <= i and end <= n:
            digest = lines[i][2] if end == i + 1 else blake2b(
                b"".join(line[2] for line in lines[i:end]), digest_size=DIGEST).digest()
            yield lines[i][0], lines[end - 1][1], digest


def _windows(texts: list[str], words: int) -> Iterator[tuple[int, int, int, bytes]]:
    """``(text, start, stop, digest)`` of chosen windows of ``words`` words.

    Of every ``NEIGHBOURS`` neighbouring windows the one with the smallest hash is chosen.
    """
    known = Words(texts)
    (whole, begins), (half, _) = known.ngrams(words), known.ngrams((words + 1) // 2)
    counts = np.diff(known.first)
    half_begins = np.concatenate(([0], np.cumsum(np.where(counts == 0, 0, np.maximum(counts - (words + 1) // 2 + 1, 1)))))
    for i in np.flatnonzero(counts >= words):
        hashes = whole[begins[i]:begins[i + 1]]
        near = np.lib.stride_tricks.sliding_window_view(hashes, min(NEIGHBOURS, len(hashes)))
        chosen = np.unique(np.arange(len(near)) + near.argmin(axis=1))
        spans = [match.span() for match in WORD.finditer(texts[i])]
        digests = np.stack([hashes[chosen], half[half_begins[i] + chosen]], axis=1)
        for at, digest in zip(chosen.tolist(), digests):
            yield int(i), spans[at][0], spans[at + words - 1][1], digest.tobytes()[:DIGEST]


def _lines(min_words: int, min_run_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = list(zip(*(column.to_pylist() for column in batch.columns)))
            for start, stop in chunks([text for *_, text in docs]):
                part = docs[start:stop]
                rows = [(*keys, *unit) for *keys, text in part for unit in _units(text, min_words, min_run_words)]
                rows += [(*part[i][:2], *unit) for i, *unit in _windows([text for *_, text in part], min_run_words)]
                columns = list(zip(*rows)) or [()] * 5
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "text_key", "start", "stop", "digest"])

    return run


def _cut(text: str, spans: list[dict]) -> tuple[str, list[dict]]:
    """``text`` without ``spans``, and what went, line by line.

    A line goes with its line break if nothing else is left of it.
    """
    kept, removed, start = [], [], 0
    spans = sorted((span["start"], span["stop"], span["first_doc_id"]) for span in spans)
    for line in text.split("\n"):
        stop, at, left, first = start + len(line), start, [], []
        while spans and spans[0][1] <= start:
            spans.pop(0)
        for begin, end, doc_id in spans:
            if begin > stop:
                break
            begin, end = max(begin, at), min(end, stop)
            if text[begin:end].strip() or (not line.strip() and (begin, end) == (start, stop)):
                left.append(text[at:begin])
                if first and begin == at:
                    first[-1] = (first[-1][0], end, min(first[-1][2], doc_id))
                else:
                    first.append((begin, end, doc_id))
                at = end
        rest = "".join([*left, text[at:stop]])
        if first and not rest.strip():
            removed.append((start, stop, min(doc_id for *_, doc_id in first)))
        else:
            kept.append(rest)
            removed.extend(first)
        start = stop + 1
    return "\n".join(kept), [dict(zip(("start", "stop", "first_doc_id"), span)) for span in removed]


@F.pandas_udf(StructType().add("text", "string").add("removed", SPANS))
def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Each text without its spans, and these; a text that stays whole is not sent here."""
    cut = [("", []) if text is None else _cut(text, list(removed)) for text, removed in zip(texts, spans)]
    return pd.DataFrame(cut, columns=["text", "removed"], dtype=object)


def without_repeated_lines(docs: DataFrame, min_words: int = 30, min_run_words: int = 30) -> DataFrame:
    """``docs`` with ``text`` cut, plus ``removed``: the offsets of what was cut.

    Lines of at least ``min_words`` words are compared one by one, and runs of
    consecutive lines that have at least ``min_run_words`` words together as a whole,
    after lower-casing and joining white space; blank lines between them do not matter.
    A passage that begins or ends inside lines is found by windows of ``min_run_words`` words:
    if it is longer than that by ``NEIGHBOURS`` words, all of it goes but fewer than ``NEIGHBOURS``
    words at each end.  Of equal lines, runs or windows the one in the document with the smallest ``doc_id`` stays,
    within a document the first; all others go.  A shorter line that is repeated
    without its neighbours stays.
    ``removed`` lists the ``start`` and ``stop`` of each line, or part of one, that went, in the original
    text (in characters), with the document where that line or its run stands first, in
    order; it is empty where nothing was cut.

    Null and empty texts come back as they are, and so do rows without ``doc_id``.
    Rows that repeat both ``doc_id`` and text count as one document.
    """
    keyed = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").alias("text_key"), "text")
    lines = saved(
        keyed.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(
            _lines(min_words, min_run_words), "doc_id bigint, text_key int, start int, stop int, digest binary"),
        "lines",
    )
    place = F.struct("doc_id", "text_key", "start", "stop")
    first = lines.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Where a run repeats itself with an overlap, its first copy stays whole.
    begin = F.when(
        (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.text_key") == F.col("text_key")),
        F.greatest("start", "first.stop")).otherwise(F.col("start"))
    gone = (
        lines.join(first, "digest").where(place != F.col("first"))
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_set(F.struct(
            begin.alias("start"), "stop", F.col("first.doc_id").alias("first_doc_id")))).alias("removed"))
        .select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), "removed")
    )
    joined = docs.drop("removed").join(
        gone, (F.col("doc_id") == F.col("_doc_id")) & (F.hash("text") == F.col("_text_key")), "left")
    cut = joined.withColumn("_cut", _without(F.when(F.col("removed").isNotNull(), F.col("text")), "removed"))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.col("_cut.text"))
    kept = [c for c in docs.columns if c != "removed"]
    return cut.select(
        *[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in kept],
        F.coalesce("_cut.removed", F.array().cast(SPANS)).alias("removed"),
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long lines and runs of lines that an earlier document holds."""
    return without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def passages_kept_once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with repeated passages cut; documents that held nothing else go."""
    cut = without_repeated_lines(docs).where(r"size(removed) = 0 OR text RLIKE r'\S'")
    length = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cut.withColumns(length).select(docs.columns)
