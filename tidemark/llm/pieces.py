"""Encoding text as the ids of a SentencePiece model, and decoding it.

No piece reaches over a word boundary, so a corpus is encoded word by word.  Words
are counted over all texts.  The frequent ones, which make up nearly all of the
text, are encoded once each with joins and array functions; tasks then look them up.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.ngrams import chunks
from tidemark.llm.tables import saved, table

#: Words, each with the spaces before it, and line breaks; a space is written as in the model.
SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Words that tasks look up; bounds what is sent to them to some 10 MB.
LOOKED_UP = 150_000
#: Longest word that is encoded with array functions.
WORD_CHARS = 40


def words_of(text: str) -> list[str]:
    return WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


@cache
def _processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def pieces_of(spark: SparkSession, model: bytes) -> DataFrame:
    """The model's ordinary pieces: ``(piece, score, id)``."""
    known = _processor(model)
    rows = [
        (known.id_to_piece(i), known.get_score(i), i)
        for i in range(known.vocab_size())
        if not (known.is_byte(i) or known.is_control(i) or known.is_unknown(i) or known.is_unused(i))
    ]
    if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece, _, _ in rows):
        raise ValueError("the model has pieces that reach over a word boundary")
    return spark.createDataFrame(rows, "piece string, score double, id int")


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def by_merges(word: Column, edges: Column) -> Column:
    """Ids of a word under a BPE model: starting from characters, neighbours that
    form the piece of highest score are merged, the leftmost first."""
    def merged(parts: Column, at: Column) -> Column:
        return F.concat(
            F.slice(parts, 1, at - 1), F.array(F.concat(F.get(parts, at - 1), F.get(parts, at))),
            F.slice(parts, at + 2, F.size(parts)))

    def ids(known: Column) -> Column:
        def step(parts: Column, _: Column) -> Column:
            scores = F.transform(
                F.slice(parts, 2, F.size(parts)),
                lambda right, i: F.try_element_at(known, F.concat(F.get(parts, i), right))["score"])
            at = _named(scores, lambda s: F.array_position(s, F.array_max(s)).cast("int"))
            return _named(at, lambda p: F.when(p > 0, merged(parts, p)).otherwise(parts))

        letters = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.substring(word, i, F.lit(1)))
        parts = F.aggregate(F.slice(letters, 2, F.length(word)), letters, step)
        return F.transform(parts, lambda part: F.try_element_at(known, part)["id"])

    known = F.map_from_entries(F.array_distinct(F.transform(
        edges, lambda e: F.struct(e["piece"], F.struct(e["score"], e["id"])))))
    return _named(known, ids)


def by_best_path(word: Column, edges: Column) -> Column:
    """Ids of a word under a unigram model: the path of pieces with the highest sum of
    scores (Viterbi), kept for every end position."""
    def step(best: Column, stop: Column) -> Column:
        into = F.transform(F.filter(edges, lambda e: e["start"] + F.length(e["piece"]) == stop + 1), lambda e: F.struct(
            (F.get(best, e["start"] - 1)["score"] + e["score"]).alias("score"),
            F.concat(F.get(best, e["start"] - 1)["ids"], F.array(e["id"])).alias("ids")))
        return F.concat(best, F.array(F.coalesce(F.array_max(into), unreached)))

    path = "struct<score: double, ids: array<int>>"
    unreached = F.struct(F.lit(None), F.lit(None)).cast(path)
    origin = F.array(F.struct(F.lit(0.0), F.array()).cast(path))
    paths = F.aggregate(F.sequence(F.lit(1), F.length(word)), origin, step)
    return F.element_at(paths, -1)["ids"]


def encode_words(words: DataFrame, pieces: DataFrame, fold: Callable[[Column, Column], Column] = by_merges) -> DataFrame:
    """``(word, ids)`` for distinct, non-empty ``word``s that the pieces can spell.

    Every run of characters no longer than the longest piece is looked up in
    ``pieces (piece, score, id)``; what is found are the edges of the word's lattice,
    and ``fold`` turns them into ids.
    """
    longest = pieces.agg(F.max(F.length("piece"))).first()[0] or 1
    runs = (
        words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("start"))
        .select("word", "start", F.explode(F.sequence(
            F.lit(1), F.least(F.lit(longest), F.length("word") - F.col("start") + 1))).alias("size"))
        .select("word", "start", F.substring("word", F.col("start"), F.col("size")).alias("piece"))
    )
    lattices = runs.join(F.broadcast(pieces), "piece").groupBy("word").agg(
        F.collect_list(F.struct("start", "piece", "score", "id")).alias("edges"))
    spelled = F.filter(F.array(fold(F.col("word"), F.col("edges"))), lambda ids: F.forall(ids, lambda i: i.isNotNull()))
    return lattices.select("word", F.explode(spelled).alias("ids"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for text in batch.column(0).to_pylist():
            counts.update(words_of(text or ""))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def frequent_words(texts: DataFrame, most: int = LOOKED_UP) -> DataFrame:
    """The most frequent words of all texts, ``most`` at most; of words with equal
    counts, or with high ones between the same powers of two, either all or none."""
    counts = texts.mapInArrow(_count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = saved(counts.where("n > 1"), "word-counts")
    total, least = 0, 1 << 62
    pool = F.when(F.col("n") < 8192, F.col("n")).otherwise(F.expr("shiftleft(1L, length(bin(n)) - 1)"))
    by_count = counts.groupBy(pool.alias("n")).count()
    for n, words in by_count.orderBy(F.desc("n")).collect():
        total += words
        if total > most:
            break
        least = n
    return counts.where(F.col("n") >= least).select("word")


def _encode(known: dict[str, bytes], model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = _processor(model)
        text_of = np.array([
            "" if spelled.is_control(i) else spelled.id_to_piece(i).replace(SPACE, " ")
            for i in range(spelled.vocab_size())], dtype=object)
        is_byte = np.array([spelled.is_byte(i) for i in range(len(text_of))])

        def decoded(ids: np.ndarray) -> str:
            return spelled.decode(ids.tolist()) if is_byte[ids].any() else "".join(text_of[ids])[1:]

        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in chunks(texts):
                words = [words_of(text or "") for text in texts[start:stop]]
                rare = list({word for each in words for word in each if word not in known})
                # The model puts a space before a text: a line break keeps it apart from the word.
                coded = spelled.encode(["\n" + word.replace(SPACE, " ") for word in rare], num_threads=1)
                skip = len(spelled.encode("\n"))
                own = {word: np.array(ids[skip:], np.int32).tobytes() for word, ids in zip(rare, coded)}
                ids = [
                    np.frombuffer(b"".join([known.get(word) or own[word] for word in each]), np.int32)
                    for each in words]
                back = [None if t is None else decoded(i) == t for t, i in zip(texts[start:stop], ids)]
                cuts = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(cuts), pa.array(np.concatenate(ids)),
                    mask=pa.array([t is None for t in texts[start:stop]]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], lists, pa.array(back, pa.bool_())], ["doc_id", "token_ids", "restored"])

    return run


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, token_ids, restored)`` for every row of ``docs (doc_id, text)``.

    The ids are those that the BPE model itself gives, whole texts included.
    ``restored`` says whether decoding the ids gives the text back.  An empty text has
    no ids; for a null text both are null.

    Words outside the looked-up ones go to the model directly, each once for every
    few hundred texts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    words = frequent_words(texts.select("text")).where(F.length("word") <= WORD_CHARS).where("word <> '\n'")
    coded = encode_words(words, pieces_of(spark, model))
    known = {row.word: np.array(row.ids, np.int32).tobytes() for row in coded.toLocalIterator()}
    return texts.mapInArrow(_encode(known, model), "doc_id bigint, token_ids array<int>, restored boolean")


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``; by default the public one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_texts(table(spark, folder, "documents"), read_model())


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of ``docs``."""
    return encode_texts(docs, read_model())
