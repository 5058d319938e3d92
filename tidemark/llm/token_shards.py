"""Token sequences in training order, written as binary shards of fixed stride.

A keyed permutation gives every sequence its place in the training order without a
sort or a shuffled list.  A shard holds the sequences of a range of places, so a
reader finds any of them by arithmetic and can go on where it stopped.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.llm.ngrams import mixed
from tidemark.llm.tables import saved, table
from tidemark.session import run_folder

#: How the public vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens in a sequence, two bytes each; a record ends with a line break.
LENGTH = 1024
STRIDE = 2 * LENGTH + 1
SHARD_RECORDS = 8192
ROUNDS = 4


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def vocabulary_path(folder: str | None = None) -> str:
    """The public vocabulary in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def places(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed permutation of ``0 .. total - 1``.

    A Feistel network permutes the next power of four; a number that it takes past the
    end walks on through it until it falls inside.
    """
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out, outside = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (mixed(right ^ mixed(np.array([key * ROUNDS + turn], dtype=np.uint64))) & mask)
        out[outside] = (left << half) | right
        outside = outside[out[outside] >= total]
    return out.astype(np.int64)


def _packed(path: str, length: int):
    """Texts one after another, each with an end mark, cut into sequences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, number = _encoding(path), TaskContext.get().partitionId(), 0
        end, held, held_docs = np.array([_encoding(path).n_vocab], dtype=np.uint16), [], []

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal number, held, held_docs
            tokens = np.concatenate([*held, np.empty(0, np.uint16)])
            begins = np.cumsum([0, *map(len, held)])
            full = -(-len(tokens) // length) if last else len(tokens) // length
            starts = np.arange(full) * length
            doc = np.searchsorted(begins, starts, side="right") - 1
            padded = np.pad(tokens, (0, max(0, full * length - len(tokens))), constant_values=end[0])
            rows = pa.RecordBatch.from_arrays([
                pa.array(np.full(full, part), pa.int32()), pa.array(np.arange(number, number + full)),
                pa.array([held_docs[i][0] for i in doc], pa.int64()),
                pa.array([int(s - begins[i] + held_docs[i][1]) for s, i in zip(starts, doc)], pa.int32()),
                pa.array(np.minimum(length, len(tokens) - starts), pa.int32()),
                pa.array([padded[s:s + length].tobytes() for s in starts], pa.binary()),
            ], ["part", "number", "doc_id", "from_token", "n_tokens", "tokens"])
            number += full
            if full * length < len(tokens):
                i = int(np.searchsorted(begins, full * length, side="right")) - 1
                skipped = full * length - begins[i]
                held, held_docs = [held[i][skipped:], *held[i + 1:]], [
                    (held_docs[i][0], held_docs[i][1] + int(skipped)), *held_docs[i + 1:]]
            else:
                held, held_docs = [], []
            return rows

        for batch in batches:
            waiting = 0
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                tokens = np.array(encoding.encode_ordinary(text), dtype=np.uint16)
                held.append(np.concatenate((tokens, end)))
                held_docs.append((doc_id, 0))
                waiting += len(tokens)
                if waiting > 1_000 * length:
                    yield cut(False)
                    waiting = 0
            yield cut(False)
        yield cut(True)

    return run


def token_sequences(docs: DataFrame, path: str, key: int = 1, length: int = LENGTH) -> DataFrame:
    """Sequences of ``length`` tokens from ``docs (doc_id, text)``, each with its ``slot``.

    Texts follow each other, an end mark (the first id past the vocabulary) after each;
    the last sequence of a partition is filled up with end marks.  ``doc_id`` and
    ``from_token`` say where a sequence begins, ``n_tokens`` how much of it is text.
    Slots run from 0 without gaps.  Null and empty texts are left out.
    """
    texts = docs.where("text <> ''").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    kinds = "part int, number bigint, doc_id bigint, from_token int, n_tokens int, tokens binary"
    cut = saved(texts.mapInArrow(_packed(path, length), kinds), "sequences")
    counts = cut.groupBy("part").count()
    before = {row.part: row["count"] for row in counts.collect()}  # one number for each input split
    total, first = 0, {}
    for part in sorted(before):
        first[part], total = total, total + before[part]

    @F.pandas_udf(LongType())
    def slot(part: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(places(part.map(first).to_numpy(np.int64) + number.to_numpy(np.int64), total, key))

    return cut.select(slot("part", "number").alias("slot"), "doc_id", "from_token", "n_tokens", "tokens")


def write_shards(sequences: DataFrame, folder: str, shard_records: int = SHARD_RECORDS) -> None:
    """Write ``folder/shard=K/``, one file with the sequences of ``shard_records`` slots.

    The record of a slot begins at ``slot % shard_records * stride`` bytes: two bytes for each
    token, low byte first, then a line break.  Spark commits each file whole, so a lost
    executor leaves no partial shard.
    """
    shards = sequences.select((F.col("slot") / shard_records).cast("int").alias("shard"), "slot", "tokens")
    (
        shards.repartition("shard").sortWithinPartitions("shard", "slot")
        .select("shard", F.col("tokens").cast("string").alias("record"))
        .write.partitionBy("shard").option("lineSep", "\n").text(folder)
    )


def read_shards(
    spark: SparkSession, folder: str, first_slot: int = 0, length: int = LENGTH, shard_records: int = SHARD_RECORDS
) -> DataFrame:
    """``(slot, tokens)`` from ``first_slot`` on; earlier shards are not opened."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype([("tokens", "<u2", length), ("end", "u1")])
        for batch in batches:
            for shard, content in zip(*(column.to_pylist() for column in batch.columns)):
                skipped = max(0, first_slot - shard * shard_records)
                rows = np.frombuffer(content, kind)["tokens"][skipped:]
                slots = np.arange(len(rows)) + shard * shard_records + skipped
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slots), pa.array(rows.astype(np.int32).tolist(), pa.list_(pa.int32()))], ["slot", "tokens"])

    files = spark.read.format("binaryFile").load(folder).where(F.col("shard") >= first_slot // shard_records)
    return files.select("shard", "content").mapInArrow(records, "slot bigint, tokens array<int>")


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards and return where each sequence went."""
    sequences = token_sequences(table(spark, folder, "documents"), vocabulary_path())
    target = run_folder(spark, "token-shards")
    write_shards(sequences, target)
    return sequences.select(
        "slot", F.concat(F.lit(f"{target}/shard="), (F.col("slot") / SHARD_RECORDS).cast("int")).alias("shard"),
        (F.col("slot") % SHARD_RECORDS * STRIDE).alias("offset"), "doc_id", "from_token", "n_tokens")
