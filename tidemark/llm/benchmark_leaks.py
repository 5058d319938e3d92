"""Finding benchmark items inside documents, also with a few words changed.

Windows of text are embedded by a random walk that maps edit distance to Hamming
distance: at each step the walk writes out the word it stands on and moves on or
stays, as a random bit of that word says.  After an insertion or deletion two walks
soon fall into step again, so similar windows agree in most places.  A bucket key
takes the words at a few random steps.  Several independent walks are made, as many
as items of a length need to be found with all the edits allowed, and whatever meets
an item in a bucket is checked by its exact edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.ngrams import Words, chunks, mixed
from tidemark.llm.tables import table

#: Words in a window.
WINDOW = 8
#: Documents are embedded from every so many words on, items from each word on.
STRIDE = 4
#: Share of the items with as many edits as allowed that the walks must meet, and the
#: number of made-up items on which that is tried for each number of edits.
RECALL = 0.998
TRIALS = 1_000
#: Steps in a bucket key, the first that do with ``MOST_WALKS`` walks.  With fewer steps
#: fewer walks are enough, but in plain prose far more windows meet an item by chance.
SAMPLES = (7, 5, 3, 1)
MOST_WALKS = 100
#: Longer items are met at least as often as those of so many words.
LONGEST_TRIED = 128
#: Shorter items are everyday phrases, and not looked for.
LEAST_WORDS = 5
#: Items that one pass over the documents looks for.
ITEMS_PER_PASS = 5_000


def _keys(words: np.ndarray, starts: np.ndarray, walk: int, samples: tuple[int, ...]) -> dict[int, np.ndarray]:
    """The bucket key of the window at each start, for each number of steps in the key."""
    draw = np.random.default_rng(walk)
    moves = mixed(words ^ draw.integers(1, 1 << 63, dtype=np.uint64))
    steps = draw.permutation(WINDOW * 5 // 4).tolist()
    at, move, ahead = starts.copy(), np.empty(len(starts), dtype=np.uint64), np.empty(len(starts), dtype=np.uint64)
    keys = {n: np.full(len(starts), n, dtype=np.uint64) for n in samples}
    for step in range(max(steps[:max(samples)]) + 1):
        np.take(moves, at, out=move, mode="clip")  # past the end a walk stays on the last word
        for n in samples:
            if step in steps[:n]:
                keys[n] = (keys[n] ^ move) * np.uint64(0x9E3779B97F4A7C15)
                keys[n] ^= keys[n] >> np.uint64(31)
        np.right_shift(move, np.uint64(step), out=ahead)
        np.bitwise_and(ahead, np.uint64(1), out=ahead)
        at += ahead.view(np.int64)
    return keys


def _trial(length: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Random items, one a row, and texts that hold them with ``edits`` words changed."""
    draw = np.random.default_rng(length)
    items = draw.integers(1, 1 << 63, (TRIALS, length), dtype=np.uint64)
    texts = draw.integers(1, 1 << 63, (TRIALS, length + edits + STRIDE + 2 * WINDOW), dtype=np.uint64)
    for item, text, lead in zip(items, texts, draw.integers(0, STRIDE, TRIALS)):
        copies = np.ones(length, dtype=np.int64)
        places, kinds = draw.choice(length, edits, replace=False), draw.integers(0, 3, edits)
        copies[places] = kinds  # 0 deletes the word, 1 replaces it and 2 puts a new one before it
        held = np.repeat(item, copies)
        first = np.cumsum(copies) - copies
        held[first[places[kinds > 0]]] = draw.integers(1, 1 << 63, int((kinds > 0).sum()), dtype=np.uint64)
        text[lead:lead + len(held)] = held
    return items, texts


@cache
def _tried(length: int, edits: int) -> tuple[int, int]:
    items, texts = _trial(length, edits)
    sought, starts = (
        (np.arange(TRIALS)[:, None] * width + np.arange(0, stop, step)).ravel()
        for width, stop, step in ((length, length - WINDOW + 1, 1), (texts.shape[1], length + edits, STRIDE)))
    for samples in SAMPLES:
        met = np.zeros(TRIALS, dtype=bool)
        for walk in range(MOST_WALKS):
            own, other = (
                _keys(rows.ravel(), at, walk, (samples,))[samples] ^ mixed((at // rows.shape[1]).astype(np.uint64))
                for rows, at in ((items, sought), (texts, starts)))
            met[starts[np.isin(other, own)] // texts.shape[1]] = True
            if met.mean() >= RECALL:
                return samples, walk + 1
    raise ValueError(f"items of {length} words cannot be found with {edits} of them changed")


def search_for(length: int, max_edits: float) -> tuple[int, int]:
    """Steps in a key and walks by which ``RECALL`` of the items of ``length`` words are met.

    They are tried on the shortest items that may have as many edits, which are the hardest.
    """
    edits = int(max_edits * min(length, LONGEST_TRIED))
    return _tried(next(n for n in range(WINDOW + STRIDE - 1, length + 1) if int(max_edits * n) == edits), edits)


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Smallest edit distance of ``item`` to any run of ``text``, and that run."""
    n = len(text)
    cost, start = np.zeros(n + 1, dtype=np.int64), np.arange(n + 1)
    steps = np.arange(n + 1)
    for i, word in enumerate(item):
        change = cost[:-1] + (text != word)
        drop = cost[1:] + 1
        new = np.concatenate(([i + 1], np.minimum(change, drop)))
        begin = np.concatenate(([0], np.where(change <= drop, start[:-1], start[1:])))
        reach = np.minimum.accumulate(new - steps)  # words of the text that the item lacks
        source = np.maximum.accumulate(np.where(new - steps == reach, steps, 0))
        cost, start = reach + steps, begin[source]
    stop = int(np.argmin(cost))
    return int(cost[stop]), int(start[stop]), stop


class _Items:
    """The items of one pass with their bucket keys."""

    def __init__(self, rows: list[tuple[int, str]], max_edits: float):
        words = Words([text for _, text in rows])
        hashes = words.hashes()
        parts = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        fits = [(i, w) for (i, _), w in zip(rows, parts) if len(w) >= WINDOW + STRIDE - 1]
        #: Hashes of the items too short for a walk, with their ids, by number of words.
        self.short: dict[int, dict[int, list[int]]] = {}
        for (i, text), w in zip(rows, parts):
            if LEAST_WORDS <= len(w) < WINDOW + STRIDE - 1:
                own = int(Words([text]).ngrams(len(w))[0][0])
                self.short.setdefault(len(w), {}).setdefault(own, []).append(i)
        self.ids, self.words = [i for i, _ in fits], [w for _, w in fits]
        search = [search_for(len(w), max_edits) for w in self.words]
        #: For each walk the numbers of steps in a key that some item needs.
        self.samples = [
            tuple(sorted({n for n, walks in search if walk < walks}))
            for walk in range(max((walks for _, walks in search), default=0))]
        self.tables: dict[tuple[int, int], tuple[np.ndarray, ...]] = {}
        for walk, samples in enumerate(self.samples):
            for n in samples:
                keys, item, offset = [], [], []
                for i, w in enumerate(self.words):
                    if search[i][0] == n and walk < search[i][1]:
                        starts = np.arange(len(w) - WINDOW + 1)
                        keys.append(_keys(w, starts, walk, (n,))[n])
                        item.append(np.full(len(starts), i))
                        offset.append(starts)
                keys = np.concatenate(keys)
                order = np.argsort(keys)
                known = np.zeros(1 << 20, dtype=bool)
                known[keys >> np.uint64(44)] = True
                self.tables[walk, n] = keys[order], np.concatenate(item)[order], np.concatenate(offset)[order], known

    def verbatim(self, read: Words) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item_id, start, stop)``, in words, where a short item first stands in a text."""
        for n, sought in self.short.items():
            grams, begins = read.ngrams(n)
            hits = np.flatnonzero(np.isin(grams, np.array(list(sought), dtype=np.uint64)))
            text = np.searchsorted(begins, hits, side="right") - 1
            _, first = np.unique(np.stack([text, grams[hits].view(np.int64)]), axis=1, return_index=True)
            for t, at in zip(text[first].tolist(), hits[first].tolist()):
                for item_id in sought[int(grams[at])]:
                    yield t, item_id, at - int(begins[t]), at - int(begins[t]) + n

    def candidates(self, words: np.ndarray, first: np.ndarray) -> set[tuple[int, int, int]]:
        """``(text, item, start)``: where an item may begin, in words of all the texts."""
        if not self.ids:
            return set()
        counts = np.maximum(np.diff(first) - WINDOW, -STRIDE) // STRIDE + 1
        text = np.repeat(np.arange(len(counts)), counts)
        starts = first[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
        found = set()
        for walk, samples in enumerate(self.samples if len(starts) else []):
            for n, keys in _keys(words, starts, walk, samples).items():
                sought, item, offset, known = self.tables[walk, n]
                hit = np.flatnonzero(known[keys >> np.uint64(44)])
                low, high = (np.searchsorted(sought, keys[hit], side) for side in ("left", "right"))
                for h, a, b in zip(hit[high > low], low[high > low], high[high > low]):
                    found.update((int(text[h]), int(item[k]), int(starts[h] - offset[k])) for k in range(a, b))
        return found


def _likely(items: _Items, max_edits: float, found: set[tuple[int, int, int]], read: Words, words: np.ndarray) -> list[tuple[int, int, int]]:
    """The candidates around which enough words of the item stand: each that is missing costs an edit."""
    text, item, start = np.array(sorted(found), dtype=np.int64).reshape(-1, 3).T
    kept = np.zeros(len(text), dtype=bool)
    order = np.argsort(item, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(item[order])) + 1) if len(order) else []:
        sought = items.words[item[own[0]]]
        edits = int(max_edits * len(sought))
        around = start[own, None] + np.arange(-edits - STRIDE, len(sought) + edits + STRIDE)
        inside = (around >= read.first[text[own], None]) & (around < read.first[text[own] + 1, None])
        kept[own] = (np.isin(words.take(around, mode="clip"), sought) & inside).sum(axis=1) >= len(sought) - edits
    return list(zip(text[kept].tolist(), item[kept].tolist(), start[kept].tolist()))


def _matches(items: _Items, max_edits: float, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
    """``(text, item_id, edits, start, stop)`` of the closest run for each item that a text holds."""
    read = Words(texts)
    words, best, done = read.hashes(), {}, {}
    for text, item, start in _likely(items, max_edits, items.candidates(words, read.first), read, words):
        sought = items.words[item]
        slack = int(max_edits * len(sought)) + STRIDE
        if start <= done.get((text, item), -len(words) - STRIDE) + STRIDE:
            continue
        done[text, item] = start
        low = max(start - slack, read.first[text])
        high = min(start + len(sought) + slack, read.first[text + 1])
        if (~np.isin(sought, words[low:high])).sum() > max_edits * len(sought):
            continue  # each word that is missing here costs an edit
        edits, a, b = best_match(sought, words[low:high])
        if edits <= max_edits * len(sought) and edits < best.get((text, item), (len(sought),))[0]:
            best[text, item] = edits, low + a - read.first[text], low + b - read.first[text]
    found = [(text, items.ids[item], *run) for (text, item), run in best.items()]
    found += [(text, item_id, 0, a, b) for text, item_id, a, b in items.verbatim(read)]
    for text, item_id, edits, a, b in found:
        places = [m.span() for m in re.finditer(r"\S+", texts[text])]
        yield text, item_id, edits, places[a][0], places[b - 1][1]


def _leaks(items: _Items, max_edits: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (column.to_pylist() for column in batch.columns)
            rows = [
                (ids[start + text], *found)
                for start, stop in chunks(texts)
                for text, *found in _matches(items, max_edits, texts[start:stop])
            ]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "edits", "start", "stop"])

    return run


def _passes(benchmark: DataFrame, max_edits: float) -> Iterator[_Items]:
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("bigint"), "text").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        yield _Items(sorted(map(tuple, rows), key=str), max_edits)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """``(doc_id, item_id, edits, start, stop)`` for every item that a document holds.

    A document holds an item if some run of its words is at most
    ``max_edits * words of the item`` word insertions, deletions and replacements
    away from it; the closest run is reported, in characters of the text.  The search is
    laid out so that of items with as many edits as that, ``RECALL`` are found, and of
    those with fewer edits more.

    The items are the queries: they go to every task, at most ``ITEMS_PER_PASS``
    of them, and a larger benchmark takes further passes over the documents.  Items
    under 11 words are found word for word only, and those under ``LEAST_WORDS`` are left
    out, as phrases that short turn up by themselves.  Null
    and empty texts hold nothing.  Repeated items or documents repeat their rows once.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kinds = "doc_id bigint, item_id bigint, edits int, start int, stop int"
    leaks = [texts.mapInArrow(_leaks(items, max_edits), kinds) for items in _passes(benchmark, max_edits)]
    return reduce(DataFrame.union, leaks).distinct()


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, with the place and the number of edits."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str, max_edits: float = 0.2) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    def clean(items: _Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("text").to_pylist()
                for start, stop in chunks(texts):
                    kept = np.ones(stop - start, dtype=bool)
                    kept[[text for text, *_ in _matches(items, max_edits, texts[start:stop])]] = False
                    yield batch[start:stop].filter(pa.array(kept))

        return run

    for items in _passes(table(spark, folder, "benchmark"), max_edits):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs
