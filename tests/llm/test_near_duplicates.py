import random

from tidemark.llm import buckets
from tidemark.llm.near_duplicates import bands_for, near_duplicates

WORDS = [f"w{i}" for i in range(300)]


def grams(text, n=5):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def by_hand(rows, threshold=0.8):
    sets = {i: grams(t) for i, t in rows}
    linked = {i: {j for j in sets if j != i and sets[i] and sets[j]
                  and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= threshold} for i in sets}
    out = {}
    for i in sets:
        seen, front = {i}, [i]
        while front:
            front = [k for j in front for k in linked[j] if k not in seen and not seen.add(k)]
        out[i] = (min(seen), len(linked[i]))
    return out


def corpus(seed):
    """Random texts, copies and copies with a few words changed."""
    draw, rows = random.Random(seed), []
    for base in range(12):
        words = draw.choices(WORDS, k=draw.choice([3, 5, 30, 120]))
        for copy in range(draw.choice([1, 2, 25])):
            changed = list(words)
            for _ in range(copy % 4):
                changed[draw.randrange(len(changed))] = draw.choice(WORDS)
            rows.append((len(rows) * 7 % 1009, " ".join(changed)))
    return rows + [(2001, None), (2002, ""), (2003, "  \n"), (2004, "One"), (2005, "one ")]


def test_links_equal_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BLOCK_ITEMS", 7)  # several blocks even in small buckets
    for seed in (1, 2):
        rows = corpus(seed)
        docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, key int")
        found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
        assert found == by_hand(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(WORDS[:40])
    rows = [(1, text), (1, text), (2, text + " end"), (None, text), (3, "others"), (3, "others")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (2, 1, 1), (3, 3, 0)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bands_reach_the_recall():
    bands = bands_for(0.8, 0.999, 4)
    assert 1 - (1 - 0.8**4) ** bands >= 0.999 > 1 - (1 - 0.8**4) ** (bands - 1)
