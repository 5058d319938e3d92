import random

import numpy as np

from tidemark.llm.benchmark_leaks import benchmark_leaks, best_match

DRAW = random.Random(9)
WORDS = ["the", "of", "and"] * 40 + [f"word{i}" for i in range(400)]


def prose(n):
    return DRAW.choices(WORDS, k=n)


def edited(words, edits):
    words = list(words)
    for _ in range(edits):
        at, kind = DRAW.randrange(len(words)), DRAW.choice("idr")
        words[at:at + (kind != "i")] = [] if kind == "d" else ["changed"]
    return words


def distance_by_hand(item, text):
    cost = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(cost[j] + (a != b), cost[j + 1] + 1, new[j] + 1))
        cost = new
    return min(cost)


def test_best_match_is_the_smallest_distance():
    draw = np.random.default_rng(2)
    for _ in range(200):
        item, text = draw.integers(0, 4, draw.integers(1, 9)), draw.integers(0, 4, draw.integers(1, 20))
        edits, start, stop = best_match(item, text)
        assert edits == distance_by_hand(item, text)
        run = text[start:stop]
        whole = distance_by_hand(np.concatenate(([9], item, [8])), np.concatenate(([9], run, [8])))
        assert whole == edits


def test_planted_items_are_found_and_nothing_else(spark):
    items = [(i, " ".join(prose(DRAW.randint(14, 60)))) for i in range(40)]
    docs, planted = [(9000 + i, " ".join(prose(400))) for i in range(60)], set()
    for i, text in items:
        for edits in (0, 0, 1, 2):
            body = [*prose(DRAW.randint(0, 90)), *edited(text.split(), edits), *prose(DRAW.randint(0, 90))]
            planted.add((len(planted), i))
            docs.append((len(planted) - 1, " ".join(body)))
    found = benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert got <= planted and len(got) >= 0.98 * len(planted)
    texts, sought = dict(docs), dict(items)
    for r in found:
        assert distance_by_hand(sought[r.item_id].split(), texts[r.doc_id][r.start:r.stop].split()) == r.edits


def test_items_with_all_the_edits_allowed_are_found(spark):
    draw, items, docs = random.Random(5), [], []
    for n in (11, 12, 15, 19, 20, 25, 35, 36, 38, 40, 60):
        for _ in range(40):
            item = [f"w{draw.randrange(10**6)}" for _ in range(n)]
            words = [[w] for w in item]
            for at in draw.sample(range(n), n // 5):
                words[at] = draw.choice(([], ["changed"], ["added", *words[at]]))
            around = [[f"w{draw.randrange(10**6)}" for _ in range(draw.randint(20, 60))] for _ in range(2)]
            docs.append((len(items), " ".join([*around[0], *(w for part in words for w in part), *around[1]])))
            items.append((len(items), " ".join(item)))
    found = benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert all(r.doc_id == r.item_id for r in found)
    assert len(found) >= 0.99 * len(items)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, None), (2, ""), (None, text.upper()), (3, text), (3, text), (4, "w1")], "doc_id long, text string")
    items = spark.createDataFrame([(7, text), (7, text), (8, None), (9, ""), (10, "w1 w2")], "item_id long, text string")
    assert sorted(map(str, ((r.doc_id, r.item_id, r.edits) for r in benchmark_leaks(docs, items).collect()))) == ["(3, 7, 0)", "(None, 7, 0)"]
    assert benchmark_leaks(docs, items.limit(0)).count() == 0 == benchmark_leaks(docs.limit(0), items).count()


def test_short_items_are_found_word_for_word(spark):
    items = [(1, "who wrote the Critique of  reason"), (2, "what is the boiling point of pure water at sea"), (3, "who was he"), (4, "Who wrote the critique of reason")]
    docs = [(1, "a b\nWho wrote the critique of REASON today? who wrote the critique of reason"), (2, None), (3, ""),
            (4, "who wrote the critique of pure reason who was he"), (5, "what is the boiling point of pure water at sea")]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(row) for row in found.collect()} == {(1, 1, 0, 4, 36), (1, 4, 0, 4, 36), (5, 2, 0, 0, 46)}
