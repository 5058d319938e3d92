import re
from collections import Counter
from itertools import permutations

from tidemark.llm.filter_audit import failing_ids, filter_interactions

LONG = " ".join(f"word{i}" for i in range(220))
# Texts made up for the test: (doc_id, text, lang, source).
DOCS = [
    (1, LONG, "en", "a"), (2, LONG, "en", "b"), (3, "few words", "en", None), (4, "few words", "de", "a"),
    (5, "la " * 300, "de", "a"), (6, "LOUD " * 250, None, "a"), (7, None, None, "a"), (8, "", "", "a"),
    (9, "  \t\n", "en", "a"), (10, LONG + " 5 $", "de", "a"), (11, LONG + "\x0bword1\x0c", "en", "a"),
    (12, "Ünï code " * 150, "fr", "a"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


def _fails(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text)}.items() if failed)


def _expected(rows, good, toxic):
    """All orders by brute force over ``(part, failed filters, doc_id)``."""
    out = {}
    for part in {part for part, *_ in rows}:
        docs = [(set(failed), i in good, i in toxic) for p, failed, i in rows if p == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                lost = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                total[name] += len(lost)
                out[part, "".join(order), step] = [
                    len(left), len(lost), sum(name in d[0] for d in docs) - len(lost), sum(d[0] == {name} for d in docs),
                    sum(d[1] for d in lost), sum(d[2] for d in lost)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return out


def test_all_orders_equal_brute_force(spark):
    docs, failing = failing_ids(spark.createDataFrame(DOCS, SCHEMA))
    seen, rows = set(), []
    for i, text, lang, _ in DOCS:
        rows.append((lang or "", _fails(text or "") + "E" * ((text or "") in seen), i))
        seen.add(text or "")
    for name, ids in failing.items():
        assert {r.doc_id for r in ids.collect()} == {i for _, failed, i in rows if name in failed}
    labelled = docs.selectExpr("*", "int(doc_id IN (2, 5, 10)) AS good", "int(doc_id IN (6, 7)) AS toxic")
    found = filter_interactions(labelled, failing).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == _expected(rows, {2, 5, 10}, {6, 7})


def test_repeated_rows_and_an_empty_table(spark):
    twice = spark.createDataFrame([(1, LONG, "en", "a"), (1, LONG, "en", "a"), (None, LONG, "en", "a")], SCHEMA)
    docs, failing = failing_ids(twice)
    assert [tuple(r) for r in docs.collect()] == [(1, "en")]
    assert all(ids.isEmpty() for ids in failing.values())
    docs, failing = failing_ids(twice.where("false"))
    assert filter_interactions(docs.selectExpr("*", "0 AS good", "0 AS toxic"), failing).isEmpty()
