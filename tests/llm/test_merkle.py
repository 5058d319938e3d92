from hashlib import sha256

from pyspark.sql import functions as F

from tidemark.llm.merkle import FANOUT, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + FANOUT]) for i in range(0, len(levels[-1]), FANOUT)])
    return levels


def _siblings(levels, at):
    out = []
    for level in levels[:-1]:
        first = at // FANOUT * FANOUT
        out.append((level[first:at], level[at + 1:first + FANOUT]))
        at //= FANOUT
    return out


def _rows():
    # Sources of one, two, 16, 17 and 300 documents, and 17 of one document each.
    sizes = {None: 2, "": 1, "é": 16, "b": 17, "a": 300, **{f"s{i}": 1 for i in range(17)}}
    rows = [(i * 7 % 1000, source, None if i % 3 else "en", i, ("Text ü", "", None)[i % 3], "x")
            for source, n in sizes.items() for i in range(n)]
    return rows + [rows[5]]


def test_proofs_equal_a_plain_tree(spark):
    rows = _rows()
    found = manifest(spark.createDataFrame(rows, SCHEMA), F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0], _leaf(row), _leaf((*row[:4], row[4] and row[4].lower()))))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _levels([leaf for _, leaf, _ in sorted(by_source[s])]) for s in order}
    top = _levels([trees[s][-1][0] for s in order])
    expected = []
    for n, source in enumerate(order):
        for at, (doc_id, leaf, lower) in enumerate(sorted(by_source[source])):
            path = _siblings(trees[source], at) + _siblings(top, n)
            fold = leaf if doc_id % 2 else lower
            for left, right in path:
                fold = _hash(*left, fold, *right)
            proof = _hash(*[h for left, right in path for h in left + right])
            expected.append((doc_id, leaf, trees[source][-1][0], top[-1][0], proof, fold, fold == top[-1][0]))
    assert sorted(map(tuple, found.drop("path").collect())) == sorted(expected)


def test_one_row_and_an_empty_table(spark):
    one = spark.createDataFrame([(1, "a", "en", 2, "ab", "x")], SCHEMA)
    (row,) = manifest(one).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.path == []
    assert manifest(one.where("false")).count() == 0
