"""A manifest that proves each document belongs to a dataset: hash trees per source.

The documents of a source are the leaves of its tree, and the roots of all sources are
the leaves of the tree above.  A parent's children stand beside each other in columns,
one for each slot, so that joining the columns hashes the parent, and leaving out a
child's own column gives its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import saved, table

#: Children of a node.
FANOUT = 16
#: Characters of a hash.
HEX = 64
PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the texts in ``parts`` one after another."""
    return F.sha2(F.concat(*parts), 256)


def encoded(value: Column) -> Column:
    """A value with its length in UTF-8 bytes before it, so that values can follow each other; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _ranked(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their rank from 0 within ``tree`` by ``order``, and ``size``, the rows of the tree.

    Rows are dealt to tasks by ranges, so a tree of any size is spread; only one row for
    each tree and range is counted up.
    """
    dealt = saved(
        rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
        .withColumn("_row", F.monotonically_increasing_id()).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    earlier = Window.partitionBy(tree).orderBy("_range")
    ranges = dealt.groupBy(tree, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).select(
        tree, "_range", "_first", (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy(tree)).alias("size"))
    return dealt.join(ranges, [tree, "_range"]).withColumn(
        "place", F.col("_row") - F.col("_first") + F.col("_before")).drop("_row", "_range", "_first", "_before")


def _parents(nodes: DataFrame, held: list[str]) -> DataFrame:
    """The parents of ``nodes (tree, size, place, hash, *held)``: their children by slot, and their own hash."""
    slot = F.pmod("place", F.lit(FANOUT))
    slots = [f"slot{k}" for k in range(FANOUT)]
    pivoted = nodes.groupBy("tree", "size", F.floor(F.col("place") / FANOUT).alias("place")).agg(
        *[F.max(F.when(slot == k, F.struct("hash", *held))).alias(name) for k, name in enumerate(slots)])
    return pivoted.withColumn("children", F.concat_ws("", *[f"{name}.hash" for name in slots])).withColumn(
        "hash", F.sha2("children", 256))


def _children(parents: DataFrame, held: list[str]) -> DataFrame:
    """The children of ``parents``, each with its siblings put before the parent's ``path``."""
    rows = parents.select(
        "tree", "size", "place", "root", "path", "children",
        F.posexplode(F.array(*[f"slot{k}" for k in range(FANOUT)])).alias("slot", "node")).where("node IS NOT NULL")
    left = F.substring("children", F.lit(1), F.col("slot") * HEX)
    right = F.substring("children", (F.col("slot") + 1) * HEX + 1, F.lit(FANOUT * HEX))
    return rows.select(
        "tree", "size", (F.col("place") * FANOUT + F.col("slot")).alias("place"), "root",
        F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), "path").alias("path"),
        "node.hash", *[f"node.{c}" for c in held])


def hash_trees(leaves: DataFrame, held: list[str]) -> tuple[DataFrame, list[DataFrame]]:
    """Hash trees over ``leaves (tree, size, place, hash, *held)``.

    Every ``FANOUT`` consecutive nodes of a tree get a parent until one is left.  Returns
    the roots ``(tree, root)`` and the levels of parents, lowest first.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes, roots = [], leaves, [leaves.where("size = 1").select("tree", F.col("hash").alias("root"))]
    while largest > FANOUT ** len(levels):
        left = F.ceil(F.col("size") / FANOUT ** len(levels))
        nodes = saved(_parents(nodes.where(left > 1), held if not levels else []), f"level-{len(levels)}")
        levels.append(nodes)
        roots.append(nodes.where(F.col("size") <= FANOUT ** len(levels)).select("tree", F.col("hash").alias("root")))
    out = roots[0]
    for more in roots[1:]:
        out = out.unionByName(more)
    return out, levels


def paths(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, held: list[str]) -> DataFrame:
    """``leaves`` with ``root``, that of their tree, and ``path``: what stands left and right of a node, from the leaf up.

    ``above (tree, root, path)`` says how the path goes on from the root of each tree.
    """
    top = above.select("tree", F.lit(0).cast("bigint").alias("place"), "root", "path")
    known = None
    for height in range(len(levels), 0, -1):
        parents = levels[height - 1]
        at_top = parents.where(F.col("size") <= FANOUT ** height).join(top, ["tree", "place"])
        if known is not None:
            lower = parents.where(F.col("size") > FANOUT ** height).join(
                known.select("tree", "place", "root", "path"), ["tree", "place"])
            at_top = at_top.unionByName(lower)
        known = _children(at_top, held if height == 1 else [])
    lone = leaves.where("size = 1").join(top, ["tree", "place"]).select(
        "tree", "size", "place", "root", "path", "hash", *held)
    return lone if known is None else known.unionByName(lone)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda node, at: digest(at["left"], node, at["right"]))


def manifest(docs: DataFrame, tampered: Column | None = None) -> DataFrame:
    """One row for each row of ``docs (doc_id, source, lang, n_chars, text)``, with the proof that it belongs.

    ``leaf`` is the hash of the row, ``subroot`` that of its source, whose leaves stand by
    ``doc_id``, and ``root`` that of the dataset, whose sources stand by name, null first.
    ``path`` holds the siblings from the leaf up and ``proof_sha256`` is their hash.
    ``folded_root`` is the root recomputed along the path and ``verified`` says whether it is
    ``root``.  To try the proof out, ``tampered`` may give the text as it is found later.

    Null values count as such and differ from empty ones.  Rows with equal ``doc_id`` and
    source stand by their hashes, and equal rows each have a place.  An empty table gives no rows.
    """
    def leaf(text: Column) -> Column:
        return digest(*[encoded(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")], encoded(text))

    text = F.col("text")
    rows = saved(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-")).alias("tree"), "doc_id",
        leaf(text).alias("hash"), (leaf(tampered) if tampered is not None else F.lit(None).cast("string")).alias("found"),
    ), "hashed-rows")
    held = ["doc_id", "found"]
    leaves = saved(_ranked(rows, "tree", ["doc_id", "hash"]), "leaves")
    subroots, levels = hash_trees(leaves, held)
    named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("hash"))
    sources = saved(_ranked(named, "tree", ["source"]), "subroots")
    root, upper = hash_trees(sources, ["source"])
    end = root.select("tree", "root", F.array().cast(PATH).alias("path"))
    above = saved(paths(sources, upper, end, ["source"]).select(
        F.col("source").alias("tree"), F.struct(F.col("hash").alias("subroot"), "root").alias("root"), "path"), "source-paths")
    proved = paths(leaves, levels, above, held)
    proof = F.aggregate("path", F.lit(""), lambda text, at: F.concat(text, at["left"], at["right"]))
    return proved.select(
        "doc_id", F.col("hash").alias("leaf"), "root.subroot", "root.root", "path", F.sha2(proof, 256).alias("proof_sha256"),
        folded(F.coalesce("found", "hash"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs for all documents, tried out on texts a fifth of which lost their capitals."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    text = F.when(altered, F.translate("text", letters, letters.lower())).otherwise(F.col("text"))
    return manifest(table(spark, folder, "documents"), text).drop("path")
