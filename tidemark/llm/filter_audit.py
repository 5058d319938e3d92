"""What each of several filters removes, in every order they may be applied in.

Each filter has a stored table with the ids of the documents that fail it.  What a
set of filters leaves over is the documents anti-joined with those tables; as the
order within a prefix does not matter to what survives it, one result for each set
of filters serves all orders.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import saved, table


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with a flag for each filter that looks at a single text, and ``digest``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    inner = F.btrim(text, F.lit(" \t\n\v\f\r"))
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    # A generator keeps the words from being split again for each count.
    words = F.inline(F.array(F.struct(F.when(inner != "", F.split(inner, r"[\x20\x09-\x0D]+")).alias("words"))))
    rows = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (100 * capitals > 3 * F.char_length(text)).alias("C"), text.rlike(r"[#$%&*|]").alias("D"), words)
    n, distinct = (F.coalesce(F.size(w), F.lit(0)) for w in (F.col("words"), F.array_distinct("words")))
    return rows.select("doc_id", "part", "digest", "C", "D", n.alias("n"), distinct.alias("distinct")).select(
        "doc_id", "part", "digest", (F.col("n") < 200).alias("A"), (100 * F.col("distinct") < 50 * F.col("n")).alias("B"), "C", "D")


def failing_ids(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The documents ``(doc_id, part)`` and for each filter the ids that fail it.

    A: fewer than 200 words.  B: less than half of the words are distinct.  C: more than
    3 % of the characters are capitals A to Z.  D: holds one of ``#$%&*|``.  E: the text
    is that of a document with a smaller id.  Words are what white space separates.
    """
    measured = saved(_measured(docs), "measured-documents")
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    failing = {name: measured.where(name) for name in "ABCD"}
    failing["E"] = measured.join(first, "doc_id", "left_anti")
    parts = measured.groupBy("doc_id").agg(F.min("part").alias("part"))
    return parts, {name: saved(ids.select("doc_id").distinct(), f"failing-{name}") for name, ids in failing.items()}


def filter_interactions(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """What every filter does at every step of every order, for each part of ``docs``.

    ``docs (doc_id, part, good, toxic)`` has distinct ids, with 1 or 0 in the last two;
    ``failing`` has a table of distinct ``doc_id`` for each filter, under a one-letter name.
    One row for each ``part``, ``filter_order`` and ``step`` counts the documents that are
    ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its filter but went
    before), failing its filter only (``unique_fails``), and removed though ``good`` or
    ``toxic`` (``good_lost``, ``toxic_lost``); ``shapley`` adds up what the filter removed
    over all orders.  A table without documents gives no rows.
    """
    names = sorted(failing)
    sets = ["".join(chosen) for n in range(len(names) + 1) for chosen in combinations(names, n)]
    survivors = {"": docs}
    for chosen in sets[1:]:
        survivors[chosen] = survivors[chosen[:-1]].join(failing[chosen[-1]], "doc_id", "left_anti")
    fails = {f"fails {name}": docs.join(failing[name], "doc_id", "left_semi") for name in names}
    counts = saved(
        reduce(DataFrame.unionByName, [
            rows.select("part", "good", "toxic", F.lit(kind).alias("kind")) for kind, rows in {**survivors, **fails}.items()])
        .groupBy("part", "kind").agg(F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")),
        "survivors",
    )

    # One entry for each set of filters and each filter; none where nothing is left.
    found = counts.groupBy("part").agg(F.map_from_entries(F.collect_list(
        F.struct("kind", F.struct("docs", "good", "toxic")))).alias("found"))
    orders = ["".join(order) for order in permutations(names)]
    steps = (
        found.withColumn("filter_order", F.explode(F.lit(orders)))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
        .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    )

    def of(kind: Column, count: str = "docs") -> Column:
        return F.coalesce(F.col("found")[kind][count], F.lit(0))

    def passed(steps_done: Column) -> Column:
        return F.array_join(F.array_sort(F.split(F.substring("filter_order", F.lit(1), steps_done), "")), "")

    before, after = passed(F.col("step") - 1), passed(F.col("step"))
    others = F.replace(F.lit("".join(names)), F.col("filter"), F.lit(""))
    lost = {name: of(before, count) - of(after, count) for name, count in (
        ("removed", "docs"), ("good_lost", "good"), ("toxic_lost", "toxic"))}
    return steps.select(
        "part", "filter_order", "step", "filter", of(after).alias("kept"),
        *[count.alias(name) for name, count in lost.items()],
        of(F.concat(F.lit("fails "), "filter")).alias("fails"),
        (of(others) - of(F.lit("".join(names)))).alias("unique_fails"),
    ).select(
        "part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def filter_interaction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Interactions of the five text filters over all documents, for each language."""
    parts, failing = failing_ids(table(spark, folder, "documents"))
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    docs = parts.join(labels, "doc_id", "left").select(
        "doc_id", "part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    return filter_interactions(saved(docs, "labelled-ids"), failing)
