import random

from tidemark.llm.toxicity import fit_toxicity, toxicity_scores


def test_pairs_of_terms_are_learned(spark):
    """Made-up rows: either word alone is harmless, both together are not."""
    draw, rows = random.Random(1), []
    for i in range(1600):
        words = draw.choices([f"filler{k}" for k in range(200)], k=draw.randint(5, 60))
        first, second = draw.random() < 0.5, draw.random() < 0.5
        words += ["Grumble,"] * first + ["neighbours"] * second
        draw.shuffle(words)
        rows.append((i, int(first and second), " ".join(words)))
    model = fit_toxicity(spark.createDataFrame(rows[:1200], "doc_id long, toxic int, text string"))
    scores = {r.doc_id: r.score for r in toxicity_scores(
        spark.createDataFrame([(i, t) for i, _, t in rows[1200:]], "doc_id long, text string"), model).collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, toxic, _ in rows[1200:])
    assert right >= 0.95 * 400


def test_odd_rows(spark):
    none = fit_toxicity(spark.createDataFrame([], "doc_id long, toxic int, text string"))
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity_scores(docs, none).collect())
    labelled = spark.createDataFrame([(1, 1, None), (2, None, "a"), (3, 0, "a"), (3, 0, "a")], "doc_id long, toxic int, text string")
    assert toxicity_scores(docs, fit_toxicity(labelled)).count() == 4
