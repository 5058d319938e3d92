import random

from tidemark.llm.languages import fit_languages, predict_languages

SYLLABLES = {"en": "the ing tion ly wh", "de": "sch ung ei ver ü", "fr": "eau tion é oi qu", "es": "ción ado ñ ll que", "fi": "kka ää nen yö tt"}


def text(language, draw):
    return " ".join("".join(draw.choices(SYLLABLES[language].split(), k=draw.randint(1, 4))) for _ in range(draw.randint(15, 80)))


def test_held_out_texts_get_their_language(spark):
    """Made-up prose from a few syllables of each language."""
    draw = random.Random(6)
    rows = [(i, text(lang, draw), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    model = fit_languages(spark.createDataFrame(rows[:200], "doc_id long, text string, lang string"))
    found = {r.doc_id: r for r in predict_languages(spark.createDataFrame(rows[200:], "doc_id long, text string, lang string"), model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[200:]) >= 98
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (None, "the thing"), (3, "the")], "doc_id long, text string")
    one = fit_languages(spark.createDataFrame([(1, "the", "en"), (2, None, "de"), (3, "x", None)], "doc_id long, text string, lang string"))
    assert sorted(r.lang_pred for r in predict_languages(docs, one).collect()) == ["en", "en", "und", "und", "und"]
    none = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in predict_languages(docs, none).collect()} == {"und"}
