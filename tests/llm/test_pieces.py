import itertools
import random

from sentencepiece import SentencePieceProcessor

from tidemark.llm import pieces
from tidemark.llm.pieces import by_best_path, encode_texts, encode_words, pieces_of, read_model


def test_ids_are_those_of_the_model_and_give_the_text_back(spark, monkeypatch):
    draw = random.Random(3)
    parts = ["the", "Nation", "  ", " ", " ", "\n", "é", "über", "naïve", "x" * 30, "中文", "🙂", "é", ".", ",,", "\t", "ing", "<s>", "1234"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(150)] + ["", None, " ", "\n", "a", "word " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    model = SentencePieceProcessor(model_proto=read_model())
    for most in (0, 100_000):  # all words left to the model; all repeated words looked up
        monkeypatch.setattr(pieces.frequent_words, "__defaults__", (most,))
        found = {r.doc_id: r for r in encode_texts(docs, read_model()).collect()}
        for i, text in enumerate(texts):
            assert found[i].token_ids == (None if text is None else model.encode(text)), text
            assert found[i].restored is (None if text is None else model.decode(model.encode(text)) == text)


def test_words_by_joins_are_those_of_the_model(spark):
    draw, model = random.Random(5), SentencePieceProcessor(model_proto=read_model())
    words = {"▁" * draw.randint(0, 2) + "".join(draw.choices("aeinorstthl", k=draw.randint(1, 20))) for _ in range(400)}
    coded = encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces_of(spark, read_model()))
    found = {r.word: r.ids for r in coded.collect()}
    assert found == {w: model.encode("\n" + w.replace("▁", " "))[2:] for w in words}


def test_best_path_has_the_highest_score(spark):
    """A small made-up unigram table against all ways to cut each word."""
    scores = {"a": -2.0, "b": -2.5, "ab": -3.1, "ba": -4.0, "aba": -5.3, "bb": -6.0, "abab": -6.1}
    ids = {piece: i for i, piece in enumerate(scores)}
    table = spark.createDataFrame([(p, s, ids[p]) for p, s in scores.items()], "piece string, score double, id int")
    words = ["".join(w) for n in range(1, 7) for w in itertools.product("ab", repeat=n)] + ["ac"]
    found = {r.word: r.ids for r in encode_words(spark.createDataFrame([(w,) for w in words], "word string"), table, by_best_path).collect()}

    def best(word):
        return max(((scores[word[:k]] + best(word[k:])) for k in range(1, len(word) + 1) if word[:k] in scores), default=0.0)

    pieces_by_id = list(scores)
    assert set(found) == set(words) - {"ac"}
    for word, path in found.items():
        cut = [pieces_by_id[i] for i in path]
        assert "".join(cut) == word and abs(sum(scores[p] for p in cut) - best(word)) < 1e-9
