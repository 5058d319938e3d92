import random

import numpy as np

from tidemark.llm.token_shards import _encoding, places, read_shards, token_sequences, vocabulary_path, write_shards


def test_places_are_a_permutation():
    for total in (1, 2, 3, 17, 64, 1000):
        assert sorted(places(np.arange(total), total, 5)) == list(range(total))
    assert (places(np.arange(1000), 1000, 5) != places(np.arange(1000), 1000, 6)).mean() > 0.9


def test_texts_come_back_from_the_shards(spark, tmp_path):
    draw, encoding = random.Random(4), _encoding(vocabulary_path())
    texts = {i: " ".join(draw.choices(["the", "été", "\n", "x1", "über", "🙂"], k=draw.choice([0, 1, 40, 900]))) for i in range(80)}
    docs = spark.createDataFrame([*texts.items(), (900, None)], "doc_id long, text string").repartition(3)
    rows = token_sequences(docs, vocabulary_path(), length=64)
    write_shards(rows, str(tmp_path / "out"), shard_records=10)
    stored = {r.slot: r.tokens for r in read_shards(spark, str(tmp_path / "out"), 0, 64, 10).collect()}
    assert sorted(stored) == list(range(len(stored))) == sorted(r.slot for r in rows.collect())
    later = {r.slot: r.tokens for r in read_shards(spark, str(tmp_path / "out"), 13, 64, 10).collect()}
    assert later == {slot: tokens for slot, tokens in stored.items() if slot >= 13}
    for row in rows.collect():
        coded = [*encoding.encode_ordinary(texts[row.doc_id]), encoding.n_vocab][row.from_token:][:64]
        assert stored[row.slot][:len(coded)] == coded
    ends = sum(t == encoding.n_vocab for r in rows.collect() for t in stored[r.slot][:r.n_tokens])
    assert ends == sum(text != "" for text in texts.values())


def test_no_rows(spark):
    assert token_sequences(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), vocabulary_path()).count() == 0
