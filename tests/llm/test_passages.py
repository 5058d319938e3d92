import random

from tidemark.llm.passages import NEIGHBOURS, passages_kept_once, without_repeated_lines

SCHEMA = "doc_id long, text string, removed int, digest string"


def cut(spark, rows, min_words=4):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA)
    return without_repeated_lines(docs, min_words)


def test_only_the_first_of_equal_lines_stays(spark):
    draw = random.Random(4)
    lines = [" ".join(draw.choices("abcdefgh", k=draw.randint(0, 7))) for _ in range(40)]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(0, 12)))) for i in range(60)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        kept = []
        for line in text.split("\n"):
            if len(line.split()) >= 4 and line in seen:
                continue
            seen.add(line)
            kept.append(line)
        expected[doc_id] = "\n".join(kept)
    found = cut(spark, rows).collect()
    assert {r.doc_id: r.text for r in found} == expected
    texts = dict(rows)
    for row in found:
        for span in row.removed:
            line = texts[row.doc_id][span.start:span.stop]
            assert "\n" not in line and line in texts[span.first_doc_id].split("\n")


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "one two three four"), (3, "One  two three four\nend"), (4, "one two three FOUR"),
            (5, "éé üü ñ ß\nrest"), (6, "start\néé üü ñ ß"), (6, "start\néé üü ñ ß")]
    found = sorted((str(r.doc_id), r.text or "") for r in cut(spark, rows).collect())
    assert found == sorted([("1", ""), ("2", ""), ("None", "one two three four"), ("3", "One  two three four\nend"),
                            ("4", ""), ("5", "éé üü ñ ß\nrest"), ("6", "start"), ("6", "start")])
    assert cut(spark, []).count() == 0


def prose(draw, lines, words=8):
    return [" ".join(f"w{draw.randrange(10**6)}" for _ in range(words)) for _ in range(lines)]


def test_repeated_runs_of_short_lines_go(spark):
    draw = random.Random(7)
    passage, own = prose(draw, 7), [prose(draw, 3) for _ in range(6)]
    rows = [
        (1, own[0] + passage + own[1]),
        (2, own[2] + passage[:4] + [""] + passage[4:] + own[3]),  # the whole passage
        (3, passage[2:6] + own[4]),  # part of it, 32 words
        (4, own[5] + passage[:3]),  # 24 words stay
        (5, passage[3:4]),  # a lone line stays
        (6, passage[:5] + [""] + passage[5:]),
    ]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in rows], "doc_id long, text string")
    found = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    expected = {i: "\n".join(lines) for i, lines in rows} | {
        2: "\n".join(own[2] + own[3]), 3: "\n".join(own[4]), 6: ""}
    assert {i: r.text for i, r in found.items()} == expected
    text = dict(rows)[3]
    assert [("\n".join(text)[s.start:s.stop], s.first_doc_id) for s in found[3].removed] == [(x, 1) for x in passage[2:6]]
    assert {r.doc_id for r in passages_kept_once(spark, docs, "").collect()} == {1, 2, 3, 4, 5}


def test_every_line_of_a_repeated_run_goes_wherever_it_begins(spark):
    draw = random.Random(8)
    rows, expected = [], {}
    for i in range(0, 120, 2):
        run = [line for n in draw.choices(range(1, 34), k=draw.randint(2, 9)) for line in prose(draw, 1, n)]
        own = [prose(draw, draw.randint(0, 3), draw.randint(1, 20)) for _ in range(4)]
        rows += [(i, "\n".join(own[0] + run + own[1])), (i + 1, "\n".join(own[2] + run + own[3]))]
        repeated = sum(len(line.split()) for line in run) >= 30
        expected |= {i: rows[-2][1], i + 1: "\n".join(own[2] + own[3]) if repeated else rows[-1][1]}
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == expected


def test_one_copy_of_a_run_that_repeats_itself_stays(spark):
    docs = spark.createDataFrame([(1, "\n".join(["ten words " * 5] * 9))], "doc_id long, text string")
    assert without_repeated_lines(docs).first().text == "\n".join(["ten words " * 5] * 3)


def test_passages_that_begin_inside_lines_go(spark):
    draw = random.Random(9)
    word = lambda n: prose(draw, 1, n)[0]
    rows, passages = [], []
    for i in range(0, 200, 2):
        passage = word(draw.randint(29 + NEIGHBOURS, 120))
        passages.append(passage)
        broken = passage.split()
        broken.insert(draw.randrange(len(broken)), "\n")
        rows += [(i, f"{word(20)} {passage} {word(9)}\n{word(5)}"), (i + 1, f"{word(3)} {' '.join(broken)} {word(30)}")]
    found = {r.doc_id: r for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, passage in enumerate(passages):
        before, after = rows[2 * i + 1][1].split(), found[2 * i + 1].text.split()
        assert found[2 * i].text == rows[2 * i][1]
        assert set(before) - set(after) <= set(passage.split())  # nothing else goes
        assert len(set(after) & set(passage.split())) < 2 * NEIGHBOURS
        assert all(rows[2 * i + 1][1][s.start:s.stop].strip() not in found[2 * i + 1].text for s in found[2 * i + 1].removed)
