import random
import re

from tidemark.llm.licenses import NOTICES, license_notices


def test_planted_notices_are_found_and_no_others(spark):
    draw, rows, planted = random.Random(2), [], set()
    for i in range(400):
        words = draw.choices(["the", "license", "under", "of", "version", *(f"w{k}" for k in range(80))], k=draw.randint(0, 60))
        if i % 4:
            name, notice = draw.choice(NOTICES)
            words.insert(draw.randint(0, len(words)), f"\n{notice.upper() if i % 5 == 0 else notice}.\n")
            planted.add((i, name))
        rows.append((i, " ".join(words), "x"))
    notices = spark.createDataFrame(NOTICES, "license string, notice string")
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string, license string"), notices)
    assert {(r.doc_id, r.license) for r in found.collect()} == planted
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan


def test_odd_rows(spark):
    notices = spark.createDataFrame([("MIT", "Released under the MIT License"), ("none", None), ("short", "All rights")], "license string, notice string")
    text = "Released under the MIT License"
    docs = spark.createDataFrame([(1, None), (2, ""), (3, text), (3, text), (None, text), (4, (text + " ") * 2000), (5, "Released under the MIT")], "doc_id long, text string")
    found = license_notices(docs, notices).collect()
    assert sorted((str(r.doc_id), r.license, r.containment) for r in found) == [("3", "MIT", 1.0), ("4", "MIT", 1.0), ("None", "MIT", 1.0)]
    assert license_notices(docs.limit(0), notices).count() == 0 == license_notices(docs, notices.limit(0)).count()


def test_notices_of_three_and_four_words_are_found_wherever_they_stand(spark):
    notices = spark.createDataFrame([("reserved", "All rights reserved."), ("public", "In the public domain")], "license string, notice string")
    docs, expected = [(0, "All rights are reserved in the public library domain")], set()
    for i in range(40):
        name, notice = [("reserved", "all rights reserved"), ("public", "In the public\ndomain.")][i % 2]
        docs.append((i + 1, " ".join(["word"] * (i // 2) + [notice] + ["other"] * (i % 3))))
        expected.add((i + 1, name, 1.0))
    found = license_notices(spark.createDataFrame(docs, "doc_id long, text string"), notices).collect()
    assert {(r.doc_id, r.license, r.containment) for r in found} == expected


def test_versions_and_families_are_told_apart(spark):
    texts = {
        "licensed under the GNU General Public License, version 2": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License, or (at your option) any later version": {"GPL-2.0"},
        "under the terms of the GNU General Public License as published by the Free Software Foundation": {"GPL"},
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License": {"LGPL-3.0"},
        "Redistribution and use in source and binary forms, with or without modification, are permitted": {"BSD"},
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "neither the name of X nor the names of its contributors may be used to endorse or promote products derived "
        "from this software": {"BSD-3-Clause"},
        "subject to the Mozilla Public License, v. 1.1": set(),
        "subject to the terms of the Mozilla Public License, v. 1.1": set(),
        "Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0"},
        "Creative Commons Attribution 4.0 International License": {"CC-BY-4.0"},
        "Licensed under CC BY-NC 4.0.": {"CC-BY-NC-4.0"},
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_notices(docs, spark.createDataFrame(NOTICES, "license string, notice string")).collect()
    names = list(texts.values())
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, each in enumerate(names) for name in each}


def test_found_notices_are_those_of_a_search_at_every_word(spark):
    """Texts are made up of damaged notices; each is compared with every notice at every place."""
    draw, docs = random.Random(8), []
    plain = lambda text: re.findall(r"[^\W_]+", text.lower())
    runs = lambda words: {tuple(words[i:i + 3]) for i in range(len(words) - 2)}
    for i in range(300):
        words = [w for _ in range(draw.randint(0, 3)) for w in [*draw.choice(NOTICES)[1].split(), *["x"] * 70]]
        docs.append((i, " ".join(w for w in words if draw.random() > 0.02)))
    expected = set()
    for i, text in docs:
        words = plain(text)
        named = {
            name for name, notice in NOTICES
            if any(
                len(runs(plain(notice)) & near) >= 0.85 * len(runs(plain(notice)))
                and all(tuple(map(str.lower, run)) in near for run in runs(re.findall(r"[^\W_]+", notice)) if re.search(r"\d|[A-Z]{2}", " ".join(run)))
                for near in [runs(words[at:at + 60]) for at in range(0, len(words), 10)])}
        expected |= {(i, name) for name in named if not any(other.startswith(name + "-") for other in named)}
    notices = spark.createDataFrame(NOTICES, "license string, notice string")
    found = {(r.doc_id, r.license) for r in license_notices(spark.createDataFrame(docs, "doc_id long, text string"), notices).collect()}
    assert found <= expected and len(found) >= 0.99 * len(expected)
