"""Finding licence notices in texts, with DataFrame functions only.

Overlapping windows of words are hashed by MinHash over their three-word runs; a window
that shares a minimum with a notice is a candidate, and the notice is then looked for
run by run around it.  Notices of three or four words are met by their runs themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import table

#: Licence notices by SPDX identifier, as authors write them into texts: headers, one-line
#: notices, and sentences or titles of the licences themselves.  A notice that stands in
#: several licences is listed under the part of the identifier that these share.
NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License v2"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License v3"),
    ("GPL-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("LGPL-2.1", "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "names of its contributors may be used to endorse or promote products derived from this software"),
    ("MPL-1.1", "subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International"),
    ("CC-BY-SA-3.0", "Creative Commons Attribution-ShareAlike 3.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-3.0", "Creative Commons Attribution 3.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("LicenseRef-All-rights-reserved", "All rights reserved."),
]
#: Numbers and words in capitals tell licences apart: their runs must be there.
TELLING = r"\p{N}|\p{Lu}{2}"
#: Words in a window, and from one window of a text to the next.  A notice of five words
#: lies whole in some window and makes up half of its runs; one of 11 or more words
#: fills a window.
WINDOW = 8
STRIDE = 4
RUN = 3
#: One minimum each: a window half of whose runs are shared is found 1,023 times in 1,024.
BANDS = 10


def _cased(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), " ")


def _words(text: Column) -> Column:
    return _cased(F.lower(text))


def _runs(words: Column) -> Column:
    """The distinct three-word runs of an array of words."""
    return F.array_distinct(F.transform(
        F.slice(words, RUN, F.size(words)),
        lambda last, i: F.concat_ws(" ", F.get(words, i), F.get(words, i + 1), last)))


def _minima(windows: DataFrame) -> DataFrame:
    """``windows (words, start)`` with ``band``: one row for each band's minimum.

    A band orders run hashes by their distance, in bits, to a point of its own.  The
    band numbered ``BANDS`` has every run that begins before the next window does.
    """
    for i in range(WINDOW - RUN + 1):
        words = [F.get("words", F.col("start") + i + k) for k in range(RUN)]
        windows = windows.withColumn(f"_run{i}", F.when(words[-1].isNotNull(), F.xxhash64(*words)))
    runs = [F.col(f"_run{i}") for i in range(WINDOW - RUN + 1)]
    points = [(2 * k + 1 - BANDS) * ((1 << 63) // BANDS) for k in range(BANDS)]
    minima = [F.least(*[run.bitwiseXOR(F.lit(point)) for run in runs]) for point in points]
    return windows.withColumn("band", F.explode(F.array(*[
        F.struct(F.lit(min(k, BANDS)).alias("number"), low.alias("low")) for k, low in enumerate(minima + runs[:STRIDE])]))).drop(
        *[f"_run{i}" for i in range(WINDOW - RUN + 1)]).where("band.low IS NOT NULL")


def license_notices(docs: DataFrame, notices: DataFrame, least: float = 0.85) -> DataFrame:
    """``(doc_id, license, containment, at_word)`` for every licence a text names.

    ``notices (license, notice)`` is a short table of texts of three words or more; it goes
    to every task.  ``containment`` is the share of a notice's three-word runs that
    stand together in the text, ``least`` or more; ``at_word`` is about where.  Runs with
    a number or a word in capitals must all be there, so that one version of a licence is not
    taken for another.  A licence found several times, or by several notices, is reported once,
    at its best match, and a family such as ``GPL`` only where no member such as ``GPL-3.0`` is.
    Null and empty texts name none.  Rows without ``doc_id`` are reported together.
    """
    telling = F.filter(_runs(_cased(F.col("notice"))), lambda run: run.rlike(TELLING))
    known = notices.select(
        "license", _words(F.col("notice")).alias("words"),
        F.transform(telling, F.lower).alias("telling")).where(F.size("words") >= RUN)
    longest = known.agg(F.max(F.size("words"))).first()[0] or 0
    sought = _minima(known.withColumn("start", F.explode(F.sequence(
        F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)))))).where(
        (F.size("words") < 5) == (F.col("band.number") == BANDS)).select(
        "band", "license", "telling", _runs(F.col("words")).alias("sought")).distinct()
    windows = docs.select("doc_id", _words(F.col("text")).alias("words")).where(F.size("words") >= RUN).withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("words") - 1, F.lit(STRIDE))))
    around = F.slice("words", F.greatest(F.col("start") + 1 - longest, F.lit(1)), WINDOW + 2 * longest)
    found = _minima(windows).join(F.broadcast(sought), "band").select(
        "doc_id", "license", "start", "sought", "telling", around.alias("around"))
    there = F.aggregate(  # the runs around are worked out once for both
        F.array(_runs(F.col("around"))), F.lit(0.0), lambda _, runs: F.when(
            F.size(F.array_except("telling", runs)) == 0,
            F.size(F.array_intersect("sought", runs)) / F.size("sought")).otherwise(F.lit(0.0)))
    best = (
        found.select("doc_id", "license", "start", there.alias("containment"))
        .groupBy("doc_id", "license")
        .agg(F.max(F.struct("containment", (-F.col("start")).alias("back"))).alias("best"))
        .where(F.col("best.containment") >= least)
    )
    named = best.groupBy("doc_id").agg(F.collect_list(F.struct(
        "license", F.col("best.containment").alias("containment"), (-F.col("best.back")).alias("at_word"))).alias("named"))
    decided = F.filter("named", lambda one: ~F.exists(
        "named", lambda other: other["license"].startswith(F.concat(one["license"], F.lit("-")))))
    return named.select("doc_id", F.inline(decided))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document."""
    return license_notices(table(spark, folder, "documents"), spark.createDataFrame(NOTICES, "license string, notice string"))
