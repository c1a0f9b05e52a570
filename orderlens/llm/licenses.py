"""Search for license notices in documents.

Texts and templates are cut into overlapping windows of ``WINDOW`` five-word
shingles. Each of ``BANDS`` bands keeps the least hash of a window's shingles; a
window and a template meet if a band agrees. A quoted notice of ten words or more
contains a whole window of its template, which always meets. The shortest notices
have one shingle, a quarter of each window around it: they are missed with a
probability of 0.75 ** 32, about 0.0001. What met is then checked exactly: the share
of the template's shingles that stand close together in the document.

Notices of fewer than five words, such as an SPDX tag, are looked up word by word.

Bands can agree only in windows with a shingle of some template, so other windows
are passed over before hashing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = 5
WINDOW = 4
BANDS = 32

#: Usual wording of public license notices, by SPDX name.
NOTICES = [
    ("AGPL-3.0", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES})]


def shingles(text: Column) -> Column:
    """Array of hashes of the runs of five words of ``text``, in small ASCII letters and digits."""
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")
    return F.transform(F.array(words), _runs)[0]  # the lambda's argument is computed once


def _runs(hashed: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(hashed) - WORDS)
    found = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(WORDS)]))
    return F.when(F.size(hashed) >= WORDS, found).otherwise(F.array().cast("array<long>"))


def _bands(window: Column) -> Column:
    """Array of structs (band, least) of a window's shingles."""
    def band(b: Column) -> Column:
        return F.struct(b.alias("band"), F.array_min(F.transform(window, lambda s: F.xxhash64(s, b))).alias("least"))

    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), band)


def _plain(text: Column) -> Column:
    """The words of ``text`` in small letters, with one blank around each."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), F.lit(" "))


def _short_notices(docs: DataFrame, templates: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, license, notice, best) of the first place of each notice that is too short for a shingle."""
    short = templates.withColumn("words", _plain(F.col("notice"))).where((F.size(shingles(F.col("notice"))) == 0) & (F.trim("words") != ""))
    texts = docs.select(F.col(id_col).alias("id"), _plain(F.coalesce(text_col, F.lit(""))).alias("plain"))
    before = F.expr("left(plain, instr(plain, words) - 1)")
    place = F.length(before) - F.length(F.translate(before, " ", ""))
    best = F.struct(F.lit(1.0).alias("containment"), (-place).alias("place")).alias("best")
    return texts.join(F.broadcast(short), F.contains("plain", "words")).select("id", "license", "notice", best)


def notices(spark: SparkSession) -> DataFrame:
    """(license, notice) of the built-in templates."""
    return spark.createDataFrame(NOTICES, "license string, notice string")


def find_licenses(
    docs: DataFrame, templates: DataFrame, containment: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(``id_col``, ``license``, ``notice``, ``place``, ``containment``) of the notices in ``docs``.

    ``templates`` (license, notice) is a hand-made list; its shingles become part
    of the query. Each notice of a document is reported once, at the best match: the
    number of the word where its stretch begins, and the share of its shingles there.

    Case and punctuation don't count. Null and empty texts and notices match nothing.
    Very long texts are searched whole; only the stretches around a match are moved.
    Notices of fewer than five words must be there in full. Repeated rows are reported once.
    """
    known = templates.dropDuplicates(["license", "notice"]).withColumn("shingles", shingles(F.col("notice"))).where(F.size("shingles") > 0)
    cut_notices = [r[0] for r in known.select("shingles").collect()]
    seeds = sorted({s for found in cut_notices for s in found})
    reach = max(map(len, cut_notices), default=0)
    cut = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("shingles") - WINDOW + 1, F.lit(1))), lambda i: F.slice("shingles", i, WINDOW)
    )
    in_templates = (
        known.withColumn("window", F.explode(cut))
        .select("license", "notice", F.col("shingles").alias("template"), F.inline(_bands(F.col("window"))))
        .distinct()
    )

    texts = docs.select(F.col(id_col).alias("id"), shingles(F.coalesce(text_col, F.lit(""))).alias("shingles"))
    hits = F.filter(F.transform("shingles", lambda s, i: F.when(s.isin(seeds), i)), lambda i: i.isNotNull())
    met = texts.withColumn("hits", hits).where(F.size("hits") > 0)
    half = WINDOW // 2
    numbers = F.array_distinct(F.flatten(F.transform("hits", lambda i: F.array(F.floor(i / half), F.greatest(F.floor(i / half) - 1, F.lit(0))))))

    def window(number: Column) -> Column:
        """A window's start, and the stretch around it that the longest template can cover."""
        start = (number * half).cast("int")
        begin = F.greatest(start - reach, F.lit(0))
        return F.struct(start.alias("start"), begin.alias("begin"), F.slice("shingles", begin + 1, 2 * reach + WINDOW).alias("stretch"))

    windows = met.select("id", F.inline(F.transform(numbers, window)))
    banded = windows.select("id", "start", "begin", "stretch", F.inline(_bands(F.slice("stretch", F.col("start") - F.col("begin") + 1, WINDOW))))
    pairs = banded.join(F.broadcast(in_templates), ["band", "least"]).dropDuplicates(["id", "start", "license", "notice"])
    size = F.size("template")
    first = F.greatest(F.col("start") - size, F.lit(0))
    near = F.slice("stretch", first - F.col("begin") + 1, 2 * size + WINDOW)
    share = F.size(F.array_intersect("template", near)) / F.size(F.array_distinct("template"))
    place = first + F.array_min(F.filter(F.transform("template", lambda s: F.array_position(near, s)), lambda p: p > 0)).cast("int") - 1
    best = F.struct(share.alias("containment"), (-place).alias("place")).alias("best")
    matches = pairs.select("id", "license", "notice", best).union(_short_notices(docs, templates, id_col, text_col))
    found = matches.groupBy("id", "license", "notice").agg(F.max("best").alias("best")).where(F.col("best.containment") >= containment)
    return found.select(F.col("id").alias(id_col), "license", "notice", (-F.col("best.place")).alias("place"), "best.containment")
