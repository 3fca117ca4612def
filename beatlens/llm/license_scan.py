"""Find licence notices in documents, with built-in functions only.

Texts are cut into overlapping windows of words, of twice to four times a
notice's length, so every notice lies within one. MinHash bands over the shingles
of a window retrieve the notices that it may contain; one row per band and many
bands make it nearly certain that a window with a whole notice meets it. Then
the share of the notice's shingles that the window really has decides.

Few documents have any notice. Before windows are made, a document must have a
word of which a match can't do without: for every notice a set of words is
chosen whose loss would cost more shingles than a match may lack. This leaves
out no match.

Odd input: NULL or empty texts and notices with fewer words than a shingle match
nothing. Repeated rows are reported each. An empty table gives no rows.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS = 64
CONTAINED = 0.8
PIECE_WORDS = 32

# Names of licences and the notices by which works declare them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "either version 3 of the License, or (at your option) any later version"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "either version 2 of the License, or (at your option) any later version"),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("LGPL", "under the terms of the GNU Library General Public License as published by the Free Software Foundation"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Released under the ISC License"),
    ("BSD", "Released under the BSD License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
)
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


@lru_cache(maxsize=1)
def all_notices() -> tuple[tuple[str, str], ...]:
    """``NOTICES``, those of the Creative Commons licences, and whole licence texts in pieces."""
    found = list(NOTICES)
    for code, name in CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            found.append((f"CC-{code}-{version}", f"Licensed under CC {code} {version}"))
            found.append((f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License"))
    for file in sorted(files("beatlens.llm").joinpath("licenses").iterdir(), key=lambda f: f.name):
        words = plain_words(file.read_text(encoding="utf-8"))
        starts = [*range(0, len(words) - PIECE_WORDS, PIECE_WORDS), max(0, len(words) - PIECE_WORDS)]
        found += [(file.name.removesuffix(".txt"), " ".join(words[i : i + PIECE_WORDS])) for i in starts]
    return tuple(dict.fromkeys(found))


def needed_words(words: list[str], contained: float = CONTAINED) -> set[str]:
    """Words of a notice of which every match has at least one."""
    total = len(words) - SHINGLE_WORDS + 1
    chosen: set[str] = set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        chosen.add(word)
        left = sum(not chosen & set(words[i : i + SHINGLE_WORDS]) for i in range(total))
        if left < contained * total:
            break
    return chosen


def window_words(n: int) -> int:
    """Width of the windows for a notice of ``n`` words. One with a single shingle needs the
    narrowest: in a wide window its shingle may be the smallest in no band."""
    return 2 * n if n == SHINGLE_WORDS else 2 << (n - 1).bit_length()


def _shingles(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1)
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, SHINGLE_WORDS), " "))))


def _bands(shingles: Column) -> Column:
    """One key per band: the smallest of the shingles' hashes with that band's seed."""
    seeds = F.sequence(F.lit(1), F.lit(BANDS))
    return F.transform(seeds, lambda b: F.struct(b.alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, b))).alias("key")))


def license_matches(docs: DataFrame, notices: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """``doc_id, license, notice, contained, start_word`` for each notice in each document:
    the best share of its shingles in one window, and where the first such window begins."""
    spark = docs.sparkSession
    split = [(n, name, text, plain_words(text)) for n, (name, text) in enumerate(all_notices() if notices is None else notices)]
    split = [(n, name, text, words, window_words(len(words))) for n, name, text, words in split if len(words) >= SHINGLE_WORDS]
    templates = spark.createDataFrame(split, "notice_no int, license string, notice string, words array<string>, width int")
    templates = templates.select("notice_no", "license", "notice", "width", _shingles(F.col("words")).alias("wanted"))
    keys = templates.select("notice_no", "width", F.explode(_bands(F.col("wanted"))).alias("b"))

    needed = F.split(F.lit(" ".join(sorted({w for _, _, _, words, _ in split for w in needed_words(words)}))), " ")
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.regexp_extract_all(F.lower(F.col("text").cast("string")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)).alias("words"))
    words = words.where(F.arrays_overlap("words", needed))
    widths = F.array(*(F.lit(w) for w in sorted({s[4] for s in split})))
    # A window begins every half width and is complete or reaches the end.
    at = words.select("doc_id", "row", "words", F.explode(widths).alias("width"))
    at = at.select("doc_id", "row", "words", "width", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.expr("width div 2"))).alias("start_word"))
    windows = at.select("doc_id", "row", "width", "start_word", F.expr("slice(words, start_word + 1, width)").alias("own")).where(F.size("own") >= SHINGLE_WORDS)
    windows = windows.select("doc_id", "row", "width", "start_word", _shingles(F.col("own")).alias("has"))
    banded = windows.select("doc_id", "row", "width", "start_word", "has", F.explode(_bands(F.col("has"))).alias("b"))

    met = banded.join(F.broadcast(keys), ["width", "b"]).join(F.broadcast(templates.drop("width")), "notice_no")
    share = F.size(F.array_intersect("wanted", "has")) / F.size("wanted")
    checked = met.select("doc_id", "row", "notice_no", "license", "notice", "start_word", share.alias("contained")).where(F.col("contained") >= CONTAINED)
    best = F.max(F.struct("contained", (-F.col("start_word")).alias("start"))).alias("best")
    found = checked.groupBy("doc_id", "row", "notice_no", "license", "notice").agg(best)
    return found.select("doc_id", "license", "notice", F.col("best.contained").alias("contained"), (-F.col("best.start")).alias("start_word"))


def run_license_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the ``documents`` table."""
    return license_matches(read_table(spark, tables_dir, "documents"))
