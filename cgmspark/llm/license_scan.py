"""Find license notices in documents with MinHash bands over overlapping text windows.

Notices and documents are sequences of words without case and punctuation, and of hashed five-word shingles. Every
notice is indexed by all its windows of one size, which fits its length; documents are cut into windows of the same
sizes that overlap by half. A full copy of a notice then always holds a document window that equals an indexed one,
and a window at a similarity of 0.8 shares one of the bands with a probability over 0.999. Retrieved notices are
confirmed by the exact share of their shingles that the document holds at that place. Licenses of one family differ by
a word or two, so of notices that cover the same place only the one with the most shingles there counts.

A window can only share a minimum with a notice if it holds a shingle of a notice, so bands are computed for those
windows alone. Everything runs in Spark SQL expressions, and only matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cgmspark.llm.text import digest
from cgmspark.operators.sizing import materialize

MIN_CONTAINMENT = 0.8
WORDS = 5
WINDOWS = (16, 8, 4, 2, 1)
BANDS = 8
ROWS = 2

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: {0} Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. {1} Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_ENDORSE = (
    "{2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_AS_IS = "This software is provided by the copyright holders and contributors"
_GNU = [
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]
_CC = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}

# Common notices, by SPDX license identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    *[(name, f"This work is licensed under the GNU {title}, version {version}.") for name, title, version in _GNU],
    *[(name, f"you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free "
             f"Software Foundation, either version {version} of the License") for name, title, version in _GNU],
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    *[("BSD-2-Clause", (_BSD + _AS_IS).format(*marks)) for marks in ("123", "***")],
    *[("BSD-3-Clause", (_BSD + _ENDORSE + _AS_IS).format(*marks)) for marks in ("123", "***")],
    *[(f"BSD-{n}-Clause", f"{verb} under the BSD {n}-Clause License.") for n in "23" for verb in ("Released", "Licensed")],
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    *[("ISC", f"{verb} under the ISC License.") for verb in ("Released", "Licensed")],
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted. The software is provided as is and the author disclaims all warranties"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright and related and neighboring "
                "rights to this work to the public domain worldwide"),
    *[(f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.") for kind in _CC for version in _CC_VERSIONS],
    *[(f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {title} {version} {scope} License.")
      for kind, title in _CC.items() for version, scope in _CC_VERSIONS.items()],
]


def plain_words(text: Column) -> Column:
    """Words in lower case, split at everything that is neither an ASCII letter or digit nor outside ASCII."""
    return F.split(F.lower(text), "[^a-z0-9\\u0080-\\uffff]+")


def shingle_at(words: Column, at: Column) -> Column:
    """Hash of the five words from position ``at`` on."""
    return F.xxhash64(*[words.getItem(at + k) for k in range(WORDS)])


def shingles_from(words: Column, start: Column, count: Column) -> Column:
    return F.transform(F.sequence(start, start + count - 1), lambda at: shingle_at(words, at))


def band_keys(shingles: Column) -> Column:
    """One key for each band of MinHash values of a window's shingles."""
    low = [F.array_min(F.transform(shingles, lambda h, k=k: F.xxhash64(h, F.lit(k)))) for k in range(BANDS * ROWS)]
    return F.array(*[F.xxhash64(F.lit(b), *low[b * ROWS : (b + 1) * ROWS]) for b in range(BANDS)])


def _notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``license``, ``shingles``, their number ``length`` and the window ``size`` of each notice of five words or more."""
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice")) for name, text in notices])
    table = spark.range(1).select(F.explode(rows).alias("n")).select("n.license", F.array_remove(plain_words(F.col("n.notice")), "").alias("words"))
    length = F.size("words") - (WORDS - 1)
    size = F.lit(1)
    for window in sorted(WINDOWS):
        size = F.when(length >= window + max(1, window // 2) - 1, window).otherwise(size)
    table = table.where(length > 0).select("license", length.alias("length"), size.alias("size"), "words")
    return table.select(
        "license", "length", "size", F.col("words").alias("notice_words"),
        shingles_from(F.col("words"), F.lit(0), F.col("length")).alias("notice_shingles"),
    )


def _best_at_each_place(matches: DataFrame, reach: int) -> DataFrame:
    """Drop matches that share over half of the shorter one's words with a better match.

    Matches meet only within stretches of ``reach`` words, so the work grows with the length of a document.
    """
    stretch = F.floor(F.col("place") / reach)
    better = matches.select(
        F.col("doc_key").alias("_key"), F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("_stretch"),
        *[F.col(c).alias(f"_{c}") for c in ("license", "containment", "place", "words", "held")],
    )
    rank = lambda p: F.struct(F.col(f"{p}held"), F.col(f"{p}containment"), -F.col(f"{p}place"), F.col(f"{p}license"))
    common = F.least(F.col("place") + F.col("words"), F.col("_place") + F.col("_words")) - F.greatest("place", "_place")
    return matches.join(
        better,
        (F.col("doc_key") == F.col("_key")) & (stretch == F.col("_stretch")) & (rank("_") > rank(""))
        & (2 * common > F.least("words", "_words")),
        "left_anti",
    )


def scan_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] | None = None, min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """``doc_id``, ``license``, ``containment``, ``first_word`` and ``copies`` for every license named in a document.

    ``notices`` is a short list of license names and texts of at least five words; the common ones are built in. A
    notice counts when at least ``min_containment`` of its shingles stand together in the document and no other notice
    fits better at that place. Each document and
    license gives one row with its best match, the earliest on ties; ``copies`` counts the places. Null and short
    texts give none, rows that repeat a document give one, and a null ``doc_id`` stays null.
    """
    table = _notice_table(docs.sparkSession, notices or NOTICES)
    reach = int(table.agg(F.coalesce(F.max("length"), F.lit(1))).first()[0]) + max(WINDOWS)
    known = table.select(F.explode("notice_shingles").alias("shingle")).distinct()
    words = F.col("words")
    texts = docs.select("doc_id", digest(F.col("doc_id"), F.col("text")).alias("doc_key"), plain_words(F.col("text")).alias("words"))
    hits = (
        texts.where(F.size("words") >= WORDS)
        .select("*", F.explode(F.sequence(F.lit(0), F.size("words") - WORDS)).alias("at"))
        .withColumn("shingle", shingle_at(words, F.col("at")))
        .join(F.broadcast(known), "shingle", "left_semi")
    )
    begin = F.greatest(F.lit(0), F.col("at") - reach)
    hits = hits.select(
        "doc_id", "doc_key", "at", begin.alias("begin"), F.slice(words, begin + 1, F.lit(2 * reach + WORDS)).alias("near"),
        (F.size("words") - WORDS).alias("last"),
    )
    sizes = F.broadcast(table.select("size").distinct())
    step = F.greatest(F.lit(1), F.floor(F.col("size") / 2).cast("int"))
    aligned = F.floor(F.col("at") / step).cast("int") * step
    windows = (
        hits.join(sizes)
        .select("*", F.explode(F.array_distinct(F.array(aligned, aligned - step))).alias("start"))
        .where("start >= 0 and start <= at and at < start + size and start + size - 1 <= last")
    )
    indexed = table.select("*", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size"))).alias("offset")).select(
        "license", "length", "size", "offset", "notice_shingles",
        F.explode(band_keys(F.slice("notice_shingles", F.col("offset") + 1, F.col("size")))).alias("band"),
    )
    keys = band_keys(shingles_from(F.col("near"), F.col("start") - F.col("begin"), F.col("size")))
    found = windows.withColumn("band", F.explode(keys)).join(F.broadcast(indexed), ["size", "band"])
    slack = F.ceil(F.col("length") * (1 - min_containment)).cast("int")
    first = F.greatest(F.col("begin"), F.col("start") - F.col("offset") - slack)
    until = F.least(F.col("last"), F.col("start") - F.col("offset") + F.col("length") - 1 + slack, F.col("begin") + F.size("near") - WORDS)
    there = shingles_from(F.col("near"), first - F.col("begin"), until - first + 1)
    distinct = F.array_distinct("notice_shingles")
    share = F.size(F.array_intersect(distinct, there)) / F.size(distinct)
    place = F.greatest(F.lit(0), F.col("start") - F.col("offset"))
    matches = found.select(
        "doc_id", "doc_key", "license", share.alias("containment"), place.alias("place"),
        (F.col("length") + (WORDS - 1)).alias("words"), (share * F.size(distinct)).alias("held"),
    ).where(F.col("containment") >= min_containment)
    matches = _best_at_each_place(materialize(matches.distinct()), reach)
    best = matches.groupBy("doc_key", "license").agg(
        F.first("doc_id").alias("doc_id"),
        F.max("containment").alias("containment"),
        F.min_by("place", F.struct(-F.col("containment"), "place")).alias("first_word"),
        F.count_distinct("place").alias("copies"),
    )
    return best.select("doc_id", "license", "containment", "first_word", "copies")
