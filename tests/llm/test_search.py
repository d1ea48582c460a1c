"""Vector search, license notices, benchmark passages and host reputations against plain computation."""

from __future__ import annotations

import random

import numpy as np

from cgmspark.llm.decontamination import ItemIndex, KeyBits, drop_contaminated, find_benchmark_passages
from cgmspark.llm.host_reputation import host_reputations, judge_urls
from cgmspark.llm.license_scan import scan_licenses
from cgmspark.llm.vector_search import nearest_vectors


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    x = (centres[rng.integers(0, 12, 2000)] + 0.4 * rng.normal(size=(2000, 16))).astype(np.float32)
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0, None] * 8), (5080, [1.0]), (None, x[0].tolist())]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors(df, df.where("vec_id % 20 = 0"), k=20).toPandas()
    x = x.astype(float)
    hits = 0
    for q, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        exact = (x * x[q]).sum(axis=1)
        assert np.allclose(part.score, exact[part.vec_id]) and q not in set(part.vec_id)
        assert list(zip(-part.score, part.vec_id)) == sorted(zip(-part.score, part.vec_id))
        exact[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(2000), -exact))[:20]) & set(part.vec_id))
    assert found.groupby("query_id").size().tolist() == [20] * 100 and hits >= 0.9 * 2000
    few = nearest_vectors(df.where("vec_id < 3"), df.where("vec_id = 0"), k=20)
    assert few.count() == 2 and nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_neighbours_are_found_among_many_parts(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(60, 24))[rng.integers(0, 60, 12_000)] + 0.6 * rng.normal(size=(12_000, 24))).round(4)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_vectors(df, df.where("vec_id % 100 = 0"), k=20, sample_rows=4000).toPandas()
    hits = 0
    for q, part in found.groupby("query_id"):
        exact = x @ x[q]
        exact[q] = -np.inf
        hits += len(set(np.argsort(-exact)[:20]) & set(part.vec_id))
    assert found.groupby("query_id").size().tolist() == [20] * 120 and hits >= 0.9 * 2400


def test_licenses_are_named(spark):
    filler = " ".join(f"w{i}" for i in range(60))
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"
    rows = [(1, f"{filler} RELEASED under\nthe (MIT) license. {filler}"), (2, filler), (3, None), (4, ""), (5, "MIT License"),
            (6, f"{filler} {mit.replace('restriction', 'limits')} {filler}"), (7, f"{filler} {mit[:60]} {filler}"),
            (8, "Licensed under CC BY-NC 4.0. " * 2), (None, "Licensed under the Apache License, Version 2.0."),
            (1, f"{filler} RELEASED under\nthe (MIT) license. {filler}")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in got} == {(1, "MIT", 60), (6, "MIT", 60), (8, "CC-BY-NC-4.0", 0), (None, "Apache-2.0", 0)}
    assert len(got) == 4


def test_licenses_of_one_family_are_told_apart(spark):
    filler = " ".join(f"w{i}" for i in range(60))
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or any later version."
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
    third = "3. Neither the name of Some Company nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    texts = {
        "GPL-2.0": gnu.format("General Public License", "2"), "GPL-3.0": gnu.format("General Public License", "3"),
        "LGPL-2.1": gnu.format("Lesser General Public License", "2.1"), "LGPL-3.0": gnu.format("Lesser General Public License", "3"),
        "AGPL-3.0": gnu.format("Affero General Public License", "3"), "BSD-2-Clause": bsd + end, "BSD-3-Clause": bsd + third + end,
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-3.0": "Licensed under CC BY 3.0.", "CC0-1.0": "Licensed under CC0 1.0 Universal.", "ISC": "Released under the ISC License.",
    }
    rows = [(i, f"{filler} {t} {filler}") for i, t in enumerate(texts.values())]
    rows.append((99, f"{filler} Released under the MIT License. Licensed under the Apache License, Version 2.0. {filler}"))
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = {(i, name, 1) for i, name in enumerate(texts)} | {(99, "MIT", 1), (99, "Apache-2.0", 1)}
    assert {(r.doc_id, r.license, r.copies) for r in got} == want and len(got) == len(want)


def test_edited_passages_are_found_and_clean_texts_left(spark):
    rng = random.Random(1)
    vocabulary = [f"word{i}" for i in range(300)] + ["the", "of"] * 40
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(words(rng.randint(15, 50)))) for i in range(40)] + [(90, None), (91, ""), (92, "...")]
    rows, want = [], set()
    for i, item in items[:40]:
        part = item.split()
        for _ in range(len(part) // 10):
            at = rng.randrange(len(part))
            part[at : at + 1] = rng.choice([[], ["changed"], [part[at], "added"]])
        rows.append((i, " ".join([*words(100), *part, *words(100)]).upper() + "!"))
        want.add((i, i))
    rows += [(100 + i, " ".join(words(300))) for i in range(40)] + [(200 + i, " ".join(items[i][1].split()[:6] + words(50))) for i in range(20)]
    rows += [(300, None), (301, ""), (302, " ".join(words(60_000)) + " " + items[0][1]), (None, "text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, benchmark).collect()}
    assert found == want | {(302, 0)}
    assert drop_contaminated(docs, benchmark).count() == len(rows) - len(found)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_hosts_are_judged_by_rules_then_reputation(spark):
    outcomes = [("bad.example.com", False)] * 60 + [("good.example.com", True)] * 60 + [("x.spam.org", False)] * 80 + [(None, True), ("a.b", None)]
    known = host_reputations(spark.createDataFrame(outcomes, "host string, good boolean"))
    urls = ["http://BAD.example.com/a?b", "https://good.example.com#x", "http://new.spam.org/", "http://sub.example.net/en/1", "http://example.net/de",
            "http://notexample.net/en/", None, "no scheme", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"net/": "block", "example.net/en/": "allow"}
    got = [tuple(r)[2:] for r in judge_urls(pages, known, rules).orderBy("page_id").collect()]
    assert got == [
        ("bad.example.com", "/a", None, "block"), ("good.example.com", "", None, "allow"), ("new.spam.org", "/", None, "block"),
        ("sub.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"),
        ("notexample.net", "/en/", "net/", "block"), ("", "", None, got[6][3]), ("", "", None, got[6][3]), ("net", "", None, got[6][3]),
    ]
    nothing = host_reputations(spark.createDataFrame([], "host string, good boolean"))
    assert {r.verdict for r in judge_urls(pages, nothing, {}).collect()} == {"allow"}


def test_sites_under_a_public_suffix_are_kept_apart(spark):
    outcomes = [("www.bad.co.uk", False)] * 80 + [(f"www.good{i}.co.uk", True) for i in range(40)]
    known = host_reputations(spark.createDataFrame(outcomes, "host string, good boolean"))
    names = {(r.level, r.name) for r in known.collect()}
    assert {("suffix", "co.uk"), ("domain", "bad.co.uk"), ("domain", "good1.co.uk")} <= names and ("domain", "co.uk") not in names
    pages = spark.createDataFrame([(1, "http://new.bad.co.uk/"), (2, "http://new.good1.co.uk/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, known, {}).orderBy("page_id").collect()] == ["block", "allow"]


def test_benchmark_index_stays_small():
    rng = np.random.default_rng(5)
    items = [" ".join(f"w{n}" for n in rng.integers(0, 5000, 60)) for _ in range(200)]
    index = ItemIndex.build(items)
    assert 0 < sum(bits.bits.nbytes for walk in index.walks for bits in walk[3]) < 2_000_000
    held = np.unique(rng.integers(0, 2**63, 1000, np.uint64))
    others = rng.integers(0, 2**63, 100_000, np.uint64) * np.uint64(2)
    assert KeyBits.of(held).may_hold(held).all() and KeyBits.of(held).may_hold(others).mean() < 0.05
