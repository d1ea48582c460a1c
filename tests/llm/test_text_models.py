"""Language, toxicity and quality models on invented texts: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cgmspark.llm.language_id import LanguageModel, fit_language_model, identify_language
from cgmspark.llm.quality import judge_quality, log_probabilities, repetition, short_model
from cgmspark.llm.toxicity import fit_toxicity_model, score_toxicity

ODD = [(9001, None), (9002, ""), (9003, "123 -- 456"), (None, "Plain words"), (9004, "x " * 100_000)]


def sentences(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    kinds = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "en", "ung", "der"], "cc": ["é", "aux", "tion", "que"]}
    rows = [(i, lang, sentences(rng, kinds[lang], rng.randint(3, 60))) for i, lang in enumerate(list(kinds) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = fit_language_model(docs.where("doc_id % 4 != 2"))
    held = identify_language(docs.where("doc_id % 4 = 2"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97 and all(0 <= r.lang_score <= 1 for r in held)
    odd = identify_language(spark.createDataFrame(ODD, "doc_id long, text string").withColumn("lang_pred", F.lit("x")), model)
    found = {r.doc_id: (r.lang_pred, r.lang_accepted) for r in odd.collect()}
    assert [found[d] for d in (9001, 9002, 9003)] == [("und", False)] * 3 and len(found) == 5
    assert fit_language_model(docs.limit(0)).languages == []
    assert LanguageModel([], np.zeros((1 << 16, 0))).predict("words") == ("und", 0.0)


def test_toxic_words_are_learned_in_their_clauses(spark):
    """Invented texts: every fifth holds made-up insults that begin alike."""
    rng = random.Random(3)
    syllables = ["ka", "ro", "mi", "tu", "le", "so", "ni", "pa", "de", "vu"]
    rows = []
    for i in range(600):
        words = sentences(rng, syllables, 40).split()
        for _ in range(3 if i % 5 == 0 else 0):
            words.insert(rng.randrange(40), "blorg" + rng.choice(syllables))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity_model(docs.where("doc_id % 4 != 2"), docs.select("doc_id", "toxic"))
    held = score_toxicity(docs.where("doc_id % 4 = 2").withColumnRenamed("toxic", "label"), model).collect()
    assert all(r.toxic == (r.label == 1) for r in held)
    odd = score_toxicity(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == 5 and not any(r.toxic for r in odd)
    none = fit_toxicity_model(docs, docs.select("doc_id", "toxic").limit(0))
    assert {r.toxicity for r in score_toxicity(docs.limit(3), none).collect()} == {0.0}


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    letters = rng.integers(97, 101, (500, 4))
    grams, n = np.unique((letters << np.array([24, 16, 8, 0])).sum(axis=1), return_counts=True)
    triples = np.unique(grams & 0xFFFFFF)
    pairs = np.bincount(np.unique(triples) & 0xFFFF, minlength=1 << 16).reshape(256, 256)
    cut = np.array([0, 0.5, 0.75, 0.9])
    short = short_model(pairs, cut)
    assert np.allclose(short.sum(axis=1), 1)
    for context in ("abc", "zab", "zzz"):
        start = int.from_bytes(context.encode(), "big") << 8
        logs = log_probabilities(start + np.arange(256), grams, n, [cut, cut], short)
        assert np.exp(logs).sum() == pytest.approx(1)


def test_noise_has_a_high_perplexity(spark):
    rng = random.Random(5)
    good = [(i, "aa" if i % 2 else None, sentences(rng, ["ka", "ro", "mi", "tu"], 80)) for i in range(300)]
    bad = [(i, "aa", "".join(chr(rng.randint(33, 126)) for _ in range(400))) for i in range(1000, 1020)]
    odd = [(d, None, t) for d, t in ODD]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, lang string, text string").repartition(4)
    trusted = docs.where("doc_id < 200").select("doc_id")
    got = {r.doc_id: r for r in judge_quality(docs, trusted).collect()}
    assert len(got) == 325
    assert np.mean([got[i].kept for i in range(200, 300)]) > 0.9 and not any(got[i].kept for i in range(1000, 1020))
    assert got[9001].perplexity is None and not got[9001].kept and not got[9002].kept
    untrained = judge_quality(docs.limit(5), trusted.limit(0)).collect()
    assert len(untrained) == 5 and all(r.kept for r in untrained if r.perplexity)


def test_texts_that_repeat_themselves_are_not_kept(spark):
    """Invented texts: some say likely words over and over."""
    rng = random.Random(6)
    syllables = ["ka", "ro", "mi", "tu", "le", "so", "ni", "pa", "de", "vu"]
    good = [(i, "aa", sentences(rng, syllables, 60)) for i in range(150)]
    stuck = [(1000 + i, "aa", " ".join(w for w in good[i][2].split()[:4] for _ in range(20))) for i in range(10)]
    docs = spark.createDataFrame(good + stuck, "doc_id long, lang string, text string")
    got = {r.doc_id: r for r in judge_quality(docs, docs.where("doc_id < 100").select("doc_id")).collect()}
    for doc_id, _, text in good + stuck:
        words = text.split()
        again = sum(w in words[max(0, i - 10) : i] for i, w in enumerate(words)) / len(words)
        assert got[doc_id].repetition == pytest.approx(again)
    assert not any(got[d].kept for d, _, _ in stuck) and any(got[d].perplexity <= got[d].threshold for d, _, _ in stuck)
    assert np.mean([got[i].kept for i in range(100, 150)]) > 0.85
    assert [repetition(t) for t in (b"", b"one", b"one two", b"one one")] == [0, 0, 0, 0.5]
