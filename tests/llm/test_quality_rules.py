"""Quality figures equal a plain count, and only unusual texts are far from their language."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cgmspark.llm.quality_rules import Profile, check_text, js_distance, language_references

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    words = WORD.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i : i + 3])] > 1}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    again = sum(line in lines[:i] for i, line in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated))


# Invented texts: odd white space, scripts beyond ASCII, repeats that overlap, lines that differ in blanks only.
TEXTS = [
    None, "", " \t\r\n", "a", "a a a a", "a b c a b c a b", "x y z\nx y z\n x y z\n\n\nx y z", "é\x1fü 日本 |#| <b>&amp;</b>",
    "one two three one two\vthree\fone Two three", "word " * 3000, "#" * 500 + "\n" + "#" * 500, "\U0001f600 ok \U0001f600 ok \U0001f600",
]


def test_figures_match_a_plain_count():
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choice("abcde") for _ in range(rng.randrange(60))) for _ in range(200)]
    for text in texts:
        p = Profile.of(text)
        assert (len(p.words), p.word_chars, p.n_symbols, p.n_dup_lines, p.n_repeat_words) == by_hand(text), text


def test_distance_matches_its_definition():
    p, q = np.array([1, 3, 0, 4]), np.array([0.25, 0, 0.5, 0.25])
    def bits(x, m): return sum(a * math.log2(a / b) for a, b in zip(x, m) if a)
    share = p / 8
    middle = (share + q) / 2
    assert js_distance(p, q) == pytest.approx(math.sqrt((bits(share, middle) + bits(q, middle)) / 2))
    assert js_distance(q, q * 7) == pytest.approx(0, abs=1e-7) and js_distance(np.array([1, 0]), np.array([0, 1])) == 1


def prose(rng, common, n=160):
    """Made-up prose: a third common words, the rest new ones."""
    return " ".join(rng.choice(common) if rng.random() < 0.35 else "".join(rng.choices("aeioulmnrst", k=7)) for _ in range(n)) + "."


def test_unusual_texts_are_found_beside_many_copies(spark):
    rng = random.Random(7)
    langs = {"xa": ["the", "of", "and", "to", "in"], "xb": ["der", "und", "die", "zu", "im"]}
    rows = [(i, prose(rng, langs[lang]), lang) for i, lang in enumerate(["xa", "xb"] * 60)]
    copy = " ".join("".join(rng.choices("qwxyz", k=9)) for _ in range(200))
    rows += [(1000 + i, copy, "xa") for i in range(60)]
    rows += [(2000, " | ".join("".join(rng.choices("aeilmnrst", k=7)) for _ in range(160)), "xa"), (2001, rows[1][1], None), (2002, rows[1][1], "xa"),
             (2003, None, "xa"), (2004, "too short", None), (2005, "##$$ " * 20 + rows[0][1].upper(), "xa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = {r["doc_id"]: r for r in check_text(docs, language_references(docs)).collect()}
    assert all(out[i]["kept"] for i in range(120))
    assert out[2001]["kept"] and not out[2002]["kept"], "a text without a language is held against the nearest one"
    assert not any(out[i]["kept"] for i in (1000, 1059, 2000, 2003, 2004, 2005))
    assert out[2003]["base_failed"] and out[2003]["class_distance"] is None and not out[2000]["base_failed"]


def test_empty_tables_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert check_text(empty, language_references(empty)).count() == 0
    odd = spark.createDataFrame([(1, "w " * 60, "m", True, 5)], "doc_id long, text string, row string, kept boolean, n_words int")
    got = check_text(odd, language_references(empty)).first()
    assert (got["row"], got["n_words"], got["kept"], got["base_failed"]) == ("m", 60, False, True)
