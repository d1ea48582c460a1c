"""Tell ordinary text from tables, symbol noise and word salad by how its characters and words are distributed.

Two histograms describe a text: its character classes, and its share of the words that are common in its language. Both
are compared with the language's own distribution by Jensen-Shannon distance. Short texts scatter by chance, so each
comparison asks for a minimum length. Simple counts (repeated passages, repeated lines, symbols) come along.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cgmspark.llm.shingles import hash_long, mix
from cgmspark.llm.text import as_struct, from_struct
from cgmspark.operators.sizing import materialize

MIN_WORDS = 50
MAX_REPEATED_PCT = 50
# Fewest code points and words of a text whose histogram is compared, and the largest distance of an ordinary text.
MIN_CLASS_CHARS = 200
MAX_CLASS_DISTANCE = 0.25
MIN_COMMON_WORDS = 100
MAX_WORD_DISTANCE = 0.37

COMMON = 64
BUCKETS = 4096
SAMPLES = 16

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

# White space, small letters, capitals, digits, sentence marks, other ASCII signs, letters beyond ASCII.
CLASSES = 7
_CLASS = np.full(256, 5, np.int64)
_CLASS[_SPACE] = 0
_CLASS[97:123] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[list(b".,;:!?'\"()-")] = 4
_CLASS[128:] = 6
# Bytes that continue a character of several bytes count nowhere.
_STARTS = np.ones(256, bool)
_STARTS[128:192] = False


@dataclass
class Profile:
    """Counts of one text: words as hashes, characters by class and the plain quality figures."""

    words: np.ndarray
    classes: np.ndarray
    sample: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @classmethod
    def of(cls, text: str | None) -> Profile:
        raw = (text or "").encode("utf-8", "replace")
        counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
        words = hash_long(raw)
        lines = [line for line in raw.split(b"\n") if line.strip()]
        repeated, sample = 0, 0
        if len(words) > 2:
            runs = mix(mix(mix(words[:-2]) + words[1:-1]) + words[2:])
            sample = int(runs.min()) % SAMPLES
            _, kind, found = np.unique(runs, return_inverse=True, return_counts=True)
            if len(found) < len(runs):
                covered = np.zeros(len(words), bool)
                for shift in range(3):
                    covered[shift : len(runs) + shift] |= found[kind] > 1
                repeated = int(covered.sum())
        return cls(
            words,
            np.bincount(_CLASS, weights=counts * _STARTS, minlength=CLASSES),
            sample,
            int(counts[_STARTS & ~_SPACE].sum()),
            int(counts[_SYMBOLS].sum()),
            len(lines) - len(set(lines)),
            repeated,
        )

    @property
    def buckets(self) -> np.ndarray:
        return np.bincount((self.words % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, from 0 (equal shares) to 1 (nothing in common)."""
    p, q = p / p.sum(), q / q.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return float(np.sqrt(max(terms.sum() / 2, 0)))


def language_references(docs: DataFrame) -> DataFrame:
    """``lang``, ``kind`` ('class' or 'word'), ``bin`` and ``share``: how each language distributes characters and common words.

    All texts with a language count, each with the same weight. Words are counted in hashed buckets, of which the ``COMMON`` fullest are
    kept. Texts fall into ``SAMPLES`` samples by their smallest hashed run of three words, so that copies fall into
    few samples, and a share is the median over the samples: a text copied over and over does not bend it.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                own = Profile.of(text)
                if len(own.words):
                    both = sums.setdefault((lang, own.sample), np.zeros(CLASSES + BUCKETS))
                    both[:CLASSES] += own.classes / own.classes.sum()
                    both[CLASSES:] += own.buckets / len(own.words)
            if len(sums) > 64 * SAMPLES:
                yield from rows(sums)
                sums = {}
        yield from rows(sums)

    def rows(sums: dict[tuple[str, int], np.ndarray]) -> Iterator[pd.DataFrame]:
        for (lang, sample), both in sums.items():
            at = np.flatnonzero(both)
            yield pd.DataFrame({"lang": lang, "sample": sample, "at": at, "n": both[at]})

    counts = materialize(
        docs.where("lang is not null and text is not null")
        .select("lang", "text")
        .mapInPandas(count, "lang string, sample int, at int, n double")
        .groupBy("lang", "sample", "at")
        .agg(F.sum("n").alias("n"))
        .withColumn("kind", F.when(F.col("at") < CLASSES, "class").otherwise("word"))
    )
    totals = counts.groupBy("lang", "sample", "kind").agg(F.sum("n").alias("total"))
    samples = totals.groupBy("lang", "kind").agg(F.count(F.lit(1)).alias("samples"))
    shares = (
        counts.join(totals, ["lang", "sample", "kind"])
        .groupBy("lang", "kind", "at")
        .agg(F.array_sort(F.collect_list(F.col("n") / F.col("total"))).alias("shares"))
        .join(samples, ["lang", "kind"])
    )
    # A bin without a count in some sample has a share of zero there.
    middle = F.col("samples") - F.size("shares") <= F.floor(F.col("samples") / 2)
    place = F.floor(F.col("samples") / 2) - (F.col("samples") - F.size("shares"))
    medians = shares.where(middle).select("lang", "kind", "at", F.get("shares", F.least(place, F.size("shares") - 1).cast("int")).alias("share"))
    fullest = Window.partitionBy("lang", "kind").orderBy(F.desc("share"), "at")
    return (
        medians.withColumn("rank", F.row_number().over(fullest))
        .where((F.col("kind") == "class") | (F.col("rank") <= COMMON))
        .select("lang", "kind", F.when(F.col("kind") == "class", F.col("at")).otherwise(F.col("at") - CLASSES).alias("bin"), "share")
    )


@dataclass
class Reference:
    """One language's shares of character classes, and of its common words with all others in a last bin."""

    classes: np.ndarray
    common: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Reference:
        classes = np.zeros(CLASSES)
        for r in rows:
            if r["kind"] == "class":
                classes[r["bin"]] = r["share"]
        words = [(r["bin"], r["share"]) for r in rows if r["kind"] == "word"]
        common = np.array([b for b, _ in words], np.int64)
        shares = np.array([s for _, s in words])
        return cls(classes, common, np.append(shares, max(0.0, 1 - shares.sum())))

    def distances(self, profile: Profile, buckets: np.ndarray) -> tuple[float, float]:
        found = buckets[self.common]
        return (
            js_distance(profile.classes, self.classes),
            js_distance(np.append(found, len(profile.words) - found.sum()), self.words),
        )


def check_text(
    docs: DataFrame,
    references: DataFrame,
    max_class_distance: float = MAX_CLASS_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> DataFrame:
    """The columns of ``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``class_distance``, ``word_distance`` and ``kept``.

    Words stand between ASCII white space. ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside runs of three words that occur twice or more. A text fails the base rules with
    fewer than ``MIN_WORDS`` words or with more than ``MAX_REPEATED_PCT`` per cent of them repeated. It is kept when it
    passes them and neither distance to its language's distribution is too large. A text without a known language is
    held against the nearest one. A distance is null where the text is too short for it or no reference exists; it then
    decides nothing. Null and empty texts have no words and fail. Columns of ``docs`` with these names are replaced.
    """
    by_lang: dict[str, list] = {}
    for row in references.collect():  # a few dozen figures for each language
        by_lang.setdefault(row["lang"], []).append(row)
    shared = docs.sparkSession.sparkContext.broadcast({lang: Reference.of(rows) for lang, rows in by_lang.items()})
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance"]

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "class_distance double, word_distance double")
    def measure(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for langs, texts in batches:
            out = []
            for lang, text in zip(langs, texts):
                own = Profile.of(text)
                far = (np.nan, np.nan)
                if known and own.word_chars:
                    buckets = own.buckets
                    tried = [known[lang]] if lang in known else known.values()
                    far = min((r.distances(own, buckets) for r in tried), key=sum)
                out.append((
                    len(own.words), own.word_chars, own.n_symbols, own.n_dup_lines, own.n_repeat_words,
                    far[0] if own.word_chars >= MIN_CLASS_CHARS else None,
                    far[1] if len(own.words) >= MIN_COMMON_WORDS else None,
                ))
            yield pd.DataFrame(out, columns=names).astype({"class_distance": float, "word_distance": float})

    lang = F.col("row.lang") if "lang" in docs.columns else F.lit(None).cast("string")
    measured = as_struct(docs).withColumn("m", measure(lang, F.col("row.text")))
    figures = {n: F.col(f"m.{n}") for n in names}
    for name in names[-2:]:
        figures[name] = F.when(~F.isnan(figures[name]), figures[name])
    failed = (figures["n_words"] < MIN_WORDS) | (100 * figures["n_repeat_words"] > MAX_REPEATED_PCT * figures["n_words"])
    ordinary = (F.coalesce(figures["class_distance"], F.lit(0.0)) <= max_class_distance) & (
        F.coalesce(figures["word_distance"], F.lit(0.0)) <= max_word_distance
    )
    return from_struct(measured, docs.columns, figures | {"base_failed": failed, "kept": ~failed & ordinary})
