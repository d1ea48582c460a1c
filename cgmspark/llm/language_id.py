"""Language identification from averaged hashed subword embeddings and a linear softmax.

Every text is a bag of hashed byte 2-, 3- and 4-grams. Their embeddings are averaged and a linear softmax gives one
probability per language, both trained by stochastic gradient descent. After training, embeddings and weights are
multiplied into one small table, so that scoring a text is a mean of table rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 16
ORDERS = (2, 3, 4)
DIM = 16
UNKNOWN = "und"
CHUNK = 1 << 20

# Letters stay, every other ASCII byte counts as a space.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def subword_ids(raw: bytes) -> np.ndarray:
    """Buckets of all byte n-grams of lower-case UTF-8, with runs of non-letters as one space."""
    b = _LETTERS[np.frombuffer(b" " + raw + b" ", np.uint8)]
    letter = b != 32
    b = b[letter | np.append(True, letter[:-1])].astype(np.uint32)
    out = []
    for n in ORDERS:
        if len(b) >= n:
            gram = np.full(len(b) - n + 1, n, np.uint32)
            for k in range(n):
                gram = gram * np.uint32(0x01000193) ^ b[k : len(b) - n + 1 + k]
            out.append((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """``table`` holds one row of scores per subword bucket, already divided by the calibration temperature."""

    languages: list[str]
    table: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        raw = text.lower().encode("utf-8", "replace")
        total, n = np.zeros(len(self.languages)), 0
        for at in range(0, len(raw), CHUNK):
            ids = subword_ids(raw[at : at + CHUNK])
            total += self.table[ids].sum(axis=0, dtype=np.float64)
            n += len(ids)
        p = _softmax(total / max(n, 1))
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _examples(texts: list[str], labels: np.ndarray, rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Each whole text and four random fragments of it, so that short texts are learned too."""
    out = []
    for text, label in zip(texts, labels):
        low = text.lower()
        cuts = [low]
        for size in rng.integers(8, 200, 4):
            at = int(rng.integers(0, max(1, len(low) - size)))
            cuts.append(low[at : at + size])
        for cut in cuts:
            ids, counts = np.unique(subword_ids(cut.encode("utf-8", "replace")), return_counts=True)
            if len(ids):
                out.append((ids, (counts / counts.sum()).astype(np.float32), int(label)))
    return out


def train(texts: list[str], langs: list[str], epochs: int = 4, rate: float = 1.0, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the texts and the temperature on the rest."""
    languages = sorted(set(langs))
    rng = np.random.default_rng(seed)
    labels = np.searchsorted(languages, langs)
    order = rng.permutation(len(texts))
    held = order[::5] if len(texts) >= 50 else order[:0]
    fit = np.setdiff1d(order, held)
    examples = _examples([texts[i] for i in fit], labels[fit], rng)
    emb = ((rng.random((1 << BITS, DIM)) - 0.5) / DIM).astype(np.float32)
    out = np.zeros((DIM, len(languages)), np.float32)
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            ids, share, label = examples[i]
            step = rate * (1 - done / steps)
            done += 1
            hidden = share @ emb[ids]
            error = _softmax(hidden @ out)
            error[label] -= 1
            back = out @ error
            out -= step * np.outer(hidden, error)
            emb[ids] -= step * share[:, None] * back * len(ids) ** 0.5
    table = emb @ out
    checks = _examples([texts[i] for i in held], labels[held], rng)
    best = 1.0
    if checks:
        z = np.array([share @ table[ids] for ids, share, _ in checks], np.float64)
        y = np.array([label for _, _, label in checks])
        grid = 2.0 ** np.arange(-4, 5, 0.5)
        loss = [-np.log(_softmax(z / t)[np.arange(len(y)), y] + 1e-12).mean() for t in grid]
        best = float(grid[int(np.argmin(loss))])
    return LanguageModel(languages, (table / best).astype(np.float32))


def fit_language_model(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Train on about ``per_language`` texts of each value of ``lang``, drawn by a hash of the row.

    Rows with a null ``lang`` or an empty text teach nothing. Without any usable row the model knows no language
    and calls every text ``und``.
    """
    rows = labelled.where("lang is not null and text != ''").select("lang", "text", F.xxhash64("doc_id", "text").alias("h"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    share = F.lit(0.0)
    for lang, n in sorted(counts.items()):
        share = F.when(F.col("lang") == lang, min(1.0, per_language / n)).otherwise(share)
    sample = rows.where(F.pmod("h", F.lit(1 << 20)) < share * (1 << 20)).limit(2 * per_language * len(counts))
    found = sorted((r["lang"], r["h"], r["text"]) for r in sample.collect())
    return train([r[2] for r in found], [r[0] for r in found])


def predict_language(model: LanguageModel, text: Column, spark) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            yield pd.DataFrame([known.predict(t) for t in texts], columns=["lang", "score"])

    # A filter on the result would otherwise run the model a second time.
    return predict.asNondeterministic()(text)


def identify_language(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The columns of ``docs`` and ``lang_pred``, ``lang_score`` and ``lang_accepted``, which replace equal names.

    A text that is null or has no letter is ``und`` with score 0. A row is accepted when its language is known and
    the calibrated probability reaches ``min_score``. Rows are neither dropped nor merged.
    """
    names = ("lang_pred", "lang_score", "lang_accepted")
    scored = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in names],
        predict_language(model, F.col("text"), docs.sparkSession).alias("lang_pred"),
    )
    return scored.withColumns(
        {
            "lang_score": F.col("lang_pred.score"),
            "lang_accepted": (F.col("lang_pred.lang") != UNKNOWN) & (F.col("lang_pred.score") >= min_score),
            "lang_pred": F.col("lang_pred.lang"),
        }
    )
