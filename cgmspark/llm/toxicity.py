"""Toxicity from a weighted finite-state grammar over clauses.

Small transducers read a clause word by word: insults and threats, the person they are aimed at, negation and reported
speech. Together they name one pattern for the clause, such as ``insult+target`` or ``insult+negated``. The insult
transducer's word stems and the weight of every pattern are learned from labelled documents; a document scores as its
heaviest clause, so a word counts only in the pattern that it stands in.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cgmspark.operators.sizing import broadcast_if_small, materialize

MAX_TRAINING_ROWS = 50_000
STEM_LENGTHS = (4, 5, 6, 8)
MIN_SHARE = 0.002
NONE = "none"
CACHED_WORDS = 200_000

# Closed word classes of the grammar in English, German, French and Spanish.
THREATS = "kill hurt destroy punish töten vernichten verletzen tuer détruire blesser matar destruir herir"
TARGETS = "you your he him she her they them du dich dein ihr euch sie tu toi vous ton elle ils tú te usted ustedes ella ellos"
NEGATIONS = "not no never none nicht kein keine nie niemals ne pas jamais aucun nunca jamás ningún"
REPORTS = "said says wrote called quoted claimed sagte schrieb nannte behauptete dit disait écrit appelé dijo escribió llamó"
CLASSES = {w: c for c, words in zip("HTNR", (THREATS, TARGETS, NEGATIONS, REPORTS)) for w in words.split()}

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[.!?;:\n]+")


def stems(word: str) -> list[str]:
    """Beginnings of a word and the whole word, marked by its end."""
    return [word[:n] for n in STEM_LENGTHS if len(word) > n] + [word + "$"]


class WordClasses(dict):
    """The class of each word: I for an insult, H for a threat, T, N and R as in CLASSES, else empty."""

    def __init__(self, insults: frozenset[str]):
        super().__init__(CLASSES)
        self.insults = insults

    def __missing__(self, word: str) -> str:
        if len(self) > CACHED_WORDS:
            self.clear()
            self.update(CLASSES)
        self[word] = found = "I" if any(s in self.insults for s in stems(word)) else CLASSES.get(word, "")
        return found


def clause_pattern(classes: list[str]) -> str:
    """Run the transducers over one clause and name what they accept.

    A negation reaches the next four words; reported speech reaches the rest of the clause; a target counts anywhere.
    """
    harm, target, negated, reported, reach, tally = "", False, False, False, 0, 0
    for c in classes:
        if c == "N":
            reach = 5
        elif c == "T":
            target = True
        elif c == "R" and not harm:
            reported = True
        elif c in ("I", "H"):
            tally += c == "I"
            harm = "insult" if c == "I" or harm == "insult" else "threat"
            negated = reach > 0
        reach -= 1
    if not harm:
        return NONE
    marks = ["+target"] * target + ["+negated"] * negated + ["+reported"] * reported
    return ("insults" if tally > 1 else harm) + "".join(marks)


class HarmfulTokens(dict):
    """Whether a space-separated token holds an insult or a threat; most texts need no more than this."""

    def __init__(self, classes: WordClasses):
        super().__init__()
        self.classes = classes

    def __missing__(self, token: str) -> bool:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[token] = found = any(self.classes[w] in ("I", "H") for w in _WORD.findall(token))
        return found


def text_patterns(text: str | None, tokens: HarmfulTokens) -> set[str]:
    """Patterns of all clauses of a whole text; texts without a harmful word have none."""
    low = (text or "").lower()
    if not any(map(tokens.__getitem__, low.split())):
        return set()
    found = {clause_pattern([tokens.classes[w] for w in _WORD.findall(clause)]) for clause in _CLAUSE.split(low)}
    return found - {NONE}


@dataclass
class ToxicityModel:
    """Learned insult stems and the probability that each pattern marks a toxic document."""

    insults: frozenset[str]
    weights: dict[str, float]

    def score(self, text: str | None, tokens: HarmfulTokens) -> float:
        harm = text_patterns(text, tokens)
        return max((self.weights.get(p, self.weights["harm"]) for p in harm), default=self.weights[NONE])


def _count(rows: DataFrame, keys_of) -> DataFrame:
    """``key``, ``toxic`` and ``n``: in how many toxic and other texts each key of ``keys_of(text)`` occurs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = Counter(), Counter()

        def flush() -> pd.DataFrame:
            out = [(k, toxic, n) for toxic in (0, 1) for k, n in seen[toxic].items()]
            for part in seen:
                part.clear()
            return pd.DataFrame(out, columns=["key", "toxic", "n"])

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic == 1)].update(keys_of((text or "").lower()))
                if len(seen[0]) + len(seen[1]) > CACHED_WORDS:
                    yield flush()
        yield flush()

    return rows.mapInPandas(run, "key string, toxic int, n long").groupBy("key", "toxic").agg(F.sum("n").alias("n"))


def _stem_counts(tokens: DataFrame) -> DataFrame:
    """Toxic and other occurrences of every word stem, from those of whole tokens."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for token, toxic, n in zip(batch["key"], batch["toxic"], batch["n"]):
                for word in _WORD.findall(token):
                    for stem in stems(word):
                        seen[stem, toxic] += n
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["key", "toxic", "n"])

    found = tokens.mapInPandas(run, "key string, toxic int, n long")
    return found.groupBy("key").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"), F.sum("n").alias("n")
    )


def _by_chance(k: int, n: int, base: float) -> float:
    """An upper bound for the chance that at least ``k`` of ``n`` draws are toxic."""
    return math.exp(min(0.0, math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(base)))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn stems and pattern weights from about ``max_rows`` labelled documents at most, drawn by a hash.

    A word stem is an insult when nine in ten of its occurrences are in toxic documents, less than one such stem in
    all is expected by chance, and it follows many different words there, so that copies of one toxic text do not
    make all its words insults. Stems must occur in a share ``MIN_SHARE`` of the toxic documents, which bounds their
    number for any corpus. Rows with a null label are not used; without toxic rows every score is 0.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = labels.count()
    if total > max_rows:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(max_rows / total * (1 << 30)))
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    rows = materialize(texts.join(broadcast_if_small(labels), "doc_id").select("text", "toxic"))
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, size = totals.get(1, 0), sum(totals.values())
    if not toxic:
        return ToxicityModel(frozenset(), {NONE: 0.0, "harm": 0.0})
    base = toxic / size
    counted = materialize(
        _stem_counts(_count(rows, lambda low: set(low.split()))).where(F.col("toxic") >= max(3, MIN_SHARE * toxic))
    )
    tried = counted.count()
    marked = {
        r["key"]: r["toxic"]
        for r in counted.where("toxic >= 0.9 * n").collect()
        if tried * _by_chance(r["toxic"], r["n"], base) < 1
    }

    def contexts(low: str) -> set[str]:
        tokens = low.split()
        beside = zip(tokens, ["", *tokens])
        return {f"{s} {b}" for t, b in beside for w in _WORD.findall(t) for s in stems(w) if s in marked}

    varied = _count(rows.where("toxic = 1"), contexts).groupBy(F.substring_index("key", " ", 1).alias("stem")).count()
    insults = frozenset(r["stem"] for r in varied.collect() if r["count"] >= max(3, marked[r["stem"]] / 4))
    harmful = HarmfulTokens(WordClasses(insults))
    table: dict[str, list[int]] = {NONE: [0, 0]}
    for r in _count(rows, lambda low: text_patterns(low, harmful) or {NONE}).collect():
        table.setdefault(r["key"], [0, 0])[r["toxic"]] += r["n"]
    harm = [sum(v[i] for k, v in table.items() if k != NONE) for i in (0, 1)]
    usual = (harm[1] + 2 * base) / (sum(harm) + 2)
    weights = {k: (v[1] + 4 * (base if k == NONE else usual)) / (sum(v) + 4) for k, v in table.items()}
    return ToxicityModel(insults, weights | {"harm": usual})


def toxicity_score(model: ToxicityModel, text: Column, spark) -> Column:
    """The probability in 0 to 1 that a whole text is toxic; null and empty texts score as texts without a match."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        tokens = HarmfulTokens(WordClasses(known.insults))
        for texts in batches:
            yield pd.Series([known.score(t, tokens) for t in texts], dtype="float64")

    # A filter on the result would otherwise run the model a second time.
    return score.asNondeterministic()(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The columns of ``docs``, then ``toxicity`` and ``toxic``, which replace equal names. No row is dropped."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("toxicity", "toxic")]
    scored = docs.select(*kept, toxicity_score(model, F.col("text"), docs.sparkSession).alias("toxicity"))
    return scored.withColumn("toxic", F.col("toxicity") >= threshold)
