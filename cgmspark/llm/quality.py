"""Text quality by the perplexity of an interpolated modified Kneser-Ney model trained on trusted text.

The model predicts each UTF-8 byte from the three before it. Counts of all trusted documents are kept in shards by the
two middle bytes of a 4-gram: everything that a probability of order four or three needs then lies in one shard, and
no shard key can have more than 65,536 grams. Documents are gathered in blocks; each block sends its distinct 4-grams
to the shards, gets their log-probabilities back and sums them per document, so texts never meet the whole model.

A text that says the same word over and over looks likely to any such model, so the share of words that were said just
before is measured beside the perplexity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cgmspark.operators.sizing import broadcast_if_small, materialize

QUANTILE = 0.995
HELD_OUT = 5  # one trusted document in five sets the thresholds instead of training the model
BLOCK_BYTES = 16 << 20  # texts that share one request for log-probabilities
SLICE_BYTES = 1 << 20  # texts turned into 4-grams at a time
GRAMS_PER_SHARD = 4_000_000
TEXT_LEVEL = 6  # compression of the texts, which are stored once and shuffled once
WORDS_BACK = 10  # how far back a word counts as just said
_START = b"\x02\x02\x02"


def four_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 4-gram that ends at each byte of each text, in a row, and where each text begins."""
    b = np.frombuffer(b"".join([_START + t for t in texts]), np.uint8).astype(np.uint32)
    if not len(b):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    grams = (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 3)
    real = np.ones(len(grams) + 3, bool)
    for k in range(3):
        real[ends - sizes - 3 + k] = False
    return grams[real[3:]], np.cumsum(sizes) - sizes


def slices(texts: list[bytes], size: int = SLICE_BYTES) -> list[list[bytes]]:
    """The texts in order, cut into lists of about ``size`` bytes."""
    part = np.cumsum([len(t) for t in texts]) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return [texts[a:b] for a, b in zip(edges, edges[1:]) if b > a]


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram`` and ``n`` for every 4-gram of the column ``text``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [(t or "").encode("utf-8", "replace") for t in batch["text"]]
            for part in slices(held, 8 * SLICE_BYTES):
                grams, n = np.unique(four_grams(part)[0], return_counts=True)
                yield pd.DataFrame({"gram": grams.astype(np.int64), "n": n})

    return texts.select("text").mapInPandas(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(seen: dict[int, int]) -> np.ndarray:
    """The discounts of counts 0, 1, 2 and 3 or more, from how many grams have the counts 1 to 4."""
    n1, n2, n3, n4 = (seen.get(k, 0) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.99, 1.99, 2.99])


def interpolate(counts: np.ndarray, contexts: np.ndarray, size: int, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Discounted share of each gram in its context, and the weight each context leaves to the shorter gram."""
    total = np.bincount(contexts, counts, size)
    less = cut[np.minimum(counts, 3)]
    left = np.bincount(contexts, less, size)
    safe = np.maximum(total, 1)
    return (counts - less) / safe[contexts], np.where(total > 0, left / safe, 1.0)


def short_model(pairs: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Probability of each byte after each byte, from the continuation counts of byte pairs, as a 256 x 256 table."""
    singles = (pairs > 0).sum(axis=0)
    share, left = interpolate(singles, np.zeros(256, np.int64), 1, cut)
    one = share + left[0] / 256
    share, left = interpolate(pairs.ravel(), np.repeat(np.arange(256), 256), 256, cut)
    return share.reshape(256, 256) + left[:, None] * one[None, :]


def log_probabilities(wanted: np.ndarray, grams: np.ndarray, counts: np.ndarray, cuts: list, pairs: np.ndarray) -> np.ndarray:
    """Natural log-probability of the last byte of each wanted gram; ``grams`` (sorted) hold the whole shard."""

    def order(keys: np.ndarray, n: np.ndarray, want: np.ndarray, cut: np.ndarray, lower: np.ndarray) -> np.ndarray:
        contexts, of = np.unique(keys >> 8, return_inverse=True)
        share, left = interpolate(n, of, len(contexts), cut)
        at = np.minimum(np.searchsorted(keys, want), len(keys) - 1)
        within = np.minimum(np.searchsorted(contexts, want >> 8), len(contexts) - 1)
        own = np.where(keys[at] == want, share[at], 0)
        return own + np.where(contexts[within] == want >> 8, left[within], 1) * lower

    p = pairs[(wanted >> 8) & 255, wanted & 255]
    if len(grams):
        triples, preceding = np.unique(grams & 0xFFFFFF, return_counts=True)
        p = order(triples, preceding, wanted & 0xFFFFFF, cuts[1], p)
        p = order(grams, counts, wanted, cuts[0], p)
    return np.log(p)


def repetition(text: bytes) -> float:
    """Share of a text's words that equal one of the ``WORDS_BACK`` words before them; 0 without words."""
    words = np.fromiter(map(hash, text.split()), np.int64)
    again = np.zeros(len(words), bool)
    for back in range(1, min(WORDS_BACK, len(words) - 1) + 1):
        again[back:] |= words[back:] == words[:-back]
    return float(again.mean()) if len(words) else 0.0


def _gather_blocks(docs: DataFrame) -> DataFrame:
    """Compressed texts of about ``BLOCK_BYTES`` a row, with their ids and distinct 4-grams."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base, number, ids, langs, texts = TaskContext.get().partitionId() << 32, 0, [], [], []

        def block() -> pd.DataFrame:
            grams = np.unique(np.concatenate([np.unique(four_grams(part)[0]) for part in slices(texts)]))
            packed = pa.Codec("zstd", compression_level=TEXT_LEVEL).compress(b"".join(texts), asbytes=True) if any(texts) else b""
            row = (base + number, list(ids), list(langs), [len(t) for t in texts], packed, grams.tobytes())
            return pd.DataFrame([row], columns=["block", "ids", "langs", "sizes", "texts", "grams"])

        size = 0
        for batch in batches:
            for doc_id, lang, text in zip(batch["doc_id"].tolist(), batch["lang"], batch["text"]):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                langs.append(lang)
                texts.append((text or "").encode("utf-8", "replace"))
                size += len(texts[-1]) + 64
                if size >= BLOCK_BYTES:
                    yield block()
                    number, size = number + 1, 0
                    for part in (ids, langs, texts):
                        part.clear()
        if ids:
            yield block()

    schema = "block long, ids array<long>, langs array<string>, sizes array<long>, texts binary, grams binary"
    return docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInPandas(run, schema)


def document_perplexity(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` per byte and ``repetition`` of every row of ``docs``, by a model of ``trusted`` texts.

    A null or empty text has no perplexity. Without trusted text every byte is equally likely.
    """
    spark = docs.sparkSession
    counts = materialize(count_grams(trusted))
    triples = counts.groupBy(F.col("gram").bitwiseAND(0xFFFFFF).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    pairs = triples.groupBy(F.col("gram").bitwiseAND(0xFFFF).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    cuts = [
        discounts({r["n"]: r["grams"] for r in t.where("n <= 4").groupBy("n").agg(F.count(F.lit(1)).alias("grams")).collect()})
        for t in (counts, triples, pairs)
    ]
    table = np.zeros(1 << 16, np.int64)
    for r in pairs.collect():
        table[r["gram"]] = r["n"]
    short = spark.sparkContext.broadcast(short_model(table.reshape(256, 256), cuts[2]))

    blocks = materialize(_gather_blocks(docs))
    asked = blocks.agg(F.coalesce(F.sum(F.octet_length("grams") / 4), F.lit(0))).first()[0] + counts.count()
    shards = int(asked // GRAMS_PER_SHARD) + spark.sparkContext.defaultParallelism

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, raw in zip(batch["block"], batch["grams"]):
                grams = np.frombuffer(raw, np.uint32)
                shard = ((grams >> 8) & 0xFFFF) % shards
                order = np.argsort(shard, kind="stable")
                cuts_at = np.searchsorted(shard[order], np.arange(shards + 1))
                rows = [(s, block, grams[order[a:b]].tobytes()) for s, (a, b) in enumerate(zip(cuts_at, cuts_at[1:])) if b > a]
                yield pd.DataFrame(rows, columns=["shard", "block", "grams"])

    def answer(model: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
        model = model.sort_values("gram")
        grams, n = model["gram"].to_numpy(np.int64), model["n"].to_numpy(np.int64)
        found = [
            log_probabilities(np.frombuffer(raw, np.uint32).astype(np.int64), grams, n, cuts, short.value)
            for raw in requests["grams"]
        ]
        out = requests[["block", "grams"]].copy()
        out["logs"] = [f.astype(np.float32).tobytes() for f in found]
        return out

    model = counts.withColumn("shard", F.shiftright("gram", 8).bitwiseAND(0xFFFF) % shards)
    requests = blocks.select("block", "grams").mapInPandas(ask, "shard long, block long, grams binary")
    answers = (
        model.groupBy("shard").cogroup(requests.groupBy("shard")).applyInPandas(answer, "block long, grams binary, logs binary")
    )

    def score(texts: pd.DataFrame, logs: pd.DataFrame) -> pd.DataFrame:
        grams = np.frombuffer(b"".join(logs["grams"]), np.uint32)
        order = np.argsort(grams)
        grams, values = grams[order], np.frombuffer(b"".join(logs["logs"]), np.float32)[order].astype(np.float64)
        row = texts.iloc[0]
        sizes = np.array(row["sizes"], np.int64)
        raw = pa.decompress(row["texts"], int(sizes.sum()), "zstd", asbytes=True) if sizes.sum() else b""
        ends = np.cumsum(sizes)
        held = [raw[e - n : e] for e, n in zip(ends.tolist(), sizes.tolist())]
        total = []
        for part in slices(held):
            own, starts = four_grams(part)
            sums = np.append(0, np.cumsum(values[np.searchsorted(grams, own)])) if len(own) else np.zeros(1)
            total.append(sums[np.append(starts[1:], len(own))] - sums[starts])
        mean = np.concatenate(total) / np.maximum(sizes, 1)
        out = pd.DataFrame({"doc_id": pd.array(list(row["ids"]), "Int64"), "lang": list(row["langs"])})
        out["perplexity"] = np.where(sizes > 0, np.exp(-mean), np.nan)
        out["repetition"] = [repetition(t) for t in held]
        return out

    scored = (
        blocks.select("block", "ids", "langs", "sizes", "texts")
        .groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(score, "doc_id long, lang string, perplexity double, repetition double")
    )
    return scored.withColumn("perplexity", F.nanvl("perplexity", F.lit(None)))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``threshold``, ``repetition``, ``repetition_limit`` and ``kept`` for every row of ``docs``.

    ``trusted_ids`` lists the ``doc_id`` of trusted documents; one in ``HELD_OUT`` of them is kept from training. A
    document is kept when its perplexity is not above the ``quantile`` of these unseen documents in its language;
    languages without any, and a null language, take the quantile of all of them. Its repetition must not be above the
    ``quantile`` of all trusted documents either. Null and empty texts are not kept. Without trusted documents all others are.
    """
    trusted = materialize(trusted_ids.where("doc_id is not null").select(F.col("doc_id").cast("long")).distinct())
    held = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    texts = docs.select("doc_id", "text").join(broadcast_if_small(trusted.where(~held)), "doc_id", "left_semi")
    scored = materialize(document_perplexity(docs, texts))
    known = scored.join(broadcast_if_small(trusted), "doc_id", "left_semi").where("perplexity is not null")
    unseen = known.where(held)
    limit = lambda c: F.percentile_approx(c, F.lit(quantile), F.lit(10_000))
    by_lang = unseen.where("lang is not null").groupBy("lang").agg(limit("perplexity").alias("own"))
    overall = unseen.agg(limit("perplexity").alias("overall")).crossJoin(known.agg(limit("repetition").alias("repetition_limit")))
    joined = scored.join(broadcast_if_small(by_lang), "lang", "left").crossJoin(F.broadcast(overall))
    threshold = F.coalesce("own", "overall")
    ordinary = F.coalesce(F.col("perplexity") <= threshold, F.lit(True))
    varied = F.coalesce(F.col("repetition") <= F.col("repetition_limit"), F.lit(True))
    kept = F.col("perplexity").isNotNull() & ordinary & varied
    return joined.select(
        "doc_id", "lang", "perplexity", threshold.alias("threshold"), "repetition", "repetition_limit", kept.alias("kept")
    )
