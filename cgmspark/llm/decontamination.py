"""Find passages of a benchmark in documents, also with changed, missing or added words.

Texts are sequences of words without punctuation and case. The random walk of Chakraborty, Goldenberg and Koucky embeds
the words from every position on, which turns edit distance into Hamming distance: at each step it writes the word it
stands on, and a random bit of that word and step decides whether it moves on, so two walks over similar passages meet
again after an edit and their outputs differ in few places. Sampling a few output places gives a bucket key; several walks
are repeated. Windows that share a key with a position of a benchmark item are lined up with the whole item and kept
when their exact edit distance is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cgmspark.llm.shingles import hash_words, mix
from cgmspark.operators.sizing import broadcast_if_small

MAX_EDITS = 0.2
REPEATS = 4
ITEMS_AT_ONCE = 20_000
TEXT_BYTES = 1 << 20
# Walk steps and sampled output places, by the fewest words of the items that use them.
WALKS = {12: (20, 5), 5: (8, 4), 1: (1, 1)}

# ASCII letters in lower case and digits stay, bytes of other scripts too; everything else is a space.
_PLAIN = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))
_BREAK = b" \x00 "
_BREAK_WORD = hash_words(b"\x00")[0]


def plain_words(texts: list[str | None]) -> np.ndarray:
    """Word hashes of all texts in a row, each text followed by one break."""
    raw = _BREAK.join([(t or "").encode("utf-8", "replace").translate(_PLAIN) for t in texts] + [b""])
    return hash_words(raw)


def walk_keys(words: np.ndarray, starts: np.ndarray, repeat: int, steps: int, places: int, known=None):
    """Starts and bucket keys of one random walk from each start.

    ``known`` tells, per sampled place, which partial keys benchmark items have; starts that leave them are given up
    there, as their full keys cannot match.
    """
    rng = np.random.default_rng([repeat, steps])
    sampled = np.sort(np.append(0, 1 + rng.choice(steps - 1, places - 1, replace=False))) if places > 1 else np.zeros(1, int)
    salts = rng.integers(1, 2**63, steps, np.uint64) | np.uint64(1)
    at, keys, partial = starts.copy(), np.zeros(len(starts), np.uint64), []
    for step in range(int(sampled[-1]) + 1):
        here = words[np.minimum(at, len(words) - 1)]
        if step in sampled:
            keys = mix(keys + here * salts[step])
            if known is not None:
                ok = known[len(partial)].may_hold(keys)
                starts, at, keys, here = starts[ok], at[ok], keys[ok], here[ok]
            partial.append(keys)
        at = at + ((here * salts[step]) >> np.uint64(63)).astype(np.int64)
    return starts, keys, partial


@dataclass
class KeyBits:
    """A set of keys as bits, 32 to 64 for each key: it holds every key and about one in fifty others."""

    bits: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyBits:
        size = max(3, (32 * len(keys)).bit_length())
        shift = np.uint64(64 - size)
        marks = np.zeros(1 << size, bool)
        marks[keys >> shift] = True
        return cls(np.packbits(marks, bitorder="little"), shift)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> self.shift
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


@dataclass
class ItemIndex:
    """Bucket keys of every position of the benchmark items, per walk."""

    words: list[np.ndarray]
    walks: list[tuple]

    @classmethod
    def build(cls, texts: list[str | None]) -> ItemIndex:
        words = [plain_words([t])[:-1] for t in texts]
        walks = []
        classes = sorted(WALKS, reverse=True)
        for least in classes:
            own = [i for i, w in enumerate(words) if len(w) and least == next(c for c in classes if len(w) >= c)]
            if not own:
                continue
            steps, places = WALKS[least]
            gap = np.ones(steps, np.uint64)
            flat = np.concatenate([np.append(words[i], gap) for i in own])
            starts = np.cumsum([0] + [len(words[i]) + steps for i in own[:-1]])
            item = np.concatenate([np.full(len(words[i]), i) for i in own])
            place = np.concatenate([np.arange(len(words[i])) for i in own])
            begin = np.concatenate([s + np.arange(len(words[i])) for s, i in zip(starts, own)])
            if places == 1:
                item, place, begin = item[place == 0], place[place == 0], begin[place == 0]
            for repeat in range(REPEATS if places > 1 else 1):
                _, keys, partial = walk_keys(flat, begin, repeat, steps, places)
                known = [KeyBits.of(np.unique(part)) for part in partial]
                order = np.argsort(keys, kind="stable")
                walks.append((repeat, steps, places, known, keys[order], item[order], place[order]))
        return cls(words, walks)

    def candidates(self, words: np.ndarray) -> set[tuple[int, int]]:
        """Item and word position where a whole item may start."""
        found = set()
        every = np.arange(len(words))
        for repeat, steps, places, known, keys, item, place in self.walks:
            starts, own, _ = walk_keys(words, every, repeat, steps, places, known)
            lo, hi = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
            hit = np.flatnonzero(hi > lo)
            for s, a, b in zip(starts[hit].tolist(), lo[hit].tolist(), hi[hit].tolist()):
                found.update(zip(item[a:b].tolist(), (s - place[a:b]).tolist()))
        return found


def edit_distance_within(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn the item into some stretch of the window, and where that stretch ends."""
    steps = np.arange(len(window) + 1)
    row = np.zeros(len(window) + 1, np.int64)
    for k, word in enumerate(item, 1):
        new = np.append(k, np.minimum(row[:-1] + (window != word), row[1:] + 1))
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


def find_items(index: ItemIndex, texts: list[str | None], max_edits: float) -> list[tuple[int, int, int, int]]:
    """Text, item, edits and last word of the best match of each item in each text."""
    words = plain_words(texts)
    breaks = np.flatnonzero(words == _BREAK_WORD)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    seen = set()
    for i, start in sorted(index.candidates(words)):
        item = index.words[i]
        slack = int(max_edits * len(item)) + 1
        text = int(np.searchsorted(breaks, start + len(item) // 2))
        if text == len(breaks) or (i, text, start // slack) in seen:
            continue
        seen.add((i, text, start // slack))
        first = int(breaks[text - 1]) + 1 if text else 0
        lo, hi = max(first, start - 2 * slack), min(int(breaks[text]), start + len(item) + 2 * slack)
        window = words[lo:hi]
        if np.isin(item, window).sum() < (1 - max_edits) * len(item):
            continue
        edits, end = edit_distance_within(item, window)
        if edits <= max_edits * len(item) and (edits, lo + end) < best.get((text, i), (len(item) + 1, 0)):
            best[text, i] = (edits, lo + end - first)
    return [(text, i, edits, end) for (text, i), (edits, end) in best.items()]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits``, ``item_words`` and ``last_word`` for every item that a document holds.

    An item is found when some stretch of the document differs from it by at most ``max_edits`` of its words, ignoring
    case and ASCII punctuation. Each pair is returned once, with its closest match; rows that repeat a document give
    repeated pairs. Null and empty texts hold nothing, and items without a word are found nowhere. The benchmark is
    taken in blocks of about ``ITEMS_AT_ONCE`` items, so that memory does not grow with it.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, edits int, item_words int, last_word long"
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(([r["item_id"] for r in own], ItemIndex.build([r["text"] for r in own])))

        def run(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            ids, index = shared.value
            for batch in batches:
                sizes = batch["text"].str.len().fillna(0).cumsum() // TEXT_BYTES
                for _, part in batch.groupby(sizes):
                    doc_ids = part["doc_id"].tolist()
                    rows = [
                        (doc_ids[text], ids[i], edits, len(index.words[i]), end)
                        for text, i, edits, end in find_items(index, part["text"].tolist(), max_edits)
                    ]
                    out = pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "item_words", "last_word"])
                    yield out.astype({"doc_id": "Int64", "item_id": "Int64"})

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaks = find_benchmark_passages(docs, benchmark, max_edits).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(broadcast_if_small(leaks), F.col("doc_id") == F.col("_leak"), "left_anti")
