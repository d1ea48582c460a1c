"""Pack tokenized documents into training sequences of one length with little padding.

Documents are cut into pieces no longer than a sequence. Packing works on the histogram of piece lengths alone:
lengths are placed longest first, each into the sequences with the most room, and whole groups of equally filled
sequences are updated at once. A placement therefore covers a range of ranks among the pieces of one length, and each
piece finds its sequence and offset by its rank. The histogram has at most one bin per possible length, so packing
takes the same driver memory for any number of documents.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cgmspark.operators.sizing import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
CACHED_WORDS = 150_000

# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_pair_encoder(path: str):
    """A function from text to ids for the tokenizer file ``path``.

    For byte-level BPE whose ids follow the order of its merges, ``tiktoken`` gives the ids that ``tokenizers`` gives, in
    a tenth of the time; other files are left to ``tokenizers``. Added tokens, such as an end mark, that a text spells
    out become their own ids, as there.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    model, split = described["model"], described.get("pre_tokenizer") or {}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    vocab = model.get("vocab", {})
    ids = [vocab.get("".join(m), -1) for m in merges] if model.get("type") == "BPE" else []
    plain = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
    added = described.get("added_tokens", [])
    plain = plain and not any(t.get(flag) for t in added for flag in ("single_word", "lstrip", "rstrip"))
    if plain and ids and ids[0] > 255 and ids == sorted(ids) and not described.get("normalizer"):
        import tiktoken

        # The file writes each byte as a character: printable bytes as themselves, the others from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        bytes_of = {chr(b): b for b in shown}
        bytes_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {bytes(map(bytes_of.get, t)): i for t, i in vocab.items() if i <= ids[-1]}
        marks = {t["content"]: t["id"] for t in added}
        encoder = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=marks)

        def encode(text: str) -> list[int]:
            if any(mark in text for mark in marks):
                return encoder.encode(text, allowed_special="all")
            return encoder.encode_ordinary(text)

        return encode
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


class WordCachingTokenizer:
    """Token ids of whole texts, remembering the ids of words seen before.

    Byte-level BPE never merges over a single space between two words, so a text's ids are those of its words in a
    row. Where white space is doubled or mixed, the whole text is encoded at once.
    """

    def __init__(self, path: str):
        self.encode_text = byte_pair_encoder(path)
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self.encode_text(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as unsigned little-endian 32-bit numbers."""
        first, *words = text.split(" ")
        if not words or not first or first[-1].isspace():
            return self._ids(text)
        found = list(map(self.words.get, words))
        if None in found:
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            for at, word in enumerate(words):
                if found[at] is None:
                    if not word or word[0].isspace() or word[-1].isspace():
                        return self._ids(text)
                    found[at] = self.words[word] = self.words.get(word) or self._ids(" " + word)
        return self._ids(first) + b"".join(found)


@cache
def word_caching_tokenizer(path: str) -> WordCachingTokenizer:
    """One tokenizer per worker process, which keeps its words from task to task."""
    return WordCachingTokenizer(path)


def pack_lengths(histogram: dict[int, int], size: int) -> np.ndarray:
    """Shortest-pack-first packing of a length histogram.

    Returns placements, one row each: length, first rank, pieces a sequence, sequences, first sequence, offset. The
    pieces of this length from that rank on fill the sequences one after another.
    """
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
    placed, opened = [], 0
    for length in range(size, 0, -1):
        left, rank, room = histogram.get(length, 0), 0, size
        while left:
            while room >= length and not rooms[room]:
                room -= 1
            if room >= length:
                first, count = rooms[room].pop()
                below = next((r for r in range(room - 1, length - 1, -1) if rooms[r]), 0)
                each = min(max(1, (room - below) // length), room // length, left)
                taken = min(count, left // each)
                if taken < count:
                    rooms[room].append((first + taken, count - taken))
                free = room
            else:
                each = min(size // length, left)
                first, taken, free = opened, left // each, size
                opened += taken
            placed.append((length, rank, each, taken, first, size - free))
            rooms[free - each * length].append((first, taken))
            left -= each * taken
            rank += each * taken
            room = max(room, free - each * length)
    return np.array(placed, np.int64).reshape(-1, 6)


def tokenize_pieces(docs: DataFrame, tokenizer: str, size: int, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``size`` tokens of every document, numbered by length within each task."""
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, place long"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_caching_tokenizer(tokenizer)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        task = TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = (words.encode(text) if text else b"") + end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at : at + 4 * size]
                    n = len(piece) // 4
                    row = (doc_id, at // 4, n, zlib.crc32(piece), len(ids) // 4, task, seen[n])
                    rows.append((*row, np.frombuffer(piece, "<u4").astype(np.int32)) if with_ids else row)
                    seen[n] += 1
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")] + ["ids"] * with_ids)
            yield out.astype({"doc_id": "Int64"})

    chosen = docs.select(F.col("doc_id").cast("long"), "text")
    return chosen.mapInPandas(run, schema + ", ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Place every token of every document in a sequence of at most ``size`` tokens.

    Each document is its byte-level BPE ids and one end token; null and empty texts are the end token alone. Returns
    one row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, gapless from 0; ``with_ids`` adds the ids
    themselves. ``tokenizer`` is the path of a ``tokenizers`` file that every executor can read. Rows that repeat a
    ``doc_id`` are packed like other documents; a null ``doc_id`` stays null. An empty table gives an empty table.
    """
    pieces = materialize(tokenize_pieces(docs, tokenizer, size, with_ids))
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("pieces"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("task", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("base"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    placed = pack_lengths(histogram, size)
    shared = docs.sparkSession.sparkContext.broadcast(placed[np.lexsort((placed[:, 1], placed[:, 0]))])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table, n, r = shared.value, length.to_numpy(), rank.to_numpy()
        span = int(table[:, 1].max(initial=0) + r.max(initial=0) + 1)
        row = table[np.searchsorted(table[:, 0] * span + table[:, 1], n * span + r, side="right") - 1]
        at = r - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 4] + at // row[:, 2], "offset": row[:, 5] + at % row[:, 2] * n})

    ranked = pieces.join(bases, ["task", "length"]).withColumn("at", place("length", F.col("base") + F.col("place")))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "at.sequence_id", "at.offset"]
    return ranked.select(*columns, *["ids"] * with_ids)
