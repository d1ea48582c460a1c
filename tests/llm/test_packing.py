"""Packing places every token exactly once, with the ids that the tokenizer library gives."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cgmspark.llm.packing import pack_documents, pack_lengths, word_caching_tokenizer

ODD = ["a  b", " a b ", "x\ty z", "it's we'll", "a\n\nb \n c", "<|endoftext|> hi", "a<|endoftext|>b <|endoftext|>", "x <|endoftext|> <|end", "日本 語 １２", "\x1c a \x85 b　c", "a\r\n b", ".. , x", " ", "\n"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain(path):
    known = Tokenizer.from_file(path)
    return lambda text: known.encode(text or "", add_special_tokens=False).ids


def test_words_from_the_cache_give_the_same_ids(path, plain):
    for text in [*ODD, *ODD, "the same words the same, words."]:
        assert np.frombuffer(word_caching_tokenizer(path).encode(text), "<u4").tolist() == plain(text)


def test_every_token_lies_in_one_piece(spark, path, plain):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(50, None), (51, ""), (52, "word " * 3000), (52, "word " * 3000), (None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = pack_documents(df, path, size=64, with_ids=True).collect()
    fills, ids = defaultdict(list), defaultdict(int)
    for r in got:
        fills[r.sequence_id].append((r.offset, r.length))
        ids[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
    for pieces in fills.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    texts = dict(rows)
    assert ids == {d: (len(plain(t)) + 1) * (2 if d == 52 else 1) for d, t in texts.items()}
    one = sorted((r.start, r.ids) for r in got if r.doc_id == 0)
    assert [i for _, part in one for i in part] == [*plain(ODD[0]), 1]
    assert pack_documents(df.limit(0), path).count() == 0


def test_histogram_packing_wastes_little():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 2049, 20_000)
    found, counts = np.unique(lengths, return_counts=True)
    placed = pack_lengths(dict(zip(found.tolist(), counts.tolist())), 2048)
    fill = np.zeros((placed[:, 3] + placed[:, 4]).max(), int)
    for length, _, each, times, first, offset in placed.tolist():
        assert (fill[first : first + times] == offset).all()
        fill[first : first + times] += length * each
    assert fill.sum() == lengths.sum() and fill.max() <= 2048 and fill.mean() > 0.98 * 2048
