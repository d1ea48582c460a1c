"""Near-duplicate documents: MinHash bands find candidates, sequential Bayesian checks and exact sets confirm them.

Documents with equal shingle sets are one class, found by a 128-bit digest, and only one text of each class is
compared. Classes that share a MinHash band form families. Inside a family, signatures are compared in batches: after
each batch a pair is dropped once the posterior probability that its similarity reaches the threshold falls below
the chosen miss probability. Pairs that survive are confirmed on their full shingle sets, most similar first, and
only while their documents are not linked yet, so a family of thousands of copies costs few set comparisons and gives
one link per document. Large families are split into blocks: each block is linked by itself, and then only
documents outside the family's largest component are compared with the other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cgmspark.llm.components import connected_components
from cgmspark.llm.shingles import mix, shingle_set
from cgmspark.operators.sizing import broadcast_if_small, materialize

THRESHOLD = 0.8
MISS = 1e-5
BAND_ROWS = 5
BATCH = 16
BLOCK_DOCUMENTS = 4096
STRIP = 64
BLOCK_SHINGLES = 2_000_000

_MULTIPLIERS = np.random.default_rng(5).integers(0, 2**31, 4096, np.uint32) * np.uint32(2) + np.uint32(1)
_MEMBER = "family long, part long, side int, label long, node long, sig binary, shingles binary"


def band_count(threshold: float, miss: float) -> int:
    """Bands needed for a pair at the threshold to share one with probability ``1 - miss``."""
    return math.ceil(math.log(miss) / math.log(1 - threshold**BAND_ROWS))


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values of a non-empty shingle set."""
    out = np.full(size, 2**32 - 1, np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(x), 2048):
        np.minimum(out, (_MULTIPLIERS[:size, None] * x[None, at : at + 2048]).min(axis=1), out=out)
    return out


@cache
def least_matches(threshold: float, miss: float, size: int) -> tuple[int, ...]:
    """For each number of compared values, the fewest matches that keep a pair.

    Under a uniform prior the posterior probability that the similarity is at least ``threshold`` after ``m`` matches
    in ``n`` values is the chance of at most ``m`` successes in ``n + 1`` draws at the threshold.
    """
    out = []
    for n in range(size + 1):
        total, m = 0.0, -1
        while total < miss and m < n:
            m += 1
            total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether two sorted shingle sets have at least this Jaccard similarity, in whole numbers."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    at = np.searchsorted(large, small)
    at[at == len(large)] = 0
    shared = int((large[at] == small).sum())
    return 1000 * shared >= round(1000 * threshold) * (len(a) + len(b) - shared)


def link_members(part: pd.DataFrame, threshold: float, miss: float) -> list[tuple[int, int]]:
    """Each member of one block with the smallest member that links lead to.

    Members with side 0 are compared with each other; where the block has members of side 1, each of side 0 is
    compared with each of side 1. Members that carry the same label are linked already. Rows are taken in strips, and
    pairs that earlier strips have linked are not looked at again.
    """
    sig = np.stack([np.frombuffer(s, np.uint8) for s in part["sig"]])
    sets = [np.frombuffer(s, np.uint64) for s in part["shingles"]]
    nodes, side = part["node"].to_numpy(), part["side"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    least, count = least_matches(threshold, miss, sig.shape[1]), sig.shape[1]
    rows = np.flatnonzero(side == 0)
    cols = np.flatnonzero(side == 1) if side.any() else rows
    team = pd.factorize(part["label"])[0]
    first = min(BATCH, count)
    for at in range(0, len(rows), STRIP):
        strip = rows[at : at + STRIP]
        apart = team[strip][:, None] != team[cols][None, :]
        apart &= np.minimum.outer(sizes[strip], sizes[cols]) >= (threshold - 1e-9) * np.maximum.outer(sizes[strip], sizes[cols])
        i, j = np.nonzero(apart)
        i, j = strip[i], cols[j]
        matches = np.zeros(len(i), np.int32)
        for start in range(0, count, first):
            end = min(start + first, count)
            matches += (sig[i, start:end] == sig[j, start:end]).sum(axis=1, dtype=np.int32)
            ok = matches >= least[end]
            i, j, matches = i[ok], j[ok], matches[ok]
        order = np.argsort(-matches, kind="stable")
        i, j = i[order], j[order]
        while len(i):
            x, y = i[0], j[0]
            if similar(sets[x], sets[y], threshold):
                team[team == team[y]] = team[x]
                ok = team[i] != team[j]
                i, j = i[ok], j[ok]
            else:
                i, j = i[1:], j[1:]
    smallest = pd.Series(nodes).groupby(team).transform("min")
    return list(zip(nodes.tolist(), smallest.tolist()))


def _link_blocks(members: DataFrame, threshold: float, miss: float) -> DataFrame:
    """Links of all blocks; a task reads its blocks one after another and holds one at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def done() -> pd.DataFrame:
            links = link_members(pd.concat(held, ignore_index=True), threshold, miss) if held else []
            return pd.DataFrame(links, columns=["u", "v"], dtype="int64")

        for batch in batches:
            key = batch["family"].to_numpy(), batch["part"].to_numpy()
            new = np.flatnonzero((np.diff(key[0]) != 0) | (np.diff(key[1]) != 0)) + 1
            for at, end in zip([0, *new], [*new, len(batch)]):
                if at == end:
                    continue
                piece = batch.iloc[at:end]
                if held and (held[0]["family"].iloc[0], held[0]["part"].iloc[0]) != (key[0][at], key[1][at]):
                    yield done()
                    held = []
                held.append(piece)
        yield done()

    parts = members.repartition("family", "part").sortWithinPartitions("family", "part")
    return parts.mapInPandas(run, "u long, v long")


def _sign(docs: DataFrame, bands: int) -> DataFrame:
    """Shingle count, two digest halves and band keys of each document."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("d1", pa.int64()), ("d2", pa.int64()),
                        ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(1, BAND_ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingle_set(text.as_py())
                if not len(found):
                    rows.append((doc_id, 0, 0, 0, []))
                    continue
                sig = signature(found, bands * BAND_ROWS).reshape(bands, BAND_ROWS).astype(np.uint64)
                keys = mix((mix(sig + places) * places).sum(axis=1) + np.arange(bands, dtype=np.uint64)).view(np.int64)
                d1, d2 = found.sum(), mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum()
                rows.append((doc_id, len(found), int(d1.view(np.int64)), int(d2.view(np.int64)), keys.tolist()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else
                                             [pa.array([], f.type) for f in schema], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>"
    )


def _members(docs: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """Signature and shingle set of every chosen text; ``chosen`` has its node, family, part, side and label."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                piece = batch.iloc[at : at + 256]
                sets = [shingle_set(t) for t in piece["text"]]
                out = piece.drop(columns="text")
                out["sig"] = [signature(s, size).astype(np.uint8).tobytes() for s in sets]
                out["shingles"] = [s.tobytes() for s in sets]
                yield out

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    joined = texts.join(broadcast_if_small(chosen), "node")
    return joined.select("family", "part", "side", "label", "node", "text").mapInPandas(run, _MEMBER)


def link_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    miss: float = MISS,
    block_documents: int = BLOCK_DOCUMENTS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of five-word shingles is at least
    ``threshold``; ``component_id`` is the smallest ``doc_id`` reachable over links, and ``kept`` marks that document.
    Words are separated by ASCII white space and A-Z counts as a-z. Fewer than five words are one shingle; a null,
    empty or blank text has none and stays alone. Rows without ``doc_id`` have no component and are kept. Rows that
    repeat both ``doc_id`` and text get equal results. An empty table gives an empty table.
    """
    bands = band_count(threshold, miss)
    size = bands * BAND_ROWS
    signed = materialize(_sign(docs, bands))
    named = signed.where("doc_id is not null and n_shingles > 0")
    classes = named.groupBy("d1", "d2").agg(F.min("doc_id").alias("node"))
    heads = classes.join(named.withColumnRenamed("doc_id", "node"), ["d1", "d2", "node"]).select(
        "node", "n_shingles", "bands"
    )
    keys = heads.select("node", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    shared = keys.join(hubs, "key").select(F.col("node").alias("u"), F.col("hub").alias("v"))
    families = connected_components(shared).withColumnRenamed("component", "family")

    sized = heads.select("node", "n_shingles").distinct().join(families, "node")
    blocks = sized.groupBy("family").agg(
        F.greatest(
            F.ceil(F.count(F.lit(1)) / block_documents), F.ceil(F.sum("n_shingles") / block_shingles)
        ).alias("blocks")
    )
    placed = materialize(
        sized.join(blocks, "family").withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks"))).drop("n_shingles")
    )
    inner = placed.select("node", "family", "part", F.lit(0).alias("side"), F.col("node").alias("label"))
    links = materialize(_link_blocks(_members(docs, inner, size), threshold, miss))

    found = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    split = placed.where("blocks > 1")
    if not split.isEmpty():
        large = split.select(F.col("node").alias("u"))
        inside = materialize(links.join(large, "u", "left_semi"))
        across = _link_across(docs, split, inside, size, threshold, miss, block_documents)
        joined = connected_components(inside.unionByName(across))
        found = found.join(large.withColumnRenamed("u", "node"), "node", "left_anti").unionByName(joined)
    found = found.groupBy("node").agg(F.min("component").alias("component"))
    component = (
        classes.join(found, "node", "left").select("d1", "d2", F.coalesce("component", "node").alias("component_id"))
    )
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return signed.join(component, ["d1", "d2"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce(alone, "component_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce(alone, "component_id"), F.lit(True)).alias("kept"),
    )


def _link_across(docs: DataFrame, split: DataFrame, links: DataFrame, size: int, threshold: float, miss: float, block_documents: int) -> DataFrame:
    """Links between the blocks of large families that could still join two components."""
    labels = split.join(connected_components(links), "node", "left").withColumn("label", F.coalesce("component", "node"))
    largest = (
        labels.groupBy("family", "label").count().groupBy("family").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    )
    labels = labels.join(largest, "family")
    outside = F.col("label") != F.col("main")
    few = labels.where(outside)
    parts = few.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / block_documents).alias("outer"))
    labels = labels.join(parts, "family")
    place = F.pmod(F.xxhash64("node", F.lit(1)), F.col("outer"))
    part = lambda outer: (outer * F.col("blocks") + F.col("inner")).alias("part")
    rest = labels.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("outer") - 1)).alias("o")).withColumn(
        "inner", F.col("part")
    )
    side0 = labels.where(outside).withColumn("o", place).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("inner")
    )
    pick = lambda df, side: df.select("node", "family", part(F.col("o")), F.lit(side).alias("side"), "label")
    return _link_blocks(_members(docs, pick(side0, 0).unionByName(pick(rest, 1)), size), threshold, miss)


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` without near copies: one document of each group of linked ones stays."""
    gone = link_near_duplicates(docs, threshold).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(broadcast_if_small(gone), F.col("doc_id") == F.col("_gone"), "left_anti")
