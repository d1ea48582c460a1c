"""Approximate nearest neighbours with learned partitions.

A bounded sample of vectors gives a graph of nearest neighbours, which is cut into balanced parts that keep neighbours
together. A small neural classifier then learns in which parts a vector's neighbours lie. It places every vector of
the table in its most probable part and sends each query to several probable parts, as many as the sample needs for
the wanted recall; there, inner products with the original vectors decide. The first few parts give each query a floor,
the score of its last place so far, and the other parts return only rows that reach it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cgmspark.operators.sizing import materialize

SAMPLE_ROWS = 10_000
SAMPLE_ROWS_PER_PART = 40  # fewer would not describe a part
ROWS_PER_PART = 500
FIRST_VISITS = 4
GRAPH_NEIGHBOURS = 10
HIDDEN = 128
BLOCK_ROWS = 4096
TARGET_RECALL = 0.95


def nearest(x: np.ndarray, of: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` other vectors with the largest inner products, for each position in ``of``."""
    out = []
    for at in range(0, len(of), 128):
        own = of[at : at + 128]
        scores = x[own] @ x.T
        scores[np.arange(len(own)), own] = -np.inf
        out.append(np.argpartition(scores, -k, axis=1)[:, -k:].astype(np.int32))
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size.

    Halving along the main direction gives a start; then vertices move to the part that most of their neighbours are
    in, the most eager first, as long as it has room.
    """
    label = np.zeros(len(x), np.int64)
    pieces = [np.arange(len(x))]
    while len(pieces) < parts:
        own = pieces.pop(int(np.argmax([len(p) for p in pieces])))
        centred = x[own] - x[own].mean(axis=0)
        side = centred @ np.linalg.svd(centred[:: max(1, len(own) // 2000)], full_matrices=False)[2][0]
        order = own[np.argsort(side, kind="stable")]
        pieces += [order[: len(own) // 2], order[len(own) // 2 :]]
    for i, own in enumerate(pieces):
        label[own] = i
    room = int(1.15 * len(x) / parts) + 1
    both = np.concatenate([np.repeat(np.arange(len(x)), graph.shape[1]), graph.ravel()])
    other = np.concatenate([graph.ravel(), np.repeat(np.arange(len(x)), graph.shape[1])])
    for _ in range(rounds):
        near = np.zeros((len(x), parts), np.int32)
        np.add.at(near, (both, label[other]), 1)
        gain = near.max(axis=1) - near[np.arange(len(x)), label]
        wish, size = near.argmax(axis=1), np.bincount(label, minlength=parts)
        for v in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())].tolist():
            if size[wish[v]] < room:
                size[label[v]] -= 1
                size[wish[v]] += 1
                label[v] = wish[v]
    return label


@dataclass
class PartRouter:
    """A classifier with one hidden layer over unit-length vectors, and how many parts a query needs."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    probes: int = 1

    def scores(self, x: np.ndarray) -> np.ndarray:
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        return np.maximum(x @ self.w1 + self.b1, 0) @ self.w2 + self.b2


def train_router(x: np.ndarray, target: np.ndarray, epochs: int = 30, rate: float = 0.003, seed: int = 3) -> PartRouter:
    """Fit the classifier to the share of each vector's neighbours in each part, with Adam."""
    rng = np.random.default_rng(seed)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    p = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
         rng.normal(0, HIDDEN**-0.5, (HIDDEN, target.shape[1])), np.zeros(target.shape[1])]
    mean, square, step = [0 * w for w in p], [0 * w for w in p], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            step += 1
            hidden = np.maximum(x[rows] @ p[0] + p[1], 0)
            z = hidden @ p[2] + p[3]
            e = np.exp(z - z.max(axis=1, keepdims=True))
            error = (e / e.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            back = (error @ p[2].T) * (hidden > 0)
            for i, g in enumerate([x[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g * g
                p[i] = p[i] - rate * (mean[i] / (1 - 0.9**step)) / ((square[i] / (1 - 0.999**step)) ** 0.5 + 1e-8)
    return PartRouter(*p)


def fit_router(sample: np.ndarray, parts: int, k: int, target_recall: float = TARGET_RECALL) -> PartRouter:
    """Partition the sample, train the classifier, and count the parts that find the sample's own neighbours."""
    graph = nearest(sample, np.arange(len(sample)), min(GRAPH_NEIGHBOURS, len(sample) - 1))
    label = balanced_parts(sample, graph, parts)
    share = np.zeros((len(sample), parts))
    np.add.at(share, (np.repeat(np.arange(len(sample)), graph.shape[1]), label[graph].ravel()), 1 / graph.shape[1])
    learn = np.arange(len(sample)) % 10 > 0
    router = train_router(sample[learn], share[learn])
    scores = router.scores(sample)
    place = scores.argmax(axis=1)
    held = np.flatnonzero(~learn)
    wide = nearest(sample, held, min(k, len(sample) - 1))
    rank = np.argsort(np.argsort(-scores[held], axis=1), axis=1)
    needed = np.take_along_axis(rank, place[wide], axis=1)
    found = [(needed < probes).mean() for probes in range(1, parts + 1)]
    router.probes = 1 + int(np.argmax(np.array(found) >= target_recall))
    return router


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers that is not all zero, in double precision, once per id.

    Vectors of another length than the most common one cannot be compared and take no part either.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(
        ~odd & F.exists("embedding", lambda x: x != 0)
    )
    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).dropDuplicates(["vec_id"])
    usual = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1)
    return rows.join(F.broadcast(usual.select("size")), F.size("embedding") == F.col("size")).drop("size")


def _search_block(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            x, ids = np.stack(rows["embedding"]), rows["vec_id"].to_numpy()
            order = np.argsort(ids)
            x, ids = x[order], ids[order]
            for at in range(0, len(queries), 256):
                part = queries.iloc[at : at + 256]
                q, own = np.stack(part["embedding"]), part["vec_id"].to_numpy()
                scores = q @ x.T
                scores[own[:, None] == ids[None, :]] = -np.inf
                keep = min(k, len(ids))
                edge = np.maximum(-np.partition(-scores, keep - 1, axis=1)[:, keep - 1], part["floor"].to_numpy())
                for i in range(len(q)):
                    near = np.flatnonzero((scores[i] >= edge[i] - 1e-9 * (1 + abs(edge[i]))) & (scores[i] > -np.inf))
                    exact = (x[near] * q[i]).sum(axis=1)
                    best = np.argsort(-exact, kind="stable")[:k]
                    out.extend(zip([own[i]] * len(best), ids[near[best]], exact[best]))
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"}
        )

    return search


def _search_parts(asked: DataFrame, placed: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each visited block for each query of ``asked``, without rows below the query's ``floor``.

    Parts are cut into blocks of about ``BLOCK_ROWS`` rows on both sides, and every pair of blocks is a group of its own.
    """
    loads = asked.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("query_blocks"))
    counts = placed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("row_blocks"))
    grid = F.broadcast(counts.join(loads, "part"))  # one row a part, and parts are bounded by the sample
    span = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    drawn = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    left = asked.join(grid, "part").select("*", span("row_blocks").alias("r")).withColumn("q", drawn("query_blocks"))
    right = placed.join(grid, "part").select("*", span("query_blocks").alias("q")).withColumn("r", drawn("row_blocks"))
    return (
        left.select("part", "q", "r", "vec_id", "embedding", "floor")
        .groupBy("part", "q", "r")
        .cogroup(right.select("part", "q", "r", "vec_id", "embedding").groupBy("part", "q", "r"))
        .applyInPandas(_search_block(k), "query_id long, vec_id long, score double")
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, by largest inner product.

    Both tables have ``vec_id`` and ``embedding``; a query never finds the row with its own id. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, with ties to the smaller ``vec_id``. The partition is learned from about
    ``sample_rows`` vectors, drawn by a hash of their id; every usable vector is indexed. A query visits further parts
    until they hold at least ``k`` other rows. The number of parts grows with the table until each is described by only
    ``SAMPLE_ROWS_PER_PART`` rows of the sample. Parts are searched in blocks, so a part or a vector repeated many times
    is spread over tasks. Unusable vectors take no part; empty tables give no rows.
    """
    spark = vectors.sparkSession
    rows = materialize(usable_vectors(vectors))
    total = rows.count()
    share = int(min(1.0, sample_rows / max(total, 1)) * (1 << 30))
    drawn_rows = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share).toLocalIterator()
    sample = np.array([np.array(r["embedding"]) for r in drawn_rows])
    parts = min(len(sample) // SAMPLE_ROWS_PER_PART, total // ROWS_PER_PART)
    router = fit_router(sample, parts, k) if parts > 1 else None
    shared = spark.sparkContext.broadcast(router)

    @F.pandas_udf("int")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            known = shared.value
            yield pd.Series(known.scores(np.stack(x)).argmax(axis=1) if known and len(x) else np.zeros(len(x)), dtype="int32")

    placed = materialize(rows.withColumn("part", place("embedding")))
    sizes = np.zeros(max(parts, 1), np.int64)
    for r in placed.groupBy("part").count().collect():
        sizes[r["part"]] = r["count"]

    @F.pandas_udf("array<int>")
    def route(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            known = shared.value
            if not known or not len(x):
                yield pd.Series([[0]] * len(x))
                continue
            order = np.argsort(-known.scores(np.stack(x)), axis=1, kind="stable")
            enough = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1
            yield pd.Series([o[: max(n, known.probes)].astype(np.int32) for o, n in zip(order, enough)])

    visits = F.posexplode(route("embedding")).alias("visit", "part")
    asked = materialize(usable_vectors(queries).select("vec_id", "embedding", visits))
    first = asked.where(F.col("visit") < FIRST_VISITS).withColumn("floor", F.lit(float("-inf")))
    found = materialize(_ranked(_search_parts(first, placed, k), k))
    floors = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("last"))
    rest = asked.where(F.col("visit") >= FIRST_VISITS).join(floors, "vec_id", "left")
    rest = rest.withColumn("floor", F.coalesce("last", F.lit(float("-inf"))))
    both = found.select("query_id", "vec_id", "score").unionByName(_search_parts(rest, placed, k))
    return _ranked(both, k).select("query_id", "rank", "vec_id", "score")
