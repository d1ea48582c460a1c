"""Connected components of a link table, with the work spread over links and never over whole components."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cgmspark.operators.sizing import materialize


def union(pairs, parent: dict[int, int]) -> None:
    """Join the nodes of each pair in ``parent``, whose roots are the smallest nodes joined so far."""
    for u, v in pairs:
        while (p := parent.setdefault(u, u)) != u:
            parent[u] = u = parent.setdefault(p, p)
        while (p := parent.setdefault(v, v)) != v:
            parent[v] = v = parent.setdefault(p, p)
        if u != v:
            parent[max(u, v)] = min(u, v)


def root(node: int, parent: dict[int, int]) -> int:
    while parent[node] != node:
        node = parent[node]
    return node


def _shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of each batch by one link from every node to the smallest node that it reaches there."""
    for batch in batches:
        parent: dict[int, int] = {}
        union(zip(batch["u"].tolist(), batch["v"].tolist()), parent)
        yield pd.DataFrame([(u, root(u, parent)) for u in parent], columns=["u", "v"], dtype="int64")


def _stars(links: DataFrame) -> DataFrame:
    """Tie larger neighbours of every node to the smallest node around it, then all small neighbours of a node.

    The first step meets hubs with very many links, so it joins their smallest neighbour back, which Spark can split;
    after it, the larger end of a link has few links.
    """
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    hub = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("hub"))
    large = both.join(hub, "u").where("v > u").select(F.col("v").alias("u"), F.col("hub").alias("v"))
    low = large.withColumn("hub", F.min("v").over(Window.partitionBy("u")))
    ends = F.explode(F.array("u", "v")).alias("u")
    return low.select("hub", ends).where("u != hub").select("u", F.col("hub").alias("v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links(u, v)``.

    Links are shortened within tasks first; then star steps alternate until the links no longer change, which halves
    the depth of the remaining trees or better each time. Self-links and repeated links are harmless. Nodes without a
    link to another node are not returned.
    """
    links = materialize(links.where("u != v").mapInPandas(_shorten, "u long, v long").where("u != v").distinct())
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = found
        links = materialize(_stars(links))
