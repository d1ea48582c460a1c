"""The prefix trie of many conversations: which openings they share, and what a cache of them would save.

The trie is peeled from its deepest shared turn upwards. At each depth, the conversations that end there join the nodes
that survive from below; grouping them by their path gives the nodes of that depth with everything summed over their
subtrees, and stripping the last turn leaves the rows for the next depth. Turns that only one conversation has need no
grouping, so a long conversation costs no more steps than the longest opening it shares.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cgmspark.llm.streams import joined_sha256
from cgmspark.llm.text import digest
from cgmspark.operators.sizing import materialize
from cgmspark.sources.tables import scratch_dir

ROOT = bytes(16)
SALTS = 32
NODE_COLUMNS = ["node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]


@dataclass(frozen=True)
class Trie:
    """``nodes`` has one row per distinct opening, ``ends`` the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame

    def ends_sha256(self) -> DataFrame:
        """``node`` and ``ends_sha256``, the digest of the ids that end there, ascending and joined by commas."""
        return joined_sha256(self.ends, "node", ["conv_id"], "conv_id", ",", "ends_sha256")


def turn_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, size`` of every turn; ``node`` identifies the turn together with all turns before it."""

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, depth, node = None, 0, ROOT
        for batch in batches:
            out = []
            for conv_id, key, size in zip(batch["conv_id"].tolist(), batch["key"], batch["size"].tolist()):
                if conv_id != current:
                    current, depth, node = conv_id, 0, ROOT
                depth, node = depth + 1, hashlib.md5(node + key).digest()
                out.append((conv_id, depth, node, size))
            yield pd.DataFrame(out, columns=["conv_id", "depth", "node", "size"])

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return (
        turns.where("conv_id is not null")
        .select(F.col("conv_id").cast("long"), "turn", digest(role, text).alias("key"), F.octet_length(text).cast("long").alias("size"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "key")
        .select("conv_id", "key", "size")
        .mapInPandas(chain, "conv_id long, depth long, node binary, size long")
    )


def conversation_trie(turns: DataFrame, members: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id, turn, role, text``), with everything its nodes hold.

    ``members`` may name further conversations (``conv_id``) that have no turns; they end at the root. Turns are taken by
    ``turn``, nulls first, equal turns in a fixed order; a null role or text is empty. Each node is a distinct sequence of
    turns from the start, with ``conv_id`` (the smallest id that begins with it), ``depth``, ``parent_conv_id`` (null for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included) and
    ``saved_bytes``: over its subtree, the UTF-8 bytes of each node's last text for every conversation but one. Rows
    without a ``conv_id`` are left out, other columns are ignored, and no conversation gives no node.
    """
    spark = turns.sparkSession
    paths = materialize(turn_paths(turns))
    found = paths.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first")).where("n > 1")
    salted = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).select("node", "salt", "first")
    inside = Window.partitionBy("conv_id").orderBy("depth")
    placed = materialize(
        paths.withColumn("salt", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).cast("int"))
        .join(salted, ["node", "salt"], "left")
        .select(
            "conv_id", "depth", "node", "size", "first",
            F.lag("node", 1, ROOT).over(inside).alias("parent"),
            F.lag(F.coalesce("first", "conv_id")).over(inside).alias("parent_conv_id"),
            F.lead("depth").over(inside).isNull().alias("last"),
        )
    )
    ids = placed.select("conv_id").distinct()
    silent = ids.limit(0)
    if members is not None:
        silent = members.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(ids, "conv_id", "left_anti")
    smallest = ids.unionByName(silent).agg(F.min("conv_id")).first()[0]
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    top = F.coalesce("parent_conv_id", F.lit(smallest).cast("long")).alias("parent_conv_id")
    alone = placed.where("first is null").select(
        "node", "parent", "conv_id", "depth", top, one.alias("n_convs"),
        F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"), one.alias("n_leaves"), none.alias("saved_bytes"),
    )

    # Each conversation enters at its deepest shared turn, with one child there if it goes on alone.
    step = F.when(F.col("first").isNotNull(), F.struct("depth", "node", "parent", "size", top))
    own = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(step)).alias("path"), F.max("depth").alias("length"))
    tail = (F.col("length") > F.size("path")).cast("long")
    folder = scratch_dir(spark, "trie")
    entering = own.unionByName(silent.select("conv_id", F.array().cast(own.schema["path"].dataType).alias("path"), none.alias("length")))
    entering.select(
        F.size("path").alias("enters"), "path", "conv_id", one.alias("n_convs"), tail.alias("n_children"), tail.alias("n_leaves"), none.alias("saved_bytes")
    ).write.partitionBy("enters").parquet(f"{folder}/entering")
    entering = spark.read.parquet(f"{folder}/entering") if smallest is not None else None

    nodes, survivors = alone, None
    deepest = entering.agg(F.max("enters")).first()[0] if entering is not None else -1
    for depth in range(deepest, -1, -1):
        rows = entering.where(F.col("enters") == depth).drop("enters")
        if survivors is not None:
            rows = rows.unionByName(survivors)
        here = F.element_at("path", depth) if depth else F.lit(None).cast(own.schema["path"].dataType.elementType)
        merged = rows.groupBy(F.coalesce(here["node"], F.lit(ROOT)).alias("node")).agg(
            F.any_value("path").alias("path"),
            *[F.min("conv_id").alias("conv_id")],
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")],
        )
        merged.select(
            "node", here["parent"].alias("parent"), "conv_id", F.lit(depth).cast("long").alias("depth"),
            here["parent_conv_id"].alias("parent_conv_id"), "n_convs", "n_children",
            F.when(F.col("n_children") == 0, one).otherwise(F.col("n_leaves")).alias("n_leaves"),
            (F.col("saved_bytes") + (F.col("n_convs") - 1) * F.coalesce(here["size"], none)).alias("saved_bytes"),
            F.slice("path", 1, max(depth - 1, 0)).alias("path"),
        ).write.parquet(f"{folder}/depth-{depth}")
        level = spark.read.parquet(f"{folder}/depth-{depth}")
        nodes = nodes.unionByName(level.select(NODE_COLUMNS))
        survivors = level.select("path", "conv_id", "n_convs", one.alias("n_children"), "n_leaves", "saved_bytes")
    ends = placed.where("last").select("node", "conv_id").unionByName(silent.select(F.lit(ROOT).alias("node"), "conv_id"))
    return Trie(nodes, ends)
