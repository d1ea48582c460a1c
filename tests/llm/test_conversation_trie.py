"""The trie equals one built by hand from all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from cgmspark.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def by_hand(conversations):
    """Node rows from every prefix of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    out = []
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[: len(m)] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        names = ",".join(str(c) for c in sorted(ends[node]))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved,
                    hashlib.sha256(names.encode()).hexdigest() if names else None))
    return sorted(out, key=str)


def rows_of(trie):
    out = trie.nodes.join(trie.ends_sha256(), "node", "left")
    assert out.select("node").distinct().count() == out.count()
    assert out.join(out.select("node", "depth").toDF("parent", "above"), "parent").where("above + 1 <> depth").count() == 0
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    return sorted((tuple(r) for r in out.select(columns).collect()), key=str)


def test_equals_all_prefixes(spark):
    rng = random.Random(3)
    # Invented turns from a tiny vocabulary, so that many conversations share openings of every length.
    talks = {c: [(rng.choice(["user", "bot"]), rng.choice(["é", "no", ""])) for _ in range(rng.choice([1, 2, 3, 4, 9]))] for c in range(40)}
    talks |= {100 + c: [("user", "hi"), ("bot", "hello")] for c in range(30)}
    talks |= {200: [("user", str(i)) for i in range(60)], 201: [("user", str(i)) for i in range(5)], 300: [], 2: []}
    rows = [(c, t, *turn) for c, turns in talks.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert rows_of(conversation_trie(spark.createDataFrame(rows, SCHEMA), ids)) == by_hand(talks)


def test_nulls_and_extra_columns(spark):
    rows = [(1, None, None, None, "x"), (1, 3, "user", "a", "x"), (2, 0, "", "", "x"), (None, 0, "user", "a", "x")]
    trie = conversation_trie(spark.createDataFrame(rows, SCHEMA + ", node string"))
    assert rows_of(trie) == by_hand({1: [("", ""), ("user", "a")], 2: [("", "")]})


def test_empty_and_single(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert rows_of(conversation_trie(empty)) == []
    assert rows_of(conversation_trie(empty, spark.createDataFrame([(7,)], "conv_id long"))) == by_hand({7: []})
    assert rows_of(conversation_trie(spark.createDataFrame([(7, 0, "user", "a")], SCHEMA))) == by_hand({7: [("user", "a")]})
