"""Near-duplicate groups equal those of a comparison of all pairs, for any block size."""

from __future__ import annotations

import random
import re

import pytest

from cgmspark.llm.components import connected_components
from cgmspark.llm.near_dedup import drop_near_duplicates, least_matches, link_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, percent):
    sets = {}
    for doc_id, text in rows:
        w = WORD.findall((text or "").translate(LOWER))
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return sorted((d, len(s), group[d], group[d] == d) for d, s in sets.items())


def corpus():
    """Invented texts: a family that drifts apart edit by edit, exact copies, and odd rows."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows, text = [], [rng.choice(words) for _ in range(120)]
    for i in range(150):
        if i % 4 == 0:
            text = [*text]
            text[rng.randrange(len(text))] = rng.choice(words)
        copy = [*text]
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append((i, " ".join(copy)))
    rows += [(i, " \t\n".join(rng.choice(words) for _ in range(60))) for i in range(200, 240)]
    rows += [(300, rows[3][1].upper()), (301, rows[3][1] + "\x0b"), (302, None), (303, ""), (304, " \n"), (305, "two words"),
             (306, "Two\twords"), (307, "École a b c d e"), (308, "école a b c d e"), (309, "x " * 200_000), (310, "x " * 9)]
    return rows


@pytest.mark.parametrize("block", [4096, 30])
def test_groups_match_all_pairs(spark, block):
    rows = corpus()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = link_near_duplicates(df, threshold=0.85, block_documents=block)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, 85)


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(5, text, "a"), (3, text, "b"), (9, "other words", "c"), (None, text, "d"), (7, None, "e"), (9, "other words", "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    assert sorted(r.component_id for r in drop_near_duplicates(df).collect()) == ["b", "c", "c", "d", "e"]
    assert drop_near_duplicates(df.limit(0)).count() == 0


def test_components_of_chains_hubs_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(7, 7), (300, 301), (301, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]} | {300: 300, 301: 300}


def test_pruning_keeps_pairs_at_the_threshold():
    least = least_matches(0.85, 1e-5, 100)
    assert least[16] < 12 and 60 < least[100] < 85
