"""Shared lines are dropped exactly as a plain loop over all lines does."""

from __future__ import annotations

from collections import defaultdict

from cgmspark.llm.line_dedup import drop_shared_lines

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, least):
    found = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            found[line.strip(SPACES).translate(LOWER)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (k := x.strip(SPACES).translate(LOWER)) or len(found[k]) < least]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_matches_plain_loop(spark):
    rows = [(i, f"Home | News\nbody {i}\n\n  \tÉcole A\r\nend\n") for i in range(4)]
    rows += [(10, None), (11, ""), (12, "home | news"), (13, "école a"), (14, "HOME | NEWS\x0b\n" * 300 + "tail"),
             (15, "\n".join(f"line {i}" for i in range(5000))), (1, rows[1][1]), (None, "end"), (16, " end")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in drop_shared_lines(df, 4).select("doc_id", "text", "n_lines", "n_dropped").collect()]
    assert sorted(got, key=str) == by_hand(rows, 4)


def test_other_columns_stay_and_clashes_are_replaced(spark):
    df = spark.createDataFrame([(1, "a\nb", "x", 7, "q")], "doc_id long, text string, key string, n_lines int, row string")
    out = drop_shared_lines(df, 1)
    assert out.columns == ["doc_id", "text", "key", "n_lines", "row", "n_dropped"]
    assert out.first().asDict() == {"doc_id": 1, "text": "", "key": "x", "n_lines": 2, "row": "q", "n_dropped": 2}


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
