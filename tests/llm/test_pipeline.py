"""The corpus pipeline on the smallest tables: each stage keeps the columns and clean documents reach the end."""

from __future__ import annotations

import corpus_pipeline


def test_stages_follow_each_other(spark, small, tmp_out):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small)
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_out}/{name}")
        docs = spark.read.parquet(f"{tmp_out}/{name}")
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    packed = corpus_pipeline.pack_sequences(spark, docs, small)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_copied_texts_reach_near_dedup_whole(spark):
    """Invented texts: 12 copies of one, 12 near copies of another, and 12 others under the same menu line."""
    body = lambda name: "\n".join(" ".join(f"{name}{i}x{k}" for k in range(12)) for i in range(12))
    texts = [body("same")] * 12 + [f"{body('near')}\nversion {i}" for i in range(12)] + [f"Home | News\n{body(f'own{i}')}" for i in range(12)]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    cleaned = corpus_pipeline.remove_shared_lines(spark, docs, "")
    want = [t.removeprefix("Home | News\n") for t in texts]
    assert [r.text for r in cleaned.orderBy("doc_id").collect()] == want
    left = corpus_pipeline.remove_near_duplicates(spark, cleaned, "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 12, *range(24, 36)]
