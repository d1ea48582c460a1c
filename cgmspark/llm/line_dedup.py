"""Drop lines that many documents share, such as menus, notices and other boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cgmspark.llm.text import ASCII_SPACES, as_struct, ascii_lower, digest, from_struct
from cgmspark.operators.sizing import broadcast_if_small, materialize

MIN_DOCUMENTS = 10
MIN_CHARS = 1
SALTS = 32


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return ascii_lower(F.trim(line, F.lit(ASCII_SPACES)))


def drop_shared_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, copies: DataFrame | None = None
) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    Lines are exploded and hashed, distinct documents are counted per hash, and the positions of lines over the
    threshold go back to their documents, which are put together again from the runs of lines between them. Only
    hashes and positions are shuffled for the counts; a line that a third of all documents share is counted by
    partial sums and finds its documents in ``SALTS`` parts.

    Returns the columns of ``docs`` with the new ``text``, then ``n_lines`` (before dropping) and ``n_dropped``,
    which replace input columns of the same name. A null or empty text is one empty line; keys shorter than
    ``min_chars`` code points are never dropped. Repeated rows of one document count once and are all cleaned
    alike. An empty table gives an empty table.

    ``copies`` may give the ``component_id`` of documents that are copies of another one; each such group then counts
    as one document, so that many copies of a text do not make its own lines shared ones.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = as_struct(docs).withColumn("doc_key", digest(F.col("row.doc_id"), F.col("row.text")))
    lines = materialize(
        rows.select("doc_key", F.col("row.doc_id").alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
        .withColumn("key", line_key(F.col("line")))
        .where(F.char_length("key") >= max(min_chars, 1))
        .select("doc_key", "doc_id", "pos", digest(F.col("key")).alias("line_hash"))
    )
    holders = lines.select("line_hash", "doc_id")
    if copies is not None:
        groups = broadcast_if_small(copies.select("doc_id", "component_id").groupBy("doc_id").agg(F.min("component_id").alias("component_id")))
        holders = holders.join(groups, "doc_id", "left").select("line_hash", F.coalesce("component_id", "doc_id").alias("doc_id"))
    shared = (
        holders.distinct()
        .groupBy("line_hash")
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") >= min_documents)
        .select("line_hash")
    )
    salts = shared.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dropped = (
        lines.withColumn("salt", F.pmod(F.xxhash64("doc_key"), F.lit(SALTS)).cast("int"))
        .join(salts, ["line_hash", "salt"])
        .groupBy("doc_key")
        .agg(F.array_sort(F.collect_set("pos")).alias("dropped"))
    )
    joined = rows.join(dropped, "doc_key", "left").withColumns(
        {"lines": F.split(text, "\n"), "dropped": F.coalesce("dropped", F.array().cast("array<int>"))}
    )
    n_lines = F.size("lines")
    starts = F.concat(F.array(F.lit(0)), F.transform("dropped", lambda p: p + 1))
    ends = F.concat(F.col("dropped"), F.array(n_lines))
    runs = F.zip_with(starts, ends, lambda a, b: F.slice(F.col("lines"), a + 1, b - a))
    kept = F.when(F.size("dropped") == 0, text).otherwise(F.array_join(F.flatten(runs), "\n"))
    return from_struct(
        joined,
        docs.columns,
        {"text": kept, "n_lines": n_lines.cast("long"), "n_dropped": F.size("dropped").cast("long")},
    )
