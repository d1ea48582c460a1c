"""Named corpus jobs: each applies one operator to its whole table and returns the result as columns to report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cgmspark.llm.decontamination import find_benchmark_passages
from cgmspark.llm.host_reputation import host_reputations, judge_urls, url_host, url_path
from cgmspark.llm.language_id import fit_language_model, identify_language
from cgmspark.llm.license_scan import scan_licenses
from cgmspark.llm.line_dedup import drop_shared_lines
from cgmspark.llm.near_dedup import link_near_duplicates
from cgmspark.llm.packing import pack_documents
from cgmspark.llm.quality import judge_quality
from cgmspark.llm.quality_rules import check_text, language_references
from cgmspark.llm.toxicity import fit_toxicity_model, score_toxicity
from cgmspark.llm.vector_search import nearest_vectors
from cgmspark.operators.sizing import broadcast_if_small
from cgmspark.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def held_out() -> Column:
    """One document in four, by a checksum of its id, that no model of these jobs learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to, at a similarity of 0.85."""
    return link_near_duplicates(read_table(spark, sf_dir, "documents"), threshold=0.85)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses named in each document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the edits between them."""
    return find_benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with labels learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(docs.where(~held_out()), read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, threshold=0.3).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), F.col("toxic").cast("int").alias("predicted")
    )


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by rules and by its host's reputation.

    A page's url ends in the number of its document; where that document has a quality label, it is the outcome that
    the host's reputation learns from.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    numbered = pages.select(
        url_host(F.col("url")).alias("host"), F.when(number != "", number).cast("long").alias("doc_id")
    )
    labels = read_table(spark, sf_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    outcomes = numbered.join(broadcast_if_small(labels), "doc_id")
    return judge_urls(pages, host_reputations(outcomes), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses because ten or more documents share them, with a digest of what stays."""
    cleaned = drop_shared_lines(read_table(spark, sf_dir, "documents"), min_documents=10, min_chars=1)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good, and whether it is kept."""
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")
    return judge_quality(read_table(spark, sf_dir, "documents"), trusted)


def ordinary_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plain quality figures of every document, and whether its characters and words are spread as its language has them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return check_text(docs, language_references(docs)).drop("text", "lang")
