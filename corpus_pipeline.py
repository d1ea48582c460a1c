"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it wrote, and all but the last keep the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cgmspark.llm.decontamination import drop_contaminated
from cgmspark.llm.language_id import fit_language_model, identify_language
from cgmspark.llm.line_dedup import drop_shared_lines
from cgmspark.llm.near_dedup import drop_near_duplicates, link_near_duplicates
from cgmspark.llm.packing import pack_documents
from cgmspark.llm.queries import TOKENIZER
from cgmspark.sources.tables import read_table, scratch_dir


ROWS_PER_BATCH = 2000


def _small_batches(spark: SparkSession) -> None:
    """Send fewer texts at a time to Python workers, so that long texts take less of an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language; a missing ``lang`` is filled in."""
    _small_batches(spark)
    judged = identify_language(docs, fit_language_model(docs)).where("lang_accepted")
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share; near copies count as one, so that their texts stay whole."""
    _small_batches(spark)
    copies = link_near_duplicates(docs).where("not kept")
    return drop_shared_lines(docs, copies=copies).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    _small_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    _small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    _small_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("shared_lines", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written to the shared checkpoint folder."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
