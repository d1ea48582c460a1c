"""Device export tables: one row per exported file, one row per data line.

``export_files`` describes each exported CSV (folder, name, header line) and
``export_rows`` holds each data line's raw text under the canonical column
names, whatever the file's header called them.  Both are read as they are;
parsing and validation happen in :mod:`cgmspark.operators.ingest`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cgmspark.sources.tables import read_table


@dataclass(frozen=True)
class Exports:
    """The two export tables of one data root."""

    files: DataFrame
    rows: DataFrame


def read_exports(spark: SparkSession, root: str) -> Exports:
    """Read ``export_files`` and ``export_rows`` under ``root``."""
    return Exports(read_table(spark, root, "export_files"), read_table(spark, root, "export_rows"))
