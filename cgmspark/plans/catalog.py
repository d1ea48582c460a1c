"""Session-level catalog of the tables every job starts from.

Downstream jobs read the readings table ``R`` rather than re-parsing exports.
``readings(spark, root)`` builds R from the export tables under ``root`` once
per session and persists it, the way a data team publishes the ingest output
once and lets every report read it.
"""

from __future__ import annotations

import threading

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cgmspark.operators.ingest import build_readings
from cgmspark.operators.sizing import materialize
from cgmspark.sources.exports import read_exports
from cgmspark.sources.tables import read_table

_lock = threading.Lock()
_cache: dict[tuple[str, str, str], DataFrame] = {}


def _key(spark: SparkSession, root: str, name: str) -> tuple[str, str, str]:
    return (spark.sparkContext.applicationId, root, name)


def cached(spark: SparkSession, root: str, name: str, build, fixed: bool = False) -> DataFrame:
    """Return the session's materialised table ``name`` for ``root``, building it once.

    ``fixed`` says that the built plan gives the same rows whenever a part of it is
    computed again, so it is persisted lazily instead of written.
    """
    key = _key(spark, root, name)
    with _lock:
        hit = _cache.get(key)
    if hit is not None:
        return hit
    df = build().persist(StorageLevel.MEMORY_AND_DISK) if fixed else materialize(build())
    with _lock:
        _cache.setdefault(key, df)
        return _cache[key]


_objects: dict[tuple[str, str, str], object] = {}


def memo(spark: SparkSession, root: str, name: str, build):
    """Return a session-level Python object (a fitted model and its outputs) for ``root``, built once."""
    key = _key(spark, root, name)
    with _lock:
        if key in _objects:
            return _objects[key]
    value = build()
    with _lock:
        return _objects.setdefault(key, value)


def readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings table built from the export tables under ``root``."""

    def build() -> DataFrame:
        ex = read_exports(spark, root)
        return build_readings(ex.files, ex.rows)

    return cached(spark, root, "readings", build, fixed=True)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A plain input table under ``root`` (scenarios, questions, sensor_feed, ...)."""
    return read_table(spark, root, name)


def clear(spark: SparkSession | None = None) -> None:
    """Forget cached tables (all, or those of one session)."""
    with _lock:
        for key in list(_cache):
            if spark is None or key[0] == spark.sparkContext.applicationId:
                _cache.pop(key).unpersist()
