"""Size-checked broadcasting and materialisation."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cgmspark.sources.tables import ensure_checkpoint_dir

# Largest lookup table (rows) that is broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The table is persisted and counted first, so the check and the join read
    the same data; above the bound the caller's join stays a shuffle join.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder once and cut its lineage there.

    Later steps reread the files, so positions and samples drawn by one task stay as they are when an executor is
    lost. A local session without a checkpoint folder gets one of its own; a cluster session must name a shared one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
