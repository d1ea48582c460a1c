"""Skew-safe ordering primitives for per-subject time series.

A subject's readings are a sequence, and many results depend on neighbouring
rows (previous reading, the next six readings, the last non-low reading).  The
obvious plan, ``Window.partitionBy("subject_id")``, puts a whole subject in one
task; a bench rig or a long-lived subject can hold a large share of all rows,
so that task would never finish at scale.  These helpers split every subject
into bounded pieces instead:

* :func:`number_rows` gives each row its exact 1-based position in its group
  (``row_number``) using a range-partitioned exchange, so a hot group spreads
  over many tasks; per-piece counts are turned into offsets on a small table.
* :func:`with_blocks` cuts each subject into blocks of ``block_rows`` positions
  and copies the few rows next to a block edge into the neighbouring block
  (a halo), so bounded window frames (lag 12, next 6 rows) are exact when the
  window is partitioned by ``(subject_id, block)``.
* :func:`carry_previous` and :func:`carry_max_before` carry state across block
  edges (the previous kept row, the last row meeting a condition) through a
  per-block summary, which has one row per block and is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cgmspark.operators.sizing import broadcast_if_small, materialize

BLOCK = "_blk"
HOME = "_home"
DEFAULT_BLOCK_ROWS = 1 << 20
# Rows of one group that a task counts, and usually writes, at a time.
COUNTED_ROWS = 1 << 17


def _parts(df: DataFrame, parts: int | None) -> int:
    if parts:
        return parts
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    out: str = "seq",
    parts: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1-based row number within each ``by`` group in ``order``.

    ``order`` must be a total order within a group (end it with a unique key).
    The rows are range-partitioned on ``by + order`` and sorted within each
    partition, so one group may span many partitions (a hot subject is spread
    over many tasks).  The ranged copy is materialised once, which fixes the
    pieces; each row's position inside its (group, partition) piece comes from
    ``monotonically_increasing_id`` and each piece's offset is the row count of
    the group's earlier pieces.  The offset table has one row per piece, at most
    groups + partitions rows, and is broadcast after a size check.
    """
    by = list(by)
    keys = [F.col(c) for c in by] + list(order)
    piece = "_piece"
    ranged = (
        df.repartitionByRange(_parts(df, parts), *keys)
        .sortWithinPartitions(*keys)
        .withColumn(piece, F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    fixed = materialize(ranged)
    sizes = fixed.groupBy(*by, piece).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    shift = sizes.select(
        *by,
        piece,
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    return (
        fixed.join(broadcast_if_small(shift), by + [piece])
        .withColumn(out, (F.col("_pos") + F.col("_shift")).cast("bigint"))
        .drop(piece, "_pos", "_shift")
    )


def with_blocks(
    df: DataFrame,
    seq: str = "seq",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Assign ``_blk`` = (seq - 1) div block_rows and add halo copies.

    A row within ``before`` positions of its block's end is also emitted into the
    next block, and a row within ``after`` positions of its block's start into the
    previous block, with ``_home`` false.  A window partitioned by
    ``(group, _blk)`` and ordered by ``seq`` then sees ``before`` rows back and
    ``after`` rows ahead across the edge; keep ``_home`` rows for the result.
    """
    if before >= block_rows or after >= block_rows:
        raise ValueError("halo must be smaller than the block")
    s = F.col(seq) - 1
    blk = F.floor(s / F.lit(block_rows)).cast("bigint")
    pos = s - blk * F.lit(block_rows)
    copies = [F.struct(blk.alias("b"), F.lit(True).alias("h"))]
    if before:
        copies.append(F.when(pos >= block_rows - before, F.struct((blk + 1).alias("b"), F.lit(False).alias("h"))))
    if after:
        copies.append(F.when((pos < after) & (blk > 0), F.struct((blk - 1).alias("b"), F.lit(False).alias("h"))))
    if len(copies) == 1:
        return df.withColumn(BLOCK, blk).withColumn(HOME, F.lit(True))
    exploded = df.withColumn("_copy", F.explode(F.filter(F.array(*copies), lambda x: x.isNotNull())))
    return exploded.withColumn(BLOCK, F.col("_copy.b")).withColumn(HOME, F.col("_copy.h")).drop("_copy")


def block_window(by: Sequence[str], seq: str = "seq") -> Window:
    """Window over one block of one group, in sequence order."""
    return Window.partitionBy(*by, BLOCK).orderBy(seq)


def number_in_blocks(blocked: DataFrame, by: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out`` = 1-based row number within each ``by`` group in ``order``, and drop ``_blk``.

    ``_blk`` is not null and never falls along ``order``, such as the day of rows in time order. Rows are counted within
    blocks, so nothing is sampled to find ranges, sorted across tasks or written; the counts of the blocks before, one row
    per block, shift them. Those are read from the columns that make ``by`` and ``_blk`` alone.
    """
    by = list(by)
    earlier = Window.partitionBy(*by).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocked.groupBy(*by, BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    shift = sizes.select(*by, BLOCK, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift"))
    return (
        blocked.withColumn(out, F.row_number().over(Window.partitionBy(*by, BLOCK).orderBy(*order)))
        .join(broadcast_if_small(shift), by + [BLOCK])
        .withColumn(out, F.col(out) + F.col("_shift"))
        .drop(BLOCK, "_shift")
    )


def count_rows(df: DataFrame, by: Sequence[str], out: str, seq: str = "seq", block_rows: int = COUNTED_ROWS) -> DataFrame:
    """Add ``out`` = 1-based row number within each ``by`` group in ``seq`` order, for rows left of a numbered table."""
    return number_in_blocks(with_blocks(df, seq, block_rows).drop(HOME), by, [F.col(seq)], out)


def carry_previous(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    out: str,
    seq: str = "seq",
) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the group in ``seq`` order (null for the first).

    ``df`` holds the rows that count as neighbours (already filtered) with a
    ``_blk`` column and no halo copies.  Inside a block this is ``lag``; the first
    row of a block takes the last row of the nearest earlier non-empty block,
    found on the per-block summary.
    """
    by = list(by)
    w = block_window(by, seq)
    packed = F.struct(value.alias("v"))
    inner = df.withColumn("_prev", F.lag(packed).over(w))
    last_in_block = inner.groupBy(*by, BLOCK).agg(F.max_by(packed, F.col(seq)).alias("_last"))
    earlier = Window.partitionBy(*by).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_block.select(*by, BLOCK, F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (
        inner.join(carry, by + [BLOCK], "left")
        .withColumn(out, F.coalesce(F.col("_prev"), F.col("_carry")).getField("v"))
        .drop("_prev", "_carry")
    )


def carry_max_before(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    out: str,
    seq: str = "seq",
) -> DataFrame:
    """Add ``out`` = max of ``value`` over all earlier rows of the group (strictly before, nulls skipped).

    With ``value = when(cond, seq)`` this is the position of the last earlier row
    meeting ``cond``.  ``df`` has ``_blk`` and no halo copies.
    """
    by = list(by)
    w = block_window(by, seq).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.withColumn("_vin", F.max(value).over(w)).withColumn("_v", value)
    per_block = inner.groupBy(*by, BLOCK).agg(F.max("_v").alias("_bmax"))
    earlier = Window.partitionBy(*by).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*by, BLOCK, F.max("_bmax").over(earlier).alias("_carry"))
    return (
        inner.join(carry, by + [BLOCK], "left")
        .withColumn(out, F.greatest(F.col("_vin"), F.col("_carry")))
        .drop("_vin", "_v", "_carry")
    )


def running_sums(
    df: DataFrame,
    order: Sequence[Column],
    cols: Sequence[str],
    prefix: str = "cum_",
    parts: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over all rows up to and including this one in ``order``.

    A global running total without a single-task window: rows are range
    partitioned and materialised once, each piece is summed locally, and the
    pieces' totals (one row per partition, so a proven-small table) give the
    offsets.  ``order`` should be a total order.
    """
    piece = "_piece"
    ranged = df.repartitionByRange(_parts(df, parts), *order).withColumn(piece, F.spark_partition_id())
    fixed = materialize(ranged)
    upto = Window.partitionBy(piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = fixed.select("*", *[F.sum(c).over(upto).alias(f"_loc_{c}") for c in cols])
    totals = fixed.groupBy(piece).agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    before = Window.orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(piece, *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in cols])
    out = local.join(F.broadcast(offsets), piece)
    for c in cols:
        out = out.withColumn(prefix + c, F.col(f"_loc_{c}") + F.col(f"_off_{c}")).drop(f"_loc_{c}", f"_off_{c}")
    return out.drop(piece)
