"""Low-glucose onsets: a low reading whose previous reading is not low.

Used by the subject summaries (``n_hypo_events``) and by the episode builders.
Adjacency is over the kept rows of each subject in ``seq`` order and is found
with block-local windows plus a per-block carry, so no subject has to fit in a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cgmspark.constants import THRESHOLDS
from cgmspark.operators.sequence import DEFAULT_BLOCK_ROWS, carry_previous, with_blocks


def mark_onsets(
    rows: DataFrame,
    low: Column,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    by: tuple[str, ...] = ("subject_id",),
) -> DataFrame:
    """Add ``is_low`` and ``onset`` to ``rows`` (the kept rows, already filtered).

    ``low`` must be non-null on every row.  ``onset`` is true when the row is low
    and the previous kept row exists and is not low; the first row never is one.
    """
    blocked = with_blocks(rows.withColumn("is_low", low), block_rows=block_rows).drop("_home")
    marked = carry_previous(blocked, list(by), F.col("is_low"), "_prev_low")
    return marked.withColumn("onset", F.col("is_low") & (F.col("_prev_low") == F.lit(False))).drop("_prev_low")


def glucose_low(g: str = "cgm", t=THRESHOLDS) -> Column:
    return F.col(g) < F.lit(t.low)
