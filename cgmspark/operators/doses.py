"""Insulin and carbohydrate still active at each reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cgmspark.functions.columns import wall_clock_micros
from cgmspark.operators.cleaning import CLEAN_CTE
from cgmspark.operators.ingest import readings_cte

MINUTE = 60_000_000
# Minutes until a dose has no effect any more, and the time constant of its decay.
INSULIN_MINUTES, INSULIN_DECAY = 300, 125
CARB_MINUTES, CARB_DECAY = 240, 90


def _with_active(readings: DataFrame, dose: str, minutes: int, decay: int, out: str) -> DataFrame:
    """Add ``out`` = what is still active of ``dose`` at each reading.

    Time is cut into blocks as long as the effect. The doses that matter to a reading are those before it in its own block
    and the last ones of the block before, so each dose also goes to the next block, moved on by one length. Both parts are
    running sums over a block, of doses weighted by their time, whose cost does not grow with the number of readings.
    """
    length = minutes * MINUTE
    own = readings.withColumns({"place": F.col("at"), "home": F.lit(True)})
    moved = own.where(F.col(dose) > 0).withColumns({"place": F.col("at") + length, "home": F.lit(False)})
    rows = own.unionByName(moved).withColumns({"block": F.floor(F.col("place") / length), "back": -F.col("place")})
    since = (F.col("at") - F.col("block") * length) / MINUTE
    given = F.when(F.col(dose) > 0, F.col(dose) * F.exp(since / decay))
    blocks = Window.partitionBy("subject_id", "block")
    same = F.sum(F.when(F.col("home"), given)).over(blocks.orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    previous = F.sum(F.when(~F.col("home"), given)).over(blocks.orderBy("back").rangeBetween(Window.unboundedPreceding, -1))
    return (
        rows.withColumns({"same": same, "previous": previous})
        .where("home")
        .withColumn(out, (F.coalesce("same", F.lit(0.0)) + F.coalesce("previous", F.lit(0.0))) * F.exp(-since / decay))
        .drop("place", "home", "block", "back", "same", "previous")
    )


def active_doses(cleaned: DataFrame) -> DataFrame:
    """``active_insulin`` and ``active_carbs`` at every cleaned reading.

    A dose fades by ``exp(-age / decay)`` and ends after a fixed time.
    """
    rows = cleaned.select("file_id", "line_no", "subject_id", "ts", "bolus", "carbs", wall_clock_micros("ts").alias("at"))
    insulin = _with_active(rows, "bolus", INSULIN_MINUTES, INSULIN_DECAY, "active_insulin").drop("bolus")
    both = _with_active(insulin, "carbs", CARB_MINUTES, CARB_DECAY, "active_carbs")
    return both.select("file_id", "line_no", "subject_id", "ts", "active_insulin", "active_carbs")


ACTIVE_DOSES_SQL = readings_cte(
    CLEAN_CTE
    + """, d AS (SELECT subject_id, ts, bolus, carbs FROM c WHERE bolus > 0 OR carbs > 0),
a AS (SELECT c.file_id, c.line_no, d.bolus, d.carbs, (epoch_us(c.ts) - epoch_us(d.ts)) / 60000000.0 AS age
      FROM c JOIN d ON c.subject_id = d.subject_id AND d.ts <= c.ts AND d.ts > c.ts - INTERVAL 300 MINUTE)
SELECT c.file_id, c.line_no, any_value(c.subject_id) AS subject_id, any_value(c.ts) AS ts,
       coalesce(sum(a.bolus * exp(-age / 125)) FILTER (WHERE a.bolus > 0), 0) AS active_insulin,
       coalesce(sum(a.carbs * exp(-age / 90)) FILTER (WHERE a.carbs > 0 AND age < 240), 0) AS active_carbs
FROM c LEFT JOIN a USING (file_id, line_no) GROUP BY c.file_id, c.line_no"""
)
