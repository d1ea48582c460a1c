"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cgmspark.constants import THRESHOLDS, ZONE_BINS, ZONE_CODES, ZONE_LABELS

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
_DECIMAL = r"^[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)$"

# The three accepted EventDateTime layouts.
_TS_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
_TS_US = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"

# A subject folder: "Subject", white space, digits.
_FOLDER = r"^\s*Subject\s+([0-9]+)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_text(c: str | Column) -> Column:
    """Trim a raw field; empty text becomes null."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def parse_number(c: str | Column) -> Column:
    """Parse a raw field as a finite decimal; anything else ('NaN', 'Low', junk) is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL), t.cast("double"))


def parse_timestamp(c: str | Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-ddTHH:mm:ss' or 'MM/dd/yyyy HH:mm' to a wall-clock timestamp.

    One pattern test per layout.  Spark's own cast reads the first two; the fields
    of the third sit at fixed positions and are cut out with ``substring``.
    Impossible dates become null, and the session time zone plays no part.
    """
    t = F.trim(_col(c))

    def part(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).cast("int")

    iso = F.when(t.rlike(_TS_ISO), t.try_cast("timestamp_ntz"))
    us = F.when(
        t.rlike(_TS_US),
        F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), part(12, 2), part(15, 2), F.lit(0)),
    )
    return F.coalesce(iso, us)


def wall_clock_micros(wall_clock: str | Column) -> Column:
    """Microseconds from 1970 to a wall-clock time, whatever the session's time zone."""
    c = _col(wall_clock)
    seconds = F.hour(c) * 3600 + F.minute(c) * 60 + F.extract(F.lit("SECOND"), c)
    return (F.unix_date(F.to_date(c)).cast("long") * 86_400_000_000 + (seconds * 1_000_000).cast("long")).cast("long")


def subject_from_folder(c: str | Column) -> Column:
    """Subject number from a folder named 'Subject <n>'; null for any other folder."""
    digits = F.regexp_extract(_col(c), _FOLDER, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def round_even(c: str | Column, digits: int = 1) -> Column:
    """Round half to even on the scaled binary value: rint(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.rint(_col(c) * scale) / scale


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def pct(cond: Column, denominator: Column) -> Column:
    """100 * rows where ``cond`` holds / ``denominator``; null when the denominator is 0."""
    return F.try_divide(count_if(cond) * F.lit(100.0), denominator)


def clinical_zone(g: str | Column, t=THRESHOLDS) -> Column:
    """Clinical zone label: <54, <70, <=180, <=250, above; null glucose gives null."""
    g = _col(g)
    return (
        F.when(g.isNull(), F.lit(None).cast("string"))
        .when(g < t.severe_low, ZONE_LABELS[0])
        .when(g < t.low, ZONE_LABELS[1])
        .when(g <= t.high, ZONE_LABELS[2])
        .when(g <= t.severe_high, ZONE_LABELS[3])
        .otherwise(ZONE_LABELS[4])
    )


def clinical_zone_no(g: str | Column, t=THRESHOLDS) -> Column:
    """Ordinal 1..5 of the clinical zone; null glucose gives null."""
    g = _col(g)
    return (
        F.when(g.isNull(), F.lit(None).cast("int"))
        .when(g < t.severe_low, 1)
        .when(g < t.low, 2)
        .when(g <= t.high, 3)
        .when(g <= t.severe_high, 4)
        .otherwise(5)
    )


def interpretation_code(g: str | Column, t=THRESHOLDS) -> Column:
    """FHIR interpretation code on the clinical zone bounds: LL, L, N, H, HH."""
    g = _col(g)
    return (
        F.when(g.isNull(), F.lit(None).cast("string"))
        .when(g < t.severe_low, ZONE_CODES[0])
        .when(g < t.low, ZONE_CODES[1])
        .when(g <= t.high, ZONE_CODES[2])
        .when(g <= t.severe_high, ZONE_CODES[3])
        .otherwise(ZONE_CODES[4])
    )


def loader_zone(g: str | Column, t=THRESHOLDS) -> Column:
    """Right-closed loader bins (0,54], (54,70], (70,180], (180,250], above; null or <= 0 gives null."""
    g = _col(g)
    return (
        F.when(g.isNull() | (g <= 0), F.lit(None).cast("string"))
        .when(g <= t.severe_low, ZONE_BINS[0])
        .when(g <= t.low, ZONE_BINS[1])
        .when(g <= t.high, ZONE_BINS[2])
        .when(g <= t.severe_high, ZONE_BINS[3])
        .otherwise(ZONE_BINS[4])
    )


def flag(cond: Column) -> Column:
    """0/1 integer flag; a null condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
