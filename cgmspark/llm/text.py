"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the faster built-in, which gives the same there."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def digest(*columns: Column) -> Column:
    """A 16-byte key of the given values; nulls differ from every string."""
    parts = [F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("0")) for c in columns]
    return F.unhex(F.md5(F.concat_ws("\x00", *parts)))


def as_struct(df: DataFrame, name: str = "row") -> DataFrame:
    """All columns of ``df`` inside one struct, so that an operator's own columns cannot clash with them."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name))


def from_struct(df: DataFrame, columns: list[str], new: dict[str, Column], name: str = "row") -> DataFrame:
    """The columns of the struct ``name`` again, with ``new`` columns replacing or following them."""
    kept = [new.get(c, F.col(name)[c]).alias(c) for c in columns]
    return df.select(*kept, *[v.alias(k) for k, v in new.items() if k not in columns])
