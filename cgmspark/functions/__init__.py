"""Column-expression helpers: parsing, rounding, zones and percentages.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation.
"""

from cgmspark.functions.columns import (
    clinical_zone,
    count_if,
    interpretation_code,
    loader_zone,
    parse_number,
    parse_text,
    parse_timestamp,
    pct,
    round_even,
    subject_from_folder,
)

__all__ = [
    "clinical_zone",
    "count_if",
    "interpretation_code",
    "loader_zone",
    "parse_number",
    "parse_text",
    "parse_timestamp",
    "pct",
    "round_even",
    "subject_from_folder",
]
