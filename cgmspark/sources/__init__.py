"""Readers for the device export tables, the live sensor feed and parameter tables."""

from cgmspark.sources.tables import read_table

__all__ = ["read_table"]
