"""Readers with fixed schemas and delimited-text sinks."""

from bramble.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
