"""Readers and writers: explicit-schema tables, versioned folders, relational sink."""

from logweir.sources.tables import read_table

__all__ = ["read_table"]
