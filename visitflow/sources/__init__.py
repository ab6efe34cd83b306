"""Readers for the input tables and the landed files."""

from visitflow.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
