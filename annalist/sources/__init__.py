"""Readers for the stored tables, each with its declared schema."""

from annalist.sources.tables import (
    read_activity,
    read_bands,
    read_facts,
    read_scd,
    read_snapshots,
    table_path,
)

__all__ = ["read_activity", "read_bands", "read_facts", "read_scd", "read_snapshots", "table_path"]
