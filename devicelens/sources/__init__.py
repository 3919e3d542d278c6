"""Readers and writers: parquet tables, header CSV exports, split files, work folders."""

from devicelens.sources.tables import read_table, PacketTables
from devicelens.sources.workspace import work_dir

__all__ = ["read_table", "PacketTables", "work_dir"]
