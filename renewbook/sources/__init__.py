"""Readers for the source tables, the mapping file and relational databases."""

from renewbook.sources.tables import (
    blank_to_null,
    parquet_locations,
    read_raw_tables,
    source_tables,
)
from renewbook.sources.jdbc import source_jdbc

__all__ = [
    "blank_to_null",
    "parquet_locations",
    "read_raw_tables",
    "source_tables",
    "source_jdbc",
]
