"""Reading and writing tables."""

from tessera.sources.tables import read_table, write_parquet
from tessera.sources.csv import read_csv, write_csv

__all__ = ["read_table", "write_parquet", "read_csv", "write_csv"]
