"""Readers and writers of the tables the jobs consume and produce."""

from riskframe.sources.csv_tables import read_csv, write_csv
from riskframe.sources.tables import (
    SchemaMismatchError,
    StoredTableMissingError,
    read_declared,
    read_ip_ranges,
    read_partner_feed,
    read_purchases,
    read_score_log,
    table_path,
)

__all__ = [
    "SchemaMismatchError", "StoredTableMissingError", "read_csv", "read_declared", "read_ip_ranges",
    "read_partner_feed", "read_purchases", "read_score_log", "table_path", "write_csv",
]
