"""Sources and sinks: Parquet table folders, CSV files, CSV text lines and a versioned table store."""

from kindling.sources.csv_files import scan_csv
from kindling.sources.csv_lines import csv_header_fields, parse_csv_lines, split_csv_line
from kindling.sources.store import TableStore, WriteRefused
from kindling.sources.tables import read_table, table_path

__all__ = [
    "TableStore",
    "WriteRefused",
    "csv_header_fields",
    "parse_csv_lines",
    "read_table",
    "scan_csv",
    "split_csv_line",
    "table_path",
]
