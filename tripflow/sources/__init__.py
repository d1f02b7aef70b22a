"""Folder scans, format choice and the table store."""

from tripflow.sources.files import NoInputError, scan_by_format, scan_csv, scan_mixed, scan_parquet, union_by_name

__all__ = ["NoInputError", "scan_by_format", "scan_csv", "scan_mixed", "scan_parquet", "union_by_name"]
