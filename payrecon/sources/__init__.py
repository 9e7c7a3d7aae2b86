"""Readers and writers: Parquet tables, JDBC, spreadsheet workbooks, run-stamped bundles, text exports."""
