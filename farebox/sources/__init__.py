"""Readers: trip tables, monthly files, CSV and Parquet tables, JSON
documents, landed raw lines, relational tables and message topics."""
