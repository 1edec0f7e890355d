"""Readers of the shop sources (parquet folders, CSV exports, JDBC) and warehouse writers."""
