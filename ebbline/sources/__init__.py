"""Readers and writers: Parquet tables, CSV exports, the quality log and relational databases."""
