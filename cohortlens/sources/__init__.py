"""Readers and writers: Parquet tables, CSV hand-off files, JSON-lines collection exports."""
