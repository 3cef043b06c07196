"""Readers: CSV, text, Parquet, JSON, delivered files and JSON over HTTP."""
