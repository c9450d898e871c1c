"""Idempotent Parquet sinks for append, overwrite and upsert writes."""
