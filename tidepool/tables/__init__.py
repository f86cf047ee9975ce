"""Parquet table maintenance jobs."""
