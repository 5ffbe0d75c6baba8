"""Readers and writers: raw tables, CSV, Parquet stages, replay logs, prediction files."""
