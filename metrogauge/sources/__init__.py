"""Readers for raw files and input tables, and the Parquet and CSV sinks."""
