"""Readers of the Parquet tables and the comma-separated text formats, and sinks."""
