"""Structured Streaming jobs that ingest Parquet files from a landing folder.

Each job has a ``start_...`` function that starts its query, and a ``stream_...`` function that
performs a dry run by replaying an archived table into scratch space.
"""
