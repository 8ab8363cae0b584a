"""Table definitions and utilities for reading from and committing to Parquet folders."""
