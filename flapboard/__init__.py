"""Departure-board analytics on Spark: ingest polled boards into a warehouse and build reports."""

__version__ = "0.1.0"
