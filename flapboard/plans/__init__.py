"""Read-only reports. Each takes a SparkSession and a directory of tables and returns a DataFrame.

Cancelled trains count as departures but are excluded from punctuality and delay metrics unless a
report states otherwise. Dates and hours are in local time.
"""
