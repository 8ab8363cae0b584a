"""Filter the input tables of any report, using predicates that are pushed down to the scans."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, date_sub, expr

from flapboard.sources.tables import Tables


def filter_by_period(
    tables: Tables, start: date | None = None, end: date | None = None
) -> Tables:
    """Filter the departures and runs in ``tables`` to dates from ``start`` to ``end`` inclusive."""
    start, end = expr(f"DATE '{start or date.min}'"), expr(f"DATE '{end or date.max}'")

    def is_in_period(column: str) -> Column:
        # Partitions use the UTC or service date, which may differ from the local date by one day.
        partition_filter = col("day").between(date_sub(start, 1), date_add(end, 1))
        return partition_filter & col(column).cast("date").between(start, end)

    return tables.where(
        departure_records=is_in_period("scheduled_departure_local"),
        scheduled_departures=is_in_period("scheduled_departure_local"),
        ingestion_runs=is_in_period("started_utc"),
    )


def filter_by_stations(tables: Tables, stations: str | Sequence[str] | None) -> Tables:
    """Filter the observed and scheduled departures in ``tables`` by station ID or name.

    ``None`` means all stations.
    """
    if stations is None:
        return tables
    ids_or_names = [stations] if isinstance(stations, str) else list(stations)
    matched = tables["stations"].where(
        col("station_id").isin(ids_or_names) | col("name").isin(ids_or_names)
    )
    station_ids = [row.station_id for row in matched.select("station_id").collect()]
    station_filter = col("station_id").isin(station_ids)
    return tables.where(
        departure_records=station_filter, scheduled_departures=station_filter
    )
