"""Schemas of the landing (input) tables and the warehouse tables.

Timestamps have no time zone: ``*_utc`` columns are UTC and ``*_local`` columns are local time.
"""

from dataclasses import dataclass


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema into a mapping of column name to type. Types must not contain spaces."""
    tokens = [token.rstrip(",") for token in schema.split()]
    return dict(zip(tokens[::2], tokens[1::2], strict=True))


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        schema: DDL ``name type`` pairs; if omitted, the schema of the written DataFrame is used.
        key: the columns that an upsert matches rows on.
        day_column: the column whose date partitions the table, so a load rewrites only a few days.
        id_column: a surrogate key whose maximum value the warehouse tracks.
    """

    name: str
    schema: str | None = None
    key: tuple[str, ...] = ()
    day_column: str | None = None
    id_column: str | None = None

    @property
    def columns(self) -> list[str]:
        """The names of the declared columns, in order."""
        return list(self.types)

    @property
    def types(self) -> dict[str, str]:
        """The declared type of each column."""
        return parse_column_types(self.schema)


DEPARTURE_KEY = ("scheduled_departure_utc", "station_id", "vehicle_id")

_DEPARTURE_COLUMNS = """
    station_id string, vehicle_id string,
    scheduled_departure_utc timestamp_ntz, scheduled_departure_local timestamp_ntz,
    destination_station_id string, platform_code string, platform_is_normal boolean,
    delay_seconds int, is_canceled boolean, has_left boolean, is_extra boolean,
    occupancy string, departure_connection string"""

BOARD_POLLS = Table(
    "board_polls",
    """run_id bigint, trigger_source string, invocation_id string, requested_station string,
    started_utc timestamp_ntz, landed_utc timestamp_ntz, api_status_code int, payload string""",
)

CATALOGUE_PULLS = Table(
    "catalogue_pulls", "run_id bigint, started_utc timestamp_ntz, payload string"
)

STAGED_DEPARTURES = Table(
    "staged_departures",
    f"run_id bigint, {_DEPARTURE_COLUMNS}, seen_utc timestamp_ntz, landed_utc timestamp_ntz",
)

TIMETABLE_CALLS = Table(
    "timetable_calls",
    """call_id bigint, gtfs_station_id string, service_id string, departure_secs int,
    platform_code string, trip_short_name string, route_short_name string, trip_headsign string,
    trip_id string""",
)

SERVICE_DATES = Table(
    "service_dates", "service_id string, service_date date, exception_type int"
)

STATIONS = Table(
    "stations",
    """station_id string, uic_code string, country_code string, name string, standard_name string,
    latitude decimal(9,6), longitude decimal(9,6), source_url string, is_hub boolean,
    first_seen_utc timestamp_ntz, last_seen_utc timestamp_ntz""",
    key=("station_id",),
)

PLATFORMS = Table(
    "platforms",
    """station_id string, platform_code string,
    first_seen_utc timestamp_ntz, last_seen_utc timestamp_ntz""",
    key=("station_id", "platform_code"),
)

VEHICLES = Table(
    "vehicles",
    """vehicle_id string, short_name string, vehicle_number string, type_raw string,
    type_code string, service_line string, source_url string,
    first_seen_utc timestamp_ntz, last_seen_utc timestamp_ntz""",
    key=("vehicle_id",),
)

VEHICLE_TYPES = Table(
    "vehicle_types",
    "type_code string, label string, description string, is_documented boolean",
    key=("type_code",),
)

DEPARTURE_RECORDS = Table(
    "departure_records",
    f"""record_id bigint, {_DEPARTURE_COLUMNS},
    first_seen_utc timestamp_ntz, last_seen_utc timestamp_ntz, observation_count int,
    delay_first_seen_s int, first_seen_run_id bigint, last_seen_run_id bigint""",
    key=DEPARTURE_KEY,
    day_column="scheduled_departure_utc",
    id_column="record_id",
)

INGESTION_RUNS = Table(
    "ingestion_runs",
    """run_id bigint, trigger_source string, invocation_id string, requested_station string,
    station_id string, api_status_code int, api_url string, feed_timestamp_utc timestamp_ntz,
    departures_returned int, rows_inserted int, rows_updated int, rows_skipped int,
    stations_upserted int, vehicles_upserted int, started_utc timestamp_ntz,
    finished_utc timestamp_ntz, duration_ms int, status string, error_message string""",
    key=("run_id",),
    day_column="started_utc",
)

SCHEDULED_DEPARTURES = Table(
    "scheduled_departures",
    """schedule_id bigint, station_id string, gtfs_station_id string, service_date date,
    scheduled_departure_local timestamp_ntz, train_number string, route_short_name string,
    trip_headsign string, planned_platform string, gtfs_trip_id string, feed_version string,
    loaded_utc timestamp_ntz""",
    key=("scheduled_departure_local", "station_id", "train_number"),
    day_column="service_date",
    id_column="schedule_id",
)

DATES = Table(
    "dates",
    """date_key date, year_number int, quarter_number int, month_number int, day_of_month int,
    day_of_week_iso int, iso_week int, month_name string, month_short string, day_name string,
    day_short string, year_month string, year_month_sort int, is_weekend boolean,
    is_capture_day boolean""",
)

HOURS = Table(
    "hours",
    "hour_of_day int, hour_label string, peak_window string, window_sort int, is_sampled boolean",
)

LANDED_TABLES = (
    BOARD_POLLS,
    CATALOGUE_PULLS,
    STAGED_DEPARTURES,
    TIMETABLE_CALLS,
    SERVICE_DATES,
)

STORED_TABLES = (
    STATIONS,
    PLATFORMS,
    VEHICLES,
    VEHICLE_TYPES,
    DEPARTURE_RECORDS,
    INGESTION_RUNS,
    SCHEDULED_DEPARTURES,
)

DECLARED_TABLES = {table.name: table for table in LANDED_TABLES + STORED_TABLES}
