"""Derived column definitions for delays, punctuality and peak windows, shared by all reports."""

from pyspark.sql import Column, DataFrame

# Delays outside the range of one hour early to two days late are treated as feed errors.
MIN_DELAY_S = -3_600
MAX_DELAY_S = 172_800

# A train is on time if its delay is below these thresholds.
STRICT_ON_TIME_S = 120
ON_TIME_S = 360

# A delay has deteriorated when it has grown by more than this since the first observation.
DETERIORATION_S = 300

UNKNOWN_PLATFORM = "unknown"
UNKNOWN_OCCUPANCY = "unknown"

# Delay buckets in display order, and the exclusive upper bounds of the first four.
DELAY_BUCKETS = ("on time", "1-5 min", "5-15 min", "15-30 min", "30+ min", "cancelled")
BUCKET_UPPER_BOUNDS_S = (60, 300, 900, 1_800)

# Time-of-day windows in display order, and the inclusive local hour ranges of the first three.
MORNING_PEAK = "morning peak"
EVENING_PEAK = "evening peak"
PEAK_WINDOWS = (MORNING_PEAK, "off-peak day", EVENING_PEAK, "off-peak night")
WINDOW_HOURS = ((6, 8), (9, 15), (16, 18))


def _first_true_index_sql(conditions: list[str]) -> str:
    """Return SQL for the 1-based index of the first true condition, or n + 1 if none is true."""
    cases = " ".join(
        f"WHEN {cond} THEN {index}" for index, cond in enumerate(conditions, 1)
    )
    return f"CASE {cases} ELSE {len(conditions) + 1} END"


def _label_sql(index_sql: str, labels: tuple[str, ...]) -> str:
    return f"elt({index_sql}, {', '.join(map(repr, labels))})"


def window_number_sql(hour: str) -> str:
    """Return SQL that maps an hour of the day to its 1-based index in ``PEAK_WINDOWS``."""
    return _first_true_index_sql(
        [f"{hour} >= {first} AND {hour} <= {last}" for first, last in WINDOW_HOURS]
    )


def peak_window_sql(hour: str) -> str:
    """Return SQL that maps an hour of the day to its ``PEAK_WINDOWS`` label."""
    return _label_sql(window_number_sql(hour), PEAK_WINDOWS)


_RUNNING_BUCKET_SQL = _first_true_index_sql(
    [f"delay_seconds < {bound}" for bound in BUCKET_UPPER_BOUNDS_S]
)
_BUCKET_SQL = f"IF(is_canceled, {len(DELAY_BUCKETS)}, {_RUNNING_BUCKET_SQL})"

DERIVED_COLUMNS = {
    "actual_departure_utc": "timestampadd(SECOND, delay_seconds, scheduled_departure_utc)",
    "departure_date_local": "CAST(scheduled_departure_local AS DATE)",
    "departure_hour_local": "hour(scheduled_departure_local)",
    "departure_dow_local": "weekday(scheduled_departure_local) + 1",
    "day_type": "IF(weekday(scheduled_departure_local) >= 5, 'weekend', 'weekday')",
    "peak_window": peak_window_sql("hour(scheduled_departure_local)"),
    "delay_minutes": "CAST(delay_seconds / 60.0 AS DECIMAL(12,2))",
    "delay_bucket": _label_sql(_BUCKET_SQL, DELAY_BUCKETS),
    "delay_bucket_order": _BUCKET_SQL,
    "is_on_time_2min": f"IF(is_canceled, NULL, delay_seconds < {STRICT_ON_TIME_S})",
    "is_on_time_6min": f"IF(is_canceled, NULL, delay_seconds < {ON_TIME_S})",
    "delay_growth_s": "CAST(delay_seconds AS BIGINT) - delay_first_seen_s",
}


def with_derived_columns(records: DataFrame) -> DataFrame:
    """Add the ``DERIVED_COLUMNS`` and a non-null ``platform_label`` to departure records."""
    return records.selectExpr(
        "*",
        *(f"{expr} AS {name}" for name, expr in DERIVED_COLUMNS.items()),
        f"coalesce(platform_code, '{UNKNOWN_PLATFORM}') AS platform_label",
    )


def is_plausible_delay(delay_seconds: Column) -> Column:
    """Check whether a delay is within the range that the warehouse accepts."""
    return delay_seconds.between(MIN_DELAY_S, MAX_DELAY_S)
