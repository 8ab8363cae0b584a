"""Maintain live hourly counts and delays per station.

A later observation of a departure replaces the earlier one instead of adding to it, which a
windowed aggregation cannot express. Observations are therefore appended to a journal, and each
batch recomputes the affected days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from flapboard.functions.clock import truncate_to_hour
from flapboard.functions.frames import aggregate
from flapboard.operators.derived import is_plausible_delay
from flapboard.operators.tallies import COUNTERS, mean_delay
from flapboard.sources.changes import Change, Replace
from flapboard.sources.journal import Journal
from flapboard.sources.schemas import DEPARTURE_KEY, STAGED_DEPARTURES, Table
from flapboard.sources.tables import Source, Tables, open_tables
from flapboard.sources.warehouse import Warehouse
from flapboard.streaming.horizon import IS_WITHIN_HORIZON
from flapboard.streaming.landing import (
    DEFAULT_NUM_BATCHES,
    Landing,
    split_into_batches,
    replay,
)

HOURLY_READINGS = Table(
    "hourly_readings",
    """station_id string, vehicle_id string, scheduled_departure_utc timestamp_ntz, run_id bigint,
    hour_start_utc timestamp_ntz, hour_start_local timestamp_ntz, delay_seconds int,
    is_canceled boolean""",
    day_column="scheduled_departure_utc",
)

# The local hour that repeats when daylight saving time ends has two rows, one per UTC hour.
HOURLY_SUMS = Table(
    "hourly_sums",
    """station_id string, hour_start_utc timestamp_ntz, hour_start_local timestamp_ntz,
    departures bigint, sightings bigint, cancellations bigint, trains_measured bigint,
    running_delay_sum bigint""",
    day_column="hour_start_utc",
)

_HOUR_KEY = ("station_id", "hour_start_local")
_COUNTER_COLUMNS = (
    "departures",
    "cancellations",
    "trains_measured",
    "running_delay_sum",
)


def start_hourly_counts(landing: Landing, store: Warehouse) -> StreamingQuery:
    """Start a stream that updates ``hourly_sums`` from timely rows with a plausible delay."""
    return landing.start(STAGED_DEPARTURES, store, _plan_batch, "hourly_counts")


def hourly_departures(tables: Tables) -> DataFrame:
    """Return departures, observations, cancellations and mean delay per station and local hour."""
    sum_aggs = {name: f"sum({name})" for name in ("sightings", *_COUNTER_COLUMNS)}
    return aggregate(tables.read(HOURLY_SUMS), *_HOUR_KEY, **sum_aggs).select(
        *_HOUR_KEY,
        "departures",
        "sightings",
        "cancellations",
        mean_delay("avg_delay_seconds"),
    )


def stream_hourly_departures(
    spark: SparkSession, source: Source, *, waves: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the staged observations and return the hourly metrics for each station."""
    batches = split_into_batches(
        open_tables(spark, source).read(STAGED_DEPARTURES), "landed_utc", waves
    )
    return hourly_departures(replay(batches, Warehouse(spark), start_hourly_counts))


def _plan_batch(tables: Tables, batch: DataFrame) -> list[Change]:
    observations_df = (
        batch.where(expr(IS_WITHIN_HORIZON) & is_plausible_delay(col("delay_seconds")))
        .withColumn("hour_start_utc", truncate_to_hour("scheduled_departure_utc"))
        .withColumn("hour_start_local", truncate_to_hour("scheduled_departure_local"))
    )
    journal = Journal(tables, HOURLY_READINGS)
    affected_days = journal.append(observations_df)

    state_columns = ("hour_start_local", "delay_seconds", "is_canceled")
    departures_df = aggregate(
        journal.read(affected_days).distinct(),
        *DEPARTURE_KEY,
        "hour_start_utc",
        sightings="count(*)",
        **{name: f"max_by({name}, run_id)" for name in state_columns},
    )
    hourly_df = aggregate(
        departures_df,
        "hour_start_utc",
        *_HOUR_KEY,
        sightings="sum(sightings)",
        **{name: COUNTERS[name] for name in _COUNTER_COLUMNS},
    )
    return [Replace(HOURLY_SUMS, hourly_df, affected_days)]
