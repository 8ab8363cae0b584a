"""Track each departure's delay as its observations arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from flapboard.functions.frames import aggregate
from flapboard.operators.derived import DETERIORATION_S, is_plausible_delay
from flapboard.sources.changes import Change, Insert
from flapboard.sources.journal import Journal
from flapboard.sources.schemas import DEPARTURE_KEY, STAGED_DEPARTURES, Table
from flapboard.sources.tables import Source, Tables, open_tables
from flapboard.sources.warehouse import Warehouse
from flapboard.streaming.landing import (
    DEFAULT_NUM_BATCHES,
    Landing,
    split_into_batches,
    replay,
)

# The state history of each departure. Its observation count, ``sightings``, grows with each change.
DELAY_CHANGES = Table(
    "delay_changes",
    """station_id string, vehicle_id string, scheduled_departure_utc timestamp_ntz,
    sightings bigint, first_delay_s int, latest_delay_s int, peak_delay_s int, delay_growth_s int,
    deteriorated boolean, last_seen_utc timestamp_ntz""",
    key=(*DEPARTURE_KEY, "sightings"),
    day_column="scheduled_departure_utc",
)

DELAY_OBSERVATIONS = Table(
    "delay_sightings",
    """station_id string, vehicle_id string, scheduled_departure_utc timestamp_ntz, run_id bigint,
    delay_seconds int, seen_utc timestamp_ntz""",
    day_column="scheduled_departure_utc",
)


def start_delay_tracking(landing: Landing, store: Warehouse) -> StreamingQuery:
    """Start a stream that inserts a departure's new state into ``delay_changes`` when it changes.

    Observations are accepted however late they arrive, so no watermark could bound a state store.
    They are appended to a journal instead, from which each batch reads only the affected days.
    """
    return landing.start(STAGED_DEPARTURES, store, _plan_batch, "delay_tracking")


def current_delays(tables: Tables) -> DataFrame:
    """Return the latest state of each departure in ``delay_changes``."""
    state_columns = [
        name for name in DELAY_CHANGES.columns if name not in DEPARTURE_KEY
    ]
    latest_aggs = {name: f"max_by({name}, sightings)" for name in state_columns}
    latest_df = aggregate(tables.read(DELAY_CHANGES), *DEPARTURE_KEY, **latest_aggs)
    return latest_df.select(*DELAY_CHANGES.columns)


def stream_delay_changes(
    spark: SparkSession, source: Source, *, waves: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the staged observations and return each departure's first, latest and peak delay."""
    batches = split_into_batches(
        open_tables(spark, source).read(STAGED_DEPARTURES), "landed_utc", waves
    )
    return current_delays(replay(batches, Warehouse(spark), start_delay_tracking))


def _plan_batch(tables: Tables, batch: DataFrame) -> list[Change]:
    journal = Journal(tables, DELAY_OBSERVATIONS)
    affected_days = journal.append(
        batch.where(is_plausible_delay(col("delay_seconds")))
    )
    states_df = aggregate(
        journal.read(affected_days).distinct(),
        *DEPARTURE_KEY,
        sightings="count(*)",
        first_delay_s="min_by(delay_seconds, run_id)",
        latest_delay_s="max_by(delay_seconds, run_id)",
        peak_delay_s="max(delay_seconds)",
        last_seen_utc="max_by(seen_utc, run_id)",
    ).selectExpr(
        "*",
        "latest_delay_s - first_delay_s AS delay_growth_s",
        f"latest_delay_s - first_delay_s > {DETERIORATION_S} AS deteriorated",
    )
    return [Insert(DELAY_CHANGES, states_df)]
