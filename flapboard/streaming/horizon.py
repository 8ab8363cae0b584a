"""Maintain live delays within a 48-hour horizon, without losing late-arriving observations.

A watermark would also bound the state, but it silently drops late rows, and which ones depends on
arrival order. Here lateness is determined by each row's own landing time, and the state is stored
in tables partitioned by day, from which each batch reads only the affected days.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from flapboard.functions.frames import (
    aggregate,
    collect_distinct_dates,
    scalar_aggregate,
)
from flapboard.sources.changes import Append, Change, Insert, Replace
from flapboard.sources.schemas import DEPARTURE_KEY, STAGED_DEPARTURES, Table
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Folder, Source, Tables, open_tables
from flapboard.sources.warehouse import Warehouse
from flapboard.streaming.landing import (
    DEFAULT_NUM_BATCHES,
    Landing,
    split_into_batches,
    replay,
)

HORIZON_END = "scheduled_departure_utc + INTERVAL 48 HOURS"
IS_WITHIN_HORIZON = f"landed_utc <= {HORIZON_END}"

_DAY_COLUMN = "scheduled_departure_utc"
_KEY_COLUMNS = (
    "station_id string, vehicle_id string, scheduled_departure_utc timestamp_ntz"
)
_STATE_COLUMNS = f"{_KEY_COLUMNS}, sightings bigint, run_id bigint, delay_seconds int"

TIMELY_RECEIPTS = Table(
    "timely_receipts",
    f"{_KEY_COLUMNS}, run_id bigint",
    (*DEPARTURE_KEY, "run_id"),
    _DAY_COLUMN,
)
LATE_OBSERVATIONS = Table(
    "late_sightings", STAGED_DEPARTURES.schema, (*DEPARTURE_KEY, "run_id"), "landed_utc"
)
LIVE_DELAYS = Table("live_delays", _STATE_COLUMNS)
RELEASED_DELAYS = Table("released_delays", _STATE_COLUMNS, day_column=_DAY_COLUMN)
FINAL_DELAYS = Table(
    "final_delays",
    f"""{_KEY_COLUMNS}, timely_sightings bigint, late_sightings bigint, live_delay_s int,
    final_delay_s int, final_run_id bigint""",
)


def start_live_delays(landing: Landing, store: Warehouse) -> StreamingQuery:
    """Start a stream that updates ``live_delays`` and routes late rows to ``late_sightings``.

    Departures whose horizon has passed are evicted from ``live_delays`` to ``released_delays``.
    """
    return landing.start(STAGED_DEPARTURES, store, _plan_batch, "live_delays")


def apply_late_observations(spark: SparkSession, warehouse: Folder) -> DataFrame:
    """Rebuild ``final_delays`` by merging late observations with the timely ones. Idempotent."""

    def plan(tables: Tables) -> list[Change]:
        timely_df = tables.read(LIVE_DELAYS).union(tables.read(RELEASED_DELAYS))
        late_df = _to_states(tables.read(LATE_OBSERVATIONS))
        combined_df = timely_df.withColumn("is_late", lit(False)).unionByName(
            late_df.withColumn("is_late", lit(True))
        )
        final_df = aggregate(
            combined_df,
            *DEPARTURE_KEY,
            timely_sightings="sum(IF(is_late, 0, sightings))",
            late_sightings="sum(IF(is_late, sightings, 0))",
            live_delay_s="max_by(delay_seconds, run_id) FILTER (WHERE NOT is_late)",
            final_delay_s="max_by(delay_seconds, run_id)",
            final_run_id="max(run_id)",
        )
        return [Replace(FINAL_DELAYS, final_df)]

    return Warehouse(spark, warehouse).commit(plan).read(FINAL_DELAYS)


def stream_late_sightings(
    spark: SparkSession, source: Source, *, waves: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the staged observations, apply late ones, and return the live and final delays."""
    store = Warehouse(spark)
    batches = split_into_batches(
        open_tables(spark, source).read(STAGED_DEPARTURES), "landed_utc", waves
    )
    replay(batches, store, start_live_delays)
    return apply_late_observations(spark, store.folder)


def _plan_batch(tables: Tables, batch: DataFrame) -> Iterator[Change]:
    yield Insert(LATE_OBSERVATIONS, batch.where(f"NOT {IS_WITHIN_HORIZON}").distinct())

    timely_df = _to_states(batch.where(IS_WITHIN_HORIZON))
    processed_df = tables.read(
        TIMELY_RECEIPTS, collect_distinct_dates(timely_df, _DAY_COLUMN)
    )
    new_df = checkpoint_df(
        timely_df.distinct().join(processed_df, list(TIMELY_RECEIPTS.key), "left_anti")
    )
    yield Append(TIMELY_RECEIPTS, new_df)

    states_df = aggregate(
        new_df.unionByName(tables.read(LIVE_DELAYS)),
        *DEPARTURE_KEY,
        sightings="sum(sightings)",
        delay_seconds="max_by(delay_seconds, run_id)",
        run_id="max(run_id)",
    )
    is_expired = expr(HORIZON_END) < scalar_aggregate(batch, "max(landed_utc)")
    states_df = checkpoint_df(
        states_df.withColumn("is_over", is_expired.eqNullSafe(True))
    )
    yield Replace(LIVE_DELAYS, states_df.where("NOT is_over"))
    yield Append(RELEASED_DELAYS, states_df.where("is_over"))


def _to_states(observations_df: DataFrame) -> DataFrame:
    return observations_df.selectExpr(
        *DEPARTURE_KEY, "1L AS sightings", "run_id", "delay_seconds"
    )
