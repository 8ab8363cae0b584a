"""Merge typed observations into the departure table as they arrive, exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery

from flapboard.functions.frames import aggregate
from flapboard.jobs.backlog import REJECTED_OBSERVATIONS
from flapboard.jobs.late_runs import replay_affected_records
from flapboard.operators.merge import RECORDS_WITH_BASELINE
from flapboard.sources.changes import Change, Insert
from flapboard.sources.schemas import STAGED_DEPARTURES
from flapboard.sources.scratch import checkpoint_df, materialize_keys
from flapboard.sources.tables import Source, Tables, open_tables
from flapboard.sources.warehouse import Warehouse, open_warehouse
from flapboard.streaming.landing import (
    DEFAULT_NUM_BATCHES,
    Landing,
    replay,
    batch_index,
    compute_batch_boundaries,
)


def start_sighting_merge(landing: Landing, store: Warehouse) -> StreamingQuery:
    """Start the merge stream. Arrival order, batching and redelivery do not affect the result.

    A run may span multiple files and batches. A run with an implausible delay is still rejected in
    full, even if some of its rows were merged before that delay arrived.
    """
    return landing.start(STAGED_DEPARTURES, store, _plan_batch, "sighting_merge")


def streamed_records(tables: Tables) -> DataFrame:
    """Return the departures that were last inserted or updated by a stream."""
    records_df = tables.read(RECORDS_WITH_BASELINE)
    return records_df.where("baseline IS NOT NULL").drop("record_id", "baseline")


def split_into_batches_by_run(staged_df: DataFrame, waves: int) -> list[DataFrame]:
    """Split observations by arrival time into up to ``waves`` batches, keeping each run together.

    Rows are assigned by their own arrival time. Only runs that span a batch boundary need a lookup.
    """
    arrival_aggs = {"began": "min(landed_utc)", "ended": "max(landed_utc)"}
    runs_df = checkpoint_df(aggregate(staged_df, "run_id", **arrival_aggs))
    boundaries = compute_batch_boundaries(runs_df, "began", waves)
    first_batch = batch_index("began", boundaries)
    spanning_df = runs_df.where(first_batch != batch_index("ended", boundaries)).select(
        "run_id", first_batch.alias("wave")
    )
    joined_df = staged_df.join(materialize_keys(spanning_df), "run_id", "left")
    assigned_batch = coalesce("wave", batch_index("landed_utc", boundaries))
    return [
        joined_df.where(assigned_batch == i).drop("wave")
        for i in range(len(boundaries) + 1)
    ]


def stream_merge_sightings(
    spark: SparkSession, source: Source, *, waves: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the staged observations into the stored departures and return the changed records."""
    batches = split_into_batches_by_run(
        open_tables(spark, source).read(STAGED_DEPARTURES), waves
    )
    store = open_warehouse(spark, source, None)
    return streamed_records(replay(batches, store, start_sighting_merge))


def _plan_batch(tables: Tables, batch: DataFrame) -> list[Change]:
    replay_result = replay_affected_records(tables, batch)
    return [
        Insert(REJECTED_OBSERVATIONS, replay_result.rejected),
        *replay_result.changes,
    ]
