"""Merge observations that arrive out of order and in arbitrary batches, as in a stream.

Every observation is appended to a journal, and the station-hours affected by a batch are replayed
from the records' baselines. As a result, late runs are applied in run order, duplicate rows count
once, and an already merged run is retracted if a later batch shows it has an implausible delay.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from flapboard.concurrency import run_concurrently
from flapboard.functions.frames import collect_distinct_dates, within_range_of
from flapboard.jobs.backlog import plan_records_write
from flapboard.operators.derived import is_plausible_delay
from flapboard.operators.merge import (
    MERGE_KEY,
    RECORDS_WITH_BASELINE,
    remerge_from_baseline,
)
from flapboard.operators.touched import (
    build_bloom_filter,
    touched,
    filter_untouched,
    with_bloom_bits,
    with_touched_flag,
)
from flapboard.sources.changes import Change, Insert
from flapboard.sources.journal import Journal
from flapboard.sources.schemas import STAGED_DEPARTURES, Table
from flapboard.sources.scratch import checkpoint_df, materialize_keys
from flapboard.sources.tables import Tables

RECEIVED_OBSERVATIONS = Table(
    "received_sightings", STAGED_DEPARTURES.schema, day_column="scheduled_departure_utc"
)

# The dates on which each run has observations, and whether any has an implausible delay.
RECEIVED_RUNS = Table(
    "received_runs",
    "run_id bigint, due_on date, is_rejected boolean",
    key=("run_id", "due_on", "is_rejected"),
    day_column="due_on",
)


class ReplayResult(NamedTuple):
    """Recomputed records, rejected runs' observations on those dates, and the changes to commit."""

    records: DataFrame
    rejected: DataFrame
    changes: list[Change]


def replay_affected_records(tables: Tables, observations: DataFrame) -> ReplayResult:
    """Append a batch of observations to the journal and recompute the affected records."""
    journal = Journal(tables, RECEIVED_OBSERVATIONS)
    run_dates = observations.select(
        "run_id",
        to_date("scheduled_departure_utc").alias("due_on"),
        (~is_plausible_delay(col("delay_seconds"))).alias("is_rejected"),
    )
    batch_dates, batch_runs = run_concurrently(
        tables.spark,
        [
            lambda: journal.append(observations),
            lambda: checkpoint_df(run_dates.distinct()),
        ],
    )
    previous_runs = tables.read(RECEIVED_RUNS)
    runs_in_range = previous_runs.where(within_range_of(batch_runs, "run_id"))
    retracted_runs = runs_in_range.join(
        batch_runs.where("is_rejected"), "run_id", "left_semi"
    )
    retracted_dates = collect_distinct_dates(retracted_runs, "due_on")
    affected_dates = {*batch_dates, *retracted_dates}

    rejected_run_ids = materialize_keys(
        previous_runs.union(batch_runs).where("is_rejected").select("run_id")
    )
    retracted_rows = journal.read(retracted_dates).join(
        rejected_run_ids, "run_id", "left_semi"
    )
    bloom_filter = checkpoint_df(
        build_bloom_filter(
            with_bloom_bits(observations[MERGE_KEY].union(retracted_rows[MERGE_KEY]))
        )
    )
    journal_rows = journal.read(affected_dates)
    accepted_rows = touched(with_touched_flag(journal_rows, bloom_filter)).join(
        rejected_run_ids, "run_id", "left_anti"
    )
    existing = with_touched_flag(
        tables.read(RECORDS_WITH_BASELINE, affected_dates), bloom_filter
    )
    replayed = checkpoint_df(remerge_from_baseline(touched(existing), accepted_rows))
    records = replayed.where("NOT is_gone")
    changes = [
        Insert(RECEIVED_RUNS, batch_runs),
        plan_records_write(
            tables, records, filter_untouched(existing), replayed.where("is_altered")
        ),
    ]
    return ReplayResult(
        records,
        journal_rows.join(rejected_run_ids, "run_id", "left_semi").distinct(),
        changes,
    )
