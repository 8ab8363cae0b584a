"""Structured Streaming queries over incoming board polls."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flapboard.functions.clock import utc_now
from flapboard.functions.frames import collect_distinct_dates
from flapboard.jobs.ingest import QUARANTINED_POLLS, plan_load
from flapboard.operators.boards import parse_polls
from flapboard.sources.changes import Change
from flapboard.sources.journal import Journal
from flapboard.sources.schemas import BOARD_POLLS, DEPARTURE_RECORDS, Table
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Source, Tables, open_tables
from flapboard.sources.warehouse import Warehouse
from flapboard.streaming.landing import (
    DEFAULT_NUM_BATCHES,
    Landing,
    split_into_batches,
    replay,
)

_ROUTED_SCHEMA = f"{BOARD_POLLS.schema}, reason string"
_ACCEPTED = Table(
    "sorted_polls/verdict=accepted", _ROUTED_SCHEMA, day_column="started_utc"
)
_QUARANTINED = Table(
    "sorted_polls/verdict=quarantined", _ROUTED_SCHEMA, day_column="started_utc"
)


def start_poll_ingest(landing: Landing, store: Warehouse) -> StreamingQuery:
    """Ingest polls continuously, merging late-arriving polls into all tables in run order.

    The run log tracks which polls are loaded, so the stream itself holds no state that could grow.
    """

    def plan_batch(tables: Tables, polls: DataFrame) -> Iterator[Change]:
        return plan_load(tables, polls, utc_now(), accept_late_runs=True)

    return landing.start(BOARD_POLLS, store, plan_batch, "poll_ingest")


def start_poll_sorting(landing: Landing, store: Warehouse) -> StreamingQuery:
    """Sort polls into the folders ``verdict=accepted`` and ``verdict=quarantined``, each once.

    A repeat may come at any time, and is recognised in what those folders hold for its day.
    """
    return landing.start(BOARD_POLLS, store, _route_batch, "poll_sorting")


def sorted_polls(store: Warehouse) -> DataFrame:
    """Read the output of :func:`start_poll_sorting`; quarantined polls have a ``reason``."""
    tables = store.tables()
    return Journal(tables, _ACCEPTED).read().union(Journal(tables, _QUARANTINED).read())


def stream_ingest_polls(
    spark: SparkSession, source: Source, *, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the landed polls into an empty warehouse and return the resulting departures."""
    batches = split_into_batches(
        open_tables(spark, source).read(BOARD_POLLS), "landed_utc", num_batches
    )
    tables = replay(batches, Warehouse(spark), start_poll_ingest)
    return tables.read(DEPARTURE_RECORDS).drop("record_id")


def stream_poll_quarantine(
    spark: SparkSession, source: Source, *, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the landed polls through the routing stream and return the quarantined polls."""
    batches = split_into_batches(
        open_tables(spark, source).read(BOARD_POLLS), "landed_utc", num_batches
    )
    tables = replay(batches, Warehouse(spark), start_poll_sorting)
    return Journal(tables, _QUARANTINED).read().select(*QUARANTINED_POLLS.columns)


def _route_batch(tables: Tables, polls: DataFrame) -> list[Change]:
    """Append new polls to the accepted or quarantined journal, leaving no changes to commit."""
    accepted = Journal(tables, _ACCEPTED)
    quarantined = Journal(tables, _QUARANTINED)
    dates = collect_distinct_dates(polls, "started_utc")
    new_polls = polls.join(
        accepted.read(dates).union(quarantined.read(dates)), "run_id", "left_anti"
    )
    validated_polls = checkpoint_df(
        parse_polls(new_polls).selectExpr(*BOARD_POLLS.columns, "failure AS reason")
    )
    accepted.append(validated_polls.where("reason IS NULL"))
    quarantined.append(validated_polls.where("reason IS NOT NULL"))
    return []
