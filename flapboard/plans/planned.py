"""Scheduled traffic across all timetable stops and dates, free of sampling bias from polling."""

from pyspark.sql import DataFrame, SparkSession

from flapboard.functions.frames import aggregate
from flapboard.operators.derived import UNKNOWN_PLATFORM
from flapboard.operators.ranking import with_count_rank
from flapboard.operators.timetable import (
    SECONDS_PER_DAY,
    count_departures_per_call,
    get_active_services,
)
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Source, open_tables

_HOUR_EXPR = f"pmod(departure_secs, {SECONDS_PER_DAY}) DIV 3600"

# Maps each ranking to the (scope, item) SQL expressions used to group calls.
_RANKINGS = {
    "hour": ("'network'", f"lpad(string({_HOUR_EXPR}), 2, '0')"),
    "platform": (
        "gtfs_station_id",
        f"nvl(nullif(platform_code, ''), '{UNKNOWN_PLATFORM}')",
    ),
    "morning destination": ("'network'", f"IF({_HOUR_EXPR} < 12, trip_headsign, NULL)"),
}


def rank_planned_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Hours, each stop's platforms and morning destinations, ranked by departures and by calls.

    A call is a line of the timetable, and departs once on each date that its service runs. So the
    two ranks part where rare services fill many lines. Calls that give the same stop, time and
    train number make one departure: that of the latest service date's last call.
    """
    tables = open_tables(spark, source)
    calls_df = tables["timetable_calls"].where("gtfs_station_id IS NOT NULL")
    departure_counts_df = count_departures_per_call(
        calls_df, get_active_services(tables["service_dates"])
    )
    active_calls_df = calls_df.join(departure_counts_df, "call_id")
    stack_args = ", ".join(
        f"'{name}', {scope}, {item}" for name, (scope, item) in _RANKINGS.items()
    )
    unpivoted_df = active_calls_df.selectExpr(
        f"stack({len(_RANKINGS)}, {stack_args}) AS (ranking, scope, item)", "departures"
    )
    count_aggs = {"departures": "sum(departures)", "calls": "count(*)"}
    totals_df = aggregate(
        unpivoted_df.where("item IS NOT NULL"), "ranking", "scope", "item", **count_aggs
    )
    ranked_df = checkpoint_df(totals_df)
    for name in count_aggs:
        ranked_df = with_count_rank(
            ranked_df, f"{name}_rank", name, ["ranking", "scope"]
        )
    return ranked_df.select(*totals_df.columns, "departures_rank", "calls_rank")
