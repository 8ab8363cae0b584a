"""Delay propagation between a train's consecutive stops and between trains sharing a platform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from flapboard.functions.clock import epoch_minute
from flapboard.functions.frames import aggregate, join_summary
from flapboard.operators.derived import STRICT_ON_TIME_S
from flapboard.operators.sequences import find_roots, with_previous
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Source, Tables, open_tables

_PLATFORM_KEY = ["station_id", "platform_code"]


def delay_carryover_between_hubs(
    spark: SparkSession, source: Source, *, max_leg_minutes: int = 120
) -> DataFrame:
    """Compute the delay carried over and added between each pair of consecutive stops."""
    running_df = _running_departures(open_tables(spark, source))
    lag_columns = ("station_id", "delay_seconds")
    stops_df = _with_previous_stop(
        running_df, "origin", ["vehicle_id"], max_leg_minutes, *lag_columns
    )
    legs_df = stops_df.where(
        f"origin.station_id != station_id AND {_within_minutes('origin', max_leg_minutes)}"
    )
    station_pairs_df = aggregate(
        legs_df,
        col("origin.station_id").alias("from_station_id"),
        col("station_id").alias("to_station_id"),
        legs="count(*)",
        avg_delay_from_s="avg(origin.delay_seconds)",
        avg_delay_added_s="avg(CAST(delay_seconds AS BIGINT) - origin.delay_seconds)",
        late_at_from="count_if(origin.is_late)",
        still_late="count_if(origin.is_late AND is_late)",
        newly_late="count_if(NOT origin.is_late AND is_late)",
    )
    return station_pairs_df.selectExpr(
        "*", "try_divide(still_late, late_at_from) AS carryover_rate"
    )


def delay_propagation_roots(
    spark: SparkSession,
    source: Source,
    *,
    train_minutes: int = 120,
    platform_minutes: int = 15,
) -> DataFrame:
    """Trace each late departure back to the root departure where its delay originated.

    A departure's parent is its train's previous stop, if that was late and scheduled at most
    ``train_minutes`` earlier. Otherwise it is the previous departure from the same platform, if
    that was late and scheduled at most ``platform_minutes`` earlier.
    """
    stops_df = _running_departures(open_tables(spark, source))
    stops_df = _with_late_parent(stops_df, "by_train", ["vehicle_id"], train_minutes)
    stops_df = _with_late_parent(
        stops_df, "by_platform", _PLATFORM_KEY, platform_minutes
    )
    late_df = checkpoint_df(
        stops_df.where("is_late").selectExpr(
            "record_id",
            "station_id",
            "delay_seconds",
            "coalesce(by_train, by_platform) AS parent_record_id",
            """CASE WHEN by_train IS NOT NULL THEN 'train'
                    WHEN by_platform IS NOT NULL THEN 'platform'
                    ELSE 'root' END AS link""",
        )
    )

    forest_df = late_df.selectExpr("record_id AS node", "parent_record_id AS parent")
    node_roots_df = find_roots(forest_df).toDF("record_id", "root_record_id", "depth")
    tree_sizes_df = aggregate(
        node_roots_df, "root_record_id", affected_departures="count(*)"
    )
    roots_df = late_df.where("link = 'root'").selectExpr(
        "record_id AS root_record_id", "station_id AS root_station_id"
    )
    enriched_df = join_summary(
        node_roots_df, tree_sizes_df.join(roots_df, "root_record_id"), "root_record_id"
    )
    return late_df.join(enriched_df, "record_id").select(
        *late_df.columns,
        "root_record_id",
        "root_station_id",
        "depth",
        "affected_departures",
    )


def _running_departures(tables: Tables) -> DataFrame:
    running_df = tables["departure_records"].where("NOT is_canceled")
    return running_df.withColumn("is_late", col("delay_seconds") >= STRICT_ON_TIME_S)


def _with_previous_stop(
    stops_df: DataFrame,
    output_col: str,
    keys: list[str],
    lookback_minutes: int,
    *columns: str,
) -> DataFrame:
    """Add the previous stop's time, ``is_late`` and ``columns`` as a struct, partitioned by ``keys``."""
    time_col = "scheduled_departure_utc"
    order_by = [time_col, "record_id"]
    scheduled_minute = epoch_minute(time_col)
    stop_struct = struct(time_col, "is_late", *columns)
    return with_previous(
        stops_df,
        output_col,
        stop_struct,
        keys=keys,
        order=order_by,
        clock=scheduled_minute,
        reach=lookback_minutes,
    )


def _with_late_parent(
    stops_df: DataFrame, output_col: str, keys: list[str], lookback_minutes: int
) -> DataFrame:
    """Add the record ID of the previous stop with the same non-null ``keys``.

    The ID is null unless that stop was late and scheduled at most ``lookback_minutes`` earlier.
    """
    # A stop with a null key has no predecessor, so isolate it in its own window partition.
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    stops_df = stops_df.withColumn(
        "loner", expr(f"IF({keys_not_null}, NULL, record_id)")
    )
    stops_df = _with_previous_stop(
        stops_df, output_col, [*keys, "loner"], lookback_minutes, "record_id"
    )
    parent_id = expr(
        f"IF({output_col}.is_late AND {_within_minutes(output_col, lookback_minutes)}, {output_col}.record_id, NULL)"
    )
    return stops_df.withColumn(output_col, parent_id)


def _within_minutes(previous_col: str, minutes: int) -> str:
    upper_bound = (
        f"{previous_col}.scheduled_departure_utc + INTERVAL {minutes:d} MINUTES"
    )
    return f"scheduled_departure_utc <= {upper_bound}"
