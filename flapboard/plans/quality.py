"""Data quality checks for constraints that a database would enforce but Parquet does not."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date

from flapboard.functions.frames import aggregate
from flapboard.functions.ratios import percentage, rounded_ratio
from flapboard.operators.derived import UNKNOWN_OCCUPANCY, is_plausible_delay
from flapboard.sources.literals import literal_df
from flapboard.sources.schemas import (
    DEPARTURE_KEY,
    INGESTION_RUNS,
    PLATFORMS,
    STATIONS,
    VEHICLES,
    VEHICLE_TYPES,
    Table,
)
from flapboard.sources.tables import Source, Tables, open_tables


class ForeignKey(NamedTuple):
    """A foreign key to ``parent``. Rows with a null in any key column are exempt."""

    columns: list[str]
    parent: Table

    def with_verdict(
        self, df: DataFrame, tables: Tables, flag_column: str
    ) -> DataFrame:
        """Add a boolean ``flag_column`` that is true for rows violating this foreign key."""
        parent_keys = (
            tables.read(self.parent).select(*self.parent.key).toDF(*self.columns)
        )
        joined = df.join(
            parent_keys.withColumn("is_known", lit(True)), self.columns, "left"
        )
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in self.columns)
        return joined.withColumn(
            flag_column, F.expr(f"{all_not_null} AND is_known IS NULL")
        ).drop("is_known")


DEPARTURE_FOREIGN_KEYS = {
    "station": ForeignKey(["station_id"], STATIONS),
    "destination": ForeignKey(["destination_station_id"], STATIONS),
    "vehicle": ForeignKey(["vehicle_id"], VEHICLES),
    "platform": ForeignKey(["station_id", "platform_code"], PLATFORMS),
}

FOREIGN_KEYS = {
    "departure_records": {
        **DEPARTURE_FOREIGN_KEYS,
        "first_run": ForeignKey(["first_seen_run_id"], INGESTION_RUNS),
        "last_run": ForeignKey(["last_seen_run_id"], INGESTION_RUNS),
    },
    "vehicles": {"vehicle_type": ForeignKey(["type_code"], VEHICLE_TYPES)},
    "platforms": {"platform_station": ForeignKey(["station_id"], STATIONS)},
    "scheduled_departures": {"schedule_station": ForeignKey(["station_id"], STATIONS)},
}


def find_staged_violations(staged: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per staged observation and violated ``rule``, with the ``bad_value``."""
    flagged = staged.withColumn(
        "delay_range", ~is_plausible_delay(col("delay_seconds"))
    )
    bad_value_exprs = {"delay_range": "CAST(delay_seconds AS STRING)"}
    for name, foreign_key in DEPARTURE_FOREIGN_KEYS.items():
        flagged = foreign_key.with_verdict(flagged, tables, f"unknown_{name}")
        bad_value_exprs[f"unknown_{name}"] = foreign_key.columns[-1]

    stack_args = ", ".join(
        f"'{rule}', {value}, {rule}" for rule, value in bad_value_exprs.items()
    )
    by_rule = flagged.where(" OR ".join(bad_value_exprs)).selectExpr(
        *staged.columns,
        f"stack({len(bad_value_exprs)}, {stack_args}) AS (rule, bad_value, is_broken)",
    )
    return by_rule.where("is_broken").drop("is_broken").distinct()


def audit_warehouse_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Count the violations of each uniqueness, range and foreign key constraint in the warehouse.

    Departures are scanned twice: once for their own constraints and once for all foreign keys.
    """
    tables = open_tables(spark, source)
    results = _check_record_rules(tables["departure_records"]).unionByName(
        _check_foreign_keys(tables)
    )
    return results.selectExpr(
        "rule", "table_name", "rows_checked", "violations", "violations = 0 AS passed"
    )


def reconcile_run_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return runs whose logged insert count differs from the number of records they saw first."""
    tables = open_tables(spark, source)
    logged_counts = tables["ingestion_runs"].selectExpr(
        "run_id", "status", "CAST(rows_inserted AS BIGINT) AS logged_inserted"
    )
    stored_counts = aggregate(
        tables["departure_records"],
        col("first_seen_run_id").alias("run_id"),
        stored_inserted="count(*)",
    )
    return (
        logged_counts.join(stored_counts, "run_id", "full")
        .fillna(0, ["stored_inserted"])
        .selectExpr("*", "stored_inserted - coalesce(logged_inserted, 0) AS difference")
        .where("difference != 0")
        .selectExpr(
            "*",
            """CASE WHEN status IS NULL THEN 'not logged'
                    WHEN difference < 0 THEN 'rows missing'
                    ELSE 'rows unaccounted' END AS finding""",
        )
    )


def data_quality_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return a one-row summary of the departure table's coverage and completeness."""
    count_exprs = {
        "row_count": "count(*)",
        "platform_unknown": "count_if(platform_code IS NULL)",
        "destination_missing": "count_if(destination_station_id IS NULL)",
        "occupancy_unknown": f"count_if(occupancy IS NULL OR occupancy = '{UNKNOWN_OCCUPANCY}')",
        "observed_once": "count_if(observation_count = 1)",
        "observation_sum": "sum(observation_count)",
        "confirmed_departed": "count_if(has_left)",
    }
    station_days = aggregate(
        open_tables(spark, source)["departure_records"],
        "station_id",
        to_date("scheduled_departure_local").alias("day"),
        earliest="min(scheduled_departure_local)",
        latest="max(scheduled_departure_local)",
        **count_exprs,
    )
    return aggregate(
        station_days,
        earliest_departure_local="min(earliest)",
        latest_departure_local="max(latest)",
        distinct_dates="count(DISTINCT day)",
        distinct_stations="count(DISTINCT station_id)",
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
    ).select(
        "row_count",
        "earliest_departure_local",
        "latest_departure_local",
        "distinct_dates",
        "distinct_stations",
        "platform_unknown",
        percentage("platform_unknown", "row_count").alias("pct_platform_unknown"),
        "destination_missing",
        "occupancy_unknown",
        percentage("occupancy_unknown", "row_count").alias("pct_occupancy_unknown"),
        "observed_once",
        rounded_ratio("observation_sum", "row_count").alias("avg_observations"),
        "confirmed_departed",
    )


def _check_record_rules(records: DataFrame) -> DataFrame:
    violation_exprs = {
        "duplicate_key": count("*") - 1,
        "delay_range": count_if(~is_plausible_delay(col("delay_seconds"))),
        "observation_count": F.expr("count_if(observation_count < 1)"),
        "seen_order": F.expr("count_if(last_seen_utc < first_seen_utc)"),
    }
    count_exprs = {"rows_checked": count("*"), **violation_exprs}
    by_key = records.groupBy(*DEPARTURE_KEY).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    totals = aggregate(by_key, **{name: f"nvl(sum({name}), 0)" for name in count_exprs})
    results = totals.unpivot(
        "rows_checked", list(violation_exprs), "rule", "violations"
    )
    return results.withColumn("table_name", lit("departure_records"))


def _check_foreign_keys(tables: Tables) -> DataFrame:
    """Count violations per foreign key, aggregating all key values for a single lookup join."""
    zero_rows = [
        (rule, table, 0, 0) for table in FOREIGN_KEYS for rule in FOREIGN_KEYS[table]
    ]
    child_dfs, parent_dfs = [], {}
    for table, foreign_keys in FOREIGN_KEYS.items():
        stack_args = []
        for rule, (columns, parent) in foreign_keys.items():
            stack_args.append(
                f"'{rule}', '{table}', {_qualified_key_expr(parent, columns)}"
            )
            parent_dfs[parent] = tables.read(parent).selectExpr(
                _qualified_key_expr(parent, parent.key), "true"
            )
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (rule, table_name, key)"
        child_dfs.append(tables[table].selectExpr(stack_expr))

    key_counts = (
        reduce(DataFrame.union, child_dfs).groupBy("rule", "table_name", "key").count()
    )
    parent_keys = reduce(DataFrame.union, parent_dfs.values()).toDF("key", "is_known")
    checked = key_counts.join(parent_keys, "key", "left").selectExpr(
        "rule", "table_name", "count", "IF(key IS NULL OR is_known, 0, count) AS broken"
    )
    zero_counts = literal_df(
        tables.spark, zero_rows, "rule string, name string, count int, broken int"
    )
    sum_exprs = {"rows_checked": "sum(count)", "violations": "sum(broken)"}
    return aggregate(checked.union(zero_counts), "rule", "table_name", **sum_exprs)


def _qualified_key_expr(parent: Table, columns: Sequence[str]) -> str:
    """Return SQL encoding the table and key as a unique string, or null if any key part is null."""
    parts = (
        f"length({column}), ':', {column}"
        for column in map("string({})".format, columns)
    )
    return f"concat('{parent.name}:', {', '.join(parts)})"
