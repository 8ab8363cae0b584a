"""Upsert station, vehicle and platform updates from ingestion runs into the dimensions.

Each merge is a single aggregation over the existing rows and the updates. Updates are partially
aggregated before the shuffle, so a station that appears on every board does not cause skew.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flapboard.functions.frames import aggregate
from flapboard.sources.literals import literal_df
from flapboard.sources.schemas import VEHICLE_TYPES, Table

# The documented vehicle types: code, label and description.
DOCUMENTED_TYPES = (
    ("IC", "InterCity", "Links the main cities with few stops."),
    ("S", "Suburban (S-train)", "Serves a city region on a numbered line."),
    ("L", "Local", "Stops at every station on its route."),
    ("P", "Peak-hour", "Adds commuter capacity on working days."),
    ("EXT", "Extra", "Put on for an event or an unusual crowd."),
    ("EC", "EuroCity", "Crosses a border at conventional speed."),
    ("ECD", "EuroCity Direct", "Crosses a border with fewer stops than a EuroCity."),
    ("EUR", "Eurostar", "International high-speed train."),
    ("ICE", "ICE", "High-speed train to and from Germany."),
    ("TGV", "TGV", "High-speed train to and from France."),
    ("THA", "Thalys", "Former high-speed brand that older data may still show."),
    (
        "T",
        "Other scheduled train",
        "In the timetable, but in none of the regular classes.",
    ),
    ("CHAR", "Charter", "Hired by a private party."),
    ("TRN", "Unclassified", "The board gave no class."),
    ("BUS", "Replacement bus", "Runs by road in place of a train."),
)

DISCOVERED_DESCRIPTION = "Discovered on a departure board; not documented yet."

_SENTINEL_RUN_ID = -(2**63)


def _attribute_columns(table: Table) -> list[str]:
    """Return the columns that are merged by taking the latest non-null value."""
    excluded = (*table.key, "is_hub", "first_seen_utc", "last_seen_utc", "streamed")
    return [name for name in table.columns if name not in excluded]


def with_stream_lineage(table: Table) -> Table:
    """Add the ``streamed`` lineage column, which is null until a stream changes the row.

    It records whether the stream inserted the row, and the source run of each attribute.
    """
    fields = ",".join(
        ["added:boolean", *(f"{name}:bigint" for name in _attribute_columns(table))]
    )
    return replace(table, schema=f"{table.schema}, streamed struct<{fields}>")


def merge_offers(
    table: Table,
    existing: DataFrame,
    updates: DataFrame,
    *,
    accept_late_runs: bool = False,
) -> DataFrame:
    """Upsert ``updates`` into a dimension extended by :func:`with_stream_lineage`.

    Each attribute takes its latest non-null value by run, and ``is_hub`` never reverts to false.
    Existing values are treated as older than any update, unless ``accept_late_runs`` is set and
    they were written by an earlier merge that also set it.
    """
    lineage = (
        "streamed" if accept_late_runs else f"CAST(NULL AS {table.types['streamed']})"
    )
    batch_first_seen = "min(first_seen_utc) FILTER (WHERE notes.added IS NOT TRUE)"
    merge_exprs = {
        "is_hub": "bool_or(is_hub)",
        "first_seen_utc": f"nvl({batch_first_seen}, least(min(first_seen_utc), min(seen_utc)))",
        "last_seen_utc": "greatest(max(last_seen_utc), max(seen_utc))",
        "streamed": "IF(count(run_id) = 0, any_value(streamed, true), NULL)",
    }
    lineage_fields = [f"{batch_first_seen} IS NULL AS added"]
    for name in _attribute_columns(table):
        source_run = f"nvl(run_id, notes.{name})"
        not_null = f"FILTER (WHERE {name} IS NOT NULL)"
        merge_exprs[name] = (
            f"max_by({name}, nvl({source_run}, {_SENTINEL_RUN_ID})) {not_null}"
        )
        lineage_fields.append(f"max({source_run}) {not_null} AS {name}")
    if accept_late_runs:
        merge_exprs["streamed"] = f"struct({', '.join(lineage_fields)})"
    combined = existing.selectExpr("*", f"{lineage} AS notes").unionByName(
        updates, allowMissingColumns=True
    )
    agg_exprs = {
        name: merge_exprs[name] for name in table.columns if name not in table.key
    }
    return aggregate(combined, *table.key, **agg_exprs)


def find_new_vehicle_types(
    existing: DataFrame, vehicle_updates: DataFrame
) -> DataFrame:
    """Return placeholder rows for codes missing from the type table, so every vehicle has a type."""
    new_types = (
        vehicle_updates.select("type_code")
        .distinct()
        .join(existing, "type_code", "left_anti")
    )
    defaults = {
        "label": col("type_code"),
        "description": lit(DISCOVERED_DESCRIPTION),
        "is_documented": lit(False),
    }
    return new_types.withColumns(defaults)


def upsert_documented_types(existing: DataFrame) -> DataFrame:
    """Upsert the ``DOCUMENTED_TYPES`` into the vehicle type table."""
    rows = [(*entry, True) for entry in DOCUMENTED_TYPES]
    other_types = existing.where(~col("type_code").isin([row[0] for row in rows]))
    return other_types.unionByName(
        literal_df(existing.sparkSession, rows, VEHICLE_TYPES.schema)
    )
