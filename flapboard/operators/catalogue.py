"""Parse the feed's station catalogue into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, transform

from flapboard.functions.arrays import last_per_key
from flapboard.functions.codes import country_from_uic, uic_from_station_id
from flapboard.functions.documents import parse_document, parse_objects
from flapboard.functions.frames import explode_non_null
from flapboard.functions.reuse import built_once
from flapboard.functions.text import as_coordinate, clean_text

STATION_FIELDS = """
    id string, name string, standardname string, locationX string, locationY string, `@id` string
"""


def parse_pulls(pulls: DataFrame) -> DataFrame:
    """Parse each catalogue pull into one row with an ``is_readable`` flag and a ``stations`` array.

    Stations are deduplicated within each pull, keeping the last entry.
    """
    documents = pulls.dropDuplicates(["run_id"]).withColumn(
        "document", parse_document("payload", "station array<string>")
    )
    stations = transform(
        parse_objects(col("document.station"), STATION_FIELDS), identified
    )
    valid_stations = F.filter(
        stations, lambda station: station["station_id"].isNotNull()
    )
    return documents.select(
        "run_id",
        "started_utc",
        expr("document IS NOT NULL AS is_readable"),
        last_per_key(valid_stations, "station_id").alias("stations"),
    )


def extract_stations(pulls: DataFrame) -> DataFrame:
    """Explode parsed pulls into typed station rows."""
    return to_station_dimension(explode_non_null(pulls, "stations", "station"))


def identified(info: Column) -> Column:
    """Build a ``(station_id, info)`` struct; the id is null if missing or blank."""
    return struct(clean_text(info["id"], 24).alias("station_id"), info.alias("info"))


def to_station_dimension(runs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select station dimension columns from runs with one :func:`identified` ``station`` each."""
    return runs.where("station.station_id IS NOT NULL").select(
        *_station_columns(), *extra_columns
    )


@built_once
def _station_columns() -> tuple[Column | str, ...]:
    uic_code = uic_from_station_id("station.station_id")
    standard_name = clean_text("station.info.standardname", 120)
    name = coalesce(
        clean_text("station.info.name", 120), standard_name, "station.station_id"
    )
    return (
        "run_id",
        "station.station_id",
        uic_code.alias("uic_code"),
        country_from_uic(uic_code).alias("country_code"),
        name.alias("name"),
        standard_name.alias("standard_name"),
        as_coordinate("station.info.locationY").alias("latitude"),
        as_coordinate("station.info.locationX").alias("longitude"),
        clean_text("station.info.`@id`", 200).alias("source_url"),
        col("started_utc").alias("seen_utc"),
    )
