"""Read API responses from JSON files, for pollers that save each response as it arrives."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    substring_index,
    unix_seconds,
)

from flapboard.functions.clock import from_epoch
from flapboard.sources.schemas import BOARD_POLLS, CATALOGUE_PULLS

_FILE_NAME_PATTERN = r"^([0-9]+)(?:_(.+))?\.json$"


def read_board_files(
    spark: SparkSession, folder: str | os.PathLike, trigger_source: str = "local"
) -> DataFrame:
    """Read the ``RUNID_STATION.json`` files in ``folder`` as ``board_polls`` rows.

    ``STATION`` is the requested station. The file's modification time is the run's start time.
    """
    polls = _read_response_files(spark, folder).withColumns(
        {
            "trigger_source": lit(trigger_source),
            "invocation_id": lit(None).cast("string"),
            "requested_station": _extract_file_name_part(2),
            "landed_utc": col("started_utc"),
            "api_status_code": lit(200),
        }
    )
    return polls.select(*BOARD_POLLS.columns)


def read_catalogue_files(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    """Read the ``RUNID.json`` files in ``folder`` as ``catalogue_pulls`` rows."""
    return _read_response_files(spark, folder).select(*CATALOGUE_PULLS.columns)


def _read_response_files(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    files = spark.read.load(
        os.fspath(folder), format="binaryFile", pathGlobFilter="*.json"
    )
    run_id = _extract_file_name_part(1).try_cast("bigint")
    invalid_name_error = raise_error(
        concat(lit("the name does not start with a run id: "), "path")
    )
    return files.select(
        "path",
        coalesce(run_id, invalid_name_error).alias("run_id"),
        from_epoch(unix_seconds("modificationTime")).alias("started_utc"),
        col("content").cast("string").alias("payload"),
    )


def _extract_file_name_part(group: int) -> Column:
    return regexp_extract(substring_index("path", "/", -1), _FILE_NAME_PATTERN, group)
