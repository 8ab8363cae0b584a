"""Load saved JSON responses into Parquet landing tables, which downstream jobs read much faster."""

from pyspark.sql import DataFrame, SparkSession

from flapboard.sources.answers import read_board_files, read_catalogue_files
from flapboard.sources.files import HadoopFileSystem
from flapboard.sources.schemas import BOARD_POLLS, CATALOGUE_PULLS, Table
from flapboard.sources.tables import Folder, open_parquet_tables


def land_board_files(
    spark: SparkSession, files: Folder, landed: Folder, *, trigger_source: str = "local"
) -> DataFrame:
    """Append a folder's new ``RUNID_STATION.json`` boards to ``board_polls``; return the table."""
    return _land_responses(
        read_board_files(spark, files, trigger_source), BOARD_POLLS, landed
    )


def land_catalogue_files(
    spark: SparkSession, files: Folder, landed: Folder
) -> DataFrame:
    """Append new ``RUNID.json`` station lists to ``catalogue_pulls``; return the table."""
    return _land_responses(read_catalogue_files(spark, files), CATALOGUE_PULLS, landed)


def _land_responses(responses: DataFrame, table: Table, landed: Folder) -> DataFrame:
    spark = responses.sparkSession
    existing_tables = open_parquet_tables(spark, landed)
    path = existing_tables.layouts[table.name].base
    if HadoopFileSystem(spark, path).exists(path):
        responses = responses.join(existing_tables.read(table), "run_id", "left_anti")
    responses.hint("rebalance").write.mode("append").parquet(path)
    return open_parquet_tables(spark, landed).read(table)
