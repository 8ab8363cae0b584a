"""Write DataFrames as Parquet using their table's declared schema."""

from pyspark.sql import DataFrame

from flapboard.sources.files import HadoopFileSystem
from flapboard.sources.schemas import Table
from flapboard.sources.tables import with_day

# Default Spark settings for a load. Values set explicitly on the session take precedence.
LOAD_SETTINGS = {
    # These tables expand to about 25 times their Parquet size in memory, where tasks sort them.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
    # A task writes up to a month of day partitions concurrently before falling back to a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.parquet.compression.codec": "zstd",
}
_ROW_GROUP_BYTES = 16 << 20


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the columns of ``df`` to match the schema of ``table``, if it has one."""
    if table.schema is None:
        return df
    casts = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.types.items()
    )
    return df.selectExpr(*casts)


def repartition_by_day(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance ``df`` by day, so small days produce few files and large days span many tasks."""
    return with_day(df, table).hint("rebalance", "day").drop("day")


def write_by_day(df: DataFrame, table: Table, folder: str) -> list[str]:
    """Write ``df`` to a new folder partitioned by day, and return the days written.

    There is no shuffle: each task writes one file per day in its partition.
    """
    writer = with_day(df, table).write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.partitionBy("day").parquet(folder)
    partitions = HadoopFileSystem(df.sparkSession, folder).names(f"{folder}/day=*")
    return [name.removeprefix("day=") for name in partitions]
