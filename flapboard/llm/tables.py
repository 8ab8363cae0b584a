"""Read input tables and materialize intermediate results to the cluster's shared storage."""

from pyspark.sql import DataFrame, SparkSession

from flapboard.session import unless_set
from flapboard.sources.scratch import create_scratch_folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``df`` to shared Parquet files so it is computed once and survives executor loss.

    Upstream shuffle files are cleaned up immediately, so a pipeline only needs enough disk for its
    largest step rather than for all steps combined.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    with unless_set(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
