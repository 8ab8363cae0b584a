"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from flapboard.functions.frames import broadcast_if_small
from flapboard.sources.files import HadoopFileSystem


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting the checkpoint directory if it is unset.

    Falls back to a temporary folder in local mode only.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _create_temp_folder(spark, tempfile.gettempdir(), "shared")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that exists until the application exits."""
    return _create_temp_folder(spark, get_shared_folder(spark), purpose)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_keys(keys_df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of bigint keys and add a broadcast hint if it is small enough.

    Spark only detects that a filtered join side is small after it has shuffled the other side.
    """
    keys_df = checkpoint_df(keys_df)
    return broadcast_if_small(keys_df, keys_df.count())


def _create_temp_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    folder = f"{parent}/flapboard-{purpose}-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, folder).create_transient_folder(folder)
    return folder
