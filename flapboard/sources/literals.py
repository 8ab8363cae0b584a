"""Small literal DataFrames, such as seed rows and parameter lists."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from flapboard.sources.schemas import parse_column_types


def literal_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Embed ``rows`` as a plan literal. Unlike ``createDataFrame``, this needs no Python worker."""
    columns = parse_column_types(schema)
    rows_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    rows_array = from_json(lit(rows_json), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(rows_array))


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    return literal_df(spark, [], schema).limit(0)
