"""Tile the pairwise comparisons of skewed buckets to spread them across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from flapboard.functions.frames import aggregate, join_summary


def assign_tiles(
    left: DataFrame, right: DataFrame, block_size: int, weight: str = "1"
) -> tuple[DataFrame, DataFrame]:
    """Replace ``bucket`` with a ``tile`` join key in two DataFrames that also have an ``id``.

    Each left/right pair of rows in a bucket shares exactly one tile. Within a tile, the SQL
    expression ``weight`` sums to at most roughly ``block_size`` per side. Buckets present on only
    one side are dropped.
    """
    left_weights = left.selectExpr("bucket", f"{weight} AS on_left", "0 AS on_right")
    block_counts = aggregate(
        left_weights.union(right.selectExpr("bucket", "0", weight)),
        "bucket",
        left_blocks=f"ceil(sum(on_left) / {block_size})",
        right_blocks=f"ceil(sum(on_right) / {block_size})",
    ).where("left_blocks > 0 AND right_blocks > 0")
    left, right = (
        join_summary(df, block_counts, "bucket", "inner") for df in (left, right)
    )
    return _replicate_to_tiles(left, "left", "right"), _replicate_to_tiles(
        right, "right", "left"
    )


def assign_cross_join_tiles(
    left: DataFrame, right: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``tile`` join key to two DataFrames with an ``id``, treating all rows as one bucket."""
    grid_columns = {
        "bucket": lit(0),
        "left_blocks": lit(left.count() // block_size + 1).cast("long"),
        "right_blocks": lit(right.count() // block_size + 1).cast("long"),
    }
    left = left.withColumns(grid_columns)
    right = right.withColumns(grid_columns)
    return _replicate_to_tiles(left, "left", "right"), _replicate_to_tiles(
        right, "right", "left"
    )


def _replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Hash each row to a block of ``side`` and replicate it for every block of ``other_side``."""
    replicated = df.selectExpr(
        "*",
        f"pmod(xxhash64(id), {side}_blocks) AS {side}_block",
        f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
    )
    tiled = replicated.withColumn(
        "tile", xxhash64("bucket", "left_block", "right_block")
    )
    return tiled.drop(
        "bucket", "left_blocks", "right_blocks", "left_block", "right_block"
    )
