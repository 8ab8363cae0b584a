"""Assign documents to shards that are balanced by byte size, token count and row count.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011): groups are placed
largest first, each in the shard whose residual capacity has the greatest dot product with its
demand. The few heavy groups are packed together. The rest are hash-partitioned into buckets called
*lanes*, and each lane is packed into its share of the remaining capacity, which bounds task memory.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    expr,
    greatest,
    length,
    lit,
    pmod,
    regexp_count,
    row_number,
    xxhash64,
)

from flapboard.functions.frames import aggregate
from flapboard.llm.ragged import run_offsets
from flapboard.llm.tables import materialize
from flapboard.llm.tasks import Columns, map_groups

_DEMAND_COLUMNS = ("size", "tokens", "copies")
# A group is heavy if fewer than this many groups of its size fit in a shard.
_HEAVY_PER_SHARD = 64
_SLOT_BLOCKS = 4096


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    tokens: Column | None = None,
    lane_groups_per_shard: int = 64,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``tokens``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    The size is the text's UTF-8 byte length plus one for a separator. ``tokens`` is an expression
    for a row's token count and defaults to its word count. Identical texts form a group and share a
    shard. A group is placed in a shard with enough bytes left whenever one exists, so sizes are
    roughly equal unless a single group exceeds a shard's capacity. Slots are numbered consecutively
    from 0, in a deterministic pseudorandom order.

    Null text is treated as empty and a null token count as 0. Rows with null ids and duplicate rows
    each get a slot. Ties between groups are broken by digest. Other columns are ignored, and empty
    input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    content = coalesce(col(text).cast("binary"), lit(b""))
    tokens = regexp_count(text, lit(r"\S+")) if tokens is None else tokens
    doc_stats = docs.select(
        col(doc_id).alias("doc_id"),
        (length(content).cast("long") + 1).alias("size"),
        coalesce(tokens.cast("long"), lit(0)).alias("tokens"),
        crc32(content).alias("text_crc32"),
        # Hash collisions are harmless: the colliding texts just share a shard.
        xxhash64(content).alias("digest"),
    )
    doc_stats = materialize(doc_stats, "sizes")
    groups = aggregate(
        doc_stats, "digest", size="sum(size)", tokens="sum(tokens)", copies="count(*)"
    )
    assignments = _pack_groups(
        materialize(groups, "groups"), shards, lane_groups_per_shard * shards
    )
    return _with_slots(materialize(doc_stats.join(assignments, "digest"), "shards"))


def write_shards(
    docs: DataFrame,
    assignments: DataFrame,
    path: str,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write a new directory with a ``shard=N`` partition for each shard from :func:`assign_shards`.

    Files contain ``slot``, ``doc_id`` and ``text``, sorted by slot. Large shards span many files.
    """
    texts = docs.select(col(doc_id).alias("id"), coalesce(text, lit("")).alias("text"))
    join_condition = expr("doc_id <=> id AND text_crc32 = crc32(binary(text))")
    joined = assignments.join(texts.distinct(), join_condition).select(
        "shard", "slot", "doc_id", "text"
    )
    ordered = joined.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _pack_groups(groups: DataFrame, shards: int, groups_per_lane: int) -> DataFrame:
    """Assign a ``shard`` to each group, keyed by ``digest``."""
    sums = [F.sum(name) for name in _DEMAND_COLUMNS]
    n_groups, *totals = groups.agg(count("*"), *sums).first()
    capacity = np.array([max(total or 0, 1) for total in totals]) / shards
    residual = np.tile(capacity, (shards, 1))
    load_ratios = [
        col(name) / limit
        for name, limit in zip(_DEMAND_COLUMNS, capacity.tolist(), strict=True)
    ]
    is_heavy = greatest(*load_ratios) * _HEAVY_PER_SHARD > 1

    def pack(subset: DataFrame, lane: Column, fills: bool) -> DataFrame:
        pack_lanes = partial(
            _pack_lanes, residual=residual.copy(), unit=capacity, fills=fills
        )
        schema = "digest long, size long, tokens long, copies long, shard int"
        return map_groups(
            subset.withColumn("lane", lane.cast("long")), "lane", pack_lanes, schema
        )

    heavy = materialize(pack(groups.where(is_heavy), lit(0), fills=False), "heavy")
    for shard, *load in heavy.groupBy("shard").agg(*sums).collect():
        residual[shard] -= load
    light = pack(
        groups.where(~is_heavy),
        pmod("digest", lit(n_groups // groups_per_lane + 1)),
        True,
    )
    return heavy.union(light).select("digest", "shard")


def _pack_lanes(
    groups: pa.RecordBatch, residual: np.ndarray, unit: np.ndarray, fills: bool
) -> Columns:
    """Pack each lane into ``residual``, scaled to the lane's total demand if ``fills`` is set."""
    groups = groups.sort_by([("lane", "ascending"), ("digest", "ascending")])
    demands = np.column_stack(
        [groups[name].to_numpy() for name in _DEMAND_COLUMNS]
    ).astype(float)
    available = np.maximum(residual, 0) * (residual[:, :1] > 0)
    lanes, assignments = groups["lane"].to_numpy(), []
    for start, end in pairwise(run_offsets(lanes)):
        lane_demands = demands[start:end]
        capacities = (
            available * lane_demands.sum(axis=0) / np.maximum(available.sum(axis=0), 1)
            if fills
            else available
        )
        # Rotate the tie-breaking order per lane so that small imbalances do not accumulate.
        shard_order = np.roll(np.arange(len(available)), -lanes[start])
        assignments.append(
            shard_order[
                place_groups(lane_demands / unit, capacities[shard_order] / unit)
            ]
        )
    return *groups.select(["digest", *_DEMAND_COLUMNS]).columns, np.concatenate(
        assignments
    )


def place_groups(demands: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Assign each demand vector a bin where its first dimension fits, or else overflows least."""
    residual = capacities.astype(float)
    bins = np.empty(len(demands), int)
    for group in np.argsort(-demands.sum(axis=1), kind="stable"):
        demand = demands[group]
        fits = residual[:, 0] >= min(demand[0], residual[:, 0].max())
        bins[group] = np.where(fits, (residual * demand).sum(axis=1), -np.inf).argmax()
        residual[bins[group]] -= demand
    return bins


def _with_slots(df: DataFrame) -> DataFrame:
    """Number each shard's rows block by block to avoid sorting a whole shard in one task."""
    df = df.withColumn("block", pmod(xxhash64("doc_id", "digest"), lit(_SLOT_BLOCKS)))
    block_sizes = aggregate(df, "shard", "block", members="count(*)")
    offset = F.sum("members").over(Window.partitionBy("shard").orderBy("block")) - col(
        "members"
    )
    row_num = row_number().over(
        Window.partitionBy("shard", "block").orderBy("doc_id", "digest")
    )
    with_offsets = df.join(
        block_sizes.withColumn("earlier", offset), ["shard", "block"]
    )
    slot = (col("earlier") + row_num - 1).alias("slot")
    return with_offsets.select("doc_id", "size", "tokens", "text_crc32", "shard", slot)
