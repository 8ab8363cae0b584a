"""Approximate nearest-neighbour search by cosine similarity, using multiprobe p-stable LSH.

For unit vectors, maximising cosine similarity is equivalent to minimising Euclidean distance. Each
row is assigned to one bucket per hash table, and each query probes its most likely buckets. Pairs
that share a bucket are scored exactly, and candidates from all tables are merged into one ranking.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dense_rank, desc, lit, size, xxhash64

from flapboard.llm.projections import StableHashes, fit_hashes
from flapboard.llm.ragged import Ragged, concat_ranges, run_offsets
from flapboard.llm.tables import materialize
from flapboard.llm.tasks import Columns, with_computed_columns, map_groups
from flapboard.llm.tiles import assign_cross_join_tiles, assign_tiles

_TILE_SIDE = 512
_BATCH_BYTES = 1 << 22
# Well above the rounding error of a dot product of unit vectors.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    tables: int = 6,
    tables_at_once: int = 2,
    recall: float = 0.97,
    fit_queries: int = 200,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find the approximate ``k`` nearest rows for each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact cosine similarity in double
    precision. Ties are broken by the smaller id, and a query never matches the row with its own id.
    Bucket width and the numbers of hash functions and probes are tuned to reach ``recall`` against
    brute force on at most ``fit_queries`` queries, sampled by hash. A query with fewer than ``k``
    candidates falls back to brute force. Each hash table shuffles every vector once, so
    ``tables_at_once`` limits disk usage; it does not affect the result.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite component. Shorter vectors are zero-padded. Duplicate ids are deduplicated by
    keeping the minimum vector. Other columns are ignored, and empty input returns no rows.
    """
    if min(k, tables, tables_at_once) < 1:
        raise ValueError("k, tables and tables_at_once must be at least 1")
    rows, queries, dimensions = _prepare_vectors(rows, queries, k, vec_id, vector)
    hashes = _fit_hashes(rows, queries, dimensions, k, tables, recall, fit_queries)
    if hashes is None:
        return _rank_all_pairs(rows, queries, dimensions, k)
    row_buckets = _assign_buckets(rows, hashes.buckets, dimensions, tables)
    query_buckets = _assign_buckets(queries, hashes.probe_sequences, dimensions, tables)

    def search_tables(first_table: int) -> DataFrame:
        in_batch = col("table").between(first_table, first_table + tables_at_once - 1)
        batch_buckets = (
            df.where(in_batch).drop("table") for df in (row_buckets, query_buckets)
        )
        row_tiles, query_tiles = assign_tiles(*batch_buckets, _TILE_SIDE)
        nearest = _rank_within_tiles(
            row_tiles.join(rows, "id"), query_tiles.join(queries, "id"), dimensions, k
        )
        return materialize(nearest, "candidates")

    candidates = reduce(
        DataFrame.union, map(search_tables, range(0, tables, tables_at_once))
    )
    neighbours = materialize(_select_top_k(candidates, k), "neighbours")

    complete_ids = neighbours.where(col("rank") == k).select("query_id")
    incomplete_queries = materialize(
        queries.join(complete_ids.toDF("id"), "id", "left_anti"), "queries"
    )
    if incomplete_queries.isEmpty():
        return neighbours
    complete_results = neighbours.join(complete_ids, "query_id", "left_semi")
    return complete_results.union(
        _rank_all_pairs(rows, incomplete_queries, dimensions, k)
    )


def exact_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Compute ``nearest_neighbours`` exactly by tiled brute force, for small query sets."""
    return _rank_all_pairs(*_prepare_vectors(rows, queries, k, vec_id, vector), k)


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(try_divide(count(hit), count(*)), 1)").first()[0]


def _prepare_vectors(
    rows: DataFrame, queries: DataFrame, k: int, vec_id: str, vector: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return the valid rows and queries as ``id`` and ``vector``, and the maximum dimension."""

    def clean_vectors(df: DataFrame) -> DataFrame:
        df = df.select(
            col(vec_id).cast("long").alias("id"), col(vector).alias("vector")
        )
        is_valid = "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
        df = df.where(f"id IS NOT NULL AND {is_valid}")
        return df.groupBy("id").agg(F.min("vector").alias("vector"))

    # Identical vectors tie on score, so only those with the k + 1 smallest ids can be neighbours.
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = (
        clean_vectors(rows)
        .withColumn("place", row_number)
        .where(col("place") <= k + 1)
        .drop("place")
    )
    rows = materialize(rows, "vectors")
    queries = materialize(clean_vectors(queries), "queries")
    return rows, queries, rows.union(queries).agg(F.max(size("vector"))).first()[0] or 1


def _fit_hashes(
    rows: DataFrame,
    queries: DataFrame,
    dimensions: int,
    k: int,
    tables: int,
    recall: float,
    fit_queries: int,
) -> StableHashes | None:
    """Fit hashes to the exact neighbours of sampled queries, or return None if they have none."""
    sample = materialize(queries.orderBy(xxhash64("id")).limit(fit_queries), "queries")
    ground_truth = _rank_all_pairs(rows, sample, dimensions, k)
    ground_truth = ground_truth.join(sample.toDF("query_id", "query"), "query_id")
    pairs = (
        rows.toDF("vec_id", "vector").join(broadcast(ground_truth), "vec_id").toArrow()
    )
    if not len(pairs):
        return None
    unit_vectors = [
        _to_unit_vectors(pairs[name].combine_chunks(), dimensions)
        for name in ("query", "vector")
    ]
    return fit_hashes(*unit_vectors, rows.count(), tables, recall)


def _assign_buckets(
    rows: DataFrame,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
    dimensions: int,
    tables: int,
) -> DataFrame:
    """Return each row's ``id`` with every assigned ``bucket`` and that bucket's hash ``table``."""

    def find_buckets(vectors: pa.Array) -> Columns:
        keys = bucket_fn(_to_unit_vectors(vectors, dimensions))
        return [
            Ragged(keys.ravel(), np.arange(len(keys) + 1) * keys[0].size).to_lists()
        ]

    bucketed = with_computed_columns(
        rows, col("vector"), find_buckets, "buckets array<long>"
    )
    bucketed = materialize(bucketed.select("id", "buckets"), "buckets")
    exploded = bucketed.selectExpr(
        "id", "size(buckets) AS n", "posexplode(buckets) AS (at, bucket)"
    )
    return exploded.selectExpr("id", "bucket", f"at * {tables} DIV n AS table")


def _rank_all_pairs(
    rows: DataFrame, queries: DataFrame, dimensions: int, k: int
) -> DataFrame:
    return _rank_within_tiles(
        *assign_cross_join_tiles(rows, queries, _TILE_SIDE), dimensions, k
    )


def _rank_within_tiles(
    rows: DataFrame, queries: DataFrame, dimensions: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` among the rows that share a ``tile`` with it."""
    row_tiles = rows.select("tile", "id", "vector", lit(False).alias("is_query"))
    query_tiles = queries.select("tile", "id", "vector", lit(True).alias("is_query"))
    rerank = partial(_rerank, dimensions=dimensions, k=k)
    schema = "query_id long, vec_id long, score double"
    return _select_top_k(
        map_groups(row_tiles.union(query_tiles), "tile", rerank, schema, _BATCH_BYTES),
        k,
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct candidates for each query."""
    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", dense_rank().over(nearest_first))
    return (
        ranked.where(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )


def _rerank(tiles: pa.RecordBatch, dimensions: int, k: int) -> Columns:
    """Return the top ``k`` distinct rows for each query in a batch of tiles."""
    ids = tiles["id"].to_numpy()
    is_query = tiles["is_query"].to_numpy(zero_copy_only=False)
    vectors = _to_scaled_matrix(tiles["vector"], dimensions)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    unit_vectors = vectors / norms[:, None]
    dense_ids = np.unique(ids, return_inverse=True)[1]
    score_cutoffs = np.full(len(ids), -2.0)
    pairs = [np.empty((2, 0), int)]
    for start, end in pairwise(run_offsets(tiles["tile"].to_numpy())):
        indices = np.arange(start, end)
        tile_queries = indices[is_query[start:end]]
        tile_rows = indices[~is_query[start:end]]
        cosines = unit_vectors[tile_queries] @ unit_vectors[tile_rows].T
        cosines[ids[tile_queries, None] == ids[tile_rows]] = -np.inf
        if len(tile_rows) >= k:
            np.maximum.at(
                score_cutoffs,
                dense_ids[tile_queries],
                np.partition(cosines, -k, axis=1)[:, -k],
            )
        query_idx, row_idx = np.nonzero(
            cosines
            >= score_cutoffs[dense_ids[tile_queries], None] - _ROUNDING_TOLERANCE
        )
        pairs.append([tile_queries[query_idx], tile_rows[row_idx]])

    # Matrix product rounding depends on position, so rescore candidates consistently across tiles.
    query_idx, row_idx = np.concatenate(pairs, axis=1)
    dot_products = sum(
        column[query_idx] * column[row_idx]
        for column in np.ascontiguousarray(vectors.T)
    )
    scores = dot_products / (norms[query_idx] * norms[row_idx])
    order = np.lexsort((ids[row_idx], -scores, ids[query_idx]))
    order = order[run_offsets(ids[query_idx][order], ids[row_idx][order])[:-1]]
    order = order[concat_ranges(0, np.diff(run_offsets(ids[query_idx][order]))) < k]
    return ids[query_idx][order], ids[row_idx][order], scores[order]


def _to_scaled_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return vectors as float64 rows, scaled by powers of two to avoid overflow when squared."""
    matrix = np.zeros((len(vectors), dimensions))
    has_value = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[has_value] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dimensions)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
