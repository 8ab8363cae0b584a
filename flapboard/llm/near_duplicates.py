"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. Sets that share an LSH band of SetSketch registers
become candidates; a candidate pair is screened by the joint likelihood of its sketches, then
verified on the full sets. Two passes avoid expanding a bucket into all of its pairs:

1. Compare each member with its bucket's centre. This connects a cluster of near-duplicates with
   one edge per member, regardless of cluster size.
2. Compare members that are still in different components, since only they can change the result.
   An exact upper bound on their overlap prunes those that only share a passage. The rest are
   compared in bounded-size tiles, each as one matrix product yielding at most one edge per member.
"""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, coalesce, explode, expr, struct

from flapboard.functions.frames import aggregate, join_summary
from flapboard.llm.components import connected_components
from flapboard.llm.ragged import Ragged, run_offsets
from flapboard.llm.sketches import REGISTER_DTYPE, JointLikelihood, SetSketch
from flapboard.llm.tables import materialize
from flapboard.llm.tasks import (
    Columns,
    with_computed_columns,
    map_groups,
    sanitize_text,
)
from flapboard.llm.tiles import assign_tiles
from flapboard.llm.words import shingles, hash_whitespace_tokens
from flapboard.sources.scratch import materialize_keys

# Approximate number of shingles on each side of a tile; each set also adds a fixed overhead.
_TILE_SHINGLES = 1 << 17
_SET_OVERHEAD = 1 << 10
_COLUMN_BATCH_SIZE = 1 << 12
# A true match falls this far below its maximum log-likelihood with probability under 1e-7.
_PRUNING_THRESHOLD = 14


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    sketch: SetSketch = SetSketch(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Documents are linked if the Jaccard similarity
    of their shingle sets is at least ``threshold``. Each connected component is identified by its
    minimum id, and that document is kept.

    A null text or one with no words has no shingles and no links. A row with a null id has no
    links or component, and is kept. Duplicate rows get the same result; different texts with the
    same id share their links. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    measure = _SimilarityMeasure(
        shingle_words, Fraction(threshold).limit_denominator(10**6), sketch
    )
    texts = docs.select(
        F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")
    )
    schema = "digest binary, size long, registers binary"
    sketches = with_computed_columns(
        texts, sanitize_text("text"), measure.sketch_texts, schema
    ).drop("text")
    sketches = materialize(sketches, "sketches")
    distinct_sets = aggregate(
        sketches.where("size > 0 AND id IS NOT NULL"),
        "digest",
        "size",
        "registers",
        id="min(id)",
    )
    distinct_sets = materialize(distinct_sets, "sets")

    members = materialize(_assign_bucket_centres(distinct_sets, sketch), "members")
    candidates = texts.join(
        materialize_keys(members.select("id").distinct()), "id", "left_semi"
    )
    shingle_sets = with_computed_columns(
        candidates, sanitize_text("text"), measure.shingle_texts, "shingles array<long>"
    )
    shingle_sets = materialize(shingle_sets.drop("text"), "shingles")
    components = connected_components(
        _links_to_centres(members, distinct_sets, shingle_sets, measure)
    )
    merged_roots = connected_components(
        _links_between_components(components, members, shingle_sets, measure)
    )

    roots = _with_root(distinct_sets, components).join(
        merged_roots.toDF("root", "least"), "root", "left"
    )
    roots = roots.selectExpr("digest", "coalesce(least, root) AS root")
    component_id = expr("if(id IS NULL, NULL, coalesce(root, id))")
    return sketches.join(roots, "digest", "left").select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


@dataclass(frozen=True)
class _SimilarityMeasure:
    """Shingling, sketching and similarity checks that run on the executors."""

    width: int
    threshold: Fraction
    sketch: SetSketch

    def sketch_texts(self, texts: pa.Array) -> Columns:
        sets = self._sets(texts)
        digests = [blake2b(hashes, digest_size=16).digest() for hashes in sets.rows()]
        return (
            digests,
            sets.counts,
            [row.tobytes() for row in self.sketch.registers(sets)],
        )

    def shingle_texts(self, texts: pa.Array) -> Columns:
        hashes, offsets = self._sets(texts)
        return [Ragged(hashes.view(np.int64), offsets).to_lists()]

    def screen_pairs(self, pairs: pa.StructArray) -> Columns:
        left, right, *sizes = pairs.flatten()
        registers = self.sketch.unpack(left), self.sketch.unpack(right)
        likelihood = JointLikelihood(
            self.sketch, *registers, *(size.to_numpy() for size in sizes)
        )
        estimate = likelihood.estimate()
        threshold = float(self.threshold)
        log_ratio = likelihood.at(estimate) - likelihood.at(
            np.maximum(estimate, threshold)
        )
        return [(likelihood.ceiling >= threshold) & (log_ratio < _PRUNING_THRESHOLD)]

    def link_tiles(self, tiles: pa.RecordBatch) -> Columns:
        """Return edges from component roots to the minimum root they connect to within a tile."""
        sets = Ragged.of_lists(tiles["shingles"])
        roots = tiles["root"].to_numpy()
        is_left = tiles["is_left"].to_numpy(zero_copy_only=False)
        min_roots = roots.copy()
        for start, end in pairwise(run_offsets(tiles["tile"].to_numpy())):
            rows = np.arange(start, end)
            left = rows[is_left[rows]]
            right = rows[~is_left[rows]]
            left_sets = sets.take(left)
            right_sets = sets.take(right)
            left_matches, right_matches = np.nonzero(
                self.is_reached(
                    _intersection_sizes(left_sets, right_sets),
                    left_sets.counts[:, None],
                    right_sets.counts,
                )
            )
            left = left[left_matches]
            right = right[right_matches]
            while (min_roots[left] != min_roots[right]).any():
                np.minimum.at(min_roots, left, min_roots[right])
                np.minimum.at(min_roots, right, min_roots[left])
        return roots[min_roots < roots], min_roots[min_roots < roots]

    def is_reached[Counts: (Column, np.ndarray)](
        self, overlap: Counts, size: Counts, other_size: Counts
    ) -> Counts:
        """Check whether Jaccard similarity meets the threshold, in exact 64-bit arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= (size + other_size) * numerator

    def _sets(self, texts: pa.Array) -> Ragged:
        ngrams = shingles(hash_whitespace_tokens(texts), self.width)
        for hashes in ngrams.rows():
            hashes.sort()
        run_starts = run_offsets(ngrams.values, ngrams.owners)[:-1]
        return Ragged(
            ngrams.values[run_starts], np.searchsorted(run_starts, ngrams.offsets)
        )


def _intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size of each left set with each right set."""
    shared = np.intersect1d(left.values, right.values)
    overlaps = np.zeros((len(left.counts), len(right.counts)), np.int64)

    def build_membership_matrix(sets: Ragged, columns: np.ndarray) -> np.ndarray:
        column_indices = np.searchsorted(columns[:-1], sets.values)
        is_present = columns[column_indices] == sets.values
        matrix = np.zeros((len(sets.counts), len(columns)), np.float32)
        matrix[sets.owners[is_present], column_indices[is_present]] = 1
        return matrix

    for start in range(0, len(shared), _COLUMN_BATCH_SIZE):
        columns = shared[start : start + _COLUMN_BATCH_SIZE]
        overlaps += (
            build_membership_matrix(left, columns)
            @ build_membership_matrix(right, columns).T
        ).astype(np.int64)
    return overlaps


def _assign_bucket_centres(sets: DataFrame, sketch: SetSketch) -> DataFrame:
    """Return the ``id`` and ``size`` of each set in a shared bucket, once per bucket ``centre``.

    The centre is the member with the largest total bucket size, which tends to be the original in
    a cluster of near-duplicates.
    """
    band_bytes = sketch.rows * REGISTER_DTYPE.itemsize
    bands = sets.selectExpr(
        "*", f"explode(sequence(0, {sketch.bands - 1})) AS band"
    ).selectExpr(
        "id",
        "size",
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    shared_buckets = aggregate(bands, "bucket", crowd="count(*)").where("crowd > 1")
    members = join_summary(bands, shared_buckets, "bucket", "inner")
    members = members.withColumn(
        "company", F.sum("crowd").over(Window.partitionBy("id"))
    )
    members = materialize(members, "buckets")
    centres = aggregate(members, "bucket", centre="min_by(id, struct(-company, id))")
    return (
        join_summary(members, centres, "bucket")
        .select("centre", "id", "size")
        .distinct()
    )


def _links_to_centres(
    members: DataFrame,
    sets: DataFrame,
    shingle_sets: DataFrame,
    measure: _SimilarityMeasure,
) -> DataFrame:
    """Return member-to-centre edges, screened by sketch and verified on the full shingle sets."""
    sets = sets.select("id", "size", "registers")
    centres = sets.toDF("centre", "centre_size", "centre_registers")
    pairs = (
        members.where("id != centre").join(sets, ["id", "size"]).join(centres, "centre")
    )
    sketch_pair = struct("registers", "centre_registers", "size", "centre_size")
    screened = with_computed_columns(
        pairs, sketch_pair, measure.screen_pairs, "is_plausible boolean"
    )

    candidates = screened.where("is_plausible").join(shingle_sets, "id")
    candidates = candidates.join(
        shingle_sets.toDF("centre", "centre_shingles"), "centre"
    )
    shingle_cols = "shingles", "centre_shingles"
    sizes = (
        F.size(col).cast("long")
        for col in (array_intersect(*shingle_cols), *shingle_cols)
    )
    return candidates.where(measure.is_reached(*sizes)).select("id", "centre")


def _links_between_components(
    components: DataFrame,
    members: DataFrame,
    shingle_sets: DataFrame,
    measure: _SimilarityMeasure,
) -> DataFrame:
    """Return edges between component roots wherever two members with the same centre match."""
    members = _with_root(members, components)
    non_centre_filter = "FILTER (WHERE id != centre)"
    centres = aggregate(
        members,
        "centre",
        home="min(root) FILTER (WHERE id = centre)",
        is_divided=f"min(root) {non_centre_filter} < max(root) {non_centre_filter}",
    )
    members = join_summary(members.where("id != centre"), centres, "centre").where(
        "is_divided"
    )
    members = members.selectExpr(
        "centre AS bucket", "id", "size", "root", "root = home AS is_home"
    )
    members = materialize(members, "unsettled")

    size, bound = F.col("size"), F.col("bound")
    members = members.join(_overlap_bounds(members, shingle_sets), "id")
    members = materialize(
        members.where(measure.is_reached(bound, size, bound)), "hopeful"
    )

    weight_expr = f"size + {_SET_OVERHEAD}"
    unmatched_members, all_members = assign_tiles(
        members.where("NOT is_home"), members, _TILE_SHINGLES, weight_expr
    )
    tiles = unmatched_members.selectExpr("*", "true AS is_left").union(
        all_members.selectExpr("*", "false")
    )
    tiles = tiles.join(shingle_sets, "id").select("tile", "is_left", "root", "shingles")
    return map_groups(tiles, "tile", measure.link_tiles, "root long, least long")


def _overlap_bounds(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Count each member's shingles that also occur in a member of another component."""
    member_shingles = shingle_sets.join(members.select("id", "root").distinct(), "id")
    member_shingles = member_shingles.select(
        "id", "root", explode("shingles").alias("shingle")
    )
    shared_shingles = aggregate(
        member_shingles, "shingle", crosses="min(root) < max(root)"
    ).where("crosses")
    return aggregate(
        join_summary(member_shingles, shared_shingles, "shingle", "left_semi"),
        "id",
        bound="count(*)",
    )


def _with_root(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
