"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is a substring of the minimum length. A single task cannot sort all suffixes of a corpus,
so windows are partitioned such that equal ones are co-located:

1. A window's *anchor* is its minimizer: the fixed-size substring with the smallest hash. Adjacent
   windows usually share it, so anchors are sparse. A window with a unique anchor is not a repeat.
2. Every other window gets a *route*, a partition key derived from one location of its anchor. The
   windows of a copied passage usually share a route, so they are shuffled as a single range.
3. Each task builds a suffix array of its passages. Suffixes with a long enough common prefix are
   equal windows, and all but the first occurrence are repeats.
4. A skewed route is salted into parts. The first occurrences in each part go through another pass
   with longer anchors. Once anchors are whole windows, each pass must shrink the remaining data.

Hashes only determine partitioning. Repeats are confirmed by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from flapboard.functions.frames import aggregate, join_summary
from flapboard.llm.hashing import doubling_steps, hash_ngrams
from flapboard.llm.ragged import Ragged, concat_ranges, run_offsets
from flapboard.llm.suffixes import lcp_array, suffix_array
from flapboard.llm.tables import materialize
from flapboard.llm.tasks import Columns, with_computed_columns, map_batches, map_groups

_WINDOWS_PER_PASSAGE = 1 << 15
_SLACK_DIVISOR = 9
# Minimum weight of an excerpt when sizing parts, in window lengths, to cover per-row overhead.
_LEAST_EXCERPT = 4
_POSITION_MASK = np.uint64((1 << 32) - 1)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    part_bytes: int = 1 << 18,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every byte in a substring of ``min_bytes`` that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Substrings may overlap, never cross
    documents, and are matched against the original input. ``part_bytes`` limits how much data is
    sorted at once and does not affect the result.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the
    maximal removed ranges as byte offsets, end exclusive) and ``kept`` (the remaining UTF-8 bytes;
    removal may split a character). Other columns are ignored. Null text is treated as empty, and
    null ids sort last. Rows with the same id and text count as one document; different texts with
    the same id are ordered by hash.
    """
    if not 0 < 2 * _LEAST_EXCERPT * min_bytes <= part_bytes:
        raise ValueError(
            "min_bytes must be positive, and a small fraction of part_bytes"
        )
    content = coalesce(col(text).cast("binary"), lit(b""))
    documents = docs.select(
        col(doc_id).cast("long").alias("doc_id"), content.alias("content")
    )
    documents = documents.withColumn("version", xxhash64("doc_id", "content"))

    # The anchor length is the window length minus the slack.
    passages = _split_into_passages(documents, min_bytes)
    slack = 2 * min_bytes // 3
    pass_results = []
    while not pass_results or not passages.isEmpty():
        routed = materialize(
            _routed_ranges(passages, min_bytes, slack, part_bytes), "routes"
        )
        pass_results.append(
            materialize(
                _classify_ranges(passages, routed, min_bytes, part_bytes), "repeats"
            )
        )
        passages = pass_results[-1].where("content IS NOT NULL").drop("end")
        slack //= _SLACK_DIVISOR

    repeats = reduce(DataFrame.union, pass_results).where("content IS NULL")
    return _remove_spans(
        documents, _merge_spans(repeats, ["doc_id", "version"], overlap=0)
    )


def _split_into_passages(documents: DataFrame, width: int) -> DataFrame:
    """Split documents into overlapping passages of bounded size; each window is in exactly one."""
    starts = sequence(lit(0), F.length("content") - width, lit(_WINDOWS_PER_PASSAGE))
    passage = substring("content", col("start") + 1, _WINDOWS_PER_PASSAGE + width - 1)
    eligible_docs = documents.where(F.length("content") >= width)
    return eligible_docs.withColumn("start", explode(starts)).withColumn(
        "content", passage
    )


def _passage_key() -> Column:
    return xxhash64("version", "start", F.length("content")).alias("passage")


def _routed_ranges(
    passages: DataFrame, width: int, slack: int, part_bytes: int
) -> DataFrame:
    """Return the byte ranges of each passage that may contain repeats, with their routes."""
    anchors = map_batches(
        passages.select(_passage_key(), "content"),
        partial(_find_anchors, width=width, slack=slack),
        "anchor long, passage long, start int, end int, times int",
    )
    # With zero slack, a route's distinct windows fill at most half a part, even as separate rows.
    windows_per_route = part_bytes // (2 * width * (1 if slack else _LEAST_EXCERPT))
    location_expr = (
        f"xxhash64(passage) DIV {_WINDOWS_PER_PASSAGE} + start DIV {windows_per_route}"
    )
    routes = aggregate(
        anchors, "anchor", times="sum(times)", route=f"min({location_expr})"
    )
    routed = join_summary(
        anchors, routes.where("times > 1").drop("times"), "anchor", "inner"
    )
    return _merge_spans(routed, ["passage", "route"], overlap=width - 1)


def _find_anchors(
    batches: Iterator[pa.RecordBatch], width: int, slack: int
) -> Iterator[Columns]:
    """Yield runs of windows that share an anchor, with the anchor's occurrence count per run."""
    for batch in batches:
        data, offsets = Ragged.of_bytes(batch["content"])
        hashes = hash_ngrams(data, width - slack)
        minimizers = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in doubling_steps(slack + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        limits = offsets[1:] - width + 1
        bounds = np.union1d(
            run_offsets(minimizers), np.concatenate([offsets[:-1], limits])
        )
        row_ids = np.searchsorted(offsets, bounds[:-1], "right") - 1
        in_passage = bounds[:-1] < limits[row_ids]
        starts = bounds[:-1][in_passage]
        stops = bounds[1:][in_passage]
        row_ids = row_ids[in_passage]
        anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)

        runs = run_offsets(anchors, row_ids)
        first_idx, last_idx = runs[:-1], runs[1:] - 1
        row_offsets = offsets[row_ids[first_idx]]
        start = starts[first_idx] - row_offsets
        end = stops[last_idx] + width - 1 - row_offsets
        yield anchors[first_idx], batch["passage"].take(
            row_ids[first_idx]
        ), start, end, np.diff(runs)


def _merge_spans(spans: DataFrame, keys: list[str], overlap: int) -> DataFrame:
    """Merge each key's spans that share at least ``overlap`` bytes; 0 also merges adjacent ones."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = spans.withColumn(
        "opens", col("start") + overlap > prev_max_end
    ).withColumn("span", count_if("opens").over(running_window))
    return aggregate(numbered, *keys, "span", start="min(start)", end="max(end)").drop(
        "span"
    )


def _classify_ranges(
    passages: DataFrame, routed: DataFrame, width: int, part_bytes: int
) -> DataFrame:
    """Return confirmed repeats (null content) and ranges that need another pass (with content)."""
    weight_expr = f"greatest(end - start, {_LEAST_EXCERPT * width})"
    part_counts = aggregate(
        routed, "route", parts=f"ceil(sum({weight_expr}) / {part_bytes})"
    )
    ranges = join_summary(routed, part_counts, "route").selectExpr(
        "passage",
        "start",
        "end",
        "xxhash64(route, pmod(xxhash64(passage, start), parts)) AS part",
        "parts > 1 AS is_split",
    )
    ranges = aggregate(
        ranges, "passage", cuts="collect_list(struct(start, end, part, is_split))"
    )
    excerpts = (
        passages.select("*", _passage_key())
        .join(ranges, "passage")
        .withColumn("cut", explode("cuts"))
        .selectExpr(
            "cut.part",
            "cut.is_split",
            "doc_id",
            "version",
            "start + cut.start AS start",
            "substring(content, cut.start + 1, cut.end - cut.start) AS content",
        )
    )
    schema = "doc_id long, version long, start int, end int, content binary"
    return map_groups(
        excerpts, "part", partial(_find_repeated_windows, width=width), schema
    )


def _find_repeated_windows(excerpts: pa.RecordBatch, width: int) -> Columns:
    """Find repeated windows in a batch of excerpts, plus unresolved windows from split routes."""
    texts = Ragged.of_bytes(excerpts["content"])
    data, row_ids = texts.values, texts.owners
    positions = concat_ranges(excerpts["start"].to_numpy(), texts.counts)
    is_window = np.arange(len(data)) + width <= texts.offsets[1:][row_ids]

    suffixes = suffix_array(data, width)
    suffixes = suffixes[is_window[suffixes]]
    group_starts = np.flatnonzero(lcp_array(data, suffixes, width) < width)
    sort_keys = (_document_ranks(excerpts)[row_ids] << 32 | positions)[suffixes]
    earliest = np.minimum.reduceat(sort_keys, group_starts)
    is_repeat = np.zeros(len(data), bool)
    is_repeat[suffixes] = sort_keys > np.repeat(
        earliest, np.diff(group_starts, append=len(suffixes))
    )

    runs = run_offsets(row_ids, is_window, is_repeat)
    starts, lengths = runs[:-1], np.diff(runs) + width - 1
    is_split = excerpts["is_split"].to_numpy(zero_copy_only=False)[row_ids[starts]]
    should_emit = is_repeat[starts] | (is_window[starts] & is_split)
    starts, lengths = starts[should_emit], lengths[should_emit]
    contents = [
        None if is_repeat[start] else data[start : start + length].tobytes()
        for start, length in zip(starts, lengths, strict=True)
    ]
    doc_keys = excerpts.select(["doc_id", "version"]).take(row_ids[starts])
    return *doc_keys.columns, positions[starts], positions[starts] + lengths, contents


def _document_ranks(excerpts: pa.RecordBatch) -> np.ndarray:
    id_ranks, version_ranks = (
        pc.rank(excerpts[name], tiebreaker="dense").to_numpy()
        for name in ("doc_id", "version")
    )
    return np.unique(id_ranks << 32 | version_ranks, return_inverse=True)[1]


def _remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the given disjoint byte spans from each document."""
    spans_expr = "sort_array(collect_list(struct(start, end)))"
    spans = aggregate(spans, "doc_id", "version", spans=spans_expr).toDF(
        "id", "of_version", "spans"
    )
    joined = documents.join(
        spans, expr("doc_id <=> id AND version = of_version"), "left"
    )
    joined = joined.withColumn("spans", coalesce("spans", array()))
    bounds = flatten(transform("spans", lambda span: array(span.start, span.end)))
    deduplicated = with_computed_columns(
        joined,
        struct("content", bounds.alias("edges")),
        _remove_spans_batch,
        "kept binary",
    )
    return deduplicated.selectExpr(
        "doc_id",
        "bigint(length(content)) AS n_bytes",
        "bigint(length(content) - length(kept)) AS n_removed",
        "spans",
        "kept",
    )


def _remove_spans_batch(documents: pa.StructArray) -> Columns:
    cleaned = []
    for content, bounds in zip(
        *(field.to_pylist() for field in documents.flatten()), strict=True
    ):
        starts, ends = [0, *bounds[1::2]], [*bounds[::2], len(content)]
        cleaned.append(
            b"".join(
                content[start:end] for start, end in zip(starts, ends, strict=True)
            )
        )
    return [cleaned]
