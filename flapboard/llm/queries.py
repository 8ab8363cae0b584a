"""Queries that run each operator on a full table and replace large outputs with digests.

The input directory has ``documents``, ``labels``, ``benchmark`` and ``embeddings`` Parquet tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from flapboard.llm.chat import (
    ChatTemplate,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from flapboard.llm.credentials import RULES, scan_secrets
from flapboard.llm.decontamination import find_contamination
from flapboard.llm.languages import identify_languages, train_language_model
from flapboard.llm.near_duplicates import near_duplicate_groups
from flapboard.llm.neighbours import nearest_neighbours
from flapboard.llm.pieces import decode_ids, encode_texts
from flapboard.llm.quality import score_quality, train_quality_model
from flapboard.llm.repeats import remove_repeats
from flapboard.llm.sharding import assign_shards
from flapboard.llm.tables import read_table

# DuckDB reference query for near_duplicate_documents, using exact all-pairs Jaccard similarity.
NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place : place + 3], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), members AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    decoded = decode_ids(encode_texts(read_table(spark, sf_dir, "documents")))
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics for removing duplicate substrings of at least 100 bytes."""
    return remove_repeats(read_table(spark, sf_dir, "documents"), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        _sha256(col("kept")).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the strong-rule findings.

    A strong-rule span covers the whole match, so the span of an assignment starts at its key.
    """
    strong_kinds = [rule.kind for rule in RULES if not rule.is_weak]

    def to_sortable_span(span: Column) -> Column:
        start = when(span.kind.isin(*strong_kinds), span.match_start).otherwise(
            span.start
        )
        rule_index = array_position(lit([rule.kind for rule in RULES]), span.kind)
        fields = {
            "start": start,
            "rule": rule_index,
            "kind": span.kind,
            "end": span.end,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    scanned = scan_secrets(read_table(spark, sf_dir, "documents"))
    return scanned.withColumn(
        "secrets", sort_array(transform("secrets", to_sortable_span))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        _sha256(format_spans(filter_by_kind(*strong_kinds))).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.similarity), 0) AS similarity",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% held-out split."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.where(~_is_held_out()))
    )
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality and classify at a 0.7 threshold; training excludes held-out labels."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    scored = score_quality(
        docs, train_quality_model(docs, labels.where(~_is_held_out()))
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates by linking pairs with Jaccard similarity >= 0.8 on 4-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=4, threshold=0.8)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size.

    Bin packing depends on the whole corpus, so assignments are not guaranteed stable under growth.
    """
    return assign_shards(read_table(spark, sf_dir, "documents"), shards=8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "tokens",
    )


def compute_conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    parsed = format_conversations(turns, template).withColumns(
        {
            "turns": parse_turns(col("formatted"), template),
            "learned": extract_loss_text(col("segments"), template),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        _sha256(col("learned")).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "is_valid",
        "is_complete",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def _sha256(value: Column) -> Column:
    return sha2(value.cast("binary"), 256)
