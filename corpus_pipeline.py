"""Pipeline stages that prepare a training corpus, from raw documents to token ids.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but
the last return the ``documents`` columns and drop any others. Every stage accepts empty input, and
texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from flapboard.functions.frames import aggregate
from flapboard.llm.credentials import redact_secrets
from flapboard.llm.decontamination import find_contamination
from flapboard.llm.languages import identify_languages, train_language_model
from flapboard.llm.near_duplicates import near_duplicate_groups
from flapboard.llm.pieces import round_trip_texts
from flapboard.llm.tables import read_table, materialize
from flapboard.sources.scratch import materialize_keys

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_KNOWN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose text is at least half in languages learned from the corpus labels.

    Drops null texts and texts with no letters, and fills a null ``lang`` with the prediction.
    Duplicate rows get the same result. If no text is labelled, keeps every text with a letter.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    known_share = F.aggregate(
        "languages.share", lit(0.0), lambda total, share: total + share
    )
    filtered_df = identify_languages(docs, model).where(
        known_share >= MIN_KNOWN_LANGUAGE_SHARE
    )
    return filtered_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (5-word shingles, 0.8 similarity threshold).

    Rows with a null id or no words are never matched and are kept. Rows that share an id are
    deduplicated to the first one, ordered by text and then by the remaining columns.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    groups_df = near_duplicate_groups(docs, shingle_words=5, threshold=0.8).where(
        "doc_id IS NOT NULL"
    )
    id_summary_df = aggregate(
        groups_df, "doc_id", kept="bool_or(kept)", copies="count(*)"
    )
    duplicates_df = materialize(
        id_summary_df.where("NOT kept OR copies > 1"), "duplicates"
    )
    unaffected_df = docs.join(
        materialize_keys(duplicates_df.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids_df = duplicates_df.where("kept").select("doc_id")
    if repeated_ids_df.isEmpty():
        return unaffected_df
    repeated_df = docs.join(materialize_keys(repeated_ids_df), "doc_id", "left_semi")
    deduplicated_df = repeated_df.groupBy("doc_id").agg(
        F.min(struct(*DOCUMENT_COLUMNS)).alias("row")
    )
    return unaffected_df.union(deduplicated_df.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    scanned_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return scanned_df.where(size("leaks") == 0).select(*DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their linked parts, and recompute ``n_chars`` for the redacted texts.

    No rows are dropped. Rows with no findings, including null texts, are unchanged.
    """
    length = when(col("n_secrets") > 0, F.length("redacted")).otherwise(col("n_chars"))
    masked_df = redact_secrets(docs).withColumns(
        {"text": col("redacted"), "n_chars": length}
    )
    return masked_df.select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and whether decoding is lossless.

    Null and empty texts produce no tokens and count as lossless.
    """
    return round_trip_texts(docs).selectExpr(
        "doc_id",
        "lang",
        "source",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS is_lossless",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
