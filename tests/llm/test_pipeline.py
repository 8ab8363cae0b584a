"""Tests for the corpus pipeline, with inputs targeting each stage. The credential here is fake."""

import pytest

import corpus_pipeline
from flapboard.llm.pieces import decode_ids
from tests.llm.plain import EDGE_CASE_TEXTS, mutate_text, random_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = random_text(50, 20)

# Edge-case document ids retained by each stage. Most words in document 9 match no trained language.
EXPECTED_RETAINED_IDS = {
    "language_id": [5, 5, 6, None, 7, 8],
    "near_dedup": [1, 2, 3, 4, 5, None, 7, 8, 9],
}


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    texts = {doc_id: random_text(doc_id, 200) for doc_id in range(1, 30)}
    texts |= {
        30: texts[1],
        31: mutate_text(texts[2], 0, 2),
        32: f"{random_text(32, 200)} {QUESTION}",
        33: f"{random_text(33, 200)} password=madeup123",
        34: "12345",
    }
    rows = [(doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()]
    rows += [
        (35, random_text(35, 200, "абвгде"), None, "web", 0),
        (36, random_text(36, 200), None, None, None),
    ]
    path = tmp_path_factory.mktemp("corpus")
    table(rows, DOCUMENTS_SCHEMA).write.parquet(f"{path}/documents.parquet")
    table([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_filters_redacts_and_encodes_documents(spark, folder):
    result = {
        row.doc_id: row
        for row in decode_ids(corpus_pipeline.run(spark, folder)).collect()
    }
    assert sorted(result) == [*range(1, 30), 33, 36]
    assert result[1].decoded == random_text(1, 200)
    assert result[33].decoded == f"{random_text(33, 200)} password=[REDACTED]"
    assert all(row.is_lossless and row.lang == "xx" for row in result.values())


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, table, folder, odd_docs, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    empty_df = table([], DOCUMENTS_SCHEMA)
    docs = odd_docs.selectExpr(
        "*", "'xx' AS lang", "string(NULL) AS source", "0L AS n_chars"
    )
    result = stage(spark, docs, folder)
    expected = EXPECTED_RETAINED_IDS.get(
        name, [doc_id for doc_id, _ in EDGE_CASE_TEXTS]
    )
    assert sorted((row.doc_id for row in result.collect()), key=str) == sorted(
        expected, key=str
    )
    assert result.dtypes == empty_df.dtypes or name == "sentencepiece"
    assert stage(spark, empty_df, folder).collect() == []


def test_language_filter_keeps_texts_with_letters_when_corpus_is_unlabelled(
    spark, table, folder
):
    docs = table(
        [(1, "words", None, None, 5), (2, "123", None, None, 3)], DOCUMENTS_SCHEMA
    )
    assert corpus_pipeline.keep_known_languages(
        spark, docs, folder
    ).collect() == docs.take(1)
