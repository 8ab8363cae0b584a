"""Tests for language identification on synthetic languages and held-out documents."""

import zlib

import pytest
from pyspark.sql.functions import col, when

from flapboard.llm.languages import (
    MAX_LANGUAGES,
    identify_languages,
    train_language_model,
)
from flapboard.llm.queries import document_languages
from flapboard.llm.tables import read_table
from tests.llm.plain import EDGE_CASE_TEXTS, random_text

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnop"}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(table):
    examples = [
        (lang, random_text(0, 5000, alphabet)) for lang, alphabet in ALPHABETS.items()
    ]
    return train_language_model(
        table([*examples, (None, "zzz"), ("dd", None), ("ee", "1")], LABELLED_SCHEMA)
    )


def test_training_skips_null_labels_and_texts_without_letters(model):
    assert model.languages == ("aa", "bb", "cc")


@pytest.mark.parametrize(
    ("words", "shares"),
    [
        ({"bb": 3}, {"bb": 1}),
        ({"aa": 300, "cc": 700}, {"cc": 0.7, "aa": 0.3}),
        ({"aa": 500, "bb": 300, "cc": 200}, {"aa": 0.5, "bb": 0.3, "cc": 0.2}),
    ],
)
def test_estimates_language_proportions_in_mixed_text(table, model, words, shares):
    text = " ".join(
        random_text(1, count, ALPHABETS[lang]) for lang, count in words.items()
    )
    (row,) = identify_languages(table([(1, text.title())]), model).collect()
    assert [prediction.lang for prediction in row.languages] == list(shares)
    assert dict(row.languages) == pytest.approx(shares, abs=0.02)
    assert (row.lang_pred, row.score) == row.languages[0]


def test_penalty_controls_detection_of_single_foreign_word(table, model):
    docs = table([(1, f"{random_text(1, 500, ALPHABETS['aa'])} mnop")])
    strict, lenient = (
        identify_languages(docs, model, penalty).first() for penalty in (5, 1)
    )
    assert (len(strict.languages), len(lenient.languages)) == (1, 2)


def test_unknown_script_gets_known_label_with_near_zero_score(table, model):
    (row,) = identify_languages(
        table([(1, random_text(1, 50, "абвгде"))]), model
    ).collect()
    assert row.lang_pred in model.languages and row.score < 0.05


def test_breaks_ties_by_language_name(table):
    tied_model = train_language_model(
        table([("b", "same words"), ("a", "same words")], LABELLED_SCHEMA)
    )
    assert identify_languages(table([(1, "same")]), tied_model).first().lang_pred == "a"


def test_handles_edge_case_rows(table, model, odd_docs, no_docs):
    result = identify_languages(odd_docs, model).collect()
    assert [row[:2] for row in result] == EDGE_CASE_TEXTS
    assert all(
        (row.lang_pred, row.score, row.languages) == ("und", 0, [])
        for row in result[:4]
    )
    assert all(row.lang_pred in ALPHABETS and 0 <= row.score <= 1 for row in result[4:])
    assert identify_languages(no_docs, model).collect() == []
    untrained_result = identify_languages(
        odd_docs, train_language_model(table([], LABELLED_SCHEMA))
    )
    assert untrained_result.select("lang_pred", "score").distinct().collect() == [
        ("und", 0)
    ]


def test_rejects_too_many_distinct_labels(table):
    with pytest.raises(ValueError, match="more than"):
        train_language_model(
            table([(str(i), "a") for i in range(MAX_LANGUAGES + 1)], LABELLED_SCHEMA)
        )


def test_identifies_held_out_documents_without_label_leakage(
    spark, larger_sample, tmp_path
):
    docs = read_table(spark, larger_sample, "documents")
    labels = dict(docs.select("doc_id", "lang").collect())
    result = sorted(document_languages(spark, larger_sample).collect())
    held_out = [row for row in result if row.held_out]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.99 * len(held_out)
        > 0
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    mislabelled = docs.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    mislabelled.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(document_languages(spark, tmp_path).collect()) == result
