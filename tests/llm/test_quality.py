"""Tests for the FTRL update rule and the quality classifier's accuracy on held-out labels."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flapboard.llm.quality import Ftrl, NgramHasher, score_quality, train_quality_model
from flapboard.llm.queries import document_quality
from flapboard.llm.tables import read_table
from tests.llm.plain import EDGE_CASE_TEXTS, random_text

LABELS_SCHEMA = "doc_id long, quality int"


def make_synthetic_text(doc_id):
    """Return prose for odd IDs and synthetic low-quality text for even IDs."""
    junk = (
        random_text(doc_id, 40).replace(" ", "$$$ ")
        if doc_id % 4
        else f"{random_text(doc_id, 1)} " * 40
    )
    return random_text(doc_id, 40) if doc_id % 2 else junk


@pytest.fixture(scope="module")
def examples(table):
    doc_ids = range(200)
    return table((n, make_synthetic_text(n)) for n in doc_ids), table(
        ((n, n % 2) for n in doc_ids), LABELS_SCHEMA
    )


def test_ftrl_updates_match_reference_implementation():
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0.6, l2=0.1)
    rng = Random(0)
    state = np.zeros((2, 9))
    z = [0.0] * 9
    grad_sq_sums = [0.0] * 9

    def reference_weight(i):
        thresholded = math.copysign(max(abs(z[i]) - 0.6, 0), z[i])
        return -thresholded / ((1 + math.sqrt(grad_sq_sums[i])) / 0.5 + 0.1)

    for _ in range(40):
        example = {i: rng.random() for i in rng.sample(range(9), 3)}
        label = int(0 in example)
        ftrl.learn(
            state, np.array(list(example)), np.array(list(example.values())), label
        )
        error = (
            1
            / (1 + math.exp(-sum(reference_weight(i) * x for i, x in example.items())))
            - label
        )
        for i, x in example.items():
            sigma = (
                math.sqrt(grad_sq_sums[i] + (error * x) ** 2)
                - math.sqrt(grad_sq_sums[i])
            ) / 0.5
            z[i] += error * x - sigma * reference_weight(i)
            grad_sq_sums[i] += (error * x) ** 2
    expected = [reference_weight(i) for i in range(9)]
    assert ftrl.weights(*state).tolist() == pytest.approx(expected) and 0 in expected


def test_feature_vectors_are_independent_of_batching():
    texts = ["a b a b", "", "b", "b, b"]
    features, values = NgramHasher().vectors(pa.array(texts))
    unbatched = [NgramHasher().vectors(pa.array([text])) for text in texts]
    assert features.values.tolist() == [
        feature for rows, _ in unbatched for feature in rows.values
    ]
    assert values.tolist() == [value for _, row in unbatched for value in row]


def test_model_is_partition_independent_and_generalises_to_unseen_text(
    table, examples, monkeypatch
):
    monkeypatch.setattr("flapboard.llm.quality._EXAMPLES_PER_SHARD", 70)
    model = train_quality_model(*examples)
    repartitioned_model = train_quality_model(*(df.repartition(3) for df in examples))
    assert (model.weights == repartitioned_model.weights).all()
    scored = score_quality(
        table((n, make_synthetic_text(n)) for n in range(200, 240)), model
    ).collect()
    assert all(round(row.score) == row.doc_id % 2 for row in scored)


def test_max_examples_limits_training_sample(examples):
    assert (
        np.count_nonzero(
            train_quality_model(*examples, max_examples=1, epochs=1).weights
        )
        < 170
    )


def test_handles_edge_case_documents_and_labels(table, odd_docs, no_docs):
    labels_df = table(
        [(1, 0), (2, 0), (5, 1), (5, 1), (7, 1), (6, None), (None, 0), (99, 0)],
        LABELS_SCHEMA,
    )
    model = train_quality_model(odd_docs, labels_df, epochs=2)
    result = score_quality(odd_docs, model).collect()
    assert [row[:2] for row in result] == EDGE_CASE_TEXTS
    assert (
        result[0].score
        == result[1].score
        == pytest.approx(1 / (1 + np.exp(-model.weights[0])))
    )
    assert result[0].score < result[4].score == result[7].score < 1
    untrained = train_quality_model(no_docs, labels_df, epochs=1)
    assert {row.score for row in score_quality(odd_docs, untrained).collect()} == {0.5}
    assert score_quality(no_docs, model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, larger_sample, tmp_path):
    labels_df = read_table(spark, larger_sample, "labels")
    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    result = sorted(document_quality(spark, larger_sample).collect())
    held_out = [row for row in result if row.held_out and row.doc_id in true_labels]
    for label in (0, 1):
        predictions = [
            row.predicted for row in held_out if true_labels[row.doc_id] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out]).cast("int")
    flipped_df = labels_df.withColumn("quality", F.abs(col("quality") - is_held_out))
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(larger_sample / "documents.parquet")
    assert sorted(document_quality(spark, tmp_path).collect()) == result
