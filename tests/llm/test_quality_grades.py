"""Test ordinal regression gradients, feature extraction and accuracy on held-out documents."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr

from fleetvitals.llm import quality_grades, queries
from fleetvitals.llm.hashing import mix64
from fleetvitals.llm.learning import sigmoid
from tests.llm.support import EDGE_CASE_TEXTS, make_df, prose, write_corpus
from tests.support import data_dir, records


def reference_features(text: str) -> dict[int, float]:
    def hash_to_bucket(token: bytes) -> int:
        indexed_bytes = np.array(
            [i << 8 | byte for i, byte in enumerate(token)], np.uint64
        )
        return max(sum(mix64(indexed_bytes).tolist()) % 2**64 >> 44, 3)

    punctuation = re.escape(string.punctuation).encode()
    tokens = re.findall(
        rb"[%b]+|[^\s%b]+" % (punctuation, punctuation), text.encode().lower()
    )
    counts = Counter(
        hash_to_bucket(term)
        for token in tokens
        for term in {token, token[:4], token[:6]}
    )
    features = {
        bucket: math.sqrt(count / len(tokens)) for bucket, count in counts.items()
    }
    for feature_index, n in enumerate((2, 4, 8)):
        ngrams = [
            tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)
        ]
        features[feature_index] = (len(ngrams) - len(set(ngrams))) / max(len(tokens), 1)
    return features


def test_expected_grades_query_matches_reference(spark, tmp_path):
    rng = Random(12)
    suffixes = [" Vile!! rude" * 9 + " $$ buy" * 9, " $$ buy" * 9, ""]
    rows = [
        (doc_id, prose(rng, 40, "de") + suffixes[doc_id % 3]) for doc_id in range(150)
    ]
    labels = [
        (doc_id, int(doc_id % 3 == 2), int(doc_id % 3 == 0)) for doc_id in range(90)
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows, labels=labels)
    ratings = spark.range(90).selectExpr("id AS doc_id", "id % 3 AS grade")
    model = quality_grades.fit_ordinal_model(
        queries.read_corpus(spark, corpus_dir, "documents"), ratings
    )
    weights = dict(zip(model.buckets.tolist(), model.weights.tolist()))
    predictions = records(queries.expected_grades(spark, corpus_dir))
    for (doc_id, text), row in zip(rows, predictions, strict=True):
        score = sum(
            weights.get(bucket, 0) * value
            for bucket, value in reference_features(text).items()
        )
        tail_probs = [
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        ]
        assert [row["expected_grade"], row["tail_probability"]] == pytest.approx(
            [sum(tail_probs), tail_probs[1]], abs=1e-3
        )
        assert (row["doc_id"], row["kept"]) == (doc_id, tail_probs[1] >= 0.5)
    assert (
        np.mean(
            [
                round(row["expected_grade"]) == row["doc_id"] % 3
                for row in predictions[90:]
            ]
        )
        > 0.95
    )


def test_training_sample_is_bounded_by_feature_count(spark):
    docs = make_df(
        spark, "documents", [(0, "a b"), (1, "c d"), (2, EDGE_CASE_TEXTS[-1])]
    )
    ratings = spark.range(3).selectExpr("id AS doc_id", "id AS grade")
    assert list(
        quality_grades.fit_ordinal_model(docs, ratings, sample_features=100).grades
    ) == [0, 1]


def test_model_learns_five_ordered_grades(spark):
    rng = Random(10)
    rows = [
        (i, prose(rng, 80) + " splendid" * (i % 5) ** 2 + " dreary" * (4 - i % 5) ** 2)
        for i in range(600)
    ]
    docs = make_df(spark, "documents", rows)
    model = quality_grades.fit_ordinal_model(
        docs, spark.range(400).selectExpr("id AS doc_id", "1 + id % 5 AS grade")
    )
    assert list(model.grades) == [1, 2, 3, 4, 5]
    assert (np.diff(model.thresholds) > 0).all()
    predictions = records(
        quality_grades.grade_documents(docs.filter("doc_id >= 400"), model, min_grade=4)
    )
    assert (
        np.mean(
            [abs(row["expected_grade"] - 1 - row["doc_id"] % 5) for row in predictions]
        )
        < 0.2
    )
    assert [row["kept"] for row in predictions] == [
        row["doc_id"] % 5 >= 3 for row in predictions
    ]


def test_rejects_held_out_low_quality_and_toxic_documents(spark):
    docs, labels = (
        queries.read_corpus(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    ratings = labels.withColumn("grade", expr("quality + 1 - toxic"))
    model = quality_grades.fit_ordinal_model(docs, ratings.filter("doc_id % 3 > 0"))
    graded_df = quality_grades.grade_documents(
        docs.join(ratings.filter("doc_id % 3 = 0"), "doc_id"), model, min_grade=2
    )
    keep_rates = dict(
        graded_df.groupBy("grade").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[2] > 0.98
    assert max(keep_rates[0], keep_rates[1]) < 0.1


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(11)
    scores = rng.normal(size=30)
    thresholds = np.array([-1.0, 0.2, 0.9])
    ranks = rng.integers(0, 4, 30)

    def compute_loss() -> float:
        cutpoints = np.concatenate(([-np.inf], thresholds, [np.inf]))
        return -np.log(
            sigmoid(cutpoints[ranks + 1] - scores) - sigmoid(cutpoints[ranks] - scores)
        ).mean()

    for values, gradient in zip(
        (scores, thresholds),
        quality_grades.compute_loss_gradients(scores, thresholds, ranks),
    ):
        perturbation = 1e-7 * rng.normal(size=len(values))
        baseline_loss = compute_loss()
        values += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            gradient @ perturbation, rel=1e-3
        )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a b a b", "a b", "", "b!!", "!!A"] + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    batch_features = quality_grades.extract_hashed_features(pa.array(texts))
    for i, text in enumerate(texts):
        single = quality_grades.extract_hashed_features(pa.array([text]))
        batched = batch_features.rows(slice(i, i + 1))
        assert (single.buckets.tolist(), single.values.tolist()) == (
            batched.buckets.tolist(),
            batched.values.tolist(),
        )


@pytest.mark.parametrize(
    "grades", [[], [3], [1, 2, None, 2, 1, 2]], ids=["none", "one", "two"]
)
def test_handles_edge_case_rows(spark, grades):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs = make_df(spark, "documents", rows, "kept grade buckets")
    model = quality_grades.fit_ordinal_model(
        docs, spark.createDataFrame(list(enumerate(grades)), "doc_id long, grade int")
    )
    result = records(quality_grades.grade_documents(docs, model, 2))
    labels = [grade for grade in grades if grade] or [0]
    assert len(result) == len(rows)
    assert not any(row["kept"] for row in result[:3])
    assert all(
        min(labels) <= round(row["expected_grade"], 9) <= max(labels) for row in result
    )
    assert all(0 <= row["tail_probability"] <= 1 for row in result)
