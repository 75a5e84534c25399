"""Test quality statistics against reference SQL and the tree model on held-out documents."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from fleetvitals.llm import expected_sql, quality_rules, queries
from tests.llm.support import EDGE_CASE_TEXTS, run_duckdb, make_df, write_corpus
from tests.support import assert_tables_equal, data_dir, records, collect_tuples


@pytest.fixture(scope="module")
def sample(spark):
    docs, labels = (
        queries.read_corpus(spark, data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    return (
        docs,
        labels,
        quality_rules.fit_quality_trees(docs, labels.filter("doc_id % 2 = 0")),
    )


def test_base_statistics_match_reference_sql(spark, tmp_path):
    rng = Random(9)
    vocab = [f"w{i}" for i in range(60)]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(["a", "é", "#", " ", " ", "\n", "\r"], k=60))
        for _ in range(300)
    ]
    texts += [
        " ".join(words)
        for words in (vocab[:49], vocab[:50], vocab + vocab[:20], vocab + vocab[:21])
    ]
    for corpus_dir in (
        data_dir("sf0.001"),
        write_corpus(tmp_path, documents=list(enumerate(texts))),
    ):
        result, expected = queries.quality_verdicts(
            spark, corpus_dir
        ).toArrow(), run_duckdb(corpus_dir, expected_sql.BASE_STATISTICS_SQL)
        assert_tables_equal(result.select(expected.column_names), expected)
    assert [kept for _, kept in collect_tuples(result, "doc_id", "kept")[-4:]] == [
        False,
        True,
        True,
        False,
    ]


def test_held_out_predictions_match_labels(sample):
    docs, labels, model = sample
    scored_df = (
        quality_rules.score_quality(docs, model)
        .join(labels, "doc_id")
        .filter("doc_id % 2 = 1 AND NOT base_failed")
    )
    predictions = collect_tuples(scored_df, "quality", "kept")
    assert (
        np.mean([kept for is_high_quality, kept in predictions if is_high_quality])
        > 0.98
    )
    assert (
        np.mean([kept for is_high_quality, kept in predictions if not is_high_quality])
        < 0.1
    )


def test_score_is_non_increasing_in_symbol_count(spark, sample):
    texts = [
        " ".join(f"word{i}{'#' if i < n_symbols else 's'}" for i in range(80))
        for n_symbols in range(81)
    ]
    scored_df = quality_rules.score_quality(
        make_df(spark, "documents", list(enumerate(texts))), sample[2]
    )
    scores = [
        score for _, score in collect_tuples(scored_df, "doc_id", "quality_score")
    ]
    assert scores == sorted(scores, reverse=True)
    assert scores[0] > scores[-1]


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs = make_df(spark, "documents", rows, "kept n_words quality")
    labels = make_df(
        spark,
        "labels",
        [(0, 0), (3, 1), (3, 1), (4, None), (None, 1), (99, 0), (11, 1)],
        "text",
    )
    result = records(
        quality_rules.score_quality(docs, quality_rules.fit_quality_trees(docs, labels))
    )
    assert len(result) == len(rows)
    assert [(row["n_words"], row["kept"], row["quality"]) for row in result[:3]] == [
        (0, False, "other")
    ] * 3
