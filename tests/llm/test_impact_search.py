"""Test score-at-a-time search against brute-force results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from fleetvitals.llm import expected_sql, impact_search, queries
from tests.llm.support import run_duckdb, write_corpus
from tests.support import assert_tables_equal, data_dir, shuffled_bytes, collect_tuples

SCHEMA = "vec_id bigint, vector array<bigint>"


def test_nearest_embeddings_matches_reference_sql(spark, tmp_path):
    edge_case_vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 0.0],
        [0.0, 0.0],
        [-0.001, 0.999],
        [-0.001, 0.999],
    ]
    rows = [(25 * i, vector) for i, vector in enumerate(edge_case_vectors * 2)]
    for corpus_dir in (data_dir("sf0.1"), write_corpus(tmp_path, embeddings=rows)):
        assert_tables_equal(
            queries.nearest_embeddings(spark, corpus_dir),
            run_duckdb(corpus_dir, expected_sql.NEAREST_EMBEDDINGS_SQL),
        )


@pytest.mark.parametrize("first_wave", [1, 16])
def test_results_are_exact_with_ties_across_shards_and_blocks(spark, first_wave):
    rng = np.random.default_rng(13)
    vectors = {
        vec_id: rng.integers(-3, 4, rng.integers(0, 7)).tolist()
        for vec_id in range(200)
    }
    vectors |= dict.fromkeys(range(200, 300), [3, 3, 3])
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(0, 300, 7)} | {
        1000: [1] * 9
    }
    expected = []
    for query_id, query in query_vectors.items():
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:4], start=1)
        ]

    def make_vectors_df(vectors_by_id: dict):
        invalid_rows = [(None, [9]), (5000, None)]
        return spark.createDataFrame(
            [*vectors_by_id.items(), *invalid_rows] * 2, SCHEMA
        ).withColumn("shard", lit("other"))

    index = impact_search.build_index(
        make_vectors_df(vectors), shard_postings=600, levels=2
    )
    assert index.shards.count() == 6
    queries_df = make_vectors_df(query_vectors).withColumnRenamed("vec_id", "query_id")
    assert (
        collect_tuples(
            impact_search.search(
                index, queries_df, 4, True, block_queries=10, first_wave=first_wave
            )
        )
        == expected
    )


@pytest.mark.parametrize("levels", [1, 8, 1000])
@pytest.mark.parametrize("density", [0.05, 1])
def test_pruning_never_drops_top_k_results(levels, density):
    rng = np.random.default_rng(14)
    vectors = (
        rng.standard_t(3, (2000, 40)) * 30 * (rng.random((2000, 40)) < density)
    ).astype(np.int64)
    shard = impact_search._Shard.build(np.arange(2000), vectors, levels)
    candidate_counts = []
    for query in (rng.standard_t(3, (40, 40)) * 30).astype(np.int64):
        candidates = shard.possible_members(query, 5, np.arange(2000))
        assert set(np.argsort(-(vectors @ query), kind="stable")[:5]) <= set(candidates)
        candidate_counts.append(len(candidates))
    assert levels < 1000 or max(candidate_counts) <= 200


def test_large_values_and_dimensions_score_exactly_or_raise_on_overflow(spark):
    rows = [(1, [2**40, 2**40 - 1]), (2, [512_000_000]), (3, [0] * 100_000 + [1])]
    index = impact_search.build_index(
        spark.createDataFrame(rows + [(i, [i, 0]) for i in range(4, 200)], SCHEMA)
    )
    assert index.shards.agg(F.sum(length("data"))).first()[0] < 120_000

    def search_top_two(vector: list[int]) -> list[tuple]:
        query_df = spark.createDataFrame(
            [(0, vector)], "query_id bigint, vector array<bigint>"
        )
        return collect_tuples(
            impact_search.search(index, query_df, 2), "rank", "vec_id", "score"
        )

    assert search_top_two([2**30, -(2**30)]) == [
        (1, 2, 512_000_000 * 2**30),
        (2, 199, 199 * 2**30),
    ]
    assert search_top_two([-(2**30), 2**30]) == [(1, 3, 0), (2, 1, -(2**30))]
    with pytest.raises(PythonException, match="too large"):
        search_top_two([2**30])


def test_shuffle_size_is_independent_of_query_block_count(spark):
    vector_expr = "transform(sequence(1, 64), n -> hash(id, n) % 99) AS vector"
    vectors_df = spark.range(3000).selectExpr("id AS vec_id", vector_expr)
    index = impact_search.build_index(vectors_df)
    queries_df = vectors_df.limit(20).withColumnRenamed("vec_id", "query_id")
    single_block_bytes, multi_block_bytes = (
        shuffled_bytes(impact_search.search(index, queries_df, 1, block_queries=size))
        for size in (20, 1)
    )
    assert multi_block_bytes == single_block_bytes
