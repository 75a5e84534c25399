"""Test embedding deduplication against a brute-force all-pairs comparison on synthetic vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetvitals.llm import embedding_dedup, product_quantizer
from tests.llm.support import make_df
from tests.support import collect_tuples


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: np.ndarray | float
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    cosine = np.reshape(cosine, (-1, 1))
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(vectors: np.ndarray, min_cosine: float = 0.95) -> list[tuple]:
    vectors = unit(vectors.astype(np.float32).astype(float))
    adjacency = vectors @ vectors.T >= min_cosine
    component_ids = np.arange(len(vectors))
    while (
        (min_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1))
        < component_ids
    ).any():
        component_ids = min_ids[min_ids]
    return [
        (i, int(adjacency[i].sum()) - 1, int(root), bool(i == root))
        for i, root in enumerate(component_ids)
    ]


def find_duplicate_groups(spark, vectors: np.ndarray, **options) -> list[tuple]:
    embeddings_df = make_df(spark, "embeddings", list(enumerate(vectors.tolist())))
    return collect_tuples(
        embedding_dedup.find_near_duplicate_groups(embeddings_df, **options)
    )


@pytest.mark.parametrize(
    "units",
    [{"tile_size": 100}, {"tile_size": 400, "block_size": 150}],
    ids=["tiles", "blocks"],
)
def test_groups_match_brute_force_at_full_recall(spark, cluster_like, units):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.normal(size=(600, 20)))
    near_threshold = vectors_at_cosine(
        rng, base_vectors[:300], rng.uniform(0.94, 0.96, 300)
    )
    dense_cluster = vectors_at_cosine(
        rng, base_vectors[[0] * 500], rng.uniform(0.95, 1, 500)
    )
    chain = np.pad(
        [[math.cos(step / 4), math.sin(step / 4)] for step in range(20)],
        ((0, 0), (0, 18)),
    )
    vectors = rng.permutation(
        np.vstack(
            (
                base_vectors,
                near_threshold,
                dense_cluster,
                chain,
                dense_cluster[[1] * 200],
                8 * base_vectors[-9:],
            )
        )
    )
    assert find_duplicate_groups(
        spark, vectors, recall=1, sample_components=8000, **units
    ) == brute_force_groups(vectors)


@pytest.mark.parametrize(
    "spread", [np.ones(64), 1 / np.arange(1, 101) ** 0.5], ids=["even", "uneven"]
)
def test_default_probes_achieve_high_recall_at_threshold(spark, spread):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(2000, len(spread))) * spread)
    vectors = np.vstack((base_vectors, vectors_at_cosine(rng, base_vectors, 0.9501)))
    actual, expected = (
        np.array([row[1] for row in rows])
        for rows in (find_duplicate_groups(spark, vectors), brute_force_groups(vectors))
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.995 * expected.sum() >= 3980


def test_measured_recall_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    base_vectors = unit(rng.normal(size=(500, 32)))
    vectors = np.vstack(
        (base_vectors, vectors_at_cosine(rng, base_vectors, 0.9501), base_vectors[:9])
    )
    edge_case_rows = [
        (3000, None),
        (3003, [0.0]),
        (3006, [math.nan]),
        (3009, [1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = make_df(
        spark, "embeddings", [*enumerate(vectors.tolist()), *edge_case_rows]
    )
    groups_df = embedding_dedup.find_near_duplicate_groups(embeddings_df, recall=0.6)
    link_counts = [
        sum(row[1] for row in result[: len(vectors) : 3])
        for result in (collect_tuples(groups_df), brute_force_groups(vectors))
    ]
    assert (
        embedding_dedup.measure_link_recall(
            embeddings_df, groups_df, every=3, block_size=100
        )
        == link_counts[0] / link_counts[1]
        < 1
    )
    assert (
        embedding_dedup.measure_link_recall(embeddings_df.limit(0), groups_df.limit(0))
        == 1
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [0.0, -0.0]),
        (4, [0.0, -0.0]),
        (5, [1.0, None]),
        (6, [1.0, math.nan]),
        (7, [math.inf, 0.0]),
        (8, [math.inf, 0.0]),
        (9, [3e38, 0.0]),
        (10, [1e-44, 0.0]),
        (10, [1e-44, 0.0]),
        (None, [1.0, 0.01]),
        (11, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (12, [19.0, 5.0, 3.0, 2.0, 1.0]),
        *(
            (vec_id, [0.0] * 50_000 + [1.0, last])
            for vec_id, last in ((13, 0.0), (14, 0.1), (15, 1.0))
        ),
        *((vec_id, [-1.0, vec_id / 1000]) for vec_id in range(20, 60)),
    ]
    groups_df = embedding_dedup.find_near_duplicate_groups(
        make_df(spark, "embeddings", rows, "vector node kept n_links")
    )
    assert collect_tuples(groups_df) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(1, 9)),
        (9, 3, 9, True),
        *[(10, 3, 9, False)] * 2,
        (11, 1, 11, True),
        (12, 1, 11, False),
        (13, 1, 13, True),
        (14, 1, 13, False),
        (15, 0, 15, True),
        *((vec_id, 39, 20, vec_id == 20) for vec_id in range(20, 60)),
        (None, 3, 9, False),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_handles_empty_and_single_row_tables(spark, rows):
    groups_df = embedding_dedup.find_near_duplicate_groups(
        make_df(spark, "embeddings", rows)
    )
    assert collect_tuples(groups_df) == [(1, 0, 1, True)] * len(rows)


def test_lookup_table_distances_match_decoded_vectors_and_prune_most_candidates():
    rng = np.random.default_rng(3)
    points = unit(rng.normal(size=(3000, 64))).astype(np.float32)
    quantizer = product_quantizer.fit_quantizer(
        points[:2000], lists=40, radius=0.32, recall=0.99
    )
    list_ids, boundary_distances = quantizer.assign(points)
    members = points[list_ids == 5]
    queries = points[2000:]
    codes, errors = quantizer.encode(members, list_ids[list_ids == 5])
    decoded = quantizer.centres[5] + np.hstack(
        [codebook[column] for codebook, column in zip(quantizer.codebooks, codes.T)]
    )
    assert errors == pytest.approx(np.linalg.norm(members - decoded, axis=1), abs=1e-5)
    distances = ((decoded[:, None] - queries) ** 2).sum(axis=2)
    assert quantizer.squared_distances(queries, 5, codes) == pytest.approx(
        distances, abs=1e-5
    )
    assert quantizer.may_be_within(0.32, queries, 5, codes, errors).mean() < 0.01
    assert (boundary_distances <= quantizer.margin).mean() < 0.1
