"""Test SimHash fingerprints and near-duplicate groups against brute-force reference implementations."""

from __future__ import annotations

import re
import string
from itertools import combinations
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from fleetvitals.llm import queries, simhash
from tests.llm.support import EDGE_CASE_TEXTS, make_df, prose, write_corpus
from tests.support import collect_tuples


def reference_fingerprint(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_brute_force(spark, tmp_path):
    rng, texts = Random(2), list(EDGE_CASE_TEXTS)
    for _ in range(12):
        words = prose(rng, 250).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = "edited"
            texts += [" ".join(words), "\n".join(words).upper()][: rng.randint(1, 2)]
    rng.shuffle(texts)
    hashes = [reference_fingerprint(text) for text in texts]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(hashes[a], hashes[b]) <= 4
    ]
    roots = reference_components(range(len(texts)), similar_pairs)
    assert any(
        hamming_distance(hashes[doc_id], hashes[root]) > 4
        for doc_id, root in roots.items()
    )
    result = queries.simhash_groups(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert collect_tuples(result) == [
        (doc_id, f"{hashes[doc_id]:016x}", root)
        for doc_id, root in sorted(roots.items())
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs = make_df(spark, "documents", [(1, "just three wörds")])
    assert docs.select(simhash.fingerprint("text") == xxhash64("text")).first()[0]


@pytest.mark.parametrize("fingerprints", [1, 10**5, 10**8, 10**11])
@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_similar_fingerprints_share_blocking_key_at_any_corpus_size(
    max_distance, fingerprints
):
    rng = Random(3)
    masks = simhash.build_block_masks(max_distance, fingerprints)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_dense_group_is_split_into_cells_and_connected_without_emitting_all_pairs(
    spark,
):
    rng = Random(4)
    hashes = {
        center ^ sum(1 << bit for bit in rng.sample(range(0, 63, 3), 3))
        for center in (0, -1)
        for _ in range(700)
    }
    hashes |= {rng.getrandbits(18) << 40 for _ in range(150)}
    similar_pairs = [
        pair for pair in combinations(hashes, 2) if hamming_distance(*pair) <= 4
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in hashes], "fingerprint bigint"
    )
    edges = collect_tuples(
        simhash.find_spanning_edges(fingerprints_df, 4, cell_size=40)
    )
    assert reference_components(hashes, edges) == reference_components(
        hashes, similar_pairs
    )
    assert len(edges) < len(similar_pairs) / 10


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, "A  B C"),
        (None, "a b c"),
        (None, "no id"),
        (8, None),
        (9, ""),
        (6, "other"),
    ]
    docs = make_df(spark, "documents", rows, "fingerprint component_id")
    groups_df = simhash.near_duplicate_groups(docs)
    assert collect_tuples(groups_df, "doc_id", "component_id") == [
        (5, 5),
        (5, 5),
        (6, 6),
        (7, 5),
        (8, 8),
        (9, 8),
        (None, 5),
        (None, None),
    ]
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_tuples(deduped_df, "doc_id", "component_id") == [
        (5, "other"),
        (6, "other"),
        (8, "other"),
        (None, "other"),
    ]


def test_rows_sharing_doc_id_are_deduplicated_independently(spark):
    rows = [
        (1, "first text"),
        (2, "FIRST text"),
        (2, "second text"),
        (2, "third text"),
        (3, "Third Text"),
    ]
    deduped_df = simhash.drop_near_duplicates(
        make_df(spark, "documents", rows, "key row first root")
    )
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (1, "first text"),
        (2, "second text"),
        (2, "third text"),
    ]
