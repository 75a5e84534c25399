"""Test the Merkle manifest against a pure-Python reference implementation. All rows are synthetic."""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, isnotnull, reverse, when

from fleetvitals.llm import merkle
from tests.llm.support import EDGE_CASE_TEXTS, make_df
from tests.support import records, collect_tuples


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = (row[name] for name in merkle.LEAF_FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_tree(level: list[str], fanout: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root of the given digests and an inclusion proof for each one."""
    proofs, span = [[] for _ in level], 1
    while len(level) > 1:
        groups = [
            level[start : start + fanout] for start in range(0, len(level), fanout)
        ]
        for i, proof in enumerate(proofs):
            group, position = groups[i // span // fanout], i // span % fanout
            proof.append(
                {
                    "position": position,
                    "siblings": group[:position] + group[position + 1 :],
                }
            )
        level, span = [digest(*group) for group in groups], span * fanout
    return level[0], proofs


def reference_manifest(rows: list[dict], fanout: int = 16) -> tuple[str, list[dict]]:
    """Return the Merkle root and the rows annotated with their leaf hash, subroot and inclusion proof."""

    def sort_key(row: dict) -> tuple:
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf_of(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["source"])
    ]
    subtrees = [
        reference_tree(list(map(leaf_of, group)), fanout) for group in source_groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fanout)
    return root, [
        {
            **row,
            "leaf": leaf_of(row),
            "subroot": subroot,
            "proof": leaf_proof + subroot_proof,
        }
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


@pytest.fixture(scope="module")
def docs(spark):
    sizes = {
        "big": 257,
        "full": 16,
        "over": 17,
        None: 2,
        "": 1,
        "～": 1,
        "😀": 3,
        **dict.fromkeys("abcdefghijk", 1),
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [(100 - i, f"Text {i}", "en", source, i) for i, source in enumerate(sources)]
    rows += [(i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(7, "Again", "en", "copies")] * 40 + [
        (7, "Same id", "en", "copies"),
        (None, "No id", "en", "copies"),
    ]
    return make_df(spark, "documents", rows, "leaf digest rank tree row address")


@pytest.fixture(scope="module")
def manifest(docs):
    return merkle.build_manifest(docs)


def assert_matches_reference(manifest: merkle.Manifest, docs, fanout: int) -> None:
    root, expected = reference_manifest(records(docs), fanout)
    actual = sorted(
        records(manifest.verify(manifest.leaves, "leaf")),
        key=lambda row: row["address"],
    )
    assert manifest.root == root
    for column in ("doc_id", "source", "leaf", "subroot", "proof"):
        assert [row[column] for row in actual] == [row[column] for row in expected]
    assert all(row["verified"] and row["folded_root"] == root for row in actual)


def test_proofs_match_reference(manifest, docs):
    assert_matches_reference(manifest, docs, 16)


def test_tree_is_independent_of_partitioning(docs, cluster_like):
    assert_matches_reference(
        merkle.build_manifest(docs.repartition(5), fanout=7), docs, 7
    )


def test_identical_subtrees_are_deduplicated_by_digest(manifest):
    nodes = collect_tuples(manifest.nodes)
    assert all(node_digest == digest(*children) for node_digest, children in nodes)
    assert len(nodes) == len(dict(nodes))


def test_saved_manifest_detects_modified_and_unknown_rows(
    spark, manifest, docs, tmp_path
):
    manifest.save(str(tmp_path))
    loaded = merkle.Manifest.load(spark, str(tmp_path))
    rows = [
        (100, "Text 0", "en", "big", 0),
        (99, "text 1", "en", "big", 1),
        (98, "Text 2", None, "big", 2),
        (7, "Same id", "en", "copies"),
        (None, "No id", "en", "copies"),
        (555, "Never seen", "en", "big"),
    ]
    verification_df = loaded.verify(loaded.locate(make_df(spark, "documents", rows)))
    result_df = verification_df.select("doc_id", "verified", isnotnull("proof"))
    assert collect_tuples(result_df) == [
        (7, True, True),
        (98, False, True),
        (99, False, True),
        (100, True, True),
        (555, False, False),
        (None, True, True),
    ]


def test_single_lookup_visits_only_nodes_on_its_path(spark, manifest):
    address = manifest.leaves.filter("source = 'big'").first().address
    visited_df = manifest._descend(
        spark.createDataFrame([(address[:-1],)], "place array<int>")
    )
    assert sorted(row.place for row in visited_df.collect()) == [
        address[:depth] for depth in range(5)
    ]


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    single_row_df = make_df(spark, "documents", [(None,)])
    assert_matches_reference(merkle.build_manifest(single_row_df), single_row_df, 16)
    empty = merkle.build_manifest(make_df(spark, "documents", []))
    assert (empty.root, empty.verify(empty.leaves, "leaf").collect()) == (None, [])
    assert empty.damaged().collect() == empty.missing(single_row_df).collect() == []


def test_missing_reports_deleted_and_modified_rows_with_counts(manifest, docs):
    assert manifest.missing(docs.union(docs)).collect() == []
    modified_df = (
        docs.filter("doc_id IS NOT NULL").distinct().replace("Text 0", "text 0")
    )
    missing_rows = collect_tuples(
        manifest.missing(modified_df), "doc_id", "source", "copies"
    )
    assert missing_rows == [(7, "copies", 39), (100, "big", 1), (None, "copies", 1)]


def test_detects_corrupted_and_missing_manifest_nodes(manifest):
    assert manifest.damaged().collect() == []
    subroots = dict(collect_tuples(manifest.leaves, "source", "subroot"))
    corrupted = when(col("digest") == subroots["big"], reverse("children")).otherwise(
        col("children")
    )
    nodes = manifest.nodes.filter(col("digest") != subroots["full"]).withColumn(
        "children", corrupted
    )
    errors = dict(collect_tuples(replace(manifest, nodes=nodes).damaged()))
    assert errors == {subroots["big"]: "altered", subroots["full"]: "lost"}
    assert collect_tuples(replace(manifest, root=digest("other")).damaged()) == [
        (digest("other"), "lost")
    ]
