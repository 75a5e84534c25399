"""Merkle manifest of a dataset, stored as a content-addressed DAG, with row-level inclusion proofs.

Each source's rows are hashed into a Merkle tree, and the per-source subroots are hashed into a single root. Internal
nodes are stored as digest-to-children records, so identical subtrees are deduplicated. A leaf's *address* is its
source's rank followed by its own rank, as base-``fanout`` digits. A proof request follows these digits down from the
root and collects the siblings at each level; reversing those segments gives the proof.

Requests with a common address prefix are traversed as a single row, so full proofs are never shuffled. Ranks come from
a distributed sort, so no source has to fit in one partition. Digests are lowercase hex SHA-256 strings, and parent
nodes hash that hex text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_insert,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    every,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    reverse,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)

from fleetvitals.runtime import with_columns_evaluated_once, join_lookup, materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_TYPE = "array<struct<position: int, siblings: array<string>>>"


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Hash a row's fields, encoding each as '<UTF-8 byte length>:<text>', or as '-' if it is null."""
    texts = (
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from only a leaf digest and its proof. Returns null if the proof is null."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return _hash_children(array_insert(step.siblings, step.position + 1, digest))

    return aggregate(proof, leaf, hash_parent)


@dataclass(frozen=True)
class Manifest:
    """Merkle manifest of a dataset.

    Attributes:
        root: Root digest, or None for an empty dataset.
        depth: Depth of the deepest leaf.
        nodes: ``digest`` and ``children`` of each distinct internal node.
        leaves: ``doc_id``, ``source``, ``leaf``, ``subroot``, ``address`` and passthrough columns for each input row.
    """

    root: str | None
    depth: int
    nodes: DataFrame
    leaves: DataFrame

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. The root is written last, so a partial write cannot be loaded."""
        self.nodes.write.parquet(f"{folder}/nodes")
        self.leaves.write.parquet(f"{folder}/leaves")
        root_cols = lit(self.root).cast("string").alias("root"), lit(self.depth).alias(
            "depth"
        )
        self.nodes.sparkSession.range(1, numPartitions=1).select(
            *root_cols
        ).write.parquet(f"{folder}/root")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        root_df, nodes, leaves = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("root", "nodes", "leaves")
        )
        return cls(*root_df.first(), nodes, leaves)

    def locate(self, docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS) -> DataFrame:
        """Build proof requests (``doc_id``, ``source``, ``claimed``, ``address``) for another copy of the dataset.

        Each row is matched to the first leaf with the same digest, falling back to the first leaf with the same ID and
        source. Unmatched rows get a null address.
        """
        doc_key = leaf_digest(["doc_id", "source"]).alias("identity")
        hashed = docs.select(
            "doc_id", "source", doc_key, leaf_digest(fields).alias("claimed")
        )
        by_digest = self.leaves.groupBy(col("leaf").alias("claimed")).agg(
            F.min("address").alias("same")
        )
        by_doc_key = self.leaves.groupBy(doc_key).agg(
            F.min("address").alias("namesake")
        )
        joined = join_lookup(
            join_lookup(hashed, by_digest, ["claimed"], "left"),
            by_doc_key,
            ["identity"],
            "left",
        )
        return joined.select(
            "doc_id", "source", "claimed", coalesce("same", "namesake").alias("address")
        )

    def prove(self, requests: DataFrame) -> DataFrame:
        """Add or replace a ``proof`` column with the inclusion proof for each row's ``address``.

        Steps are ordered from leaf to root. Each holds the node's ``position`` among its parent's children and its
        ``siblings`` from left to right. A null address gives a null proof. All rows are kept, including duplicates.
        """
        address = col("address")
        parent_path = F.slice(address, 1, greatest(size(address) - 1, lit(0))).alias(
            "place"
        )
        keyed = requests.select(struct("*").alias("request"), parent_path)
        joined = join_lookup(
            keyed,
            self._descend(keyed.select("place").dropna().distinct()),
            ["place"],
            "left",
        )
        leaf_address = col("request.address")
        steps = reverse(_append_proof_segment(try_element_at(leaf_address, lit(-1))))
        proof = when(size(leaf_address) == 0, array().cast(_PROOF_TYPE)).otherwise(
            steps
        )
        return joined.select(inline(array(col("request").withField("proof", proof))))

    def verify(self, requests: DataFrame, claimed: str = "claimed") -> DataFrame:
        """Run `prove`, then add the ``folded_root`` recomputed from each claimed digest and a ``verified`` flag."""
        with_proof = self.prove(requests).drop("folded_root")
        with_root = with_columns_evaluated_once(
            with_proof, folded_root=compute_root_from_proof(claimed, "proof")
        )
        return with_root.withColumn(
            "verified", coalesce(col("folded_root") == lit(self.root), lit(False))
        )

    def missing(
        self, docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS
    ) -> DataFrame:
        """Return the manifest rows that were deleted or modified in another copy of the dataset.

        Inclusion proofs for the remaining rows cannot detect these. The result has one row per ``doc_id``, ``source``
        and ``leaf``, with the number of missing ``copies``.
        """
        expected = self.leaves.select(
            "doc_id", "source", "leaf", lit(1).alias("copies")
        )
        deltas = expected.union(
            docs.select("doc_id", "source", leaf_digest(fields), lit(-1))
        )
        return (
            deltas.groupBy("doc_id", "source", "leaf")
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 0")
        )

    def damaged(self) -> DataFrame:
        """Return the ``digest`` and ``fault`` of each corrupt or missing manifest record.

        The fault is 'altered' for a hash mismatch, or 'lost' if the root or a node references a missing record. This
        distinguishes a corrupt manifest from a corrupt dataset, since either one makes proofs fail.
        """
        is_valid = col("digest").eqNullSafe(_hash_children(col("children")))
        root_df = self.nodes.sparkSession.range(int(self.root is not None)).select(
            lit(self.root).cast("string")
        )
        referenced = (
            self.nodes.filter(is_valid)
            .select(explode("children").alias("digest"))
            .union(root_df)
        )
        stored = self.nodes.select("digest", is_valid.alias("sound")).union(
            self.leaves.select("leaf", lit(True))
        )
        validity = (
            stored.unionByName(referenced, True)
            .groupBy("digest")
            .agg(every("sound").alias("sound"))
        )
        fault = when(isnull("sound"), "lost").when(~col("sound"), "altered")
        return validity.select("digest", fault.alias("fault")).dropna(subset="fault")

    def _descend(self, targets: DataFrame) -> DataFrame:
        """Traverse the tree breadth-first from the root along the target paths.

        Returns the path (``place``), ``children`` and accumulated proof ``segments`` of each internal node visited.
        """
        path = col("place")
        branches = targets.select(path, posexplode(path).alias("depth", "digit"))
        branches = branches.groupBy(
            F.slice(path, 1, col("depth")).alias("place"), "depth"
        )
        branches = materialize(branches.agg(collect_set("digit").alias("digits")))
        initial_cols = {
            "place": array().cast("array<int>"),
            "segments": array().cast(_PROOF_TYPE),
        }
        frontier = self.nodes.filter(col("digest") == lit(self.root)).withColumns(
            initial_cols
        )
        levels = []
        for depth in range(max(self.depth, 1)):
            level = materialize(frontier.select(path, "children", "segments"))
            levels.append(level)
            edges = level.join(
                branches.filter(col("depth") == depth), "place"
            ).withColumn("digit", explode("digits"))
            child_nodes = edges.select(
                array_append(path, col("digit")).alias("place"),
                get("children", "digit").alias("digest"),
                _append_proof_segment(col("digit")).alias("segments"),
            )
            frontier = join_lookup(child_nodes, self.nodes, ["digest"])
        return reduce(DataFrame.union, levels)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    fanout: int = 16,
    carry: Sequence[Column | str] = (),
) -> Manifest:
    """Build a Merkle manifest with one leaf per row of ``docs``, hashed from ``fields``.

    ``docs`` must also have ``doc_id`` and ``source`` columns. Within a source, leaves are sorted by ID (nulls first)
    and then by digest; duplicate rows get separate leaves. Each group of ``fanout`` consecutive nodes, including a
    final partial group, is hashed into a parent until one node remains. These subroots are sorted by source (nulls
    first) and hashed into the root in the same way. Empty input has no root. Other columns do not affect the digests,
    but those listed in ``carry`` are passed through to `Manifest.leaves`.
    """
    if fanout < 2:
        raise ValueError("The fanout must be at least 2.")
    # The source is nullable, so encode it as a non-null join and sort key.
    tree_key = coalesce(concat(lit("+"), col("source").cast("string")), lit(""))
    row = struct("doc_id", "source", *carry).alias("row")
    hashed = docs.select(
        tree_key.alias("tree"), leaf_digest(fields).alias("digest"), row
    )
    # A unique tiebreaker lets range partitioning split large groups of duplicate rows, avoiding skew.
    hashed = materialize(hashed.withColumn("arrival", monotonically_increasing_id()))
    leaves = _rank_within_tree(hashed, ["row.doc_id", "digest", "arrival"])
    lower_levels, subroots, max_height = _build_tree_levels(leaves, fanout)

    sources = subroots.select(
        lit("").alias("tree"), "digest", col("tree").alias("name"), "height"
    )
    sources = _rank_within_tree(sources, ["name"])
    upper_levels, roots, top_height = _build_tree_levels(sources, fanout)
    root = roots.agg(F.max("digest")).first()[0]

    prefix = _rank_to_digits(col("rank"), lit(top_height), fanout, top_height).alias(
        "above"
    )
    sources = sources.select(
        col("name").alias("tree"), col("digest").alias("subroot"), "height", prefix
    )
    address = concat(
        "above", _rank_to_digits(col("rank"), col("height"), fanout, max_height)
    )
    leaf_row = (
        col("row").withField("leaf", col("digest")).withField("subroot", col("subroot"))
    )
    with_address = join_lookup(leaves, sources, ["tree"]).select(
        leaf_row.withField("address", address).alias("row")
    )
    empty_nodes = leaves.select("digest", array("digest").alias("children")).limit(0)
    nodes = reduce(
        DataFrame.union, lower_levels + upper_levels, empty_nodes
    ).dropDuplicates(["digest"])
    return Manifest(
        root,
        top_height + max_height,
        materialize(nodes),
        materialize(with_address.select("row.*")),
    )


def _rank_within_tree(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's zero-based ``rank`` within its ``tree``, and the tree's row count as ``width``."""
    ordered = rows.repartitionByRange("tree", *order_by).sortWithinPartitions(
        "tree", *order_by
    )
    indexed = materialize(
        ordered.withColumns(
            {"part": spark_partition_id(), "at": monotonically_increasing_id()}
        )
    )
    stats = indexed.groupBy("tree", "part").agg(
        count("*").alias("rows"), F.min("at").alias("first")
    )
    window = Window.partitionBy("tree")
    offset = F.sum("rows").over(window.orderBy("part")) - col("rows") - col("first")
    offsets = materialize(
        stats.select(
            "tree",
            "part",
            offset.alias("shift"),
            F.sum("rows").over(window).alias("width"),
        )
    )
    with_offsets = join_lookup(indexed, offsets, ["tree", "part"])
    return with_offsets.select(
        *rows.columns, (col("at") + col("shift")).alias("rank"), "width"
    )


def _build_tree_levels(
    leaves: DataFrame, fanout: int
) -> tuple[list[DataFrame], DataFrame, int]:
    """Build Merkle trees bottom-up from the output of `_rank_within_tree`.

    Returns the node records of each level, each tree's root and ``height``, and the maximum height.
    """
    level, levels, roots = leaves, [], []
    max_width = leaves.agg(F.max("width")).first()[0] or 1
    while True:
        roots.append(
            level.filter(col("width") == 1).select(
                "tree", "digest", lit(len(levels)).alias("height")
            )
        )
        if fanout ** len(levels) >= max_width:
            return levels, reduce(DataFrame.union, roots), len(levels)
        keyed_by_parent = level.filter(col("width") > 1).select(
            "tree",
            expr(f"rank div {fanout}").alias("rank"),
            expr(f"(width + {fanout - 1}) div {fanout}").alias("width"),
            struct("rank", "digest").alias("child"),
        )
        children = sort_array(collect_list("child"))["digest"].alias("children")
        parents = keyed_by_parent.groupBy("tree", "rank", "width").agg(children)
        level = materialize(
            parents.withColumn("digest", _hash_children(col("children")))
        )
        levels.append(level.select("digest", "children"))


def _rank_to_digits(
    rank: Column, num_digits: Column, base: int, max_digits: int
) -> Column:
    """Return the last ``num_digits`` digits of ``rank`` in the given base, most significant first."""
    digits = (
        call_function("div", rank, lit(base**exponent)) % base
        for exponent in reversed(range(max_digits))
    )
    return F.slice(
        array(*digits).cast("array<int>"), max_digits - num_digits + 1, num_digits
    )


def _append_proof_segment(digit: Column) -> Column:
    """Append the position and siblings of the child at index ``digit`` to ``segments``."""
    before = F.slice("children", 1, digit)
    after = F.slice("children", digit + 2, size("children"))
    return concat(
        "segments",
        array(struct(digit.alias("position"), concat(before, after).alias("siblings"))),
    )


def _hash_children(children: Column) -> Column:
    return sha2(concat_ws("", children), 256)
