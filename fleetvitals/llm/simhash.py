"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku et al., WWW 2007).

If the 64 bits are split into ``b`` blocks, two fingerprints within Hamming distance ``d`` match on at least ``b - d``
blocks. Joining on every combination of that many blocks therefore finds every close pair as a candidate, and the
distance of each candidate pair is then verified.

Identical fingerprints are deduplicated before the join. Skewed buckets are salted into cells of bounded size, and each
pair of cells emits only a spanning forest of its edges, so no group is collected in one task or expanded into all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fleetvitals.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    map_text_batches,
    concat_ranges,
)
from fleetvitals.operators.components import find_component_roots
from fleetvitals.operators.membership import bloom_might_contain
from fleetvitals.runtime import join_lookup, materialize

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 2**16
_PAIRS_PER_BATCH = 2**19


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text as a bigint, by bitwise majority vote over the XXH64 hashes of its word shingles.

    A bit is set if more than half of the hashes have it set. Words are split on ASCII whitespace, with A-Z lowercased.
    A text shorter than one shingle is treated as a single shingle, and a null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_text_batches(fingerprint_batch, text, "bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, cell_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts are matched like any other. Duplicate rows are
    preserved. A row with a null id is assigned to its component but never determines the component id. Other columns
    are ignored, and empty input returns no rows. ``cell_size`` controls the size of the work units, not the result.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    with_roots = _assign_component_roots(
        fingerprints, "doc_id", max_distance, cell_size
    )
    components = join_lookup(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first").alias("component_id")),
        ["root"],
    )
    return join_lookup(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, cell_size: int = 512
) -> DataFrame:
    """Keep exactly one row from each of the `near_duplicate_groups`: the one with the smallest id, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text. A text with no near-duplicate is therefore always
    kept, even if its id is null or shared with another text.
    """
    key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    )
    fingerprints = materialize(
        docs.select(
            key.alias("key"), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    canonical_keys = (
        _assign_component_roots(fingerprints, "key", max_distance, cell_size)
        .groupBy("root")
        .agg(F.min("first").alias("key"))
    )
    # Casting the key to a string lets the join reuse the partitioning of the aggregation.
    flagged_keys = fingerprints.select("key", lit(False).alias("first")).union(
        canonical_keys.select("key", lit(True))
    )
    aggregations = (
        F.max("first").alias("stays"),
        count_if(~col("first")).alias("rows"),
    )
    key_stats = flagged_keys.groupBy(col("key").cast("string").alias("key")).agg(
        *aggregations
    )
    duplicate_keys = materialize(key_stats.filter(~col("stays") | (col("rows") > 1)))

    # Only rows that might be duplicates are shuffled, and only once.
    keyed_docs = docs.select(key.cast("string").alias("key"), struct("*").alias("row"))
    is_candidate = bloom_might_contain(duplicate_keys.select("key"))
    keys_to_drop = duplicate_keys.filter(~col("stays")).hint("merge")
    deduplicated = (
        keyed_docs.filter(is_candidate)
        .dropDuplicates(["key"])
        .join(keys_to_drop, "key", "left_anti")
    )
    return keyed_docs.filter(~is_candidate).union(deduplicated).select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return edges (``node``, smaller ``parent``) with the same connectivity as all close pairs of distinct fingerprints."""
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in build_block_masks(max_distance, fingerprints.count())
        )
    )
    bucketed = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    bucketed = bucketed.select(
        "fingerprint", col("fingerprint").bitwiseAND(col("mask")).alias("bucket")
    )
    shared_buckets = bucketed.groupBy("bucket").count().filter(col("count") > 1)
    shared_buckets = shared_buckets.select(
        "bucket", ceil(col("count") / cell_size).alias("cells")
    )
    salted = join_lookup(bucketed, shared_buckets, ["bucket"]).withColumn(
        "cell", pmod(xxhash64("fingerprint"), "cells")
    )
    cells = materialize(
        salted.groupBy("bucket", "cells", "cell").agg(
            collect_list("fingerprint").alias("right")
        )
    )
    right_cell = explode(sequence("cell", col("cells") - 1)).alias("cell")
    cell_pairs = cells.select("bucket", col("right").alias("left"), right_cell).join(
        cells, ["bucket", "cell"]
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for close_pairs in _find_close_pairs(
                batch["left"], batch["right"], max_distance
            ):
                yield pa.record_batch(
                    list(reduce_to_star_edges(*close_pairs)), ["node", "parent"]
                )

    return cell_pairs.select("left", "right").mapInArrow(
        verify_candidates, "node bigint, parent bigint"
    )


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` match under at least one mask.

    More blocks produce more masks, but each mask covers more bits and has fewer random collisions. The block count is
    chosen to minimise the join keys plus the expected collisions per fingerprint; it does not affect the pairs found.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}.")

    def estimate_cost(num_blocks: int) -> float:
        return math.comb(num_blocks, max_distance) * (
            1
            + num_fingerprints
            / 2 ** (_FINGERPRINT_BITS * (1 - max_distance / num_blocks))
        )

    block_count = min(range(max_distance + 1, _FINGERPRINT_BITS + 1), key=estimate_cost)
    boundaries = [
        _FINGERPRINT_BITS * block // block_count for block in range(block_count + 1)
    ]
    block_masks = [
        (1 << high) - (1 << low) for low, high in zip(boundaries, boundaries[1:])
    ]
    masks = [
        sum(combination)
        for combination in combinations(block_masks, block_count - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_component_roots(
    fingerprints: DataFrame, key_column: str, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``key_column`` (``first``) and its component ``root``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(key_column).alias("first"))
    )
    roots = find_component_roots(
        find_spanning_edges(distinct.select("fingerprint"), max_distance, cell_size)
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.select(
        "fingerprint", "first", coalesce("parent", "fingerprint").alias("root")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, num_shingles
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _find_close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each row's left and right lists in bounded batches, yielding the unequal pairs within ``max_distance``."""
    left_values = left.flatten().to_numpy()
    right_values = right.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(left)), left.value_lengths().to_numpy())
    lengths = right.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[row_indices]
    counts = lengths[row_indices]
    for chunk in bounded_slices(counts, _PAIRS_PER_BATCH):
        first = np.repeat(left_values[chunk], counts[chunk])
        second = right_values[concat_ranges(starts[chunk], counts[chunk])]
        distance = np.bitwise_count((first ^ second).view(np.uint64))
        is_close = (distance > 0) & (distance <= max_distance)
        yield first[is_close], second[is_close]


def reduce_to_star_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(
        np.concatenate((sources, targets)), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]
