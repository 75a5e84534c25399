"""Near-duplicate detection for embeddings, using an inverted index of product-quantised residuals (IVF-PQ).

Each distinct vector is stored in an inverted list as a few bytes of residual codes, and probes the lists that may hold
its neighbours. Lookup-table distances prune nearly all members of those lists, and exact cosine similarity verifies the
rest. Only probing is approximate: pruning never drops a pair that meets the cosine threshold.

Exact duplicates are merged first. List members are then cogrouped with their queries (the vectors probing the list) in
tiles of bounded size. A skewed list is split across many tiles, and short lists are bundled so that a vector is
shuffled once for all the lists it probes in a bundle. Each tile is processed in small blocks, with every pair handled
in exactly one. Blocks emit link counts and a spanning forest rather than the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fleetvitals.llm.batches import (
    flatten_text_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from fleetvitals.llm.product_quantizer import Quantizer, fit_quantizer, padded_width
from fleetvitals.llm.sampling import bounded_sample
from fleetvitals.llm.simhash import reduce_to_star_edges
from fleetvitals.operators.components import find_component_roots
from fleetvitals.runtime import (
    repartition_small_scan,
    join_lookup,
    materialize,
    create_scratch_folder,
    scratch_space,
)
from fleetvitals.sources import task_io
from fleetvitals.sources.folders import Folder

_DIGEST_COLUMNS = ["digest_1", "digest_2"]
_ENCODED_SCHEMA = "home int, probes array<int>, codes binary, error float"
_LINK_SCHEMA = "node bigint, links bigint, parent bigint"
_TILE_COMPONENTS = 2**21
# Average bundle size as a fraction of a tile, so that few bundles overflow into a second tile.
_BUNDLE_FILL_FACTOR = 0.8


def find_near_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.9999,
    sample_components: int = 2**22,
    tile_size: int | None = None,
    block_size: int = 2048,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row (``vec_id``, ``embedding``).

    Candidate pairs are linked if their double-precision cosine similarity is at least ``min_cosine``. Each connected
    component is labelled with its smallest id, and rows with that id are kept. ``recall`` is the target recall for
    pairs exactly at the threshold; closer pairs have higher recall, and 1 guarantees that all pairs are found.
    The index is trained on a sample with ``sample_components`` vector components in total, but covers every row.
    ``tile_size`` and ``block_size`` only size the units of work; by default, tiles are as large as memory and
    parallelism allow.

    Null, empty and zero vectors, and vectors with a null or non-finite component, are never linked, nor are vectors of
    different lengths. Duplicate rows link to each other and are preserved in the output. A row with a null id joins
    its component but never provides the label. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1.")
    vector = col("embedding")
    digests = (
        when(_is_valid_vector(vector), xxhash64(lit(name), vector)).alias(name)
        for name in _DIGEST_COLUMNS
    )
    hashed_df = embeddings.select("vec_id", *digests, vector.alias("vector"))
    by_digest = hashed_df.dropna(subset=_DIGEST_COLUMNS).groupBy(*_DIGEST_COLUMNS)
    by_digest = by_digest.agg(
        first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first"),
    )
    distinct_df = materialize(
        by_digest.withColumn("node", monotonically_increasing_id())
    )

    links_df = materialize(
        _links(
            distinct_df, min_cosine, recall, sample_components, tile_size, block_size
        )
    )
    roots_df = find_component_roots(
        links_df.select("node", "parent").filter(col("parent") < col("node"))
    )
    link_counts_df = (
        links_df.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots_df, "node", "left")
    )
    n_links = (col("copies") - 1 + zeroifnull("links")).alias("n_links")
    components_df = distinct_df.join(link_counts_df, "node", "left")
    components_df = materialize(
        components_df.select(
            *_DIGEST_COLUMNS, "first", n_links, coalesce("parent", "node").alias("root")
        )
    )
    labelled_df = join_lookup(
        components_df,
        components_df.groupBy("root").agg(F.min("first").alias("name")),
        ["root"],
    )
    component_id = coalesce("name", "vec_id")
    return join_lookup(hashed_df, labelled_df, _DIGEST_COLUMNS, "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def measure_link_recall(
    embeddings: DataFrame,
    groups_df: DataFrame,
    min_cosine: float = 0.95,
    every: int = 100,
    block_size: int = 2048,
) -> float:
    """Return the link recall of `find_near_duplicate_groups` over the rows whose id is divisible by ``every``.

    Probing is calibrated on synthetic neighbours; this measures recall on the real ones, and returns 1 if there are
    none. Sampled rows are streamed from shared storage and compared with all rows in blocks, so no vector is broadcast
    or collected.
    """
    spark = embeddings.sparkSession
    is_sampled = col("vec_id") % every == 0
    valid_df = embeddings.filter(_is_valid_vector(col("embedding")))
    # Identical vectors must link even when their cosine rounds to just below 1.
    threshold = min(min_cosine, 1 - 1e-12)
    with scratch_space():
        sample_uri = Folder(spark, create_scratch_folder(spark)).uri
        valid_df.filter(is_sampled).select("embedding").write.parquet(sample_uri)

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = [
                    _ScaledVectors.of(batch[0].slice(start, block_size))
                    for start in range(0, len(batch), block_size)
                ]
                sample_blocks = (
                    _ScaledVectors.of(sample_batch[0])
                    for sample_batch in task_io.iter_parquet_batches(
                        sample_uri, block_size
                    )
                )
                n_pairs = sum(
                    _count_similar_pairs(block, queries, threshold)
                    for queries in sample_blocks
                    for block in blocks
                )
                yield pa.record_batch({"pairs": [n_pairs]})

        pair_counts_df = repartition_small_scan(
            valid_df.select("embedding")
        ).mapInArrow(count_pairs, "pairs bigint")
        # Subtract each sampled row's self-match.
        n_true_links = (
            pair_counts_df.agg(F.sum("pairs")).first()[0] or 0
        ) - spark.read.parquet(sample_uri).count()
    return (
        groups_df.filter(is_sampled).agg(zeroifnull(F.sum("n_links"))).first()[0]
        / n_true_links
        if n_true_links
        else 1.0
    )


def _count_similar_pairs(
    left: _ScaledVectors, right: _ScaledVectors, min_cosine: float
) -> int:
    count = 0
    for length in np.intersect1d(left.lengths, right.lengths):
        rows = np.flatnonzero(left.lengths == length)
        columns = np.flatnonzero(right.lengths == length)
        dot_products = left.matrix(rows, length) @ right.matrix(columns, length).T
        count += int(
            (
                dot_products / np.outer(left.norms[rows], right.norms[columns])
                >= min_cosine
            ).sum()
        )
    return count


def _is_valid_vector(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )


def _links(
    distinct_df: DataFrame,
    min_cosine: float,
    recall: float,
    sample_components: int,
    tile_size: int | None,
    block_size: int,
) -> DataFrame:
    """Return the link count and smallest connected node for each ``node`` and block in which it has links."""
    spark = distinct_df.sparkSession
    n_vectors, p90_length = distinct_df.agg(
        F.count("*"), percentile_approx(size("vector"), 0.9)
    ).first()
    if not n_vectors:
        return spark.createDataFrame([], _LINK_SCHEMA)
    width = padded_width(p90_length)
    radius = math.sqrt(2 - 2 * min_cosine)
    sample = bounded_sample(
        distinct_df,
        max(1, sample_components // width),
        col(_DIGEST_COLUMNS[0]),
        n_vectors,
    )
    sample = _ScaledVectors.of(sample.select(F.slice("vector", 1, width)).toArrow()[0])
    quantizer = fit_quantizer(
        sample.on_sphere(width), math.isqrt(n_vectors), radius, recall
    )
    index_df = materialize(
        _encode_vectors(
            repartition_small_scan(distinct_df.select("node", "copies", "vector")),
            quantizer,
        )
    )

    def find_tile_links(members: pa.Table, queries: pa.Table) -> pa.Table:
        link_tables = [
            pa.table(dict.fromkeys(("node", "links", "parent"), np.zeros(0, np.int64)))
        ]
        for list_id, *block_tables in _blocks(members, queries, block_size):
            link_tables.append(
                _summarize_links(
                    _compute_link_matrix(*block_tables, list_id, quantizer, min_cosine),
                    *block_tables,
                )
            )
        return pa.concat_tables(link_tables).combine_chunks()

    tiles_per_axis = math.isqrt(2 * spark.sparkContext.defaultParallelism)
    tile_size = tile_size or max(
        block_size,
        min(_TILE_COMPONENTS // width, math.ceil(n_vectors / tiles_per_axis)),
    )
    members, queries = _group_into_tiles(
        index_df, math.ceil(n_vectors / (_BUNDLE_FILL_FACTOR * tile_size)), tile_size
    )
    return members.cogroup(queries).applyInArrow(find_tile_links, _LINK_SCHEMA)


def _encode_vectors(vectors_df: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Add each vector's assigned list (``home``), the lists it ``probes``, its PQ ``codes`` and their ``error``."""

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = _ScaledVectors.of(batch["vector"]).on_sphere(quantizer.width)
        assigned_lists, boundary_distances = quantizer.assign(points)
        codes, error = quantizer.encode(points, assigned_lists)
        is_probed = boundary_distances <= quantizer.margin
        offsets = lengths_to_offsets(is_probed.sum(axis=1))
        probed_lists = is_probed.nonzero()[1]
        new_columns = {
            "home": assigned_lists.astype(np.int32),
            "probes": pa.ListArray.from_arrays(
                offsets.astype(np.int32), probed_lists.astype(np.int32)
            ),
            "codes": pa.array([row.tobytes() for row in codes], pa.binary()),
            "error": error.astype(np.float32),
        }
        return pa.record_batch(
            [*batch.columns, *new_columns.values()], [*batch.column_names, *new_columns]
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = quantizer.rows_at_once
        return (
            encode_batch(batch.slice(start, chunk_size))
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )

    return vectors_df.mapInArrow(
        encode_batches, f"{vectors_df.schema.toDDL()}, {_ENCODED_SCHEMA}"
    )


def _group_into_tiles(
    index_df: DataFrame, n_bundles: int, tile_size: int
) -> tuple[GroupedData, GroupedData]:
    """Group the members and queries of each bundle of lists into tiles of up to roughly ``tile_size`` rows per side."""
    members_df = index_df.withColumn("bundle", col("home") % n_bundles)
    probed_bundle = explode(
        array_distinct(transform("probes", lambda list_id: list_id % n_bundles))
    )
    queries_df = index_df.drop("codes", "error").withColumn("bundle", probed_bundle)
    queries_df = queries_df.withColumn(
        "probes",
        F.filter("probes", lambda list_id: list_id % n_bundles == col("bundle")),
    )
    counts = {
        "rows": count_if(col("bundle") == col("home") % n_bundles),
        "columns": F.count("*"),
    }
    grid_df = queries_df.groupBy("bundle").agg(
        *(ceil(count / tile_size).alias(name) for name, count in counts.items())
    )
    # Safe to broadcast: there is at most one row per list, and the sample size bounds the number of lists.
    grid_df = broadcast(materialize(grid_df.filter(col("rows") > 0)))
    # These partitions are compute-heavy for their size, so set an explicit count to stop AQE from coalescing them.
    n_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_keys = ["bundle", "row", "column"]

    def partition_by_tile(
        vectors_df: DataFrame, hash_axis: str, replica_axis: str
    ) -> GroupedData:
        replica_index = explode(
            sequence(lit(0).cast("bigint"), col(f"{replica_axis}s") - 1)
        )
        salted_df = vectors_df.join(grid_df, "bundle").withColumn(
            hash_axis, pmod(xxhash64("node"), f"{hash_axis}s")
        )
        replicated_df = salted_df.withColumn(replica_axis, replica_index).drop(*counts)
        # Re-alias the columns so that Spark treats the two sides of the cogroup as distinct attributes.
        return (
            replicated_df.toDF(*replicated_df.columns)
            .repartition(n_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    return partition_by_tile(members_df, "row", "column"), partition_by_tile(
        queries_df, "column", "row"
    )


def _blocks(
    members: pa.Table, queries: pa.Table, block_size: int
) -> Iterator[tuple[int, pa.Table, pa.Table]]:
    """Split a tile into (list id, members, queries) blocks with at most ``block_size`` rows per side."""
    if not (members.num_rows and queries.num_rows):
        return
    members = members.combine_chunks()
    queries = queries.combine_chunks()
    assigned_lists = members["home"].to_numpy()
    probes = queries["probes"].combine_chunks()
    probed_lists = probes.flatten().to_numpy()
    query_indices = probes.value_parent_indices().to_numpy()
    for list_id in np.unique(assigned_lists).tolist():
        list_members = members.filter(assigned_lists == list_id)
        list_queries = queries.take(query_indices[probed_lists == list_id])
        for row, column in product(
            range(0, len(list_members), block_size),
            range(0, len(list_queries), block_size),
        ):
            yield list_id, list_members.slice(row, block_size), list_queries.slice(
                column, block_size
            )


def _compute_link_matrix(
    members: pa.Table,
    queries: pa.Table,
    list_id: int,
    quantizer: Quantizer,
    min_cosine: float,
) -> np.ndarray:
    """Return the boolean adjacency matrix of members (rows) and queries (columns) for the pairs this block handles."""
    member_vectors = _ScaledVectors.of(members["vector"])
    query_vectors = _ScaledVectors.of(queries["vector"])
    codes = flatten_text_bytes(members["codes"].combine_chunks())[0].reshape(
        members.num_rows, -1
    )
    radius = math.sqrt(2 - 2 * min_cosine)
    errors = members["error"].to_numpy()
    adjacency = quantizer.may_be_within(
        radius, query_vectors.on_sphere(quantizer.width), list_id, codes, errors
    )
    adjacency &= ~_is_mutual_probe(members, queries) | (
        queries["node"].to_numpy() < members["node"].to_numpy()[:, None]
    )
    adjacency &= member_vectors.lengths[:, None] == query_vectors.lengths

    row_has_candidate = adjacency.any(axis=1)
    column_has_candidate = adjacency.any(axis=0)
    for length in np.unique(member_vectors.lengths[row_has_candidate]):
        rows = np.flatnonzero(row_has_candidate & (member_vectors.lengths == length))
        columns = np.flatnonzero(
            column_has_candidate & (query_vectors.lengths == length)
        )
        dot_products = (
            member_vectors.matrix(rows, length)
            @ query_vectors.matrix(columns, length).T
        )
        adjacency[np.ix_(rows, columns)] &= (
            dot_products
            / np.outer(member_vectors.norms[rows], query_vectors.norms[columns])
            >= min_cosine
        )
    return adjacency


def _is_mutual_probe(members: pa.Table, queries: pa.Table) -> np.ndarray:
    """Return whether each member probes each query's assigned list. Such pairs occur twice but must count once."""
    query_lists = queries["home"].combine_chunks().dictionary_encode()
    probes = members["probes"].combine_chunks()
    list_indices = (
        pc.index_in(probes.flatten(), query_lists.dictionary).fill_null(-1).to_numpy()
    )
    is_probed = np.zeros((len(probes), len(query_lists.dictionary) + 1), bool)
    is_probed[
        np.repeat(np.arange(len(probes)), probes.value_lengths().to_numpy()),
        list_indices,
    ] = True
    return is_probed.take(query_lists.indices.to_numpy(), axis=1)


def _summarize_links(
    adjacency: np.ndarray, members: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return one `_links` row for each member and each query that has a link in this block."""
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    adjacency = adjacency[np.ix_(rows, columns)]
    members = members.take(rows)
    queries = queries.take(columns)
    member_nodes = members["node"].to_numpy()
    query_nodes = queries["node"].to_numpy()
    link_counts = np.concatenate(
        (
            adjacency @ queries["copies"].to_numpy(),
            adjacency.T @ members["copies"].to_numpy(),
        )
    )
    nodes = np.concatenate((member_nodes, query_nodes))
    parents = (
        dict(
            zip(
                *reduce_to_star_edges(
                    *_sparsify_edges(adjacency, member_nodes, query_nodes)
                )
            )
        )
        if len(rows)
        else {}
    )
    return pa.table(
        {
            "node": nodes,
            "links": link_counts,
            "parent": np.array([parents.get(n, n) for n in nodes], np.int64),
        }
    )


def _sparsify_edges(
    adjacency: np.ndarray, row_nodes: np.ndarray, column_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges but preserve connectivity: each row links to its first column, which inherits its other links."""
    first_column = adjacency.argmax(axis=1)
    order = np.argsort(first_column)
    hubs, starts = np.unique(first_column[order], return_index=True)
    hub_indices, column_indices = np.logical_or.reduceat(
        adjacency[order], starts
    ).nonzero()
    return (
        np.concatenate((row_nodes, column_nodes[hubs[hub_indices]])),
        column_nodes[np.concatenate((first_column, column_indices))],
    )


@dataclass(frozen=True)
class _ScaledVectors:
    """Variable-length float64 vectors, each scaled by a power of two to prevent overflow in dot products."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> _ScaledVectors:
        vectors = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        values = vectors.flatten().to_numpy().astype(np.float64)
        lengths = vectors.value_lengths().to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        values = np.ldexp(
            values,
            -np.repeat(
                np.frexp(np.maximum.reduceat(np.abs(values), starts))[1], lengths
            ),
        )
        return cls(values, starts, lengths, np.sqrt(np.add.reduceat(values**2, starts)))

    def matrix(self, indices: np.ndarray, width: int) -> np.ndarray:
        """Return the vectors at ``indices`` as matrix rows, truncated or zero-padded to ``width``."""
        lengths = np.minimum(self.lengths[indices], width)
        rows = np.zeros((len(indices), width))
        rows[np.arange(width) < lengths[:, None]] = self.values[
            concat_ranges(self.starts[indices], lengths)
        ]
        return rows

    def on_sphere(self, width: int) -> np.ndarray:
        """L2-normalise, then truncate or pad to ``width``. Truncation only reduces distances, so no link is missed."""
        rows = self.matrix(np.arange(len(self.lengths)), width)
        return (rows / np.maximum(self.norms, 0.5)[:, None]).astype(np.float32)
