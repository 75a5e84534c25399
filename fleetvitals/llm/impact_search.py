"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

Each dimension is a term with two posting lists, one per sign. Each list is split into *segments* of vectors whose
components have the same quantised magnitude (following Anh and Moffat, SIGIR 2006). A query scans the segments of all
lists in descending order of impact (query weight times magnitude) and maintains an upper bound on each vector's score.
It terminates early once the bounds prune all but a few candidates from the top k, then rescores those exactly.

The index is partitioned into shards of bounded size. Each shard is assigned to a task, which streams the queries in
batches from the shared folder. Shards are searched in waves of increasing size, and each wave passes a per-query score
threshold to the next, which allows earlier pruning and leaves few hits to shuffle.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from fleetvitals.llm.batches import lengths_to_offsets
from fleetvitals.runtime import materialize, create_scratch_folder
from fleetvitals.sources import task_io
from fleetvitals.sources.folders import Folder

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# Fractions of a query's postings after which to try pruning. The first is skipped unless a score threshold is known.
_PRUNING_CHECKPOINTS = (0.2, 0.5, 0.6, 0.7, 0.85, 1.0)
# The pruning threshold is the k-th best score among the (this value * k) vectors with the highest upper bounds.
_NUM_TOP_CANDIDATES = 16
# Further scanning does not pay off once at most this fraction of a shard is left to rescore.
_RESCORE_FRACTION = 0.1
# Vectors of length up to 2**_SHORT_BITS share shards; longer ones only share with vectors at least half their length.
_SHORT_BITS = 6
_WAVE_GROWTH_FACTOR = 16
# Bounds are summed in double precision, so allow this fraction of the maximum possible score for rounding error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ImpactIndex:
    """A sharded index. ``shards`` holds the serialised ``data`` of each non-empty `_Shard`, with ids below ``count``."""

    shards: DataFrame
    count: int


def to_fixed_point(embedding: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    components = transform(embedding, lambda x: x.cast("double"))
    all_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(components, lambda x: floor(x * scale)))


def build_index(
    vectors_df: DataFrame, shard_postings: int = 2**20, levels: int = 64
) -> ImpactIndex:
    """Index all rows with a non-null ``vec_id`` and integer ``vector``. Other columns are ignored.

    Each shard holds about ``shard_postings`` components, with magnitudes quantised into ``levels`` steps. Neither
    setting affects search results. Shorter vectors are treated as zero-padded, but vectors are bucketed by length so
    that a very long one does not inflate the rest.
    """
    valid_df = vectors_df.select(col("vec_id").cast("bigint"), "vector").dropna()
    length_class = greatest(ceil(log2(size("vector"))), lit(_SHORT_BITS))
    valid_df = valid_df.withColumn("length_class", length_class)
    shard_id = lit(None).cast("bigint")
    total_shards = 0
    # Safe to collect: there is at most one row per power of two.
    for bucket, num_vectors, max_length in (
        valid_df.groupBy("length_class")
        .agg(F.count("*"), F.max(size("vector")))
        .collect()
    ):
        num_shards = max(1, math.ceil(num_vectors * max_length / shard_postings))
        bucket_shard_id = (
            pmod(xxhash64("vec_id", "vector"), lit(num_shards)) + total_shards
        )
        shard_id = when(col("length_class") == bucket, bucket_shard_id).otherwise(
            shard_id
        )
        total_shards = total_shards + num_shards

    def build_shard(group: pa.Table) -> pa.Table:
        shard = _Shard.build(
            group["vec_id"].to_numpy(),
            _to_padded_matrix(group["vector"].combine_chunks()),
            levels,
        )
        return pa.table({"shard": group["shard"][:1], "data": [shard.packed()]})

    sharded_df = valid_df.select("vec_id", "vector", shard_id.alias("shard"))
    return ImpactIndex(
        materialize(
            sharded_df.groupBy("shard").applyInArrow(
                build_shard, "shard bigint, data binary"
            )
        ),
        total_shards,
    )


def search(
    index: ImpactIndex,
    queries_df: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    block_queries: int = 512,
    first_wave: int = 16,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries with a null ``query_id`` or ``vector`` are dropped. Ties are broken by ascending ``vec_id``. Queries and
    indexed vectors are both deduplicated, and the result is empty if either is empty. ``exclude_own_id`` skips vectors
    whose id matches the query's. Components may have any magnitude; an error is raised only if a top score overflows a
    bigint. ``block_queries`` (queries per batch) and ``first_wave`` (shards in the first wave) only affect performance.
    """
    valid_queries_df = (
        queries_df.select(col("query_id").cast("bigint"), "vector").dropna().distinct()
    )
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )

    def search_wave(shard_ids: range, wave_queries_df: DataFrame) -> DataFrame:
        return _search_shards(
            index, shard_ids, wave_queries_df, k, exclude_own_id, block_queries
        )

    def select_top_k(hits_df: DataFrame) -> DataFrame:
        return hits_df.select("query_id", rank, "vec_id", "score").filter(
            col("rank") <= k
        )

    shard_ids = range(min(first_wave, index.count))
    top_k_df = select_top_k(
        search_wave(
            shard_ids, valid_queries_df.withColumn("floor", lit(None).cast("bigint"))
        )
    )
    while shard_ids := range(
        shard_ids.stop, min(shard_ids.stop * _WAVE_GROWTH_FACTOR, index.count)
    ):
        top_k_df = materialize(top_k_df)
        thresholds_df = top_k_df.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        top_k_df = select_top_k(
            top_k_df.drop("rank").union(
                search_wave(
                    shard_ids, valid_queries_df.join(thresholds_df, "query_id", "left")
                )
            )
        )
    return top_k_df


def _search_shards(
    index: ImpactIndex,
    shard_ids: range,
    queries_df: DataFrame,
    k: int,
    exclude_own_id: bool,
    block_queries: int,
) -> DataFrame:
    """Return the top ``k`` hits per shard and query, excluding scores below the query's ``floor`` threshold."""
    spark = queries_df.sparkSession
    scratch_path = create_scratch_folder(queries_df.sparkSession)
    queries_df.select("query_id", "vector", "floor").write.parquet(scratch_path)
    # Split a shard's queries across several tasks (lanes) only when there are too few shards to keep all cores busy.
    queries_uri = Folder(spark, scratch_path).uri
    num_lanes = math.ceil(
        2 * spark.sparkContext.defaultParallelism / max(len(shard_ids), 1)
    )

    def search_batch(shard: _Shard, query_batch: pa.RecordBatch) -> pa.RecordBatch:
        hits = [np.zeros((3, 0), np.int64)]
        for query_id, vector, threshold in zip(
            query_batch["query_id"].to_pylist(),
            query_batch["vector"],
            query_batch["floor"].to_pylist(),
        ):
            query = vector.values.fill_null(0).to_numpy()
            ids, scores = shard.top(
                query, k, query_id if exclude_own_id else None, threshold
            )
            hits.append(np.stack((np.full(len(ids), query_id), ids, scores)))
        return pa.record_batch(list(np.hstack(hits)), ["query_id", "vec_id", "score"])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, lane in (
            row
            for batch in batches
            for row in zip(batch["data"], batch["lane"].to_pylist())
        ):
            shard = _Shard.unpacked(data.as_py())
            for query_batch in task_io.iter_parquet_batches(queries_uri, block_queries):
                yield search_batch(
                    shard,
                    query_batch.take(np.arange(lane, len(query_batch), num_lanes)),
                )

    shards_df = index.shards.filter(
        col("shard").between(shard_ids.start, shard_ids.stop - 1)
    )
    shards_df = shards_df.select(
        "data", explode(sequence(lit(0), lit(num_lanes - 1))).alias("lane")
    )
    # This stage is compute-heavy relative to its input size, so use one partition per shard and lane.
    return shards_df.repartition(max(len(shard_ids), 1) * num_lanes).mapInArrow(
        search_partition, _HIT_SCHEMA
    )


@dataclass(frozen=True)
class _Shard:
    """An index shard: the vectors sorted by id, and their row positions stored in ``postings``, grouped by segment.

    Each segment has ``length`` postings, whose components in its ``dimension`` range from ``low`` to ``high``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    postings: np.ndarray
    dimension: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, levels: int) -> _Shard:
        unique_rows = np.unique(np.column_stack((ids, vectors)), axis=0)
        ids = unique_rows[:, 0]
        vectors = unique_rows[:, 1:]
        position, dimension = np.nonzero(vectors)
        value = vectors[position, dimension]
        # Exclude outliers when choosing the quantisation step; extreme values are clipped to a level of their own.
        magnitude = np.abs(value, dtype=float)
        step = (np.quantile(magnitude, 0.9999) if len(value) else 1) / levels
        level = np.sign(value) * np.minimum(
            np.ceil(magnitude / step), 2 * levels
        ).astype(int)
        segment = dimension * (4 * levels + 1) + level
        order = np.argsort(segment, kind="stable")
        _, starts, length = np.unique(
            segment[order], return_index=True, return_counts=True
        )
        low = np.minimum.reduceat(value[order], starts)
        high = np.maximum.reduceat(value[order], starts)
        return cls(
            ids, vectors, position[order], dimension[order][starts], low, high, length
        )

    def packed(self) -> bytes:
        """Serialise the arrays in NumPy's ``.npz`` format, downcasting each to the smallest dtype that fits."""
        buffer = io.BytesIO()
        np.savez(
            buffer,
            *(_downcast_integers(getattr(self, field.name)) for field in fields(self)),
        )
        return buffer.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> _Shard:
        return cls(
            *(array.astype(np.int64) for array in np.load(io.BytesIO(data)).values())
        )

    @cached_property
    def _starts(self) -> list[int]:
        return lengths_to_offsets(self.length).tolist()

    @cached_property
    def _largest(self) -> np.ndarray:
        """The maximum absolute value in each dimension."""
        return np.abs(self.vectors, dtype=float).max(axis=0)

    def top(
        self,
        query: np.ndarray,
        k: int,
        excluded_id: int | None,
        threshold: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, excluding scores below ``threshold``."""
        num_dims = self.vectors.shape[1]
        min_score = -math.inf if threshold is None else threshold
        query = np.concatenate(
            (query[:num_dims], np.zeros(max(num_dims - len(query), 0), np.int64))
        )
        candidates = self.possible_members(
            query, k, np.flatnonzero(self.ids != excluded_id), min_score
        )
        exact_dtype = (
            np.int64 if np.abs(query, dtype=float) @ self._largest < 2.0**62 else object
        )
        scores = self.vectors[candidates] @ query.astype(exact_dtype)
        top_k = np.argsort(-scores, kind="stable")[:k]
        top_k = top_k[scores[top_k] >= min_score]
        if any(abs(score) >= 2**63 for score in scores[top_k].tolist()):
            raise OverflowError("A score is too large for a bigint.")
        return self.ids[candidates[top_k]], scores[top_k].astype(np.int64)

    def possible_members(
        self,
        query: np.ndarray,
        k: int,
        eligible: np.ndarray,
        threshold: float = -math.inf,
    ) -> np.ndarray:
        """Return the ``eligible`` positions, in ascending order, that may still reach the top ``k`` and ``threshold``."""
        if len(eligible) <= k:
            return eligible
        query = query.astype(float)
        max_score = max(np.abs(query) @ self._largest, 1)
        score_at_low = query[self.dimension] * self.low
        score_at_high = query[self.dimension] * self.high
        max_contribution = np.maximum(score_at_low, score_at_high)
        impact = np.maximum(np.abs(score_at_low), np.abs(score_at_high))
        order = np.argsort(-impact)[: np.count_nonzero(impact)]
        posting_offsets = lengths_to_offsets(self.length[order])
        # Each vector has one exact accumulator: the posting count in the high bits, the contributions in the low bits.
        count_unit = 2.0 ** (52 - len(query).bit_length())
        score_unit = 4 * max_score / count_unit
        increments = np.ceil(max_contribution / score_unit) + count_unit
        accumulators = np.zeros(len(self.ids))
        num_scanned = 0
        for stop in np.searchsorted(
            posting_offsets,
            np.multiply(
                _PRUNING_CHECKPOINTS[threshold == -math.inf :], posting_offsets[-1]
            ),
        ):
            segments = np.sort(order[num_scanned:stop])
            num_scanned = stop
            self._accumulate(accumulators, segments, increments)
            posting_counts = np.rint(accumulators / count_unit)

            # A vector with n unseen dimensions can gain at most the sum of the n largest remaining contributions.
            max_remaining = np.zeros(len(query))
            np.maximum.at(
                max_remaining,
                self.dimension[order[num_scanned:]],
                max_contribution[order[num_scanned:]],
            )
            max_gains = np.cumulative_sum(
                np.sort(max_remaining)[::-1], include_initial=True
            )[::-1]
            upper_bounds = (
                (accumulators - posting_counts * count_unit) * score_unit
                + max_gains.take(posting_counts.astype(int))
            )[eligible]
            top_candidates = eligible[
                np.argpartition(
                    upper_bounds, -min(_NUM_TOP_CANDIDATES * k, len(upper_bounds))
                )[-_NUM_TOP_CANDIDATES * k :]
            ]
            threshold = max(
                threshold, np.sort(self.vectors[top_candidates] @ query)[-k]
            )
            candidates = eligible[
                upper_bounds >= threshold - _ROUNDING_TOLERANCE * max_score
            ]
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(eligible)):
                break
        return candidates

    def _accumulate(
        self, accumulators: np.ndarray, segments: np.ndarray, increments: np.ndarray
    ) -> None:
        """Add each segment's increment to its postings' accumulators.

        ``segments`` must be sorted in ascending order. Adjacent segments are read as one contiguous slice.
        """
        is_boundary = np.diff(segments, prepend=-2, append=-2) != 1
        for start, stop in zip(
            segments[is_boundary[:-1]].tolist(),
            (segments[is_boundary[1:]] + 1).tolist(),
        ):
            postings = self.postings[self._starts[start] : self._starts[stop]]
            np.add.at(
                accumulators,
                postings,
                increments[start:stop].repeat(self.length[start:stop]),
            )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix with one row per vector."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = (
        vectors.flatten().fill_null(0).to_numpy()
    )
    return matrix


def _downcast_integers(integers: np.ndarray) -> np.ndarray:
    return integers.astype(
        np.min_scalar_type(
            min(int(integers.min(initial=0)), ~int(integers.max(initial=0)))
        )
    )
