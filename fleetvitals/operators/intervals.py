"""Count the overlaps of each probe interval and find the longest one, without materializing the overlapping pairs.

Two intervals can match if they have the same key and share a tag. Intervals with equal keys and tags and nearby start
times are grouped into a *cell*, and each probe is joined exactly once to every matching cell that it overlaps in time.
Within a cell, counts are derived from ranks and the longest overlap from range queries, so n intervals cost about
O(n log n). A cell that is too large for one task is split into tiles, and the partial results per probe and tile are
then aggregated.

This module is pickled by value, so the search functions are shipped to the executors with each task.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    bitwise_not,
    call_function,
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from fleetvitals.functions.text import first_match
from fleetvitals.operators import skew
from fleetvitals.runtime import join_lookup, materialize, measured

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Time buckets (slots) are 2^n microseconds wide, starting at about a minute. Each interval uses the finest scale at
# which it is no longer than one bucket of the next scale, so it spans few buckets regardless of its length.
_SCALES = (26, 31, 36, 41, 46, 51, 56)
_TILE_KEYS = ["cell", "row", "column"]
_OVERLAP_SCHEMA = "id bigint, overlaps bigint, longest_id bigint, longest bigint"


def find_overlaps(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each probe's ``id``, number of ``overlaps``, and longest overlap (length ``longest``, ``longest_id``).

    Both inputs have a unique bigint ``id``, a ``key``, an array of ``tags``, and ``start`` and ``end`` in microseconds.
    Only overlaps of positive length are counted, each once, and the interval with the probe's own id is excluded. Ties
    are broken by the lowest id. Probes without any overlap are omitted.
    """
    group_limit = skew.get_group_limit(probes.sparkSession)
    probes, intervals = (_assign_scale(df) for df in (probes, intervals))
    cell_keys = ["key", "tags", "scale", "slot"]
    intervals = intervals.withColumn("slot", _time_bucket("start"))
    cell_aggs = (
        F.min("id").alias("cell"),
        F.min("start").alias("since"),
        F.max("end").alias("until"),
    )
    cells = intervals.groupBy(*cell_keys).agg(*cell_aggs, F.count("*").alias("members"))
    # The probes are included only so that their scales are collected in the same pass.
    combined = cells.unionByName(
        probes.select("scale").distinct(), allowMissingColumns=True
    )
    cells, cell_stats = measured(
        combined, scales=collect_set("scale"), members=zeroifnull(F.sum("members"))
    )

    matches, match_stats = measured(
        _join_probes_to_cells(
            probes, cells.dropna(subset="cell"), list(cell_stats["scales"])
        ),
        size=F.count("*"),
    )
    matched_cells = cells.join(
        matches.groupBy("cell").agg(ceil(F.count("*") / group_limit).alias("columns")),
        "cell",
    )
    grid = materialize(
        matched_cells.select(
            *cell_keys,
            "cell",
            ceil(col("members") / group_limit).alias("rows"),
            "columns",
        )
    )
    tiled_members = _replicate_to_tiles(
        join_lookup(intervals, grid, cell_keys), "row", "column", is_probe=False
    )
    tiled_probes = _replicate_to_tiles(
        join_lookup(matches, grid.drop(*cell_keys), ["cell"]),
        "column",
        "row",
        is_probe=True,
    )

    # Most tiles contain only a few rows, so they are searched in batches.
    num_batches = max(
        (cell_stats["members"] + match_stats["size"]) // group_limit + 1,
        probes.sparkSession.sparkContext.defaultParallelism,
    )
    batched = tiled_members.union(tiled_probes).withColumn(
        "batch", pmod(xxhash64(*_TILE_KEYS), lit(num_batches))
    )
    longest_overlap = F.max(
        struct("longest", bitwise_not("longest_id"), "longest_id")
    ).alias("best")
    tile_overlaps = batched.groupBy("batch").applyInArrow(search_tiles, _OVERLAP_SCHEMA)
    totals = tile_overlaps.groupBy("id").agg(
        F.sum("overlaps").alias("overlaps"), longest_overlap
    )
    return totals.select("id", "overlaps", "best.longest_id", "best.longest")


def _assign_scale(rows: DataFrame) -> DataFrame:
    length = col("end") - col("start")
    scale = first_match(
        ((length <= 2**coarser, finer) for finer, coarser in zip(_SCALES, _SCALES[1:])),
        _SCALES[-1],
    )
    tags = sort_array(array_distinct(array_compact("tags"))).alias("tags")
    valid_rows = rows.filter((length > 0) & (size("tags") > 0))
    return valid_rows.select("id", "key", tags, "start", "end", scale.alias("scale"))


def _time_bucket(time: Column | str) -> Column:
    return call_function(
        "shiftright", col(time) if isinstance(time, str) else time, col("scale")
    )


def _join_probes_to_cells(
    probes: DataFrame, cells: DataFrame, scales: list[int]
) -> DataFrame:
    """Join each probe to every matching cell once, on their first shared time bucket at the coarser scale."""

    def explode_join_keys(
        rows: DataFrame, side: str, start: str, end: str
    ) -> DataFrame:
        rows = rows.withColumnsRenamed(
            {"scale": f"{side}_scale", "tags": f"{side}_tags"}
        )
        rows = rows.withColumn("scale", explode(lit(scales or list(_SCALES))))
        rows = rows.filter(col("scale") >= col(f"{side}_scale")).withColumn(
            "tag", explode(f"{side}_tags")
        )
        return rows.withColumn(
            "slot", explode(sequence(_time_bucket(start), _time_bucket(end)))
        )

    join_sides = (
        explode_join_keys(probes, "probe", "start", "end"),
        explode_join_keys(cells, "cell", "since", "until"),
    )
    overlap_start = greatest("start", "since")
    return (
        join_lookup(*join_sides, ["key", "tag", "scale", "slot"])
        .filter(
            (overlap_start < least("end", "until"))
            & (col("slot") == _time_bucket(overlap_start))
        )
        .filter(col("scale") == greatest("probe_scale", "cell_scale"))
        .filter(col("tag") == array_min(array_intersect("probe_tags", "cell_tags")))
        .select("id", "start", "end", "cell")
    )


def _replicate_to_tiles(
    rows: DataFrame, hash_axis: str, replication_axis: str, is_probe: bool
) -> DataFrame:
    bucketed = rows.withColumn(hash_axis, pmod(xxhash64("id"), f"{hash_axis}s"))
    replicated = bucketed.withColumn(
        replication_axis,
        explode(sequence(lit(0).cast("bigint"), col(f"{replication_axis}s") - 1)),
    )
    return replicated.select(
        *_TILE_KEYS, "id", "start", "end", lit(is_probe).alias("is_probe")
    )


def search_tiles(rows: pa.Table) -> pa.Table:
    """Compute the partial `find_overlaps` result for each probe against the member intervals of its tile."""
    tile = _dense_rank(*(rows[name].to_numpy() for name in _TILE_KEYS))
    ids, start, end, is_probe = (
        rows[name].to_numpy() for name in ("id", "start", "end", "is_probe")
    )
    # Ranking by tile and time maps all tiles to disjoint ranges of a single axis.
    start_rank, end_rank = _dense_rank(
        np.tile(tile, 2), np.concatenate((start, end))
    ).reshape(2, -1)
    probes, members = np.flatnonzero(is_probe), np.flatnonzero(~is_probe)
    members = members[np.lexsort((ids[members], start_rank[members]))]
    if not len(members):
        probes = members

    interval_key = _dense_rank(tile, ids)
    member_position = np.full(len(ids), len(members))
    member_position[interval_key[members]] = np.arange(len(members))
    self_position = member_position[interval_key[probes]]
    candidates = []
    started_by_start, started_before_end = (
        np.searchsorted(start_rank[members], rank)
        for rank in (start_rank[probes] + 1, end_rank[probes])
    )
    # A member starts either by the probe's start or inside the probe, and either reaches the probe's end or not.
    # Each of the four cases has its own sort key for finding the longest overlap.
    cases = (
        (
            0,
            started_by_start,
            -end_rank[members],
            -end_rank[probes],
            np.zeros(len(members)),
        ),
        (
            0,
            started_by_start,
            end_rank[members],
            end_rank[probes] - 1,
            -end_rank[members],
        ),
        (
            started_by_start,
            started_before_end,
            -end_rank[members],
            -end_rank[probes],
            start[members],
        ),
        (
            started_by_start,
            started_before_end,
            end_rank[members],
            end_rank[probes] - 1,
            start[members] - end[members],
        ),
    )
    for range_start, range_stop, values, limits, sort_key in cases:
        # Split each range around the probe's own interval to exclude self-matches.
        range_starts = np.concatenate(
            (
                np.minimum(range_start, range_stop),
                np.maximum(range_start, self_position + 1),
            )
        )
        range_stops = np.concatenate(
            (np.minimum(range_stop, self_position), range_stop)
        )
        priority_order = np.lexsort((ids[members], sort_key))
        candidates += np.split(
            _find_best_in_ranges(
                range_starts, range_stops, values, np.tile(limits, 2), priority_order
            ),
            2,
        )

    def compute_overlap_lengths(positions: np.ndarray) -> np.ndarray:
        member_rows = members.take(positions, mode="clip")
        overlap = np.minimum(end[member_rows], end[probes]) - np.maximum(
            start[member_rows], start[probes]
        )
        return np.where(
            (positions < len(members)) & (tile[member_rows] == tile[probes]), overlap, 0
        )

    lengths = compute_overlap_lengths(np.array(candidates))
    candidate_ids = ids[members.take(np.array(candidates), mode="clip")]
    longest = lengths.max(axis=0)
    result = {
        "id": ids[probes],
        "overlaps": started_before_end
        - np.searchsorted(np.sort(end_rank[members]), start_rank[probes] + 1)
        - (compute_overlap_lengths(self_position) > 0),
        "longest_id": np.where(
            lengths == longest, candidate_ids, np.iinfo(np.int64).max
        ).min(axis=0),
        "longest": longest,
    }
    return pa.table(result).filter(result["overlaps"] > 0)


def _find_best_in_ranges(
    starts: np.ndarray,
    stops: np.ndarray,
    values: np.ndarray,
    limits: np.ndarray,
    priority_order: np.ndarray,
) -> np.ndarray:
    """For each index range, return the first index in ``priority_order`` whose value is at most the range's limit.

    Ranges without a match return ``len(values)``. As in a segment tree, each range decomposes into aligned blocks, at
    most two of each size. Blocks are sorted by value, so querying one takes a single binary search.
    """
    count, level = len(values), 0
    priority_rank = np.argsort(priority_order)
    best_rank = np.full(len(starts), count)
    stride = 2 * max(np.abs(values).max(initial=0), np.abs(limits).max(initial=0)) + 1
    order = np.arange(count)
    while (starts < stops).any():
        block = np.arange(count) >> level
        order = order[np.argsort(block * stride + values[order], kind="stable")]
        keys = block * stride + values[order]
        prefix_min = (
            np.minimum.accumulate(priority_rank[order] - block * count) + block * count
        )
        for edges, edge_blocks in ((starts, starts), (stops, stops - 1)):
            active = np.flatnonzero((starts < stops) & (edges % 2 == 1))
            last_match = (
                np.searchsorted(
                    keys, edge_blocks[active] * stride + limits[active], "right"
                )
                - 1
            )
            best_rank[active] = np.minimum(
                best_rank[active],
                np.where(
                    last_match >> level == edge_blocks[active],
                    prefix_min[last_match],
                    count,
                ),
            )
        starts = (starts + 1) // 2
        stops = stops // 2
        level = level + 1
    return np.append(priority_order, count)[best_rank]


def _dense_rank(*columns: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row, ordered by the given columns."""
    order = np.lexsort(columns[::-1])
    is_new_value = np.any(
        [column[order[1:]] != column[order[:-1]] for column in columns], axis=0
    )
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(is_new_value)
    return ranks
