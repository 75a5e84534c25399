"""Exact, linearly interpolated percentiles for groups of any size.

A group that is known to be small is sorted in one task. For a skewed group, a mergeable sketch first finds a narrow
value range that is guaranteed to contain the two ranks being interpolated. Clamping all values to that range changes
neither of those ranks, so the percentile stays exact, while the map of distinct values that Spark's ``percentile``
buffers shrinks to about the square root of the group's size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    percentile,
    percentile_approx,
    sort_array,
    when,
)

from fleetvitals.operators import skew

PercentileSpecs = Mapping[str, tuple[str, float]]

_MIN_ACCURACY = 1000


def aggregate_with_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    percentiles: PercentileSpecs,
    *extra_aggs: Column,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute ``extra_aggs`` and ``percentiles``, given as ``{alias: (column, fraction)}``.

    ``sizes`` may provide an upper bound on each group's row count (see `skew.count_group_rows`) when that is cheaper
    than counting ``rows``.
    """
    skewed_groups = skew.find_skewed_groups(
        skew.count_group_rows(rows, keys) if sizes is None else sizes, keys
    )
    if not skewed_groups:
        return _aggregate_by_sorting(rows, keys, percentiles, extra_aggs)
    regular_rows, skewed_rows = skewed_groups.split(rows)
    return _aggregate_by_sorting(regular_rows, keys, percentiles, extra_aggs).union(
        _aggregate_by_value_ranges(skewed_rows, skewed_groups, percentiles, extra_aggs)
    )


def aggregate_prepartitioned(
    rows: DataFrame,
    keys: Sequence[str],
    percentiles: PercentileSpecs,
    *extra_aggs: Column,
) -> DataFrame:
    """Like `aggregate_with_percentiles`, for rows already partitioned by a subset of the keys and free of skew."""
    array_names = {column: f"ordered_{column}" for column, _ in percentiles.values()}
    sorted_arrays = (
        sort_array(collect_list(column)).alias(name)
        for column, name in array_names.items()
    )
    aggregated = rows.groupBy(*keys).agg(*extra_aggs, *sorted_arrays)
    percentile_columns = {
        name: _interpolate_percentile(array_names[column], fraction)
        for name, (column, fraction) in percentiles.items()
    }
    return aggregated.withColumns(percentile_columns).drop(*array_names.values())


def _aggregate_by_sorting(
    rows: DataFrame,
    keys: Sequence[str],
    percentiles: PercentileSpecs,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    # Partial aggregation does not reduce the data for collect_list, so it is cheaper to shuffle the raw rows.
    return aggregate_prepartitioned(
        rows.repartition(*keys), keys, percentiles, *extra_aggs
    )


def _interpolate_percentile(sorted_column: str, fraction: float) -> Column:
    position = f"({fraction}D * (size({sorted_column}) - 1))"
    lower, upper = (
        f"get({sorted_column}, int({round_func}{position}))"
        for round_func in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * ({position} % 1)")


def _aggregate_by_value_ranges(
    rows: DataFrame,
    skewed_groups: skew.SkewedGroups,
    percentiles: PercentileSpecs,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    accuracy = max(_MIN_ACCURACY, math.isqrt(skewed_groups.largest))
    min_value_count = max(
        skew.get_group_limit(rows.sparkSession), math.isqrt(skewed_groups.largest)
    )
    # Twice the sketch's rank error bound, plus three ranks for rounding in the smallest group that is clamped.
    margin = 2 / accuracy + 3 / min_value_count

    bound_aggs, percentile_aggs = [], []
    for name, (column, fraction) in percentiles.items():
        bound_fractions = [max(fraction - margin, 0.0), min(fraction + margin, 1.0)]
        bound_aggs.append(
            when(
                count(column) >= min_value_count,
                percentile_approx(column, bound_fractions, accuracy),
            ).alias(name)
        )
        value = col(column)
        low = col(name)[0]
        high = col(name)[1]
        clamped = when(value < low, low).when(value > high, high).otherwise(value)
        percentile_aggs.append(percentile(clamped, fraction).alias(name))

    rows_with_bounds = skewed_groups.join(
        rows,
        "inner",
        skew.with_group_key(rows, skewed_groups.keys).groupBy("group").agg(*bound_aggs),
    )
    return rows_with_bounds.groupBy(*skewed_groups.keys).agg(
        *extra_aggs, *percentile_aggs
    )
