"""Time-proximity joins that avoid materializing probe-sample pairs.

Rows are binned by time (``slot``) so that each probe shares a bin with all samples within its tolerance. Each bin that
has a probe is then sorted and scanned. Bins with skewed samples are split into sub-bins (``stretch``), replicating only
the few samples that can match across them. Skewed probes are salted (``lane``), with samples replicated to every salt.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    percentile_approx,
    pmod,
    sequence,
    size,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from fleetvitals.functions.times import micros_between
from fleetvitals.operators import skew
from fleetvitals.runtime import join_lookup, materialize

# Bin width as a multiple of the tolerance. At this width, a quarter of the samples are replicated to a second bin.
_TOLERANCES_PER_BIN = 8


def nearest(
    probes: DataFrame,
    samples: DataFrame,
    keys: Sequence[str],
    tolerance_seconds: float,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Join each probe to the sample with the same keys and the nearest ``ts``, returned as the struct ``match``.

    Ties go to the earlier sample, and probes with no sample within the tolerance (inclusive) are dropped.
    Samples must be unique by keys and ``ts``. ``group_sizes`` is an optional upper bound on the samples per key (see
    `skew.count_group_rows`), used to skip the per-bin count when no key is skewed.
    """
    ts_micros = unix_micros("ts")
    tolerance = round(tolerance_seconds * 1e6)
    bin_width = _TOLERANCES_PER_BIN * tolerance + 1
    markers = samples.select(
        *keys,
        explode(
            array_distinct(
                array(
                    _floor_to_interval(ts_micros - tolerance, bin_width),
                    _floor_to_interval(ts_micros + tolerance, bin_width),
                )
            )
        ).alias("slot"),
        ts_micros.alias("at"),
        struct(*samples.drop(*keys).columns).alias("mark"),
    )
    combined, window = _union_probes_and_markers(
        probes.withColumn("slot", _floor_to_interval(ts_micros, bin_width)),
        markers,
        keys,
        ["at", "-at"],
        group_sizes,
    )
    time_window = window.orderBy("at", "is_probe")
    with_neighbours = combined.withColumns(
        {
            "before": F.expr("lag(mark) IGNORE NULLS").over(time_window),
            "after": F.expr("lead(mark) IGNORE NULLS").over(time_window),
        }
    )
    gap_before = micros_between("before.ts", "ts")
    gap_after = micros_between("ts", "after.ts")
    match = when(gap_before <= least(gap_after, lit(tolerance)), col("before")).when(
        gap_after <= tolerance, col("after")
    )
    return _matched(with_neighbours.withColumn("match", match), probes)


def join_max_within_tolerance(
    probes: DataFrame,
    samples: DataFrame,
    keys: Sequence[str],
    value: Column,
    tolerance_seconds: float,
) -> DataFrame:
    """Add to each probe, as ``match``, the maximum ``value`` of the samples with the same keys within the tolerance.

    Probes without such a sample are dropped.

    Bin boundaries are spaced so that each probe's tolerance range contains exactly one, which identifies its bin. A
    sample after that boundary matches all probes from some time on, and a sample before it matches all probes up to some
    time. The sliding maximum is therefore the greater of two running maxima, one forward and one backward.
    """
    ts_micros = unix_micros("ts")
    tolerance = round(tolerance_seconds * 1e6)
    bin_width = 2 * tolerance + 1
    is_after_boundary = ts_micros >= col("slot")
    markers = samples.withColumn(
        "slot",
        explode(
            array(
                _floor_to_interval(ts_micros, bin_width),
                _floor_to_interval(ts_micros, bin_width) + bin_width,
            )
        ),
    ).select(
        *keys,
        "slot",
        when(is_after_boundary, ts_micros - tolerance)
        .otherwise(ts_micros + tolerance)
        .alias("at"),
        when(is_after_boundary, value).alias("from_here"),
        when(~is_after_boundary, value).alias("up_to_here"),
    )
    binned_probes = probes.withColumn(
        "slot", _floor_to_interval(ts_micros + tolerance, bin_width)
    )
    combined, window = _union_probes_and_markers(
        binned_probes, markers, keys, ["from_here", "up_to_here"]
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    forward_max = F.max("from_here").over(running_window.orderBy("at", "is_probe"))
    backward_max = F.max("up_to_here").over(
        running_window.orderBy(desc("at"), "is_probe")
    )
    return _matched(
        combined.withColumn("match", greatest(forward_max, backward_max)), probes
    )


def _floor_to_interval(micros: Column, interval: int) -> Column:
    return micros - pmod(micros, lit(interval))


def _union_probes_and_markers(
    probes: DataFrame,
    markers: DataFrame,
    keys: Sequence[str],
    rank_exprs: Sequence[str],
    group_sizes: DataFrame | None = None,
) -> tuple[DataFrame, WindowSpec]:
    """Return the union of probes and markers, and a window partitioned by keys, bin and, if skewed, sub-bin and salt.

    Only the markers that maximize one of ``rank_exprs`` within a sub-bin can match probes in other sub-bins.
    """
    partition_cols = [*keys, "slot"]
    tagged_probes = probes.withColumns({"at": unix_micros("ts"), "is_probe": lit(True)})
    probe_counts = materialize(skew.count_group_rows(tagged_probes, partition_cols))
    markers = join_lookup(
        markers.withColumn("is_probe", lit(False)),
        probe_counts,
        partition_cols,
        "left_semi",
    )
    may_be_skewed = group_sizes is None or skew.find_skewed_groups(group_sizes, keys)
    if may_be_skewed and (
        skewed_bins := skew.find_skewed_groups(
            skew.count_group_rows(markers, partition_cols), partition_cols
        )
    ):
        tagged_probes, markers = _split_skewed_bins(
            tagged_probes, markers, skewed_bins, rank_exprs
        )
        partition_cols = [*partition_cols, "stretch"]
        probe_counts = skew.count_group_rows(tagged_probes, partition_cols)

    combined = tagged_probes.unionByName(markers, allowMissingColumns=True)
    skewed_probe_groups = skew.find_skewed_groups(probe_counts, partition_cols)
    if not skewed_probe_groups:
        return combined, Window.partitionBy(*partition_cols)
    num_salts = skew.required_split_count(probes.sparkSession)
    probe_salt = array(pmod(xxhash64(*probes.columns), num_salts))
    salt = explode(
        when(col("is_probe"), probe_salt).otherwise(sequence(lit(0), num_salts - 1))
    )
    return skewed_probe_groups.join(combined, "left").withColumn(
        "lane", salt
    ), Window.partitionBy(*partition_cols, "lane")


def _split_skewed_bins(
    probes: DataFrame,
    markers: DataFrame,
    skewed_bins: skew.SkewedGroups,
    rank_exprs: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Split skewed bins into sub-bins at time quantiles, and replicate each sub-bin's top markers to the others."""
    num_splits = math.ceil(
        skewed_bins.largest / skew.get_group_limit(markers.sparkSession)
    )
    quantiles = percentile_approx(
        "at", [i / num_splits for i in range(1, num_splits)], 10 * num_splits
    )
    # The quantiles are sized for the largest bin, so smaller bins need only a subset of them.
    step = floor(num_splits / skew.required_split_count(markers.sparkSession))
    selected_quantiles = array_distinct(
        F.filter("cuts", lambda _, index: (index + 1) % step == 0)
    )
    skewed_markers = skew.with_group_key(
        skewed_bins.join(markers, "inner"), skewed_bins.keys
    )
    split_points = skewed_markers.groupBy("group", "group_rows").agg(
        quantiles.alias("cuts")
    )
    split_points = materialize(
        split_points.select("group", selected_quantiles.alias("cuts"))
    )

    def assign_sub_bin(df: DataFrame) -> DataFrame:
        sub_bin = size(
            F.filter(coalesce("cuts", array()), lambda start: start <= col("at"))
        )
        return join_lookup(
            skew.with_group_key(df, skewed_bins.keys), split_points, ["group"], "left"
        ).withColumn("stretch", sub_bin)

    top_markers = array_compact(
        array(*(max_by(struct(*markers.columns), F.expr(expr)) for expr in rank_exprs))
    )
    by_sub_bin = (
        assign_sub_bin(markers)
        .filter(col("cuts").isNotNull())
        .groupBy("group", "stretch", size("cuts").alias("last"))
    )
    other_sub_bins = array_remove(sequence(lit(0), "last"), col("stretch"))
    replicated = by_sub_bin.agg(array_distinct(top_markers).alias("best")).withColumn(
        "stretch", explode(other_sub_bins)
    )
    all_markers = (
        assign_sub_bin(markers)
        .drop("group", "cuts")
        .unionByName(replicated.select(inline("best"), "stretch"))
    )
    return assign_sub_bin(probes).drop("group", "cuts"), all_markers


def _matched(combined: DataFrame, probes: DataFrame) -> DataFrame:
    return combined.filter(col("is_probe") & col("match").isNotNull()).select(
        *probes.columns, "match"
    )
