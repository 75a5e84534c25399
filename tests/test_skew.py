"""Tests for the skew-handling operators, checked against brute-force results."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, spark_partition_id

from fleetvitals.operators import percentiles, skew, time_joins
from fleetvitals.operators.components import find_component_roots
from fleetvitals.operators.ranking import build_descending_order, rank_within_groups
from fleetvitals.runtime import join_lookup
from tests.support import timestamp_at, collect_tuples


def test_only_groups_above_row_limit_are_skewed(spark, configure):
    group_sizes_df = spark.createDataFrame(
        [("a", 5), ("b", 6), (None, 9)], "key string, group_rows long"
    )
    assert skew.find_skewed_groups(group_sizes_df, ["key"]) is None
    configure(skew.GROUP_LIMIT_SETTING, 5)
    skewed_groups = skew.find_skewed_groups(group_sizes_df, ["key"])
    assert skewed_groups.largest == 9
    assert collect_tuples(skewed_groups.table.select("group.key")) == [("b",), (None,)]


def test_join_splits_skewed_key_between_aggregations_on_same_key(
    spark, cluster_like, configure
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(80_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, -1, id) AS key"
    )
    joined_df = join_lookup(
        df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
    )
    tasks_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("key")
        .agg(collect_set("task"), F.sum("id"))
    )
    assert max(len(task_ids) for _, task_ids, _ in tasks_df.collect()) >= 4


@pytest.mark.parametrize("limit", [1, 300, 10**6])
def test_percentiles_are_exact(spark, configure, limit):
    configure(skew.GROUP_LIMIT_SETTING, limit)
    rng = np.random.default_rng(1)
    groups = {
        "heavy tail": rng.pareto(1, 40_000),
        "narrow": 1e12 + rng.integers(0, 10**5, 9_000),
        "two values": np.repeat([0.0, 1.0], [950, 50]),
        "constant": np.full(700, 3.0),
        "one value": np.array([-2.0]),
        None: -np.arange(5_000.0),
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    rows += [("one value", None), ("no value", None)] * 400
    quantiles = {"low": 0.0, "median": 0.5, "p95": 0.95, "high": 1.0}
    result_df = percentiles.aggregate_with_percentiles(
        spark.createDataFrame(rows, "key string, value double").repartition(13),
        ["key"],
        {name: ("value", quantile) for name, quantile in quantiles.items()},
        F.sum("value").alias("total"),
    )
    actual = {row.key: tuple(row[1:]) for row in result_df.collect()}
    assert actual.pop("no value") == (None,) * 5
    for key, values in groups.items():
        assert actual[key] == pytest.approx(
            (values.sum(), *np.quantile(values, list(quantiles.values()))), rel=1e-13
        )


@pytest.mark.parametrize("limit", [None, 3, 1500])
def test_ranks_match_sort_order_with_ties_and_nulls(spark, cluster_like, limit):
    rng = Random(2)
    keys = ["hot"] * 2000 + [None] * 50 + ["small"] * 3
    rows = [
        (key, rng.choice([1, 1, 1, 2, None]), rng.choice(["a", "é", None]), i)
        for i, key in enumerate(keys)
    ]
    expected = {}
    for key in set(keys):
        group = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (-(row[1] or 0), row[2] is None, row[2], row[3]),
        )
        expected |= {row[3]: rank for rank, row in enumerate(group[:limit], start=1)}
    df = spark.createDataFrame(rows, "key string, calls int, name string, no int")
    ranked_df = rank_within_groups(
        df, ["key"], build_descending_order("calls", "name", "no"), limit
    )
    assert ranked_df.columns == [*df.columns, "rank"]
    assert collect_tuples(ranked_df, "no", "rank") == sorted(expected.items())


def test_skewed_group_is_ranked_across_multiple_tasks(spark, cluster_like):
    df = spark.range(8000).withColumn("key", lit("hot"))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    partition_sizes_df = (
        rank_within_groups(df, ["key"], ["id"])
        .groupBy(spark_partition_id())
        .agg(F.count("rank"))
    )
    assert max(count for _, count in partition_sizes_df.collect()) < 2000


@pytest.fixture(params=[2, 10**6], ids=["lanes", "plain"])
def timeline(request, spark, configure):
    """Generate probes and samples on a coarse time grid so ties and matches exactly at the tolerance are frequent."""
    configure(skew.GROUP_LIMIT_SETTING, request.param)
    rng = Random(3)
    probes = [
        (
            i,
            rng.choice("abc"),
            timestamp_at(rng.randrange(-80, 80) * 5 + rng.choice([0, 0, 1e-6])),
        )
        for i in range(600)
    ]
    samples = [
        (key, timestamp_at(step * 10), rng.randrange(5))
        for key in "ab"
        for step in rng.sample(range(-40, 40), 25)
    ]
    dfs = (
        spark.createDataFrame(probes, "no int, key string, ts timestamp"),
        spark.createDataFrame(samples, "key string, ts timestamp, value int"),
    )
    return probes, samples, dfs


def brute_force_nearby_samples(probes, samples, tolerance_s):
    for probe_id, key, ts in probes:
        if matches := [
            sample
            for sample in samples
            if sample[0] == key and abs(sample[1] - ts).total_seconds() <= tolerance_s
        ]:
            yield probe_id, [
                (abs(sample_ts - ts), sample_ts, value)
                for _, sample_ts, value in matches
            ]


@pytest.mark.parametrize("reach", [0, 15])
def test_nearest_matches_brute_force(timeline, reach):
    probes, samples, dfs = timeline
    expected = [
        (probe_id, *min(matches)[1:])
        for probe_id, matches in brute_force_nearby_samples(probes, samples, reach)
    ]
    assert (
        collect_tuples(time_joins.nearest(*dfs, ["key"], reach).select("no", "match.*"))
        == expected
    )


@pytest.mark.parametrize("reach", [0, 35])
def test_join_max_within_tolerance_matches_brute_force(timeline, reach):
    probes, samples, dfs = timeline
    expected = [
        (probe_id, max(value for *_, value in matches))
        for probe_id, matches in brute_force_nearby_samples(probes, samples, reach)
    ]
    assert (
        collect_tuples(
            time_joins.join_max_within_tolerance(*dfs, ["key"], col("value"), reach),
            "no",
            "match",
        )
        == expected
    )


def test_splits_skewed_time_buckets_and_drops_buckets_without_probes(
    spark, cluster_like, configure
):
    configure(skew.GROUP_LIMIT_SETTING, 500)
    markers_df = spark.range(20_000).selectExpr(
        "'a' AS key", "id % 2 AS slot", "id AS at"
    )
    probes_df = spark.range(0, 20_000, 100).selectExpr(
        "'a' AS key", "0L AS slot", "timestamp_micros(id) AS ts"
    )
    union_df, window = time_joins._union_probes_and_markers(
        probes_df, markers_df, ["key"], ["at", "-at"]
    )
    stats_df = union_df.select("slot", F.count("*").over(window).alias("rows")).agg(
        F.max("slot"), F.max("rows"), F.count("*")
    )
    max_slot, max_partition_rows, total_rows = stats_df.first()
    assert (max_slot, max_partition_rows < 800, total_rows < 11_500) == (0, True, True)


def test_finds_connected_components_in_chain_star_and_ring_graphs(spark):
    nodes = Random(4).sample(range(1000), 1000)
    chain = nodes[:700]
    star = nodes[700:990]
    ring = nodes[990:]
    pairs = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs * 2], "node int, parent int"
    )
    expected = sorted(
        (node, min(group))
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    )
    assert collect_tuples(find_component_roots(edges_df)) == expected
