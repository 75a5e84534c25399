"""Validate sketches and models against exact counts, brute-force results and held-out weeks."""

from __future__ import annotations

import itertools
from random import Random

import numpy as np
import pytest

from fleetvitals.catalog import metrics
from fleetvitals.operators import forecasts, sketches, workloads
from fleetvitals.queries import fleet
from fleetvitals.queries.sql import build_expected_sql
from tests.support import (
    timestamp_at,
    data_dir,
    run_duckdb,
    records,
    table,
    collect_tuples,
    week,
)


@pytest.fixture(params=["sample", "messy"])
def folder(request, messy_dir):
    return data_dir("sf0.01") if request.param == "sample" else messy_dir


def read_pandas_table(folder: str, name: str):
    pdf = run_duckdb(folder, build_expected_sql(name)).to_pandas()
    return pdf.assign(period=pdf["week"].astype(str))


def filter_non_blank(rows, column: str):
    return rows[rows[column].fillna("").str.strip() != ""]


def group_by_period(rows, key: str) -> dict:
    return {
        **dict(list(rows.groupby([key, "period"]))),
        **{(name, "all"): group for name, group in rows.groupby(key)},
    }


def assert_rank_within(
    values, estimate: float, quantile: float, tolerance: float
) -> None:
    assert (values < estimate).sum() <= (quantile + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - tolerance) * len(values) - 1


def test_fleet_percentiles(spark, folder):
    groups = group_by_period(
        read_pandas_table(folder, "samples").dropna(subset="value"), "metric"
    )
    for row in records(fleet.fleet_percentiles_approx(spark, folder)):
        values = groups.pop((row["metric"], row["period"]))["value"]
        assert (row["samples"], row["min_value"], row["max_value"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for percentile in (50, 95, 99):
            assert_rank_within(values, row[f"p{percentile}"], percentile / 100, 0.002)
    assert not groups


def test_statement_percentiles(spark, folder):
    timed_executions = filter_non_blank(
        read_pandas_table(folder, "executions"), "statement"
    ).dropna(subset="query_time_s")
    groups = dict(list(timed_executions.groupby("statement")["query_time_s"]))
    for row in records(fleet.statement_p95_approx(spark, folder)):
        values = groups.pop(row["statement"])
        assert (row["calls"], row["worst_time_s"]) == (len(values), values.max())
        for percentile in (50, 95):
            assert_rank_within(
                values, row[f"p{percentile}_time_s"], percentile / 100, 0.002
            )
    assert not groups


def test_distinct_workload(spark, folder):
    groups = group_by_period(read_pandas_table(folder, "executions"), "instance")
    for row in records(fleet.distinct_workload_approx(spark, folder)):
        group = groups.pop((row["instance"], row["period"]))
        bounds = [row[bound].replace(tzinfo=None) for bound in ("first_ts", "last_ts")]
        assert bounds == [group.ts.min(), group.ts.max()]
        for estimate_column, column in (
            ("distinct_statements", "statement"),
            ("distinct_clients", "src_ip"),
        ):
            assert row[estimate_column] == pytest.approx(
                filter_non_blank(group, column)[column].nunique(), rel=0.03
            )
    assert not groups


def test_frequent_statements(spark, folder):
    executions = filter_non_blank(read_pandas_table(folder, "executions"), "statement")
    totals = executions.groupby("week").size()
    estimates = {
        (row["week"], row["statement"]): row
        for row in records(fleet.frequent_statements_approx(spark, folder))
    }
    for (run_week, statement), calls in (
        executions.groupby(["week", "statement"]).size().items()
    ):
        if row := estimates.pop((run_week, statement), None):
            assert (
                row["week_calls"] == totals[run_week]
                and calls >= 0.005 * totals[run_week]
            )
            assert abs(row["estimated_calls"] - calls) <= 0.001 * totals[run_week]
        else:
            assert calls < 0.01 * totals[run_week]
    assert not estimates


def test_sketches_stay_accurate_at_high_cardinality(spark):
    statement_expr = "CASE WHEN id < 2000 THEN 'frequent' WHEN id < 2999 THEN 'rare' ELSE 'once ' || id END AS statement"
    base_exprs = [
        "'db' AS instance",
        "DATE '2025-09-01' AS week",
        "timestamp_seconds(id) AS ts",
        "' ' AS src_ip",
    ]
    duration_exprs = ["1D AS query_time_s", "0D AS lock_time_s"]
    executions = spark.range(200_000).selectExpr(
        "id AS execution_id", statement_expr, *base_exprs, *duration_exprs
    )
    frequent = collect_tuples(
        sketches.find_frequent_statements(executions), "statement", "estimated_calls"
    )
    assert frequent == [("frequent", pytest.approx(2000, abs=200))]
    counts = collect_tuples(
        sketches.estimate_distinct_workload(executions),
        "distinct_statements",
        "distinct_clients",
    )
    assert counts == [(pytest.approx(197_003, rel=0.03), 0)] * 2


def distances_to_centroid(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.linalg.norm(point - points[labels == label].mean(axis=0))
            for point, label in zip(points, labels)
        ]
    )


def best_clustering_cost(points: np.ndarray, num_restarts: int = 300) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append((distances_to_centroid(points, labels) ** 2).sum())
    return min(costs)


def test_clustering_is_near_optimal(spark, folder):
    p95_values = (
        read_pandas_table(folder, "metric_points")
        .groupby(["instance", "week", "metric"])["value"]
        .quantile(0.95)
    )
    features = p95_values.unstack()[list(metrics.WORKLOAD_METRICS)].dropna()
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    result = (
        fleet.workload_clusters(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index(["instance", "week"])
    )
    assert len(result) == len(features)
    result = result.loc[features.index]
    assert set(result["cluster"]) == {0, 1, 2, 3}
    assert np.allclose(result[["cpu_p95", "load_p95"]], features.iloc[:, :2])
    assert np.allclose(
        result["distance"], distances_to_centroid(points, result["cluster"].to_numpy())
    )
    assert (result["distance"] ** 2).sum() <= 1.1 * best_clustering_cost(points)


def make_constant_cpu_runs(spark, cpu_levels):
    rows = [
        {
            "instance": f"db{i:02}",
            "ts": timestamp_at(),
            "metric": metric,
            "value": level if metric == metrics.CPU else 0.1,
        }
        for (i, level), metric in itertools.product(
            enumerate(cpu_levels), metrics.WORKLOAD_METRICS
        )
    ]
    return table(spark, "metric_samples", rows)


@pytest.mark.parametrize(
    ("levels", "expected"),
    [
        ([5, 5, 5], [0, 0, 0]),
        ([9, 5, 5, 7], [2, 0, 0, 1]),
        ([1] * 40 + [2, 1e3, 1e6, 1e9], [0] * 41 + [1, 2, 3]),
    ],
)
def test_clustering_handles_few_distinct_runs(spark, levels, expected):
    clusters = collect_tuples(
        workloads.cluster_workloads(make_constant_cpu_runs(spark, levels)),
        "instance",
        "cluster",
    )
    assert [cluster for _, cluster in clusters] == expected


def test_clustering_is_independent_of_partitioning(spark):
    samples = make_constant_cpu_runs(spark, range(30))
    assignments = [
        collect_tuples(
            workloads.cluster_workloads(samples.repartition(num_partitions)),
            "instance",
            "cluster",
        )
        for num_partitions in (1, 7)
    ]
    assert assignments[0] == assignments[1]


def area_under_curve(rows: list[dict], score_column: str) -> float:
    positives, negatives = (
        [row[score_column] for row in rows if row["actual_high"] == label]
        for label in (True, False)
    )
    return float(
        np.mean(
            [(a > b) + (a == b) / 2 for a, b in itertools.product(positives, negatives)]
        )
    )


def forecast_cpu_pressure(spark, cpu_histories: dict[str, list[float]]):
    rows = [
        {
            "instance": instance,
            "week": week(offset),
            "ts": timestamp_at(),
            "metric": metrics.CPU,
            "value": level,
        }
        for instance, history in cpu_histories.items()
        for offset, level in enumerate(history)
    ]
    return records(forecasts.predict_cpu_pressure(table(spark, "metric_samples", rows)))


def test_cpu_forecast_is_accurate_on_holdout_week_without_leakage(spark):
    rng = Random(8)
    cpu_histories = {
        f"db{i}": [baseline + rng.gauss(0, 6) for _ in range(4)]
        for i, baseline in enumerate(range(20, 100))
    }
    forecast = forecast_cpu_pressure(spark, cpu_histories)
    assert area_under_curve(forecast, "probability") >= max(
        0.9, area_under_curve(forecast, "previous_cpu_p95")
    )
    assert (
        np.mean([(row["probability"] - row["actual_high"]) ** 2 for row in forecast])
        < 0.1
    )
    altered_forecast = forecast_cpu_pressure(
        spark,
        {instance: [*history[:-1], 1] for instance, history in cpu_histories.items()},
    )
    assert [row["probability"] for row in altered_forecast] == pytest.approx(
        [row["probability"] for row in forecast]
    )


@pytest.mark.parametrize("earlier", [[], [10], [None, 10]])
def test_cpu_forecast_does_not_require_both_classes_in_training_data(spark, earlier):
    low_cpu, high_cpu = forecast_cpu_pressure(
        spark,
        {
            "calm": [*earlier, 10, 20],
            "warm": [*earlier, 60, 70],
            "gone": [*earlier, 50],
        },
    )
    assert 0 < low_cpu["probability"] < high_cpu["probability"] < 0.5
    assert (low_cpu["actual_high"], high_cpu["actual_high"]) == (False, True)
