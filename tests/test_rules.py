"""Tests for KPI calculations and for every rule at and just short of its threshold."""

from __future__ import annotations

import pytest

from fleetvitals.catalog import metrics
from fleetvitals.operators import kpis, objects, rules, series
from fleetvitals.queries.metrics import wide_sheet_kpis
from fleetvitals.sources.object_files import parse_known_records
from tests.support import (
    WEEK,
    assert_tables_equal,
    timestamp_at,
    records,
    table,
    collect_tuples,
    write_tables,
)

RDS_PROFILE = {
    "is_rds": True,
    "is_aurora": False,
    "is_serverless": False,
    "vcpu": 0.0,
    "ram_gib": 10.0,
    "allocated_storage_gib": 100.0,
    "max_storage_threshold_gib": 0.0,
    "provisioned_iops": 1000.0,
}

# Each case is (metric values for a run, `RDS_PROFILE` overrides, rules expected to fire).
CASES = [
    ({metrics.CPU: 69.999}, {}, []),
    ({metrics.CPU: 70 - 1e-12}, {}, ["cpu_high"]),
    ({metrics.CPU: 89.999}, {}, ["cpu_high"]),
    ({metrics.CPU: 90}, {}, ["cpu_high", "cpu_spike"]),
    ({metrics.LOAD: 0.999}, {"vcpu": 4.0}, ["vcpu_context"]),
    ({metrics.LOAD: 1}, {}, ["load_high"]),
    (
        {metrics.LOAD: 1, metrics.CPU: 70},
        {},
        ["cpu_high", "load_high", "cpu_saturation"],
    ),
    ({metrics.LOAD: 1, metrics.CPU: 60}, {}, ["load_high"]),
    ({metrics.LOAD: 1, metrics.CPU: 59.999}, {}, ["load_high", "wait_bound"]),
    ({metrics.CONNECTIONS: 1999}, {}, []),
    ({metrics.CONNECTIONS: 2000}, {}, ["connections_high"]),
    ({metrics.FREE_MEMORY: 1.001 * metrics.GIB}, {}, []),
    ({metrics.FREE_MEMORY: metrics.GIB}, {}, ["memory_low"]),
    ({metrics.FREE_MEMORY: None}, {"ram_gib": 0.0}, ["ram_unknown"]),
    (
        {metrics.FREE_MEMORY: 1},
        {"ram_gib": 0.0, "is_rds": False, "is_aurora": True},
        [],
    ),
    (
        {metrics.FREE_STORAGE: 15.001 * metrics.GIB},
        {"max_storage_threshold_gib": 150.0},
        [],
    ),
    (
        {metrics.FREE_STORAGE: 15 * metrics.GIB},
        {"max_storage_threshold_gib": 150.0},
        ["storage_low", "storage_low_vs_max"],
    ),
    ({metrics.FREE_STORAGE: 1}, {"is_rds": False}, []),
    (
        {metrics.FREE_STORAGE: 1},
        {"allocated_storage_gib": 0.0, "max_storage_threshold_gib": 9.0},
        ["allocation_unknown"],
    ),
    ({metrics.READ_IOPS: 799, metrics.WRITE_IOPS: None}, {}, []),
    ({metrics.READ_IOPS: 800, metrics.WRITE_IOPS: None}, {}, ["iops_high"]),
    ({metrics.READ_IOPS: 800}, {}, []),
    (
        {metrics.READ_LATENCY: 0.02, metrics.WRITE_LATENCY: 0.0199},
        {},
        ["read_latency_high"],
    ),
    (
        {metrics.READ_LATENCY: float("nan"), metrics.WRITE_LATENCY: 0.02},
        {},
        ["write_latency_high"],
    ),
]


def vitals(spark, samples: list[dict], profile_overrides: list[dict]):
    metric_series = series.MetricSeries.from_samples(
        table(spark, "metric_samples", samples)
    )
    runs = spark.createDataFrame(
        [
            {"instance": "db", "week": WEEK, **RDS_PROFILE, **overrides}
            for overrides in profile_overrides
        ]
    )
    monitored_runs = kpis.build_monitored_runs(metric_series.reported, runs)
    return kpis.vitals(
        series.with_headroom(metric_series.readings, monitored_runs), monitored_runs
    )


def test_metric_rules_at_threshold_boundaries(spark):
    samples = [
        {"instance": str(i), "ts": timestamp_at(), "metric": metric, "value": value}
        for i, (values, _, _) in enumerate(CASES)
        for metric, value in values.items()
    ]
    profile_overrides = [
        {"instance": str(i), **overrides} for i, (_, overrides, _) in enumerate(CASES)
    ]
    findings = records(
        rules.metric_findings(vitals(spark, samples, profile_overrides)),
        "rule_order",
        "instance",
        "rule_id",
        "message",
    )
    for i, (values, overrides, expected) in enumerate(CASES):
        assert [
            row["rule_id"] for row in findings if row["instance"] == str(i)
        ] == expected, (values, overrides)
    assert len({row["rule_id"] for row in findings}) == 15
    assert all(
        row["message"].endswith(".") and "null" not in row["message"]
        for row in findings
    )


def test_kpis_use_mean_value_per_timestamp(spark):
    values = [(0, 10), (1, 15), (1, 25), (2, 30), (3, 40), (4, 100), (5, None)]
    samples = [
        {"ts": timestamp_at(second), "metric": metrics.CPU, "value": value}
        for second, value in values
    ]
    run_stats = vitals(
        spark, [*samples, {"ts": timestamp_at(), "metric": metrics.LOAD}], [{}]
    )
    assert collect_tuples(kpis.build_kpi_table(run_stats).drop("instance", "week")) == [
        (metrics.CPU, "%", 5, 10, 40, pytest.approx(88), 100),
        (metrics.LOAD, "AAS/vCPU", 0, None, None, None, None),
    ]
    assert collect_tuples(
        rules.metric_findings(run_stats, rules.Thresholds(cpu_p95=89)), "rule_id"
    ) == [("cpu_spike",)]


def test_total_iops_is_appended_without_modifying_samples(spark):
    values = [
        ("a", metrics.READ_IOPS, 1),
        ("a", metrics.READ_IOPS, 3),
        ("a", metrics.WRITE_IOPS, 5),
        (None, metrics.READ_IOPS, 9),
    ]
    samples = table(
        spark,
        "metric_samples",
        [
            {"ts": timestamp_at(), **dict(zip(("resource_id", "metric", "value"), row))}
            for row in values
        ],
    )
    result_df = series.with_total_iops(samples)
    assert_tables_equal(
        result_df.filter("source_file IS NULL").select(samples.columns), samples
    )
    assert collect_tuples(
        result_df.filter("metric = 'TotalIOPS'"), "resource_id", "value"
    ) == [("", 9), ("a", 7)]


def test_object_rules_use_unrounded_values(spark):
    files = [
        ("calm", "table_fragmentation", ["\t\t\t\t\t0", "\t\t\t\t\t20"]),
        ("calm", "top_indexes_by_tables", ["d\tt\t19.996"]),
        ("calm", "top_indexes_tables", ["d\tt\t99"]),
        (
            "busy",
            "table_fragmentation",
            ["\t\t\t\t\t0", "\t\t\t\t\t40,0", "\t\t\t\t\tNULL"],
        ),
        ("busy", "top_indexes_tables", ["d\tt\t1 000"]),
    ]
    rows = [
        {
            "instance": instance,
            "file_name": f"{dataset}.tsv",
            "line_no": line_no,
            "line": line,
        }
        for instance, dataset, lines in files
        for line_no, line in enumerate(lines)
    ]
    findings = objects.object_findings(
        parse_known_records(table(spark, "object_lines", rows))
    )
    assert collect_tuples(
        findings, "instance", "rule_id", "observed", "values_seen"
    ) == [
        ("busy", "fragmentation", 38, 2),
        ("busy", "many_indexes", 1000, 1),
    ]


def test_wide_sheet_kpis_include_every_record(spark, tmp_path):
    files = {
        f"db/layer0/inputs/{WEEK}/layer0_inventory.csv": "secao,campo,primary\n,Allocated storage (GiB),4",
        f"db/layerA/collected/{WEEK}/cloudwatch_wide.csv": (
            "timestamp,TotalIOPS,ReadLatency,FreeStorageSpace\n"
            f"2025-09-01 00:00:00,10,,{metrics.GIB}\n2025-09-01 00:00:00,30,NaN\ntotal,40\n"
        ),
    }
    input_dir = write_tables(
        tmp_path,
        run_configs=[{"config_path": "db/run.yaml", "week": WEEK}],
        input_files=[
            {"path": path, "content": content} for path, content in files.items()
        ],
    )
    assert collect_tuples(
        wide_sheet_kpis(spark, input_dir), "metric", "points", "avg_value", "p95_value"
    ) == [
        (metrics.READ_LATENCY, 0, None, None),
        ("StorageFreeGiB", 1, 1, 1),
        ("StorageFreePct", 1, 25, 25),
        ("StorageUsedPct", 1, 75, 75),
        (metrics.TOTAL_IOPS, 2, 20, 29),
    ]
