"""Tests that wide series bucketed by run give the same rows and reports as unbucketed ones, with no sample shuffle."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from fleetvitals.catalog import RUN_KEYS
from fleetvitals.catalog.metrics import SOURCE_METRIC_COLUMNS, WIDE_COLUMNS
from fleetvitals.operators import inventory, kpis, series
from fleetvitals.operators.placement import RUN_KEY, join_runs
from fleetvitals.operators.skew import GROUP_LIMIT_SETTING
from fleetvitals.plans.options import DEFAULT_OPTIONS
from fleetvitals.plans.reporting import ReportingJob
from fleetvitals.plans.warehouse import Warehouse
from fleetvitals.runtime import run_concurrently
from fleetvitals.sources.store import FREED
from tests.support import (
    WEEK,
    assert_tables_equal,
    sum_plan_metric,
    collect_tuples,
    week,
)

NUM_BUCKETS = 4


@pytest.fixture(autouse=True)
def large_fleet(configure):
    """Disable automatic broadcast joins and treat runs with over 1,000 readings as skewed."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(GROUP_LIMIT_SETTING, 1000 * (1 + len(WIDE_COLUMNS)))


def readings(
    spark,
    num_rows,
    instance_expr="if(id % 3 = 0, 'hot', string(id % 40))",
    label=WEEK,
    seed=0,
):
    metric_exprs = (
        f"double(pmod(hash(id, {seed}, '{name}'), 100)) AS {name}"
        for name in WIDE_COLUMNS.values()
    )
    df = spark.range(num_rows, numPartitions=2).withColumn(
        "week", lit(label).cast("date")
    )
    return df.selectExpr(
        f"string({instance_expr}) AS instance",
        "week",
        "timestamp_seconds(id) AS ts",
        *metric_exprs,
    )


def build_runs_and_manifest(warehouse, wide_df):
    """Build the collected runs for `wide_df` and a manifest listing every metric for each run."""
    run_counts = wide_df.groupBy(*RUN_KEYS).agg(F.count("*").alias("datapoints"))
    runs = run_counts.withColumn("engine_hint", lit("mysql_community")).to(
        warehouse.collected.read("runs").schema
    )
    manifest = run_counts.withColumn(
        "metric", explode(lit(list(SOURCE_METRIC_COLUMNS)))
    )
    return runs, manifest.to(warehouse.metrics.read("manifest").schema)


def row_counts_by_layout(store):
    with store.read_by_run("wide") as layout_dfs:
        return [
            None if df is None else dict(collect_tuples(df.groupBy("instance").count()))
            for df in layout_dfs
        ]


def test_bucketed_runs_avoid_shuffle_and_skewed_run_is_split(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, run_buckets=NUM_BUCKETS)
    wide_df = readings(spark, 30_000)
    warehouse.metrics.replace("wide", wide_df)
    warehouse.metrics.replace("wide", readings(spark, 100, "'7'"))
    runs, manifest = build_runs_and_manifest(warehouse, wide_df)
    engine_modes = inventory.resolve_engine_modes(
        runs, warehouse.inventory.read("profiles")
    )
    monitored_runs = kpis.build_monitored_runs(
        series.collect_reported_metrics(manifest), engine_modes
    )

    with warehouse.metrics.read_by_run("wide") as (non_colocated_df, colocated_df):
        selected_df = join_runs(colocated_df, runs.select(*RUN_KEYS), "left_semi")
        headroom_df = series.with_headroom(selected_df, monitored_runs)
        kpi_df = kpis.vitals(
            non_colocated_df.limit(0),
            monitored_runs.filter("instance != 'hot'"),
            settled=selected_df,
        )
        for result in (headroom_df, kpi_df):
            assert (
                sum_plan_metric(result, "ShuffleExchangeExec", "shuffleRecordsWritten")
                < 10 * 41
            )
        assert (
            len(headroom_df.collect())
            == sum(row.sample_times for row in kpi_df.collect())
            == 39 * 500 + 100
        )

    skewed_df = spark.read.parquet(str(tmp_path / "collected/metrics/wide")).filter(
        "instance = 'hot'"
    )
    rows_per_file = [
        count
        for _, count in collect_tuples(skewed_df.groupBy("_metadata.file_name").count())
    ]
    assert (
        len(rows_per_file) == NUM_BUCKETS
        and max(rows_per_file) < 1.5 * 10_000 / NUM_BUCKETS
    )


def test_bucketed_and_unbucketed_reports_match(spark, tmp_path):
    initial_df = readings(spark, 6000).union(readings(spark, 300, label=week(1)))

    def build_report(num_buckets):
        warehouse = Warehouse(
            spark, tmp_path / f"it's {num_buckets} buckets", run_buckets=num_buckets
        )
        runs, manifest = build_runs_and_manifest(warehouse, initial_df)
        with warehouse.metrics.load() as load:
            load.append_all(wide=initial_df, manifest=manifest)
        warehouse.metrics.replace("wide", readings(spark, 50, "'7'", seed=1))
        ReportingJob(
            warehouse, runs.filter("instance != '8'"), DEFAULT_OPTIONS
        )._metrics()
        return warehouse.metric_report

    unbucketed, bucketed = run_concurrently(
        spark, lambda: build_report(0), lambda: build_report(NUM_BUCKETS)
    )
    for name in unbucketed.schemas:
        assert_tables_equal(bucketed.read(name), unbucketed.read(name))
    headlines = bucketed.read("headlines", [WEEK]).filter(
        "instance IN ('6', '7', '8', 'hot')"
    )
    assert collect_tuples(headlines, "instance", "sample_times") == [
        ("6", 100),
        ("7", 50),
        ("hot", 2000),
    ]


def test_mixed_bucket_layouts_are_readable_before_and_after_purge_and_vacuum(
    spark, tmp_path
):
    def load(num_buckets, df):
        store = Warehouse(spark, tmp_path, run_buckets=num_buckets).metrics
        store.replace("wide", df)
        return store

    assert row_counts_by_layout(load(None, readings(spark, 1, "'plain'"))) == [
        {"plain": 1},
        None,
    ]
    load(2, readings(spark, 2, "'two'"))
    load(
        NUM_BUCKETS,
        readings(spark, 9, "elt(int(id % 3) + 1, 'a', 'b', NULL)").union(
            readings(spark, 4, "'c'", None)
        ),
    )
    store = load(None, readings(spark, 5, "'b'"))
    expected = [{"plain": 1, "two": 2, None: 3, "c": 4}, {"a": 3, "b": 5}]
    assert row_counts_by_layout(store) == expected
    with store.read_by_run("wide") as (non_colocated_df, colocated_df):
        assert_tables_equal(
            non_colocated_df.unionByName(colocated_df.drop(RUN_KEY)), store.read("wide")
        )

    store.purge()
    assert {entry.state for entry in store.vacuum(timedelta(0))} == {FREED}
    assert row_counts_by_layout(store) == expected


def test_catalog_tables_are_dropped_without_deleting_data_files(spark, tmp_path):
    store = Warehouse(spark, tmp_path, run_buckets=NUM_BUCKETS).metrics
    tables_before = spark.catalog.listTables()
    store.replace("wide", readings(spark, 0))
    assert row_counts_by_layout(store) == [{}, None]
    store.replace("wide", readings(spark, 10))
    with pytest.raises(KeyboardInterrupt), store.read_by_run("wide"):
        raise KeyboardInterrupt
    assert spark.catalog.listTables() == tables_before
    assert store.read("wide").count() == 10


def test_csv_tables_cannot_be_bucketed(spark, tmp_path):
    with pytest.raises(ValueError, match="Parquet"):
        Warehouse(spark, tmp_path, "csv", NUM_BUCKETS).stores()
