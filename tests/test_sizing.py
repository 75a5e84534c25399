"""Tests for the plan properties that limit task and driver memory use under Spark's default configuration."""

from __future__ import annotations

import re
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from fleetvitals import sizing
from fleetvitals.plans.ingest import build_metric_tables
from fleetvitals.queries.registry import all_queries
from fleetvitals.sources.store import RunStore
from fleetvitals.sources.tables import SCHEMAS, read_table
from tests.support import WEEK

QUERIES = all_queries()
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def plain(spark) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    return session


def capture_physical_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Run `action` and return the physical plans of the queries it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(100)
        return [executions.apply(index) for index in range(executions.size())]

    last_execution_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    action()
    return [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_execution_id
    ]


def write_sort_flags(spark: SparkSession, action: Callable[[], object]) -> list[bool]:
    """Return whether each write to a samples table first sorts its rows by week."""
    write_plans = (
        plan
        for plan in capture_physical_plans(spark, action)
        if re.search(r"Arguments: \S+/samples/load=", plan)
    )
    return [bool(re.search(r"Arguments: \[week#\d+ ASC", plan)) for plan in write_plans]


def test_load_writes_without_sort(plain, messy_dir, tmp_path):
    store = RunStore(plain, tmp_path, {"samples": SCHEMAS["metric_samples"]})
    samples = read_table(plain, messy_dir, "metric_samples")
    assert write_sort_flags(plain, lambda: store.replace("samples", samples)) == [False]
    assert store.read("samples").count() == samples.count()


@pytest.mark.parametrize(
    ("own", "within"), [(None, 8 * 2**20), ("1g", 8 * 2**20), ("1m", 2**20)]
)
def test_split_size_is_restored_when_last_context_exits(plain, own, within):
    if own:
        plain.conf.set(MAX_PARTITION_BYTES_CONF, own)
    with pytest.raises(InterruptedError), sizing.small_splits(plain):
        with sizing.small_splits(plain):
            pass
        assert int(plain.conf.get(MAX_PARTITION_BYTES_CONF)) == within
        raise InterruptedError
    assert plain.conf.get(MAX_PARTITION_BYTES_CONF, None) == own


def test_stream_export_ingest_writes_without_sort(plain, messy_dir):
    assert write_sort_flags(
        plain, lambda: QUERIES["stream_export_ingest"](plain, messy_dir)
    ) == [False]


def test_metric_peaks_shuffle_partitions_scale_with_sample_count(
    plain, messy_dir, monkeypatch
):
    monkeypatch.setattr(
        sizing,
        "_ROWS_PER_TASK",
        read_table(plain, messy_dir, "metric_samples").count() // 20,
    )
    plans = "".join(
        capture_physical_plans(
            plain, lambda: QUERIES["metric_peaks"](plain, messy_dir).collect()
        )
    )
    partition_counts = re.findall(
        r"hashpartitioning\(instance#\d+, week#\d+, ts#\d+, (\d+)\)", plans
    )
    assert min(map(int, partition_counts)) > 20


def test_inventory_ingest_normalizes_sheets_without_broadcast(plain, messy_dir):
    plans = capture_physical_plans(
        plain, lambda: QUERIES["inventory_ingest"](plain, messy_dir)
    )
    (write_plan,) = (
        plan
        for plan in plans
        if re.search(r"Arguments: \S+/normalized_sheets/load=", plan)
    )
    assert "BroadcastExchange" not in write_plan


def test_metric_ingest_writes_without_sort(plain, messy_dir):
    assert write_sort_flags(
        plain, lambda: QUERIES["metric_ingest"](plain, messy_dir)
    ) == [False]


def test_metric_rerun_writes_history_and_new_batch_without_sort(plain, messy_dir):
    assert write_sort_flags(
        plain, lambda: QUERIES["metric_rerun_replace"](plain, messy_dir)
    ) == [False, False]


def test_inventory_complete_avoids_broadcast(plain, messy_dir):
    (plan,) = capture_physical_plans(
        plain, QUERIES["inventory_complete"](plain, messy_dir).collect
    )
    assert "BroadcastExchange" not in plan


def test_readings_are_shuffled_once_when_manifest_size_is_unknown(
    plain, messy_dir, capsys
):
    samples, runs = (
        read_table(plain, messy_dir, name) for name in ("metric_samples", "run_configs")
    )
    manifest_schema = "instance string, week date, source_file string, metric string, included boolean, datapoints bigint"
    manifest_df = plain.createDataFrame(
        [("db", WEEK, "ReadIOPS.csv", "ReadIOPS", True, 1)], manifest_schema
    )
    build_metric_tables(samples, manifest_df, runs)["wide"].explain("formatted")
    assert (
        len(re.findall(r"\(\d+\) Exchange\nInput.*\bts#", capsys.readouterr().out)) == 1
    )


def wide_shuffle_partitions(spark: SparkSession, input_dir: str) -> list[int]:
    """Return the partition count of each shuffle of the readings in the initial plan for the wide table write."""
    plans = capture_physical_plans(
        spark, lambda: QUERIES["metric_ingest"](spark, input_dir)
    )
    (write_plan,) = (
        plan for plan in plans if re.search(r"Arguments: \S+/wide/load=", plan)
    )
    initial_exchange_ids = re.findall(
        r" Exchange \((\d+)\)", write_plan.partition("== Initial Plan ==")[2]
    )
    shuffles = re.findall(
        r"\((\d+)\) Exchange\nInput.*\bts#.*\nArguments: hashpartitioning\(.*, (\d+)\)",
        write_plan,
    )
    return [
        int(num_partitions)
        for node_id, num_partitions in shuffles
        if node_id in initial_exchange_ids
    ]


def test_wide_series_shuffle_partitions_scale_with_sample_count(
    plain, messy_dir, monkeypatch
):
    monkeypatch.setattr(
        sizing,
        "_ROWS_PER_TASK",
        QUERIES["metric_ingest"](plain, messy_dir).count() // 20,
    )
    assert min(wide_shuffle_partitions(plain, messy_dir)) > 20


def test_inventory_complete_computes_settings_without_broadcast(plain, messy_dir):
    plans = capture_physical_plans(
        plain, lambda: QUERIES["inventory_complete"](plain, messy_dir)
    )
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
