"""Tests for reports built only from stored data. The input files are the synthetic ones from `test_assessment`."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetvitals import runtime
from fleetvitals.catalog import RUN_KEYS
from fleetvitals.plans.assessment import rebuild_reports
from fleetvitals.plans.collection import CollectionJob
from fleetvitals.plans.options import DEFAULT_OPTIONS
from fleetvitals.plans.reporting import ReportingJob
from fleetvitals.plans.warehouse import Warehouse
from fleetvitals.queries.inputs import QueryInputs
from fleetvitals.queries.runs import report_from_store
from tests.support import WEEK, timestamp_at, sum_plan_metric, week


def test_single_instance_report_scans_small_fraction_of_week_partition(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    columns = ["string(id % 300) AS instance", f"DATE '{WEEK}' AS week"]
    readings = spark.range(900_000, numPartitions=1).selectExpr(
        *columns, "timestamp_seconds(id) AS ts"
    )
    warehouse.metrics.replace(
        "wide", readings.to(warehouse.metrics.read("wide").schema)
    )
    run_df = (
        readings.filter("instance = '42'")
        .select(*RUN_KEYS)
        .distinct()
        .to(warehouse.collected.read("runs").schema)
    )
    stored_df = ReportingJob(
        warehouse, run_df, DEFAULT_OPTIONS, instances=["42"]
    )._stored(warehouse.metrics, "wide")
    assert stored_df.count() == 3000
    assert (
        sum_plan_metric(stored_df, "FileSourceScanExec", "numOutputRows")
        < 0.05 * 900_000
    )


def test_metrics_are_observed_on_write_with_fallback_to_output_scan(spark, monkeypatch):
    sc, df = spark.sparkContext, spark.range(10)
    for wait_seconds, max_jobs in ((10, 1), (0, 3)):
        monkeypatch.setattr(runtime, "_EVENT_WAIT_SECONDS", wait_seconds)
        sc.setLocalProperty("spark.jobGroup.id", f"measuring {wait_seconds}")
        assert runtime.measured(df, total=F.sum("id"))[1] == {"total": 45}
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert (
            len(sc.statusTracker().getJobIdsForGroup(f"measuring {wait_seconds}"))
            <= max_jobs
        )
