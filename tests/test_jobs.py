"""Tests for job options and the tables that individual jobs persist in addition to their returned result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetvitals.__main__ import main
from fleetvitals.catalog import METRICS, SLOWLOG
from fleetvitals.operators import executions
from fleetvitals.plans import ingest
from fleetvitals.plans.warehouse import Warehouse
from fleetvitals.queries import inputs, metrics, slowlog
from fleetvitals.queries.sql import build_expected_sql
from tests.support import assert_tables_equal, run_duckdb, records


@pytest.fixture
def warehouse(spark, tmp_path, monkeypatch):
    """Redirect query writes to a temporary warehouse and return it."""
    monkeypatch.setattr(inputs, "work_folder", lambda *_: str(tmp_path))
    return Warehouse(spark, tmp_path)


@pytest.fixture
def assert_stored(messy_dir):
    def assert_matches_expected(stored_df, query_name: str) -> None:
        expected = run_duckdb(messy_dir, build_expected_sql(query_name))
        assert_tables_equal(stored_df.select(expected.column_names), expected)

    return assert_matches_expected


def test_strict_audit_persists_results_before_raising(
    spark, warehouse, messy_dir, assert_stored
):
    with pytest.raises(ingest.MissingMetricsError):
        metrics.metric_datapoint_counts(spark, messy_dir, strict=True)
    assert_stored(warehouse.metrics.read("datapoints"), "metric_datapoint_counts")


def test_audit_leaves_ingested_tables_unchanged(spark, warehouse, messy_dir):
    query_inputs = inputs.QueryInputs(spark, messy_dir)
    store = warehouse.metrics
    ingest.ingest_metrics(store, query_inputs.files(METRICS), query_inputs.runs)
    before = {name: records(store.read(name)) for name in store.schemas}
    ingest.audit_datapoints(store, store.read("samples"), query_inputs.runs)
    assert all(before.values())
    assert {name: records(store.read(name)) for name in store.schemas} == before


def test_slow_log_exports_can_be_ingested_by_content(
    spark, warehouse, messy_dir, assert_stored
):
    query_inputs = inputs.QueryInputs(spark, messy_dir)
    ingest.ingest_slowlog(
        warehouse.slowlog,
        query_inputs.files(SLOWLOG),
        query_inputs.runs,
        by_content=True,
    )
    manifest = warehouse.slowlog.read("manifest")
    assert_stored(manifest.filter("row_count > 0"), "slowlog_classify_content")
    accepted_counts = (
        manifest.filter("status = 'ok'")
        .groupBy("dataset")
        .agg(F.sum("row_count").alias("count"))
    )
    assert_tables_equal(
        warehouse.slowlog.read("summaries").groupBy("dataset").count(), accepted_counts
    )


def test_cli_query_writes_result_as_parquet(spark, tmp_path, messy_dir, assert_stored):
    main(
        [
            "query",
            "largest_tables",
            f"--data={messy_dir}",
            f"--output={tmp_path}/result",
        ]
    )
    assert_stored(spark.read.parquet(f"{tmp_path}/result"), "largest_tables")
