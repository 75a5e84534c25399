"""Tests that each load records row counts from its own writes."""

from __future__ import annotations

import json
import logging

import pytest

from fleetvitals import runtime
from fleetvitals.catalog import RUN_SCHEMA
from fleetvitals.plans.options import run_step
from fleetvitals.sources.store import RunStore
from tests.support import WEEK

SCHEMAS = dict.fromkeys(("first", "second"), f"{RUN_SCHEMA}, ts timestamp")
LAYOUTS = {
    "csv": {"file_format": "csv"},
    "clustered": {"clustered": ["first"]},
    "bucketed": {"bucketed": {"first": 4}},
}


@pytest.fixture
def rows(spark):
    columns = [
        "string(id % 3) AS instance",
        f"DATE '{WEEK}' AS week",
        "timestamp_seconds(id) AS ts",
    ]
    return lambda num_rows: spark.range(num_rows, numPartitions=3).selectExpr(*columns)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_load_counts_rows_without_extra_spark_job(spark, tmp_path, rows, layout):
    store = RunStore(spark, tmp_path, SCHEMAS, **LAYOUTS[layout])
    sc = spark.sparkContext
    with store.load() as load:
        load.append_all(first=rows(1000), second=rows(0))
        sc.setLocalProperty("spark.jobGroup.id", f"counting {layout}")
    row_counts = RunStore(spark, tmp_path, SCHEMAS).last_row_counts()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert row_counts == {"first": 1000, "second": 0}
    assert not sc.statusTracker().getJobIdsForGroup(f"counting {layout}")


def test_last_load_row_counts_survive_compaction_and_lost_events(
    spark, tmp_path, rows, monkeypatch
):
    store = RunStore(spark, tmp_path, SCHEMAS)
    assert store.last_row_counts() == {}
    store.replace("first", rows(30))
    monkeypatch.setattr(runtime, "_EVENT_WAIT_SECONDS", 0)
    store.replace("first", rows(2))
    store.compact()
    assert store.read("first").count() == 12
    assert store.last_row_counts() == {"first": 2}


def test_load_succeeds_when_existing_commits_lack_row_counts(spark, tmp_path, rows):
    store = RunStore(spark, tmp_path, SCHEMAS)
    store.folder.create_text(
        "_commits/000000001.json",
        json.dumps({"label": None, "pieces": [], "written": []}),
    )
    assert store.last_row_counts() == {}
    store.replace("second", rows(4))
    assert store.last_row_counts() == {"second": 4}


def test_step_logs_written_row_counts(spark, tmp_path, rows, caplog):
    def fill(store: RunStore, label: str) -> None:
        with store.load(label) as load:
            load.append_all(first=rows(5), second=rows(1))

    with caplog.at_level(logging.INFO, "fleetvitals"):
        run_step("monday", fill, RunStore(spark, tmp_path, SCHEMAS))
    assert "fill: rows written: first 5, second 1" in caplog.messages
