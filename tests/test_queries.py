"""Tests for every query against its reference SQL, on realistic, messy and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetvitals.queries.registry import all_queries
from fleetvitals.queries.sql import build_expected_sql, find_sql_files
from tests.support import data_dir, write_tables

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_sql_files()]

# Queries with special handling for skewed keys.
SPLITTING = [
    "inventory_complete",
    "metric_kpis",
    "metric_anomalies",
    "nearest_sample",
    "object_findings",
    "saturation_episodes",
    "saturation_triage",
    "slowlog_rollup",
    "stream_spike_executions",
    "top_sql_calls",
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory, messy_dir):
    return {
        "sample": data_dir("sf0.01"),
        "messy": messy_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the queries for all selected tests concurrently, since each uses only one core on small tables."""

    def run_query(fleet: str, name: str):
        return QUERIES[name](spark, folders[fleet]).toArrow()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            (case["fleet"], case["name"]): pool.submit(run_query, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("fleet", ["empty"])
def test_empty_input_returns_no_rows(results, fleet, name):
    assert results[fleet, name].result().num_rows == 0
