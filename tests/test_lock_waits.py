"""Tests for interval overlaps (checked against brute force) and lock wait suspects. All statements are synthetic."""

from __future__ import annotations

import math
import time
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from fleetvitals.operators import executions, intervals
from fleetvitals.queries.slowlog import lock_wait_suspects
from fleetvitals.sources.tables import read_table
from tests.support import timestamp_at, data_dir, table, collect_tuples, week

SCHEMA = "id bigint, key string, tags array<string>, start bigint, end bigint"


def brute_force_search(probes: list[tuple], candidates: list[tuple]) -> list[tuple]:
    results = []
    for probe_id, key, tags, start, end in probes:
        matches = (
            row
            for row in candidates
            if row[1] == key and row[0] != probe_id and set(tags) & set(row[2])
        )
        overlaps = [(min(end, row[4]) - max(start, row[3]), -row[0]) for row in matches]
        if overlaps := [overlap for overlap in overlaps if overlap[0] > 0]:
            results.append(
                (probe_id, len(overlaps), -max(overlaps)[1], max(overlaps)[0])
            )
    return sorted(results)


def run_tile_search(probes: list[tuple], candidates: list[tuple]) -> list[tuple]:
    ids, cells, _, starts, ends = zip(*probes, *candidates)
    tile = {"cell": cells, "row": [0] * len(ids), "column": [0] * len(ids)}
    arrow_table = pa.table(
        {
            **tile,
            "id": ids,
            "start": starts,
            "end": ends,
            "is_probe": np.arange(len(ids)) < len(probes),
        }
    )
    return collect_tuples(intervals.search_tiles(arrow_table))


def test_tile_search_matches_brute_force():
    rng = Random(1)

    def make_random_intervals(size_limit: int) -> list[tuple]:
        starts = {
            interval_id: rng.randrange(-15, 15)
            for interval_id in rng.sample(range(-40, 40), rng.randrange(size_limit))
        }
        return [
            (interval_id, rng.randrange(3), "t", start, start + rng.randint(1, 12))
            for interval_id, start in starts.items()
        ]

    for size_limit in [2, 4, 10, 80] * 100:
        if (probes := make_random_intervals(size_limit)) + (
            candidates := make_random_intervals(size_limit)
        ):
            assert run_tile_search(probes, candidates) == brute_force_search(
                probes, candidates
            )


def test_tile_search_avoids_quadratic_time_on_dense_overlaps():
    dense_intervals = [(i, 0, "t", i, 10**6 + i) for i in range(50_000)]
    start_time = time.process_time()
    overlaps = run_tile_search(dense_intervals, dense_intervals)
    assert time.process_time() - start_time < 30
    assert overlaps == [(i, 49_999, abs(i - 1), 10**6 - 1) for i in range(50_000)]


@pytest.mark.parametrize("crowded", [False, True])
def test_counts_overlaps_once_regardless_of_length_or_tag_count(
    spark, request, crowded
):
    if crowded:
        request.getfixturevalue("cluster_like")
    rng = Random(2)

    def make_interval(interval_id: int) -> tuple:
        start = rng.randrange(-20, 20) * 2 ** rng.choice([0, 0, 24, 26, 33])
        length = rng.randrange(9) * 2 ** rng.choice([0, 0, 0, 25, 26, 30, 45, 57])
        return (
            interval_id,
            rng.choice("aab"),
            rng.sample("xyz", rng.randrange(4)),
            start,
            start + length,
        )

    probes, candidates = (
        [make_interval(interval_id) for interval_id in ids]
        for ids in (range(200), range(100, 700))
    )
    overlaps_df = intervals.find_overlaps(
        spark.createDataFrame(probes, SCHEMA), spark.createDataFrame(candidates, SCHEMA)
    )
    assert collect_tuples(overlaps_df) == brute_force_search(probes, candidates)


def test_finds_expected_lock_suspects(spark):
    def make_execution(
        execution_id: int,
        statement: str | None,
        end: float,
        query_time_s: float | None,
        lock_time_s: float = 0,
        **overrides,
    ) -> dict:
        fields = {
            "query_time_s": query_time_s,
            "lock_time_s": lock_time_s,
            "db_user": f"user{execution_id}",
        }
        return {
            "execution_id": execution_id,
            "statement": statement,
            "ts": timestamp_at(end),
            **fields,
            **overrides,
        }

    rows = [
        *[make_execution(1, "UPDATE orders JOIN items", 110, 10, 4)] * 2,
        *[
            make_execution(
                2, "SELECT * FROM shop.`orders` JOIN items", 103, 50, week=week(1)
            )
        ]
        * 2,
        make_execution(3, "DELETE FROM items", 120, 19, 100),
        make_execution(4, "SELECT * FROM orders", 100, 5),
        make_execution(5, "SELECT * FROM orders", 105, 1.0000006),
        make_execution(6, "SELECT * FROM Orders", 110, 10),
        make_execution(7, "SELECT * FROM orders", 110, 10, instance="other"),
        *(
            make_execution(execution_id, "UPDATE orders", 110, query_time_s, 5)
            for execution_id, query_time_s in ((8, None), (9, -1), (10, math.inf))
        ),
        make_execution(11, None, 110, 10, 1),
        make_execution(12, "UPDATE orders", 102, 0, 9),
        make_execution(13, "UPDATE logs", 110, 1e300, math.nan),
    ]
    suspects_df = executions.find_lock_suspects(table(spark, "slow_executions", rows))
    assert collect_tuples(suspects_df.drop("instance", "week", "ts")) == [
        (1, 4, 3, 2, rows[2]["statement"], "user2", 3),
        (3, 100, 2, 1, rows[0]["statement"], "user1", 9),
        (11, 1, 0, None, None, None, None),
        (12, 9, 0, None, None, None, None),
    ]
