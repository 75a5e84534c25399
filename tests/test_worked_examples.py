"""Edge-case tests for fleet-wide queries, with hand-calculated expected results. All rows are synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest

from fleetvitals.catalog.metrics import (
    CONNECTIONS,
    CPU,
    FREE_STORAGE,
    GIB,
    LOAD,
    READ_IOPS,
    READ_LATENCY,
    WRITE_IOPS,
)
from fleetvitals.queries.registry import all_queries
from tests.support import WEEK, timestamp_at, collect_tuples, week, write_tables

SECONDS_PER_DAY = 86400


@pytest.fixture
def ask(spark, tmp_path):
    """Return a query runner that defaults rows to instance 'db' and `WEEK`, and generates a config for each run."""

    def run_query(query_name: str, **tables: list[dict]):
        id_columns = ("execution_id", "row_no", "line_no")
        tables = {
            table_name: [
                {"instance": "db", "week": WEEK, **dict.fromkeys(id_columns, i), **row}
                for i, row in enumerate(rows)
            ]
            for table_name, rows in tables.items()
        }
        runs = {
            (row["instance"], row["week"]) for rows in tables.values() for row in rows
        }
        configs = [
            {"config_path": f"{instance}/{run_week}.yaml", "week": run_week}
            for instance, run_week in runs
        ]
        return all_queries()[query_name](
            spark, write_tables(tmp_path, run_configs=configs, **tables)
        ).toArrow()

    return run_query


def make_samples(
    metric: str, *points: tuple[float, float | None], **overrides: object
) -> list[dict]:
    return [
        {"metric": metric, "ts": timestamp_at(offset_s), "value": value, **overrides}
        for offset_s, value in points
    ]


def make_object_lines(dataset: str, lines_by_week: dict[int, list[str]]) -> list[dict]:
    return [
        {"file_name": f"{dataset}.tsv", "week": week(week_no), "line": line}
        for week_no, lines in lines_by_week.items()
        for line in lines
    ]


def test_saturation_episode_spans_exact_one_hour_gap_and_week_boundary(ask):
    rows = make_samples(
        LOAD, (0, 0.5), (0, 1.5), (7201, 2), (7260, 0.99), (7320, 4), (7330, None)
    )
    rows += make_samples(LOAD, (3600, 3), week=week(1))
    assert collect_tuples(ask("saturation_episodes", metric_samples=rows)) == [
        ("db", timestamp_at(0), timestamp_at(3600), 2, 2, 3),
        ("db", timestamp_at(7201), timestamp_at(7201), 1, 2, 2),
        ("db", timestamp_at(7320), timestamp_at(7320), 1, 4, 4),
    ]


def test_triage_orders_by_load_then_name_and_keeps_runs_without_top_statement_or_table(
    ask,
):
    cpu_and_load = {
        "db": (70, 1),
        "a": (59, 1),
        "z": (99, 5),
        "undecided": (60, 9),
        "idle": (99, 0.99),
    }
    rows = [
        row
        for instance, values in cpu_and_load.items()
        for metric, value in zip((CPU, LOAD), values)
        for row in make_samples(metric, (0, value), instance=instance)
    ]
    statements = [
        {
            "dataset": "top_sql_total_time",
            "source_file": "x",
            "statement": text,
            "total_query_time_s": seconds,
        }
        for text, seconds in (("c", "9"), ("b", "10"), ("a", "10"))
    ]
    object_lines = make_object_lines(
        "table_scans", {0: ["shop\tsmall\t9", "shop\tlarge\t10"]}
    )
    object_lines += make_object_lines(
        "table_fragmentation", {0: ["shop\tlarge\tInnoDB\t1\t5\t20"]}
    )
    triage = ask(
        "saturation_triage",
        metric_samples=rows,
        slowlog_summaries=statements,
        object_lines=object_lines,
    )
    assert collect_tuples(
        triage,
        "priority",
        "instance",
        "diagnosis",
        "top_statement",
        "scan_table",
        "fragmented",
    ) == [
        (1, "z", "cpu_saturation", None, None, False),
        (2, "a", "wait_bound", None, None, False),
        (3, "db", "cpu_saturation", "a", "large", True),
    ]


def test_anomaly_requires_seven_points_nonzero_spread_and_score_beyond_threshold(ask):
    histories = {
        CPU: [1, 2, 3, 4, 5, 6, 7],
        LOAD: [1, 2, 3, 4, 5, 6],
        CONNECTIONS: [4, 4, 4, 4, 1, 8, 9],
    }
    rows = [
        row
        for metric, values in histories.items()
        for row in make_samples(metric, *enumerate(values))
    ]
    latest_points = [
        (7 * SECONDS_PER_DAY, 14.375),
        (7 * SECONDS_PER_DAY + 1, 14.5),
        (7 * SECONDS_PER_DAY + 2, -7),
        (7 * SECONDS_PER_DAY + 3600, 99),
    ]
    rows += [
        row
        for metric in histories
        for row in make_samples(metric, *latest_points, week=week(1))
    ]
    columns = ("metric", "value", "baseline", "spread", "training_points", "score")
    assert collect_tuples(ask("metric_anomalies", metric_samples=rows), *columns) == [
        (CPU, -7, 4, 2, 7, -5.5),
        (CPU, 14.5, 4, 2, 7, 5.25),
    ]


def test_correlation_requires_three_pairs_and_nonzero_variance(ask):
    series = {
        LOAD: [1, 2, 3],
        CPU: [1, 3, 2, 9],
        CONNECTIONS: [5, 5, 5],
        READ_IOPS: [1, 2],
        READ_LATENCY: [1, 0, 1],
        WRITE_IOPS: [6, 4, 2],
    }
    rows = [
        row
        for metric, values in series.items()
        for row in make_samples(metric, *enumerate(values))
    ]
    assert collect_tuples(
        ask("metric_correlations", metric_samples=rows),
        "metric",
        "pairs",
        "correlation",
    ) == [
        (CPU, 3, pytest.approx(0.5)),
        (CONNECTIONS, 3, None),
        (READ_IOPS, 2, None),
        (READ_LATENCY, 3, 0),
        (WRITE_IOPS, 3, pytest.approx(-1)),
    ]


def test_max_and_min_peaks_break_ties_by_earliest_timestamp(ask):
    rows = (
        make_samples(CPU, *enumerate([5, 9, 5, 5, 1, 9, 5]))
        + make_samples("Swap", (0, 1), (0, 3))
        + make_samples(LOAD, (0, None))
    )
    peaks = collect_tuples(
        ask("metric_peaks", metric_samples=rows),
        "metric",
        "direction",
        "rank",
        "ts",
        "value",
    )
    assert [ts for *_, ts, _ in peaks[:10]] == [
        timestamp_at(offset_s) for offset_s in (1, 5, 0, 2, 3, 4, 0, 2, 3, 6)
    ]
    assert peaks[10:] == [
        ("Swap", "max", 1, timestamp_at(0), 2),
        ("Swap", "min", 1, timestamp_at(0), 2),
    ]


def test_missing_week_ends_streak_without_resolving_it(ask):
    cpu_by_week = {0: 70, 1: 70, 3: 70, 4: 69, 5: 70}
    rows = [
        row
        for week_no, value in cpu_by_week.items()
        for row in make_samples(CPU, (0, value), week=week(week_no))
    ]
    assert collect_tuples(ask("finding_streaks", metric_samples=rows)) == [
        ("db", "cpu_high", week(0), week(1), 2, "unknown"),
        ("db", "cpu_high", week(3), week(3), 1, "resolved"),
        ("db", "cpu_high", week(5), week(5), 1, "open"),
    ]


def test_week_over_week_compares_only_consecutive_weeks(ask):
    cpu_by_week = {0: [0], 1: [10], 2: [10, 30], 4: [5]}
    rows = [
        row
        for week_no, values in cpu_by_week.items()
        for row in make_samples(CPU, *enumerate(values), week=week(week_no))
    ]
    assert [
        row[3:]
        for row in collect_tuples(ask("kpi_week_over_week", metric_samples=rows))
    ] == [
        (0, None, None, 0, None, None),
        (10, 0, None, 10, 0, None),
        pytest.approx((20, 10, 2, 29, 10, 2.9)),
        (5, None, None, 5, None, None),
    ]


def test_upgrade_backlog_counts_each_instance_once_using_latest_week(ask):
    inventory = [
        ("a", -1, "8.0.3", "64"),
        ("a", 0, "8.0.1", "4"),
        ("b", 0, "8.0.2", None),
        ("c", 0, "8.0.3", "8"),
        ("d", 0, None, "2"),
    ]
    rows = [
        {
            "instance": instance,
            "week": week(week_no),
            "campo": field,
            "primary_value": value,
        }
        for instance, week_no, *values in inventory
        for field, value in zip(("Engine version", "vCPU"), values)
    ]
    end_dates = {
        version: WEEK + timedelta(days)
        for version, days in (("8.0.1", 30), ("8.0.2", 90), ("8.0.3", 91))
    }
    base_row = {"file_name": "support_calendar_minor_mysql_rds.csv"}
    calendar_rows = [
        {
            **base_row,
            "engine_version": version,
            "end_of_standard_support_date": str(end),
        }
        for version, end in end_dates.items()
    ]
    backlog = ask(
        "upgrade_backlog", inventory_rows=rows, support_calendars=calendar_rows
    )
    assert [(grain, *rest) for grain, _, *rest in collect_tuples(backlog)] == [
        ("family", "all", "all", 4, 1, 1, 4, end_dates["8.0.1"]),
        ("fleet", "all", "all", 4, 1, 1, 4, end_dates["8.0.1"]),
        ("major", "MySQL 8.0", "all", 3, 1, 1, 4, end_dates["8.0.1"]),
        ("major", "unknown", "all", 1, 0, 0, 0, None),
        ("minor", "MySQL 8.0", "8.0.1", 1, 1, 0, 4, end_dates["8.0.1"]),
        ("minor", "MySQL 8.0", "8.0.2", 1, 0, 1, 0, end_dates["8.0.2"]),
        ("minor", "MySQL 8.0", "8.0.3", 1, 0, 0, 0, end_dates["8.0.3"]),
        ("minor", "unknown", "unknown", 1, 0, 0, 0, None),
    ]


def test_table_growth_is_per_calendar_week_with_null_ratio_for_zero_baseline(ask):
    sizes_by_week = {
        0: [("t", "10"), ("t", "1 000"), ("new", "0"), ("once", "1")],
        1: [("t", "NULL"), ("new", "2,5")],
        3: [("t", "700"), ("T", "1")],
    }
    rows = make_object_lines(
        "top_tables",
        {
            week_no: [f"shop\t{name}\t\t\t{size}" for name, size in sizes]
            for week_no, sizes in sizes_by_week.items()
        },
    )
    assert [
        row[2:] for row in collect_tuples(ask("table_growth", object_lines=rows))
    ] == [
        ("new", 2, week(0), week(1), 0, 2.5, 2.5, None),
        ("t", 2, week(0), week(3), 1000, 700, -100, 0.7),
    ]


def test_index_must_be_unused_in_every_week_with_valid_records(ask):
    lines_by_week = {
        0: ["d\tt\talways\t99", "d\tt\tonce\t1"],
        1: ["d\tt\t\t1"],
        3: ["d\tt\talways\t1,5", "d\tt\talways\t1", "d\tt\tOnce\t1"],
    }
    rows = [
        *make_object_lines("unused_indexes", lines_by_week),
        {**make_object_lines("unused_indexes", lines_by_week)[0], "instance": "young"},
    ]
    assert collect_tuples(ask("persistently_unused_indexes", object_lines=rows)) == [
        ("db", "d", "t", "always", 2, week(3), 1.5)
    ]


def test_exact_2x_slowdown_over_five_timed_calls_is_regression(ask):
    weekly_query_times = {
        "doubled": {0: [1] * 5, 1: [2] * 5},
        "nearly": {0: [1] * 5, 1: [2, 2, 2, 2, 1.99]},
        "rare": {0: [1] * 5, 1: [9, 9, 9, 9, None]},
        "skipped": {0: [1] * 5, 2: [9] * 5},
        "instant": {0: [0] * 5, 1: [9] * 5},
    }
    rows = [
        {
            "week": week(week_no),
            "statement": f"CALL {procedure}({call_no})",
            "query_time_s": seconds,
        }
        for procedure, times_by_week in weekly_query_times.items()
        for week_no, query_times in times_by_week.items()
        for call_no, seconds in enumerate(query_times)
    ]
    assert collect_tuples(ask("statement_regressions", slow_executions=rows)) == [
        ("db", week(1), "call doubled(?)", 5, 5, 2, 1, 2)
    ]


def test_execution_matches_every_peak_within_five_minutes_inclusive(ask):
    executions = [
        (300, "both", 1),
        (-301, "early", 9),
        (0, " ", 9),
        (600, "b", 2),
        (600, "a", 2),
        (600, "untimed", None),
    ]
    rows = [
        {"ts": timestamp_at(offset_s), "statement": text, "query_time_s": seconds}
        for offset_s, text, seconds in executions
    ]
    rows.append({**rows[0], "execution_id": 0})
    result = ask(
        "statements_at_peaks",
        slow_executions=rows,
        metric_samples=make_samples(CPU, (0, 80), (600, 80), (5000, 90)),
    )
    assert collect_tuples(
        result, "peak_rank", "statement_rank", "peak_ts", "statement", "calls"
    ) == [
        (2, 1, timestamp_at(0), "both", 1),
        (3, 1, timestamp_at(600), "a", 1),
        (3, 2, timestamp_at(600), "b", 1),
        (3, 3, timestamp_at(600), "both", 1),
    ]


def test_storage_full_forecast_requires_three_points_and_negative_slope(ask):
    free_gib_by_instance = {
        "falling": [10, 9, 6],
        "flat": [5, 5, 5],
        "rising": [1, 2, 3],
        "short": [9, 1],
    }
    rows = [
        row
        for instance, values in free_gib_by_instance.items()
        for day, gib in enumerate(values)
        for row in make_samples(
            FREE_STORAGE, (day * SECONDS_PER_DAY, gib * GIB), instance=instance
        )
    ]
    assert collect_tuples(
        ask("storage_full_forecast", metric_samples=rows),
        "instance",
        "last_free_gib",
        "slope_gib_per_day",
        "days_to_full",
    ) == [
        ("falling", 6, pytest.approx(-2), pytest.approx(3)),
        ("flat", 5, 0, None),
        ("rising", 3, pytest.approx(1), None),
    ]


def test_connection_headroom_uses_limit_from_first_instance_facts_line(ask):
    rows = [
        row
        for week_no in (0, 1)
        for row in make_samples(
            CONNECTIONS, (0, 100), (0, 200), (60, 120), week=week(week_no)
        )
    ]
    instance_facts = make_object_lines(
        "instance_facts", {0: ["\t" * 8 + "200", "\t" * 8 + "9"], 1: ["\t" * 8 + "0"]}
    )
    result = ask(
        "connection_headroom", metric_samples=rows, object_lines=instance_facts
    )
    assert collect_tuples(
        result, "week", "max_connections", "peak_connections", "used_pct"
    ) == [(WEEK, 200, 150, 75)]


def test_reports_reason_for_each_ignored_file(spark, tmp_path):
    reasons = {
        f"db/layerA/inputs/{WEEK}/ReadIOPS.csv": None,
        f"db/layerA/inputs/{WEEK}/ReadIOPS.CSV": "stray",
        "db/layerA/inputs/2025-02-30/ReadIOPS.csv": "stray",
        f"db/layerA/collected/{WEEK}/cloudwatch_wide.csv": "unread_sheet",
        f"db/layerB/inputs/{week(1)}/db_sizes.tsv": "no_config",
        f"twin/layerC/inputs/{WEEK}/a.csv": "duplicate_config",
    }
    configs = [
        {"config_path": path, "week": WEEK}
        for path in ("db/run.yaml", "twin/1.yaml", "twin/2.yaml")
    ]
    data_dir = write_tables(
        tmp_path, run_configs=configs, input_files=[{"path": path} for path in reasons]
    )
    ignored = collect_tuples(
        all_queries()["ignored_files"](spark, data_dir), "path", "reason"
    )
    assert ignored == sorted(pair for pair in reasons.items() if pair[1])


def test_slow_query_time_is_attributed_to_each_referenced_table(ask):
    statements = [
        "SELECT 'FROM quoted' FROM shop.`order`s JOIN/* FROM noted */ação$1 a JOIN `order`, listed",
        "/* hint */ update\xa0`shop`.`order` SET valid_from = 1 ON DUPLICATE KEY UPDATE later = 2",
        "INSERT INTO `a.b`(x) SELECT 1 FROM JOIN Order. FROM(nested) 'open FROM tail",
        None,
    ]
    rows = [
        {"statement": text, "query_time_s": 2**i, "lock_time_s": float("nan")}
        for i, text in enumerate(statements)
    ]
    object_lines = make_object_lines(
        "top_tables",
        {0: ["shop\torder\t\t\t1,5", "other\torder\t\t\t7"], 1: ["shop\ttail\t\t\t9"]},
    )
    object_lines += make_object_lines("table_scans", {0: ["shop\torder\t1 200"]})
    result = ask(
        "slow_time_by_table",
        slow_executions=[*rows, {**rows[0], "execution_id": 0}],
        object_lines=object_lines,
    )
    assert [row[2:] for row in collect_tuples(result)] == [
        *((name, 1, 4, None, None, None, None) for name in ("JOIN", "Order", "a.b")),
        ("ação$1", 1, 1, None, None, None, None),
        ("order", 2, 3, None, 7, None, 1200),
        ("tail", 1, 4, None, None, None, None),
    ]
