"""Tests that streaming results match batch queries despite out-of-order input, multiple micro-batches and restarts."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetvitals.operators import executions
from fleetvitals.queries.inputs import QueryInputs
from fleetvitals.queries.sql import build_expected_sql
from fleetvitals.sources.configs import get_accepted_runs
from fleetvitals.sources.tables import stream_table
from fleetvitals.streaming import job as stream_job
from fleetvitals.streaming.metrics import (
    ExportIngest,
    FolderExportIngest,
    HeadroomAlerts,
    LatestSamples,
    MetricWindows,
)
from fleetvitals.streaming.slowlog import SlowBursts, SpikeExecutions, StatementRollup
from tests.support import (
    WEEK,
    arrow_table,
    assert_tables_equal,
    timestamp_at,
    run_duckdb,
    table,
    collect_tuples,
    write_tree,
)

# Maps each query name to (job class, streaming source tables, static input).
JOBS = {
    "stream_export_ingest": (ExportIngest, ["input_files"], "runs"),
    "stream_metric_windows": (MetricWindows, ["metric_samples"], None),
    "stream_latest_samples": (LatestSamples, ["metric_samples"], None),
    "stream_headroom_alerts": (HeadroomAlerts, ["metric_samples"], "modes"),
    "stream_slowlog_rollup": (StatementRollup, ["slow_executions"], None),
    "stream_slow_bursts": (SlowBursts, ["slow_executions"], None),
    "stream_spike_executions": (
        SpikeExecutions,
        ["slow_executions", "metric_samples"],
        None,
    ),
}


def append_part_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_despite_out_of_order_input_and_restarts(
    spark, tmp_path, monkeypatch, messy_tables, messy_dir, name
):
    job_class, source_tables, static_input = JOBS[name]
    monkeypatch.setattr(stream_job, "_LOADS_BEFORE_COMPACTION", 2)

    def run_job(job):
        streams = [
            stream_table(spark, str(tmp_path), source) for source in source_tables
        ]
        return job.catch_up(
            *streams,
            *(
                [getattr(QueryInputs(spark, messy_dir), static_input)]
                if static_input
                else []
            ),
        )

    for batch_no in range(4):
        for source in source_tables:
            append_part_file(tmp_path, source, messy_tables[source][batch_no::4])
        if batch_no in (1, 2):
            # Inject one failure just before the job commits, and another between that and the checkpoint commit.
            failing_job = job_class(spark, tmp_path / "job")
            monkeypatch.setattr(
                *(
                    (failing_job.store.folder, "create_text")
                    if batch_no == 1
                    else (failing_job.store, "compact")
                ),
                stop,
            )
            with pytest.raises(StreamingQueryException):
                run_job(failing_job)
        result_df = run_job(job_class(spark, tmp_path / "job"))

    assert_tables_equal(result_df, run_duckdb(messy_dir, build_expected_sql(name)))
    if job_class is ExportIngest:
        assert_tables_equal(
            job_class(spark, tmp_path / "job").store.read("samples"),
            run_duckdb(messy_dir, build_expected_sql("metric_ingest")),
        )


def make_slowlog_entries(*offsets_s: float) -> list[dict]:
    return [
        {
            "execution_id": int(offset),
            "instance": "db",
            "week": WEEK,
            "ts": timestamp_at(offset),
        }
        for offset in offsets_s
    ]


def test_late_event_merges_two_sessions_across_midnight(spark, tmp_path):
    midnight = 86400
    job = SlowBursts(spark, tmp_path / "job")
    batches = [
        (
            make_slowlog_entries(
                midnight - 310, midnight - 300, midnight + 300, midnight + 301
            ),
            [],
        ),
        (
            make_slowlog_entries(midnight),
            [(timestamp_at(midnight - 310), timestamp_at(midnight + 301), 5)],
        ),
        (
            make_slowlog_entries(midnight, midnight - 310),
            [(timestamp_at(midnight - 310), timestamp_at(midnight + 301), 5)],
        ),
        (
            make_slowlog_entries(midnight - 610, midnight + 601.000001),
            [(timestamp_at(midnight - 610), timestamp_at(midnight + 301), 6)],
        ),
    ]
    for rows, expected in batches:
        append_part_file(tmp_path, "slow_executions", rows)
        bursts_df = job.catch_up(stream_table(spark, str(tmp_path), "slow_executions"))
        assert collect_tuples(bursts_df, "start_ts", "end_ts", "calls") == expected


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    job = StatementRollup(spark, tmp_path / "job")
    append_part_file(tmp_path, "slow_executions", make_slowlog_entries(1))
    job.catch_up(stream_table(spark, str(tmp_path), "slow_executions"))
    append_part_file(tmp_path, "slow_executions", make_slowlog_entries(2))
    os.utime(tmp_path / "slow_executions.parquet/part-1.parquet", (1e9, 1e9))
    assert collect_tuples(
        job.catch_up(stream_table(spark, str(tmp_path), "slow_executions")), "calls"
    ) == [(2,)]


def test_exports_are_ingested_incrementally_from_landing_folder(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / f"landing/my db/layerA/inputs/{WEEK}"
    prefix = "2025/09/01 00:00:00,"
    runs_df = get_accepted_runs(
        table(
            spark, "run_configs", [{"config_path": "x/run.yaml", "instance": "my db"}]
        )
    )
    batches = [
        (
            {
                "ReadIOPS_(Average)-UTC+1.csv": f"{prefix}7",
                "old/ReadIOPS.csv": f"{prefix}99",
            },
            (1, 1),
        ),
        (
            {
                "ReadIOPS (1).csv": f"{prefix}5",
                "ReadIOPS (2).csv": "",
                "_ReadIOPS.csv": f"{prefix}6",
            },
            (4, 3),
        ),
        ({}, (4, 3)),
    ]
    for batch_no, (files, expected_counts) in enumerate(batches):
        write_tree(input_dir, files)
        if batch_no == 1:
            failing_job = FolderExportIngest(
                spark, tmp_path / "job", tmp_path / "landing"
            )
            monkeypatch.setattr(failing_job.store, "compact", stop)
            with pytest.raises(StreamingQueryException):
                failing_job.catch_up(runs_df)
        audit_df = FolderExportIngest(
            spark, tmp_path / "job", tmp_path / "landing"
        ).catch_up(runs_df)
        assert collect_tuples(
            audit_df, "instance", "files", "datapoints", "max_value"
        ) == [("my db", *expected_counts, 7)]


def test_sum_overflow_returns_null_in_streaming_and_batch(spark, tmp_path):
    job = StatementRollup(spark, tmp_path / "job")
    rows = [{**row, "rows_examined": 2**62} for row in make_slowlog_entries(1, 2, 3)]
    for batch in (rows[:2], rows[2:]):
        append_part_file(tmp_path, "slow_executions", batch)
        stream_summary_df = job.catch_up(
            stream_table(spark, str(tmp_path), "slow_executions")
        )
    batch_summary_df = executions.rollup(table(spark, "slow_executions", rows)).filter(
        "dimension = 'statement'"
    )
    assert (
        collect_tuples(stream_summary_df, "calls", "total_rows_examined")
        == collect_tuples(batch_summary_df, "calls", "total_rows_examined")
        == [(3, None)]
    )


def test_small_batch_reads_only_one_bucket_of_its_week(spark, tmp_path):
    job = StatementRollup(spark, tmp_path / "job")
    rows = [
        {**row, "statement": f"CALL p{row['execution_id']}"}
        for row in make_slowlog_entries(*range(640))
    ]
    append_part_file(tmp_path, "slow_executions", rows)
    job.catch_up(stream_table(spark, str(tmp_path), "slow_executions"))
    scanned_rows = collect_tuples(
        job.stored_beside("summary", table(spark, "slow_executions", rows[:1])),
        "statement",
    )
    assert ("CALL p0",) in scanned_rows
    assert len(scanned_rows) < 50
    assert job.store.read("executions").columns == ["execution_id", "day"]


def test_capacity_join_splits_skewed_run(
    spark, tmp_path, cluster_like, configure, capsys
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    run_key_exprs = [
        "if(id % 10 > 0, 'hot', string(id % 100)) AS instance",
        f"DATE '{WEEK}' AS week",
    ]
    metric_expr = "if(id < 60000, 'FreeableMemory', 'CPUUtilization') AS metric"
    samples_df = spark.range(80_000, numPartitions=8).selectExpr(
        *run_key_exprs, metric_expr, "timestamp_seconds(id) AS ts", "1D AS value"
    )
    capacity_exprs = ["1D AS ram_gib", "1D AS allocated_storage_gib", "true AS is_rds"]
    job = HeadroomAlerts(spark, tmp_path)
    batch_df = job.prepare(
        samples_df,
        spark.range(100).selectExpr(*run_key_exprs, *capacity_exprs).distinct(),
    )
    breaches_df = job.breaches(batch_df)
    assert batch_df.count() == len(breaches_df.collect()) == 60_000
    breaches_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_running_job_processes_new_files_and_writes_only_changed_rows(spark, tmp_path):
    job = StatementRollup(spark, tmp_path / "job")
    append_part_file(
        tmp_path,
        "slow_executions",
        [
            {**row, "statement": f"CALL p{row['execution_id']}"}
            for row in make_slowlog_entries(1, 2, 3)
        ],
    )
    query = job.start(
        stream_table(spark, str(tmp_path), "slow_executions"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        staging_path = tmp_path / "staged.parquet"
        pq.write_table(
            arrow_table(
                "slow_executions",
                [{**make_slowlog_entries(4)[0], "statement": "CALL p1"}],
            ),
            staging_path,
        )
        (tmp_path / "slow_executions.parquet/later.parquet").hardlink_to(staging_path)
        while (
            len(
                [progress for progress in query.recentProgress if progress.numInputRows]
            )
            < 2
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(job.result(), "statement", "calls") == [
        ("CALL p1", 2),
        ("CALL p2", 1),
        ("CALL p3", 1),
    ]
    assert collect_tuples(
        job.store.read_last_load("summary"), "statement", "calls"
    ) == [("CALL p1", 2)]
