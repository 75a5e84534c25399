"""Tests for the file arrival streaming source and the disk usage of running streams. All exports are synthetic."""

from __future__ import annotations

import math
import os
import time
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetvitals.sources.arrivals import ArrivalReader
from fleetvitals.sources.configs import get_accepted_runs
from fleetvitals.sources.landing import Layout
from fleetvitals.sources.tables import stream_table
from fleetvitals.streaming import job as stream_job
from fleetvitals.streaming.metrics import FolderExportIngest
from fleetvitals.streaming.slowlog import SpikeExecutions
from tests.support import (
    WEEK,
    timestamp_at,
    list_scratch_entries,
    table,
    collect_tuples,
    write_tree,
)
from tests.test_streaming import append_part_file, make_slowlog_entries


@pytest.fixture
def reader(tmp_path):
    def make_reader(
        *folders: str,
        settle_seconds: float = 0,
        max_files: float = math.inf,
        max_bytes: float = math.inf,
    ):
        (tmp_path / "watched").mkdir(exist_ok=True)
        pq.write_table(
            pa.table({"path": list(folders)}), tmp_path / "watched/part.parquet"
        )
        uris = (f"file:{tmp_path}/{name}" for name in ("in", "journal", "watched"))
        return ArrivalReader(*uris, ".csv", settle_seconds, max_files, max_bytes)

    return make_reader


def paths_between(reader: ArrivalReader, start: dict, end: dict) -> list[str]:
    batches = (
        batch
        for partition in reader.partitions(start, end)
        for batch in reader.read(partition)
    )
    return sorted(path for batch in batches for path in batch["path"].to_pylist())


def snapshot_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_offsets_are_replayable_and_advance_only_on_new_files(reader, tmp_path):
    write_tree(
        tmp_path / "in",
        dict.fromkeys(
            ["a/_x.csv", "a/.y.csv", "a/z.txt", "a/d.csv/deep.csv", "b/x.csv"], ""
        ),
    )
    source = reader("a", "not yet")
    initial_offset = source.initialOffset()
    first_offset = source.latestOffset()
    mtimes_before = snapshot_mtimes(tmp_path)
    assert source.latestOffset() == first_offset != initial_offset
    assert snapshot_mtimes(tmp_path) == mtimes_before

    write_tree(tmp_path / "in", {"not yet/old.csv": "1"})
    os.utime(tmp_path / "in/not yet/old.csv", (1e9, 1e9))
    restarted_source = reader("a", "b", "not yet")
    second_offset = restarted_source.latestOffset()
    assert paths_between(restarted_source, initial_offset, first_offset) == [
        "a/.y.csv",
        "a/_x.csv",
    ]
    assert paths_between(restarted_source, first_offset, second_offset) == [
        "b/x.csv",
        "not yet/old.csv",
    ]
    assert reader("b").latestOffset() == second_offset


@pytest.mark.parametrize("limit", [{"max_files": 2}, {"max_bytes": 6}])
def test_backlog_is_processed_in_bounded_batches(reader, tmp_path, limit):
    write_tree(tmp_path / "in", {f"a/{index}.csv": "123" for index in range(5)})
    source = reader("a", **limit)
    offsets = [source.initialOffset(), *(source.latestOffset() for _ in range(4))]
    assert [
        len(paths_between(source, *offset_range))
        for offset_range in zip(offsets, offsets[1:])
    ] == [2, 2, 1, 0]


def test_recently_modified_file_is_deferred(reader, tmp_path):
    write_tree(tmp_path / "in", {"a/x.csv": "1"})
    source = reader("a", settle_seconds=600)
    assert source.latestOffset() == source.initialOffset()
    os.utime(tmp_path / "in/a/x.csv", (0, time.time() - 601))
    assert paths_between(source, source.initialOffset(), source.latestOffset()) == [
        "a/x.csv"
    ]


def test_idle_folder_stream_writes_nothing(spark, tmp_path):
    runs = get_accepted_runs(
        table(spark, "run_configs", [{"config_path": "db/run.yaml"}])
    )
    write_tree(tmp_path, {f"in/{WEEK}/db/ReadIOPS.csv": "2025/09/01 00:00:00,7"})
    job = FolderExportIngest(
        spark,
        tmp_path / "job",
        tmp_path / "in",
        Layout(metrics_dir="{week}/{instance}"),
    )
    query = job.start(runs, every="50 milliseconds")
    try:
        query.processAllAvailable()
        mtimes_before = snapshot_mtimes(tmp_path)
        scratch_before = list_scratch_entries(spark)
        for _ in range(5):
            query.processAllAvailable()
        assert snapshot_mtimes(tmp_path) == mtimes_before
        assert list_scratch_entries(spark) <= scratch_before
        write_tree(tmp_path, {f"in/{WEEK}/db/_ReadIOPS.csv": ""})
        while job.store.last_commit().number < 2:
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(job.result(), "files", "datapoints") == [(2, 1)]


def test_micro_batches_clean_up_scratch_data_and_compacted_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_job, "_LOADS_BEFORE_COMPACTION", 1)
    job = SpikeExecutions(spark, tmp_path / "job")
    scratch_before = list_scratch_entries(spark)
    counts = []
    job.reader_grace = timedelta(0)
    for second in range(3):
        append_part_file(tmp_path, "slow_executions", make_slowlog_entries(second))
        append_part_file(
            tmp_path,
            "metric_samples",
            [
                {
                    **make_slowlog_entries(second)[0],
                    "metric": "CPUUtilization",
                    "value": 99,
                }
            ],
        )
        job.catch_up(
            *(
                stream_table(spark, str(tmp_path), name)
                for name in ("slow_executions", "metric_samples")
            )
        )
        counts.append(
            [
                len(list((tmp_path / "job").glob(pattern)))
                for pattern in ("*/load=*", "_commits/*.json")
            ]
        )
    assert list_scratch_entries(spark) <= scratch_before
    assert counts[1] == counts[2]
    assert job.result().count() == 3
