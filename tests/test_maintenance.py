"""Tests that run expiration and vacuum do not affect active readers or retained data."""

from __future__ import annotations

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from fleetvitals import runtime
from fleetvitals.__main__ import main
from fleetvitals.catalog import RUN_SCHEMA
from fleetvitals.plans.maintenance import (
    maintain,
    maintain_stores,
    maintain_with_row_audit,
)
from fleetvitals.plans.warehouse import Warehouse
from fleetvitals.sources import folders
from fleetvitals.sources.store import RunStore
from tests.support import WEEK, list_scratch_entries, collect_tuples, week, write_tree

SCHEMA = f"{RUN_SCHEMA}, value int"
NO_GRACE = timedelta(0)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


@pytest.fixture
def store(spark, tmp_path):
    return RunStore(spark, tmp_path / "store", {"rows": SCHEMA})


def run_maintenance(
    store: RunStore, grace_period: timedelta = NO_GRACE, keep_weeks: int | None = None
) -> set[str]:
    return {
        row.state
        for row in maintain_stores(
            {"only": store}, store.read("rows"), grace_period, keep_weeks
        ).collect()
    }


def get_file_sizes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_size for path in folder.rglob("*") if path.is_file()}


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_retains_latest_weeks_per_instance_across_layers(
    spark, tmp_path, rows, file_format
):
    stores = {
        name: RunStore(spark, tmp_path / name, {"rows": SCHEMA}, file_format)
        for name in "XY"
    }
    stores["X"].replace(
        "rows",
        rows(
            ("a", week(0), 1),
            ("a", week(1), 2),
            ("a", week(1), 2),
            ("idle", week(0), 3),
        ),
    )
    stores["Y"].replace(
        "rows", rows(("a", week(0), 4), ("a", week(2), 5), ("a", None, 6))
    )
    stores["Y"].replace("rows", rows(("a", week(2), 7)))
    assert collect_tuples(
        maintain_with_row_audit(stores, NO_GRACE, keep_weeks=2).drop("table")
    ) == [
        ("a", week(0), "X", "expired", 1, 0, 0),
        ("a", week(0), "Y", "expired", 1, 0, 0),
        ("a", week(1), "X", "kept", 2, 2, 2),
        ("a", week(2), "Y", "kept", 1, 1, 1),
        ("a", None, "Y", "kept", 1, 1, 1),
        ("idle", week(0), "X", "kept", 1, 1, 1),
    ]
    assert [
        collect_tuples(store.read("rows"), "value") for store in stores.values()
    ] == [[(2,), (2,), (3,)], [(6,), (7,)]]


def test_maintenance_rewrites_only_partially_stale_files_and_is_idempotent(
    store, rows, tmp_path
):
    store.replace(
        "rows",
        rows(
            ("a", week(0), 1), ("b", week(0), 2), ("a", week(1), 3), ("a", week(2), 4)
        ),
    )
    store.replace("rows", rows(("a", week(0), 5), ("a", week(1), 6)))
    assert run_maintenance(store) == {"freed"}
    load_partitions = sorted(
        (int(piece.load[:9]), piece.partition) for piece in store.last_commit().pieces
    )
    assert load_partitions == [(1, week(2)), (2, week(0)), (2, week(1)), (3, week(0))]
    assert collect_tuples(store.on_disk("rows"), "value") == [(2,), (4,), (5,), (6,)]
    assert collect_tuples(store.read_last_load("rows"), "value") == [(5,), (6,)]
    sizes_before = get_file_sizes(tmp_path)
    assert run_maintenance(store) == set()
    assert get_file_sizes(tmp_path) == sizes_before


def test_file_count_is_stable_across_repeated_loads(spark, store, rows, tmp_path):
    store.replace("rows", rows(("a", WEEK, 0), ("b", WEEK, 9)))
    file_counts = []
    for value in range(4):
        store.replace("rows", rows(("a", WEEK, value)))
        run_maintenance(store)
        file_counts.append(len(get_file_sizes(tmp_path)))
    assert len(set(file_counts)) == 1
    assert collect_tuples(
        RunStore(spark, tmp_path / "store", store.schemas).read("rows"), "value"
    ) == [(3,), (9,)]


def test_snapshot_remains_readable_during_grace_period(store, rows, tmp_path):
    def backdate_commits_two_hours() -> None:
        for commit_file in (tmp_path / "store/_commits").glob("*.json"):
            os.utime(commit_file, (time.time(), commit_file.stat().st_mtime - 7200))

    store.replace("rows", rows(("a", week(0), 1), ("a", week(1), 2)))
    backdate_commits_two_hours()
    snapshot_df = store.read("rows")
    store.replace("rows", rows(("a", week(1), 3)))
    assert run_maintenance(store, timedelta(hours=1), keep_weeks=1) == {"in_grace"}
    assert [
        collect_tuples(df, "value") for df in (snapshot_df, store.read("rows"))
    ] == [[(1,), (2,)], [(3,)]]
    backdate_commits_two_hours()
    assert run_maintenance(store, timedelta(hours=1)) == {"freed"}
    assert collect_tuples(store.on_disk("rows"), "value") == [(3,)]


@pytest.mark.parametrize("step", ["create_text", "release"])
def test_interrupted_maintenance_recovers_without_data_loss_or_orphan_files(
    store, rows, monkeypatch, step
):
    def raise_interrupted(*_):
        raise InterruptedError

    store.replace("rows", rows(("a", week(0), 1), ("b", week(0), 2), ("a", week(1), 3)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.folder, step, raise_interrupted)
        run_maintenance(store, keep_weeks=1)
    assert {(2,), (3,)} <= set(collect_tuples(store.read("rows"), "value"))
    run_maintenance(store, keep_weeks=1)
    assert (
        collect_tuples(store.read("rows"), "value")
        == collect_tuples(store.on_disk("rows"), "value")
        == [(2,), (3,)]
    )


def test_vacuum_preserves_active_load_and_commit_conflict_detection(store, rows):
    store.replace("rows", rows(("a", WEEK, 1)))
    with store.load() as load:
        load.append("rows", rows(("b", WEEK, 2)))
        store.vacuum(NO_GRACE)
    assert collect_tuples(store.read("rows"), "value") == [(1,), (2,)]
    with pytest.raises(FileExistsError), store.load():
        for _ in range(2):
            with store.load():
                pass
        store.vacuum(NO_GRACE)


def test_files_from_other_processes_are_reported_but_not_deleted(
    store, rows, tmp_path, monkeypatch
):
    for value in range(2):
        store.replace("rows", rows(("a", WEEK, value)))
    write_tree(
        tmp_path,
        {"store/rows/notes.txt": "mine", "store/rows/load=manual/part.parquet": ""},
    )
    monkeypatch.setattr(folders, "_made_here", set())
    sizes_before = get_file_sizes(tmp_path)
    assert run_maintenance(store) == {"releasable"}
    assert not store.folder.release() and not store.folder.release("rows")
    assert sizes_before.items() <= get_file_sizes(tmp_path).items()
    assert not any(
        "notes" in path or "manual" in path for path, *_ in store.vacuum(NO_GRACE)
    )


def test_deletes_manifests_and_reports_of_expired_runs(spark, tmp_path, rows):
    warehouse = Warehouse(spark, tmp_path)
    runs = rows(("a", week(0), 1), ("a", week(1), 1), ("a", week(2), 0)).withColumn(
        "row_count", col("value")
    )
    tables = (
        (warehouse.objects, "manifest"),
        (warehouse.metric_report, "gaps"),
        (warehouse.configs, "accepted"),
    )
    for store, table_name in tables:
        store.replace(table_name, runs.to(store.read(table_name).schema))
    main(["maintain", f"--store={tmp_path}", "--keep-weeks=1", "--grace-hours=0"])
    for store, table_name in tables:
        assert collect_tuples(store.on_disk(table_name), "week") == [
            (week(1),),
            (week(2),),
        ]


def test_raises_on_missing_warehouse_or_invalid_retention(spark, tmp_path, store):
    with pytest.raises(FileNotFoundError):
        maintain(Warehouse(spark, tmp_path / "mistyped"))
    with pytest.raises(ValueError, match="at least one week"):
        run_maintenance(store, keep_weeks=0)


def test_scratch_space_cleans_up_files_from_all_threads_on_error(spark):
    outer_df = runtime.materialize(spark.range(3))
    entries_before = list_scratch_entries(spark)
    with pytest.raises(InterruptedError), runtime.scratch_space():
        runtime.run_concurrently(
            spark,
            lambda: runtime.materialize(outer_df),
            lambda: runtime.checkpoint(outer_df).count(),
        )
        assert list_scratch_entries(spark) - entries_before
        raise InterruptedError
    assert list_scratch_entries(spark) <= entries_before
    assert outer_df.count() == 3
