"""Tests for corrections, resumed runs and report rebuilds. All instances, values and corrupt files are synthetic."""

from __future__ import annotations

import logging
import os
from pathlib import Path

import pytest

from fleetvitals.__main__ import main
from fleetvitals.plans import ingest
from fleetvitals.plans.assessment import find_ignored_files, rebuild_reports
from fleetvitals.plans.collection import CollectionJob
from fleetvitals.plans.warehouse import Warehouse
from fleetvitals.runtime import run_concurrently
from fleetvitals.sources import calendars, configs
from fleetvitals.sources.landing import LandingFolder, LandingTable
from tests.support import WEEK, timestamp_at, table, collect_tuples, week, write_tree
from tests.test_assessment import (
    BROKEN_RUN_ROW,
    FILES,
    SHOP_RUN_ROW,
    assess,
    collect_all_tables,
)


def filter_by_instance(tables: dict, instance: str, stores: str = "") -> dict:
    selected_keys = (key for key in tables if key[0] in stores.split() or not stores)
    return {
        key: [row for row in tables[key] if row["instance"] == instance]
        for key in selected_keys
    }


def test_corrects_single_instance_and_rebuilds_reports_for_any_stored_week(
    spark, tmp_path
):
    assess(spark, Path(write_tree(tmp_path, FILES)))
    warehouse = Warehouse(spark, tmp_path / "out")
    before = collect_all_tables(warehouse)

    # The new landing folder has a corrected sheet and an empty export for "shop", and valid files for "broken".
    corrections = {
        "shop/run.yaml": FILES["in/shop/run.yaml"],
        f"shop/layer0/inputs/{WEEK}/layer0_inventory.csv": "secao,campo,primary\n,Engine version,8.0.99",
        f"shop/layerC/inputs/{WEEK}/top_sql_calls.csv": "",
        "broken/run.yaml": FILES["in/broken/run.yaml"],
        f"broken/layerB/inputs/{week(1)}/db_sizes.tsv": "db\t1\t1",
    }
    input_args = [
        f"--inputs={write_tree(tmp_path / 'new', corrections)}",
        f"--calendars={tmp_path}/calendars",
    ]
    main(["assess", *input_args, f"--output={tmp_path}/out", "--instance=shop"])
    after = collect_all_tables(warehouse)
    corrected = (*SHOP_RUN_ROW[:7], "OK", "cpu_high,cpu_spike,many_indexes,ram_unknown")
    assert collect_tuples(warehouse.assessments.read("results")) == [
        BROKEN_RUN_ROW,
        corrected,
    ]
    for instance in ("broken", "twin", "undated"):
        assert filter_by_instance(after, instance) == filter_by_instance(
            before, instance
        )
    assert filter_by_instance(
        after, "shop", "objects slowlog_report"
    ) == filter_by_instance(before, "shop", "objects slowlog_report")
    assert after["metrics", "samples"] == before["metrics", "samples"]
    assert [
        row["reason"]
        for row in filter_by_instance(after, "shop")["slowlog", "rejected"]
    ] == ["empty_or_unreadable"]
    step_outcomes = dict(
        collect_tuples(warehouse.assessments.read_last_load("steps"), "step", "outcome")
    )
    assert (step_outcomes["ingest_inventory"], step_outcomes["ingest_slowlog"]) == (
        "done",
        "kept",
    )

    source_stores = (
        warehouse.collected,
        warehouse.inventory,
        warehouse.metrics,
        warehouse.objects,
        warehouse.slowlog,
    )
    commits = [store.last_commit() for store in source_stores]
    main(
        [
            "report",
            f"--store={tmp_path}/out",
            f"--week={week(1)}",
            f"--pages={tmp_path}/pages",
        ]
    )
    assert [path.name for path in (tmp_path / "pages").iterdir()] == ["broken"]
    main(["report", f"--store={tmp_path}/out", "--instance=shop", "--preview-chars=3"])
    assert collect_tuples(warehouse.slowlog_report.read("listings"), "preview") == [
        ("COM …",)
    ]
    assert collect_tuples(warehouse.assessments.read("results")) == [
        BROKEN_RUN_ROW,
        corrected,
    ]
    assert [store.last_commit() for store in source_stores] == commits


def test_rebuild_reports_raises_for_missing_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        rebuild_reports(Warehouse(spark, tmp_path))


def test_every_layer_rejects_unreadable_files_and_preserves_existing_rows(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "out")
    root = tmp_path / "in"
    calendar = calendars.unify_calendars(table(spark, "support_calendars", []))
    shop_files = {
        path.removeprefix("in/shop/"): text
        for path, text in FILES.items()
        if path.startswith("in/shop/layer")
    }
    unreadable_paths = [
        path
        for path in shop_files
        if Path(path).stem
        in ("layer0_inventory", "CPUUtilization", "notes", "top_sql_calls")
    ]

    def run_ingestion(instances: list[str], paths_to_delete: list[str]) -> dict:
        config_rows = [
            {"config_path": f"{name}/run.yaml", "instance": name} for name in instances
        ]
        runs = configs.get_accepted_runs(table(spark, "run_configs", config_rows))
        write_tree(
            root,
            {
                f"{name}/{path}": text
                for name in instances
                for path, text in shop_files.items()
            },
        )
        inputs = LandingFolder(root).inputs(runs)
        for path in (
            root / name / path for name in instances for path in paths_to_delete
        ):
            path.unlink()
        run_concurrently(
            spark,
            lambda: ingest.ingest_inventory(
                warehouse.inventory, inputs, runs, calendar
            ),
            lambda: ingest.ingest_metrics(warehouse.metrics, inputs, runs),
            lambda: ingest.ingest_objects(warehouse.objects, inputs, runs),
            lambda: ingest.ingest_slowlog(warehouse.slowlog, inputs, runs),
        )
        return {
            key: rows
            for key, rows in collect_all_tables(warehouse).items()
            if key[1] != "rejected"
        }

    before = run_ingestion(["shop"], [])
    after = run_ingestion(["shop", "new"], unreadable_paths)
    assert filter_by_instance(after, "shop") == before
    rejected_paths = collect_tuples(
        warehouse.rejected_files().filter("reason = 'unreadable'"), "path"
    )
    assert rejected_paths == sorted(
        (f"{name}/{path}",) for name in ("shop", "new") for path in unreadable_paths
    )
    assert [
        row["metric"] for row in filter_by_instance(after, "new")["metrics", "samples"]
    ] == ["FreeableMemory"]


def test_fingerprint_detects_modified_file_with_unchanged_mtime(spark, tmp_path):
    path = f"db/layerA/inputs/{WEEK}/CPUUtilization.csv"
    line_prefix = "2025/09/01 00:00:00,"

    def make_landing_table(text: str) -> LandingTable:
        return LandingTable(
            table(
                spark,
                "input_files",
                [{"path": path, "modified_at": timestamp_at(), "content": text}],
            )
        )

    def make_landing_folder(text: str) -> LandingFolder:
        root = write_tree(tmp_path / "in", {path: text})
        os.utime(f"{root}/{path}", (1e9, 1e9))
        return LandingFolder(root)

    def compute_fingerprint(landing) -> str:
        configs_df = table(spark, "run_configs", [{"config_path": "db/run.yaml"}])
        calendars_df = table(spark, "support_calendars", [])
        return CollectionJob(
            Warehouse(spark, tmp_path / "out"), configs_df, landing, calendars_df
        ).fingerprint()

    for make_landing, new_value in (
        (make_landing_table, "59"),
        (make_landing_folder, "5"),
    ):
        original, repeated, corrected = (
            compute_fingerprint(make_landing(line_prefix + value))
            for value in ("95", "95", new_value)
        )
        assert original == repeated != corrected


def test_resolves_configured_paths_defaults_and_overrides_on_disk(
    spark, tmp_path, caplog
):
    sample = "2025/09/01 00:00:00,5"
    sheet = "ts,CPUUtilization\n2025-09-01T00:00:00Z,95\n"
    files = {
        "shared/one #1.csv": "secao,campo,primary\n,vCPU,2",
        "shared/sheet.csv": sheet,
        f"shared/a/{WEEK}/top_sql_calls.csv": "stmt,calls\nCOMMIT,7\n",
        "a/run.yaml": f"""
            week: {WEEK}
            layer0: {{inventory_csv: "shared/one #1.csv"}}
            layerA: {{cloudwatch_wide: shared/sheet.csv}}
            layerC: {{dir: shared/$instance/$week/, colour: red}}
        """,
        f"a/layerA/inputs/{WEEK}/CPUUtilization.csv": sample,
        "b/run.yaml": f"week: {WEEK}\nlayer0:\n  inventory_csv: shared/none.csv\n",
        f"b/layerA/inputs/{WEEK}/ACUUtilization.csv": sample,
        f"b/layerA/collected/{WEEK}/cloudwatch_wide.csv": sheet,
        f"b/layerA/inputs/{week(1)}/ReadIOPS.csv": sample,
        "c/run.yaml": f"week: {WEEK}\nlayerC:\n  dir: ../elsewhere\n",
        "notes.txt": "",
    }
    root = write_tree(tmp_path / "in", files)
    options = ["--tz-offset-hours=2", "--engine=aurora_serverless_v2"]
    with caplog.at_level(logging.WARNING, "fleetvitals"):
        main(
            [
                "assess",
                f"--inputs={root}",
                f"--calendars={root}",
                f"--output={tmp_path}/out",
                *options,
            ]
        )
    warehouse = Warehouse(spark, tmp_path / "out")
    assert collect_tuples(warehouse.assessments.read("results")) == [
        ("a", WEEK, True, 1, 0, 1, "rds_mysql_community", "OK", "cpu_high,cpu_spike"),
        ("b", WEEK, False, 1, 0, 0, None, None, ""),
    ]
    assert collect_tuples(warehouse.metrics.read("samples"), "metric", "ts") == [
        ("ACUUtilization", timestamp_at(-7200))
    ]
    assert collect_tuples(warehouse.configs.read("rejected"), "instance", "status") == [
        ("c", "outside_root")
    ]
    assert collect_tuples(warehouse.collected.read("dead_ends")) == [
        ("b", WEEK, "inventory_csv", "shared/none.csv")
    ]
    assert warehouse.collected.read("files").count() == 4
    assert "ignored config keys: layerC.colour" in caplog.text
    assert "lead nowhere: shared/none.csv" in caplog.text
    assert dict(collect_tuples(find_ignored_files(spark, root), "path", "reason")) == {
        f"a/layerA/inputs/{WEEK}/CPUUtilization.csv": "overridden",
        f"b/layerA/collected/{WEEK}/cloudwatch_wide.csv": "unread_sheet",
        f"b/layerA/inputs/{week(1)}/ReadIOPS.csv": "no_config",
        "notes.txt": "stray",
    }
