"""Tests for templated input paths and per-config support calendars, using synthetic files on disk."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql.functions import col, substring_index

from fleetvitals.__main__ import main
from fleetvitals.plans.assessment import summarize_config_results, find_ignored_files
from fleetvitals.plans.warehouse import Warehouse
from fleetvitals.sources import configs
from fleetvitals.sources.landing import LandingTable, Layout
from tests.support import WEEK, list_scratch_entries, table, collect_tuples, write_tree

MINOR = "support_calendar_minor_mysql_rds.csv"
MAJOR = "support_calendar_major_mysql_rds.csv"


@pytest.mark.parametrize(
    ("template", "folder"),
    [
        ("m/${week}/{instance}/", f"m/{WEEK}/$week{{instance}}"),
        ("$instance-$week.${instance}", f"$week{{instance}}-{WEEK}.$week{{instance}}"),
        ("$1/{other}", "$1/{other}"),
    ],
)
def test_substitutes_whole_placeholders_in_single_pass(spark, template, folder):
    run_config = table(spark, "run_configs", [{"instance": "$week{instance}"}])
    assert (
        run_config.select(configs.render_path_template(template)).first()[0] == folder
    )


def test_each_run_uses_path_templates_and_configured_calendars(spark, tmp_path, caplog):
    support_dirs = {
        "plain": "",
        "team": "teams/a/",
        "bare": "teams/empty",
        "lost": "teams/none",
        "file": f"teams/a/{MINOR}",
    }
    files = {
        f"fleet/{MINOR}": "engine_version,end_of_standard_support_date\n8.0.35,2026-09-01",
        f"fleet/{MAJOR}": "mysql_major_version,rds_end_of_standard_support_date\nMySQL 8.0,2025-09-03",
        f"in/teams/a/{MINOR}": "end_of_standard_support_date,engine_version\n2025-09-11,8.0.35",
        f"in/metrics/{WEEK}/team/CPUUtilization.csv": "2025/09/01 00:00:00,75",
        f"in/metrics/{WEEK}/team/old/CPUUtilization.csv": "2025/09/01 00:00:00,99",
        f"in/team/layerA/inputs/{WEEK}/CPUUtilization.csv": "2025/09/01 00:00:00,99",
        f"in/objects/plain/{WEEK}/db_sizes.tsv": "shop\t1\t1",
    }
    for instance, support_dir in support_dirs.items():
        files[f"in/{instance}/run.yaml"] = (
            f"week: {WEEK}\nshared:\n  support_dir: {support_dir}\n"
        )
        files[f"in/{instance}/layer0/inputs/{WEEK}/layer0_inventory.csv"] = (
            "secao,campo,primary\n,Engine version,8.0.35"
        )
    root = write_tree(tmp_path, files)
    (tmp_path / "in/teams/empty").mkdir()
    layout = Layout(
        metrics_dir="metrics/${week}/{instance}",
        objects_dir="objects/${instance}/$week",
    )
    options = [
        f"--metrics-dir={layout.metrics_dir}",
        f"--objects-dir={layout.objects_dir}",
    ]

    entries_before = list_scratch_entries(spark)
    with caplog.at_level(logging.WARNING, "fleetvitals"):
        main(
            [
                "assess",
                f"--inputs={root}/in",
                f"--calendars={root}/fleet",
                f"--output={root}/out",
                *options,
            ]
        )
    assert list_scratch_entries(spark) <= entries_before

    warehouse = Warehouse(spark, f"{root}/out")
    rds = "rds_mysql_community"
    assert collect_tuples(summarize_config_results(warehouse).drop("week")) == [
        ("bare", "teams/empty", "ok", True, 0, 0, 0, rds, None, None, "OK", ""),
        ("file", support_dirs["file"], "no_calendars", *[None] * 9),
        ("lost", "teams/none", "no_calendars", *[None] * 9),
        ("plain", None, "ok", True, 0, 1, 0, rds, 365, 2, "OK", ""),
        ("team", "teams/a", "ok", True, 1, 0, 0, rds, 10, None, "CRITICAL", "cpu_high"),
    ]
    assert collect_tuples(
        warehouse.collected.read("dead_ends").filter("instance != 'bare'"),
        "setting",
        "location",
    ) == [
        ("metrics_dir", f"metrics/{WEEK}/plain"),
        ("objects_dir", f"objects/team/{WEEK}"),
    ]
    assert f"lead nowhere: metrics/{WEEK}/bare" in caplog.text
    ignored_files = find_ignored_files(spark, f"{root}/in", layout).select(
        substring_index("path", "/", 1), "reason"
    )
    assert dict(collect_tuples(ignored_files)) == {
        "file": "no_calendars",
        "lost": "no_calendars",
        "metrics": "stray",
        "team": "overridden",
    }


def test_landing_table_infers_folders_from_files_at_any_depth(spark):
    files = table(
        spark,
        "input_files",
        [{"path": path, "content": ""} for path in ("a/b/c/notes.txt", "ab/x")],
    )
    support_dirs = ["a", "a/b", "a/b/c", "a/b/c/notes.txt", "b", "a/"]
    run_configs = table(
        spark,
        "run_configs",
        [{"config_path": "x/run.yaml", "instance": name} for name in support_dirs],
    )
    validated_configs = configs.validate_configs(
        run_configs.withColumn("support_dir", col("instance"))
    )
    config_statuses, calendar_records = LandingTable(files).own_calendars(
        validated_configs
    )
    assert collect_tuples(
        config_statuses.filter("status = 'no_calendars'"), "instance"
    ) == [("a/b/c/notes.txt",), ("b",)]
    assert calendar_records.isEmpty()
