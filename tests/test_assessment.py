"""End-to-end tests for the weekly assessment using files on disk. All instances, values and SQL are synthetic."""

from __future__ import annotations

import logging
from pathlib import Path

import pytest

from fleetvitals.__main__ import main
from fleetvitals.plans import ingest
from fleetvitals.plans.assessment import run_assessment
from fleetvitals.plans.options import Options
from fleetvitals.plans.warehouse import Warehouse
from fleetvitals.runtime import run_concurrently
from tests.support import WEEK, records, collect_tuples, week, write_tree

FILES = {
    "calendars/support_calendar_minor_mysql_rds.csv": "engine_version,end_of_standard_support_date\n8.0.35,2025-09-11",
    "in/shop/run.yaml": f"week: {WEEK}\nengine: mysql_community\n",
    f"in/shop/layer0/inputs/{WEEK}/layer0_inventory.csv": "secao,campo,primary\n,Engine version,8.0.35\n,RAM (GiB),16",
    f"in/shop/layerA/inputs/{WEEK}/CPUUtilization.csv": "2025/09/01 00:00:00,95\n2025/09/01 00:05:00,80\n",
    f"in/shop/layerA/inputs/{WEEK}/FreeableMemory.csv": "2025/09/01 00:00:00,1000\n",
    f"in/shop/layerA/inputs/{WEEK}/SwapUsage.csv": "2025/09/01 00:00:00,1\n",
    f"in/shop/layerB/inputs/{WEEK}/top_indexes_tables.tsv": "shop\torders\t25\ta,b\tsurplus\nshop\n",
    f"in/shop/layerB/inputs/{WEEK}/db_sizes.tsv": "",
    f"in/shop/layerB/inputs/{WEEK}/notes.tsv": "x\ty\n",
    f"in/shop/layerC/inputs/{WEEK}/top_sql_calls.csv": "stmt,calls\nCOMMIT,7\n",
    "in/broken/run.yaml": f"week: {week(1)}\n",
    f"in/broken/layer0/inputs/{week(1)}/layer0_inventory.csv": 'secao,campo,primary\n"',
    f"in/broken/layerA/inputs/{week(1)}/ReadIOPS.csv": "",
    f"in/broken/layerC/inputs/{week(1)}/errors.csv": "code,count\n1,2\n",
    "in/manual/run.yaml": f"week: {WEEK}\n",
    f"in/manual/layerA/collected/{WEEK}/cloudwatch_wide.csv": "ts,DatabaseConnections\n2025-09-01 00:00:00,2500\n",
    "in/twin/run.yaml": f"week: {WEEK}\n",
    "in/twin-copy/run.yaml": f"week: {WEEK}\ninstance: twin\n",
    f"in/twin/layerA/inputs/{WEEK}/CPUUtilization.csv": "2025/09/01 00:00:00,95\n",
    "in/undated/run.yaml": "engine: aurora\n",
}
BROKEN_RUN_ROW = ("broken", week(1), False, 0, 0, 0, None, None, "")
SHOP_RUN_ROW = (
    "shop",
    WEEK,
    True,
    3,
    3,
    1,
    "rds_mysql_community",
    "CRITICAL",
    "cpu_high,cpu_spike,many_indexes,memory_low",
)


def assess(spark, folder: Path, **kwargs) -> list[tuple]:
    return collect_tuples(
        run_assessment(
            spark, f"{folder}/in", f"{folder}/calendars", f"{folder}/out", **kwargs
        )
    )


def collect_all_tables(warehouse: Warehouse) -> dict:
    collectors = {
        (folder, name): store.read(name).toArrow
        for folder, store in warehouse.stores().items()
        for name in store.schemas
    }
    return dict(
        zip(
            collectors,
            map(records, run_concurrently(warehouse.spark, *collectors.values())),
        )
    )


@pytest.fixture
def folder(tmp_path) -> Path:
    return Path(write_tree(tmp_path, FILES))


@pytest.fixture(scope="module")
def assessed(spark, tmp_path_factory) -> Warehouse:
    folder = Path(write_tree(tmp_path_factory.mktemp("fleet"), FILES))
    assert assess(spark, folder) == [BROKEN_RUN_ROW, SHOP_RUN_ROW]
    return Warehouse(spark, folder / "out")


def test_rejected_configs_and_files_are_recorded_with_reasons(assessed):
    assert collect_tuples(
        assessed.configs.read("rejected"), "config_path", "status"
    ) == [
        ("twin-copy/run.yaml", "duplicate"),
        ("twin/run.yaml", "duplicate"),
        ("undated/run.yaml", "no_week"),
    ]
    assert {
        Path(path).name: reason
        for path, reason in collect_tuples(assessed.rejected_files(), "path", "reason")
    } == {
        "layer0_inventory.csv": "unreadable",
        "ReadIOPS.csv": "no_datapoints",
        "SwapUsage.csv": "metric_not_allowed",
        "errors.csv": "unrecognized",
    }
    deliveries = assessed.metrics.read("deliveries")
    assert collect_tuples(deliveries, "instance", "no_datapoints") == [
        ("broken", True),
        ("shop", False),
    ]


def test_every_step_of_every_run_is_logged(assessed):
    steps = collect_tuples(
        assessed.assessments.read("steps"), "instance", "step", "outcome"
    )
    assert [outcome for instance, _, outcome in steps if instance == "shop"] == [
        "done"
    ] * 9
    broken_outcomes = {
        step: outcome for instance, step, outcome in steps if instance == "broken"
    }
    assert (
        broken_outcomes["ingest_objects"]
        == broken_outcomes["report_metrics"]
        == "skipped"
    )
    assert broken_outcomes["ingest_inventory"] == "no_usable_data"


def test_object_tables_pad_short_rows_and_preserve_extra_data(assessed):
    conformed = assessed.objects.read("top_indexes_by_tables")
    assert collect_tuples(conformed, "line_no", "index_count", "surplus") == [
        (1, "25", ["surplus"]),
        (2, None, []),
    ]
    assert collect_tuples(
        assessed.objects.read("extra_tables"), "column_name", "value"
    ) == [("col1", "x"), ("col2", "y")]
    listing = assessed.object_report.read("top_indexes_by_tables")
    assert collect_tuples(listing, "list_no", "index_count") == [(1, 25), (2, None)]
    assert collect_tuples(assessed.objects.read("top_tables"), "total_mb") == []


def test_assessment_is_idempotent(spark, folder, assessed):
    assert assess(spark, folder) == assess(spark, folder)
    assert collect_all_tables(Warehouse(spark, folder / "out")) == collect_all_tables(
        assessed
    )


def test_reassessing_one_week_overwrites_only_its_runs(spark, folder):
    assess(spark, folder)
    updated_files = {
        f"in/shop/layerA/inputs/{WEEK}/CPUUtilization.csv": "2025/09/01 00:00:00,5",
        "in/undated/run.yaml": f"week: {WEEK}",
    }
    write_tree(folder, updated_files)
    low_cpu_row = (*SHOP_RUN_ROW[:3], 2, *SHOP_RUN_ROW[4:-1], "many_indexes,memory_low")
    assert assess(spark, folder, week=WEEK) == [low_cpu_row]
    warehouse = Warehouse(spark, folder / "out")
    assert collect_tuples(warehouse.assessments.read("results")) == [
        BROKEN_RUN_ROW,
        low_cpu_row,
    ]
    assert collect_tuples(warehouse.metric_report.read("findings"), "rule_id") == [
        ("memory_low",)
    ]
    assert set(collect_tuples(warehouse.configs.read("rejected"), "instance")) == {
        ("twin",)
    }


def test_strict_mode_fails_only_after_results_are_written(spark, folder):
    with pytest.raises(ingest.MissingMetricsError, match="CPUUtilization of broken"):
        assess(spark, folder, options=Options(strict=True))
    assert collect_tuples(
        Warehouse(spark, folder / "out").assessments.read("results")
    ) == [BROKEN_RUN_ROW, SHOP_RUN_ROW]


def test_standing_configs_apply_to_any_week(spark, folder):
    write_tree(
        folder, {f"in/undated/layerC/inputs/{week(5)}/top_sql_lock.csv": "stmt\nCOMMIT"}
    )
    results = assess(
        spark, folder, week=week(5), options=Options(standing_configs=True)
    )
    assert results == [("undated", week(5), False, 0, 0, 1, None, None, "")]


def test_missing_landing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        assess(spark, tmp_path)


def test_command_line(spark, folder, capsys):
    path_args = [
        f"--inputs={folder}/in",
        f"--calendars={folder}/calendars",
        f"--output={folder}/out",
        f"--pages={folder}/pages",
    ]
    main(
        [
            "assess",
            *path_args,
            f"--week={WEEK}",
            "--wide-sheets",
            "--format=csv",
            "--as-of=2025-01-01",
        ]
    )
    assert "connections_high" in capsys.readouterr().out
    results = Warehouse(spark, folder / "out", "csv").assessments.read("results")
    assert collect_tuples(results, "instance", "lifecycle_level", "findings") == [
        ("manual", None, "connections_high"),
        ("shop", "OK", SHOP_RUN_ROW[-1]),
    ]
    assert (
        "Connections reached 2500"
        in (folder / f"pages/manual/{WEEK}/metrics.html").read_text()
    )


def test_written_files_match_declared_schemas(spark, assessed):
    for store in assessed.stores().values():
        for entry in store.last_commit().pieces:
            written_df = spark.read.parquet(f"{store.folder.uri}/{entry.path}")
            assert (
                written_df.dtypes == store.read(entry.table).drop("week").dtypes
            ), entry
