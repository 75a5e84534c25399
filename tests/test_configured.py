"""Tests for YAML configs and config-driven jobs, using synthetic files and hand-computed expected results."""

from __future__ import annotations

from fleetvitals.queries import runs, slowlog
from tests.support import (
    WEEK,
    timestamp_at,
    records,
    collect_tuples,
    week,
    write_tables,
)


def files(contents: dict[str, str]) -> list[dict]:
    return [
        {"path": path, "modified_at": timestamp_at(), "content": text}
        for path, text in contents.items()
    ]


def test_yaml_variants_are_parsed_or_rejected_with_correct_status(spark, tmp_path):
    week_line = f"week: {WEEK}\n"
    accepted = {
        "next-line": (
            f"{week_line}engine:\n  aurora_serverless_v2\n",
            {"engine_hint": "aurora_serverless_v2"},
        ),
        "folded": (
            f"\ufeff{week_line}instance: >-\r\n  shop\r\n",
            {"instance": "shop"},
        ),
        "flow": (
            f'{{"week": "{WEEK}", tz_offset_hours: "+02"}}',
            {"tz_offset_hours": 2},
        ),
        "indented": (
            f"---\n  {week_line}  tz_offset_hours: -010\n...\n",
            {"tz_offset_hours": -10},
        ),
        "merged": (
            f"a: &a {{engine: x, week: 2000-01-01}}\nb: &b {{engine: y}}\n<<: [*a, *b]\n{week_line}",
            {"engine_hint": "x"},
        ),
        "repeated": (f"week: [never]\n{week_line}replica:\n  engine: other\n", {}),
        "unconverted": (
            f"{week_line}instance: 007\nengine: 'null'\nlayer0: text\nlayerA: ~",
            {"instance": "007", "engine_hint": "null"},
        ),
        "placed": (
            f"{week_line}layer0: {{inventory_csv: ' $week.csv '}}\n"
            "layerC:\n  dir: x/{instance}/$instance/{week}/$week//\n",
            {
                "inventory_csv": "$week.csv",
                "slowlog_dir": f"x/placed/placed/{WEEK}/{WEEK}",
            },
        ),
    }
    rejected = {
        "unreadable": [
            f"{week_line}---\n{week_line}",
            "- a",
            "text",
            f'{week_line}notes: "cut',
            f"{week_line}a:\n\tb: 1",
            "week: *none",
        ],
        "bad_value": [
            "week: 2025-02-30",
            "week: 2025-9-1",
            "engine: [a]",
            f"{week_line}instance: shop\nlayerC: {{dir: {{a: b}}}}",
        ]
        + [
            f"{week_line}tz_offset_hours: {offset}"
            for offset in ("'+02:00'", "5.5", "24")
        ],
        "no_week": ["", "# note", "week: ' '", "layerA:\n  week: 2025-09-01"],
        "duplicate": [f"{week_line}instance: twin", f"{week_line}instance: ' twin'"],
    }
    contents = {f"{name}/run.yaml": text for name, (text, _) in accepted.items()} | {
        "flow/run.yaml.bak": week_line
    }
    contents |= {
        f"{status}/{i}.yaml": text
        for status, texts in rejected.items()
        for i, text in enumerate(texts)
    }
    parsed_configs = records(
        runs.config_file_ingest(
            spark, write_tables(tmp_path, config_files=files(contents))
        )
    )
    assert len(parsed_configs) == len(contents) - 1
    for row in parsed_configs:
        name = row.pop("config_path").split("/")[0]
        expected = {
            "status": name,
            **({"instance": "twin", "week": WEEK} if name == "duplicate" else {}),
        }
        if name in accepted:
            expected = {
                "status": "accepted",
                "instance": name,
                "week": WEEK,
                **accepted[name][1],
            }
        assert {
            column: value for column, value in row.items() if value is not None
        } == expected


def test_metrics_are_read_from_first_existing_source(spark, tmp_path):
    export_path = "{}/layerA/inputs/2025-09-01/CPUUtilization.csv"
    sample = "2025/09/01 00:00:00,75"
    default_path = "{}/layerA/collected/2025-09-01/cloudwatch_wide.csv"
    sheet = "ts,DatabaseConnections\n2025-09-01 00:00:00,2000\n2025-09-01 00:00:00,1\nnever,1"
    sheet_paths = {
        "elsewhere": "s.csv",
        "usual": default_path.format("usual"),
        "nowhere": "none.csv",
        "useless": "bad.csv",
        "sheet": "",
        "bare": "",
    }
    configs = {
        f"{name}/run.yaml": f"week: {WEEK}\nlayerA: {{cloudwatch_wide: '{path}'}}"
        for name, path in sheet_paths.items()
    }
    configs[
        "nowhere/run.yaml"
    ] += "\ntz_offset_hours: 1\nlayer0: {inventory_csv: none.csv}"
    inputs = {
        export_path.format(name): sample
        for name in ("elsewhere", "usual", "nowhere", "useless")
    } | {"s.csv": sheet}
    inputs[f"nowhere/layer0/inputs/{WEEK}/layer0_inventory.csv"] = (
        "secao,campo,primary\n,vCPU,2"
    )
    extra = {
        "s.csv": "outranked",
        "bad.csv": "when\n1",
        default_path.format("usual"): sheet,
        default_path.format("sheet"): sheet,
    }
    folder = write_tables(
        tmp_path,
        config_files=files(configs),
        input_files=files(inputs),
        extra_files=files(extra),
    )
    columns = (
        "instance",
        "has_inventory",
        "metric_source",
        "datapoints",
        "first_ts",
        "findings",
    )
    assert collect_tuples(runs.configured_assessment(spark, folder), *columns) == [
        ("bare", False, None, 0, None, ""),
        ("elsewhere", False, "sheet", 2, timestamp_at(10800), "connections_high"),
        ("nowhere", False, "exports", 1, timestamp_at(-3600), "cpu_high"),
        ("sheet", False, "sheet", 2, timestamp_at(10800), "connections_high"),
        ("useless", False, "sheet", 0, None, ""),
        ("usual", False, "exports", 1, timestamp_at(0), "cpu_high"),
    ]


def test_extra_slowlog_columns_are_stored_per_record(spark, tmp_path):
    configs = {
        f"{name}/run.yaml": f"week: {WEEK}\nlayerC: {{dir: logs}}" for name in "ab"
    }
    text = '@ptr,hc_stmt,stmt,calls,rows_sent,ticket\np,other,COMMIT,1,1 200.5,007\np,,COMMIT,2,"1,5"\n'
    inputs = {
        "logs/top_sql_calls.csv": text,
        "logs/old/top_sql_calls.csv": text,
        "logs/unknown.csv": "a,b\n1,2",
    }
    cells = slowlog.slowlog_extra_columns(
        spark,
        write_tables(tmp_path, config_files=files(configs), extra_files=files(inputs)),
    )
    expected = [
        (1, "hc_stmt", "other", None),
        (1, "rows_sent", "1 200.5", 1200.5),
        (1, "ticket", "007", None),
        (2, "hc_stmt", None, None),
        (2, "rows_sent", "1,5", None),
        (2, "ticket", None, None),
    ]
    columns = ("instance", "row_no", "column_name", "value", "numeric_value")
    assert collect_tuples(cells, *columns) == [
        (name, *cell) for name in "ab" for cell in expected
    ]


def test_corrected_inventory_is_reassessed_against_stored_samples(spark, tmp_path):
    run_keys = [
        ("a", WEEK),
        ("a", week(1)),
        ("a", week(2)),
        ("b", WEEK),
        ("b", week(1)),
        ("c", WEEK),
    ]
    memory_sample = {
        "week": WEEK,
        "ts": timestamp_at(),
        "metric": "FreeableMemory",
        "value": 2**30,
    }
    inputs = {
        f"a/layer0/inputs/{WEEK}/layer0_inventory.csv": "secao,campo,primary\n,RAM (GiB),16",
        f"a/layerA/inputs/{WEEK}/ReadIOPS.csv": "",
        f"a/layerB/inputs/{week(1)}/db_sizes.tsv": "x\ny",
        f"a/layerB/inputs/{week(2)}/db_sizes.tsv": " ",
        f"b/layerB/inputs/{week(1)}/db_sizes.tsv": "x",
    }
    folder = write_tables(
        tmp_path,
        run_configs=[
            {"config_path": f"{name}/{label}.yaml", "week": label}
            for name, label in run_keys
        ],
        input_files=files(inputs),
        inventory_rows=[
            {
                "instance": name,
                "week": WEEK,
                "row_no": 1,
                "campo": "RAM (GiB)",
                "primary_value": "2",
            }
            for name in "ab"
        ],
        metric_samples=[
            {"instance": "a", **memory_sample},
            {"instance": "a", **memory_sample, "metric": "Swap"},
            {"instance": "b", **memory_sample},
        ],
        object_lines=[
            {
                "instance": "c",
                "week": WEEK,
                "file_name": "db_sizes.tsv",
                "line_no": 1,
                "line": " ",
            }
        ],
        slowlog_summaries=[
            {
                "instance": "a",
                "week": WEEK,
                "dataset": "mine",
                "source_file": "x.csv",
                "row_no": 1,
            }
        ],
    )
    assert collect_tuples(runs.instance_reassessment(spark, folder)) == [
        ("a", WEEK, "0", True, 2, 0, 1, "rds_mysql_community", "OK", "memory_low"),
        ("a", week(1), "B", False, 0, 2, 0, None, None, ""),
        ("b", WEEK, "", True, 1, 0, 0, "rds_mysql_community", "OK", ""),
        ("c", WEEK, "", False, 0, 0, 0, None, None, ""),
    ]
