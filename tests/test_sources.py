"""Tests for reading directory trees on disk and parsing their file formats. All malformed files are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, spark_partition_id

from fleetvitals.sources import (
    calendars,
    configs,
    delimited,
    inventory_sheets,
    metric_exports,
    object_files,
    slowlog_exports,
    tables,
    task_io,
    trees,
)
from fleetvitals.sources.landing import LandingFolder, LandingTable
from tests.support import (
    WEEK,
    assert_tables_equal,
    timestamp_at,
    records,
    table,
    collect_tuples,
    write_tree,
)


@pytest.fixture
def run(spark):
    return configs.get_accepted_runs(
        table(spark, "run_configs", [{"config_path": "db/run.yaml"}])
    )


@pytest.fixture
def landed(spark, run):
    """Return a factory that builds one run's inputs DataFrame from the given files."""

    def make_inputs(layer: str, files: dict[str, str]):
        rows = [
            {"path": f"db/layer{layer}/inputs/{WEEK}/{name}", "content": text}
            for name, text in files.items()
        ]
        return LandingTable(table(spark, "input_files", rows)).inputs(run)

    return make_inputs


def test_landing_folder_and_landing_table_return_same_files(
    spark, tmp_path, messy_tables, messy_dir
):
    landing_folder = LandingFolder(
        write_tree(
            tmp_path / "a [b]",
            {row["path"]: row["content"] for row in messy_tables["input_files"]},
        )
    )
    landing_table = LandingTable(tables.read_table(spark, messy_dir, "input_files"))
    runs_df = configs.get_accepted_runs(
        tables.read_table(spark, messy_dir, "run_configs")
    )
    columns = [
        "path",
        "instance",
        "week",
        "layer",
        "file_name",
        "size_bytes",
        "content",
    ]
    assert_tables_equal(
        landing_folder.inputs(runs_df).select(columns),
        landing_table.inputs(runs_df).select(columns),
    )
    assert_tables_equal(
        landing_folder.wide_sheets(runs_df).select(columns),
        landing_table.wide_sheets(runs_df).select(columns),
    )
    assert not landing_folder.inputs(runs_df).filter("size_bytes = 0").isEmpty()


def test_tolerates_invalid_utf8_and_misplaced_paths(tmp_path, run):
    files = {
        f"db/layerA/inputs/{WEEK}/a.csv": b"caf\xe9",
        f"db/layerB/inputs/{WEEK}": "",
        f"db/layerC/inputs/{WEEK}/b.csv/c": "",
    }
    assert collect_tuples(
        LandingFolder(write_tree(tmp_path, files)).inputs(run), "content"
    ) == [("caf�",)]


def test_metric_export_outside_allowlist_is_never_opened(tmp_path, run):
    input_dir = f"db/layerA/inputs/{WEEK}"
    write_tree(
        tmp_path,
        {
            f"{input_dir}/ReadIOPS.csv": "2025/09/01 00:00:00,1",
            f"{input_dir}/SwapUsage.csv": "",
        },
    )
    exports_df = metric_exports.classify_exports(LandingFolder(tmp_path).inputs(run))
    # Replace the file with a directory after listing, so that any attempt to read it fails.
    (tmp_path / input_dir / "SwapUsage.csv").unlink()
    (tmp_path / input_dir / "SwapUsage.csv").mkdir()
    manifest_df = metric_exports.build_export_manifest(
        exports_df, metric_exports.parse_datapoints(exports_df)
    )
    assert collect_tuples(manifest_df, "metric", "datapoints") == [
        ("ReadIOPS", 1),
        ("SwapUsage", None),
    ]


def test_large_files_are_read_in_full_across_multiple_batches(
    tmp_path, run, monkeypatch
):
    monkeypatch.setattr(task_io, "_BATCH_CHARACTERS", 10)
    files = {f"db/layerA/inputs/{WEEK}/{i:02}.csv": "é" * 1000 * i for i in range(60)}
    assert collect_tuples(
        LandingFolder(write_tree(tmp_path, files)).inputs(run), "path", "content"
    ) == list(files.items())


@pytest.mark.parametrize(
    "name",
    ["../outside", "a\x00b", "é" * 200],
    ids=["outside", "null character", "too long"],
)
def test_invalid_instance_name_matches_no_files(tmp_path, run, name):
    write_tree(
        tmp_path, {"root/notes.txt": "", f"outside/layerA/inputs/{WEEK}/a.csv": "x"}
    )
    assert (
        LandingFolder(tmp_path / "root")
        .inputs(run.withColumn("instance", lit(name)))
        .isEmpty()
    )


def test_run_with_long_instance_name_is_not_dropped(tmp_path, run):
    name = "/".join(["é" * 100] * 3)
    landing = LandingFolder(
        write_tree(tmp_path, {f"{name}/layerA/inputs/{WEEK}/a.csv": "x"})
    )
    assert collect_tuples(
        landing.inputs(run.withColumn("instance", lit(name))), "instance", "content"
    ) == [(name, "x")]


@pytest.mark.parametrize("piece_bytes", [7, 200])
def test_parallel_chunked_parsing_matches_whole_file_parsing(
    spark, tmp_path, run, configure, monkeypatch, piece_bytes
):
    configure(trees.CHUNK_SIZE_CONF, piece_bytes)
    monkeypatch.setattr(task_io, "_SEARCH_BYTES", 3)
    rng = Random(6)
    lines = ["Label,early", *[""] * 30, "Label,café", *[""] * 10, "Label,too late"]
    lines += [
        f"2025/09/01 00:{minute:02}:00,{minute}\té"[: rng.randrange(18, 25)]
        for minute in range(60)
    ]
    text = (
        "".join(line + rng.choice(["\n", "\r\n", "\r"]) for line in lines)
        + "2025/09/02 00:00:00,1"
    )
    files = {
        f"db/layerA/inputs/{WEEK}/ReadIOPS.csv": text,
        f"db/layerB/inputs/{WEEK}/db_sizes.tsv": text,
    }
    chunked_df = LandingFolder(write_tree(tmp_path, files)).inputs(run)
    unchunked_df = LandingTable(
        table(spark, "input_files", [{"path": path, "content": text} for path in files])
    ).inputs(run)
    assert (
        chunked_df.filter("layer = 'A'").select(spark_partition_id()).distinct().count()
        > 1
    )

    def parse_inputs(inputs_df):
        exports_df = metric_exports.classify_exports(inputs_df.filter("layer = 'A'"))
        sources_df = object_files.resolve_source_files(inputs_df.filter("layer = 'B'"))
        samples_df = metric_exports.parse_datapoints(exports_df).drop("received_at")
        records_df = object_files.parse_file_records(sources_df)
        manifest_df = metric_exports.build_export_manifest(exports_df, samples_df)
        return (
            samples_df,
            manifest_df,
            records_df,
            object_files.build_source_manifest(sources_df, records_df),
        )

    for actual_df, expected_df in zip(
        parse_inputs(chunked_df), parse_inputs(unchunked_df)
    ):
        assert_tables_equal(actual_df, expected_df)


def test_unreadable_calendar_raises_error(spark, tmp_path):
    file_name = "support_calendar_minor_mysql_rds.csv"
    records_df = calendars.read_calendar_records(
        spark, write_tree(tmp_path, {file_name: "engine_version\n8.0.35"})
    )
    (tmp_path / file_name).unlink()
    with pytest.raises(SparkRuntimeException, match="cannot be read"):
        records_df.collect()


def test_configs_are_read_from_yaml(spark, tmp_path):
    files = {
        "a/run.yaml": (
            "# note\ninstance: shop#1  # why\nengine: 'aurora # x'\nweek: \"2025-09-01\"\r\ntz_offset_hours: +1\n"
        ),
        "b/run.yml": "layerA:\n  week: 2020-01-01\ninstance: ~\nengine:   # none\n",
        "b/notes.txt": "week: 2025-09-01",
        "c/empty.yaml": "",
    }
    configs_df = configs.read_configs(spark, write_tree(tmp_path, files))
    assert collect_tuples(
        configs_df, "config_path", "instance", "week", "engine_hint", "tz_offset_hours"
    ) == [
        ("a/run.yaml", "shop#1", WEEK, "aurora # x", 1),
        ("b/run.yml", None, None, None, None),
        ("c/empty.yaml", None, None, None, None),
    ]


def test_calendars_are_read_by_column_name_and_may_be_missing(spark, tmp_path):
    text = 'note,end_of_standard_support_date,engine_version\nx,"5 May, 2026", 8.0.35\ny,2030-01-01,8.0.35\n'
    calendar_dir = write_tree(
        tmp_path, {"support_calendar_minor_mysql_rds.csv": text, "other.csv": text}
    )
    calendar_df = calendars.unify_calendars(
        calendars.read_calendar_records(spark, calendar_dir)
    )
    assert collect_tuples(calendar_df) == [
        ("mysql", "minor", "8.0.35", None, date(2026, 5, 5), None, None, None)
    ]
    assert calendars.read_calendar_records(spark, f"{calendar_dir}/nowhere").isEmpty()


def test_record_splitting_matches_python_csv_module(spark):
    rng = Random(5)
    fragments = [
        "a",
        "é ",
        ",",
        ",",
        "\n",
        "\r\n",
        ',"x,\r\n""y""",',
        ',"",',
        'b"c',
        ',"d"e,',
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    texts.append('h\n"' + 'long""\n' * 100_000 + '"' + ",c" * 100_000)
    files_df = delimited.split_files(
        spark.createDataFrame(list(enumerate(texts)), "no int, content string")
    )
    csv.field_size_limit(10**7)
    expected = []
    for file_no, text in enumerate(texts):
        header, *rows = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ] or [[]]
        expected += [
            (file_no, row_no, header, cells)
            for row_no, cells in enumerate(rows, start=1)
        ]
    assert (
        collect_tuples(
            delimited.explode_records(files_df), "no", "row_no", "header", "cells"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("content", "status"),
    [
        ("\ufeffprimary,campo,secao\r\n1,2,3", "ok"),
        ('secao,campo,primary\na,b,"c', "unreadable"),
        ("", "empty"),
        ("wrong,header\n\n", "empty"),
        ("secao;campo;primary\na;b;c", "missing_columns"),
        ("secao, campo,primary\na,b,c", "missing_columns"),
    ],
)
def test_inventory_sheet_status(landed, content, status):
    assert collect_tuples(
        inventory_sheets.open_sheets(landed("0", {"layer0_inventory.csv": content})),
        "status",
    ) == [(status,)]


def test_parses_metric_export_and_builds_manifest(landed):
    lines = [
        "Full label,AWS/RDS DBInstanceIdentifier:db-0 CPU Utilization Average 300",
        "Label,fallback",
        "2025/09/01 00:00:00,10",
        '2025-09-01 00:05:00, "15" ',
        "2025/09/01 00:10:00,3,4",
        "2025/09/31 00:15:00,5",
    ]
    file_name = (
        "CPUUtilization_(Average)-2025_09_01_00_00_00-2025_09_08_00_00_00-UTC+3.csv"
    )
    exports_df = metric_exports.classify_exports(
        landed("A", dict.fromkeys([file_name, "ACUUtilization.csv"], "\r".join(lines)))
    )
    samples_df = metric_exports.parse_datapoints(exports_df)
    assert collect_tuples(samples_df, "line_no", "ts", "value") == [
        (3, timestamp_at(10800), 10),
        (4, timestamp_at(11100), 15),
        (5, timestamp_at(11400), None),
    ]
    assert set(collect_tuples(samples_df, *metric_exports.LABEL_COLUMNS)) == {
        ("db-0", "CPU Utilization", "Average", 300)
    }
    manifest_df = metric_exports.build_export_manifest(exports_df, samples_df)
    assert collect_tuples(
        manifest_df, "metric_id", "included", "datapoints", "valued"
    ) == [
        ("ACUUtilization", False, None, None),
        ("CPUUtilization_(Average)", True, 3, 2),
    ]


def test_slowlog_export_detection_methods_can_disagree(landed):
    content = '@ptr, stmt ,calls,total_query_time_s\np1,"SELECT a,\n b",1 200,36.5\np2,COMMIT,N/A,"1,5"\n'
    exports_df = slowlog_exports.parse_export_headers(
        landed("C", {"export-1.csv": content})
    )
    assert collect_tuples(
        slowlog_exports.recognize(exports_df), "dataset", "matched_by"
    ) == [("top_sql_total_time", "header")]
    assert collect_tuples(
        slowlog_exports.recognize_by_content(exports_df), "dataset", "row_count"
    ) == [(None, 2)]
    first_row = {
        cell["column_name"]: cell["value"]
        for cell in records(
            slowlog_exports.explode_export_cells(exports_df).filter("row_no = 1")
        )
    }
    assert first_row == {
        "stmt": "SELECT a,\n b",
        "calls": "1 200",
        "total_query_time_s": "36.5",
    }
