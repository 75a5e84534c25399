"""Tests that parsing large CSV files in parallel chunks matches whole-file parsing. Malformed files are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    posexplode,
    spark_partition_id,
)

from fleetvitals.functions.text import lines
from fleetvitals.plans import ingest
from fleetvitals.plans.warehouse import Warehouse
from fleetvitals.runtime import run_concurrently, materialize
from fleetvitals.sources import configs, delimited, pieces, task_io, trees
from fleetvitals.sources.landing import LandingFolder, LandingTable
from tests.support import (
    WEEK,
    assert_tables_equal,
    timestamp_at,
    shuffled_bytes,
    table,
    collect_tuples,
    write_tree,
)

_TEXT_FRAGMENTS = [
    "a",
    "é ",
    ",",
    "\t",
    "\n",
    "\r\n",
    "\r",
    '"',
    '""',
    ',"x,\r\n""y""\n",',
    '\n"two\nlines"',
    '\t"t\nt"',
    'b"c',
]


def read_all(spark, root: str, split_mode: str | None):
    return trees.with_content(trees.list_root(spark, root), root, lit(split_mode))


@pytest.mark.parametrize(
    ("cut", "piece_bytes"), [(pieces.RECORDS, 3), (pieces.RECORDS_OR_TABS, 16)]
)
def test_chunking_random_files_preserves_records(
    spark, tmp_path, configure, cut, piece_bytes
):
    configure(trees.CHUNK_SIZE_CONF, piece_bytes)
    rng = Random(piece_bytes)
    texts = (
        "\ufeff" * (i % 7 == 0)
        + "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(40)))
        for i in range(500)
    )
    root = write_tree(
        tmp_path,
        {
            f"{i}.csv": text.encode().replace(b"a", b"\xff")
            for i, text in enumerate(texts)
        },
    )
    chunked, unchunked = (
        materialize(
            delimited.split_files(
                read_all(spark, root, split_mode),
                detect_tabs=cut == pieces.RECORDS_OR_TABS,
            )
        )
        for split_mode in (cut, None)
    )
    assert chunked.count() > 2 * unchunked.count()
    metadata_cols = ("path", "header", "delimiter", "record_count", "cut_off")
    record_cols = ("path", "row_no", "cells")
    for metadata in (
        chunked.select(*metadata_cols).distinct(),
        delimited.one_row_per_file(chunked),
    ):
        assert collect_tuples(metadata, *metadata_cols) == collect_tuples(
            unchunked, *metadata_cols
        )
    assert collect_tuples(
        delimited.explode_records(chunked), *record_cols
    ) == collect_tuples(delimited.explode_records(unchunked), *record_cols)


def test_file_exceeding_string_limit_is_parsed_by_multiple_tasks(
    spark, tmp_path, configure, monkeypatch
):
    configure(trees.CHUNK_SIZE_CONF, 500)
    monkeypatch.setattr(task_io, "_MAX_TEXT_BYTES", 1000)
    root = write_tree(
        tmp_path,
        {
            "big.csv": "no,text\n"
            + "".join(f'{i},"a\n{i},""b"""\n' for i in range(1, 2001))
        },
    )
    assert collect_tuples(read_all(spark, root, None), "content") == [(None,)]
    records_df = delimited.explode_records(
        delimited.split_files(read_all(spark, root, pieces.RECORDS))
    )
    actual = collect_tuples(records_df.select("row_no", "cells", spark_partition_id()))
    assert [row[:2] for row in actual] == [
        (i, [str(i), f'a\n{i},"b"']) for i in range(1, 2001)
    ]
    assert len({partition_id for *_, partition_id in actual}) > 1


def test_file_deleted_after_chunking_raises_instead_of_partial_read(
    spark, tmp_path, configure
):
    configure(trees.CHUNK_SIZE_CONF, 4)
    files = read_all(
        spark, write_tree(tmp_path, {"big.csv": "a\n1\n2\n3\n4\n"}), pieces.RECORDS
    )
    (tmp_path / "big.csv").unlink()
    with pytest.raises(SparkRuntimeException, match="cannot be read"):
        files.collect()


def test_chunked_ingest_matches_unchunked_for_inventory_wide_and_slowlog_csv(
    spark, tmp_path, configure
):
    configure(trees.CHUNK_SIZE_CONF, 40)
    export_template = "".join(
        f'"SELECT {i},\n ""x"""\t{i}\t1.5\t{{0}}\n' for i in range(12)
    )
    files = {
        f"db/layer0/inputs/{WEEK}/layer0_inventory.csv": "secao,campo,primary\n"
        + 'Notes,Text,"one\ntwo"\n' * 9,
        f"db/layerA/collected/{WEEK}/cloudwatch_wide.csv": "ts,ReadIOPS,x\n"
        + '2025-09-01 00:00:00,7,"\n"\n' * 9,
        f"db/layerC/inputs/{WEEK}/named.csv": "stmt\tcalls\tx\tdataset\n"
        + export_template.format("")
        + export_template.format("mine"),
        f"db/layerC/inputs/{WEEK}/mixed.csv": "stmt\tcalls\tx\tdataset\n"
        + export_template.format("a")
        + export_template.format("b"),
        f"db/layerC/inputs/{WEEK}/cut.csv": "stmt\tcalls\tx\tdataset\n"
        + export_template.format("mine")
        + '"',
    }
    runs = configs.get_accepted_runs(
        table(spark, "run_configs", [{"config_path": "db/run.yaml"}])
    )
    files_df = table(
        spark,
        "input_files",
        [{"path": path, "content": text} for path, text in files.items()],
    )

    def ingest_and_read(warehouse_name: str, landing) -> list:
        warehouse = Warehouse(spark, tmp_path / warehouse_name)
        inputs = landing.inputs(runs)
        run_concurrently(
            spark,
            lambda: ingest.ingest_sheet_rows(warehouse.inventory, inputs, runs),
            lambda: ingest.ingest_wide_sheets(
                warehouse.wide_sheets, landing.wide_sheets(runs), runs
            ),
            lambda: ingest.ingest_slowlog(
                warehouse.slowlog, inputs, runs, by_content=True
            ),
        )
        data_tables = (
            (warehouse.inventory, "sheet_rows"),
            (warehouse.wide_sheets, "wide"),
            (warehouse.slowlog, "summaries"),
        )
        return [
            warehouse.rejected_files(),
            *(
                store.read(name)
                for store, data_table in data_tables
                for name in (data_table, "manifest")
            ),
        ]

    folder = LandingFolder(write_tree(tmp_path / "in", files))
    chunked, unchunked = run_concurrently(
        spark,
        lambda: ingest_and_read("parted", folder),
        lambda: ingest_and_read("whole", LandingTable(files_df)),
    )
    assert [df.count() for df in unchunked] == [2, 9, 1, 9, 1, 24, 3]
    for actual, expected in zip(chunked, unchunked):
        assert_tables_equal(actual, expected)


def materialize_input_files(spark, texts: list[str | None]):
    rows = [{"path": f"{i}.csv", "content": text} for i, text in enumerate(texts)]
    return materialize(LandingTable(table(spark, "input_files", rows)).files)


@pytest.mark.parametrize("cut", [pieces.RECORDS, pieces.RECORDS_OR_TABS, pieces.LINES])
def test_chunking_random_landing_table_content_preserves_records(spark, cut):
    rng = Random(cut)
    texts = [
        "\ufeff" * (i % 7 // 3)
        + "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(40)))
        for i in range(500)
    ]
    unchunked = materialize_input_files(spark, texts)
    chunked = materialize(pieces.chunk_texts(unchunked, cut, 8))
    assert chunked.count() > 2 * len(texts)

    def parse_files(files) -> list:
        if cut == pieces.LINES:
            lines_df = files.select("*", posexplode(lines("content"))).filter(
                "col != ''"
            )
            return collect_tuples(
                lines_df.selectExpr("path", "lines_before + pos AS line_no", "col")
            )
        split_df = delimited.split_files(
            files, detect_tabs=cut == pieces.RECORDS_OR_TABS
        )
        metadata = split_df.select(
            "path", "header", "delimiter", "record_count", "cut_off"
        ).distinct()
        return [
            collect_tuples(metadata),
            collect_tuples(
                delimited.explode_records(split_df), "path", "row_no", "cells"
            ),
        ]

    assert parse_files(chunked) == parse_files(unchunked)


def test_only_large_landing_table_files_are_shuffled_across_tasks(spark, configure):
    configure(trees.CHUNK_SIZE_CONF, 200_000)
    large_csv = "no,text\n" + "".join(
        f'{i},"a\n{i},""b"""\n' for i in range(1, 100_001)
    )
    files = trees.split_into_chunks(
        materialize_input_files(spark, [large_csv, None, *["x" * 200_000] * 10]),
        pieces.RECORDS,
        len(large_csv),
    )
    assert files.filter("piece = 0").count() == 12
    assert len(large_csv) < shuffled_bytes(files) < 1.05 * len(large_csv)
    records_df = delimited.explode_records(delimited.split_files(files)).withColumn(
        "task", spark_partition_id()
    )
    expected_cells = array(
        col("row_no").cast("string"), format_string('a\n%d,"b"', "row_no")
    )
    agg_exprs = (
        count("*"),
        count_distinct("row_no"),
        count_if(col("cells") == expected_cells),
        count_distinct("task"),
    )
    *counts, task_count = records_df.agg(*agg_exprs).first()
    assert counts == [100_000] * 3
    assert task_count > 1


def test_chunked_landing_table_ingest_matches_unchunked(spark, tmp_path, configure):
    datapoints = "".join(
        f"2025/09/01 00:{minute:02d}:00,{minute}\r\n" for minute in range(50)
    )
    files = {
        f"db/layer0/inputs/{WEEK}/layer0_inventory.csv": "secao,campo,primary\n"
        + 'Notes,Text,"one\ntwo"\n' * 9,
        f"db/layerA/inputs/{WEEK}/ReadIOPS.csv": "Label,db-1\r\n" + datapoints,
        f"db/layerA/inputs/{WEEK}/WriteIOPS.csv": "2025/09/01 00:00:00,1",
        f"db/layerB/inputs/{WEEK}/db_sizes.tsv": "".join(
            f"db{i}\t{i}\t0\n\n" for i in range(20)
        ),
        f"db/layerC/inputs/{WEEK}/top_sql_calls.csv": "stmt\tcalls\n"
        + '"SELECT 1,\n ""x"""\t7\n' * 12,
        f"db/layerC/inputs/{WEEK}/top_sql_lock_total.csv": "stmt,calls\n"
        + "COMMIT,1\n" * 9
        + '"',
    }
    rows = [
        {"path": path, "modified_at": timestamp_at(), "content": text}
        for path, text in files.items()
    ]
    landing = LandingTable(materialize(table(spark, "input_files", rows)))
    run_configs = table(spark, "run_configs", [{"config_path": "db/run.yaml"}])
    runs = configs.get_accepted_runs(run_configs)
    located_files = landing.locate(configs.validate_configs(run_configs)).files
    unchunked = landing.fetch(located_files).by_kind
    configure(trees.CHUNK_SIZE_CONF, 40)
    chunked = landing.fetch(located_files).by_kind
    assert not any(map(delimited.has_pieces, unchunked.values()))
    assert [kind for kind, df in chunked.items() if delimited.has_pieces(df)] == [
        "0",
        "A",
        "B",
        "C",
    ]

    def ingest_and_read(warehouse_name: str, files_by_kind: dict) -> list:
        warehouse = Warehouse(spark, tmp_path / warehouse_name)
        run_concurrently(
            spark,
            lambda: ingest.ingest_sheet_rows(
                warehouse.inventory, files_by_kind["0"], runs
            ),
            lambda: ingest.ingest_metrics(warehouse.metrics, files_by_kind["A"], runs),
            lambda: ingest.ingest_objects(warehouse.objects, files_by_kind["B"], runs),
            lambda: ingest.ingest_slowlog(warehouse.slowlog, files_by_kind["C"], runs),
        )
        data_tables = {
            "inventory": "sheet_rows",
            "metrics": "samples",
            "objects": "db_sizes",
            "slowlog": "summaries",
        }
        tables = (
            warehouse.stores()[store].read(name)
            for store, data_table in data_tables.items()
            for name in (data_table, "manifest")
        )
        return run_concurrently(
            spark, *(df.toArrow for df in (warehouse.rejected_files(), *tables))
        )

    chunked, unchunked = run_concurrently(
        spark,
        lambda: ingest_and_read("parted", chunked),
        lambda: ingest_and_read("whole", unchunked),
    )
    assert [arrow_table.num_rows for arrow_table in unchunked[1::2]] == [9, 51, 20, 12]
    for actual, expected in zip(chunked, unchunked):
        assert_tables_equal(actual, expected)
