"""Tests that jobs prune unused files before shuffling their content. All files are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql.functions import col, count_if, length

from fleetvitals.operators import membership
from fleetvitals.queries.sql import build_expected_sql
from fleetvitals.queries.streams import stream_export_ingest
from fleetvitals.sources import landing as landing_module
from fleetvitals.sources.configs import get_accepted_runs, validate_configs
from fleetvitals.sources.landing import LandingTable
from fleetvitals.sources.tables import read_table
from tests.support import (
    WEEK,
    assert_tables_equal,
    timestamp_at,
    run_duckdb,
    shuffled_bytes,
    table,
    collect_tuples,
    week,
    write_tables,
)

FILE_BYTES = 100_000
FILE_NAMES = {
    "0": "layer0_inventory.csv",
    "A": "ReadIOPS.csv",
    "B": "db_sizes.tsv",
    "C": "top_sql_calls.csv",
}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory) -> LandingTable:
    """Build a landing table of incompressible files for ten instances over three weeks, including unrelated files."""
    rng = Random(1)
    files = [
        {
            "path": f"db{i}/layer{layer}/inputs/{week(offset)}/{name}",
            "modified_at": timestamp_at(),
        }
        for i in range(10)
        for offset in (-1, 0, 1)
        for layer, expected_name in FILE_NAMES.items()
        for name in (expected_name, f"old/{expected_name}", "notes.txt")
    ]
    files = [
        {**file, "content": rng.randbytes(FILE_BYTES // 2).hex()} for file in files
    ]
    folder = write_tables(tmp_path_factory.mktemp("landing"), input_files=files)
    return LandingTable(read_table(spark, folder, "input_files"))


@pytest.fixture
def declared(spark):
    return table(
        spark,
        "run_configs",
        [
            {"config_path": f"{name}/a.yaml", "instance": name}
            for name in ("db2", "db7")
        ],
    )


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the intermediate DataFrames that the landing module materializes."""
    captured_dfs = []
    materialize = landing_module.materialize
    monkeypatch.setattr(
        landing_module,
        "materialize",
        lambda df, *args: captured_dfs.append(df) or materialize(df, *args),
    )
    return captured_dfs


def test_shuffles_only_required_files_once_without_broadcast(
    landing, declared, written, cluster_like
):
    fetched_files = landing.fetch(landing.locate(validate_configs(declared)).files)
    assert sum(map(shuffled_bytes, written)) // FILE_BYTES == 6
    assert shuffled_bytes(fetched_files.by_kind["A"]) // FILE_BYTES == 2
    for layer, name in FILE_NAMES.items():
        actual_df = fetched_files.by_kind[layer].select(
            "instance", "week", "file_name", length("content")
        )
        assert collect_tuples(actual_df) == [
            (instance, WEEK, name, FILE_BYTES) for instance in ("db2", "db7")
        ]


def test_single_layer_read_prunes_unused_files(landing, declared, cluster_like):
    assert (
        shuffled_bytes(landing.inputs(get_accepted_runs(declared), ["B"])) // FILE_BYTES
        == 2
    )


def test_small_file_listing_avoids_content_shuffle(landing, declared, written):
    exports = landing.fetch(landing.locate(validate_configs(declared)).files).by_kind[
        "A"
    ]
    assert sum(map(shuffled_bytes, [*written, exports])) < FILE_BYTES


def test_instance_range_filters_are_pushed_down_to_parquet(
    landing, declared, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", 5000)
    landing.fetch(landing.locate(validate_configs(declared)).files).by_kind[
        "A"
    ].explain("formatted")
    pushed_filters = re.search(r"PushedFilters: .*\(path,.*", capsys.readouterr().out)[
        0
    ]
    assert sorted(re.findall(r"ThanOrEqual\(path,(\w+)/", pushed_filters)) == [
        "db2",
        "db2",
        "db7",
        "db7",
    ]
    assert "GreaterThanOrEqual(modified_at," in pushed_filters


@pytest.mark.parametrize(
    ("most_words", "strangers"), [(2**22, range(2)), (2**8, range(50, 5000))]
)
def test_bloom_filter_has_no_false_negatives_even_when_undersized(
    spark, monkeypatch, most_words, strangers
):
    monkeypatch.setattr(membership, "_MOST_WORDS", most_words)
    filtered_df = spark.range(50_000).filter(
        membership.bloom_might_contain(spark.range(2000))
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") < 2000), count_if(col("id") >= 2000)
    ).first()
    assert true_positives == 2000
    assert false_positives in strangers


def test_empty_bloom_filter_matches_nothing(spark):
    assert (
        spark.range(100)
        .filter(membership.bloom_might_contain(spark.range(0)))
        .isEmpty()
    )


def test_streaming_ingest_is_correct_with_file_pruning(spark, messy_dir, cluster_like):
    assert_tables_equal(
        stream_export_ingest(spark, messy_dir),
        run_duckdb(messy_dir, build_expected_sql("stream_export_ingest")),
    )
