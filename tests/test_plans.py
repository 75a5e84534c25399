"""Tests for the physical plan properties that the library relies on to scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, input_file_name, lit, when

from fleetvitals import runtime
from fleetvitals.queries.inputs import QueryInputs
from fleetvitals.queries.registry import all_queries
from fleetvitals.sources.configs import validate_configs
from fleetvitals.sources.landing import LandingFolder, LandingTable
from tests.support import collect_tuples


@pytest.fixture
def plan(spark, messy_dir, capsys):
    def explain(name: str) -> str:
        all_queries()[name](spark, messy_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "inventory_attributes",
        "lifecycle_alerts",
        "metric_file_manifest",
        "metric_findings",
        "nearest_sample",
        "saturation_episodes",
        "slowlog_export_scan",
        "statements_at_peaks",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_broadcasts_and_single_partitions(
    plan, cluster_like, name
):
    assert not re.findall(
        r"Python|CartesianProduct|Broadcast|SinglePartition", plan(name)
    )


@pytest.mark.parametrize(
    "name", ["largest_tables", "metric_peaks", "top_users_total_time"]
)
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("memory_headroom", "EqualTo(metric,FreeableMemory)"),
        ("largest_tables", "EqualTo(file_name,top_tables.tsv)"),
        ("top_sql_calls", "EqualTo(dataset,top_sql_calls)"),
        ("metric_labels", "StringContains(path,/layerA/inputs/)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert pushed in plan(name)


def test_unused_columns_are_pruned(plan):
    assert (
        "ReadSchema: struct<instance:string,ts:timestamp,metric:string,value:double>"
        in plan("saturation_episodes")
    )


def test_instance_profile_shuffles_once_per_input(plan, cluster_like):
    assert nodes(plan("instance_profile"), "Exchange") == 2


def test_wide_series_is_shuffled_twice_and_aggregated_before_join(
    spark, messy_dir, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    all_queries()["metric_kpis"](spark, messy_dir).explain("formatted")
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput.*", capsys.readouterr().out, re.MULTILINE
    )
    assert (
        len(
            [
                exchange
                for exchange in exchanges
                if re.search(r"\bts#|cpu_utilization", exchange)
            ]
        )
        == 2
    )


def test_small_layers_do_not_scan_metric_exports(spark, messy_dir):
    inputs = QueryInputs(spark, messy_dir)
    accepted_configs = validate_configs(inputs.table("run_configs")).filter(
        "status = 'accepted'"
    )
    delivery = inputs.landing.fetch(inputs.landing.locate(accepted_configs).files)
    for layer in "0BC":
        scanned_files = {
            path
            for (path,) in delivery.by_kind[layer].select(input_file_name()).collect()
        }
        assert scanned_files
        assert all(f"/kind={layer}/" in path for path in scanned_files)
    assert delivery.listing.filter("layer = 'A' AND content IS NOT NULL").isEmpty()


def test_landing_table_prunes_partitions_without_run_files(
    spark, messy_dir, tmp_path, capsys
):
    inputs = QueryInputs(spark, messy_dir)
    accepted_configs = validate_configs(inputs.table("run_configs")).filter(
        "status = 'accepted'"
    )
    current = inputs.table("input_files").withColumn(
        "batch", when(F.hash("path") > 0, "current")
    )
    archived = current.withColumns(
        {"path": concat(lit("old/"), "path"), "batch": lit("archived")}
    )
    current.union(archived).write.parquet(str(tmp_path / "files"), partitionBy="batch")
    partitioned = LandingTable(
        spark.read.parquet(str(tmp_path / "files")), partitioned_by=["batch"]
    )
    pruned, unpruned = (
        landing.fetch(landing.locate(accepted_configs).files).by_kind
        for landing in (partitioned, inputs.landing)
    )
    for layer in "0ABC":
        assert (
            collect_tuples(pruned[layer], "path", "content")
            == collect_tuples(unpruned[layer], "path", "content")
            != []
        )
    pruned["A"].explain("formatted")
    assert re.search(
        r"PartitionFilters: .*batch#\d+ = current", capsys.readouterr().out
    )


def test_folder_listing_is_not_broadcast(spark, messy_dir, tmp_path, capsys):
    LandingFolder(tmp_path)._listing(
        QueryInputs(spark, messy_dir).runs, {"layerA/inputs": ".*"}
    ).explain("formatted")
    assert nodes(capsys.readouterr().out, "BroadcastExchange") == 0


def test_file_is_split_into_records_only_once(plan):
    assert plan("slowlog_export_scan").count("(?=[^") == 1


def test_work_folder_is_under_checkpoint_dir(spark):
    assert runtime.work_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster_session)


def test_local_session_without_checkpoint_dir_uses_spark_temp_dir(spark):
    sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda _: None,
    )
    assert (
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
        == f"file:{SparkFiles.getRootDirectory()}"
    )
