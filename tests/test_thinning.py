"""Tests that outdated samples are filtered out before sorting."""

from __future__ import annotations

from fleetvitals.operators.thinning import prefilter_latest_records
from fleetvitals.streaming.metrics import LatestSamples
from tests.support import timestamp_at, sum_plan_metric, table, collect_tuples


def test_only_latest_samples_per_key_are_sorted(spark, tmp_path):
    rows = [
        {
            "metric": f"m{i % 3}",
            "ts": timestamp_at(i),
            "received_at": timestamp_at(),
            "value": i,
        }
        for i in range(3000)
    ]
    latest_df = LatestSamples(spark, tmp_path).prepare(
        table(spark, "metric_samples", rows).coalesce(1)
    )
    assert sum_plan_metric(latest_df, "MapInArrowExec", "pythonNumRowsReceived") == 3
    assert collect_tuples(latest_df, "metric", "value") == [
        ("m0", 2997),
        ("m1", 2998),
        ("m2", 2999),
    ]


def test_prefilter_keeps_ties_null_keys_and_null_timestamps(spark):
    rows = [
        ("a", 2, 0),
        ("a", 1, 1),
        ("a", 2, 2),
        (None, 1, 3),
        (None, 0, 4),
        ("b", None, 5),
    ]
    df = spark.createDataFrame(rows, "key string, time int, number int").coalesce(1)
    assert collect_tuples(prefilter_latest_records(df, ["key"], "time"), "number") == [
        (0,),
        (2,),
        (3,),
        (5,),
    ]
