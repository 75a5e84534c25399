from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col

from fleetvitals.operators import inventory
from fleetvitals.plans.history import CurrentInventory, DriftHistory, SampleHistory
from fleetvitals.queries.inputs import QueryInputs
from fleetvitals.queries.sql import build_expected_sql
from fleetvitals.runtime import checkpoint
from tests.support import (
    assert_tables_equal,
    timestamp_at,
    run_duckdb,
    table,
    collect_tuples,
    week,
)


def shuffled_weeks_with_duplicates(rows):
    weeks = [run_week for (run_week,) in collect_tuples(rows.select("week").distinct())]
    return [
        rows.filter(col("week") == run_week)
        for run_week in Random(6).sample(weeks + weeks[1:3], len(weeks) + 2)
    ]


def test_inventory_upsert_is_independent_of_arrival_order(spark, tmp_path, messy_dir):
    for profiles in shuffled_weeks_with_duplicates(
        checkpoint(QueryInputs(spark, messy_dir).profiles)
    ):
        CurrentInventory(spark, tmp_path).upsert(profiles)
    assert_tables_equal(
        CurrentInventory(spark, tmp_path).contents(),
        run_duckdb(messy_dir, build_expected_sql("current_inventory_upsert")),
    )


def test_catch_up_applies_only_missing_weeks(spark, tmp_path, messy_dir):
    profiles = QueryInputs(spark, messy_dir).profiles
    CurrentInventory(spark, tmp_path).catch_up(
        profiles.filter(col("week") <= week(1)), weeks_per_commit=1
    )
    resumed_inventory = CurrentInventory(spark, tmp_path)
    resumed_inventory.catch_up(profiles, weeks_per_commit=1)
    assert (
        resumed_inventory.store.last_commit().number
        == profiles.select("week").distinct().count()
    )
    assert_tables_equal(
        resumed_inventory.contents(),
        run_duckdb(messy_dir, build_expected_sql("current_inventory_upsert")),
    )


def test_backfill_writes_multiple_weeks_in_one_commit(spark, tmp_path, messy_dir):
    current_inventory = CurrentInventory(spark, tmp_path)
    current_inventory.catch_up(QueryInputs(spark, messy_dir).profiles)
    assert current_inventory.store.last_commit().number == 1


def test_drift_history_is_independent_of_arrival_order(spark, tmp_path, messy_dir):
    for batch_df in shuffled_weeks_with_duplicates(
        QueryInputs(spark, messy_dir).table("inventory_rows")
    ):
        DriftHistory(spark, tmp_path).merge(inventory.deduplicate_fields(batch_df))
    assert_tables_equal(
        DriftHistory(spark, tmp_path).contents(),
        run_duckdb(messy_dir, build_expected_sql("inventory_history")),
    )


def test_corrected_week_merges_adjacent_validity_periods(spark, tmp_path):
    def make_fields_df(values: dict[int, str]):
        rows = [
            {"week": week(offset), "row_no": 1, "campo": "vCPU", "primary_value": value}
            for offset, value in values.items()
        ]
        return inventory.deduplicate_fields(table(spark, "inventory_rows", rows))

    drift = DriftHistory(spark, tmp_path)
    drift.merge(make_fields_df({0: "4", 1: "44", 3: "4"}))
    assert collect_tuples(drift.contents(), "version", "value", "valid_to") == [
        (1, "4", week(1)),
        (2, "44", week(3)),
        (3, "4", None),
    ]
    drift.merge(make_fields_df({1: "4"}))
    assert collect_tuples(drift.contents(), "version", "weeks_seen", "valid_to") == [
        (1, 3, None)
    ]


def test_merge_replaces_whole_runs_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    def make_samples_df(*rows):
        return table(
            spark,
            "metric_samples",
            [
                {"instance": name, "metric": metric, "ts": timestamp_at()}
                for name, metric in rows
            ],
        )

    def raise_interrupted(*_):
        raise InterruptedError

    history = SampleHistory(spark, tmp_path)
    history.merge(make_samples_df(("a", "old"), ("a", "both"), ("b", "old")))
    before = collect_tuples(history.contents())
    batch_df = make_samples_df(("a", "both"), ("c", "both"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(history.store, "retire", raise_interrupted)
        history.merge(batch_df)
    assert collect_tuples(history.contents()) == before
    for origin in ("new", "replaced"):
        history.merge(batch_df)
        expected = [
            ("a", "both", "replaced", 1),
            ("b", "old", "kept", 1),
            ("c", "both", origin, 1),
        ]
        assert (
            collect_tuples(
                history.contents(), "instance", "metric", "origin", "datapoints"
            )
            == expected
        )
