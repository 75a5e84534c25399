"""Example-based tests for the inventory layer. Versions and support dates are synthetic."""

from __future__ import annotations

from datetime import date

from fleetvitals.operators import inventory, lifecycle
from fleetvitals.sources import calendars, configs
from tests.support import WEEK, records, table, collect_tuples


def build_inventory_sheet(spark, *lines, hint=None):
    columns = ("secao", "campo", "primary_value")
    rows = table(
        spark,
        "inventory_rows",
        [
            {"row_no": row_no, **dict(zip(columns, line))}
            for row_no, line in enumerate(lines)
        ],
    )
    runs = configs.get_accepted_runs(
        table(
            spark, "run_configs", [{"config_path": "db/run.yaml", "engine_hint": hint}]
        )
    )
    return rows, runs, inventory.extract_sheet_settings(rows, runs)


def test_parses_and_normalizes_serverless_sheet(spark):
    rows, _, settings = build_inventory_sheet(
        spark,
        ("Identidade", "DB name", "shop"),
        ("Engine", "Engine version", "8.0.mysql_aurora.3.4.1"),
        ("Compute", "Instance class", "DB.Serverless"),
        ("Compute", "Min ACU", "0,5"),
        ("Compute", "vCPU", "4"),
        (None, "Publicly accessible (Yes/No)", "Não"),
        ("Backup", "Backup retention (days)", "7"),
        ("Other", "Backup retention (days)", "14"),
        ("Compute", " ", "ignored"),
    )
    expected = {
        "deployment_type": "aurora_serverless_v2",
        "db_identifier": "shop",
        "minor_key": "3.04",
        "major_key": "Aurora MySQL 3",
        "min_acu": 0.5,
        "vcpu": None,
        "backup_retention_days": 14,
    }
    assert records(inventory.profiles(settings), *expected) == [expected]
    assert collect_tuples(
        inventory.normalized_sheets(rows, settings),
        "list_no",
        "section",
        "value",
        "appended",
    )[5:] == [
        (6, "Outros", "No", False),
        (7, "Backup", "14", False),
        (8, "Backup", "14", False),
        (9, "Topologia", "aurora_serverless_v2", True),
        (10, "Identidade", "shop", True),
        (11, "Engine & suporte", "Aurora MySQL (aurora-mysql)", True),
    ]


def test_serverless_hint_sets_engine_mode_but_not_deployment_type(spark):
    _, runs, settings = build_inventory_sheet(
        spark, (None, "Instance class", "db.r6g.large"), hint="aurora_serverless_v2"
    )
    assert collect_tuples(settings, "deployment_type") == [("aurora_provisioned",)]
    assert collect_tuples(
        inventory.resolve_engine_modes(runs, inventory.profiles(settings)),
        "is_serverless",
    ) == [(True,)]


def test_invalid_json_has_no_attributes(spark):
    rows = [
        ("db", WEEK, text)
        for text in ('{"b": null, "B": "\\"é", "a": "1"}', '{"a": ', "[1]", "", None)
    ]
    attributes = inventory.explode_attributes(
        spark.createDataFrame(
            rows, "instance string, week date, attributes_json string"
        )
    )
    assert collect_tuples(attributes, "list_no", "field", "value") == [
        (1, "a", "1"),
        (2, "B", '"é'),
        (3, "b", None),
    ]


def test_long_attributes_round_trip_through_json_and_list(spark):
    long_name = '"😀\\\x01' * 20_000
    long_value = "x" * 20_000_001
    rows, _, settings = build_inventory_sheet(
        spark, (None, long_name, "null"), (None, "note", long_value)
    )
    serialized_df = inventory.with_attributes_json(settings, rows)
    defaults = {"DB identifier": None, "DB name": None, "Engine": "MySQL Community"}
    invalid_json_df = serialized_df.withColumn(
        "attributes_json", serialized_df["instance"]
    )
    for stored_df in (
        serialized_df.drop("attributes"),
        invalid_json_df,
        inventory.drop_redundant_attribute_lists(serialized_df),
    ):
        attributes = inventory.explode_attributes(stored_df)
        assert dict(collect_tuples(attributes, "field", "value")) == {
            long_name: "null",
            "note": long_value,
            **defaults,
        }


def test_drops_attribute_list_when_names_are_within_length_limit(spark):
    rows, _, settings = build_inventory_sheet(
        spark, (None, "n" * 50_000, "x" * 20_000_001)
    )
    stored_df = inventory.drop_redundant_attribute_lists(
        inventory.with_attributes_json(settings, rows)
    )
    assert collect_tuples(stored_df.select("attributes")) == [(None,)]
    lengths = inventory.explode_attributes(stored_df).selectExpr(
        "max(length(field))", "max(length(value))"
    )
    assert collect_tuples(lengths) == [(50_000, 20_000_001)]


def test_long_invalid_or_non_object_json_has_no_attributes(spark):
    payloads = ('{"' + "n" * 60_000, '["' + "n" * 60_000 + '"]', "[" * 60_000)
    stored_df = spark.createDataFrame(
        [("db", WEEK, payload) for payload in payloads],
        ["instance", "week", "attributes_json"],
    )
    assert collect_tuples(inventory.explode_attributes(stored_df)) == []


def test_preserves_non_string_json_values_with_short_and_long_keys(spark):
    non_string_fields = {"a": "1.5", "b": "true", "c": '{"#0":["x",null]}'}
    for name in ("d", "d" * 60_000):
        payload = (
            "{"
            + "".join(f'"{key}": {value}, ' for key, value in non_string_fields.items())
            + f'"{name}": "#1"}}'
        )
        stored_df = spark.createDataFrame(
            [("db", WEEK, payload)],
            "instance string, week date, attributes_json string",
        )
        assert dict(
            collect_tuples(inventory.explode_attributes(stored_df), "field", "value")
        ) == {**non_string_fields, name: "#1"}


def test_counts_support_days_from_run_week_or_as_of_date(spark):
    *_, settings = build_inventory_sheet(spark, (None, "Engine version", "8.0.35"))
    entry = {"engine_version": "8.0.35", "end_of_standard_support_date": "11-Sep-2025"}
    calendars_df = table(
        spark,
        "support_calendars",
        [{"file_name": "support_calendar_minor_mysql_rds.csv", "row_no": 1, **entry}],
    )
    for as_of, expected_days in ((None, 10), (date(2025, 9, 19), -8)):
        support_df = lifecycle.with_support_dates(
            inventory.profiles(settings), calendars.unify_calendars(calendars_df), as_of
        )
        assert collect_tuples(support_df, "minor_days", "major_days") == [
            (expected_days, None)
        ]


def make_countdowns_df(spark, *rows):
    schema = "minor_days int, major_days int, year1_days int, extended_support_enabled string"
    return spark.createDataFrame(list(rows), schema).selectExpr(
        "*", "'No' AS auto_minor_version_upgrade"
    )


def test_alert_and_advice_levels_at_thresholds(spark):
    expected = [
        (-1, "CRITICAL", "CRITICAL"),
        (29, "CRITICAL", "CRITICAL"),
        (30, "CRITICAL", "WARNING"),
        (31, "WARNING", "WARNING"),
        (49, "WARNING", "WARNING"),
        (50, "WARNING", "OK"),
        (90, "WARNING", "OK"),
        (91, "OK", "OK"),
        (None, "OK", "OK"),
    ]
    levels_df = lifecycle.with_advice(
        lifecycle.with_alerts(
            make_countdowns_df(spark, *((row[0], None, None, None) for row in expected))
        )
    )
    assert collect_tuples(levels_df, "minor_days", "warning_level", "level") == expected


def test_warning_reasons_are_listed_in_order(spark):
    support_df = make_countdowns_df(
        spark, (-8, 180, 30, "Yes"), (91, 90, 30, "No"), (92, 181, 31, "Yes")
    )
    reasons = "Minor support ends in -8d; Major standard support ends in 180d; Extended Support year1 pricing starts in 30d"
    assert collect_tuples(
        lifecycle.with_alerts(support_df),
        "minor_days",
        "warning_level",
        "warning_reasons",
    ) == [
        (-8, "CRITICAL", reasons),
        (91, "CRITICAL", "Major standard support ends in 90d"),
        (92, "OK", None),
    ]
