"""Run configs: one small YAML file per instance and week that defines what to assess and where its inputs are."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    replace,
    rtrim,
    substring_index,
    when,
)

from fleetvitals.catalog import DEFAULT_TZ_OFFSET_HOURS, RUN_KEYS
from fleetvitals.functions.text import blank_to_null, first_match
from fleetvitals.runtime import join_lookup, materialize
from fleetvitals.sources import trees
from fleetvitals.sources.yaml_settings import parse_yaml_settings

ACCEPTED = "accepted"
DUPLICATE = "duplicate"
NO_CALENDARS = "no_calendars"
SETTING_COLUMNS = ["engine_hint", "tz_offset_hours"]
LOCATION_COLUMNS = ["inventory_csv", "wide_sheet", "slowlog_dir"]
SUPPORT_DIR = "support_dir"

# Maps column name to YAML key.
_YAML_KEYS = {
    "instance": "instance",
    "week": "week",
    "engine_hint": "engine",
    "tz_offset_hours": "tz_offset_hours",
    "inventory_csv": "layer0.inventory_csv",
    "wide_sheet": "layerA.cloudwatch_wide",
    "slowlog_dir": "layerC.dir",
    SUPPORT_DIR: "shared.support_dir",
}
# Columns that may be missing when configs are supplied as a table rather than read from files.
_OPTIONAL_COLUMN_TYPES = {
    **dict.fromkeys([*LOCATION_COLUMNS, SUPPORT_DIR, "fault"], "string"),
    "ignored_keys": "array<string>",
}
_PLACEHOLDER = re.compile(r"(\$?\{(?:instance|week)\}|\$(?:instance|week))")


def read_configs(spark: SparkSession, root: str) -> DataFrame:
    """Read every ``<root>/<folder>/*.yaml`` or ``*.yml`` file and parse it with `parse_configs`."""
    files = trees.list_files(trees.list_root(spark, root).filter("is_folder"), root)
    return parse_configs(trees.with_content(files.filter(is_config_path()), root))


def is_config_path() -> Column:
    return col("path").rlike(r"^[^/]*/[^/]*\.ya?ml\z")


def parse_configs(files: DataFrame, own_calendars: bool = True) -> DataFrame:
    """Parse files (``path``, ``content``) into settings, `LOCATION_COLUMNS`, ``ignored_keys`` and any ``fault``.

    The fault is 'unreadable' unless the file is a single YAML mapping or empty. It is 'bad_value' if a setting is a
    list or a mapping, the week is not a valid YYYY-MM-DD date, or the offset is not an integer from -23 to 23 hours.
    If ``own_calendars`` is false, a config's calendar folder setting is reported as an ignored key.
    """
    yaml_keys = {
        column: key
        for column, key in _YAML_KEYS.items()
        if own_calendars or column != SUPPORT_DIR
    }
    parsed_df = materialize(
        files.select(
            "path",
            parse_yaml_settings("content", list(yaml_keys.values())).alias("found"),
        )
    )
    raw_columns = {
        column: blank_to_null(get("found.texts", index))
        for index, column in enumerate(yaml_keys)
    }
    typed_columns = {
        "week": when(
            raw_columns["week"].rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"),
            raw_columns["week"].try_cast("date"),
        ),
        "tz_offset_hours": regexp_substr(
            raw_columns["tz_offset_hours"], lit(r"^[+-]?0*(1?\d|2[0-3])\z")
        ).try_cast("int"),
    }
    bad_value_rules = (
        (raw_columns[column].isNotNull() & value.isNull(), "bad_value")
        for column, value in typed_columns.items()
    )
    fault = first_match(
        [
            (isnull("found"), "unreadable"),
            (col("found.nested"), "bad_value"),
            *bad_value_rules,
        ]
    )
    return parsed_df.select(
        col("path").alias("config_path"),
        *(
            value.alias(column)
            for column, value in (raw_columns | typed_columns).items()
        ),
        fault.alias("fault"),
        col("found.other_keys").alias("ignored_keys"),
    )


def validate_configs(
    configs: DataFrame, default_offset_hours: int | None = DEFAULT_TZ_OFFSET_HOURS
) -> DataFrame:
    """Apply defaults and add a ``status`` to each config: its fault if any, otherwise no_week, duplicate or accepted.

    Configs that declare the same run are all rejected, since there is no way to tell which one is correct.
    """
    resolved_df = _with_defaults(configs, default_offset_hours)
    fault = col("fault")
    duplicates_df = (
        resolved_df.filter(fault.isNull())
        .groupBy(*RUN_KEYS)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    status_rules = [
        (fault.isNotNull(), fault),
        (isnull("week"), "no_week"),
        (col("copies") > 1, DUPLICATE),
    ]
    joined_df = join_lookup(resolved_df, duplicates_df, RUN_KEYS, "left")
    return joined_df.select(
        *resolved_df.columns, first_match(status_rules, ACCEPTED).alias("status")
    ).drop("fault")


def get_accepted_runs(configs: DataFrame) -> DataFrame:
    """Return the runs declared by exactly one valid config, with that config's `SETTING_COLUMNS`."""
    valid_df = _with_defaults(configs, DEFAULT_TZ_OFFSET_HOURS).filter(
        isnotnull("week") & isnull("fault")
    )
    setting_aggs = (F.max(column).alias(column) for column in SETTING_COLUMNS)
    return (
        valid_df.groupBy(*RUN_KEYS)
        .agg(count("*").alias("copies"), *setting_aggs)
        .filter("copies = 1")
        .drop("copies")
    )


def folder_name() -> Column:
    return substring_index("config_path", "/", 1)


def instance_name() -> Column:
    """Return the config's instance name, falling back to its folder name."""
    return coalesce(blank_to_null("instance"), folder_name())


def render_path_template(template: str) -> Column:
    """Render a run's folder path, replacing ``{x}``, ``${x}`` and ``$x``, where x is ``instance`` or ``week``."""
    parts = enumerate(_PLACEHOLDER.split(template.rstrip("/")))
    return concat(
        *(
            col(part.strip("${}")).cast("string") if index % 2 else lit(part)
            for index, part in parts
        )
    )


def engine_hint_contains(*keywords: str) -> Column:
    """Return whether the run's ``engine_hint`` contains all the keywords, ignoring the hint's case."""
    hint = lower(coalesce("engine_hint", lit("")))
    condition = hint.contains(keywords[0])
    for keyword in keywords[1:]:
        condition &= hint.contains(keyword)
    return condition


def _with_defaults(configs: DataFrame, default_offset_hours: int | None) -> DataFrame:
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in _OPTIONAL_COLUMN_TYPES.items()
        if name not in configs.columns
    }
    # Substitute the instance last and in a single pass, so that no part of its name is mistaken for a placeholder.
    dir_with_week = regexp_replace(
        "slowlog_dir", lit(r"\{week\}|\$week"), col("week").cast("string")
    )
    rendered_dir = replace(
        replace(dir_with_week, lit("$instance"), lit("{instance}")),
        lit("{instance}"),
        instance_name(),
    )
    resolved_columns = {
        "instance": instance_name(),
        "engine_hint": blank_to_null("engine_hint"),
        "tz_offset_hours": coalesce("tz_offset_hours", lit(default_offset_hours)),
        "slowlog_dir": rtrim(rendered_dir, lit("/")),
        SUPPORT_DIR: regexp_replace(blank_to_null(SUPPORT_DIR), r"(?<=[^/])/+\z", ""),
    }
    return (
        configs.withColumns(missing_columns)
        .withColumns(resolved_columns)
        .select("config_path", *RUN_KEYS, *SETTING_COLUMNS, *_OPTIONAL_COLUMN_TYPES)
    )
