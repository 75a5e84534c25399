"""Transform manually entered inventory rows into one classified, typed profile per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    inline,
    length,
    lit,
    lower,
    map_from_arrays,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from fleetvitals.catalog import RUN_KEYS
from fleetvitals.catalog.inventory import (
    ATTRIBUTES_TYPE,
    AURORA,
    AURORA_FAMILY,
    COMMUNITY_FAMILY,
    FIELDS,
    LABELS,
    FALSY_VALUES,
    PROVISIONED,
    RDS,
    SERVERLESS,
    YES_NO_LABELS,
    TRUTHY_VALUES,
    Field,
)
from fleetvitals.functions.json_text import (
    any_json_entries,
    beyond_parser,
    json_entries,
)
from fleetvitals.functions.numbers import spaced_number
from fleetvitals.functions.text import collapsed, empty_to_null, first_match
from fleetvitals.operators import skew
from fleetvitals.operators.ranking import rank_within_groups
from fleetvitals.runtime import join_lookup
from fleetvitals.sources.calendars import get_folder_key_columns
from fleetvitals.sources.configs import engine_hint_contains

CLASSIFICATION_COLUMNS = ["deployment_type", "engine_family", "minor_key", "major_key"]
MODE_COLUMNS = ["ingest_mode", "is_rds", "is_aurora", "is_serverless"]
CAPACITY_COLUMNS = [
    "vcpu",
    "ram_gib",
    "allocated_storage_gib",
    "max_storage_threshold_gib",
    "provisioned_iops",
]

# Accented and mis-encoded (mojibake) spellings of the Portuguese word for "no".
_NAO_VARIANTS_PATTERN = "NÃ£o|NÃo|Não|NÃO"
# Engine hints that indicate Aurora. Only the instance class determines whether a deployment is serverless.
_AURORA_HINTS = (
    "aurora",
    "aurora_mysql",
    "aurora-mysql",
    "aurora_serverless_v2",
    "aurora_provisioned",
)
_SERVERLESS_CLASS = "db.serverless"
# The sheets are in Portuguese, so the default section names are too.
_DEFAULT_SECTION = "Outros"
_IDENTITY_ROWS = (
    ("Topologia", "Deployment type", "deployment_type"),
    ("Identidade", LABELS["db_identifier"], "db_name"),
    ("Engine & suporte", LABELS["engine"], "engine"),
)


def clean_rows(rows: DataFrame) -> DataFrame:
    """Clean each row's ``section``, ``field`` and ``value``, and normalize yes/no answers to 'Yes' and 'No'."""
    cleaned = rows.select(
        *RUN_KEYS,
        "row_no",
        coalesce(_clean_text("secao"), lit(_DEFAULT_SECTION)).alias("section"),
        _clean_text("campo").alias("field"),
        _clean_text("primary_value").alias("value"),
    )
    answer = when(col("field").isin(*YES_NO_LABELS), lower("value"))
    normalized = first_match(
        [(answer.isin(*TRUTHY_VALUES), "Yes"), (answer.isin(*FALSY_VALUES), "No")],
        col("value"),
    )
    return cleaned.withColumn("value", normalized)


def deduplicate_fields(rows: DataFrame) -> DataFrame:
    """Return one row per run and field, keeping the first section and the last value of a duplicated field."""
    return (
        clean_rows(rows)
        .filter(col("field").isNotNull())
        .groupBy(*RUN_KEYS, "field")
        .agg(
            min_by("section", "row_no").alias("section"),
            max_by("value", "row_no").alias("value"),
        )
    )


def extract_sheet_settings(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Pivot each run's sheet into one row of `CLASSIFICATION_COLUMNS` and known text fields, with deployment defaults."""
    pivoted = (
        clean_rows(rows)
        .groupBy(*RUN_KEYS)
        .pivot("field", list(LABELS.values()))
        .agg(max_by("value", "row_no"))
    )
    # The sheets are already partitioned by run, so broadcasting the fleet's runs would save very little.
    sheets = pivoted.toDF(*RUN_KEYS, *LABELS).join(
        runs.select(*RUN_KEYS, "engine_hint", *get_folder_key_columns(runs)).hint(
            "merge"
        ),
        RUN_KEYS,
    )
    return _with_defaults(_classify_deployments(sheets)).drop("engine_hint")


def profiles(settings: DataFrame) -> DataFrame:
    """Cast the fields from `extract_sheet_settings`, and null out those that do not apply to the deployment type."""

    def cast_field(field: Field) -> Column:
        value = col(field.column)
        if field.type != "string":
            value = spaced_number(value, field.type, decimal_comma=True)
        return (
            when(col("deployment_type").isin(*field.only_for), value)
            if field.only_for
            else value
        )

    columns = {
        field.column: cast_field(field)
        for field in FIELDS
        if field.only_for or field.type != "string"
    }
    return settings.withColumns(
        {**columns, "db_identifier": coalesce("db_identifier", "db_name")}
    )


def resolve_engine_modes(runs: DataFrame, run_profiles: DataFrame) -> DataFrame:
    """Return each run's `CAPACITY_COLUMNS` and the `MODE_COLUMNS` that determine which metrics and rules apply.

    The config's engine hint takes precedence, so that metrics can be assessed without a sheet. If neither identifies
    the engine, only the engine-independent rules apply to the run.
    """
    hinted_engine = first_match(
        [
            (engine_hint_contains("aurora", "serverless"), SERVERLESS),
            (engine_hint_contains("aurora"), PROVISIONED),
            (engine_hint_contains("community"), RDS),
        ]
    )
    engine = coalesce(hinted_engine, "deployment_type", lit("unknown"))
    ingest_mode = first_match(
        [
            (hinted_engine == SERVERLESS, SERVERLESS),
            (hinted_engine == PROVISIONED, "aurora"),
        ],
        "community",
    )
    return runs.join(run_profiles, RUN_KEYS, "left").select(
        *RUN_KEYS,
        ingest_mode.alias("ingest_mode"),
        (engine == RDS).alias("is_rds"),
        engine.isin(*AURORA).alias("is_aurora"),
        (engine == SERVERLESS).alias("is_serverless"),
        *CAPACITY_COLUMNS,
    )


def with_attributes_json(settings: DataFrame, rows: DataFrame) -> DataFrame:
    """Add all sheet fields to the `extract_sheet_settings` output, as an ``attributes`` array and ``attributes_json``."""
    sheet_entries = (
        deduplicate_fields(rows)
        .groupBy(*RUN_KEYS)
        .agg(collect_list(struct("field", "value")).alias("written"))
    )
    is_serverless = col("deployment_type") == SERVERLESS
    override_conditions = {
        **dict.fromkeys(("engine", "db_name", "db_identifier"), lit(True)),
        **dict.fromkeys(("instance_class", "min_acu", "max_acu"), is_serverless),
        "enhanced_monitoring_interval_sec": col("enhanced_monitoring_enabled") == "No",
    }
    override_entries = (
        when(
            condition,
            struct(lit(LABELS[column]).alias("field"), col(column).alias("value")),
        )
        for column, condition in override_conditions.items()
    )
    joined = settings.withColumn(
        "defaulted", array_compact(array(*override_entries))
    ).join(sheet_entries, RUN_KEYS, "left")
    remaining_entries = F.filter(
        "written", lambda entry: ~array_contains("defaulted.field", entry["field"])
    )
    attributes = sort_array(
        coalesce(concat("defaulted", remaining_entries), "defaulted")
    ).cast(ATTRIBUTES_TYPE)
    with_attributes = joined.select(*settings.columns, attributes.alias("attributes"))
    return with_attributes.withColumn(
        "attributes_json", to_json(map_from_entries("attributes"))
    )


def parse_attribute_entries(stored_profiles: DataFrame) -> Column:
    """Return the ``key`` and ``value`` of each attribute, parsing the JSON only for profiles without the array.

    A table with an ``attributes`` column needs no Python UDF, but must populate the column at least for the rows where
    `drop_redundant_attribute_lists` keeps it.
    """
    if "attributes" not in stored_profiles.columns:
        return any_json_entries("attributes_json")
    return coalesce("attributes", json_entries("attributes_json"))


def drop_redundant_attribute_lists(stored_profiles: DataFrame) -> DataFrame:
    """Null out ``attributes`` in favor of the JSON, except in runs with a key too long for Spark's JSON parser."""
    has_oversized_key = exists("attributes", lambda entry: beyond_parser(entry["key"]))
    return stored_profiles.withColumn(
        "attributes", when(has_oversized_key, col("attributes"))
    )


def explode_attributes(stored_profiles: DataFrame) -> DataFrame:
    """Return one row per entry of `parse_attribute_entries`, numbered in name order. Invalid JSON yields no rows."""
    entries = parse_attribute_entries(stored_profiles)
    sorted_entries = sort_array(
        transform(
            entries, lambda entry: struct(lower(entry["key"]), entry.alias("entry"))
        )
    )
    return stored_profiles.select(
        *RUN_KEYS, posexplode(sorted_entries).alias("index", "item")
    ).select(
        *RUN_KEYS,
        col("item.entry.key").alias("field"),
        (col("index") + 1).alias("list_no"),
        col("item.entry.value").alias("value"),
    )


def normalized_sheets(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Return every named sheet row with its field's resolved section and value, followed by any missing identity rows.

    The sheets are so similar that they compress to tiny files, which would lead Spark to broadcast the rows of an
    entire fleet. All joins here therefore use a sort-merge join hint.
    """
    field_keys = [*RUN_KEYS, "field"]
    fields = deduplicate_fields(rows)
    settings_by_label = map_from_arrays(lit(list(LABELS.values())), array(*LABELS))
    value = when(
        col("field").isin(*LABELS.values()), col("known")[col("field")]
    ).otherwise(col("value"))
    settings_lookup = settings.select(*RUN_KEYS, settings_by_label.alias("known")).hint(
        "merge"
    )
    resolved_fields = (
        join_lookup(fields, settings_lookup, RUN_KEYS)
        .withColumn("value", value)
        .drop("known")
    )
    original_rows = join_lookup(
        clean_rows(rows).select(*field_keys, "row_no"),
        resolved_fields.hint("merge"),
        field_keys,
    )

    identity_structs = (
        struct(lit(row_no), lit(section), lit(label), col(column).alias("value"))
        for row_no, (section, label, column) in enumerate(_IDENTITY_ROWS)
    )
    existing_identity_rows = fields.filter(
        col("field").isin(*(label for _, label, _ in _IDENTITY_ROWS))
    )
    missing_identity_rows = (
        settings.select(
            *RUN_KEYS,
            inline(array(*identity_structs)).alias(
                "row_no", "section", "field", "value"
            ),
        )
        .filter(col("value").isNotNull())
        .join(existing_identity_rows.hint("merge"), field_keys, "left_anti")
        .withColumn("appended", lit(True))
    )
    sheets = original_rows.withColumn("appended", lit(False)).unionByName(
        missing_identity_rows
    )
    numbered = rank_within_groups(
        sheets,
        RUN_KEYS,
        ["appended", "row_no"],
        name="list_no",
        sizes=skew.count_group_rows(rows, RUN_KEYS),
    )
    return numbered.select(
        *RUN_KEYS, "list_no", "section", "field", "value", "appended"
    )


def _clean_text(column: str) -> Column:
    return empty_to_null(
        collapsed(regexp_replace(column, _NAO_VARIANTS_PATTERN, "Nao"))
    )


def _classify_deployments(sheets: DataFrame) -> DataFrame:
    version = col("engine_version")
    has_aurora_marker = (
        lower("engine_hint").isin(*_AURORA_HINTS)
        | lower("engine").contains("aurora")
        | lower(version).contains("mysql_aurora")
    )
    deployment_type = first_match(
        [
            (lower("instance_class") == _SERVERLESS_CLASS, SERVERLESS),
            (has_aurora_marker, PROVISIONED),
        ],
        RDS,
    )

    is_aurora = col("deployment_type").isin(*AURORA)
    major, minor = (
        empty_to_null(regexp_extract(version, r"mysql_aurora\.(\d+)\.(\d+)", group))
        for group in (1, 2)
    )
    aurora_minor = concat(major, when(length(minor) == 1, ".0").otherwise("."), minor)
    community_major = empty_to_null(regexp_extract(version, r"^(\d+\.\d+)\.", 1))
    return sheets.withColumn("deployment_type", deployment_type).withColumns(
        {
            "engine_family": when(is_aurora, AURORA_FAMILY).otherwise(COMMUNITY_FAMILY),
            "minor_key": when(is_aurora, aurora_minor).otherwise(version),
            "major_key": when(is_aurora, concat(lit("Aurora MySQL "), major)).otherwise(
                concat(lit("MySQL "), community_major)
            ),
        }
    )


def _with_defaults(classified: DataFrame) -> DataFrame:
    is_serverless = col("deployment_type") == SERVERLESS
    default_engine = when(col("deployment_type") == RDS, "MySQL Community").otherwise(
        "Aurora MySQL (aurora-mysql)"
    )
    is_monitored = ~col("enhanced_monitoring_enabled").eqNullSafe("No")
    return classified.withColumns(
        {
            "engine": coalesce("engine", default_engine),
            "enhanced_monitoring_interval_sec": when(
                is_monitored, col("enhanced_monitoring_interval_sec")
            ),
            "instance_class": when(is_serverless, _SERVERLESS_CLASS).otherwise(
                col("instance_class")
            ),
            **{
                acu: when(is_serverless, translate(acu, ",", ".")).otherwise(col(acu))
                for acu in ("min_acu", "max_acu")
            },
        }
    )
