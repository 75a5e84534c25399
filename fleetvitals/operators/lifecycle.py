"""Derive end-of-support dates, alerts and upgrade advice for each engine version."""

from __future__ import annotations

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    format_string,
    inline,
    isnull,
    lit,
    map_from_entries,
    max_by,
    struct,
    when,
    zeroifnull,
)

from fleetvitals.catalog import CRITICAL, OK, RUN_KEYS, WARNING
from fleetvitals.catalog.inventory import AURORA, AURORA_FAMILY, FIELDS, LABELS
from fleetvitals.functions.numbers import whole_text
from fleetvitals.functions.text import empty_to_null, first_match
from fleetvitals.operators import inventory
from fleetvitals.sources.calendars import get_folder_key_columns

# Maps each support date column to the column that holds the days remaining until that date.
_COUNTDOWN_COLUMNS = {
    "minor_end": "minor_days",
    "major_end": "major_days",
    "year1_start": "year1_days",
    "year3_start": "year3_days",
    "extended_end": "extended_days",
}
SUPPORT_COLUMNS = [
    "engine_family",
    "minor_key",
    "major_key",
    "compatible_mysql",
    *chain.from_iterable(_COUNTDOWN_COLUMNS.items()),
]
ADVICE_COLUMNS = [
    "minor_days",
    "level",
    "expired",
    "advise_upgrade",
    "advise_manual_patching",
    "message",
]


def with_support_dates(
    profiles: DataFrame, calendar: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Add the `SUPPORT_COLUMNS` dates and the signed days until each, relative to ``as_of`` (default: the run's week).

    If the calendar was read from several folders, each profile is joined only to the entries of its ``support_dir``.
    """
    family = when(col("engine_family") == AURORA_FAMILY, "aurora").otherwise("mysql")
    join_keys = [*get_folder_key_columns(calendar), "family"]
    minor_versions = calendar.filter(col("level") == "minor").selectExpr(
        *join_keys,
        "version_key AS minor_key",
        "compatible_mysql",
        "standard_end AS minor_end",
    )
    major_versions = calendar.filter(col("level") == "major").selectExpr(
        *join_keys,
        "version_key AS major_key",
        "standard_end AS major_end",
        "year1_start",
        "year3_start",
        "extended_end",
    )
    joined = (
        profiles.withColumn("family", family)
        .join(minor_versions, [*join_keys, "minor_key"], "left")
        .join(major_versions, [*join_keys, "major_key"], "left")
    )
    reference_date = col("week") if as_of is None else lit(as_of)
    return joined.withColumns(
        {
            days_column: datediff(date_column, reference_date)
            for date_column, days_column in _COUNTDOWN_COLUMNS.items()
        }
    ).drop("family")


def with_alerts(profiles: DataFrame) -> DataFrame:
    """Add ``warning_level`` and ``warning_reasons``, the end-of-support alert that is stored with the profile."""
    minor_days = col("minor_days")
    major_days = col("major_days")
    year1_days = col("year1_days")
    is_surcharge_near = (year1_days <= 30) & (col("extended_support_enabled") == "Yes")
    reasons = concat_ws(
        "; ",
        when(minor_days <= 90, format_string("Minor support ends in %dd", minor_days)),
        when(
            major_days <= 180,
            format_string("Major standard support ends in %dd", major_days),
        ),
        when(
            is_surcharge_near,
            format_string("Extended Support year1 pricing starts in %dd", year1_days),
        ),
    )
    level = first_match(
        [((minor_days <= 30) | (major_days <= 90), CRITICAL), (reasons != "", WARNING)],
        OK,
    )
    return profiles.withColumns(
        {"warning_level": level, "warning_reasons": empty_to_null(reasons)}
    )


def build_full_profiles(
    settings: DataFrame, rows: DataFrame, calendar: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build the stored profile of each run: typed fields, support dates, alerts and all attributes as JSON."""
    profiles = inventory.profiles(inventory.with_attributes_json(settings, rows))
    return with_alerts(with_support_dates(profiles, calendar, as_of))


def with_advice(profiles: DataFrame) -> DataFrame:
    """Add the `ADVICE_COLUMNS` shown in reports: a shorter-horizon alert for the minor version only, and next steps."""
    days_left = col("minor_days")
    level = first_match([(days_left < 30, CRITICAL), (days_left < 50, WARNING)], OK)
    flagged = profiles.withColumns(
        {
            "level": level,
            "expired": coalesce(days_left < 0, lit(False)),
            "advise_upgrade": (level != OK)
            & col("extended_support_enabled").eqNullSafe("No"),
            "advise_manual_patching": (level != OK)
            & col("auto_minor_version_upgrade").eqNullSafe("No"),
        }
    )
    status_message = first_match(
        [
            (
                days_left.isNull(),
                "No support alert: the calendar has no end date for this minor version.",
            ),
            (
                col("level") == OK,
                format_string(
                    "No support alert: this minor version has %d days left.", days_left
                ),
            ),
            (
                col("expired"),
                format_string(
                    "Support for this minor version ended %d day(s) ago.", -days_left
                ),
            ),
        ],
        format_string("Support for this minor version ends in %d day(s).", days_left),
    )
    message = concat_ws(
        " ",
        status_message,
        when(
            col("advise_upgrade"),
            "Extended Support is off, so schedule the upgrade now.",
        ),
        when(
            col("advise_manual_patching"),
            "Automatic minor upgrades are off, so patch it by hand.",
        ),
    )
    return flagged.withColumn("message", message)


def unpivot_profiles(profiles_with_advice: DataFrame) -> DataFrame:
    """Unpivot each full profile into report rows of ``section``, ``item`` and string ``value``, dropping null values."""
    attributes = map_from_entries(
        inventory.parse_attribute_entries(profiles_with_advice)
    )
    display_values = {
        field.column: (
            col(field.column)
            if field.type == "string"
            else whole_text(col(field.column))
        )
        for field in FIELDS
    }
    # Aurora capacity units come in steps of 0.5, so show the sheet's text instead of a whole number.
    for acu in ("min_acu", "max_acu"):
        display_values[acu] = when(col(acu).isNotNull(), attributes[LABELS[acu]])
    is_aurora = col("deployment_type").isin(*AURORA)
    display_values["storage_type"] = when(
        is_aurora, "Aurora cluster volume (auto)"
    ).otherwise(col("storage_type"))

    section_by_item = {
        "level": "status",
        "deployment_type": "identity",
        **dict.fromkeys(SUPPORT_COLUMNS, "support"),
        **{field.column: field.section for field in FIELDS},
    }
    values = array(
        *(
            display_values[item] if item in display_values else col(item).cast("string")
            for item in section_by_item
        )
    )
    items = arrays_zip(
        lit(list(section_by_item.values())), lit(list(section_by_item)), values
    )
    return profiles_with_advice.select(
        *RUN_KEYS, inline(items).alias("section", "item", "value")
    ).filter(col("value").isNotNull())


def upgrade_backlog(alerts: DataFrame) -> DataFrame:
    """Count instances and vCPUs by version and alert level, with subtotals, using each instance's latest week."""
    rollup_keys = ["engine_family", "major_key", "minor_key"]
    profile = struct(*rollup_keys, "warning_level", "vcpu", "minor_end")
    latest_profiles = (
        alerts.groupBy("instance")
        .agg(max_by(profile, "week").alias("profile"))
        .select("profile.*")
    )
    warning_level = col("warning_level")
    totals = (
        latest_profiles.fillna("unknown", rollup_keys)
        .rollup(*rollup_keys)
        .agg(
            count("*").alias("instances"),
            count_if(warning_level == CRITICAL).alias("critical_instances"),
            count_if(warning_level == WARNING).alias("warning_instances"),
            zeroifnull(F.sum(when(warning_level != OK, col("vcpu")))).alias(
                "vcpus_at_risk"
            ),
            F.min("minor_end").alias("earliest_minor_end"),
        )
    )
    grain = first_match(
        zip(map(isnull, rollup_keys), ("fleet", "family", "major")), default="minor"
    )
    return totals.select(grain.alias("grain"), "*").fillna("all", rollup_keys)
