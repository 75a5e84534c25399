"""Week-over-week comparisons. Every window partition holds at most one row per week, so partitions stay small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    inline,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    weekday,
    when,
)

from fleetvitals.catalog import RUN_KEYS, WARNING
from fleetvitals.operators import objects
from fleetvitals.operators.rules import DEFAULT_THRESHOLDS, Thresholds, evaluate_rules
from fleetvitals.runtime import join_lookup


def weekly_window(*keys: str) -> WindowSpec:
    """Return a window ordered by week and partitioned by keys and weekday, as different weekdays are never a week apart."""
    return Window.partitionBy(*keys, weekday("week")).orderBy("week")


def previous_week_value(value: Column | str, *keys: str) -> Column:
    """Return the value from exactly seven days earlier, or null if that week is missing."""
    return when(
        datediff("week", lag("week").over(weekly_window(*keys))) == 7,
        lag(value).over(weekly_window(*keys)),
    )


def compute_kpi_changes(kpis: DataFrame) -> DataFrame:
    """Compare the mean and p95 of each series with those of the previous week."""
    with_previous = kpis.withColumn(
        "before",
        previous_week_value(struct("avg_value", "p95_value"), "instance", "metric"),
    )
    columns = []
    for statistic in ("avg", "p95"):
        current = col(f"{statistic}_value")
        previous = col(f"before.{statistic}_value")
        columns += [
            current,
            previous.alias(f"previous_{statistic}"),
            try_divide(current, previous).alias(f"{statistic}_ratio"),
        ]
    return with_previous.select(*RUN_KEYS, "metric", *columns)


def finding_streaks(
    vitals: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the streaks of consecutive weeks in which each warning fired.

    A streak is 'open' if it includes the instance's latest assessed week, 'resolved' if the following week was assessed,
    and otherwise 'unknown', since a gap in the data does not show that the warning cleared.
    """
    state = (
        when(col("week") == F.max("week").over(Window.partitionBy("instance")), "open")
        .when(
            datediff(lead("week").over(weekly_window("instance")), "week") == 7,
            "resolved",
        )
        .otherwise("unknown")
    )
    weekly_findings = vitals.select(
        *RUN_KEYS, evaluate_rules(thresholds).alias("findings")
    ).withColumn("state", state)
    warnings = weekly_findings.select(*RUN_KEYS, "state", inline("findings")).filter(
        col("severity") == WARNING
    )
    # Gaps and islands: the week minus seven days per row number is constant within a streak.
    streak_key = date_sub(
        "week", 7 * row_number().over(weekly_window("instance", "rule_id"))
    )
    return (
        warnings.withColumn("anchor", streak_key)
        .groupBy("instance", "rule_id", "anchor")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            count("*").alias("weeks"),
            max_by("state", "week").alias("state"),
        )
        .drop("anchor")
    )


def table_growth(records: DataFrame) -> DataFrame:
    """Compute the growth rate of each of the largest tables between the first and last snapshots that list it."""
    table_keys = ["instance", "db", "table_name"]
    table_sizes = objects.to_typed_table(records, "top_tables").dropna(
        subset=["db", "table_name", "total_mb"]
    )
    table_stats = (
        table_sizes.groupBy(*table_keys, "week")
        .agg(F.max("total_mb").alias("size"))
        .groupBy(*table_keys)
        .agg(
            count("*").alias("weeks_seen"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            min_by("size", "week").alias("first_mb"),
            max_by("size", "week").alias("last_mb"),
        )
    )
    first_mb = col("first_mb")
    last_mb = col("last_mb")
    return table_stats.filter(col("weeks_seen") >= 2).withColumns(
        {
            "growth_mb_per_week": (last_mb - first_mb)
            * 7
            / datediff("last_week", "first_week"),
            "growth_ratio": try_divide(last_mb, first_mb),
        }
    )


def persistently_unused_indexes(records: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Return the indexes listed as unused in every week in which the instance listed any. These are the safest to drop."""
    index_keys = ["db", "table_name", "index_name"]
    unused_indexes = objects.to_typed_table(records, "unused_indexes").dropna(
        subset=index_keys
    )
    weeks_per_instance = unused_indexes.groupBy("instance").agg(
        count_distinct("week").alias("weeks_seen")
    )
    index_stats = (
        unused_indexes.groupBy(*RUN_KEYS, *index_keys)
        .agg(F.max("approx_index_mb").alias("size"))
        .groupBy("instance", *index_keys)
        .agg(
            count("*").alias("weeks_seen"),
            F.max("week").alias("last_week"),
            max_by("size", "week").alias("approx_index_mb"),
        )
    )
    always_unused = join_lookup(
        index_stats, weeks_per_instance, ["instance", "weeks_seen"], "left_semi"
    )
    return always_unused.filter(col("weeks_seen") >= min_weeks).select(
        *index_stats.columns
    )
