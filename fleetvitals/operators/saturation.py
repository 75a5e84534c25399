"""Detect when instances were saturated, whether they were CPU-bound or wait-bound, and the likely causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    get,
    lag,
    lead,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from fleetvitals.catalog import RUN_KEYS, metrics
from fleetvitals.functions import times
from fleetvitals.functions.numbers import (
    round_for_comparison,
    spaced_number,
    zero_if_tiny,
)
from fleetvitals.functions.text import first_match
from fleetvitals.operators import kpis, objects, series, skew, slowlog
from fleetvitals.operators.ranking import rank_within_groups
from fleetvitals.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    build_metric_rules,
    percent_of,
)
from fleetvitals.runtime import materialize

_LOAD_CORRELATION_METRICS = (
    metrics.CPU,
    metrics.CONNECTIONS,
    metrics.READ_LATENCY,
    metrics.WRITE_LATENCY,
    metrics.READ_IOPS,
    metrics.WRITE_IOPS,
)


def find_saturation_episodes(
    samples: DataFrame, min_load: float = 1, max_gap_seconds: int = 3600
) -> DataFrame:
    """Find the contiguous intervals in which an instance had at least ``min_load`` active sessions per vCPU.

    Points are sorted only within a time slice. Only a slice's first and last intervals can continue into another
    slice, so only those are sorted across the instance's full history.
    """
    group_sizes = skew.count_group_rows(
        samples.filter(col("metric") == metrics.LOAD), ["instance"]
    )
    load_points = skew.with_time_slice(
        series.aggregate_points(samples, [metrics.LOAD], keys=["instance"]),
        ["instance"],
        group_sizes,
    )
    slice_window = Window.partitionBy("instance", "slice").orderBy("ts")
    point_intervals = load_points.select(
        "instance",
        "slice",
        (col("value") >= min_load).alias("saturated"),
        col("ts").alias("start_ts"),
        col("ts").alias("end_ts"),
        lit(1).alias("points"),
        col("value").alias("total_load"),
        col("value").alias("peak_load"),
        (
            lag("ts").over(slice_window).isNull()
            | lead("ts").over(slice_window).isNull()
        ).alias("at_edge"),
    )
    slice_intervals = _merge_adjacent_intervals(
        point_intervals, max_gap_seconds
    ).filter(col("saturated") | col("at_edge"))
    episodes = _merge_adjacent_intervals(
        slice_intervals, max_gap_seconds, across_slices=True
    ).filter("saturated")
    avg_load = (col("total_load") / col("points")).alias("avg_load")
    return episodes.select(
        "instance", "start_ts", "end_ts", "points", avg_load, "peak_load"
    )


def _merge_adjacent_intervals(
    intervals: DataFrame, max_gap_seconds: int, across_slices: bool = False
) -> DataFrame:
    """Merge consecutive intervals with the same saturation state, either within each slice or across slices.

    Intervals more than ``max_gap_seconds`` apart are not merged.
    """
    scope = when(~col("at_edge"), col("slice")) if across_slices else col("slice")
    window = Window.partitionBy("instance", "scope").orderBy("start_ts")
    continues_previous = (
        (col("saturated") == lag("saturated").over(window))
        & (
            times.micros_between(lag("end_ts").over(window), "start_ts")
            <= max_gap_seconds * 1_000_000
        )
        & ((col("slice") != lag("slice").over(window)) == across_slices)
    )
    return (
        intervals.withColumn("scope", scope)
        .withColumn(
            "own_start", when(~continues_previous.eqNullSafe(True), col("start_ts"))
        )
        .withColumn("start_ts", F.max("own_start").over(window))
        .groupBy("instance", "scope", "saturated", "start_ts")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("slice", "end_ts", "peak_load", "at_edge")
            ),
            *(F.sum(column).alias(column) for column in ("points", "total_load")),
        )
    )


def compute_load_correlations(samples: DataFrame) -> DataFrame:
    """Compute each run's Pearson correlation between load and each candidate metric, over timestamps with both."""
    readings = series.pivot(samples, (metrics.LOAD, *_LOAD_CORRELATION_METRICS))
    candidate_values = array(
        *(metrics.SOURCE_METRIC_COLUMNS[metric] for metric in _LOAD_CORRELATION_METRICS)
    )
    pairs = readings.select(
        *RUN_KEYS,
        col(metrics.SOURCE_METRIC_COLUMNS[metrics.LOAD]).alias("load"),
        posexplode(candidate_values).alias("suspect", "value"),
    )
    has_variance = (F.min("load") < F.max("load")) & (F.min("value") < F.max("value"))
    # Spark's built-in corr fails in ANSI mode when either column is constant.
    coefficient = try_divide(
        covar_pop("load", "value"), stddev_pop("load") * stddev_pop("value")
    )
    summary = (
        pairs.filter(col("load").isNotNull() & col("value").isNotNull())
        .groupBy(*RUN_KEYS, "suspect")
        .agg(
            count("*").alias("pairs"),
            when((count("*") >= 3) & has_variance, zero_if_tiny(coefficient)).alias(
                "correlation"
            ),
        )
    )
    return summary.select(
        *RUN_KEYS,
        get(lit(list(_LOAD_CORRELATION_METRICS)), "suspect").alias("metric"),
        "pairs",
        "correlation",
    )


def connection_headroom(samples: DataFrame, server_facts: DataFrame) -> DataFrame:
    """Compare each run's peak connection count with ``max_connections`` from `objects.extract_server_facts`.

    A small server starts refusing clients long before the fixed threshold of the connection rule is reached.
    """
    max_connections = spaced_number("value", "bigint").alias("max_connections")
    connection_limits = (
        server_facts.filter(col("fact") == "max_connections")
        .select(*RUN_KEYS, max_connections)
        .filter(col("max_connections") > 0)
    )
    peaks = kpis.find_peaks(
        series.aggregate_points(samples, [metrics.CONNECTIONS]), count=1
    )
    return peaks.join(connection_limits, RUN_KEYS).select(
        *RUN_KEYS,
        "max_connections",
        col("ts").alias("peak_ts"),
        col("value").alias("peak_connections"),
        percent_of(col("value"), "max_connections").alias("used_pct"),
    )


def build_triage_list(
    vitals: DataFrame,
    summaries: DataFrame,
    object_records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Rank each week's CPU-bound and wait-bound runs by descending p95 load, and join in their likely causes.

    Takes `kpis.vitals`, summaries from `slowlog.parse_summaries` and object records.
    """
    rules = build_metric_rules(thresholds)
    diagnosed = vitals.select(
        *RUN_KEYS,
        first_match(
            (rules[rule_id].fires, rule_id)
            for rule_id in ("cpu_saturation", "wait_bound")
        ).alias("diagnosis"),
        col(f"{metrics.CPU}.p95").alias("cpu_p95"),
        col(f"{metrics.LOAD}.p95").alias("load_p95"),
    )
    saturated_runs = materialize(diagnosed.filter(col("diagnosis").isNotNull()))

    top_statements = slowlog.rank_by_measure(summaries, "top_sql_total_time", limit=1)
    top_lock_statements = slowlog.rank_by_measure(
        summaries, "top_sql_lock_total", limit=1
    )
    top_users = slowlog.rank_by_measure(summaries, "top_users_total_time", limit=1)
    top_scanned_tables = objects.largest(object_records, "table_scans", limit=1)
    fragmentation_findings = objects.object_findings(
        object_records.filter(col("dataset") == "table_fragmentation"), thresholds
    )
    diagnostics = (
        top_statements.selectExpr(
            *RUN_KEYS, "statement AS top_statement", "total_query_time_s"
        ),
        top_lock_statements.selectExpr(
            *RUN_KEYS, "statement AS top_lock_statement", "total_lock_time_s"
        ),
        top_users.selectExpr(*RUN_KEYS, "db_user AS top_user"),
        top_scanned_tables.selectExpr(
            *RUN_KEYS, "db AS scan_db", "table_name AS scan_table", "rows_full_scanned"
        ),
        fragmentation_findings.selectExpr(*RUN_KEYS, "true AS fragmented"),
    )
    triage_list = rank_within_groups(
        saturated_runs,
        ["week"],
        [round_for_comparison("load_p95").desc(), "instance"],
        name="priority",
    )
    triage_list = triage_list.select(
        *RUN_KEYS, "diagnosis", "priority", "cpu_p95", "load_p95"
    )
    for diagnostic in diagnostics:
        triage_list = triage_list.join(diagnostic, RUN_KEYS, "left")
    return triage_list.fillna(False, "fragmented")
