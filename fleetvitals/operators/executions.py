"""Analyses of individual slow-log entries, for fleets that ship the raw log rather than summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_sum,
    unix_micros,
    when,
    zeroifnull,
)

from fleetvitals.catalog import RUN_KEYS, metrics
from fleetvitals.catalog.slowlog import LISTINGS, MEASURE_TYPES, DIMENSION_ALIASES
from fleetvitals.functions.numbers import finite_or_null
from fleetvitals.functions.statements import digest, named_tables
from fleetvitals.functions.text import blank_to_null, has_text, lookup
from fleetvitals.functions.times import micros_between
from fleetvitals.operators import (
    intervals,
    kpis,
    objects,
    series,
    skew,
    slowlog,
    time_joins,
)
from fleetvitals.operators.components import find_component_roots
from fleetvitals.operators.percentiles import aggregate_with_percentiles
from fleetvitals.operators.ranking import build_descending_order, rank_within_groups
from fleetvitals.operators.trends import previous_week_value
from fleetvitals.runtime import repartition_small_scan, join_lookup, materialize

# Maps each object dataset to the table-level metric it provides.
TABLE_METRICS = {
    "top_tables": "total_mb",
    "table_fragmentation": "free_pct",
    "table_scans": "rows_full_scanned",
}
# About 70,000 years. Longer durations are capped at this value to prevent timestamp overflow.
_MAX_DURATION_MICROS = 2.0**61


def deduplicate_executions(log_entries: DataFrame) -> DataFrame:
    """Drop executions redelivered by the log shipper, and replace non-finite query and lock times with null."""
    deduplicated = log_entries.dropDuplicates(["execution_id"])
    return deduplicated.withColumns(
        {column: finite_or_null(column) for column in ("query_time_s", "lock_time_s")}
    )


def rollup(log_entries: DataFrame) -> DataFrame:
    """Summarize each run's executions by statement, by user and by client address, all in one aggregation."""
    group_keys = [*RUN_KEYS, "dimension", "subject"]
    dimension_values = arrays_zip(
        lit(list(DIMENSION_ALIASES)),
        array(*(coalesce(column, lit("")) for column in DIMENSION_ALIASES)),
    )

    def explode_dimensions(df: DataFrame) -> DataFrame:
        return df.select("*", inline(dimension_values).alias("dimension", "subject"))

    agg_functions = {"total": try_sum, "avg": avg, "worst": F.max}
    aggregations = {
        f"{prefix}_{column}": aggregate(column)
        for column in ("query_time_s", "lock_time_s", "rows_examined")
        for prefix, aggregate in agg_functions.items()
    }
    summary = aggregate_with_percentiles(
        explode_dimensions(deduplicate_executions(log_entries)),
        group_keys,
        {"p95_query_time_s": ("query_time_s", 0.95)},
        count("*").alias("calls"),
        try_sum("rows_sent").alias("total_rows_sent"),
        *(expr.alias(name) for name, expr in aggregations.items()),
        sizes=skew.count_group_rows(explode_dimensions(log_entries), group_keys),
    )
    total_column, avg_column, *other_columns = aggregations
    return summary.select(
        *group_keys,
        "calls",
        total_column,
        avg_column,
        "p95_query_time_s",
        *other_columns,
        "total_rows_sent",
    )


def rollup_to_summaries(rollup_df: DataFrame) -> DataFrame:
    """Reshape a `rollup` into the seven exported datasets of the slow-log report, each ranked by its measure."""
    dimension = col("dimension")
    datasets_by_subject = {
        subject: lit(
            [
                dataset
                for dataset, listing in LISTINGS.items()
                if listing.subject == subject
            ]
        )
        for subject in DIMENSION_ALIASES
    }
    summaries = rollup_df.withColumn(
        "dataset", explode(lookup(dimension, datasets_by_subject))
    ).withColumns(
        {
            **{
                subject: when(dimension == subject, blank_to_null("subject"))
                for subject in DIMENSION_ALIASES
            },
            **{
                f"{stat}_time_s": col(f"{stat}_query_time_s")
                for stat in ("total", "avg", "p95", "worst")
            },
            "measure": slowlog.primary_measure().cast("double"),
            "source_file": lit("slow log"),
        }
    )
    ranked = rank_within_groups(
        summaries, [*RUN_KEYS, "dataset"], build_descending_order("measure", "subject")
    )
    row_no = col("rank").cast("bigint").alias("row_no")
    return ranked.select(
        *RUN_KEYS,
        "source_file",
        row_no,
        "dataset",
        *DIMENSION_ALIASES,
        *MEASURE_TYPES,
        "measure",
    )


def compute_statement_digests(log_entries: DataFrame) -> DataFrame:
    """Summarize each run's executions by statement digest. Each distinct statement is normalized only once per run."""
    statement_stats = (
        deduplicate_executions(log_entries.filter(has_text("statement")))
        .groupBy(*RUN_KEYS, "statement")
        .agg(
            count("*").alias("calls"),
            count("query_time_s").alias("timed_calls"),
            F.sum("query_time_s").alias("total_query_time_s"),
            F.max("query_time_s").alias("worst_query_time_s"),
            try_sum("rows_examined").alias("total_rows_examined"),
        )
    )
    return statement_stats.groupBy(*RUN_KEYS, digest("statement").alias("digest")).agg(
        F.sum("calls").alias("calls"),
        F.sum("timed_calls").alias("timed_calls"),
        count("*").alias("variants"),
        F.sum("total_query_time_s").alias("total_query_time_s"),
        F.max("worst_query_time_s").alias("worst_query_time_s"),
        try_sum("total_rows_examined").alias("total_rows_examined"),
    )


def find_regressions(
    digest_stats: DataFrame, factor: float = 2, min_calls: int = 5
) -> DataFrame:
    """Return the `compute_statement_digests` rows whose mean query time grew by at least ``factor`` week over week."""
    avg_query_time = col("total_query_time_s") / col("timed_calls")
    frequent_digests = digest_stats.filter(col("timed_calls") >= min_calls).withColumn(
        "avg_query_time_s", avg_query_time
    )
    weekly_stats = struct("timed_calls", "avg_query_time_s")
    with_previous = frequent_digests.withColumn(
        "before", previous_week_value(weekly_stats, "instance", "digest")
    )
    current_avg = col("avg_query_time_s")
    previous_avg = col("before.avg_query_time_s")
    return with_previous.filter(
        (previous_avg > 0) & (current_avg >= factor * previous_avg)
    ).select(
        *RUN_KEYS,
        "digest",
        "timed_calls",
        col("before.timed_calls").alias("previous_calls"),
        current_avg,
        previous_avg.alias("previous_avg_s"),
        (current_avg / previous_avg).alias("slowdown"),
    )


def aggregate_time_by_table(
    log_entries: DataFrame, object_records: DataFrame
) -> DataFrame:
    """Aggregate each run's calls and times by referenced table, and join each table's `TABLE_METRICS`.

    An execution counts in full toward every table it references. Statements do not always qualify a table with its
    database, so each metric is the maximum for that table name across all databases.
    """
    # Extract the table names first, so the statement text stays out of the deduplication shuffle.
    table_refs = log_entries.select(
        "execution_id",
        *RUN_KEYS,
        "query_time_s",
        "lock_time_s",
        explode(named_tables("statement")),
    )
    table_keys = [*RUN_KEYS, "table_name"]
    totals = (
        table_refs.withColumnRenamed("col", "table_name")
        .distinct()
        .groupBy(*table_keys)
        .agg(
            count("*").alias("calls"),
            *(
                F.sum(finite_or_null(column)).alias(f"total_{column}")
                for column in ("query_time_s", "lock_time_s")
            ),
        )
    )
    metric_dfs = (
        objects.to_typed_table(object_records, name).select(*table_keys, metric)
        for name, metric in TABLE_METRICS.items()
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    table_metrics = unioned.groupBy(*table_keys).agg(
        *(F.max(metric).alias(metric) for metric in TABLE_METRICS.values())
    )
    return totals.join(table_metrics, table_keys, "left")


def find_lock_suspects(
    log_entries: DataFrame, min_lock_seconds: float = 1
) -> DataFrame:
    """For each lock wait of at least ``min_lock_seconds``, count the possible blockers and return the most likely one.

    An execution spans from ``ts`` minus its query time to ``ts``, and its lock wait is assumed to be at the start.
    Executions without a valid query time are ignored. The suspects are other executions on the same instance, from any
    week, that overlap the wait and reference one of the same tables. The most likely blocker is the suspect with the
    longest overlap, with ties broken by lowest id.
    """

    def to_micros(seconds_column: str) -> Column:
        return floor(
            least(
                greatest(seconds_column, lit(0.0)) * 1e6 + 0.5,
                lit(_MAX_DURATION_MICROS),
            )
        )

    # Keep only the table names for the overlap join; the statement text is joined back for the selected suspects only.
    timed_executions = repartition_small_scan(
        log_entries.filter(finite_or_null("query_time_s") >= 0), "execution_id"
    ).select(
        col("execution_id").alias("id"),
        col("instance").alias("key"),
        "week",
        "ts",
        finite_or_null("lock_time_s").alias("lock_time_s"),
        named_tables("statement").alias("tags"),
        (unix_micros("ts") - to_micros("query_time_s")).alias("start"),
    )
    execution_intervals = materialize(timed_executions.distinct()).withColumn(
        "end", unix_micros("ts")
    )
    lock_waits = execution_intervals.filter(col("lock_time_s") >= min_lock_seconds)
    lock_waits = lock_waits.withColumn(
        "end", least("end", col("start") + to_micros("lock_time_s"))
    )
    overlaps = materialize(
        intervals.find_overlaps(lock_waits, execution_intervals).withColumnRenamed(
            "longest_id", "suspect_id"
        )
    )

    statements = log_entries.select("execution_id", "statement", "db_user")
    statements = statements.toDF("suspect_id", "suspect_statement", "suspect_user")
    suspect_details = statements.join(
        materialize(overlaps.select("suspect_id").distinct()), "suspect_id", "left_semi"
    ).distinct()
    return lock_waits.join(
        join_lookup(overlaps, suspect_details, ["suspect_id"]), "id", "left"
    ).select(
        col("id").alias("execution_id"),
        col("key").alias("instance"),
        *("week", "ts", "lock_time_s"),
        zeroifnull("overlaps").alias("suspects"),
        *statements.columns,
        (col("longest") / 1e6).alias("overlap_s"),
    )


def with_nearest_sample(
    log_entries: DataFrame,
    metric_series: series.MetricSeries,
    tolerance_seconds: float = 300,
) -> DataFrame:
    """Join each execution to the nearest monitoring sample from the same run, within ``tolerance_seconds``."""
    execution_times = log_entries.select("execution_id", *RUN_KEYS, "ts").distinct()
    output_metrics = {
        "cpu_pct": metrics.CPU,
        "db_load": metrics.LOAD,
        "connections": metrics.CONNECTIONS,
        "total_iops": metrics.TOTAL_IOPS,
    }
    metric_columns = (
        col(metrics.WIDE_COLUMNS[metric]).alias(name)
        for name, metric in output_metrics.items()
    )
    group_sizes = metric_series.reported.select(
        *RUN_KEYS, col("datapoints").alias("group_rows")
    )
    matched = time_joins.nearest(
        execution_times,
        metric_series.readings.select(*RUN_KEYS, "ts", *metric_columns),
        RUN_KEYS,
        tolerance_seconds,
        group_sizes,
    )
    return metric_series.mask_total_iops(
        matched.select(
            *execution_times.columns,
            col("match.ts").alias("sample_ts"),
            (micros_between("ts", "match.ts") / 1e6).alias("gap_s"),
            *(f"match.{name}" for name in output_metrics),
        )
    )


def statements_at_peaks(
    log_entries: DataFrame,
    samples: DataFrame,
    tolerance_seconds: float = 300,
    top_n: int = 3,
) -> DataFrame:
    """Return the top statements by total query time around each of a run's five highest CPU peaks."""
    cpu_peaks = kpis.find_peaks(series.aggregate_points(samples, [metrics.CPU])).select(
        *RUN_KEYS,
        col("rank").alias("peak_rank"),
        col("ts").alias("peak_ts"),
        col("value").alias("cpu_pct"),
    )
    peak_keys = [*RUN_KEYS, "peak_rank", "peak_ts", "cpu_pct"]
    # The join fans out to at most five peaks per execution, and only the few rows near a peak need deduplicating.
    executions_near_peaks = (
        join_lookup(log_entries.filter(has_text("statement")), cpu_peaks, RUN_KEYS)
        .filter(F.abs(micros_between("peak_ts", "ts")) <= tolerance_seconds * 1e6)
        .dropDuplicates(["execution_id", "peak_rank"])
    )
    totals = executions_near_peaks.groupBy(*peak_keys, "statement").agg(
        count("*").alias("calls"),
        F.sum(finite_or_null("query_time_s")).alias("total_query_time_s"),
    )
    top_statements = rank_within_groups(
        totals,
        [*RUN_KEYS, "peak_rank"],
        build_descending_order("total_query_time_s", "statement"),
        top_n,
        "statement_rank",
    )
    return top_statements.select(
        *RUN_KEYS,
        "peak_rank",
        "statement_rank",
        "peak_ts",
        "cpu_pct",
        "statement",
        "calls",
        "total_query_time_s",
    )


def group_instances_by_shared_clients(log_entries: DataFrame) -> DataFrame:
    """Group instances into connected components, where two instances are connected if they share a client address."""
    client_ip = when(has_text("src_ip"), col("src_ip"))
    instance_clients = materialize(
        log_entries.select("instance", client_ip.alias("src_ip")).distinct()
    )
    # Linking each instance to the minimum instance for its address connects them all without generating every pair.
    client_stats = instance_clients.groupBy("src_ip").agg(
        F.min("instance").alias("parent"), count("*").alias("users")
    )
    with_parents = join_lookup(
        instance_clients, client_stats.filter(col("users") > 1), ["src_ip"], "left"
    )
    edges = with_parents.select(col("instance").alias("node"), "parent").filter(
        col("node") != col("parent")
    )
    roots = find_component_roots(edges).toDF("instance", "group_id")
    group_sizes = roots.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    shared_client_counts = with_parents.groupBy("instance").agg(
        count("users").alias("shared_clients")
    )
    members = shared_client_counts.join(roots, "instance", "left").withColumn(
        "group_id", coalesce("group_id", "instance")
    )
    with_sizes = join_lookup(members, group_sizes, ["group_id"], "left").fillna(
        1, "group_size"
    )
    return with_sizes.select("instance", "group_id", "group_size", "shared_clients")
