"""Approximate fleet-wide statistics computed from mergeable sketches.

Each group here (a metric, a week) holds a large share of all rows. Every task reduces its part of a group to a
fixed-size sketch, so only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from fleetvitals.functions.numbers import is_finite
from fleetvitals.functions.text import has_text
from fleetvitals.operators.executions import deduplicate_executions
from fleetvitals.operators.series import filter_finite_samples

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2^14 registers, for a standard error of 0.8% in distinct counts.
_REGISTER_BITS = 14


def estimate_metric_percentiles(samples: DataFrame) -> DataFrame:
    """Compute each metric's fleet-wide range and approximate median, p95 and p99, per week and for 'all' weeks."""
    grouped = filter_finite_samples(samples).groupingSets(
        [["metric", "week"], ["metric"]], "metric", "week"
    )
    summary = grouped.agg(
        count("*").alias("samples"),
        F.min("value").alias("min_value"),
        percentile_approx("value", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max("value").alias("max_value"),
    )
    return summary.select(
        "metric",
        _period_label(),
        "samples",
        "min_value",
        *_unpack_quantiles("p50", "p95", "p99"),
        "max_value",
    )


def estimate_statement_percentiles(raw_executions: DataFrame) -> DataFrame:
    """Estimate the median and p95 query time of each statement, across all instances and weeks."""
    executions = deduplicate_executions(
        raw_executions.filter(has_text("statement") & is_finite("query_time_s"))
    )
    summary = executions.groupBy("statement").agg(
        count("*").alias("calls"),
        percentile_approx("query_time_s", [0.5, 0.95], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max("query_time_s").alias("worst_time_s"),
    )
    return summary.select(
        "statement",
        "calls",
        *_unpack_quantiles("p50_time_s", "p95_time_s"),
        "worst_time_s",
    )


def estimate_distinct_workload(raw_executions: DataFrame) -> DataFrame:
    """Estimate distinct statements and clients per instance and week with HyperLogLog.

    The 'all' period merges the weekly sketches.
    """
    columns_by_alias = {
        "distinct_statements": "statement",
        "distinct_clients": "src_ip",
    }
    weekly_sketches = raw_executions.groupBy("instance", "week").agg(
        *(
            hll_sketch_agg(when(has_text(column), col(column)), _REGISTER_BITS).alias(
                name
            )
            for name, column in columns_by_alias.items()
        ),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    estimates = weekly_sketches.groupingSets(
        [["instance", "week"], ["instance"]], "instance", "week"
    ).agg(
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in columns_by_alias
        ),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return estimates.select(
        "instance", _period_label(), *columns_by_alias, "first_ts", "last_ts"
    )


def find_frequent_statements(
    raw_executions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every statement with at least ``min_share`` of a week's executions, and none with less than half of that.

    The frequent-items sketch has an error of at most 3.5 * executions / counters. With 40 / ``min_share`` counters,
    that is under a tenth of ``min_share``, so a cutoff at three quarters of ``min_share`` meets both guarantees.
    """
    executions = deduplicate_executions(raw_executions.filter(has_text("statement")))
    top_k = expr(
        f"approx_top_k(statement, {round(2 / min_share)}, {round(40 / min_share)})"
    )
    weekly_top_k = executions.groupBy("week").agg(
        top_k.alias("top"), count("*").alias("week_calls")
    )
    statements = weekly_top_k.select(
        "week", inline("top").alias("statement", "estimated_calls"), "week_calls"
    )
    return statements.filter(
        col("estimated_calls") >= 0.75 * min_share * col("week_calls")
    )


def _period_label() -> Column:
    return coalesce(col("week").cast("string"), lit("all")).alias("period")


def _unpack_quantiles(*names: str) -> list[Column]:
    return [col("quantiles")[index].alias(name) for index, name in enumerate(names)]
