"""Forecasting and anomaly detection based on historical monitoring time series."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    max_by,
    regr_slope,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from fleetvitals.catalog import RUN_KEYS, metrics
from fleetvitals.functions import times
from fleetvitals.functions.numbers import round_for_comparison, zero_if_tiny
from fleetvitals.operators import series, skew
from fleetvitals.operators.percentiles import aggregate_with_percentiles
from fleetvitals.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from fleetvitals.operators.trends import previous_week_value
from fleetvitals.runtime import checkpoint, join_lookup, materialize

# Fallback without usable history: the log-odds of high CPU are 0 at the threshold and rise by 1 per ten percentage points.
_PRIOR_SLOPE = 0.1


def forecast_storage_exhaustion(samples: DataFrame, min_points: int = 3) -> DataFrame:
    """Fit a linear trend to each run's free storage and, if the slope is negative, estimate the days until it is full."""
    # Measure days from the run's week rather than from the epoch, for better floating-point precision.
    days = (
        unix_micros("ts")
        - unix_date("week").cast("bigint") * times.SECONDS_PER_DAY * 1_000_000
    ) / (times.SECONDS_PER_DAY * 1e6)
    free_storage = series.aggregate_points(samples, [metrics.FREE_STORAGE]).withColumns(
        {"days": days, "gib": col("value") / metrics.GIB}
    )
    storage_trends = free_storage.groupBy(*RUN_KEYS).agg(
        count("*").alias("points"),
        F.max("ts").alias("last_ts"),
        max_by("gib", "ts").alias("last_free_gib"),
        zero_if_tiny(regr_slope("gib", "days")).alias("slope_gib_per_day"),
    )
    slope = col("slope_gib_per_day")
    days_to_full = when(slope < 0, col("last_free_gib") / -slope)
    return storage_trends.filter(col("points") >= min_points).withColumn(
        "days_to_full", days_to_full
    )


def detect_anomalies(
    samples: DataFrame, max_score: float = 5.189, min_training_points: int = 7
) -> DataFrame:
    """Return the points in each instance's latest week that are outliers against its baseline for that hour of the day.

    The baseline is the median of the earlier weeks and the spread is their median absolute deviation (MAD), both of
    which are robust to past incidents. The default ``max_score`` corresponds to a modified z-score of 3.5.
    """
    hour_keys = ["instance", "hour"]
    metric_columns = {
        metric: metrics.SOURCE_METRIC_COLUMNS[metric]
        for metric in metrics.WORKLOAD_METRICS
    }
    latest_weeks = materialize(
        samples.groupBy("instance").agg(F.max("week").alias("newest_week"))
    )
    readings = series.pivot(samples, metrics.WORKLOAD_METRICS).withColumn(
        "hour", times.utc_hour("ts")
    )
    readings = checkpoint(join_lookup(readings, latest_weeks, ["instance"]))
    history = readings.filter(col("week") < col("newest_week"))
    group_sizes = checkpoint(skew.count_group_rows(history, hour_keys))

    medians = {
        f"{column}_baseline": (column, 0.5) for column in metric_columns.values()
    }
    counts = (
        count(column).alias(f"{column}_training_points")
        for column in metric_columns.values()
    )
    baselines = materialize(
        aggregate_with_percentiles(
            history, hour_keys, medians, *counts, sizes=group_sizes
        )
    )
    deviation_exprs = {
        column: F.abs(col(column) - col(f"{column}_baseline"))
        for column in metric_columns.values()
    }
    medians = {f"{column}_spread": (column, 0.5) for column in metric_columns.values()}
    deviations = join_lookup(history, baselines, hour_keys).withColumns(deviation_exprs)
    hourly_stats = baselines.join(
        aggregate_with_percentiles(deviations, hour_keys, medians, sizes=group_sizes),
        hour_keys,
    )

    latest_with_stats = join_lookup(
        readings.filter(col("week") == col("newest_week")), hourly_stats, hour_keys
    )
    metric_structs = (
        struct(
            lit(metric).alias("metric"),
            "ts",
            col(column).alias("value"),
            *(
                col(f"{column}_{stat}").alias(stat)
                for stat in ("baseline", "spread", "training_points")
            ),
        )
        for metric, column in metric_columns.items()
    )
    score = try_divide(col("value") - col("baseline"), col("spread"))
    scored = latest_with_stats.select(
        *RUN_KEYS, inline(array(*metric_structs))
    ).withColumn("score", score)
    return scored.filter(
        (col("training_points") >= min_training_points) & (F.abs("score") > max_score)
    )


def predict_cpu_pressure(
    samples: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each instance's predicted probability of high CPU in the fleet's latest week, with the actual outcome.

    A logistic regression is trained on all earlier pairs of consecutive weeks, using the previous week's p95 as its
    feature. The latest week is held out from training, so ``actual_high`` is an out-of-sample test of the prediction.
    """
    group_sizes = checkpoint(
        samples.groupBy(*RUN_KEYS).agg(
            count_if(col("metric") == metrics.CPU).alias("group_rows")
        )
    )
    weekly_p95 = aggregate_with_percentiles(
        series.aggregate_points(samples, [metrics.CPU]),
        RUN_KEYS,
        {"p95": ("value", 0.95)},
        sizes=group_sizes,
    )
    week_pairs = weekly_p95.select(
        *RUN_KEYS,
        previous_week_value("p95", "instance").alias("previous_cpu_p95"),
        (round_for_comparison("p95") >= thresholds.cpu_p95).alias("actual_high"),
    )
    week_pairs = checkpoint(week_pairs.filter(col("previous_cpu_p95").isNotNull()))
    latest_week = lit(group_sizes.agg(F.max("week")).first()[0])
    excess_cpu = col("previous_cpu_p95") - thresholds.cpu_p95
    log_odds = _fit_log_odds(week_pairs.filter(col("week") < latest_week), excess_cpu)
    return week_pairs.filter(col("week") == latest_week).select(
        *RUN_KEYS,
        "previous_cpu_p95",
        (1 / (1 + exp(-log_odds))).alias("probability"),
        "actual_high",
    )


def _fit_log_odds(history: DataFrame, excess_cpu: Column) -> Column:
    """Return the fitted log-odds, or the prior if the history lacks either class or the fitted slope is not positive."""
    training_df = history.select(
        array_to_vector(array(excess_cpu)).alias("features"),
        col("actual_high").cast("double").alias("label"),
    )
    if training_df.agg(F.min("label") < F.max("label")).first()[0]:
        # Regularization keeps the slope finite when the classes are perfectly separable.
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df)
        if model.coefficients[0] > 0:
            return model.intercept + float(model.coefficients[0]) * excess_cpu
    return _PRIOR_SLOPE * excess_cpu
