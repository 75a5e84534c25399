"""Reshape monitoring samples into per-metric points, wide time series per run, and capacity headroom."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from fleetvitals.catalog import RUN_KEYS
from fleetvitals.catalog.metrics import (
    FREE_MEMORY,
    FREE_STORAGE,
    GIB,
    SOURCE_METRIC_COLUMNS,
    READ_IOPS,
    TOTAL_IOPS,
    WRITE_IOPS,
)
from fleetvitals.functions.numbers import is_finite
from fleetvitals.operators.placement import RUN_KEY, join_runs
from fleetvitals.runtime import join_lookup

MEMORY_HEADROOM_COLUMNS = ["mem_free_gib", "mem_free_pct"]
STORAGE_HEADROOM_COLUMNS = [
    "storage_free_gib",
    "storage_used_gib",
    "storage_free_pct",
    "storage_used_pct",
]


@dataclass(frozen=True)
class MetricSeries:
    """Monitoring time series for multiple runs.

    ``readings`` has one row per run and ``ts``, and one column per metric. A null there does not distinguish a metric
    that was never exported from one without values, so ``reported`` has one row per run with its ``metrics`` and its
    ``datapoints`` count, an upper bound on its number of readings. Total IOPS is valid only for runs that list it in
    ``metrics``.
    """

    readings: DataFrame
    reported: DataFrame

    @classmethod
    def from_samples(
        cls, samples: DataFrame, counts: DataFrame | None = None
    ) -> MetricSeries:
        """Pivot long-format samples. Pass ``counts`` to reuse an existing `count_datapoints` result."""
        counts = count_datapoints(samples) if counts is None else counts
        total_iops = zeroifnull("read_iops") + zeroifnull("write_iops")
        return cls(
            pivot(samples).withColumn("total_iops", total_iops),
            collect_reported_metrics(counts),
        )

    @classmethod
    def from_sheets(cls, rows: DataFrame, sheets: DataFrame) -> MetricSeries:
        """Use the rows of manually created sheets as is; both arguments come from `sources.wide_sheets`.

        Duplicate timestamps are kept. A non-empty sheet reports every metric that it has a column for.
        """
        counts = rows.groupBy(*RUN_KEYS).agg(count("*").alias("datapoints"))
        return cls(
            rows.drop("row_no"),
            sheets.select(*RUN_KEYS, "metrics").join(counts, RUN_KEYS),
        )

    def wide(self) -> DataFrame:
        """Return the readings, with total IOPS set to null for runs that do not report it."""
        return self.mask_total_iops(self.readings)

    def mask_total_iops(self, rows: DataFrame) -> DataFrame:
        """Set ``total_iops`` to null for runs that do not report it; ``rows`` must come from the readings."""
        runs_without_total = self.reported.filter(~has_metric(TOTAL_IOPS)).select(
            *RUN_KEYS, lit(True).alias("lacks_total")
        )
        total_iops = when(col("lacks_total").isNull(), col("total_iops"))
        return (
            join_lookup(rows, runs_without_total, RUN_KEYS, "left")
            .withColumn("total_iops", total_iops)
            .select(*rows.columns)
        )

    def filled_from(self, fallback: MetricSeries) -> MetricSeries:
        """Union this series with the runs in ``fallback`` that it does not already contain."""
        return MetricSeries(
            self.readings.unionByName(
                join_lookup(fallback.readings, self.reported, RUN_KEYS, "left_anti")
            ),
            self.reported.unionByName(
                fallback.reported.join(self.reported, RUN_KEYS, "left_anti")
            ),
        )


def filter_finite_samples(
    samples: DataFrame, metrics: Iterable[str] | None = None
) -> DataFrame:
    """Keep the samples with a finite value, optionally restricted to ``metrics``."""
    samples = samples.filter(is_finite("value"))
    return samples if metrics is None else samples.filter(col("metric").isin(*metrics))


def aggregate_points(
    samples: DataFrame,
    metrics: Iterable[str] | None = None,
    keys: Sequence[str] = RUN_KEYS,
) -> DataFrame:
    """Average ``value`` by ``keys``, metric and timestamp, across resources, statistics and duplicates."""
    return (
        filter_finite_samples(samples, metrics)
        .groupBy(*keys, "metric", "ts")
        .agg(avg("value").alias("value"))
    )


def pivot(
    samples: DataFrame,
    metrics: Collection[str] = SOURCE_METRIC_COLUMNS,
    keys: Sequence[str] = RUN_KEYS,
) -> DataFrame:
    """Pivot known metrics into columns of mean values, with one row per ``keys`` and timestamp that has a finite value.

    The metrics of each timestamp are combined map-side, so this shuffles far fewer rows than `aggregate_points`.
    """
    means = (
        _metric_mean(metric).alias(SOURCE_METRIC_COLUMNS[metric]) for metric in metrics
    )
    return filter_finite_samples(samples, metrics).groupBy(*keys, "ts").agg(*means)


def count_datapoints(samples: DataFrame) -> DataFrame:
    """Count the rows per run and metric, including those with a null value."""
    return samples.groupBy(*RUN_KEYS, "metric").agg(count("*").alias("datapoints"))


def collect_reported_metrics(counts: DataFrame) -> DataFrame:
    """Aggregate the output of `count_datapoints` into `MetricSeries.reported`."""
    reported_metric = when(
        col("metric").isin(*SOURCE_METRIC_COLUMNS) & (col("datapoints") > 0),
        col("metric"),
    )
    runs = counts.groupBy(*RUN_KEYS).agg(
        collect_set(reported_metric).alias("metrics"),
        F.sum("datapoints").alias("datapoints"),
    )
    can_derive_total = has_metric(READ_IOPS) & has_metric(WRITE_IOPS)
    metrics = when(can_derive_total, array_append("metrics", TOTAL_IOPS)).otherwise(
        col("metrics")
    )
    return runs.filter(col("datapoints") > 0).withColumn("metrics", metrics)


def has_metric(metric: str) -> Column:
    """Check whether a `MetricSeries.reported` row lists the metric."""
    return array_contains("metrics", metric)


def derive_total_iops(samples: DataFrame) -> DataFrame:
    """Sum read and write IOPS into long-format samples per resource, for runs with finite values of both."""
    iops = filter_finite_samples(samples, (READ_IOPS, WRITE_IOPS))
    run_coverage = iops.groupBy(*RUN_KEYS).agg(
        (
            bool_or(col("metric") == READ_IOPS) & bool_or(col("metric") == WRITE_IOPS)
        ).alias("has_both")
    )
    total_iops = zeroifnull(_metric_mean(READ_IOPS)) + zeroifnull(
        _metric_mean(WRITE_IOPS)
    )
    totals = (
        iops.fillna("", "resource_id")
        .groupBy(*RUN_KEYS, "resource_id", "ts")
        .agg(total_iops.alias("value"))
    )
    return join_lookup(
        totals, run_coverage.filter("has_both"), RUN_KEYS, "left_semi"
    ).select(
        *RUN_KEYS,
        "resource_id",
        "ts",
        lit(TOTAL_IOPS).alias("metric"),
        lit("DERIVADO").alias("stat"),
        lit("DERIVED").alias("source_file"),
        "value",
    )


def with_total_iops(samples: DataFrame) -> DataFrame:
    """Append the rows from `derive_total_iops` to the unchanged long-format samples."""
    return samples.unionByName(derive_total_iops(samples), allowMissingColumns=True)


def is_capacity_known(capacity_column: str) -> Column:
    """Check that a capacity is neither null nor zero; sheets use both blanks and zeros for unknown values."""
    return zeroifnull(capacity_column) != 0


def has_memory_headroom() -> Column:
    return is_capacity_known("ram_gib")


def has_storage_headroom() -> Column:
    """Check whether storage headroom can be computed. Aurora volumes grow automatically, so it applies only to RDS."""
    return col("is_rds") & is_capacity_known("allocated_storage_gib")


def memory_headroom(samples: DataFrame, engine_modes: DataFrame) -> DataFrame:
    """Compute free memory over time for the runs in `inventory.resolve_engine_modes` with a known RAM size."""
    free_memory = join_lookup(
        aggregate_points(samples, [FREE_MEMORY]),
        engine_modes.filter(has_memory_headroom()),
        RUN_KEYS,
    )
    return free_memory.withColumns(_memory_headroom_columns(col("value"))).select(
        *RUN_KEYS, "ts", "ram_gib", *MEMORY_HEADROOM_COLUMNS
    )


def compute_storage_headroom(samples: DataFrame, engine_modes: DataFrame) -> DataFrame:
    """Compute free and used storage over time for RDS runs in `inventory.resolve_engine_modes` with a known allocation."""
    free_storage = join_lookup(
        aggregate_points(samples, [FREE_STORAGE]),
        engine_modes.filter(has_storage_headroom()),
        RUN_KEYS,
    )
    return free_storage.withColumns(_storage_headroom_columns(col("value"))).select(
        *RUN_KEYS, "ts", *STORAGE_HEADROOM_COLUMNS
    )


def with_headroom(readings: DataFrame, monitored_runs: DataFrame) -> DataFrame:
    """Return the wide series of the runs in `kpis.build_monitored_runs`, with memory and storage headroom if known."""
    derived_columns = {
        "total_iops": when(has_metric(TOTAL_IOPS), col("total_iops")),
        **build_headroom_columns(FREE_MEMORY, col(SOURCE_METRIC_COLUMNS[FREE_MEMORY])),
        **build_headroom_columns(
            FREE_STORAGE, col(SOURCE_METRIC_COLUMNS[FREE_STORAGE])
        ),
    }
    return (
        join_runs(readings, monitored_runs)
        .withColumns(derived_columns)
        .drop(RUN_KEY, *monitored_runs.drop(*RUN_KEYS).columns)
    )


def build_headroom_columns(metric: str, free_bytes: Column) -> dict[str, Column]:
    """Build the headroom columns for free memory or storage; they are null if the run's capacity is unknown."""
    if metric == FREE_MEMORY:
        return _memory_headroom_columns(when(has_memory_headroom(), free_bytes))
    return _storage_headroom_columns(when(has_storage_headroom(), free_bytes))


def _metric_mean(metric: str) -> Column:
    return avg(when(col("metric") == metric, col("value")))


def _memory_headroom_columns(free_bytes: Column) -> dict[str, Column]:
    free_gib = free_bytes / GIB
    return {
        "mem_free_gib": free_gib,
        "mem_free_pct": try_divide(100 * free_gib, col("ram_gib")),
    }


def _storage_headroom_columns(free_bytes: Column) -> dict[str, Column]:
    free_gib = free_bytes / GIB
    allocated_gib = col("allocated_storage_gib")
    free_pct = try_divide(100 * free_gib, allocated_gib)
    # The used percentage is intentionally not clamped: a negative value shows that the sheet's allocation is stale.
    return {
        "storage_free_gib": free_gib,
        "storage_used_gib": when(free_gib > allocated_gib, 0.0).otherwise(
            allocated_gib - free_gib
        ),
        "storage_free_pct": free_pct,
        "storage_used_pct": 100 - free_pct,
    }
