"""Compute KPIs and find the peaks of each run's monitoring time series."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    stack,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fleetvitals.catalog import RUN_KEYS, metrics
from fleetvitals.catalog.metrics import WIDE_COLUMNS
from fleetvitals.functions.times import utc_day
from fleetvitals.operators import series
from fleetvitals.operators.percentiles import (
    aggregate_prepartitioned,
    aggregate_with_percentiles,
)
from fleetvitals.operators.placement import RUN_KEY
from fleetvitals.operators.ranking import rank_within_groups
from fleetvitals.runtime import with_columns_evaluated_once, join_lookup, materialize
from fleetvitals.sizing import small_tasks, estimate_task_count


class KpiDefinition(NamedTuple):
    """A KPI's source metric, its derived column (if any), and the condition for the runs it applies to."""

    unit: str | None
    source: str
    scale: float = 1
    column: str | None = None
    applies: Callable[[], Column] | None = None

    def value(self) -> Column:
        value = col(self.column or WIDE_COLUMNS[self.source])
        return value if self.scale == 1 else value * self.scale

    def of_source(self, source_value: Column) -> Column:
        """Convert a source metric value to the KPI's value. The mapping is linear and may be increasing or decreasing."""
        return (
            series.build_headroom_columns(self.source, source_value)[self.column]
            if self.column
            else source_value * self.scale
        )


KPIS = {
    metrics.CPU: KpiDefinition("%", metrics.CPU),
    metrics.LOAD: KpiDefinition("AAS/vCPU", metrics.LOAD),
    metrics.CONNECTIONS: KpiDefinition("connections", metrics.CONNECTIONS),
    metrics.FREE_MEMORY: KpiDefinition(
        "GiB", metrics.FREE_MEMORY, scale=1 / metrics.GIB
    ),
    "MemFreePct": KpiDefinition(
        "%",
        metrics.FREE_MEMORY,
        column="mem_free_pct",
        applies=series.has_memory_headroom,
    ),
    "StorageFreeGiB": KpiDefinition(
        "GiB",
        metrics.FREE_STORAGE,
        column="storage_free_gib",
        applies=series.has_storage_headroom,
    ),
    "StorageFreePct": KpiDefinition(
        "%",
        metrics.FREE_STORAGE,
        column="storage_free_pct",
        applies=series.has_storage_headroom,
    ),
    "StorageUsedPct": KpiDefinition(
        "%",
        metrics.FREE_STORAGE,
        column="storage_used_pct",
        applies=series.has_storage_headroom,
    ),
    metrics.TOTAL_IOPS: KpiDefinition(
        "IOPS", metrics.TOTAL_IOPS, applies=lambda: col("is_rds")
    ),
    metrics.READ_LATENCY: KpiDefinition("ms", metrics.READ_LATENCY, scale=1000),
    metrics.WRITE_LATENCY: KpiDefinition("ms", metrics.WRITE_LATENCY, scale=1000),
    metrics.CAPACITY: KpiDefinition(
        None, metrics.CAPACITY, applies=lambda: col("is_serverless")
    ),
    metrics.ACU: KpiDefinition(None, metrics.ACU, applies=lambda: col("is_serverless")),
}


def build_monitored_runs(reported: DataFrame, modes: DataFrame) -> DataFrame:
    """Return the engine, capacities and reported metrics of each run that has samples."""
    return materialize(modes.join(reported, RUN_KEYS))


def vitals(
    readings: DataFrame,
    monitored_runs: DataFrame,
    reported: DataFrame | None = None,
    settled: DataFrame | None = None,
) -> DataFrame:
    """Return one row per monitored run with ``sample_times``, ``first_ts``, ``last_ts`` and a struct per KPI in `KPIS`.

    Each struct holds the series' ``points``, ``min``, ``avg``, exact ``p95`` and ``max``, and is null where the KPI
    does not apply. Only the source metrics are aggregated, in a single aggregation; units and capacities are then
    applied to one row per run. Pass `series.Series.reported` if ``readings`` includes unmonitored runs. ``settled``
    holds pre-partitioned readings of additional runs (see `operators.placement`), aggregated without a shuffle.
    """
    source_columns = list(
        dict.fromkeys(WIDE_COLUMNS[kpi.source] for kpi in KPIS.values())
    )
    stats_template = "named_struct('points', count({0}), 'min', min({0}), 'avg', avg({0}), 'max', max({0})) AS {0}"
    aggregations = (
        {
            f"{source}_p{percent}": (source, percent / 100)
            for source in source_columns
            for percent in (5, 95)
        },
        F.count("*").alias("sample_times"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *(expr(stats_template.format(source)) for source in source_columns),
    )
    group_sizes = (monitored_runs if reported is None else reported).select(
        *RUN_KEYS, col("datapoints").alias("group_rows")
    )
    summary = aggregate_with_percentiles(
        readings.select(*RUN_KEYS, "ts", *source_columns),
        RUN_KEYS,
        *aggregations,
        sizes=group_sizes,
    )
    if settled is not None:
        summary = summary.unionByName(
            aggregate_prepartitioned(settled, [RUN_KEY, *RUN_KEYS], *aggregations).drop(
                RUN_KEY
            )
        )

    def convert_source_stats(kpi: KpiDefinition) -> Column:
        source_stats = expr(
            "array({0}.min, {0}_p5, {0}.avg, {0}_p95, {0}.max)".format(
                WIDE_COLUMNS[kpi.source]
            )
        )
        return transform(source_stats, lambda stat: kpi.of_source(stat))

    def build_kpi_struct(name: str, kpi: KpiDefinition) -> Column:
        is_applicable = (
            series.has_metric(kpi.source) & kpi.applies()
            if kpi.applies
            else series.has_metric(kpi.source)
        )
        # If the KPI decreases as its source increases, min/max and p5/p95 are swapped.
        fields = (
            f"zeroifnull({WIDE_COLUMNS[kpi.source]}.points) AS points, least({name}[0], {name}[4]) AS min, "
            f"{name}[2] AS avg, greatest({name}[1], {name}[3]) AS p95, greatest({name}[0], {name}[4]) AS max"
        )
        return when(is_applicable, expr(f"struct({fields})")).alias(name)

    runs = with_columns_evaluated_once(
        monitored_runs.join(summary, RUN_KEYS, "left"),
        **{name: convert_source_stats(kpi) for name, kpi in KPIS.items()},
    )
    return runs.select(
        *monitored_runs.columns,
        zeroifnull("sample_times").alias("sample_times"),
        "first_ts",
        "last_ts",
        *(build_kpi_struct(name, kpi) for name, kpi in KPIS.items()),
    )


def build_kpi_table(run_vitals: DataFrame) -> DataFrame:
    """Unpivot the output of `vitals` into one row per run and applicable KPI."""
    entries = arrays_zip(
        lit(list(KPIS)), lit([kpi.unit for kpi in KPIS.values()]), array(*KPIS)
    )
    rows = run_vitals.select(
        *RUN_KEYS, inline(entries).alias("metric", "unit", "figures")
    )
    statistics = (
        col(f"figures.{name}").alias(f"{name}_value")
        for name in ("min", "avg", "p95", "max")
    )
    return rows.filter(col("figures").isNotNull()).select(
        *RUN_KEYS, "metric", "unit", "figures.points", *statistics
    )


def find_peaks(
    points: DataFrame, directions: Sequence[str] = ("max",), count: int = 5
) -> DataFrame:
    """Return the highest ('max') or lowest ('min') `series.aggregate_points` per run and metric, earliest first on ties."""
    with_direction = points.withColumn("direction", explode(lit(list(directions))))
    sort_key = when(col("direction") == "max", -col("value")).otherwise(col("value"))
    keys = [*RUN_KEYS, "metric", "direction"]
    return rank_within_groups(with_direction, keys, [sort_key, "ts"], count).select(
        *keys, "rank", "ts", "value"
    )


def find_all_peaks(samples: DataFrame, count: int = 5) -> DataFrame:
    """Apply `find_peaks` in both directions to every metric, known or not. The task count scales with the sample count.

    Peaks of the known metrics are computed eagerly. The other series are reduced per day before they are ranked.
    """
    directions = ("max", "min")
    day_keys = [*RUN_KEYS, "day"]
    with small_tasks(samples):
        known_peaks = materialize(
            find_peaks(
                _filter_peak_candidates(series.pivot(samples), count), directions, count
            )
        )
    unknown_samples = samples.filter(
        ~col("metric").isin(*metrics.SOURCE_METRIC_COLUMNS)
    ).withColumn("day", utc_day("ts"))
    unknown_points = series.aggregate_points(
        unknown_samples.repartition(
            estimate_task_count(unknown_samples), *day_keys, "metric"
        ),
        keys=day_keys,
    )
    return known_peaks.unionByName(find_peaks(unknown_points, directions, count))


def get_peak_snapshots(
    readings: DataFrame, monitored_runs: DataFrame, count: int = 5
) -> DataFrame:
    """Return the key metrics at the exact timestamps of each run's highest CPU and load peaks."""
    cpu = WIDE_COLUMNS[metrics.CPU]
    load = WIDE_COLUMNS[metrics.LOAD]
    events = readings.select(
        "*", stack(lit(2), lit("cpu"), cpu, lit("load"), load).alias("event", "height")
    )
    top_events = rank_within_groups(
        events.filter(col("height").isNotNull()),
        [*RUN_KEYS, "event"],
        [desc("height"), "ts"],
        count,
    )
    return series.with_headroom(top_events, monitored_runs).select(
        *RUN_KEYS,
        "event",
        "rank",
        "ts",
        col(cpu).alias("cpu_pct"),
        col(load).alias("db_load"),
        KPIS[metrics.CONNECTIONS].value().alias("connections"),
        "total_iops",
        KPIS[metrics.READ_LATENCY].value().alias("read_latency_ms"),
        KPIS[metrics.WRITE_LATENCY].value().alias("write_latency_ms"),
        "mem_free_pct",
        "storage_free_pct",
    )


def _filter_peak_candidates(readings: DataFrame, count: int) -> DataFrame:
    """Keep only the points that could be among a series' extremes, to avoid sorting the entire series.

    Each run's timestamps are hashed into buckets. If ``count`` buckets reach a given value, no lower value can be among
    the top ``count``. The same reasoning applies to the minima.
    """
    columns = metrics.SOURCE_METRIC_COLUMNS.values()
    bucket_extremes = readings.groupBy(
        *RUN_KEYS, pmod(xxhash64("ts"), lit(2 * count))
    ).agg(
        *(
            expr(f"{extreme}({column}) AS {extreme}_{column}")
            for extreme in ("min", "max")
            for column in columns
        )
    )

    def compute_cutoffs(extreme: str) -> Column:
        sorted_extremes = (
            sort_array(collect_list(f"{extreme}_{column}"), asc=extreme == "min")
            for column in columns
        )
        return array(*(get(values, count - 1) for values in sorted_extremes))

    cutoffs = bucket_extremes.groupBy(*RUN_KEYS).agg(
        compute_cutoffs("min").alias("lows"), compute_cutoffs("max").alias("highs")
    )
    with_cutoffs = join_lookup(readings, cutoffs, RUN_KEYS)
    points = with_cutoffs.select(
        *RUN_KEYS,
        "ts",
        "lows",
        "highs",
        posexplode(array(*columns)).alias("index", "value"),
    )
    value = col("value")
    is_between_cutoffs = (value > get("lows", "index")) & (
        value < get("highs", "index")
    )
    candidates = points.filter(value.isNotNull() & ~is_between_cutoffs.eqNullSafe(True))
    return candidates.select(
        *RUN_KEYS,
        get(lit(list(metrics.SOURCE_METRIC_COLUMNS)), "index").alias("metric"),
        "ts",
        "value",
    )
