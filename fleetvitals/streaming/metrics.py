"""Streaming jobs for monitoring metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from fleetvitals.catalog import METRICS, RUN_KEYS, RUN_SCHEMA, metrics
from fleetvitals.functions import times
from fleetvitals.functions.numbers import finite_or_null
from fleetvitals.functions.text import first_match, lookup
from fleetvitals.operators.rules import DEFAULT_THRESHOLDS, Thresholds, percent_of
from fleetvitals.operators.series import filter_finite_samples
from fleetvitals.operators.thinning import prefilter_latest_records
from fleetvitals.plans import warehouse
from fleetvitals.runtime import (
    repartition_small_scan,
    cached,
    join_lookup,
    materialize,
    scratch_space,
)
from fleetvitals.sources import metric_exports, pieces, trees
from fleetvitals.sources.arrivals import stream_arrivals
from fleetvitals.sources.landing import DEFAULT_LAYOUT, LandingTable, Layout, path_parts
from fleetvitals.sources.store import Load, Table
from fleetvitals.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Parses metric exports as they land and maintains an audit table of files and datapoints per run and metric."""

    tables = {
        "samples": Table(f"{RUN_SCHEMA}, {warehouse.METRIC_SCHEMAS['samples']}"),
        "audit": Table(
            f"{RUN_SCHEMA}, metric string, files bigint, datapoints bigint, valued bigint, first_ts timestamp, "
            "last_ts timestamp, max_value double, last_file_at timestamp",
            key=(*RUN_KEYS, "metric"),
        ),
    }

    def prepare(self, files: DataFrame, runs: DataFrame) -> DataFrame:
        return metric_exports.classify_exports(
            LandingTable(files).inputs(runs, [METRICS])
        ).filter("included")

    def apply(self, load: Load, batch: DataFrame) -> None:
        self.ingest(load, repartition_small_scan(batch, "path"))

    def ingest(self, load: Load, exports: DataFrame) -> None:
        series_keys = [*RUN_KEYS, "metric"]
        samples = load.append("samples", metric_exports.parse_datapoints(exports))
        file_stats = exports.groupBy(*series_keys).agg(
            count_if(col("piece") == 0).alias("files"),
            F.max("modified_at").alias("last_file_at"),
        )
        sample_stats = samples.groupBy(*series_keys).agg(
            count("*").alias("datapoints"),
            count("value").alias("valued"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("value").alias("max_value"),
        )
        self.accumulate(
            load,
            "audit",
            file_stats.join(sample_stats, series_keys, "left").fillna(
                0, ["datapoints", "valued"]
            ),
            **dict.fromkeys(("files", "datapoints", "valued"), F.sum),
            **dict.fromkeys(("last_ts", "max_value", "last_file_at"), F.max),
            first_ts=F.min,
        )

    def result(self) -> DataFrame:
        return self.store.read("audit")


class FolderExportIngest(ExportIngest):
    """`ExportIngest` for a filesystem landing folder, using `stream_arrivals` to watch each run's export folder.

    Each path is ingested once. ``pacing`` options control when a file is considered complete and the maximum batch
    size. A file that disappears between discovery and processing is recorded in the ``rejected`` table.
    """

    tables = {
        **ExportIngest.tables,
        "rejected": Table(f"{RUN_SCHEMA}, {warehouse.METRIC_SCHEMAS['rejected']}"),
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing_root: str,
        layout: Layout = DEFAULT_LAYOUT,
        **pacing: float,
    ):
        super().__init__(spark, root)
        self.landing_root = str(landing_root)
        self.layout = layout
        self.pacing = pacing
        self.folders: DataFrame | None = None

    def prepare(self, runs: DataFrame) -> DataFrame:
        self.folders = materialize(
            runs.withColumn("folder", self.layout.export_folder())
        )
        watched_folders = self.folders.select(col("folder").alias("path"))
        journal_uri = f"{self.store.folder.uri}/_arrivals"
        return stream_arrivals(
            watched_folders, self.landing_root, journal_uri, ".csv", **self.pacing
        )

    def apply(self, load: Load, batch: DataFrame) -> None:
        files = metric_exports.classify_exports(
            join_lookup(batch.withColumns(path_parts()), self.folders, ["folder"])
        )
        exports = trees.with_content(
            files.filter("included"), self.landing_root, lit(pieces.LINES)
        )
        readable, (unreadable, _) = metric_exports.split_by_readability(exports)
        self.append(
            load,
            "rejected",
            unreadable.distinct().withColumn("reason", lit("unreadable")),
        )
        self.ingest(load, readable)

    def catch_up(self, *inputs: DataFrame) -> DataFrame:
        """Restart the query until no new data is found, since Spark runs only one batch per start for Python sources."""
        with scratch_space():
            while True:
                query = self.start(*inputs)
                query.awaitTermination()
                if not any(
                    "addBatch" in progress.durationMs
                    for progress in query.recentProgress
                ):
                    return self.result()


class MetricWindows(StreamJob):
    """Downsamples each instance's metrics to six-hour windows for charts, updating them as late samples arrive."""

    tables = {
        "windows": Table(
            "instance string, metric string, window_start timestamp, day date, datapoints bigint, valued bigint, "
            "late_rows bigint, min_value double, sum_value double, max_value double",
            partition="day",
            key=("instance", "metric", "window_start"),
        )
    }
    window_seconds = 6 * times.SECONDS_PER_HOUR
    late_after_seconds = times.SECONDS_PER_DAY

    def prepare(self, samples: DataFrame) -> DataFrame:
        return samples.select(
            "instance",
            "metric",
            timestamp_seconds(
                times.time_bucket("ts", self.window_seconds) * self.window_seconds
            ).alias("window_start"),
            finite_or_null("value").alias("value"),
            (
                times.micros_between("ts", "received_at")
                > self.late_after_seconds * 1_000_000
            ).alias("late"),
        )

    def apply(self, load: Load, batch: DataFrame) -> None:
        updates = batch.groupBy("instance", "metric", "window_start").agg(
            count("*").alias("datapoints"),
            count("value").alias("valued"),
            count_if("late").alias("late_rows"),
            F.min("value").alias("min_value"),
            F.sum("value").alias("sum_value"),
            F.max("value").alias("max_value"),
        )
        self.accumulate(
            load,
            "windows",
            updates.withColumn("day", times.utc_day("window_start")),
            **dict.fromkeys(("datapoints", "valued", "late_rows", "sum_value"), F.sum),
            min_value=F.min,
            max_value=F.max,
        )

    def result(self) -> DataFrame:
        value_columns = (
            "min_value",
            try_divide("sum_value", "valued").alias("avg_value"),
            "max_value",
        )
        windows = self.store.read("windows")
        return windows.select(
            "instance",
            "metric",
            "window_start",
            "datapoints",
            "valued",
            "late_rows",
            *value_columns,
        )


class LatestSamples(StreamJob):
    """Maintains the latest value for each resource and metric.

    State is bounded at one row per series, so it is kept in Spark's own state store.
    """

    tables = {
        "board": Table(
            "instance string, resource_id string, metric string, ts timestamp, received_at timestamp, value double",
            partition=None,
            key=("instance", "resource_id", "metric"),
        )
    }
    output_mode = "update"

    def prepare(self, samples: DataFrame) -> DataFrame:
        series_keys = self.tables["board"].key
        sample_columns = ("ts", "received_at", "value")
        candidates = prefilter_latest_records(
            filter_finite_samples(samples)
            .fillna("", "resource_id")
            .select(*series_keys, *sample_columns),
            series_keys,
            "ts",
        )
        return (
            candidates.groupBy(*series_keys)
            .agg(F.max(struct(*sample_columns)).alias("newest"))
            .select(*series_keys, "newest.*")
        )

    def apply(self, load: Load, batch: DataFrame) -> None:
        load.append("board", batch)

    def result(self) -> DataFrame:
        return self.store.read("board")


class HeadroomAlerts(StreamJob):
    """Maintains one alert per run, rule and day on which any sample breached a threshold."""

    tables = {
        "breaches": Table(
            f"{RUN_SCHEMA}, rule_id string, alert_day date, ts timestamp",
            partition="alert_day",
        ),
        "alerts": Table(
            f"{RUN_SCHEMA}, rule_id string, alert_day date, breach_times bigint, first_ts timestamp, "
            "last_ts timestamp, worst double",
            partition="alert_day",
            key=(*RUN_KEYS, "rule_id", "alert_day"),
        ),
    }

    def __init__(
        self, spark: SparkSession, root: str, limits: Thresholds = DEFAULT_THRESHOLDS
    ):
        super().__init__(spark, root)
        self.limits = limits
        self.modes: DataFrame | None = None

    def prepare(self, samples: DataFrame, engine_modes: DataFrame) -> DataFrame:
        """Filter to potential breaches, applying up front the thresholds that do not depend on instance capacity.

        ``engine_modes`` is the static table returned by `inventory.resolve_engine_modes`.
        """
        self.modes = engine_modes
        absolute_limits = {
            metrics.CPU: self.limits.cpu_max,
            metrics.CONNECTIONS: self.limits.connections_max,
        }
        monitored = filter_finite_samples(
            samples, (*absolute_limits, metrics.FREE_MEMORY, metrics.FREE_STORAGE)
        )
        is_below_limit = col("value") < lookup(col("metric"), absolute_limits)
        return monitored.filter(~is_below_limit.eqNullSafe(True)).select(
            *RUN_KEYS, "metric", "ts", "value"
        )

    def breaches(self, batch: DataFrame) -> DataFrame:
        """Return the worst ``observed`` value per run, rule and timestamp.

        The join runs on the micro-batch rather than the stream so that a skewed run can be split across tasks.
        """
        metric = col("metric")
        value = col("value")
        observed = col("observed")
        limits = self.limits
        free_percentages = [
            (metric == metrics.FREE_MEMORY, percent_of(value / metrics.GIB, "ram_gib")),
            (
                metric == metrics.FREE_STORAGE,
                percent_of(value / metrics.GIB, "allocated_storage_gib"),
            ),
        ]
        rules = [
            (metric == metrics.CPU, "cpu_spike"),
            (metric == metrics.CONNECTIONS, "connections_high"),
            (
                (metric == metrics.FREE_MEMORY) & (observed <= limits.memory_free_pct),
                "memory_low",
            ),
            (
                (metric == metrics.FREE_STORAGE)
                & col("is_rds")
                & (observed <= limits.storage_free_pct),
                "storage_low",
            ),
        ]
        enriched = join_lookup(batch, self.modes, RUN_KEYS).withColumn(
            "observed", first_match(free_percentages, value)
        )
        violations = enriched.withColumn("rule_id", first_match(rules)).filter(
            col("rule_id").isNotNull()
        )
        worst = violations.groupBy(*RUN_KEYS, "rule_id", "ts").agg(
            _worst_value("observed").alias("observed")
        )
        return worst.withColumn("alert_day", times.utc_day("ts"))

    def apply(self, load: Load, batch: DataFrame) -> None:
        alert_keys = list(self.tables["alerts"].key)
        with cached(self.breaches(batch)) as breaches:
            # Min and max are idempotent, but counting distinct timestamps requires deduplicating across batches.
            new_breaches = self.append_unseen(
                load, "breaches", breaches, [*RUN_KEYS, "rule_id", "ts"]
            )
            counts = new_breaches.groupBy(*alert_keys).agg(
                count("*").alias("breach_times")
            )
            extremes = breaches.groupBy(*alert_keys).agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                _worst_value("observed").alias("worst"),
            )
            updates = extremes.join(counts, alert_keys, "left").fillna(
                0, "breach_times"
            )
            self.accumulate(
                load,
                "alerts",
                updates,
                breach_times=F.sum,
                first_ts=F.min,
                last_ts=F.max,
                worst=_worst_value,
            )

    def result(self) -> DataFrame:
        return self.store.read("alerts")


def _worst_value(column: str) -> Column:
    return when(col("rule_id").endswith("_low"), F.min(column)).otherwise(F.max(column))
