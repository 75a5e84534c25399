"""Ingestion jobs that load each layer's raw files into collected tables and manifests.

Each job filters the ``inputs`` discovered by `sources.landing` to its own layer and overwrites ``runs`` (which include
their settings) in its store. An unusable file is recorded with a rejection reason and never fails the job. A run's
existing data is preserved in two cases: the run has an unreadable file, so its delivery is incomplete, or the run is
listed in ``sparing`` and its files yield no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from fleetvitals.catalog import INVENTORY, METRICS, OBJECTS, RUN_KEYS, SLOWLOG
from fleetvitals.catalog.objects import COLUMNS
from fleetvitals.operators import (
    coverage,
    inventory,
    lifecycle,
    objects,
    series,
    slowlog,
)
from fleetvitals.runtime import checkpoint, join_lookup, materialize, measured
from fleetvitals.sizing import small_tasks
from fleetvitals.sources import (
    configs,
    inventory_sheets,
    metric_exports,
    object_files,
    slow_logs,
    slowlog_exports,
    wide_sheets,
)
from fleetvitals.sources.delimited import one_row_per_file
from fleetvitals.sources.store import Load, RunStore
from fleetvitals.sources.trees import UnreadableFiles


class MissingMetricsError(RuntimeError):
    """Raised in strict mode when required metrics are missing, after the audit that lists them has been written."""


class _IngestBatch:
    """Tracks which runs a load overwrites and which files it rejects."""

    def __init__(self, load: Load, runs: DataFrame, unreadable: UnreadableFiles):
        self.load = load
        self.runs = runs
        self._unreadable = unreadable.files
        self._held: DataFrame | None = None
        if unreadable.number and load.store.partitions("manifest"):
            self._hold(
                unreadable.files.join(
                    load.store.read("manifest"), RUN_KEYS, "left_semi"
                )
            )

    def spare(self, sparing: DataFrame | None, valid_rows: DataFrame) -> None:
        """Preserve the existing data of runs in ``sparing`` that have no match in ``valid_rows``."""
        if sparing is not None:
            self._hold(
                sparing.join(
                    valid_rows.select(*RUN_KEYS).distinct(), RUN_KEYS, "left_anti"
                )
            )

    def taken(self, rows: DataFrame) -> DataFrame:
        """Filter out the rows of runs whose existing data is preserved."""
        return (
            rows
            if self._held is None
            else join_lookup(rows, self._held, RUN_KEYS, "left_anti")
        )

    def rejected(self, files: DataFrame) -> DataFrame:
        """Return the files that are unreadable or whose ``status`` is not 'ok', with the rejection reason."""
        invalid = (
            one_row_per_file(files)
            .filter(col("status") != "ok")
            .join(self._unreadable, [*RUN_KEYS, "path"], "left_anti")
        )
        unreadable = self._unreadable.select(
            *RUN_KEYS, "path", lit("unreadable")
        ).distinct()
        return invalid.select(*RUN_KEYS, "path", col("status").alias("reason")).union(
            unreadable
        )

    def retire(self) -> None:
        self.load.store.retire(self.load, self.taken(self.runs))
        if self._held is not None:
            self.load.store.retire(self.load, self.runs, "rejected")

    def _hold(self, runs: DataFrame) -> None:
        runs = runs.select(*RUN_KEYS)
        self._held = materialize(runs if self._held is None else runs.union(self._held))


def register_runs(store: RunStore, validated_configs: DataFrame) -> DataFrame:
    """Write the accepted configs, quarantine the rest with a rejection reason, and return the accepted ones."""
    validated = checkpoint(validated_configs)
    is_accepted = col("status") == configs.ACCEPTED
    # Also replace null-week entries for the instance and its folder, so a fixed config is cleared from quarantine.
    null_week_keys = validated.select(
        explode(array("instance", configs.folder_name())).alias("instance"), lit(None)
    )
    with store.replacing(validated.select(*RUN_KEYS).union(null_week_keys)) as load:
        return load.append_all(
            accepted=validated.filter(is_accepted),
            rejected=validated.filter(~is_accepted),
        )["accepted"]


def ingest_sheet_rows(store: RunStore, inputs: DataFrame, runs: DataFrame) -> DataFrame:
    """Write and return the raw inventory sheet rows, rejecting unusable sheets."""
    with _open_sheet_load(store, inputs, runs, None, None) as (_, rows):
        return rows


def ingest_inventory(
    store: RunStore,
    inputs: DataFrame,
    runs: DataFrame,
    calendar: DataFrame,
    as_of: date | None = None,
    sparing: DataFrame | None = None,
    label: str | None = None,
) -> None:
    """Ingest layer 0: normalized sheets, and profiles enriched with support dates from the unified ``calendar``."""
    with _open_sheet_load(store, inputs, runs, sparing, label) as (load, rows):
        load.append_all(**build_inventory_tables(rows, runs, calendar, as_of))


def build_inventory_tables(
    rows: DataFrame, runs: DataFrame, calendar: DataFrame, as_of: date | None
) -> dict[str, DataFrame]:
    """Build the collected tables derived from inventory sheet rows."""
    settings = checkpoint(inventory.extract_sheet_settings(rows, runs))
    return {
        "normalized_sheets": inventory.normalized_sheets(rows, settings),
        "profiles": lifecycle.build_full_profiles(settings, rows, calendar, as_of),
    }


def ingest_metrics(
    store: RunStore,
    inputs: DataFrame,
    runs: DataFrame,
    strict: bool = False,
    sparing: DataFrame | None = None,
    label: str | None = None,
) -> None:
    """Ingest layer A: long- and wide-format time series, plus the file and metric audits.

    The exports are parsed once; everything else is derived from the stored samples.
    """
    exports = metric_exports.classify_exports(_filter_by_layer(inputs, METRICS))
    readable, unreadable = metric_exports.split_by_readability(exports)
    with _open_ingest_batch(store, runs, unreadable, label) as batch:
        samples = batch.load.append(
            "samples", metric_exports.parse_datapoints(batch.taken(readable))
        )
        manifest = checkpoint(
            metric_exports.build_export_manifest(batch.taken(exports), samples)
        )
        batch.spare(sparing, manifest.filter(col("datapoints") > 0))
        derived_tables = build_metric_tables(samples, batch.taken(manifest), runs)
        with small_tasks(samples):
            batch.load.append_all(rejected=batch.rejected(manifest), **derived_tables)
    if strict:
        check_required_metrics(store)


def build_metric_tables(
    samples: DataFrame, files: DataFrame, runs: DataFrame
) -> dict[str, DataFrame]:
    """Build the collected tables derived from ``samples`` and their manifest, ``files``."""
    deliveries = files.groupBy(*RUN_KEYS).agg(
        count("source_file").alias("files"),
        count_if("included").alias("included_files"),
        zeroifnull(F.sum("datapoints")).alias("datapoints"),
    )
    counts = files.groupBy(*RUN_KEYS, "metric").agg(
        F.sum("datapoints").alias("datapoints")
    )
    metric_series = series.MetricSeries.from_samples(samples, counts)
    return {
        # Materialize the per-run table so Spark knows it is small; otherwise the join shuffles all readings again.
        "wide": series.MetricSeries(
            metric_series.readings, materialize(metric_series.reported)
        ).wide(),
        "manifest": files,
        "deliveries": deliveries.withColumn("no_datapoints", col("datapoints") == 0),
        "datapoints": coverage.datapoint_audit(
            counts, runs.join(deliveries, RUN_KEYS, "left_semi")
        ),
    }


def audit_datapoints(
    store: RunStore, samples: DataFrame, runs: DataFrame, strict: bool = False
) -> None:
    """Write only the datapoint audit, for samples collected elsewhere. The store's other tables are unchanged."""
    counts = checkpoint(series.count_datapoints(samples))
    store.replace(
        "datapoints",
        coverage.datapoint_audit(counts, runs.join(counts, RUN_KEYS, "left_semi")),
    )
    if strict:
        check_required_metrics(store)


def check_required_metrics(store: RunStore) -> None:
    """Raise `MissingMetricsError` if the latest audit shows a required metric with no datapoints."""
    missing = store.read_last_load("datapoints").filter("missing_required")
    if examples := missing.orderBy(*RUN_KEYS, "metric").take(5):
        details = "; ".join(
            f"{row.metric} of {row.instance} in week {row.week}" for row in examples
        )
        raise MissingMetricsError(
            f"{missing.count()} required metric(s) missing, among them: {details}"
        )


def ingest_wide_sheets(
    store: RunStore,
    files: DataFrame,
    runs: DataFrame,
    sparing: DataFrame | None = None,
    label: str | None = None,
) -> None:
    """Ingest layer A for runs that have a manually created sheet instead of exports."""
    sheets, unreadable = _materialize_files(
        wide_sheets.parse_wide_sheet_headers(_with_actual_readability(files))
    )
    rows = wide_sheets.parse_wide_rows(sheets)
    with _open_ingest_batch(store, runs, unreadable, label) as batch:
        batch.spare(sparing, rows)
        batch.load.append_all(
            manifest=batch.taken(one_row_per_file(sheets)),
            rejected=batch.rejected(sheets),
            wide=rows,
        )


def ingest_objects(
    store: RunStore,
    inputs: DataFrame,
    runs: DataFrame,
    sparing: DataFrame | None = None,
    label: str | None = None,
) -> None:
    """Ingest layer B: the eight conformed tables, the files that match none of them, and the manifest."""
    files = _with_actual_readability(_filter_by_layer(inputs, OBJECTS))
    # Read the files once. Sorting by dataset lets each table's write skip the Parquet pages of the other datasets.
    sources, unreadable = _materialize_files(
        object_files.resolve_source_files(files).sortWithinPartitions("dataset")
    )
    with _open_ingest_batch(store, runs, unreadable, label) as batch:
        batch.spare(sparing, object_files.parse_file_records(sources))
        records = object_files.parse_file_records(batch.taken(sources))
        batch.load.append_all(
            manifest=object_files.build_source_manifest(batch.taken(sources), records),
            rejected=batch.rejected(sources.withColumn("status", lit("ok"))),
            **build_object_tables(records),
        )


def build_object_tables(records: DataFrame) -> dict[str, DataFrame]:
    """Build the collected tables derived from object snapshot records."""
    extra_cells = objects.explode_numbered_cells(
        records.filter(~col("dataset").isin(*COLUMNS))
    )
    return {
        "extra_tables": extra_cells,
        **{dataset: objects.conform_to_schema(records, dataset) for dataset in COLUMNS},
    }


def ingest_slowlog(
    store: RunStore,
    inputs: DataFrame,
    runs: DataFrame,
    by_content: bool = False,
    sparing: DataFrame | None = None,
    label: str | None = None,
) -> None:
    """Ingest layer C: typed rows from all recognized exports, and the manifest. ``by_content`` ignores file names."""
    recognize = (
        slowlog_exports.recognize_by_content
        if by_content
        else slowlog_exports.recognize
    )
    exports, unreadable = _materialize_files(
        recognize(
            slowlog_exports.parse_export_headers(
                _with_actual_readability(_filter_by_layer(inputs, SLOWLOG))
            )
        )
    )
    with _open_ingest_batch(store, runs, unreadable, label) as batch:
        batch.spare(sparing, exports.filter(col("status") == "ok"))
        batch.load.append_all(
            manifest=batch.taken(one_row_per_file(exports)),
            rejected=batch.rejected(exports),
            summaries=slowlog.parse_summaries(
                slowlog_exports.extract_raw_summaries(batch.taken(exports))
            ),
        )


def ingest_slow_logs(
    store: RunStore, logs: DataFrame, label: str | None = None
) -> None:
    """Ingest layer C from raw server logs (`Landing.slow_logs`), overwriting the executions of the same runs.

    The logs are parsed once. Entries that are truncated or have no parseable timestamp are quarantined with a reason.
    """
    parsed = materialize(slow_logs.parse_entries(_with_actual_readability(logs)))
    counts, unreadable = _materialize_files(slow_logs.count_entries_per_chunk(parsed))
    with _open_ingest_batch(store, counts, unreadable, label) as batch:
        entries = batch.taken(slow_logs.assign_entry_ids(parsed, counts))
        manifest = slow_logs.build_log_manifest(counts)
        batch.load.append_all(
            executions=entries.filter(isnull("reason")),
            quarantine=entries.filter(isnotnull("reason")),
            manifest=batch.taken(manifest),
            rejected=batch.rejected(manifest),
        )


@contextmanager
def _open_ingest_batch(
    store: RunStore, runs: DataFrame, unreadable: UnreadableFiles, label: str | None
) -> Iterator[_IngestBatch]:
    with store.load(label) as load:
        batch = _IngestBatch(load, runs, unreadable)
        yield batch
        batch.retire()


@contextmanager
def _open_sheet_load(
    store: RunStore,
    inputs: DataFrame,
    runs: DataFrame,
    sparing: DataFrame | None,
    label: str | None,
) -> Iterator[tuple[Load, DataFrame]]:
    """Open a load, write the inventory manifest, rejected files and sheet rows, and yield the load and the rows."""
    sheets, unreadable = _materialize_files(
        inventory_sheets.open_sheets(
            _with_actual_readability(_filter_by_layer(inputs, INVENTORY))
        )
    )
    with _open_ingest_batch(store, runs, unreadable, label) as batch:
        batch.spare(sparing, sheets.filter(col("status") == "ok"))
        written_tables = batch.load.append_all(
            manifest=batch.taken(one_row_per_file(sheets)),
            rejected=batch.rejected(sheets),
            sheet_rows=inventory_sheets.sheet_rows(sheets),
        )
        yield batch.load, written_tables["sheet_rows"]


def _filter_by_layer(inputs: DataFrame, layer: str) -> DataFrame:
    return inputs.filter(col("layer") == layer)


def _materialize_files(files: DataFrame) -> tuple[DataFrame, UnreadableFiles]:
    """Materialize ``files`` and return them with the unreadable subset. If it is empty, later jobs skip that scan."""
    files, stats = measured(files, lost=count_if(~col("readable")))
    return files, UnreadableFiles.counted(files.filter(~col("readable")), stats["lost"])


def _with_actual_readability(files: DataFrame) -> DataFrame:
    """Derive ``readable`` from ``content``, the more reliable signal when the content is loaded and stored anyway."""
    return files.withColumn("readable", isnotnull("content"))
