"""Reporting stage of an assessment: builds all reports from the collected tables without reading raw files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    lit,
    sort_array,
)

from fleetvitals.catalog import (
    INVENTORY,
    LAYER_NAMES,
    METRICS,
    OBJECTS,
    RUN_KEYS,
    SLOWLOG,
)
from fleetvitals.catalog.objects import COLUMNS
from fleetvitals.functions.text import first_match
from fleetvitals.operators import inventory, objects, series, summary
from fleetvitals.operators.placement import join_runs
from fleetvitals.plans import pages, reports
from fleetvitals.plans.collection import filter_by_instances
from fleetvitals.plans.options import Options, run_step
from fleetvitals.plans.warehouse import Warehouse
from fleetvitals.runtime import run_concurrently
from fleetvitals.sources.configs import SETTING_COLUMNS
from fleetvitals.sources.store import RunStore


class ReportingJob:
    """Builds reports for ``collected_runs`` (rows of the collected runs table), whichever loads wrote their layers.

    If the runs were selected by a list of names in ``instances``, that filter is pushed down to the Parquet reader.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        collected_runs: DataFrame,
        options: Options,
        label: str | None = None,
        instances: Sequence[str] | DataFrame | None = None,
    ):
        self._names = None if isinstance(instances, DataFrame) else instances
        self.warehouse = warehouse
        self.collected = collected_runs
        self.runs = collected_runs.select(*RUN_KEYS, *SETTING_COLUMNS)
        self.options = options
        self.label = label
        self._weeks = {
            week for (week,) in collected_runs.select("week").distinct().collect()
        }
        self._step = partial(run_step, label)

    def run(self) -> DataFrame:
        """Overwrite the runs' reports, skipping those already committed under the label, and return one row per run."""
        warehouse = self.warehouse
        run_concurrently(
            warehouse.spark,
            self._inventory,
            self._metrics,
            self._objects,
            self._slowlog,
        )
        self._combined()
        if self.options.pages_root:
            self._step(
                pages.publish_pages, warehouse.pages, warehouse, self.options.pages_root
            )
        with warehouse.assessments.replacing(self.runs, self.label) as load:
            return load.append_all(results=self._results(), steps=self._outcomes())[
                "results"
            ]

    def _stored(self, store: RunStore, table: str) -> DataFrame:
        return self._chosen(store, table, store.read(table, self._weeks))

    def _chosen(self, store: RunStore, table: str, rows: DataFrame) -> DataFrame:
        commit = store.last_commit()
        older_pieces = set(commit.pieces) - set(commit.written)
        # Week partitions first written by this assessment contain no other runs, so they need no filtering.
        if (
            self.label
            and commit.label == self.label
            and not any(piece.is_in(table, self._weeks) for piece in older_pieces)
        ):
            return rows
        selected_rows = join_runs(
            rows, self.runs.select(*RUN_KEYS), "left_semi"
        ).select(rows.columns)
        return filter_by_instances(selected_rows, col("instance"), self._names)

    def _monitoring(self, readings: DataFrame) -> series.MetricSeries:
        read_sheet_table = partial(self._stored, self.warehouse.wide_sheets)
        exported_series = series.MetricSeries(
            readings,
            series.collect_reported_metrics(
                self._stored(self.warehouse.metrics, "manifest")
            ),
        )
        if not self._weeks & self.warehouse.wide_sheets.partitions("manifest"):
            return exported_series
        return exported_series.filled_from(
            series.MetricSeries.from_sheets(
                read_sheet_table("wide"), read_sheet_table("manifest")
            )
        )

    def _inventory(self) -> None:
        profiles = self._stored(self.warehouse.inventory, "profiles")
        self._step(
            reports.report_inventory,
            self.warehouse.inventory_report,
            profiles,
            self.runs,
        )

    def _metrics(self) -> None:
        engine_modes = inventory.resolve_engine_modes(
            self.runs, self._stored(self.warehouse.inventory, "profiles")
        )
        filter_runs = partial(self._chosen, self.warehouse.metrics, "wide")
        store = self.warehouse.metric_report
        with self.warehouse.metrics.read_by_run("wide", self._weeks) as (
            unbucketed,
            bucketed,
        ):
            metric_series, bucketed = self._monitoring(filter_runs(unbucketed)), (
                None if bucketed is None else filter_runs(bucketed)
            )
            self._step(
                reports.report_metrics,
                store,
                metric_series,
                engine_modes,
                self.options.thresholds,
                settled=bucketed,
            )

    def _objects(self) -> None:
        tables = (
            objects.to_records(self._stored(self.warehouse.objects, dataset), dataset)
            for dataset in COLUMNS
        )
        records = reduce(DataFrame.union, tables)
        report_args = (self.options.listing_limit, self.options.thresholds)
        self._step(
            reports.report_objects,
            self.warehouse.object_report,
            records,
            self.runs,
            *report_args,
        )

    def _slowlog(self) -> None:
        store = self.warehouse.slowlog_report
        summaries = self._stored(self.warehouse.slowlog, "summaries")
        self._step(
            reports.report_slowlog,
            store,
            summaries,
            self.runs,
            self.options.preview_chars,
        )

    def _combined(self) -> None:
        warehouse = self.warehouse
        advice = warehouse.inventory_report.read_last_load("advice")
        rows_by_layer = {
            INVENTORY: advice,
            METRICS: warehouse.metric_report.read_last_load("headlines"),
            OBJECTS: self._stored(warehouse.objects, "manifest").filter(
                col("row_count") > 0
            ),
            SLOWLOG: warehouse.slowlog_report.read_last_load("files"),
        }
        findings = summary.all_findings(
            advice,
            warehouse.metric_report.read_last_load("findings"),
            warehouse.object_report.read_last_load("findings"),
        )
        self._step(
            reports.report_combined,
            warehouse.combined_report,
            rows_by_layer,
            findings,
            self.runs,
        )

    def _results(self) -> DataFrame:
        warehouse = self.warehouse
        findings = warehouse.combined_report.read_last_load("findings").filter(
            col("layer") != INVENTORY
        )
        slowlog_files = warehouse.slowlog_report.read_last_load("files")
        per_run_dfs = (
            self._monitoring(self._stored(warehouse.metrics, "wide")).reported.select(
                *RUN_KEYS, "datapoints"
            ),
            self._stored(warehouse.objects, "manifest")
            .groupBy(*RUN_KEYS)
            .agg(F.sum("row_count").alias("object_rows")),
            slowlog_files.groupBy(*RUN_KEYS).agg(
                F.sum("row_count").alias("slowlog_rows")
            ),
            self._stored(warehouse.inventory, "profiles").select(
                *RUN_KEYS, "deployment_type"
            ),
            findings.groupBy(*RUN_KEYS).agg(
                array_join(sort_array(collect_list("rule_id")), ",").alias("findings")
            ),
        )
        results = warehouse.combined_report.read_last_load("summary")
        for df in per_run_dfs:
            results = results.join(df, RUN_KEYS, "left")
        return results.fillna(0).fillna("", "findings")

    def _outcomes(self) -> DataFrame:
        """Return the outcome per run and step: 'done', 'kept' (existing data), 'skipped' (no input) or 'no_usable_data'."""
        outcomes = {}
        for layer, name in LAYER_NAMES.items():
            has_data = col(f"has_{name}")
            has_files = array_contains("layers", layer)
            is_delivered = col("delivered_layers").contains(layer)
            cases = [
                (is_delivered, "done"),
                (has_data, "kept"),
                (has_files, "no_usable_data"),
            ]
            outcomes[f"ingest_{name}"] = first_match(cases, "skipped")
            outcomes[f"report_{name}"] = first_match([(has_data, "done")], "skipped")
        outcomes["report_combined"] = lit("done")
        layer_status = self.warehouse.combined_report.read_last_load("summary").join(
            self.collected, RUN_KEYS
        )
        return layer_status.withColumns(outcomes).unpivot(
            RUN_KEYS, list(outcomes), "step", "outcome"
        )
