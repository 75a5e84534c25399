"""Ingestion stage of an assessment: load configs and raw files into the collected tables of all four layers."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    split,
    xxhash64,
)

from fleetvitals.catalog import INVENTORY, METRICS, OBJECTS, RUN_KEYS, SLOWLOG
from fleetvitals.functions.text import lookup
from fleetvitals.operators import slowlog
from fleetvitals.plans import ingest
from fleetvitals.plans.options import DEFAULT_OPTIONS, Options, run_step
from fleetvitals.plans.warehouse import Warehouse
from fleetvitals.runtime import checkpoint, run_concurrently, materialize, measured
from fleetvitals.sources import calendars, configs, object_files
from fleetvitals.sources.landing import WIDE_SHEET, LandingZone
from fleetvitals.sources.store import RunStore

log = logging.getLogger(__name__)

# Sentinel folder name used as the join key for fleet-wide calendars. No config can specify this value.
_FLEET_WIDE_FOLDER = ""


class CollectionJob:
    """Ingest the files delivered for the configured runs, optionally filtered by ``week`` or ``instances``.

    The constructor registers the configs and discovers the files; `run` ingests them. By default, all stored layers of
    a run are overwritten. Passing ``instances`` makes the job a correction, which overwrites only layers with usable files.

    Runs with no configured calendar folder use ``calendar_records``, falling back to `calendars.DEFAULT_FOLDER`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_configs: DataFrame,
        landing: LandingZone,
        calendar_records: DataFrame | None,
        week: date | None = None,
        options: Options = DEFAULT_OPTIONS,
        instances: Sequence[str] | DataFrame | None = None,
    ):
        self.warehouse = warehouse
        self.options = options
        self.corrects = instances is not None
        validated_configs = configs.validate_configs(
            _chosen(run_configs, week, options, instances), options.tz_offset_hours
        )
        validated_configs = landing.screened(validated_configs)
        if calendar_records is None or calendars.get_folder_key_columns(run_configs):
            validated_configs, calendar_records = _resolve_config_calendars(
                validated_configs, landing, calendar_records
            )
        calendar = calendars.unify_calendars(calendar_records)
        (self.calendar, self._consulted), _ = run_concurrently(
            warehouse.spark,
            lambda: measured(calendar, hash=_content_hash(calendar)),
            lambda: self._receive(
                landing, ingest.register_runs(warehouse.configs, validated_configs)
            ),
        )

    def fingerprint(self) -> str:
        """Return a hash of the job's inputs that changes when any file, config, calendar entry or option changes."""
        inputs = (
            self._delivered["hash"],
            self._consulted["hash"],
            self.corrects,
            self.options,
        )
        return hashlib.sha256(str(inputs).encode()).hexdigest()[:16]

    def run(self, label: str | None = None) -> DataFrame:
        """Ingest all layers, skipping those already committed under ``label``, and return the runs that changed."""
        warehouse = self.warehouse
        files = self.delivery.by_kind
        runs = self.runs
        step = partial(run_step, label, sparing=runs if self.corrects else None)
        deadline_args = (self.calendar, self.options.as_of)
        run_concurrently(
            warehouse.spark,
            partial(
                step,
                ingest.ingest_inventory,
                warehouse.inventory,
                files[INVENTORY],
                runs,
                *deadline_args,
            ),
            partial(self._ingest_monitoring, label),
            partial(
                step, ingest.ingest_objects, warehouse.objects, files[OBJECTS], runs
            ),
            partial(
                step, ingest.ingest_slowlog, warehouse.slowlog, files[SLOWLOG], runs
            ),
            partial(
                _warn_with_examples,
                "ignored config keys",
                self.accepted.select(explode("ignored_keys")).distinct(),
            ),
        )
        run_step(label, self.record_runs, warehouse.collected)
        unresolved_locations = warehouse.collected.read_last_load("dead_ends")
        _warn_with_examples(
            "configured locations that lead nowhere",
            unresolved_locations.select("location").distinct(),
        )
        return warehouse.collected.read_last_load("runs")

    def record_runs(self, store: RunStore, label: str | None) -> None:
        """Write the collected runs to ``store``, along with their non-empty layers and source files."""
        warehouse = self.warehouse
        delivered_layers = _aggregate_delivered_layers(
            (INVENTORY, warehouse.inventory.read_last_load("profiles")),
            (
                METRICS,
                warehouse.metrics.read_last_load("deliveries").filter(
                    col("datapoints") > 0
                ),
            ),
            (METRICS, warehouse.wide_sheets.read_last_load("wide")),
            (
                OBJECTS,
                warehouse.objects.read_last_load("manifest").filter(
                    col("row_count") > 0
                ),
            ),
            (
                SLOWLOG,
                warehouse.slowlog.read_last_load("manifest").filter(
                    col("status") == "ok"
                ),
            ),
        )
        runs = self.deliveries.join(
            delivered_layers, RUN_KEYS, "inner" if self.corrects else "left"
        ).fillna("", "delivered_layers")
        files = (
            self.delivery.listing.join(runs, RUN_KEYS, "left_semi")
            if self.corrects
            else self.delivery.listing
        )
        with store.replacing(runs, label) as load:
            load.append_all(runs=runs, files=files, dead_ends=self.dead_ends)
            store.retire(load, self.accepted, "dead_ends")

    def _receive(self, landing: LandingZone, accepted_runs: DataFrame) -> None:
        files, self.dead_ends = landing.locate(accepted_runs, self.options.layout)
        self.accepted, self.delivery = accepted_runs, landing.fetch(files)
        setting_cols = [*configs.SETTING_COLUMNS, configs.SUPPORT_DIR]
        deliveries = self.delivery.listing.groupBy(*RUN_KEYS, *setting_cols).agg(
            sort_array(collect_set("layer")).alias("layers"),
            F.max(lookup(col("kind"), {METRICS: "exports", WIDE_SHEET: "sheet"})).alias(
                "metric_source"
            ),
            bit_xor(xxhash64("kind", "path", "version")).alias("files_hash"),
        )
        if self.options.runs_without_files:
            deliveries = accepted_runs.select(*RUN_KEYS, *setting_cols).join(
                deliveries.drop(*setting_cols), RUN_KEYS, "left"
            )
        sheet_count = count_if(col("metric_source") == "sheet")
        self.deliveries, self._delivered = measured(
            deliveries, hash=_content_hash(deliveries), sheets=sheet_count
        )
        self.runs = self.deliveries.select(*RUN_KEYS, *setting_cols).fillna(
            _FLEET_WIDE_FOLDER, configs.SUPPORT_DIR
        )

    def _ingest_monitoring(self, label: str | None) -> None:
        sheet_store, sheets, runs = (
            self.warehouse.wide_sheets,
            self.delivery.by_kind[WIDE_SHEET],
            self.runs,
        )
        protected_runs = runs if self.corrects else None
        if sheet_store.last_commit().number or self._delivered["sheets"]:
            run_step(
                label,
                ingest.ingest_wide_sheets,
                sheet_store,
                sheets,
                runs,
                sparing=protected_runs,
            )
        if self.corrects:
            # Exclude runs with a new sheet, or their stored exports would take precedence over it.
            protected_runs = runs.join(
                sheet_store.read_last_load("manifest"), RUN_KEYS, "left_anti"
            )
        engine_override = {
            "engine_hint": coalesce(lit(self.options.engine), "engine_hint")
        }
        exports, runs = (
            df.withColumns(engine_override)
            for df in (self.delivery.by_kind[METRICS], runs)
        )
        run_step(
            label,
            ingest.ingest_metrics,
            self.warehouse.metrics,
            exports,
            runs,
            sparing=protected_runs,
        )


def backfill_tables(
    warehouse: Warehouse,
    runs: DataFrame,
    calendar: DataFrame,
    tables: Mapping[str, DataFrame],
) -> None:
    """Backfill the collected tables from historical rows so that past runs can be reported on and corrected.

    ``tables`` maps each layer to its DataFrame from `sources.tables`: inventory rows, metric samples, object lines or
    slow-log summaries. Each overwrites only the runs it contains; ``runs`` supplies their settings.
    """
    inventory_rows, samples, object_lines, summaries = (
        tables[layer] for layer in (INVENTORY, METRICS, OBJECTS, SLOWLOG)
    )
    ok_status = lit("ok").alias("status")

    def store_all(
        store: RunStore, runs_to_replace: DataFrame, **collected: DataFrame
    ) -> None:
        with store.replacing(runs_to_replace) as load:
            empty_tables = {name: store.scan(name, []) for name in collected}
            load.append_all(
                **{
                    name: empty_tables[name].unionByName(table, True)
                    for name, table in collected.items()
                }
            )

    def backfill_inventory() -> None:
        manifest = inventory_rows.select(*RUN_KEYS, ok_status).distinct()
        derived_tables = ingest.build_inventory_tables(
            inventory_rows, runs, calendar, None
        )
        store_all(
            warehouse.inventory,
            manifest,
            manifest=manifest,
            sheet_rows=inventory_rows,
            **derived_tables,
        )

    def backfill_metrics() -> None:
        counts = (count("*").alias("datapoints"), count("value").alias("valued"))
        null_file_cols = {
            "source_file": lit(None).cast("string"),
            "included": lit(None).cast("boolean"),
        }
        manifest = checkpoint(
            samples.groupBy(*RUN_KEYS, "metric")
            .agg(*counts)
            .withColumns(null_file_cols)
        )
        store_all(
            warehouse.metrics,
            manifest,
            samples=samples,
            **ingest.build_metric_tables(samples, manifest, runs),
        )

    def backfill_objects() -> None:
        records = object_files.parse_known_records(object_lines).union(
            object_files.parse_unknown_records(object_lines)
        )
        records = materialize(records.sortWithinPartitions("dataset"))
        manifest = records.groupBy(*RUN_KEYS, "dataset", ok_status).agg(
            count("*").alias("row_count")
        )
        store_all(
            warehouse.objects,
            object_lines,
            manifest=manifest,
            **ingest.build_object_tables(records),
        )

    def backfill_slowlog() -> None:
        manifest = summaries.groupBy(
            *RUN_KEYS, "source_file", "dataset", ok_status
        ).agg(count("*").alias("row_count"))
        store_all(
            warehouse.slowlog,
            manifest,
            manifest=manifest,
            summaries=slowlog.parse_summaries(summaries),
        )

    run_concurrently(
        warehouse.spark,
        backfill_inventory,
        backfill_metrics,
        backfill_objects,
        backfill_slowlog,
    )
    backfilled_runs = runs.join(_aggregate_delivered_layers(*tables.items()), RUN_KEYS)
    store_all(
        warehouse.collected,
        backfilled_runs,
        runs=backfilled_runs.withColumn("layers", split("delivered_layers", ",")),
    )


def filter_by_instances(
    rows: DataFrame, instance_col: Column, instances: Sequence[str] | DataFrame | None
) -> DataFrame:
    """Filter rows to ``instances``, given as names or a DataFrame with an ``instance`` column. None keeps all rows."""
    if instances is None:
        return rows
    if isinstance(instances, DataFrame):
        return rows.join(
            instances.select(col("instance").alias("chosen")),
            instance_col == col("chosen"),
            "left_semi",
        )
    return rows.filter(
        instance_col.isin(
            [instances] if isinstance(instances, str) else list(instances)
        )
    )


def _chosen(
    run_configs: DataFrame,
    week: date | None,
    options: Options,
    instances: Sequence[str] | DataFrame | None,
) -> DataFrame:
    run_configs = filter_by_instances(run_configs, configs.instance_name(), instances)
    if not options.standing_configs:
        return (
            run_configs
            if week is None
            else run_configs.filter(col("week").isNull() | (col("week") == week))
        )
    if week is None:
        raise ValueError("Standing configs need a week to be applied to.")
    return run_configs.withColumn("week", lit(week))


def _resolve_config_calendars(
    validated_configs: DataFrame,
    landing: LandingZone,
    fleet_calendars: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the configs, marked as rejected if their calendar folder is missing, and all applicable calendar records."""
    if fleet_calendars is None:
        validated_configs = validated_configs.fillna(
            calendars.DEFAULT_FOLDER, configs.SUPPORT_DIR
        )
    validated_configs, folder_stats = measured(
        validated_configs, named=count(configs.SUPPORT_DIR)
    )
    if fleet_calendars is not None and not folder_stats["named"]:
        return validated_configs, fleet_calendars
    validated_configs, records = landing.own_calendars(validated_configs)
    missing_folders = (
        validated_configs.filter(col("status") == configs.NO_CALENDARS)
        .select(configs.SUPPORT_DIR)
        .distinct()
    )
    _warn_with_examples(
        "runs rejected for calendar folders that do not exist", missing_folders
    )
    if fleet_calendars is not None:
        records = records.unionByName(
            fleet_calendars.withColumn(configs.SUPPORT_DIR, lit(_FLEET_WIDE_FOLDER))
        )
    return validated_configs, records


def _content_hash(rows: DataFrame) -> Column:
    return bit_xor(xxhash64(*rows.columns))


def _aggregate_delivered_layers(*layer_tables: tuple[str, DataFrame]) -> DataFrame:
    run_layers = reduce(
        DataFrame.union,
        (df.select(*RUN_KEYS, lit(layer).alias("layer")) for layer, df in layer_tables),
    )
    return run_layers.groupBy(*RUN_KEYS).agg(
        array_join(sort_array(collect_set("layer")), ",").alias("delivered_layers")
    )


def _warn_with_examples(subject: str, names: DataFrame, shown: int = 10) -> None:
    if examples := names.orderBy(*names.columns).take(shown + 1):
        suffix = ", and more" if len(examples) > shown else ""
        log.warning(
            "There are %s: %s%s",
            subject,
            ", ".join(name for (name,) in examples[:shown]),
            suffix,
        )
