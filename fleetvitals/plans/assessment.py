"""The weekly assessment pipeline: ingest raw files into the four layers and store reports for every configured run.

Every step commits its tables under a label derived from the files and settings. After an interruption, the next call
derives the same label and skips the completed steps; once an assessment completes, or any input changes, all steps
rerun. Each job releases its intermediate tables when it ends, and returns a DataFrame read from the store.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetvitals.catalog import RUN_KEYS
from fleetvitals.plans import ingest
from fleetvitals.plans.collection import CollectionJob, filter_by_instances
from fleetvitals.plans.options import DEFAULT_OPTIONS, Options
from fleetvitals.plans.reporting import ReportingJob
from fleetvitals.plans.warehouse import Warehouse
from fleetvitals.runtime import run_concurrently, materialize, scratch_space
from fleetvitals.sources import calendars, configs
from fleetvitals.sources.folders import Folder
from fleetvitals.sources.landing import (
    DEFAULT_LAYOUT,
    LandingZone,
    LandingFolder,
    Layout,
)

log = logging.getLogger(__name__)


def run_assessment(
    spark: SparkSession,
    input_root: str,
    calendar_dir: str | None,
    output_root: str,
    week: date | None = None,
    options: Options = DEFAULT_OPTIONS,
    instances: Sequence[str] | None = None,
) -> DataFrame:
    """Assess the runs configured under ``input_root``, optionally for one ``week``, and return one row per run.

    With ``instances``, only their files are read, and a layer with no usable files keeps its stored data.
    A config may specify its own calendar folder under ``input_root``, and is rejected if that does not exist. Other
    configs use ``calendar_dir`` or, if it is not given, are treated as if they specified 'shared/support'.
    """
    landing = _open_landing_folder(spark, input_root)
    if calendar_dir and not Folder(spark, calendar_dir).exists():
        log.warning(
            "There is no calendar folder at %s, so no end of support will be reported.",
            calendar_dir,
        )
    warehouse = Warehouse(spark, output_root, options.file_format, options.run_buckets)
    with scratch_space():
        run_configs, calendar_records = run_concurrently(
            spark,
            lambda: configs.read_configs(spark, input_root),
            lambda: (
                calendars.read_calendar_records(spark, calendar_dir)
                if calendar_dir
                else None
            ),
        )
        return assess(
            warehouse, run_configs, landing, calendar_records, week, options, instances
        )


def assess(
    warehouse: Warehouse,
    run_configs: DataFrame,
    landing: LandingZone,
    calendar_records: DataFrame | None,
    week: date | None = None,
    options: Options = DEFAULT_OPTIONS,
    instances: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Like `run_assessment`, but for inputs from any source. Only accepted runs that have a file are replaced."""
    with scratch_space():
        collection = CollectionJob(
            warehouse, run_configs, landing, calendar_records, week, options, instances
        )
        label = (
            f"{warehouse.assessments.last_commit().number}-{collection.fingerprint()}"
        )
        results = ReportingJob(
            warehouse, collection.run(label), options, label, instances
        ).run()
    if options.strict:
        ingest.check_required_metrics(warehouse.metrics)
    return results


def rebuild_reports(
    warehouse: Warehouse,
    week: date | None = None,
    options: Options = DEFAULT_OPTIONS,
    instances: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild the reports of stored runs, optionally filtered by ``week`` or ``instances``, and return one row per run.

    This only reads the collected tables and does not modify them, so the raw files are not required.
    """
    if not warehouse.collected.last_commit().number:
        raise FileNotFoundError(f"Nothing has been collected under {warehouse.root}.")
    stored_runs = warehouse.collected.read("runs", None if week is None else [week])
    with scratch_space():
        selected_runs = materialize(
            filter_by_instances(stored_runs, col("instance"), instances)
        )
        return ReportingJob(
            warehouse, selected_runs, options, instances=instances
        ).run()


def collect_slow_logs(
    warehouse: Warehouse, landing: LandingZone | str, runs: DataFrame | None = None
) -> DataFrame:
    """Ingest executions from raw server slow logs, optionally only for ``runs``, and return one row per file.

    No config is needed, since a log's path identifies its run. Only the runs that have a log are replaced.
    """
    landing = (
        landing
        if isinstance(landing, LandingZone)
        else _open_landing_folder(warehouse.spark, landing)
    )
    with scratch_space():
        ingest.ingest_slow_logs(
            warehouse.executions, landing.slow_logs(warehouse.spark, runs)
        )
    return warehouse.executions.read_last_load("manifest")


def summarize_config_results(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored config with its calendar folder, status ('ok' or the rejection reason) and run results."""
    support_days = warehouse.inventory.read("profiles").select(
        *RUN_KEYS, "minor_days", "major_days"
    )
    results = warehouse.assessments.read("results").join(support_days, RUN_KEYS, "left")
    assessed = (
        warehouse.configs.read("accepted")
        .withColumn("status", lit("ok"))
        .join(results, RUN_KEYS, "left")
    )
    return assessed.unionByName(
        warehouse.configs.read("rejected"), allowMissingColumns=True
    ).select(
        *(
            *RUN_KEYS,
            configs.SUPPORT_DIR,
            "status",
            "has_inventory",
            "datapoints",
            "object_rows",
            "slowlog_rows",
        ),
        *("deployment_type", "minor_days", "major_days", "lifecycle_level", "findings"),
    )


def find_ignored_files(
    spark: SparkSession, input_root: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the files under ``input_root`` that no assessment will read, with the reason for each."""
    validated_configs = configs.validate_configs(
        configs.read_configs(spark, input_root)
    )
    return _open_landing_folder(spark, input_root).ignored(validated_configs, layout)


def _open_landing_folder(spark: SparkSession, root: str) -> LandingFolder:
    if not Folder(spark, root).exists():
        raise FileNotFoundError(f"There is no landing folder at {root}.")
    return LandingFolder(root)
