"""Layer 0 queries: instance inventory, configuration and engine version support lifecycle."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fleetvitals.catalog import INVENTORY, RUN_KEYS
from fleetvitals.catalog.inventory import LABELS
from fleetvitals.operators import inventory, lifecycle
from fleetvitals.plans import history, ingest
from fleetvitals.queries.inputs import QueryInputs
from fleetvitals.runtime import checkpoint, work_folder
from fleetvitals.sources.landing import get_runs_with_files


def support_calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four support calendars into one typed lookup table."""
    return QueryInputs(spark, data_dir).calendar


def inventory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of each valid sheet in file order; invalid sheets are quarantined with a reason."""
    data = QueryInputs(spark, data_dir)
    files = data.files(INVENTORY)
    return ingest.ingest_sheet_rows(
        data.warehouse.inventory, files, get_runs_with_files(files)
    )


def inventory_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw sheets and return each sheet's status with a summary of the resulting profile."""
    data = QueryInputs(spark, data_dir)
    store = data.warehouse.inventory
    files = data.files(INVENTORY)
    ingest.ingest_inventory(store, files, get_runs_with_files(files), data.calendar)
    row_counts = (
        store.read("normalized_sheets")
        .groupBy(*RUN_KEYS)
        .agg(count("*").alias("sheet_rows"))
    )
    identity_columns = [
        "deployment_type",
        "minor_key",
        "major_key",
        "db_identifier",
        "engine",
    ]
    capacity_columns = ["vcpu", "ram_gib", "allocated_storage_gib"]
    support_columns = ["minor_days", "major_days", "warning_level", "warning_reasons"]
    sheets = (
        store.read("manifest")
        .join(row_counts, RUN_KEYS, "left")
        .join(store.read("profiles"), RUN_KEYS, "left")
    )
    return sheets.select(
        *RUN_KEYS,
        "status",
        "sheet_rows",
        *identity_columns,
        *capacity_columns,
        *support_columns,
    )


def inventory_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the inventory rows to one cleaned value per run and field."""
    return inventory.deduplicate_fields(
        QueryInputs(spark, data_dir).table("inventory_rows")
    )


def deployment_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's deployment type, engine family and support calendar join keys."""
    return QueryInputs(spark, data_dir).settings.select(
        *RUN_KEYS, *inventory.CLASSIFICATION_COLUMNS
    )


def inventory_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's attributes in name order, after a round trip through the JSON object stored in its profile."""
    data = QueryInputs(spark, data_dir)
    settings_with_json = inventory.with_attributes_json(
        data.settings, data.table("inventory_rows")
    )
    return inventory.explode_attributes(
        inventory.drop_redundant_attribute_lists(settings_with_json)
    )


def inventory_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory sheet in its complete, normalized form."""
    data = QueryInputs(spark, data_dir)
    return inventory.normalized_sheets(
        data.table("inventory_rows"), checkpoint(data.settings)
    )


def instance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per run, omitting values that do not apply to its deployment type."""
    return QueryInputs(spark, data_dir).profiles.select(
        *RUN_KEYS, "deployment_type", *LABELS
    )


def support_lookup(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return each run's support dates and the days remaining as of ``as_of``, which defaults to the run's week."""
    data = QueryInputs(spark, data_dir)
    return lifecycle.with_support_dates(data.profiles, data.calendar, as_of).select(
        *RUN_KEYS, *lifecycle.SUPPORT_COLUMNS
    )


def lifecycle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's warning level and reasons for the end of minor, major and extended support."""
    return lifecycle.with_alerts(QueryInputs(spark, data_dir).support).select(
        *RUN_KEYS, "warning_level", "warning_reasons"
    )


def lifecycle_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the urgency and recommended action for each run's minor version upgrade."""
    return lifecycle.with_advice(QueryInputs(spark, data_dir).support).select(
        *RUN_KEYS, *lifecycle.ADVICE_COLUMNS
    )


def upgrade_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fleet's upgrade backlog by engine version, with subtotals."""
    return lifecycle.upgrade_backlog(
        lifecycle.with_alerts(QueryInputs(spark, data_dir).support)
    )


def current_inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the weekly profiles in order and return the current profile of each instance."""
    current_inventory = history.CurrentInventory(
        spark, work_folder(spark, "current-inventory")
    )
    current_inventory.catch_up(QueryInputs(spark, data_dir).profiles)
    return current_inventory.contents()


def inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the configuration drift history by backfilling the earlier weeks and then merging in the latest week."""
    inventory_rows = QueryInputs(spark, data_dir).table("inventory_rows")
    is_latest_week = col("week") == inventory_rows.agg(F.max("week")).first()[0]
    drift_history = history.DriftHistory(spark, work_folder(spark, "drift"))
    drift_history.merge(
        inventory.deduplicate_fields(inventory_rows.filter(~is_latest_week))
    )
    drift_history.merge(
        inventory.deduplicate_fields(inventory_rows.filter(is_latest_week))
    )
    return drift_history.contents()
