"""Input tables of a data directory and intermediate results shared by the queries."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetvitals.catalog import RUN_KEYS
from fleetvitals.catalog.objects import COLUMNS
from fleetvitals.operators import inventory, kpis, lifecycle, series, slowlog
from fleetvitals.plans.warehouse import Warehouse
from fleetvitals.runtime import repartition_small_scan, materialize, work_folder
from fleetvitals.sources import calendars, configs, object_files, tables
from fleetvitals.sources.landing import LandingTable


class QueryInputs:
    """Provides input tables and lazily builds each intermediate result on first access."""

    def __init__(
        self, spark: SparkSession, data_dir: str, run_buckets: int | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.run_buckets = run_buckets

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return tables.stream_table(self.spark, self.data_dir, name)

    def files(self, layer: str) -> DataFrame:
        """Return the input files of the accepted runs for the given layer."""
        return self.landing.inputs(self.runs, [layer])

    def object_records(self, datasets: Iterable[str] = COLUMNS) -> DataFrame:
        return object_files.parse_known_records(self.table("object_lines"), datasets)

    @cached_property
    def warehouse(self) -> Warehouse:
        """An initially empty warehouse in a new work folder."""
        return Warehouse(
            self.spark,
            work_folder(self.spark, "warehouse"),
            run_buckets=self.run_buckets,
        )

    @cached_property
    def landing(self) -> LandingTable:
        return LandingTable(repartition_small_scan(self.table("input_files"), "path"))

    @cached_property
    def whole_landing(self) -> LandingTable:
        """The union of ``input_files`` and any ``extra_files`` whose path is not already in ``input_files``."""
        input_files = self.table("input_files")
        extra_files = self.table("extra_files").join(
            input_files.select("path"), "path", "left_anti"
        )
        return LandingTable(
            repartition_small_scan(input_files, "path").unionByName(extra_files)
        )

    @cached_property
    def yaml_configs(self) -> DataFrame:
        """The parsed YAML configs. All runs share one calendar table, regardless of the folder their configs specify."""
        yaml_files = self.table("config_files").filter(col("path").endswith(".yaml"))
        return configs.parse_configs(
            repartition_small_scan(yaml_files, "path"), own_calendars=False
        )

    @cached_property
    def runs(self) -> DataFrame:
        return configs.get_accepted_runs(self.table("run_configs"))

    @cached_property
    def calendar(self) -> DataFrame:
        return calendars.unify_calendars(self.table("support_calendars"))

    @cached_property
    def settings(self) -> DataFrame:
        return inventory.extract_sheet_settings(self.table("inventory_rows"), self.runs)

    @cached_property
    def profiles(self) -> DataFrame:
        return inventory.profiles(self.settings)

    @cached_property
    def support(self) -> DataFrame:
        return lifecycle.with_support_dates(self.profiles, self.calendar)

    @cached_property
    def full_profiles(self) -> DataFrame:
        """The full profiles, written to the store as in inventory ingestion and then read back."""
        store = self.warehouse.inventory
        store.replace(
            "profiles",
            lifecycle.build_full_profiles(
                self.settings, self.table("inventory_rows"), self.calendar
            ),
        )
        return store.read("profiles")

    @cached_property
    def modes(self) -> DataFrame:
        return inventory.resolve_engine_modes(self.runs, self.profiles)

    @cached_property
    def monitoring(self) -> series.MetricSeries:
        return series.MetricSeries.from_samples(self.table("metric_samples"))

    @cached_property
    def reported(self) -> DataFrame:
        return materialize(self.monitoring.reported)

    @cached_property
    def monitored(self) -> DataFrame:
        return kpis.build_monitored_runs(self.monitoring.reported, self.modes)

    @cached_property
    def vitals(self) -> DataFrame:
        return kpis.vitals(
            self.monitoring.readings,
            self.modes.join(self.reported, RUN_KEYS),
            self.reported,
        )

    @cached_property
    def summaries(self) -> DataFrame:
        return slowlog.parse_summaries(self.table("slowlog_summaries"))
