"""Incrementally maintained tables: sample history, each instance's current profile, and configuration drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    lag,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fleetvitals.catalog import RUN_KEYS, RUN_SCHEMA
from fleetvitals.functions.numbers import finite_or_null
from fleetvitals.runtime import checkpoint, materialize
from fleetvitals.sources.store import RunStore, Store, Table
from fleetvitals.sources.tables import SCHEMAS


class SampleHistory:
    """Long-format samples for all weeks. A redelivered run fully replaces the stored one."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = RunStore(
            spark,
            root,
            {
                "samples": SCHEMAS["metric_samples"],
                "runs": f"{RUN_SCHEMA}, origin string",
            },
        )

    def merge(self, samples: DataFrame) -> None:
        """Upsert the runs present in ``samples``, without reading any stored samples."""
        with self.store.load() as load:
            runs = load.append("samples", samples).select(*RUN_KEYS).distinct()
            stored_runs = self.store.read("runs").withColumn("origin", lit("replaced"))
            self.store.retire(
                load,
                load.append(
                    "runs",
                    runs.join(stored_runs, RUN_KEYS, "left").fillna("new", "origin"),
                ),
            )

    def contents(self) -> DataFrame:
        """Return statistics per run and metric, with the run's status in the latest merge: new, replaced or kept."""
        stats = (
            self.store.read("samples")
            .groupBy(*RUN_KEYS, "metric")
            .agg(
                count("*").alias("datapoints"),
                count(finite_or_null("value")).alias("valued"),
                F.max(finite_or_null("value")).alias("max_value"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )
        with_origin = stats.join(
            self.store.read_last_load("runs"), RUN_KEYS, "left"
        ).fillna("kept", "origin")
        return with_origin.select(
            *RUN_KEYS,
            "metric",
            "origin",
            "datapoints",
            "valued",
            "max_value",
            "first_ts",
            "last_ts",
        )


class CurrentInventory:
    """The latest week's profile for each instance, regardless of the order in which weeks arrive."""

    _PROFILE = {
        "deployment_type": "string",
        "engine_version": "string",
        "instance_class": "string",
        "vcpu": "double",
        "ram_gib": "double",
        "allocated_storage_gib": "double",
        "publicly_accessible": "string",
        "backup_retention_days": "int",
    }

    def __init__(self, spark: SparkSession, root: str):
        profile_schema = ", ".join(
            f"{column} {data_type}" for column, data_type in self._PROFILE.items()
        )
        self.store = Store(
            spark,
            root,
            {
                "current": Table(
                    f"{RUN_SCHEMA}, weeks array<date>, {profile_schema}", partition=None
                )
            },
        )

    def upsert(self, profiles: DataFrame) -> None:
        """Upsert profiles from any weeks. A redelivered week replaces its earlier version."""
        incoming = profiles.select(
            *RUN_KEYS,
            array("week").alias("weeks"),
            *self._PROFILE,
            lit(1).alias("arrival"),
        )
        combined = (
            self.store.read("current")
            .withColumn("arrival", lit(0))
            .unionByName(incoming)
        )
        merged = combined.groupBy("instance").agg(
            max_by(struct("week", *self._PROFILE), struct("week", "arrival")).alias(
                "latest"
            ),
            sort_array(array_distinct(flatten(collect_list("weeks")))).alias("weeks"),
        )
        # Each week updates nearly every instance, so a full overwrite costs no more than a partial update.
        with self.store.load() as load:
            load.overwrite("current", merged.select("instance", "weeks", "latest.*"))

    def catch_up(self, profiles: DataFrame, weeks_per_commit: int = 26) -> None:
        """Upsert unprocessed profiles in batches, oldest weeks first. Resumes after an interruption."""
        processed_runs = self.store.read("current").select(
            "instance", explode("weeks").alias("week")
        )
        pending = materialize(
            profiles.select(*RUN_KEYS, *self._PROFILE).join(
                processed_runs, RUN_KEYS, "left_anti"
            )
        )
        weeks = sorted(week for (week,) in pending.select("week").distinct().collect())
        for start in range(0, len(weeks), weeks_per_commit):
            self.upsert(
                pending.filter(
                    col("week").isin(weeks[start : start + weeks_per_commit])
                )
            )

    def contents(self) -> DataFrame:
        return self.store.read("current").select(
            *RUN_KEYS,
            array_min("weeks").alias("first_week"),
            size("weeks").cast("bigint").alias("weeks_seen"),
            *self._PROFILE,
        )


class DriftHistory:
    """SCD Type 2 history of instance settings, with one row per period in which a setting's value was unchanged.

    Each period stores the weeks in which it was observed, so late, duplicate and corrected weeks are supported.
    """

    _SCHEMA = (
        "instance string, field string, version int, value string, previous_value string, valid_from date, "
        "last_seen date, valid_to date, weeks_seen bigint, weeks array<date>"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(
            spark, root, {"periods": Table(self._SCHEMA, partition=None)}
        )

    def merge(self, fields: DataFrame) -> None:
        """Merge `inventory.deduplicate_fields` rows of one or more weeks: extend unchanged periods and close changed ones."""
        fields = checkpoint(fields.select(*RUN_KEYS, "field", "value"))
        observations = fields.select(
            "instance", "field", "value", array("week").alias("weeks")
        )
        with self.store.load() as load:
            load.overwrite(
                "periods",
                _merge_adjacent_periods(
                    self._without_weeks_of(fields).unionByName(observations)
                ),
            )

    def contents(self) -> DataFrame:
        return self.store.read("periods").drop("weeks")

    def _without_weeks_of(self, fields: DataFrame) -> DataFrame:
        """Return stored periods minus incoming weeks. Those ending at or after the first such week are split by week."""
        incoming_weeks = fields.groupBy("instance").agg(
            collect_set("week").alias("arriving")
        )
        single_weeks = transform(
            array_except("weeks", "arriving"), lambda week: array(week)
        )
        segments = when(
            col("last_seen") >= array_min("arriving"), single_weeks
        ).otherwise(array("weeks"))
        stored_periods = self.store.read("periods").join(
            incoming_weeks, "instance", "left"
        )
        return stored_periods.select(
            "instance", "field", "value", explode(segments).alias("weeks")
        )


def _merge_adjacent_periods(segments: DataFrame) -> DataFrame:
    """Merge adjacent segments with the same value. Each window partition holds at most one row per week."""
    setting_keys = ["instance", "field"]
    time_window = Window.partitionBy(*setting_keys).orderBy(array_min("weeks"))
    is_changed = lag("weeks").over(time_window).isNull() | ~col("value").eqNullSafe(
        lag("value").over(time_window)
    )
    periods = (
        segments.withColumn("changed", is_changed)
        .withColumn("version", count_if("changed").over(time_window).cast("int"))
        .groupBy(*setting_keys, "version", "value")
        .agg(sort_array(flatten(collect_list("weeks"))).alias("weeks"))
    )
    return periods.withColumns(
        {
            "previous_value": lag("value").over(time_window),
            "valid_from": array_min("weeks"),
            "last_seen": array_max("weeks"),
            "valid_to": lead(array_min("weeks")).over(time_window),
            "weeks_seen": size("weeks").cast("bigint"),
        }
    )
