"""Layer B queries: the databases, tables and indexes on each server."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.catalog import OBJECTS
from fleetvitals.catalog.objects import FACTS_DATASET
from fleetvitals.operators import objects, trends
from fleetvitals.plans import ingest
from fleetvitals.queries.inputs import QueryInputs
from fleetvitals.sources import object_files
from fleetvitals.sources.landing import get_runs_with_files


def object_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw snapshots and return the manifest."""
    data = QueryInputs(spark, data_dir)
    files = data.files(OBJECTS)
    ingest.ingest_objects(data.warehouse.objects, files, get_runs_with_files(files))
    return data.warehouse.objects.read("manifest")


def object_schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the eight known datasets to one row per cell, labeled with its column name."""
    return objects.explode_named_cells(QueryInputs(spark, data_dir).object_records())


def object_extra_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode files that match no known dataset to one row per cell, labeled by column position."""
    return objects.explode_numbered_cells(
        object_files.parse_unknown_records(
            QueryInputs(spark, data_dir).table("object_lines")
        )
    )


def object_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings for runs with widespread fragmentation or an over-indexed table."""
    return objects.object_findings(
        QueryInputs(spark, data_dir).object_records(objects.RULE_IDS_BY_DATASET)
    ).drop("rule_order", "message")


def instance_facts_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each run's server facts into name-value pairs."""
    return objects.extract_server_facts(
        QueryInputs(spark, data_dir).object_records([FACTS_DATASET])
    )


def database_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's 50 largest databases."""
    return _largest(spark, data_dir, "db_sizes")


def largest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ten largest tables."""
    return _largest(spark, data_dir, "top_tables")


def largest_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ten largest indexes."""
    return _largest(spark, data_dir, "top_indexes")


def unused_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's 50 largest indexes with no usage recorded by the server."""
    return _largest(spark, data_dir, "unused_indexes")


def fragmented_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 50 tables by free space ratio."""
    return _largest(spark, data_dir, "table_fragmentation")


def full_scan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 50 tables by rows read without an index."""
    return _largest(spark, data_dir, "table_scans")


def most_indexed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 50 tables by index count."""
    return _largest(spark, data_dir, "top_indexes_by_tables")


def table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's size change in MB per week."""
    return trends.table_growth(
        QueryInputs(spark, data_dir).object_records(["top_tables"])
    )


def persistently_unused_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexes that were unused in every observed week."""
    return trends.persistently_unused_indexes(
        QueryInputs(spark, data_dir).object_records(["unused_indexes"])
    )


def _largest(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return objects.largest(
        QueryInputs(spark, data_dir).object_records([dataset]), dataset
    )
