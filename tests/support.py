"""Helpers for building small input tables and comparing Spark results against DuckDB."""

from __future__ import annotations

import math
import os
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetvitals.sources.tables import SCHEMAS

WEEK = date(2025, 9, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def week(offset: int) -> date:
    return WEEK + timedelta(weeks=offset)


def timestamp_at(seconds: float = 0) -> datetime:
    """Return the UTC timestamp `seconds` after the start of `WEEK`."""
    return datetime(2025, 9, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Missing columns are null and omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_tree(root: Path, files: dict[str, str | bytes]) -> str:
    """Write the given files under `root`, creating parent directories as needed."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame for an input table, defaulting `instance` to 'db' and `week` to `WEEK`."""
    return spark.createDataFrame(
        arrow_table(name, [{"instance": "db", "week": WEEK, **row} for row in rows])
    )


def run_duckdb(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table, *columns: str) -> list[dict]:
    """Collect sorted rows as dicts, with timestamps in UTC regardless of the session and system time zones."""
    rows = result.toArrow() if isinstance(result, DataFrame) else result
    rows = rows.select(columns or rows.column_names)
    rows = rows.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in rows.schema])
    )
    sort_columns = sorted(
        rows.column_names, key=lambda name: pa.types.is_floating(rows[name].type)
    )
    return sorted(
        rows.to_pylist(),
        key=lambda row: [_sort_key(row[name]) for name in sort_columns],
    )


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    return [tuple(row.values()) for row in records(result, *columns)]


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and within floating-point tolerance."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    schemas = [
        [(field.name, str(_normalize_type(field.type))) for field in rows.schema]
        for rows in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    for row, expected_row in zip(records(actual), records(expected)):
        diff = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name])
        }
        assert not diff, f"{diff} in {expected_row}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def sum_plan_metric(rows: DataFrame, operator: str, metric: str) -> int:
    """Execute the DataFrame and sum `metric` over all `operator` nodes in its final physical plan."""

    def sum_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_subtree(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        node_value = (
            node.metrics().apply(metric).value() if node_type == operator else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    rows.collect()
    return sum_subtree(rows._jdf.queryExecution().executedPlan())


def shuffled_bytes(rows: DataFrame) -> int:
    return sum_plan_metric(rows, "ShuffleExchangeExec", "dataSize")


def list_scratch_entries(spark: SparkSession) -> set[Path]:
    """List the intermediate tables and RDD checkpoints in the shared checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    return {
        *checkpoint_dir.glob("fleetvitals/table-*"),
        *checkpoint_dir.glob("*/rdd-*"),
    }


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return _ARROW_TYPES["timestamp"] if pa.types.is_timestamp(data_type) else data_type


def _sort_key(value: object) -> tuple:
    if value is None or value != value:
        return (1 if value is None else 2, 0)
    return (0, str(value) if isinstance(value, list | dict) else value)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
