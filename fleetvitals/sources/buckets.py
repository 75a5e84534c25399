"""Read and write Parquet files bucketed by run, using Spark's native bucketing layout.

Spark supports bucketing only through its catalog, so a temporary external table is created over the store's folders for
the duration of each read or write. Dropping the table does not affect the files, which can also be read as plain
Parquet.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from fleetvitals.operators.placement import RUN_KEY, SETTLED, repartition_by_run
from fleetvitals.runtime import WriteMetrics, cached


def write_bucketed(rows: DataFrame, path: str, buckets: int) -> WriteMetrics:
    """Write one file per week and bucket, sorted by instance, and return metrics with the number of ``rows`` written."""
    with cached(rows) as cached_df, _temporary_table_name(
        rows.sparkSession
    ) as table_name:
        metrics = WriteMetrics(repartition_by_run(cached_df, buckets), rows=count("*"))
        writer = (
            metrics.rows.write.partitionBy("week")
            .bucketBy(buckets, RUN_KEY)
            .sortBy("instance")
        )
        writer.saveAsTable(table_name, "parquet", path=path)
    return metrics


@contextmanager
def open_settled(
    spark: SparkSession,
    base: str,
    parts: Iterable[tuple[str, date]],
    schema: str,
    buckets: int,
) -> Iterator[DataFrame]:
    """Yield the settled rows of the given (load, week) partitions, with their ``load``. Valid only within the block."""
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}, load string, {RUN_KEY} string, {SETTLED} boolean) USING parquet "
            f"PARTITIONED BY (load, week) CLUSTERED BY ({RUN_KEY}) INTO {buckets} BUCKETS LOCATION :base",
            {"base": base},
        )
        partition_specs = " ".join(
            f"PARTITION (load = '{load}', week = '{week}')" for load, week in parts
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {partition_specs}")
        yield spark.table(table_name).filter(SETTLED).drop(SETTLED)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"fleetvitals_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
