"""Colocate the rows of each run so that they can be joined and aggregated without a shuffle.

Rows are *colocated* if they are partitioned by their `RUN_KEY` column, as they are when read from bucketed files. The
key is a single column because Spark skips the shuffle for a join side only if it is partitioned by all join keys, and
files cannot be bucketed by week, which is their partition column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, isnull, lit, pmod, when, xxhash64

from fleetvitals.catalog import RUN_KEYS
from fleetvitals.operators import skew
from fleetvitals.runtime import join_lookup

RUN_KEY, SETTLED = "run_key", "settled"

_SALTS_PER_BUCKET = 64


def run_key() -> Column:
    """Concatenate the week and instance into one string key; null if either is null."""
    return concat(col("week").cast("string"), lit("/"), "instance")


def is_colocated(rows: DataFrame) -> bool:
    return RUN_KEY in rows.columns


def repartition_by_run(rows: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition by a new `RUN_KEY` column, and flag rows as `SETTLED` if that colocates their entire run.

    A run with more non-null values than `skew.get_group_limit`, or with a null instance or week, is salted across all
    buckets instead. Detecting skewed runs triggers a Spark job.
    """
    value_count = sum((count(name) for name in rows.drop(*RUN_KEYS).columns), lit(0))
    annotated, colocated = rows, run_key().isNotNull()
    if skewed_groups := skew.find_skewed_groups(
        rows.groupBy(*RUN_KEYS).agg(value_count.alias("group_rows")), RUN_KEYS
    ):
        annotated = skewed_groups.join(rows, "left")
        colocated = colocated & isnull("group_rows")
    salt = pmod(xxhash64(*rows.columns), lit(num_buckets * _SALTS_PER_BUCKET)).cast(
        "string"
    )
    partition_key = when(colocated, run_key()).otherwise(salt)
    return annotated.select(
        *rows.columns, partition_key.alias(RUN_KEY), colocated.alias(SETTLED)
    ).repartition(num_buckets, RUN_KEY)


def join_runs(rows: DataFrame, per_run: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows to a table with one row per run. Colocated rows are not shuffled, regardless of that table's size."""
    if not is_colocated(rows):
        return join_lookup(rows, per_run, RUN_KEYS, how)
    return rows.join(
        per_run.withColumn(RUN_KEY, run_key()).drop(*RUN_KEYS), RUN_KEY, how
    )
