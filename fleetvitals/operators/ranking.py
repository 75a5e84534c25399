"""Assign 1-based row numbers within each group, without sending a skewed group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
)

from fleetvitals.operators import skew
from fleetvitals.runtime import checkpoint, materialize


def rank_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int | None = None,
    name: str = "rank",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each group by ``order_by``, which must break all ties, and keep the first ``limit``.

    ``sizes`` may provide an upper bound on each group's row count (see `skew.count_group_rows`) when that is cheaper
    than counting ``rows``.
    """
    # Up to this threshold, Spark pushes the per-group limit down to the map tasks, before the shuffle.
    pushdown_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    skewed_groups = None
    if limit is None or limit > pushdown_threshold:
        skewed_groups = skew.find_skewed_groups(
            skew.count_group_rows(rows, keys) if sizes is None else sizes, keys
        )

    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    if skewed_groups:
        regular_rows, skewed_rows = skewed_groups.split(rows)
        ranked = regular_rows.withColumn(name, row_number).union(
            _rank_by_range_partitioning(skewed_rows, keys, order_by, name)
        )
    else:
        ranked = rows.withColumn(name, row_number)
    return ranked if limit is None else ranked.filter(col(name) <= limit)


def build_descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Build the standard sort order of a listing: measure descending, tie-breakers ascending, nulls always last."""
    return [
        desc_nulls_last(measure),
        *(asc_nulls_last(column) for column in tie_breakers),
    ]


def _rank_by_range_partitioning(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Sort globally, then offset each partition's row numbers by the group's row count in preceding partitions."""
    # The checkpoint freezes the sampled range boundaries, which both the counts and the rows below depend on.
    sorted_rows = skew.with_group_key(rows.orderBy(*keys, *order_by), keys)
    checkpointed = checkpoint(
        sorted_rows.withColumns(
            {"piece": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = checkpointed.groupBy("group", "piece").agg(
        count("*").alias("length"), F.max("serial").alias("last_serial")
    )
    cumulative_count = F.sum("length").over(
        Window.partitionBy("group").orderBy("piece")
    )
    offsets = materialize(
        partition_stats.select(
            "group", "piece", (cumulative_count - col("last_serial")).alias("shift")
        )
    )
    row_number = (col("serial") + col("shift")).cast("int")
    return checkpointed.join(offsets, ["group", "piece"]).select(
        *rows.columns, row_number.alias(name)
    )
