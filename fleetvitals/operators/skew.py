"""Detect skewed groups that are too large for a single task.

One instance may produce a large share of the fleet's rows. Sums and top-k queries reduce such a group before the
shuffle, and adaptive query execution splits it in joins; exact percentiles, full rankings and ordered scans get neither
optimization. Those operators check for skew first, distribute skewed groups across tasks, and use Spark's standard
operators for the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    struct,
    unix_micros,
    zeroifnull,
)

from fleetvitals.functions.times import SECONDS_PER_DAY
from fleetvitals.runtime import checkpoint, join_lookup, measured

GROUP_LIMIT_SETTING = "spark.fleetvitals.maxGroupRows"

# Enough for one week of all metrics at one-minute resolution from two servers.
_DEFAULT_GROUP_LIMIT = 250_000
_PAYLOAD_BYTES_PER_GROUP = 1024


@dataclass(frozen=True)
class SkewedGroups:
    """The groups that exceed the row limit.

    ``table`` holds each group's ``group`` key (see `with_group_key`) and ``group_rows``; ``largest`` is the maximum
    row count.
    """

    keys: Sequence[str]
    table: DataFrame
    largest: int
    size_bytes: int

    def join(
        self, rows: DataFrame, how: str, group_stats: DataFrame | None = None
    ) -> DataFrame:
        """Join rows to `table`, or to a narrow ``group_stats`` table, broadcasting if the measured size allows it."""
        lookup = self.table if group_stats is None else group_stats
        if self.size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold():
            lookup = broadcast(lookup)
        return join_lookup(
            with_group_key(rows, self.keys), lookup, ["group"], how
        ).drop("group")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those of non-skewed groups and those of skewed groups."""
        return self.join(rows, "left_anti"), self.join(rows, "left_semi")


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task should process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT)))


def required_split_count(spark: SparkSession) -> Column:
    """Return the number of splits a row's group needs to stay within the limit. Use after a left `SkewedGroups.join`."""
    return coalesce(ceil(col("group_rows") / get_group_limit(spark)), lit(1))


def count_group_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(count("*").alias("group_rows"))


def with_group_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the keys as a ``group`` struct, a null-safe join key that matches ``groupBy`` semantics."""
    return rows.withColumn("group", struct(*keys))


def find_skewed_groups(
    group_sizes: DataFrame, keys: Sequence[str]
) -> SkewedGroups | None:
    """Return the groups from `count_group_rows` above the limit, or None if there are none. Triggers a Spark job."""
    oversized = group_sizes.filter(
        col("group_rows") > get_group_limit(group_sizes.sparkSession)
    )
    group_bytes = octet_length(col("group").cast("string")) + _PAYLOAD_BYTES_PER_GROUP
    skewed_sizes = with_group_key(oversized, keys).select("group", "group_rows")
    skewed_sizes, stats = measured(
        skewed_sizes,
        checkpoint,
        largest=F.max("group_rows"),
        size_bytes=F.sum(group_bytes),
    )
    return SkewedGroups(keys, skewed_sizes, **stats) if stats["largest"] else None


def with_time_slice(
    rows: DataFrame, keys: Sequence[str], group_sizes: DataFrame
) -> DataFrame:
    """Add ``slice``, the index of the time slice containing ``ts``, so that a group can be sorted slice by slice.

    A slice is one day. Skewed groups get shorter slices, sized for the case where all their rows fall on one day.
    """
    slice_index = unix_micros("ts") / (SECONDS_PER_DAY * 1e6)
    if skewed_groups := find_skewed_groups(group_sizes, keys):
        rows, slice_index = skewed_groups.join(
            rows, "left"
        ), slice_index * required_split_count(rows.sparkSession)
    # A non-nullable column avoids an inferred null filter in joins, which would stop their sides from reusing a shuffle.
    return rows.withColumn("slice", zeroifnull(floor(slice_index))).drop("group_rows")
