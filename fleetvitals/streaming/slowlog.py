"""Streaming jobs for the slow query log, whose entries are delivered at least once.

A duplicate entry has the same timestamp as the original, so deduplication only needs to read that day's partition.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from fleetvitals.catalog import RUN_KEYS, RUN_SCHEMA, metrics
from fleetvitals.functions import times
from fleetvitals.functions.numbers import finite_or_null
from fleetvitals.operators import time_joins
from fleetvitals.operators.rules import DEFAULT_THRESHOLDS
from fleetvitals.operators.series import filter_finite_samples
from fleetvitals.runtime import cached, join_lookup
from fleetvitals.sources.store import Load, Table
from fleetvitals.streaming.job import StreamJob

_ENTRY_SCHEMA = "execution_id bigint, instance string, ts timestamp, day date"


class StatementRollup(StreamJob):
    """Maintains call counts, timings and rows examined per run and statement.

    ``total_rows_examined`` is returned as null if it overflows a bigint.
    """

    tables = {
        "executions": Table("execution_id bigint, day date", partition="day"),
        "summary": Table(
            f"{RUN_SCHEMA}, statement string, calls bigint, total_query_time_s double, timed_calls bigint, "
            "worst_query_time_s double, total_lock_time_s double, total_rows_examined decimal(38, 0), "
            "last_ts timestamp",
            key=(*RUN_KEYS, "statement"),
            buckets=32,
        ),
    }

    def prepare(self, entries: DataFrame) -> DataFrame:
        return (
            _normalize_entries(entries)
            .fillna("", "statement")
            .drop("db_user", "src_ip", "rows_sent", "received_at")
        )

    def apply(self, load: Load, batch: DataFrame) -> None:
        with cached(self.unseen("executions", batch, ["execution_id"])) as new_entries:
            self.append(load, "executions", new_entries.select("execution_id", "day"))
            self._add_up(load, new_entries)

    def _add_up(self, load: Load, entries: DataFrame) -> None:
        updates = entries.groupBy(*RUN_KEYS, "statement").agg(
            count("*").alias("calls"),
            F.sum("query_time_s").alias("total_query_time_s"),
            count("query_time_s").alias("timed_calls"),
            F.max("query_time_s").alias("worst_query_time_s"),
            F.sum("lock_time_s").alias("total_lock_time_s"),
            F.sum(col("rows_examined").cast("decimal(38, 0)")).alias(
                "total_rows_examined"
            ),
            F.max("ts").alias("last_ts"),
        )
        sum_columns = (
            "calls",
            "timed_calls",
            "total_query_time_s",
            "total_lock_time_s",
            "total_rows_examined",
        )
        self.accumulate(
            load,
            "summary",
            updates,
            **dict.fromkeys(sum_columns, F.sum),
            worst_query_time_s=F.max,
            last_ts=F.max,
        )

    def result(self) -> DataFrame:
        return self.store.read("summary").select(
            *RUN_KEYS,
            "statement",
            "calls",
            "total_query_time_s",
            try_divide("total_query_time_s", "timed_calls").alias("avg_query_time_s"),
            "worst_query_time_s",
            "total_lock_time_s",
            col("total_rows_examined").try_cast("bigint").alias("total_rows_examined"),
            "last_ts",
        )


class SlowBursts(StreamJob):
    """Detects bursts per instance: sessions of at least five slow queries with no gap longer than five minutes.

    Smaller sessions are stored too, since a late entry may extend one or merge two. A session that has been merged
    into another is tombstoned by setting ``calls`` to zero.
    """

    tables = {
        "executions": Table(
            f"{_ENTRY_SCHEMA}, query_time_s double, lock_time_s double", partition="day"
        ),
        "sessions": Table(
            "instance string, start_ts timestamp, end_ts timestamp, calls bigint, total_query_time_s double, "
            "total_lock_time_s double, end_day date",
            partition="end_day",
            key=("instance", "start_ts", "end_day"),
        ),
    }
    max_pause_seconds = 300
    min_calls = 5

    def prepare(self, entries: DataFrame) -> DataFrame:
        return _normalize_entries(entries).select(
            "execution_id", "instance", "ts", "day", "query_time_s", "lock_time_s"
        )

    def apply(self, load: Load, batch: DataFrame) -> None:
        new_entries = self.append_unseen(load, "executions", batch, ["execution_id"])
        time_ranges = _padded_time_ranges(new_entries, self.max_pause_seconds)
        first_day = time_ranges.agg(times.utc_day(F.min("since"))).first()[0]
        if first_day is None:
            return
        # Pre-aggregate into time buckets as wide as the session gap. Entries in one bucket always share a session,
        # so even a very busy instance has at most one row per bucket downstream.
        bucket_stats = new_entries.groupBy(
            "instance", times.time_bucket("ts", self.max_pause_seconds).alias("slot")
        ).agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("calls"),
            F.sum("query_time_s").alias("total_query_time_s"),
            F.sum("lock_time_s").alias("total_lock_time_s"),
        )
        candidate_days = [
            day for day in self.store.partitions("sessions") if day >= first_day
        ]
        stored = self.store.read(
            "sessions", candidate_days, time_ranges.select("instance")
        ).filter(col("calls") > 0)
        overlapping = _filter_overlapping(stored, "start_ts", "end_ts", time_ranges)
        sessions = self._merged(
            bucket_stats.drop("slot").unionByName(overlapping.drop("end_day"))
        )
        tombstones = overlapping.join(
            sessions, list(self.tables["sessions"].key), "left_anti"
        ).withColumn("calls", lit(0))
        self.append(load, "sessions", sessions.unionByName(tombstones))

    def result(self) -> DataFrame:
        return (
            self.store.read("sessions")
            .filter(col("calls") >= self.min_calls)
            .drop("end_day")
        )

    def _merged(self, sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("instance").orderBy("start_ts")
        prev_max_end = F.max("end_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_session = (
            times.micros_between(prev_max_end, "start_ts")
            <= self.max_pause_seconds * 1_000_000
        )
        return (
            sessions.withColumn(
                "own_start", when(~is_same_session.eqNullSafe(True), col("start_ts"))
            )
            .withColumn("start_ts", F.max("own_start").over(window))
            .groupBy("instance", "start_ts")
            .agg(
                F.max("end_ts").alias("end_ts"),
                *(
                    F.sum(column).alias(column)
                    for column in ("calls", "total_query_time_s", "total_lock_time_s")
                ),
            )
            .withColumn("end_day", times.utc_day("end_ts"))
        )


class SpikeExecutions(StreamJob):
    """Flags slow queries logged within five minutes of a CPU spike, regardless of arrival order."""

    tables = {
        "executions": Table(f"{_ENTRY_SCHEMA}, db_user string", partition="day"),
        "spikes": Table(
            "instance string, ts timestamp, day date, value double", partition="day"
        ),
        "marked": Table(
            f"{_ENTRY_SCHEMA}, db_user string, spike struct<value: double, earliness: bigint>",
            partition="day",
            key=("execution_id",),
        ),
    }
    min_cpu = DEFAULT_THRESHOLDS.cpu_max
    reach_seconds = 300

    def prepare(self, entries: DataFrame, samples: DataFrame) -> DataFrame:
        """Union the two streams so that a single checkpoint and commit covers both."""
        executions = entries.select("execution_id", "instance", "ts", "db_user")
        spikes = (
            filter_finite_samples(samples, [metrics.CPU])
            .filter(col("value") >= self.min_cpu)
            .select("instance", "ts", "value")
        )
        return executions.unionByName(spikes, allowMissingColumns=True).withColumn(
            "day", times.utc_day("ts")
        )

    def apply(self, load: Load, batch: DataFrame) -> None:
        is_spike = col("execution_id").isNull()
        tolerance = lit(timedelta(seconds=self.reach_seconds))
        with cached(batch):
            days = sequence(
                times.utc_day(col("ts") - tolerance),
                times.utc_day(col("ts") + tolerance),
            )
            affected_days = batch.select(explode(days).alias("day"))
            stored_executions = self.stored_beside("executions", affected_days)
            stored_spikes = self.stored_beside("spikes", affected_days)
            new_executions = self.append_unseen(
                load, "executions", batch.filter(~is_spike), ["execution_id"]
            )
            new_spikes = self.append_unseen(
                load, "spikes", batch.filter(is_spike), ["instance", "ts", "value"]
            )
        matches = self._matches(new_executions, new_spikes.union(stored_spikes))
        if self.store.partitions("executions"):
            # Stored executions were already joined with stored spikes, so only join them with nearby new spikes.
            candidates = _filter_overlapping(
                stored_executions,
                "ts",
                "ts",
                _padded_time_ranges(new_spikes, self.reach_seconds),
            )
            matches = matches.union(self._matches(candidates, new_spikes))
        self.accumulate(
            load,
            "marked",
            matches,
            **dict.fromkeys(("instance", "ts", "db_user", "spike"), F.max),
        )

    def result(self) -> DataFrame:
        spike_columns = {
            "spike_ts": timestamp_micros(-col("spike.earliness")),
            "peak_cpu": col("spike.value"),
        }
        return self.store.read("marked").withColumns(spike_columns).drop("day", "spike")

    def _matches(self, executions: DataFrame, spikes: DataFrame) -> DataFrame:
        """Join each execution to its highest spike within the time tolerance.

        The ``spike`` struct is built so that ``max`` picks the highest value, with ties broken by earliest timestamp.
        """
        spike = struct("value", (-unix_micros("ts")).alias("earliness"))
        matched = time_joins.join_max_within_tolerance(
            executions, spikes, ["instance"], spike, self.reach_seconds
        )
        return matched.withColumnRenamed("match", "spike")


def _padded_time_ranges(rows: DataFrame, margin_seconds: int) -> DataFrame:
    """Return the time range that each instance's rows can affect: min to max ``ts``, padded by ``margin_seconds``."""
    margin = lit(timedelta(seconds=margin_seconds))
    return rows.groupBy("instance").agg(
        (F.min("ts") - margin).alias("since"), (F.max("ts") + margin).alias("until")
    )


def _filter_overlapping(
    rows: DataFrame, start_col: str, end_col: str, time_ranges: DataFrame
) -> DataFrame:
    overlaps = (col(end_col) >= col("since")) & (col(start_col) <= col("until"))
    return (
        join_lookup(rows, time_ranges, ["instance"])
        .filter(overlaps)
        .select(rows.columns)
    )


def _normalize_entries(entries: DataFrame) -> DataFrame:
    return entries.withColumns(
        {
            "day": times.utc_day("ts"),
            "query_time_s": finite_or_null("query_time_s"),
            "lock_time_s": finite_or_null("lock_time_s"),
        }
    )
