"""Table maintenance: purge superseded rows, apply retention and vacuum obsolete files.

Maintenance first commits a snapshot containing only live rows to each store, then vacuums the files that no reader can
still be using. Both steps depend only on the stored state, so it is safe to interrupt and rerun. Like any other
writer, it must not run concurrently with an assessment; concurrent readers are safe.

The library deletes only files written by the current process. A service that runs both assessments and maintenance
therefore has stable disk usage, while obsolete files from other processes are listed for external storage cleanup.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when, zeroifnull

from fleetvitals.catalog import RUN_KEYS
from fleetvitals.operators.ranking import rank_within_groups
from fleetvitals.plans.warehouse import Warehouse
from fleetvitals.runtime import run_concurrently, materialize, measured, scratch_space
from fleetvitals.sources.store import RELEASABLE, RetentionCutoffs, RunStore

log = logging.getLogger(__name__)

DEFAULT_GRACE_PERIOD = timedelta(hours=24)


def maintain(
    warehouse: Warehouse,
    grace_period: timedelta = DEFAULT_GRACE_PERIOD,
    keep_weeks: int | None = None,
) -> DataFrame:
    """Purge superseded rows, retain only the latest ``keep_weeks`` weeks per instance, and reclaim storage.

    A week counts toward retention if the instance has a row in any layer for it. Expired runs also lose their configs,
    manifests and reports; without ``keep_weeks`` nothing expires. A reader that finishes within ``grace_period`` of
    starting gets all its rows. See `maintain_stores` for the return value.
    """
    if not any(store.last_commit().number for store in warehouse.stores().values()):
        raise FileNotFoundError(f"Nothing is stored under {warehouse.root}.")
    return maintain_stores(
        warehouse.stores(), warehouse.runs_with_rows(), grace_period, keep_weeks
    )


def maintain_stores(
    stores: Mapping[str, RunStore],
    runs: DataFrame,
    grace_period: timedelta = DEFAULT_GRACE_PERIOD,
    keep_weeks: int | None = None,
) -> DataFrame:
    """Apply `maintain` to arbitrary stores, with ``runs`` defining the weeks that count toward retention.

    Returns one row per obsolete path, with its ``store``, ``path``, ``size_bytes`` and ``state``. The state is 'freed',
    'in_grace' while a reader may still need it, or 'releasable' if it is safe to delete but another process wrote it.
    """
    if grace_period < timedelta(0) or (keep_weeks is not None and keep_weeks < 1):
        raise ValueError(
            "The grace period cannot be negative, and at least one week must be kept."
        )
    spark = runs.sparkSession
    with scratch_space():
        cutoffs = None if keep_weeks is None else _compute_expiry(runs, keep_weeks)
        run_concurrently(
            spark, *(partial(store.purge, cutoffs) for store in stores.values())
        )
    vacuum_results = [
        (name, *entry)
        for name, store in stores.items()
        for entry in store.vacuum(grace_period)
    ]
    if releasable_bytes := sum(
        size for _, _, size, state in vacuum_results if state == RELEASABLE
    ):
        log.warning(
            "%d bytes that other processes wrote are no longer needed, and are left to be removed.",
            releasable_bytes,
        )
    return spark.createDataFrame(
        vacuum_results, "store string, path string, size_bytes bigint, state string"
    )


def maintain_with_row_audit(
    stores: Mapping[str, RunStore],
    grace_period: timedelta = DEFAULT_GRACE_PERIOD,
    keep_weeks: int | None = None,
) -> DataFrame:
    """Run `maintain_stores` on stores holding only layer data; return row counts per run, ``store`` and ``table``.

    ``action`` is 'kept' or 'expired'. ``rows_before`` and ``rows_after`` count the rows visible to readers, while
    ``rows_on_disk`` counts the rows in all remaining data files, live or not.
    """

    def count_rows(**readers: Callable[[RunStore, str], DataFrame]) -> DataFrame:
        tagged_dfs = (
            read(store, table)
            .select(*RUN_KEYS, *map(lit, (name, table, count_col)))
            .toDF(*group_keys, "figure")
            for count_col, read in readers.items()
            for name, store in stores.items()
            for table in store.schemas
        )
        count_exprs = (
            count_if(col("figure") == count_col).alias(count_col)
            for count_col in readers
        )
        return (
            reduce(DataFrame.union, tagged_dfs).groupBy(*group_keys).agg(*count_exprs)
        )

    group_keys = [*RUN_KEYS, "store", "table"]
    counts_before = materialize(count_rows(rows_before=RunStore.read))
    maintain_stores(stores, counts_before, grace_period, keep_weeks)
    all_counts = counts_before.unionByName(
        count_rows(rows_after=RunStore.read, rows_on_disk=RunStore.on_disk),
        allowMissingColumns=True,
    )
    action = when(F.sum("rows_after") > 0, "kept").otherwise("expired").alias("action")
    totals = (
        zeroifnull(F.sum(count_col)).alias(count_col)
        for count_col in all_counts.drop(*group_keys).columns
    )
    return all_counts.groupBy(*group_keys).agg(action, *totals)


def _compute_expiry(runs: DataFrame, keep_weeks: int) -> RetentionCutoffs | None:
    """Compute each instance's oldest retained week. Deleting older weeks does not change it, so retries are safe."""
    latest_weeks = rank_within_groups(
        runs.select(*RUN_KEYS).dropna().distinct(),
        ["instance"],
        [desc("week")],
        keep_weeks,
    )
    cutoffs = latest_weeks.filter(col("rank") == keep_weeks).select(
        "instance", col("week").alias("horizon")
    )
    cutoffs, stats = measured(cutoffs, latest=F.max("horizon"))
    return stats["latest"] and RetentionCutoffs(cutoffs, stats["latest"])
