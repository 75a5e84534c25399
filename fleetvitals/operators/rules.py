"""Rules that generate findings from a run's KPIs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    format_string,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from fleetvitals.catalog import INFO, RUN_KEYS, WARNING, metrics
from fleetvitals.functions.numbers import round_for_comparison
from fleetvitals.operators.series import has_metric, is_capacity_known


@dataclass(frozen=True)
class Thresholds:
    """Thresholds at which the rules fire. All are inclusive except ``calm_cpu_p95``."""

    cpu_p95: float = 70
    cpu_max: float = 90
    calm_cpu_p95: float = 60
    load_p95: float = 1
    connections_max: float = 2000
    memory_free_pct: float = 10
    storage_free_pct: float = 15
    storage_free_pct_of_ceiling: float = 10
    iops_used_pct: float = 80
    latency_p95_ms: float = 20
    fragmentation_p95_pct: float = 20
    indexes_per_table: float = 20


DEFAULT_THRESHOLDS = Thresholds()


class Rule(NamedTuple):
    """A condition and the finding it produces. ``message`` is a printf-style format string for ``observed``."""

    fires: Column
    observed: Column
    message: str
    severity: str = WARNING


def evaluate_rules(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the array of findings for a `kpis.vitals` row, in rule order."""
    findings = (
        when(
            rule.fires,
            struct(
                lit(rule_id).alias("rule_id"),
                lit(rule_order).alias("rule_order"),
                lit(rule.severity).alias("severity"),
                rule.observed.alias("observed"),
                format_string(rule.message, rule.observed).alias("message"),
            ),
        )
        for rule_order, (rule_id, rule) in enumerate(
            build_metric_rules(thresholds).items(), start=1
        )
    )
    return array_compact(array(*findings))


def metric_findings(
    vitals: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row for each rule that fires for each run in `kpis.vitals`."""
    return vitals.select(*RUN_KEYS, inline(evaluate_rules(thresholds)))


def build_metric_rules(thresholds: Thresholds) -> dict[str, Rule]:
    """Build the rules evaluated on each `kpis.vitals` row, keyed by rule ID in report order."""
    cpu_p95 = col(f"{metrics.CPU}.p95")
    load_p95 = col(f"{metrics.LOAD}.p95")
    is_queueing = round_for_comparison(load_p95) >= thresholds.load_p95
    null_double = lit(None).cast("double")
    return {
        "cpu_high": _at_least_rule(
            cpu_p95,
            thresholds.cpu_p95,
            "CPU stays high (p95 %.1f%%); look for costly statements.",
        ),
        "cpu_spike": _at_least_rule(
            col(f"{metrics.CPU}.max"), thresholds.cpu_max, "CPU peaked at %.1f%%."
        ),
        "load_high": _at_least_rule(
            load_p95,
            thresholds.load_p95,
            "Sessions often queue: p95 of %.2f active sessions per vCPU.",
        ),
        "vcpu_context": Rule(
            is_capacity_known("vcpu") & has_metric(metrics.LOAD),
            col("vcpu"),
            "Load is relative to %.0f vCPUs; above 1, sessions wait for their turn.",
            INFO,
        ),
        "connections_high": _at_least_rule(
            col(f"{metrics.CONNECTIONS}.max"),
            thresholds.connections_max,
            "Connections reached %.0f; check the pools for leaks and bursts.",
        ),
        "memory_low": _at_most_rule(
            col("MemFreePct.min"),
            thresholds.memory_free_pct,
            "Free memory fell to %.1f%% of RAM.",
        ),
        "ram_unknown": Rule(
            has_metric(metrics.FREE_MEMORY)
            & ~is_capacity_known("ram_gib")
            & ~col("is_aurora"),
            null_double,
            "The inventory gives no RAM size, so memory headroom was not judged.",
            INFO,
        ),
        "storage_low": _at_most_rule(
            percent_of(col("StorageFreeGiB.min"), "allocated_storage_gib"),
            thresholds.storage_free_pct,
            "Free storage fell to %.1f%% of the allocation.",
        ),
        "storage_low_vs_max": _at_most_rule(
            percent_of(col("StorageFreeGiB.min"), "max_storage_threshold_gib"),
            thresholds.storage_free_pct_of_ceiling,
            "Free storage fell to %.1f%% of the autoscaling ceiling.",
        ),
        "allocation_unknown": Rule(
            col("is_rds")
            & has_metric(metrics.FREE_STORAGE)
            & ~is_capacity_known("allocated_storage_gib"),
            null_double,
            "The inventory gives no storage allocation, so storage headroom was not judged.",
            INFO,
        ),
        "iops_high": _at_least_rule(
            percent_of(col(f"{metrics.TOTAL_IOPS}.p95"), "provisioned_iops"),
            thresholds.iops_used_pct,
            "I/O is near its limit: the p95 is %.0f%% of the provisioned IOPS.",
        ),
        "read_latency_high": _at_least_rule(
            col(f"{metrics.READ_LATENCY}.p95"),
            thresholds.latency_p95_ms,
            "Reads are slow: p95 of %.1f ms.",
        ),
        "write_latency_high": _at_least_rule(
            col(f"{metrics.WRITE_LATENCY}.p95"),
            thresholds.latency_p95_ms,
            "Writes are slow: p95 of %.1f ms.",
        ),
        "cpu_saturation": Rule(
            (round_for_comparison(cpu_p95) >= thresholds.cpu_p95) & is_queueing,
            cpu_p95,
            "Sessions queue for a busy CPU (p95 %.1f%%); start with the costliest statements and their indexes.",
        ),
        "wait_bound": Rule(
            (round_for_comparison(cpu_p95) < thresholds.calm_cpu_p95) & is_queueing,
            cpu_p95,
            "Sessions queue although the CPU has room (p95 %.1f%%), so they wait for locks or I/O.",
        ),
    }


def percent_of(amount: Column, capacity_column: str) -> Column:
    """Return ``amount`` as a percentage of the capacity, or null unless the capacity is positive."""
    return when(
        col(capacity_column) > 0, try_divide(100 * amount, col(capacity_column))
    )


def _at_least_rule(observed: Column, threshold: float, message: str) -> Rule:
    return Rule(round_for_comparison(observed) >= threshold, observed, message)


def _at_most_rule(observed: Column, threshold: float, message: str) -> Rule:
    return Rule(round_for_comparison(observed) <= threshold, observed, message)
