"""Deterministic, bounded training samples that are independent of row order and partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, create_map, lit, struct, xxhash64


def bounded_sample(
    rows: DataFrame, limit: int, key: Column, row_count: int | None = None
) -> DataFrame:
    """Return up to ``limit`` rows with the lowest ``key`` hashes. Pass ``row_count``, if known, to skip the count.

    Rows are prefiltered by a hash threshold, so the tasks emit only slightly more than ``limit`` rows in total.
    """
    row_count = rows.count() if row_count is None else row_count
    return (
        rows.filter(_uniform_hash(key) <= _sampling_fraction(limit, row_count))
        .orderBy(_uniform_hash(key))
        .limit(limit)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Join a `bounded_sample` of the non-null labels to their documents and return ``text`` and ``label_col``."""
    sampled_labels = bounded_sample(
        labels.select("doc_id", label_col).dropna(), limit, struct("doc_id", label_col)
    )
    # The sample has at most ``limit`` narrow rows, so it is safe to broadcast. Documents sharing an ID are deduplicated.
    joined_df = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return (
        joined_df.groupBy("doc_id", label_col)
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )


def stratified_sample(
    rows: DataFrame, label_col: str, limit: int, key: Column, max_labels: int
) -> DataFrame:
    """Return a `bounded_sample` for each non-null value of the string column ``label_col``."""
    rows = rows.filter(col(label_col).isNotNull())
    label_counts = collect_at_most(
        rows.groupBy(label_col).count(), max_labels, f"values of {label_col}"
    )
    if not label_counts:
        return rows
    fractions = create_map(
        *(
            lit(item)
            for label, count in label_counts
            for item in (label, _sampling_fraction(limit, count))
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(label_col).orderBy(_uniform_hash(key))
    )
    prefiltered_df = rows.filter(_uniform_hash(key) <= fractions[col(label_col)])
    ranked_df = prefiltered_df.select(struct("*").alias("row"), row_number.alias("at"))
    return ranked_df.filter(col("at") <= limit).select("row.*")


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` rather than truncating if it has more than ``limit`` rows."""
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return collected_rows


def _uniform_hash(key: Column) -> Column:
    return xxhash64(key) / 2.0**64 + 0.5


def _sampling_fraction(limit: int, row_count: int) -> float:
    """Return the sampling fraction that yields ``limit`` rows with a margin of five standard deviations."""
    return min(1.0, (limit + 5 * math.sqrt(limit) + 25) / max(row_count, 1))
