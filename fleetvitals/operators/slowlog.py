"""Build listings from the pre-aggregated slow-log summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fleetvitals.catalog import RUN_KEYS
from fleetvitals.catalog.slowlog import LISTINGS, MEASURE_TYPES, DIMENSION_ALIASES
from fleetvitals.functions.numbers import spaced_number
from fleetvitals.functions.statements import preview
from fleetvitals.functions.text import blank_to_null, lookup, normalize_newlines
from fleetvitals.operators.ranking import build_descending_order, rank_within_groups


def primary_measure() -> Column:
    """Select the measure that the row's dataset is ranked by."""
    return lookup(
        col("dataset"),
        {dataset: col(listing.measure) for dataset, listing in LISTINGS.items()},
    )


def parse_summaries(raw_summaries: DataFrame) -> DataFrame:
    """Trim the dimensions and parse the measures of exported summaries; ``measure`` holds the `primary_measure`."""
    return raw_summaries.withColumns(
        {
            **{dimension: blank_to_null(dimension) for dimension in DIMENSION_ALIASES},
            **{
                measure: spaced_number(measure, data_type)
                for measure, data_type in MEASURE_TYPES.items()
            },
            "measure": spaced_number(primary_measure()),
        }
    )


def rank_by_measure(
    summaries: DataFrame, dataset: str, limit: int | None = None
) -> DataFrame:
    """Rank a dataset's parsed summaries by its measure within each run; ``limit`` overrides the listing's default."""
    listing = LISTINGS[dataset]
    order_by = build_descending_order(
        listing.measure, listing.subject, "source_file", "row_no"
    )
    rows = summaries.filter(col("dataset") == dataset).select(
        *RUN_KEYS, "source_file", "row_no", listing.subject, *listing.columns
    )
    return rank_within_groups(rows, RUN_KEYS, order_by, limit or listing.limit).select(
        *RUN_KEYS, "rank", listing.subject, *listing.columns
    )


def list_in_file_order(summaries: DataFrame, preview_chars: int = 800) -> DataFrame:
    """Number the parsed summaries of the seven datasets in file order, per run and dataset.

    Adds ``list_no``, and the dimension value as both ``full_text`` and ``preview``.
    """
    listing_rows = summaries.filter(col("dataset").isin(*LISTINGS))
    numbered = rank_within_groups(
        listing_rows, [*RUN_KEYS, "dataset"], ["source_file", "row_no"], name="list_no"
    )
    dimension = lookup(
        col("dataset"),
        {dataset: col(listing.subject) for dataset, listing in LISTINGS.items()},
    )
    with_full_text = numbered.withColumn("full_text", normalize_newlines(dimension))
    return with_full_text.withColumn("preview", preview("full_text", preview_chars))
