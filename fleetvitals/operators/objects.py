"""Build listings and findings for databases, tables and indexes from the records of `sources.object_files`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    get,
    lit,
    posexplode,
    printf,
    sequence,
    size,
    transform,
    try_element_at,
    when,
)

from fleetvitals.catalog import RUN_KEYS, WARNING
from fleetvitals.catalog.objects import (
    COLUMNS,
    FACTS_DATASET,
    LISTINGS,
    NAME_COLUMNS,
    DEFAULT_TOP_N,
    get_column_type,
)
from fleetvitals.functions.numbers import round_for_comparison, spaced_number
from fleetvitals.functions.text import blank_to_null, lookup, truncate_with_ellipsis
from fleetvitals.operators import skew
from fleetvitals.operators.percentiles import aggregate_with_percentiles
from fleetvitals.operators.ranking import build_descending_order, rank_within_groups
from fleetvitals.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from fleetvitals.runtime import join_lookup

# The rule that is evaluated against each of these datasets.
RULE_IDS_BY_DATASET = {
    "table_fragmentation": "fragmentation",
    "top_indexes_by_tables": "many_indexes",
}


def conform_to_schema(records: DataFrame, dataset: str) -> DataFrame:
    """Return one dataset's records as named string columns. Missing cells are null; extra cells go to ``surplus``."""
    columns = COLUMNS[dataset]
    named_columns = {
        column: blank_to_null(get("cells", index))
        for index, column in enumerate(columns)
    }
    extra_cells = transform(
        F.slice("cells", len(columns) + 1, size("cells")),
        lambda cell: blank_to_null(cell),
    )
    dataset_records = records.filter(col("dataset") == dataset)
    return dataset_records.withColumns({**named_columns, "surplus": extra_cells}).drop(
        "dataset", "cells"
    )


def to_records(table: DataFrame, dataset: str) -> DataFrame:
    """Convert the output of `conform_to_schema` back into records."""
    cells = concat(array(*COLUMNS[dataset]), "surplus")
    return table.select(
        *RUN_KEYS, lit(dataset).alias("dataset"), "line_no", cells.alias("cells")
    )


def to_typed_table(records: DataFrame, dataset: str) -> DataFrame:
    """Apply `conform_to_schema`, cast sizes and counts to numeric types, and drop the extra cells."""
    column_types = {column: get_column_type(column) for column in COLUMNS[dataset]}
    numeric_columns = {
        column: spaced_number(column, dtype, decimal_comma=True)
        for column, dtype in column_types.items()
        if dtype != "string"
    }
    return (
        conform_to_schema(records, dataset).withColumns(numeric_columns).drop("surplus")
    )


def explode_named_cells(records: DataFrame) -> DataFrame:
    """Explode records of known datasets into one row per column. Extra cells are named extra_1, extra_2 and so on."""
    column_names = lookup(
        col("dataset"),
        {dataset: lit(list(columns)) for dataset, columns in COLUMNS.items()},
    )
    cells = records.withColumn("name", column_names).select(
        *RUN_KEYS,
        "dataset",
        "line_no",
        size("name").alias("width"),
        posexplode(arrays_zip("name", "cells")),
    )
    column_no = col("pos") + 1
    return cells.select(
        *RUN_KEYS,
        "dataset",
        "line_no",
        column_no.alias("column_no"),
        coalesce("col.name", format_string("extra_%d", column_no - col("width"))).alias(
            "column_name"
        ),
        blank_to_null("col.cells").alias("value"),
    )


def explode_numbered_cells(records: DataFrame) -> DataFrame:
    """Explode records of unknown files into one row per column, named col1, col2, ... up to the file's widest line."""
    file_keys = [*RUN_KEYS, "dataset"]
    widths = records.groupBy(*file_keys).agg(F.max(size("cells")).alias("width"))
    cells = join_lookup(records, widths, file_keys).withColumn(
        "column_no", explode(sequence(lit(1), "width"))
    )
    return cells.select(
        *file_keys,
        "line_no",
        format_string("col%d", "column_no").alias("column_name"),
        blank_to_null(try_element_at("cells", "column_no")).alias("value"),
    )


def extract_server_facts(records: DataFrame) -> DataFrame:
    """Unpivot the first record of each run's server facts into one row per ``fact``."""
    first_records = rank_within_groups(
        records.filter(col("dataset") == FACTS_DATASET), RUN_KEYS, ["line_no"], limit=1
    )
    return explode_named_cells(first_records).select(
        *RUN_KEYS,
        col("column_name").alias("fact"),
        col("column_no").alias("list_no"),
        "value",
    )


def largest(records: DataFrame, dataset: str, limit: int | None = None) -> DataFrame:
    """Return each run's top records of a dataset by its measure. ``limit`` overrides the listing's default length."""
    listing = LISTINGS[dataset]
    columns = COLUMNS[dataset]
    order = build_descending_order(
        listing.measure,
        *(column for column in NAME_COLUMNS if column in columns),
        "line_no",
    )
    return rank_within_groups(
        to_typed_table(records, dataset), RUN_KEYS, order, limit or listing.limit
    ).select(*RUN_KEYS, "rank", *columns)


def select_report_records(records: DataFrame, limit: int | None = None) -> DataFrame:
    """Select the first server facts record and the leading records of each listing, numbered by ``list_no``.

    The files are already sorted by the collection queries. ``limit`` sets the length of all but the top-ten listings.
    """
    limits_by_dataset = {FACTS_DATASET: 1}
    for dataset, listing in LISTINGS.items():
        limits_by_dataset[dataset] = (
            limit if limit and listing.limit != DEFAULT_TOP_N else listing.limit
        )
    numbered = rank_within_groups(
        records,
        [*RUN_KEYS, "dataset"],
        ["line_no"],
        max(limits_by_dataset.values()),
        name="list_no",
    )
    return numbered.filter(col("list_no") <= lookup(col("dataset"), limits_by_dataset))


def build_overview(report_records: DataFrame, preview_chars: int = 220) -> DataFrame:
    """Project the listings from `select_report_records` onto a common schema of object names and listing measure."""
    return report_records.filter(col("dataset") != FACTS_DATASET).select(
        *RUN_KEYS,
        "dataset",
        "list_no",
        *(_get_cell(column).alias(column) for column in NAME_COLUMNS),
        _parse_measure().alias("measure"),
        truncate_with_ellipsis(_get_cell("index_names"), preview_chars).alias(
            "index_preview"
        ),
    )


def object_findings(
    records: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return warnings for widespread fragmentation (by p95, to resist single outliers) and for over-indexed tables."""
    keys = [*RUN_KEYS, "dataset"]
    rule_records = records.filter(col("dataset").isin(*RULE_IDS_BY_DATASET))
    stats = aggregate_with_percentiles(
        rule_records.select(*keys, _parse_measure().alias("value")),
        keys,
        {"p95": ("value", 0.95)},
        F.max("value").alias("highest"),
        count("value").alias("values_seen"),
        sizes=skew.count_group_rows(rule_records, keys),
    )
    is_fragmentation = col("dataset") == "table_fragmentation"
    observed = when(is_fragmentation, col("p95")).otherwise(col("highest"))
    threshold = when(is_fragmentation, thresholds.fragmentation_p95_pct).otherwise(
        thresholds.indexes_per_table
    )
    message_template = when(
        is_fragmentation,
        "Tables hold much free space (p95 %.1f%%); consider rebuilding them.",
    ).otherwise("A table has %.0f indexes, and each of them slows down its writes.")
    return stats.filter(round_for_comparison(observed) >= threshold).select(
        *RUN_KEYS,
        lookup(col("dataset"), RULE_IDS_BY_DATASET).alias("rule_id"),
        when(is_fragmentation, 1).otherwise(2).alias("rule_order"),
        lit(WARNING).alias("severity"),
        observed.alias("observed"),
        "values_seen",
        printf(message_template, observed).alias("message"),
    )


def _get_cell(column: str) -> Column:
    """Return a record's cell by column name, or null if its dataset has no such column."""
    positions = {
        dataset: columns.index(column)
        for dataset, columns in COLUMNS.items()
        if column in columns
    }
    return blank_to_null(get("cells", lookup(col("dataset"), positions)))


def _parse_measure() -> Column:
    positions = {
        dataset: COLUMNS[dataset].index(listing.measure)
        for dataset, listing in LISTINGS.items()
    }
    return spaced_number(
        get("cells", lookup(col("dataset"), positions)), decimal_comma=True
    )
