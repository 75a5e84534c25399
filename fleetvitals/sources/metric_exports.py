"""Parse monitoring exports: one file per metric, with a preamble of labels followed by one line per datapoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from fleetvitals.catalog import RUN_KEYS, metrics
from fleetvitals.functions import times
from fleetvitals.functions.numbers import number
from fleetvitals.functions.text import (
    blank_to_null,
    empty_to_null,
    first_match,
    lines,
    trim_whitespace,
    remove_suffix,
)
from fleetvitals.runtime import with_columns_evaluated_once, measured
from fleetvitals.sources.configs import engine_hint_contains
from fleetvitals.sources.pieces import HEAD_LINES
from fleetvitals.sources.trees import UnreadableFiles, required_content

LABEL_COLUMNS = ["resource_id", "metric_label", "stat", "period_sec"]

# File name format of console downloads: <metric id>-<start>-<end>-UTC<offset>.csv
_DOWNLOAD_NAME_PATTERN = r"(?s)^(.+)(?:-\d{4}(?:_\d\d){5}){2}-UTC[+-]\d+\.csv\z"
_DATAPOINT_PATTERN = rf"^{times.YEAR_PATTERN}[-/]\d\d[-/]\d\d {times.TIME_PATTERN},"
_VALUE_START = len("2025/09/01 00:00:00,") + 1
_RESOURCE_PREFIX_PATTERN = r"^(?:DBInstanceIdentifier|DBClusterIdentifier):"


def is_metric_applicable(metric: Column) -> Column:
    """Return whether a known metric applies to the engine specified in the run's config."""
    return ~metric.isin(*metrics.SERVERLESS_ONLY_METRICS) | engine_hint_contains(
        "aurora", "serverless"
    )


def classify_exports(files: DataFrame) -> DataFrame:
    """Derive each file's ``metric`` and ``included`` flag from its name, without reading its content."""
    metric_id = coalesce(
        empty_to_null(regexp_extract("file_name", _DOWNLOAD_NAME_PATTERN, 1)),
        substring_index(remove_suffix("file_name", ".csv"), "-", 1),
    )
    # File names spell the statistic inconsistently, so match only the part of the metric name that precedes it.
    prefixes = [name.split("_")[0].lower() for name in metrics.SOURCE_METRIC_COLUMNS]
    normalized_id = lower(regexp_replace(metric_id, "[^A-Za-z0-9]", ""))
    prefix = regexp_extract(normalized_id, f"^({'|'.join(prefixes)})", 1)
    known_metric = try_element_at(
        map_from_arrays(lit(prefixes), lit(list(metrics.SOURCE_METRIC_COLUMNS))), prefix
    )
    return files.withColumns(
        {
            "source_file": col("file_name"),
            "metric_id": metric_id,
            "metric": coalesce(known_metric, trim_whitespace(metric_id)),
            "included": known_metric.isNotNull() & is_metric_applicable(known_metric),
        }
    )


def split_by_readability(exports: DataFrame) -> tuple[DataFrame, UnreadableFiles]:
    """Split the included files from `classify_exports` into readable exports and the run and ``path`` of the rest.

    Exports are too large to prefetch. It is an error if a file is readable now but not when it is parsed.
    """
    included = exports.filter("included")
    unreadable_paths, counts = measured(
        included.filter(~col("readable")).select(*RUN_KEYS, "path"), files=count("*")
    )
    unreadable = UnreadableFiles.counted(unreadable_paths, counts["files"])
    return (
        included.join(unreadable.files, "path", "left_anti").withColumn(
            "content", required_content()
        ),
        unreadable,
    )


def with_labels(files: DataFrame) -> DataFrame:
    """Add the labels from a preamble line like 'Full label,AWS/RDS DBInstanceIdentifier:db ReadIOPS Average 60'."""
    preamble = F.slice(
        lines(coalesce("head", "content"), HEAD_LINES + 1), 1, HEAD_LINES
    )
    files = with_columns_evaluated_once(files, preamble=preamble)
    tokens = regexp_extract_all(_preamble_entry("Full label"), lit(r"(?U)\S+"), 0)
    files = with_columns_evaluated_once(
        files,
        words=when(size(tokens) >= 4, tokens),
        short_label=_preamble_entry("Label"),
    )

    tokens = col("words")
    last_token, second_last_token = (
        try_element_at(tokens, lit(position)) for position in (-1, -2)
    )
    has_period = last_token.rlike(r"^[+-]?\d+\z")
    resource_pos = array_position(
        transform(tokens, lambda token: token.rlike(_RESOURCE_PREFIX_PATTERN)), True
    ).cast("int")
    label_length = greatest(
        size(tokens) - resource_pos - when(has_period, 2).otherwise(0), lit(0)
    )
    resource = empty_to_null(
        regexp_replace(get(tokens, resource_pos - 1), _RESOURCE_PREFIX_PATTERN, "")
    )
    return with_columns_evaluated_once(
        files,
        resource_id=coalesce(resource, blank_to_null("short_label")),
        metric_label=when(
            resource_pos > 0,
            empty_to_null(
                array_join(F.slice(tokens, resource_pos + 1, label_length), " ")
            ),
        ),
        stat=when(has_period, second_last_token),
        period_sec=when(has_period, last_token.try_cast("int")),
    ).drop("preamble", "words", "short_label")


def parse_datapoints(exports: DataFrame) -> DataFrame:
    """Parse the included files from `classify_exports` into one row per datapoint, in batch or streaming mode.

    Timestamps are converted to UTC using the run's offset. Lines with an invalid timestamp are dropped. Lines with an
    invalid value are kept with a null ``value``, since the metric was still reported.
    """
    line = col("line")
    passthrough_columns = [
        *RUN_KEYS,
        "source_file",
        "metric",
        *LABEL_COLUMNS,
        "modified_at",
        "tz_offset_hours",
        "lines_before",
    ]
    labelled = with_labels(exports.filter("included"))
    rows = labelled.select(
        *passthrough_columns, posexplode(lines("content")).alias("index", "line")
    )
    ts = times.parse_local_timestamp(
        line, col("tz_offset_hours").cast("bigint") * times.SECONDS_PER_HOUR
    )
    raw_value = btrim(trim_whitespace(substr(line, lit(_VALUE_START))), lit('"'))
    parsed = with_columns_evaluated_once(
        rows.filter(line.rlike(_DATAPOINT_PATTERN)), ts=ts, text=raw_value
    ).filter(col("ts").isNotNull())
    return parsed.select(
        *RUN_KEYS,
        "source_file",
        (col("lines_before") + col("index") + 1).alias("line_no"),
        "ts",
        "resource_id",
        "metric",
        "metric_label",
        "stat",
        "period_sec",
        number(col("text")).alias("value"),
        col("modified_at").alias("received_at"),
    )


def build_export_manifest(exports: DataFrame, samples: DataFrame) -> DataFrame:
    """Return one row per file from `classify_exports`, with its ``status`` and, if included, its datapoint counts."""
    file_keys = [*RUN_KEYS, "source_file"]
    counts = samples.groupBy(*file_keys).agg(
        count("*").alias("datapoints"), count("value").alias("valued")
    )
    zero_filled = {
        name: when(col("included"), coalesce(name, lit(0)))
        for name in ("datapoints", "valued")
    }
    files = exports.filter(col("piece") == 0).select(
        *file_keys, "path", "metric_id", "metric", "included"
    )
    status_rules = [
        (~col("included"), "metric_not_allowed"),
        (col("datapoints").isNull(), "no_datapoints"),
    ]
    return files.join(counts, file_keys, "left").withColumns(
        {**zero_filled, "status": first_match(status_rules, default="ok")}
    )


def _preamble_entry(key: str) -> Column:
    """Return the value of the last preamble line that starts with ``key``."""
    matching = F.filter("preamble", lambda line: line.startswith(f"{key},"))
    return substr(try_element_at(matching, lit(-1)), lit(len(key) + 2))
