"""Access to the landing zone, stored as either a directory tree or a table of files.

The default input path is ``<instance>/layer<0|A|B|C>/inputs/<week>/<file>``. A run's config can override the locations
of its inventory sheet, manually created metric sheet, slow-log exports and support calendars. Fleets that store metric
exports or object snapshots elsewhere provide path templates for those folders.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    endswith,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    split,
    stack,
    struct,
    substring_index,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from fleetvitals.catalog import INVENTORY, LAYERS, METRICS, OBJECTS, RUN_KEYS, SLOWLOG
from fleetvitals.functions.text import first_match, lookup
from fleetvitals.operators.membership import bloom_might_contain
from fleetvitals.runtime import (
    run_concurrently,
    is_broadcastable,
    join_lookup,
    materialize,
    measured,
)
from fleetvitals.sources import calendars, pieces, trees
from fleetvitals.sources.configs import (
    ACCEPTED,
    DUPLICATE,
    LOCATION_COLUMNS,
    NO_CALENDARS,
    SETTING_COLUMNS,
    SUPPORT_DIR,
    render_path_template,
    is_config_path,
)

# There is one file kind per layer, plus this alternative source for layer A.
WIDE_SHEET = "sheet"

# File name patterns accepted by each layer.
_INPUT_NAME_PATTERNS = {
    INVENTORY: r"layer0_inventory\.csv",
    METRICS: r"[^/]*\.csv",
    OBJECTS: r"[^/]*\.tsv",
    SLOWLOG: r"[^/]*\.csv",
}
_WIDE_SHEET_NAME_PATTERNS = {f"layer{METRICS}/collected": r"cloudwatch_wide\.csv"}
# Matches server logs, including rotated ones such as 'mysql-slowquery.log.2025-09-01.13'.
_SLOW_LOG_NAME_PATTERNS = {f"layer{SLOWLOG}/inputs": r"[^/]*\.log(?:\.[\d.-]+)?"}
_PATH_TRAVERSAL_PATTERN = r"(?:^|/)\.\.(?:/|\z)|\x00"
# The boundaries at which large files of each kind can be split.
_SPLIT_MODES = {
    INVENTORY: pieces.RECORDS,
    METRICS: pieces.LINES,
    WIDE_SHEET: pieces.RECORDS,
    OBJECTS: pieces.LINES,
    SLOWLOG: pieces.RECORDS_OR_TABS,
}
# Number of path and timestamp ranges used to summarize the requested files for Parquet predicate pushdown.
_NUM_RANGES = 16


class Layout(NamedTuple):
    """Fleet-level overrides of the default input locations.

    If ``wide_sheets`` is set, a wide sheet is the fallback for missing exports even if no config references it.
    ``metrics_dir`` and ``objects_dir`` are folder templates for layers A and B, e.g. 'metrics/${week}/{instance}'.
    """

    wide_sheets: bool = False
    metrics_dir: str | None = None
    objects_dir: str | None = None

    def export_folder(self) -> Column:
        """Return the metric export folder of each run."""
        return (
            render_path_template(self.metrics_dir)
            if self.metrics_dir
            else _default_folder(f"layer{METRICS}/inputs")
        )


DEFAULT_LAYOUT = Layout()


class LocatedFiles(NamedTuple):
    """The input ``files`` of runs, each with its ``kind``, and the configured locations with no files (``dead_ends``)."""

    files: DataFrame
    dead_ends: DataFrame


class InputBatch(NamedTuple):
    """Located files with their content ``by_kind``, and a ``listing`` whose ``version`` changes when a file does."""

    listing: DataFrame
    by_kind: dict[str, DataFrame]


class LandingZone(ABC):
    """Finds the input files of the given runs, skipping unrecognized files and folders.

    Each file is a row with its run's columns, ``path``, ``layer``, ``file_name``, ``size_bytes``, ``modified_at`` and
    the columns of `trees.with_content`. A large file spans several rows when read from a folder or through `fetch`.
    """

    def inputs(self, runs: DataFrame, layers: Sequence[str] = LAYERS) -> DataFrame:
        """Return the input files at the default locations."""
        return self._find(runs, _input_name_patterns(layers))

    def wide_sheets(self, runs: DataFrame) -> DataFrame:
        """Return the manually created sheets, with one column per metric, that some runs use instead of exports."""
        return self._find(runs, _WIDE_SHEET_NAME_PATTERNS)

    def slow_logs(
        self, spark: SparkSession, runs: DataFrame | None = None
    ) -> DataFrame:
        """Return the raw ``*.log`` files in layer C for ``runs``, or for all runs (inferred from paths) if omitted."""
        if runs is not None:
            return self._find(runs, _SLOW_LOG_NAME_PATTERNS)
        return self._read(
            _parse_input_paths(self._everything(spark), _SLOW_LOG_NAME_PATTERNS)
        )

    def locate(
        self, accepted: DataFrame, layout: Layout = DEFAULT_LAYOUT
    ) -> LocatedFiles:
        """Resolve each run's input files from its settings and locations, without reading their content.

        Metrics come from the first source that exists: a wide sheet configured at a custom location, the exports, or
        the wide sheet at the default location. The last is only considered if the layout or the config enables it.
        """
        locations = _places(accepted, layout)
        folder = when(col("is_folder"), col("location")).otherwise(
            _parent_folder("location")
        )
        join_keys = stack(
            lit(2), "path", lit(False), _parent_folder("path"), lit(True)
        ).alias("location", "is_folder")
        listing = self._list(locations.select(folder.alias("path")).distinct()).select(
            "*", join_keys
        )
        matched = join_lookup(listing, locations, ["location", "is_folder"]).filter(
            endswith("path", "ending")
        )
        is_sheet = col("kind") == WIDE_SHEET
        matched, counts = measured(
            matched.withColumn("file_name", _file_name()), sheets=count_if(is_sheet)
        )
        min_precedence = matched.groupBy(*RUN_KEYS, "layer").agg(
            F.min("precedence").alias("precedence")
        )
        selected = (
            join_lookup(matched, min_precedence, min_precedence.columns, "left_semi")
            if counts["sheets"]
            else matched
        )
        return LocatedFiles(
            selected.drop("location", "is_folder", "ending", "setting", "precedence"),
            locations.filter(col("setting").isNotNull()).join(
                matched, [*RUN_KEYS, "setting"], "left_anti"
            ),
        )

    def own_calendars(
        self, validated_configs: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Load the custom calendars from the ``support_dir`` of each accepted config.

        Returns the configs, rejected with 'no_calendars' where that folder does not exist, and the calendar records
        with their ``support_dir``. Each folder is read once, even if several runs share it.
        """
        uses_support_dir = (col("status") == ACCEPTED) & isnotnull(SUPPORT_DIR)
        configured_dirs = (
            validated_configs.filter(uses_support_dir)
            .select(col(SUPPORT_DIR).alias("path"))
            .distinct()
        )
        folders = materialize(self._existing(configured_dirs))
        existing_dirs = folders.select(
            col("path").alias(SUPPORT_DIR), lit(True).alias("exists")
        )
        status = when(uses_support_dir & isnull("exists"), NO_CALENDARS).otherwise(
            col("status")
        )
        updated_configs = join_lookup(
            validated_configs, existing_dirs, [SUPPORT_DIR], "left"
        ).withColumn("status", status)
        files = self._unread(folders).filter(_file_name().isin(*calendars.CALENDARS))
        files = files.withColumn(SUPPORT_DIR, _parent_folder("path")).join(
            existing_dirs, SUPPORT_DIR, "left_semi"
        )
        return updated_configs.select(
            validated_configs.columns
        ), calendars.parse_calendar_records(self._read(files))

    def ignored(
        self, validated_configs: DataFrame, layout: Layout = DEFAULT_LAYOUT
    ) -> DataFrame:
        """Return the files that no assessment will read, given the result of `configs.validate_configs`.

        The ``reason`` is 'stray' for a file outside the layout. If the run is not accepted, it is 'no_config',
        'duplicate_config' or the config's rejection status. Otherwise it is 'unread_sheet' for a wide sheet, or
        'overridden' if the config specifies another location.
        """
        configs, counts = measured(
            self.screened(validated_configs), named=count(SUPPORT_DIR)
        )
        if counts["named"]:
            configs, _ = self.own_calendars(configs)
        status = col("status")
        accepted = configs.filter(status == ACCEPTED)
        calendar_dir = coalesce(SUPPORT_DIR, lit(calendars.DEFAULT_FOLDER))
        calendar_paths = explode(
            array(
                *(concat(calendar_dir, lit(f"/{name}")) for name in calendars.CALENDARS)
            )
        )
        used = (
            self.locate(accepted, layout)
            .files.select("path")
            .union(accepted.select(calendar_paths).distinct())
        )
        patterns = {**_input_name_patterns(LAYERS), **_WIDE_SHEET_NAME_PATTERNS}
        unused = (
            self._everything(configs.sparkSession)
            .select("path", "modified_at")
            .join(used, "path", "left_anti")
        )
        # A run can have both a valid and an invalid config; 'accepted' sorts first, so min() prefers it.
        run_statuses = configs.groupBy(*RUN_KEYS).agg(F.min("status").alias("status"))
        run_files = join_lookup(
            _parse_input_paths(unused, patterns), run_statuses, RUN_KEYS, "left"
        )
        reasons = [
            (isnull("week"), "stray"),
            (status.isNull(), "no_config"),
            (status == DUPLICATE, "duplicate_config"),
            (status != ACCEPTED, status),
            (_matches_name_patterns(_WIDE_SHEET_NAME_PATTERNS), "unread_sheet"),
        ]
        ignored_files = run_files.unionByName(
            unused.filter(~_matches_name_patterns(patterns)), allowMissingColumns=True
        )
        return ignored_files.select(
            "path",
            *RUN_KEYS,
            first_match(reasons, "overridden").alias("reason"),
            "modified_at",
        )

    def screened(self, validated_configs: DataFrame) -> DataFrame:
        """Return the configs, marking as rejected any whose input locations this landing zone must not access."""
        return validated_configs

    @abstractmethod
    def fetch(self, files: DataFrame) -> InputBatch:
        """Load `LocatedFiles.files` so that each kind can be read without scanning the files of other kinds."""

    @abstractmethod
    def _find(self, runs: DataFrame, names: dict[str, str]) -> DataFrame:
        """Find the runs' files. ``names`` maps each instance subfolder to a file name pattern for its week folders."""

    @abstractmethod
    def _list(self, folders: DataFrame) -> DataFrame:
        """List the files directly in these folders, without content. The result may include other files."""

    @abstractmethod
    def _everything(self, spark: SparkSession) -> DataFrame:
        """Return all files except configs, as input for `_read`."""

    @abstractmethod
    def _unread(self, folders: DataFrame) -> DataFrame:
        """Return the files directly in these folders, as input for `_read`. The result may include other files."""

    @abstractmethod
    def _read(self, files: DataFrame) -> DataFrame:
        """Return the files with their content."""

    @abstractmethod
    def _existing(self, folders: DataFrame) -> DataFrame:
        """Filter the folders to those that exist."""


class LandingTable(LandingZone):
    """A landing zone backed by a batch or streaming table of ``path``, ``modified_at`` and ``content``.

    Unused files are filtered out during the scan, so their content is never shuffled. It is not read at all if the
    table is sorted by path or arrival time, or is ``partitioned_by`` columns such as week and layer.

    A slow log that is too large for one row can be split at entry boundaries into rows numbered by ``piece``.
    """

    def __init__(self, files: DataFrame, partitioned_by: Sequence[str] = ()):
        self._table = files
        self._partitioned_by = list(partitioned_by)
        extra_columns = {
            "size_bytes": octet_length("content").cast("bigint"),
            "readable": isnotnull("content"),
        }
        extra_columns |= trees.whole_file_columns() | (
            {"piece": col("piece")} if "piece" in files.columns else {}
        )
        self.files = files.withColumns(extra_columns).select(
            "path", "modified_at", "content", *extra_columns
        )

    def fetch(self, files: DataFrame) -> InputBatch:
        """Hash the files and materialize the small kinds in one pass. Exports, the bulk of the data, are not copied.

        Exports are joined to their runs by folder, since that lookup stays broadcastable at a much larger scale than
        the file listing. The same pass detects which kinds have large files, and only those are split into chunks.
        """
        contents = self._around(files)
        is_export = col("kind") == METRICS
        files = files.drop("modified_at")
        folders = (
            files.filter(is_export)
            .withColumn("folder", _parent_folder("path"))
            .drop("path", "file_name")
            .distinct()
        )
        if is_broadcastable(files):
            files, non_export_filter, export_filter = (
                broadcast(files),
                lit(True),
                lit(True),
            )
        else:
            non_export_filter, export_filter = (
                bloom_might_contain(files.filter(condition).select("path"))
                for condition in (~is_export, is_export)
            )
        projection = {
            "version": xxhash64("modified_at", "content"),
            "content": when(non_export_filter, col("content")),
        }
        hashed = join_lookup(
            contents.filter(non_export_filter | export_filter).withColumns(projection),
            files,
            ["path"],
        )
        hashed = hashed.withColumn("content", when(~is_export, col("content")))
        large_file_size = when(
            col("size_bytes") > trees.get_chunk_size(files.sparkSession),
            col("size_bytes"),
        )
        size_aggs = {
            kind: F.sum(when(col("kind") == kind, large_file_size))
            for kind in _SPLIT_MODES
        }
        (materialized, large_bytes), folders = run_concurrently(
            files.sparkSession,
            partial(measured, hashed, lambda df: materialize(df, "kind"), **size_aggs),
            partial(materialize, folders),
        )
        exports = contents.filter(
            export_filter & col("path").endswith(".csv")
        ).withColumns(path_parts())
        by_kind = {
            kind: materialized.filter(col("kind") == kind) for kind in _SPLIT_MODES
        }
        by_kind[METRICS] = join_lookup(exports, folders, ["folder"]).drop("folder")
        chunked = {
            kind: trees.split_into_chunks(by_kind[kind], mode, large_bytes[kind])
            for kind, mode in _SPLIT_MODES.items()
        }
        return InputBatch(materialized, chunked)

    def _around(self, files: DataFrame) -> DataFrame:
        """Filter the table so Parquet can prune most partitions, files and pages that contain none of ``files``.

        Partitions are looked up by path, not derived from the runs, since a config can reference a file from any week.
        """
        path = col("path")
        modified_at = col("modified_at")
        buckets = files.groupBy(
            pmod(F.hash(substring_index(path, "/", 1)), lit(_NUM_RANGES))
        )
        bounds = (
            agg_fn(column)
            for column in (path, unix_micros(modified_at))
            for agg_fn in (F.min, F.max)
        )
        ranges = [row[1:] for row in buckets.agg(*bounds).collect()]
        predicates = [
            reduce(
                operator.or_,
                (path.between(min_path, max_path) for min_path, max_path, *_ in ranges),
                lit(False),
            )
        ]
        if timestamps := [ts for row in ranges for ts in row[2:] if ts is not None]:
            min_ts, max_ts = (
                timestamp_micros(lit(agg_fn(timestamps))) for agg_fn in (min, max)
            )
            predicates.append(
                modified_at.between(min_ts, max_ts) | modified_at.isNull()
            )
        if self._partitioned_by:
            matched = self._table.filter(reduce(operator.and_, predicates)).join(
                files.select("path"), "path", "left_semi"
            )
            partition_values = matched.agg(
                *(collect_set(name) for name in self._partitioned_by)
            ).first()
            predicates += (
                col(name).isin(values) | isnull(name)
                for name, values in zip(self._partitioned_by, partition_values)
            )
        return LandingTable(self._table.filter(reduce(operator.and_, predicates))).files

    def _find(self, runs: DataFrame, names: dict[str, str]) -> DataFrame:
        files = _parse_input_paths(self.files, names)
        if is_broadcastable(runs):
            return join_lookup(files, broadcast(runs), RUN_KEYS)
        folder_filter = bloom_might_contain(
            _default_folders(runs, names), _parent_folder("path")
        )
        return join_lookup(files.filter(folder_filter), runs, RUN_KEYS)

    def _list(self, folders: DataFrame) -> DataFrame:
        listing = self.files.select("path", "modified_at")
        return (
            listing
            if is_broadcastable(folders)
            else listing.filter(bloom_might_contain(folders, _parent_folder("path")))
        )

    def _everything(self, spark: SparkSession) -> DataFrame:
        return self.files

    def _unread(self, folders: DataFrame) -> DataFrame:
        return self.files

    def _read(self, files: DataFrame) -> DataFrame:
        return files

    def _existing(self, folders: DataFrame) -> DataFrame:
        """Return the folders that contain a file at any depth, since a table has no empty folders."""
        segments = split("path", "/")
        ancestors = transform(
            segments, lambda _, depth: array_join(F.slice(segments, 1, depth + 1), "/")
        )
        non_empty_folders = (
            self.files.select(_parent_folder("path").alias("path"))
            .distinct()
            .select(explode(ancestors).alias("path"))
        )
        return non_empty_folders.distinct().join(folders, "path", "left_semi")


class LandingFolder(LandingZone):
    """A landing zone backed by a directory tree. Only the given runs' folders are listed, not the full history."""

    def __init__(self, root: str):
        self.root = str(root)

    def screened(self, validated_configs: DataFrame) -> DataFrame:
        configured_paths = concat_ws("/", "instance", *LOCATION_COLUMNS, SUPPORT_DIR)
        escapes_root = configured_paths.rlike(_PATH_TRAVERSAL_PATTERN) & (
            col("status") == ACCEPTED
        )
        return validated_configs.withColumn(
            "status", when(escapes_root, "outside_root").otherwise(col("status"))
        )

    def fetch(self, files: DataFrame) -> InputBatch:
        contents = trees.with_content(
            files, self.root, lookup(col("kind"), _SPLIT_MODES)
        )
        by_kind = {kind: contents.filter(col("kind") == kind) for kind in _SPLIT_MODES}
        return InputBatch(
            files.withColumn("version", xxhash64("modified_at", "size_bytes")), by_kind
        )

    def _find(self, runs: DataFrame, names: dict[str, str]) -> DataFrame:
        return self._read(self._listing(runs, names))

    def _listing(self, runs: DataFrame, names: dict[str, str]) -> DataFrame:
        return join_lookup(
            _parse_input_paths(self._list(_default_folders(runs, names)), names),
            runs,
            RUN_KEYS,
        )

    def _unread(self, folders: DataFrame) -> DataFrame:
        return self._list(folders)

    def _read(self, files: DataFrame) -> DataFrame:
        split_rules = [
            (_input_name_patterns([layer]), _SPLIT_MODES[layer]) for layer in LAYERS
        ]
        split_rules += [
            (_WIDE_SHEET_NAME_PATTERNS, _SPLIT_MODES[WIDE_SHEET]),
            (_SLOW_LOG_NAME_PATTERNS, pieces.LOG_ENTRIES),
        ]
        return trees.with_content(
            files,
            self.root,
            first_match(
                (_matches_name_patterns(patterns), mode)
                for patterns, mode in split_rules
            ),
        )

    def _existing(self, folders: DataFrame) -> DataFrame:
        return trees.filter_existing_folders(folders, self.root)

    def _list(self, folders: DataFrame) -> DataFrame:
        # Hint a sort-merge join: Spark estimates the listing's size from the folders and would broadcast it at any size.
        return trees.list_files(
            folders.filter(~col("path").rlike(_PATH_TRAVERSAL_PATTERN)), self.root
        ).hint("merge")

    def _everything(self, spark: SparkSession) -> DataFrame:
        return trees.list_tree(spark, self.root).filter(~is_config_path())


def get_runs_with_files(inputs: DataFrame) -> DataFrame:
    """Return the distinct runs that have a file in ``inputs``, with their settings."""
    return inputs.select(*RUN_KEYS, *SETTING_COLUMNS).distinct()


def path_parts() -> dict[str, Column]:
    """Return expressions for the ``folder`` and ``file_name`` of each ``path``."""
    return {"folder": _parent_folder("path"), "file_name": _file_name()}


def _places(accepted: DataFrame, layout: Layout) -> DataFrame:
    """Return each candidate ``location`` per run and ``kind``: a file, or a folder of files with suffix ``ending``."""

    def build_location(
        kind: str, location: Column, setting: str, suffix: str = "", precedence: int = 0
    ) -> Column:
        fields = {
            "kind": kind,
            "layer": METRICS if kind == WIDE_SHEET else kind,
            "location": location,
            "is_folder": bool(suffix),
            "ending": suffix,
            "setting": when(col(setting) == location, setting),
            "precedence": precedence,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    default_dirs = {layer: _default_folder(f"layer{layer}/inputs") for layer in LAYERS}
    default_inventory = concat(default_dirs[INVENTORY], lit("/layer0_inventory.csv"))
    default_sheet = concat(
        _default_folder(*_WIDE_SHEET_NAME_PATTERNS), lit("/cloudwatch_wide.csv")
    )
    configured_sheet = col("wide_sheet")
    candidates = array(
        build_location(
            INVENTORY, coalesce("inventory_csv", default_inventory), "inventory_csv"
        ),
        build_location(
            WIDE_SHEET, nullif(configured_sheet, default_sheet), "wide_sheet"
        ),
        build_location(
            METRICS,
            coalesce("metrics_dir", default_dirs[METRICS]),
            "metrics_dir",
            ".csv",
            precedence=1,
        ),
        build_location(
            WIDE_SHEET,
            when(
                (configured_sheet == default_sheet) | layout.wide_sheets, default_sheet
            ),
            "wide_sheet",
            precedence=2,
        ),
        build_location(
            OBJECTS,
            coalesce("objects_dir", default_dirs[OBJECTS]),
            "objects_dir",
            ".tsv",
        ),
        build_location(
            SLOWLOG,
            coalesce("slowlog_dir", default_dirs[SLOWLOG]),
            "slowlog_dir",
            ".csv",
        ),
    )
    templates = {"metrics_dir": layout.metrics_dir, "objects_dir": layout.objects_dir}
    overrides = {
        name: render_path_template(template) if template else lit(None).cast("string")
        for name, template in templates.items()
    }
    locations = accepted.withColumns(overrides).select(
        *RUN_KEYS, *SETTING_COLUMNS, SUPPORT_DIR, inline(candidates)
    )
    return locations.filter(col("location").isNotNull())


def _default_folder(area: str) -> Column:
    return concat_ws("/", "instance", lit(area), col("week").cast("string"))


def _default_folders(runs: DataFrame, names: dict[str, str]) -> DataFrame:
    return runs.select(explode(array(*map(_default_folder, names))).alias("path"))


def _parent_folder(path: str) -> Column:
    return regexp_extract(path, r"(?s)^(.*)/", 1)


def _file_name() -> Column:
    return substring_index("path", "/", -1)


def _input_name_patterns(layers: Sequence[str]) -> dict[str, str]:
    return {f"layer{layer}/inputs": _INPUT_NAME_PATTERNS[layer] for layer in layers}


def _matches_name_patterns(names: dict[str, str]) -> Column:
    path = col("path")
    # Unlike the regex, the substring filter is pushed down to the Parquet reader.
    in_folder = reduce(operator.or_, (path.contains(f"/{folder}/") for folder in names))
    suffix_pattern = "|".join(
        rf"{folder}/\d{{4}}-\d\d-\d\d/{pattern}" for folder, pattern in names.items()
    )
    return in_folder & path.rlike(rf"/(?:{suffix_pattern})\z")


def _parse_input_paths(files: DataFrame, names: dict[str, str]) -> DataFrame:
    path_pattern = r"(?s)^(.*)/layer(.)/[^/]+/([^/]+)/([^/]+)\z"
    instance, layer, week, file_name = (
        regexp_extract("path", path_pattern, group) for group in (1, 2, 3, 4)
    )
    return files.filter(_matches_name_patterns(names)).withColumns(
        {
            "instance": instance,
            "week": week.try_cast("date"),
            "layer": layer,
            "file_name": file_name,
        }
    )
