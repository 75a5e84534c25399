"""Assessment configuration options and the step runner."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from fleetvitals.catalog import DEFAULT_TZ_OFFSET_HOURS
from fleetvitals.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from fleetvitals.sources.landing import Layout
from fleetvitals.sources.store import RunStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Options:
    """Settings for collection and reporting.

    Attributes:
        standing_configs: Apply every config to the requested week, for fleets that keep one config per instance.
        runs_without_files: Assess every accepted run, including those with no delivered files.
        tz_offset_hours: Default UTC offset of exported timestamps, used when the config does not set one.
        engine: Engine hint that overrides the configs' hints when selecting which metric exports to ingest.
        as_of: Reference date for support deadlines; defaults to each run's week.
        strict: Fail, after all data is written, if a run is missing a required metric.
        wide_sheets: Fall back to a manual metric sheet when exports are missing, even if the config does not list it.
        metrics_dir: Custom landing directory for metric exports, such as 'metrics/${week}/{instance}'.
        objects_dir: Custom landing directory for object snapshots.
        listing_limit: Row limit for the longer object listings.
        preview_chars: Maximum length of statement previews.
        thresholds: Thresholds that trigger findings.
        file_format: Storage format of the tables under the output root, 'parquet' or 'csv'.
        run_buckets: Number of buckets for the wide series (see `Warehouse`); defaults to the existing layout.
        pages_root: Optional output directory for publishing the reports as HTML pages.
    """

    standing_configs: bool = False
    runs_without_files: bool = False
    tz_offset_hours: int = DEFAULT_TZ_OFFSET_HOURS
    engine: str | None = None
    as_of: date | None = None
    strict: bool = False
    wide_sheets: bool = False
    metrics_dir: str | None = None
    objects_dir: str | None = None
    listing_limit: int | None = None
    preview_chars: int = 800
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    file_format: str = "parquet"
    run_buckets: int | None = None
    pages_root: str | None = None

    @property
    def layout(self) -> Layout:
        return Layout(self.wide_sheets, self.metrics_dir, self.objects_dir)


DEFAULT_OPTIONS = Options()


def run_step(
    label: str | None,
    job: Callable[..., None],
    store: RunStore,
    *arguments: object,
    **named: object,
) -> None:
    """Run a job that commits to ``store``, skipping it if an earlier attempt already committed under ``label``."""
    if label and store.last_commit().label == label:
        log.info("%s: already done", job.__name__)
        return
    try:
        job(store, *arguments, label=label, **named)
    except Exception:
        log.error("%s: failed, and committed nothing", job.__name__)
        raise
    row_counts = ", ".join(
        f"{table} {count}" for table, count in store.last_row_counts().items()
    )
    log.info("%s: rows written: %s", job.__name__, row_counts or "none")
    log.info("%s: done", job.__name__)
