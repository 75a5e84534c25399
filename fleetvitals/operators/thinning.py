"""Drop superseded rows map-side, so that only a few per group remain to be sorted and shuffled."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def prefilter_latest_records(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    max_buffered_rows: int = 250_000,
) -> DataFrame:
    """Drop most rows that are not the latest in their group by ``time_column``, in batch or streaming mode.

    Spark can only find a group's maximum struct by sorting all rows. Here, each task instead hash-aggregates about
    ``max_buffered_rows`` rows at a time. Ties and rows with a null timestamp are all kept, so a downstream aggregation
    must still do the final deduplication.
    """

    def keep_latest(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        indexed = table.select([*keys, time_column]).append_column(
            "row", pa.array(np.arange(table.num_rows))
        )
        groups = indexed.group_by(list(keys), use_threads=False).aggregate(
            [(time_column, "max"), ("row", "list")]
        )
        indices_by_group = groups["row_list"].combine_chunks()
        row_indices = indices_by_group.flatten()
        latest_times = groups[f"{time_column}_max"].take(
            indices_by_group.value_parent_indices()
        )
        keep_mask = pc.equal(
            table[time_column].take(row_indices), latest_times
        ).fill_null(True)
        return table.take(row_indices.filter(keep_mask)).to_batches()

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= max_buffered_rows:
                yield from keep_latest(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from keep_latest(buffer)

    return rows.mapInArrow(filter_partition, rows.schema)
