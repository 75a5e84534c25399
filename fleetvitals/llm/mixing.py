"""Mix data sources to target weights in fixed-length token blocks.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each output shard samples its number of slots per source from a multinomial distribution.
3. A source's n-th slot reads the n-th block of a pseudorandom permutation that changes every epoch.
4. Slots are joined to blocks on source and block index.

No source has to fit in one partition: positions use bucketed prefix sums, permutations are computed on demand, and
join keys identify individual blocks. The output depends only on the seed and the row values, so reruns and task
retries are deterministic. Only the size-checked sources table is broadcast; tables that grow with the corpus use
sort-merge joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fleetvitals.llm.hashing import permute
from fleetvitals.llm.sampling import collect_at_most
from fleetvitals.runtime import materialize

# Match a word plus any unconsumed surrounding whitespace, so concatenating the matches reproduces the text.
_WORD_WITH_WHITESPACE_PATTERN = r"\G\s*+\S++\s*+"
_GROUPS_PER_LEVEL = 128
_SLOT_COLUMNS = ("shard", "slot", "source_no", "epoch", "block", "length")

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null text."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0))


@dataclass(frozen=True)
class MixPlan:
    """Assignment of document tokens to output shards and slots.

    A document is identified by ``source_no`` and ``position``, its offset in the source's token stream.

    Attributes:
        sources: ``source``, ``source_no``, ``source_size`` and ``target`` for each source.
        placed: ``doc_id``, ``row_key``, ``size``, ``source_no`` and ``position`` for each input row.
        pieces: The ``placed`` columns plus a token span (zero-based offset ``first``, length ``tokens``), the ``shard``
            and ``slot`` it is assigned to, and the source ``epoch`` it belongs to.
        content: Name of the content column.
    """

    sources: DataFrame
    placed: DataFrame
    pieces: DataFrame
    content: str

    def usage(self) -> DataFrame:
        """Return the number of tokens sampled from each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (the token count) and ``source``.
        """
        doc_keys = ["source_no", "position", "size"]
        token_counts = self.pieces.groupBy(*doc_keys).agg(
            F.sum("tokens").alias("taken")
        )
        non_empty = self.placed.filter(col("size") > 0).join(
            token_counts.hint("merge"), doc_keys, "left"
        )
        all_docs = non_empty.unionByName(
            self.placed.filter(col("size") == 0), allowMissingColumns=True
        )
        return all_docs.join(broadcast(self.sources), "source_no").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the packed blocks (``shard``, ``slot``, ``source``, ``tokens``). The content must be a token array.

        All blocks are full, except possibly the block at the end of a source and the last block sampled from it.
        """
        spans = self._with_pieces(docs, "position").select(
            "row", "position", explode("pieces").alias("piece")
        )
        span = struct(
            "position", _run(col("row")[self.content], col("piece")).alias("run")
        )
        spans = spans.select(
            "piece.shard", "piece.slot", "row.source", span.alias("part")
        )
        ordered_tokens = flatten(sort_array(collect_list("part"))["run"])
        return spans.groupBy("shard", "slot", "source").agg(
            ordered_tokens.alias("tokens")
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mix as rows of ``docs``. The content must be text, with its size measured by `word_count`.

        A document appears once per epoch that samples any part of it. Fully sampled documents are unchanged; partially
        sampled ones contain only the sampled words.
        """
        text = col("row")[self.content]

        def join_spans(words: Column) -> Column:
            return array_join(
                flatten(transform("pieces", lambda piece: _run(words, piece))), ""
            )

        is_full = aggregate(
            col("pieces.tokens"), lit(0).cast("bigint"), lambda acc, x: acc + x
        ) == col("size")
        excerpt = transform(
            array(regexp_extract_all(text, lit(_WORD_WITH_WHITESPACE_PATTERN), 0)),
            join_spans,
        )[0]
        row = col("row").withField(
            f"`{self.content}`", when(is_full, text).otherwise(excerpt)
        )
        return self._with_pieces(docs, "position", "size", "epoch").select(
            inline(array(row))
        )

    def _with_pieces(self, docs: DataFrame, *keys: str) -> DataFrame:
        """Join each input ``row`` to its sorted ``pieces``, grouped by ``keys``."""
        pieces = sort_array(collect_list(struct("first", "tokens", "shard", "slot")))
        # With a string key, the join reuses the aggregation's partitioning, so the rows are shuffled only once.
        string_key = {"row_key": col("row_key").cast("string")}
        keyed_docs = docs.select(
            _row_key(self.content), struct("*").alias("row")
        ).withColumns(string_key)
        grouped_pieces = (
            self.pieces.withColumns(string_key)
            .groupBy("row_key", *keys)
            .agg(pieces.alias("pieces"))
        )
        return keyed_docs.dropDuplicates(["row_key"]).join(
            grouped_pieces.hint("merge"), "row_key"
        )


def mix_sources(
    docs: DataFrame,
    content: str,
    size: Column,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_tokens: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
    max_sources: int = 100_000,
) -> MixPlan:
    """Plan a mix containing ``budget`` times the total token count of ``docs``.

    ``docs`` must have ``doc_id``, ``source`` and the ``content`` column, whose token count is given by ``size``.
    ``weights`` is either a mapping from source to weight (default 0) or a function that computes the weights from the
    list of all sources, sorted by code point with nulls last. Each source contributes its `compute_capped_targets`
    share, rounded to a whole token.

    A null source is treated as a regular source. A null size counts as 0, and such documents are never sampled.
    Duplicate rows count as separate documents. Other columns are ignored. Empty input gives an empty mix. Weights are
    held in memory, so more than ``max_sources`` sources raises an error.
    """
    spark = docs.sparkSession
    size = zeroifnull(size).cast("bigint").alias("size")
    doc_sizes = materialize(
        docs.select("doc_id", col("source").cast("string"), _row_key(content), size)
    )
    totals = collect_at_most(
        doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*")),
        max_sources,
        "sources",
    )
    totals.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, counts = ([row[column] for row in totals] for column in range(3))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(sizes, source_weights, budget, max_epochs)
    columns = {
        "source": pa.array(names, pa.string()),
        "source_no": pa.array(range(len(names)), pa.int64()),
        "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(targets, pa.float64()),
        "buckets": pa.array([math.isqrt(count) for count in counts], pa.int64()),
    }
    sources = spark.createDataFrame(pa.table(columns))
    positions = materialize(_assign_stream_positions(doc_sizes, sources, seed))

    schedule = ShardSchedule(
        np.array(sizes, np.int64),
        np.rint(targets).astype(np.int64),
        block_tokens,
        shard_blocks,
        seed,
    )

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            schedule.slots(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    slots = spark.range(schedule.shards).mapInArrow(
        generate_slots, ", ".join(f"{name} bigint" for name in _SLOT_COLUMNS)
    )
    return MixPlan(
        sources.drop("buckets"),
        positions,
        _join_slots_to_documents(positions, slots, block_tokens),
        content,
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[float]:
    """Allocate ``budget`` times the total size across sources in proportion to their weights.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the other sources.
    """
    targets = [0.0] * len(sizes)
    active_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    tokens_left = Fraction(budget) * sum(sizes)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            max_epochs * sizes[source],
            tokens_left * active_weights[source] / weight_left,
        )
        targets[source], tokens_left, weight_left = (
            float(target),
            tokens_left - target,
            weight_left - active_weights[source],
        )
    return targets


@dataclass(frozen=True)
class ShardSchedule:
    """Assigns source blocks to shard slots, given each source's token count (``sizes``) and target (``quotas``).

    Each shard can be computed independently.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_tokens: int
    shard_blocks: int
    seed: int

    @property
    def draws(self) -> np.ndarray:
        """Number of slots per source: one per block for each full epoch, plus enough to cover the remainder."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * -(-self.sizes // self.block_tokens) + -(
            -remainder // self.block_tokens
        )

    @property
    def shards(self) -> int:
        return math.ceil(self.draws.sum() / self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source slot counts for all preceding shards combined and for this shard.

        Counts are sampled hierarchically: first for groups of shards, then for the subgroups of this shard's group, and
        so on. This takes a logarithmic number of samples, is deterministic across tasks, and keeps the totals exact.
        """
        offsets = np.zeros_like(self.sizes)
        counts = self.draws
        first_shard = 0
        group_size = 1
        while group_size < self.shards:
            group_size *= _GROUPS_PER_LEVEL
        while group_size > 1:
            rng = np.random.default_rng([self.seed, first_shard, group_size])
            group_size = group_size // _GROUPS_PER_LEVEL
            sampled = _sample_capped_multinomial(
                rng, group_size * self.shard_blocks, counts
            )
            while first_shard + group_size <= shard:
                offsets = offsets + sampled
                counts = counts - sampled
                first_shard = first_shard + group_size
                sampled = _sample_capped_multinomial(
                    rng, group_size * self.shard_blocks, counts
                )
            counts = sampled
        return offsets, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        offsets, counts = self.source_counts(shard)
        blocks = [
            self._blocks(source, offsets[source] + np.arange(counts[source]))
            for source in np.flatnonzero(counts)
        ]
        slot_ids = np.random.default_rng([self.seed, shard]).permutation(counts.sum())
        return pa.record_batch(
            [np.full(len(slot_ids), shard), slot_ids, *np.hstack(blocks)],
            list(_SLOT_COLUMNS),
        )

    def _blocks(self, source: int, slot_indices: np.ndarray) -> np.ndarray:
        """Return the source, epoch, block index and length for the given slots of a source.

        A trailing partial block is not permuted, so it stays last in every epoch.
        """
        size = int(self.sizes[source])
        epoch, position = np.divmod(slot_indices, -(-size // self.block_tokens))
        block = position.copy()
        num_full_blocks = size // self.block_tokens
        for epoch_no in np.unique(epoch):
            shuffle_mask = (epoch == epoch_no) & (position < num_full_blocks)
            block[shuffle_mask] = permute(
                position[shuffle_mask], num_full_blocks, [self.seed, source, epoch_no]
            )
        tokens_left = (
            np.minimum(size, self.quotas[source] - epoch * size)
            - position * self.block_tokens
        )
        return np.stack(
            (
                np.full(len(slot_indices), source),
                epoch,
                block,
                np.minimum(tokens_left, self.block_tokens),
            )
        )


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample per-source counts for ``num_slots`` slots in proportion to ``available``, resampling any overflow."""
    counts = np.zeros_like(available)
    while shortfall := min(num_slots, available.sum()) - counts.sum():
        capacity = available - counts
        counts += np.minimum(
            rng.multinomial(shortfall, capacity / capacity.sum()), capacity
        )
    return counts


def _run(tokens: Column, piece: Column) -> Column:
    return F.slice(tokens, piece.first.cast("int") + 1, piece.tokens.cast("int"))


def _row_key(content: str) -> Column:
    """Build a join key that is equal for rows with the same ID, source and content."""
    digest = xxhash64(col("source").isNull(), "source", col(f"`{content}`"))
    return struct(col("doc_id").alias("id"), digest.alias("digest")).alias("row_key")


def _assign_stream_positions(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add each document's ``position`` in its source's token stream.

    For a source with n documents, the prefix sum is split into sqrt(n) buckets of about sqrt(n) documents each.
    """
    joined = doc_sizes.join(
        broadcast(sources), doc_sizes["source"].eqNullSafe(sources["source"])
    )
    sort_key = xxhash64("row_key", lit(seed))
    bucketed = joined.select(
        "doc_id",
        "row_key",
        "size",
        "source_no",
        pmod(sort_key, "buckets").alias("bucket"),
    )

    def sum_preceding(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col("size")

    bucket_sizes = bucketed.groupBy("source_no", "bucket").agg(
        F.sum("size").alias("size")
    )
    bucket_offset = sum_preceding(Window.partitionBy("source_no").orderBy("bucket"))
    offsets = bucket_sizes.select(
        "source_no", "bucket", bucket_offset.alias("start")
    ).hint("merge")
    position = col("start") + sum_preceding(
        Window.partitionBy("source_no", "bucket").orderBy(sort_key, "row_key")
    )
    return bucketed.join(offsets, ["source_no", "bucket"]).select(
        *bucketed.drop("bucket").columns, position.alias("position")
    )


def _join_slots_to_documents(
    positions: DataFrame, slots: DataFrame, block_tokens: int
) -> DataFrame:
    """Join each slot to the documents that its block overlaps."""
    end = col("position") + col("size")
    block_ids = sequence(
        *(
            call_function("div", pos, lit(block_tokens))
            for pos in (col("position"), end - 1)
        )
    )
    doc_blocks = positions.filter(col("size") > 0).withColumn(
        "block", explode(block_ids)
    )
    # Force a sort-merge join: Spark estimates the slot count from the shard count and would broadcast all the slots.
    joined = doc_blocks.join(slots.hint("merge"), ["source_no", "block"])
    block_start = col("block") * block_tokens
    start = greatest("position", block_start)
    stop = least(end, block_start + col("length"))
    pieces = joined.withColumns(
        {"first": start - col("position"), "tokens": stop - start}
    )
    return pieces.filter(col("tokens") > 0).drop("block", "length")
