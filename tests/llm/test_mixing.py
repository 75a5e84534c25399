"""Test source mixing: targets against an iterative reference allocation, and blocks against the input tokens."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetvitals.llm import mixing, queries
from fleetvitals.llm.hashing import permute
from tests.llm.support import EDGE_CASE_TEXTS, make_df, prose, write_corpus
from tests.support import records, collect_tuples


def reference_allocation(sizes: list[int], weights: list[int]) -> list[float]:
    capped = set()
    while True:
        remaining = 1.5 * sum(sizes) - sum(2 * sizes[source] for source in capped)
        weight_sum = sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        targets = [
            2 * size if i in capped else remaining * weights[i] / weight_sum
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {
                source
                for source, size in enumerate(sizes)
                if targets[source] > 2 * size
            }
        ):
            return targets
        capped |= over_cap


def test_mix_meets_source_targets_and_is_deterministic(spark, tmp_path):
    rng = Random(17)
    sources = ["", "B", "a", "empty", "～", "😀", None]
    texts = EDGE_CASE_TEXTS + [prose(rng, rng.randrange(900)) for _ in range(400)]
    rows = [
        (i, text, None, rng.choice(["a", "a", "a", "", "B", "～", "😀", None]))
        for i, text in enumerate(texts)
    ]
    rows.append((len(rows), None, None, "empty"))
    result = records(queries.source_mix(spark, write_corpus(tmp_path, documents=rows)))
    assert [row["size"] for row in result] == [
        len((row[1] or "").encode().split()) for row in rows
    ]
    sizes = [
        sum(row["size"] for row in result if row["source"] == source)
        for source in sources
    ]
    for source, size, target in zip(
        sources, sizes, reference_allocation(sizes, [5, 2, 1, 5, 2, 1, 5])
    ):
        group = [row for row in result if row["source"] == source]
        assert all(
            (row["source_size"], row["target"]) == (size, pytest.approx(target))
            for row in group
        )
        assert abs(sum(row["taken"] for row in group) - target) <= 0.5
        epochs = target / max(size, 1)
        assert all(
            np.floor(epochs) * row["size"]
            <= row["taken"]
            <= np.ceil(epochs) * row["size"]
            for row in group
        )
    assert (
        records(
            queries.build_tiered_mix(
                make_df(spark, "documents", rows[::-1]).repartition(5)
            ).usage()
        )
        == result
    )


def test_blocks_contain_sampled_tokens(spark):
    rng = Random(18)
    rows = [
        (i, "abc"[i % 3], [100 * i + offset for offset in range(rng.randrange(40))])
        for i in range(150)
    ] + [(150, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, ids array<int>")
    mix = mixing.mix_sources(
        docs,
        "ids",
        F.size("ids"),
        {"a": 3, "b": 1},
        0.7,
        block_tokens=16,
        shard_blocks=10,
    )
    blocks = records(mix.blocks(docs))
    assert [(row["shard"], row["slot"]) for row in blocks] == [
        divmod(i, 10) for i in range(len(blocks))
    ]
    assert {row["source"] for row in blocks} == {"a", "b"}
    assert sum(len(row["tokens"]) != 16 for row in blocks) <= 3
    assert all(
        b == a + 1 or b % 100 == 0
        for row in blocks
        for a, b in zip(row["tokens"], row["tokens"][1:])
    )
    token_counts = Counter(token // 100 for row in blocks for token in row["tokens"])
    assert collect_tuples(mix.usage(), "doc_id", "taken") == [
        (doc_id, token_counts[doc_id]) for doc_id, *_ in rows
    ]


def test_mixed_document_word_counts_match_usage(spark):
    rows = (
        [(i, text, "xx", "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
        + [(50, " twice  over ")] * 2
        + [(None, "no id")]
    )
    docs = make_df(spark, "documents", rows, "size position row pieces epoch")
    mix = mixing.mix_sources(
        docs, "text", mixing.word_count("text"), {"a": 1, None: 1}, budget=1.5
    )
    mixed_df = mix.documents(docs)
    word_counts = Counter()
    usage_counts = Counter()
    assert mixed_df.columns == docs.columns
    texts = collect_tuples(mixed_df, "doc_id", "text")
    for doc_id, text in texts:
        word_counts[doc_id] += len(text.encode().split())
    for doc_id, count in collect_tuples(mix.usage(), "doc_id", "taken"):
        usage_counts[doc_id] += count
    assert word_counts == +usage_counts
    assert texts.count((50, " twice  over ")) == 4
    assert all(row[:2] in texts for row in rows[3:])


def test_does_not_broadcast_tables_that_scale_with_corpus(spark, capsys):
    docs = make_df(
        spark, "documents", [(i, "a few words", None, "ab"[i % 2]) for i in range(20)]
    )
    mix = queries.build_tiered_mix(docs)
    for df, join_keys in ((mix.documents(docs), []), (mix.usage(), ["source_no"])):
        df.explain()
        assert (
            re.findall(
                r"BroadcastHashJoin \[(.*?)\]",
                re.sub(r"#\w+", "", capsys.readouterr().out),
            )
            == join_keys
        )


def test_shard_counts_are_multinomial_and_sum_to_quotas():
    sizes = np.array([60_000, 30_000, 10_000, 0])
    schedule = mixing.ShardSchedule(
        sizes, sizes, block_tokens=1, shard_blocks=200, seed=1
    )
    offsets, counts = np.array(
        [schedule.source_counts(shard) for shard in range(schedule.shards)]
    ).transpose(1, 0, 2)
    assert (counts.sum(axis=0) == sizes).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    proportions = sizes / sizes.sum()
    assert counts.var(axis=0) == pytest.approx(
        200 * proportions * (1 - proportions), rel=0.25
    )


@pytest.mark.parametrize("size", [1, 2, 3, 17, 4096, 5000])
def test_permute_returns_each_index_once(size):
    first, second = (permute(np.arange(size), size, [seed]).tolist() for seed in (1, 2))
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 17 or first != second


def test_raises_when_max_sources_exceeded(spark):
    docs = make_df(spark, "documents", [(i, "x", None, str(i)) for i in range(3)])
    with pytest.raises(ValueError, match="more than 2 sources"):
        mixing.mix_sources(docs, "text", mixing.word_count("text"), {}, max_sources=2)
