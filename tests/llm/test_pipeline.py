"""Test pipeline stages on known edge cases and all queries on empty tables. The texts and API key are synthetic."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.sql.functions import col, expr, length

import corpus_pipeline
from fleetvitals.llm import bpe, queries, sampling
from fleetvitals.runtime import materialize
from tests.llm.support import make_df, prose, write_corpus
from tests.support import records, shuffled_bytes, collect_tuples

FAKE_API_KEY = "q7ZfX2kLp9VwB4nRt8YcJ3mH"
QUERIES = [
    queries.quality_verdicts,
    queries.page_main_texts,
    queries.nearest_embeddings,
    queries.secret_spans,
    queries.source_mix,
    queries.warc_round_trip,
    queries.expected_grades,
    queries.simhash_groups,
    queries.bpe_round_trip,
    queries.language_predictions,
    queries.embedding_groups,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def stages(spark):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    rng = Random(19)
    rows = [
        (i, prose(rng, 400, lang), lang, f"s{i % 4}")
        for i, lang in enumerate(["en", "de", "ru"] * 20)
    ]
    long_text = prose(rng, 60_000)
    rows += [
        (60, long_text, None, None),
        (61, f"{prose(rng, 99)}password = hunter2go and {FAKE_API_KEY}", "en", "s0"),
    ]
    rows += [
        (70, rows[0][1], "en", "s1"),
        (71, long_text + "more", "en", "s2"),
        rows[1],
        (None, *rows[2][1:]),
    ]
    rows += [(80, None, "en", "s0"), (81, "", None, None), (82, "12 34", "de", "s1")]
    rows += [
        (83, "ارتفع النهر طوال الليل وغطى المروج", None, "s0"),
        (84, f"{FAKE_API_KEY} " * 20),
        (85, "1234 5678 9012 x " * 9),
    ]
    docs = make_df(spark, "documents", rows, "score secrets row ids").withColumn(
        "n_chars", length("text").cast("long")
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, "unused"))
    return results


def test_all_stages_except_last_preserve_input_schema(stages):
    *stage_dfs, _ = stages.values()
    assert all(docs.dtypes == stages["input"].dtypes for docs in stage_dfs)
    assert set(collect_tuples(stage_dfs[-1], "score", "secrets", "row", "ids")) == {
        ("other",) * 4
    }


def test_language_id_drops_only_unidentified_documents(stages):
    lang_by_doc_id = dict(collect_tuples(stages["language_id"], "doc_id", "lang"))
    assert set(lang_by_doc_id) == {*range(62), 70, 71, None}
    assert lang_by_doc_id[60] == "en"


def test_near_dedup_drops_only_duplicates(stages):
    assert collect_tuples(stages["simhash_near_dedup"], "doc_id") == [
        (doc_id,) for doc_id in range(62)
    ]


def test_secret_scan_redacts_only_secrets(stages):
    before = records(stages["simhash_near_dedup"])
    after = records(stages["secret_scan"])
    assert after[:61] == before[:61]
    assert after[61]["text"] == before[61]["text"].replace(
        "hunter2go", "[SECRET]"
    ).replace(FAKE_API_KEY, "[SECRET]")
    assert after[61]["n_chars"] == len(after[61]["text"])


def test_source_mixing_meets_targets(stages):
    mixed_rows = records(stages["source_mixing"])
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row["source"]] += len(row["text"].split())
    assert word_counts == pytest.approx(
        dict(
            collect_tuples(
                queries.build_tiered_mix(stages["secret_scan"]).sources,
                "source",
                "target",
            )
        ),
        abs=0.5,
    )
    assert max(Counter(row["doc_id"] for row in mixed_rows).values()) == 2
    assert all(row["n_chars"] == len(row["text"]) for row in mixed_rows)


def test_token_ids_decode_to_mixed_texts(stages):
    decoded_df = bpe.decode(stages["byte_bpe"], queries.load_multilingual_tokenizer())
    assert collect_tuples(
        decoded_df.select("doc_id", col("decoded").cast("string"))
    ) == collect_tuples(stages["source_mixing"], "doc_id", "text")


def test_dedup_shuffles_only_duplicates_and_mixing_shuffles_each_text_once(spark):
    rng = Random(20)
    rows = [(i, prose(rng, 2000), "en", "web") for i in range(30)]
    docs = materialize(make_df(spark, "documents", [*rows, (30, *rows[0][1:])]))
    corpus_size = sum(len(row[1]) for row in rows)
    assert (
        shuffled_bytes(corpus_pipeline.drop_near_copies(spark, docs, "unused"))
        < 0.1 * corpus_size
    )
    assert (
        shuffled_bytes(corpus_pipeline.mix_to_weights(spark, docs, "unused"))
        < 1.3 * corpus_size
    )


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert list(
            pool.map(lambda query: query(spark, corpus_dir).collect(), QUERIES)
        ) == [[]] * len(QUERIES)


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn(
        "label", expr("CASE WHEN id < 3 THEN 'rare' WHEN id > 9 THEN 'common' END")
    )
    samples = [
        collect_tuples(sampling.bounded_sample(df.repartition(n), 100, col("id")))
        for n in (1, 7)
    ]
    assert (len(samples[0]), samples[0]) == (100, samples[1])
    stratified_df = sampling.stratified_sample(
        df, "label", 100, col("id"), max_labels=2
    )
    assert collect_tuples(stratified_df.groupBy("label").count()) == [
        ("common", 100),
        ("rare", 3),
    ]
