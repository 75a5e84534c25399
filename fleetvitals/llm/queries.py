"""Predefined ``query(spark, data_dir)`` functions that apply each operator to a full table in a corpus directory."""

from __future__ import annotations

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from fleetvitals.llm import (
    bpe,
    embedding_dedup,
    html_extraction,
    impact_search,
    language_id,
    layouts,
    mixing,
    quality_grades,
    quality_rules,
    secret_scan,
    simhash,
    warc,
)
from fleetvitals.runtime import repartition_small_scan, work_folder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the tokenizer from `VOCABULARY_FILE` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from language ID training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def detect_secrets(docs: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Scan documents for secrets using a randomness model trained to treat the corpus vocabulary as non-random."""
    model = secret_scan.fit_randomness_model(secret_scan.bootstrap_samples(docs))
    return secret_scan.scan_secrets(docs, model, whole_matches=whole_matches)


def build_tiered_mix(docs: DataFrame) -> mixing.MixPlan:
    """Build a mix with a budget of 150% of the total word count and at most two epochs.

    Source weights cycle through 5, 2, 1 in source name order.
    """

    def assign_weights(sources: list[str | None]) -> list[int]:
        return list(islice(cycle((5, 2, 1)), len(sources)))

    return mixing.mix_sources(
        docs,
        "text",
        mixing.word_count("text"),
        assign_weights,
        budget=1.5,
        max_epochs=2,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the trees trained on ``labels``."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_rules.fit_quality_trees(
        docs, read_corpus(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = quality_rules.score_quality(repartition_small_scan(docs), model)
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_score"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, removing menus, ads, comments and other boilerplate."""
    model = html_extraction.fit_extractor(layouts.generate_layout_samples(spark))
    pages = html_extraction.extract_main_text(
        repartition_small_scan(read_corpus(spark, data_dir, "pages")), model
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each vector whose ID is divisible by 50.

    Vectors are quantized to fixed point with a scale of 256. Self-matches are excluded.
    """
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", impact_search.to_fixed_point("embedding", 256).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return impact_search.search(
        impact_search.build_index(vectors), queries, k=5, exclude_own_id=True
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the full regex match spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return detect_secrets(
        read_corpus(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `build_tiered_mix` uses from each document, with its source's size and target."""
    return build_tiered_mix(read_corpus(spark, data_dir, "documents")).usage()


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared work directory, then read back each record's metadata."""
    archive_dir = work_folder(spark, "warc")
    warc.write_archive(read_corpus(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archive(spark, archive_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def expected_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, top-grade probability and ``kept`` flag.

    Training grades are derived from ``labels``: one point for good quality and one for being non-toxic.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    ratings = read_corpus(spark, data_dir, "labels").withColumn(
        "grade", col("quality") + 1 - col("toxic")
    )
    model = quality_grades.fit_ordinal_model(docs, ratings)
    return quality_grades.grade_documents(
        repartition_small_scan(docs), model, min_grade=2
    ).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum ID in its near-duplicate group."""
    docs = repartition_small_scan(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    docs = repartition_small_scan(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return bpe.encode(docs, load_multilingual_tokenizer(), round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability. ``held_out`` rows are excluded from training."""
    docs = read_corpus(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~is_held_out()))
    predictions_df = language_id.identify_language(
        repartition_small_scan(docs.select("doc_id", "text")), model
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of neighbours with cosine similarity >= 0.95 and the minimum ID in its group."""
    return embedding_dedup.find_near_duplicate_groups(
        read_corpus(spark, data_dir, "embeddings"), min_cosine=0.95
    )
