"""Corpus pipeline from raw documents to token ids: language filter, near-dedup, redaction, source mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the columns of ``documents``. `run` materializes each result as Parquet in the shared directory, so losing an executor
only requires rerunning its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, length, size, struct

from fleetvitals.llm import bpe, language_id, queries, secret_scan, simhash
from fleetvitals.runtime import repartition_small_scan, materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or are not mostly in one known language; fill in a missing ``lang``.

    Known languages come from the document labels, so other scripts and gibberish are filtered out. With no labels to
    train on, only texts without letters can be rejected. Duplicate rows and extra columns are preserved.
    """
    model = language_id.fit_language_model(
        docs.filter(~queries.is_held_out()), background=True
    )
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = language_id.identify_language(
        _pack_row_struct(repartition_small_scan(docs)), model, "row.text"
    )
    row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    is_known = (col("lang_pred") != language_id.UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_known).select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash cluster.

    Null and blank texts form one cluster, duplicate rows collapse to one, and columns of any name pass through.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped, and those without secrets are unchanged.

    Null texts and duplicate rows are preserved. Only ``text`` and ``n_chars`` change.
    """
    scanned = queries.detect_secrets(
        _pack_row_struct(docs).select("row", "row.doc_id", "row.text")
    )
    row = col("row").withField(
        "text", secret_scan.redact_spans(col("text"), col("secrets"))
    )
    return _recompute_n_chars(scanned.select(inline(array(row))))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once per epoch that samples it, with the same id.

    Null and blank texts have no words to sample and are dropped. A null source counts as its own source, duplicate
    rows count as separate documents, and only ``text`` and ``n_chars`` change.
    """
    return _recompute_n_chars(queries.build_tiered_mix(docs).documents(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``lang``, ``source``, ``n_tokens`` and ``ids``. Null text has no tokens."""
    encoded = bpe.encode(
        repartition_small_scan(docs), queries.load_multilingual_tokenizer()
    )
    return encoded.select(
        "doc_id", "lang", "source", size("ids").cast("bigint").alias("n_tokens"), "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the ``documents`` table in ``sf_dir``. An empty table yields an empty result."""
    docs = queries.read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct so that an operator's output columns cannot overwrite them."""
    return docs.select(struct("*").alias("row"))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))
