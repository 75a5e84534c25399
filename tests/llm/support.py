"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "12 + 34 = 46",
    "no\xa0break\u2003em\x85next\x1cfile\u2028line",
    "\ufeffÉté İstanbul 😀😀 漢字 \x00 end\r\nend\r\n\n \n \nend",
    "a a a a a a a a",
    "<|endoftext|> <unk> � ▁ don't   I'LL  \n\n x",
    "x" * 300_000,
    " ".join(f"w{i * i % 9973}" for i in range(150_000)),
]

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion ly wh",
    "de": "sch ch ein ung keit ge be ü ö ä ß tz pf ie",
    "ru": "то на ст ен ов ни ра ко ро по ль ый",
}


def prose(rng: Random, num_words: int, lang: str = "en") -> str:
    syllables = _SYLLABLES[lang].split()
    separators = [" "] * 10 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )


def arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name], row)) for row in rows],
        pa.schema(SCHEMAS[table_name]),
    )


def make_df(
    spark: SparkSession, table_name: str, rows: list[tuple], extra_columns: str = ""
) -> DataFrame:
    """Build a DataFrame, adding the space-separated ``extra_columns`` as strings to test name collisions."""
    return spark.createDataFrame(arrow_table(table_name, rows)).withColumns(
        dict.fromkeys(extra_columns.split(), lit("other"))
    )


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def run_duckdb(corpus_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
