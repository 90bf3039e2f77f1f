"""Helpers for building small test corpora. All words and languages are synthetic."""

import random
from itertools import product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.sources.scratch import stage

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka ta ma na pa la ra sa wa ha".split(),
    "ee": "sche ber gen der ste ver che ten mel fre".split(),
    "oo": "ópo lo quo ño dor cio mos vou xo zu".split(),
}
VOCABULARIES = {
    lang: [
        "".join(parts)
        for length in (2, 3)
        for parts in product(syllables, repeat=length)
    ]
    for lang, syllables in SYLLABLES.items()
}
# Column names that the operators themselves use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "score",
    "kept",
    "lang_pred",
    "n_words",
    "words",
    "groups",
    "carried",
    "point",
    "node",
    "size",
    "shard",
    "_shard",
    "slot",
    "draw",
    "path",
    "epoch",
    "n_tokens",
    "token_ids",
    "toxic",
    "host",
    "blocks",
    "cell",
    "vector",
    "log_likelihood",
    "text_key",
    "tokens",
    "mask",
    "part",
    "digest",
    "phrase",
    "group",
    "rule",
    "verdict",
)


def prose(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    """Generate random text with twelve words per line."""
    words = random.Random(seed).choices(VOCABULARIES[lang], k=n_words)
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a materialized DataFrame from ``rows``. Omitted trailing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return stage(
        spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, texts without words or letters, a huge text, and duplicate rows and ids."""
    return [
        (1001, None, "aa", "web"),
        (1002, "", "aa", "web"),
        (1003, " \t\n ", None, None),
        (1004, "12 34 !? 😀", "aa", "web"),
        (1005, prose(1005), None, "web"),
        (1006, prose(1006), "aa", None),
        (None, prose(1007), "aa", "web"),
        (1008, prose(1008, 80_000), "aa", "web"),
        (1009, prose(1009), "aa", "web"),
        (1009, prose(1009), "aa", "web"),
        (1010, prose(1010), "aa", "web"),
        (1010, prose(1011), "aa", "web"),
    ]


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def run_sql_on_tables(sql: str, **tables: DataFrame) -> pa.Table:
    """Run ``sql`` in DuckDB against the given DataFrames."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def run_sql_on_documents(sql: str, docs: DataFrame) -> pa.Table:
    return run_sql_on_tables(sql, documents=docs)
