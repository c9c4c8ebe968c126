"""Helpers for building small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

from collections.abc import Mapping
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import LARGE_SCALE_CONF
from tierhouse.llm.documents import BROADCAST_KEYS_SETTING

NO_BROADCAST_CONF = {**LARGE_SCALE_CONF, BROADCAST_KEYS_SETTING: "-1"}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "anchor content kept node number position removed row score size spans start".split()

EDGE_CASE_TEXTS = (None, "", " \t\r\n", "!!!", "x", "Ünï 😀 cödé  ", "nul\x00byte")


def prose(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds share no word sequences."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(3, 9)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at the given positions replaced."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def make_corpus_with_edge_cases(*texts: str | None) -> dict[int, str | None]:
    """Build a corpus of ``texts`` with ids from 0, plus each edge case twice with extreme ids."""
    edge_cases = enumerate(EDGE_CASE_TEXTS * 2)
    return dict(enumerate(texts)) | {
        (-1) ** n * (2**63 - 1 - n): text for n, text in edge_cases
    }


def create_corpus_df(
    spark: SparkSession, corpus: Mapping[int, str | None], **columns: list
) -> DataFrame:
    """Create a multi-partition DataFrame from a corpus."""
    ids = pa.array(list(corpus), pa.int64())
    texts = pa.array(list(corpus.values()), pa.string())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).coalesce(3)


def make_dirty_docs(docs: DataFrame) -> DataFrame:
    """Add a duplicate and a null-id copy of every row, plus columns with conflicting names."""
    null_id_docs = docs.selectExpr("CAST(NULL AS bigint) AS doc_id", *docs.columns[1:])
    dirty_docs = docs.union(docs).union(null_id_docs).coalesce(3)
    return dirty_docs.selectExpr(
        "*", *(f"map('x', 1) AS {name}" for name in CONFLICTING_COLUMNS)
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_corpus(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()))
