"""Edge-case documents that every operator must handle, and helpers for building and reading test corpora."""

from __future__ import annotations

import random
import zlib
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df
from tillhouse.reference_sql import load_reference_statements

DocumentRow = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "block chunk copies count fingerprint ids kept learned listed_id row score size spans text_key words"


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic text. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "zu", "pra"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 40_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "  lead and trail  ",
    "It's 1,024 o'clock...\n\nI'LL say\tso",
    "ΟΔΟΣ İstanbul ÉCOLE école K ﬁ１",
    "a  b   c   d\u0085e 　",
    "青い空 😀👍🏽 � \0 \x1f",
    "a▁b ▁▁ c" + " " * 40 + "d",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <s> </s>",
    "x" * 5_000,
    LONG_TEXT,
]

# The texts above, plus duplicate rows, duplicate texts, duplicate ids, null ids and int64 boundary ids.
EDGE_CASE_ROWS: list[DocumentRow] = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(100, generate_text(1, 30))] * 3,
    (101, generate_text(1, 30)),
    (102, generate_text(2, 30)),
    (102, generate_text(3, 30)),
    (None, generate_text(4, 30)),
    (None, None),
    (2**63 - 1, generate_text(5, 30)),
    (-(2**63), generate_text(5, 30)),
]


def documents(spark: SparkSession, rows: Iterable[DocumentRow]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose column name collisions."""
    docs = create_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES.split()}
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically for order-independent comparison."""
    return sorted(rows, key=repr)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted with ``sort_rows``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def compute_expected_rows(
    rows: Iterable[DocumentRow], reference_fn: Callable[[str], tuple]
) -> list[tuple]:
    """Return sorted ``(doc_id, *reference_fn(text))`` tuples, treating null text as empty."""
    return sort_rows((doc_id, *reference_fn(text or "")) for doc_id, text in rows)


def read_sample_rows(
    corpus_dir: str, table_name: str = "documents", *columns: str
) -> list[tuple]:
    """Read the given columns (the first two by default) of a sample table as tuples."""
    table = pq.read_table(Path(corpus_dir, f"{table_name}.parquet"))
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names[:2]))
    )


def is_in_fold(doc_id: int, num_folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def run_reference_query(corpus_dir: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query against a corpus directory using DuckDB."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table_name in ("documents", "benchmark"):
            connection.register(
                table_name, pq.read_table(Path(corpus_dir, f"{table_name}.parquet"))
            )
        return connection.sql(load_reference_statements()[query_name]).to_arrow_table()
