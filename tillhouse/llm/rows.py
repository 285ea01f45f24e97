"""Helpers for selecting, keying and deduplicating the rows of a document table.

Ids may be null or duplicated, so operators join documents on a composite key of id and text hash.
Rows with the same key are duplicates of one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tillhouse.session import materialize

DOCUMENT_KEY = ("doc_id", "text_key")

# Assumes a few numeric columns per row: tens of MB on each executor.
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def texts(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as valid UTF-8, and the given extra columns."""
    extra_columns = [column.alias(name) for name, column in columns.items()]
    return docs.select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text"), *extra_columns
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text``, preserving its original bytes."""
    text = text_or_empty()
    return docs.select(
        col("doc_id").cast("long"), text.alias("text"), xxhash64(text).alias("text_key")
    )


def broadcast_if_small(table: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small. Larger tables use a shuffle join."""
    return (
        broadcast(table)
        if (table.count() if row_count is None else row_count) <= MAX_BROADCAST_ROWS
        else table
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document key is not in ``excluded``, preserving all columns."""
    return _join_on_document_key(
        docs, materialize(excluded.select(*DOCUMENT_KEY)), "left_anti"
    )


def deduplicate_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per document marked ``kept`` in ``decisions``, regardless of its ``copies``."""
    affected_keys = materialize(
        decisions.filter("NOT kept OR copies > 1").select(*DOCUMENT_KEY, "kept")
    )
    unique_docs = _join_on_document_key(docs, affected_keys, "left_anti")
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_groups = _join_on_document_key(docs, duplicate_keys, "left_semi").groupBy(
        "doc_id", xxhash64(text_or_empty())
    )
    return unique_docs.union(
        duplicate_groups.agg(first(struct("*")).alias("row")).select("row.*")
    )


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(
        keys.select(*DOCUMENT_KEY).toDF("listed_id", "listed_key")
    )
    join_condition = col("doc_id").eqNullSafe(keys["listed_id"]) & (
        xxhash64(text_or_empty()) == keys["listed_key"]
    )
    return docs.join(keys, join_condition, how)
