"""Helpers for reading a corpus folder, which holds one Parquet file or folder ``<name>.parquet`` per table.

| table       | columns                                 |
|-------------|-----------------------------------------|
| `documents` | `doc_id`, `text`, `lang` and any others |
| `labels`    | `doc_id`, `toxic` (0 or 1)              |
| `benchmark` | `item_id`, `text`                       |
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillhouse.session import configure, get_file_system

# Text processing is expensive per byte, so even this much input justifies a separate task.
BYTES_PER_CORE = 2 << 20


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table, repartitioning it to use idle cores if Spark would read it with only a few tasks."""
    location = f"{folder}/{table_name}.parquet"
    df = configure(spark).read.parquet(location)
    cores = spark.sparkContext.defaultParallelism
    file_count = len(df.inputFiles())
    if file_count > cores // 2:
        return df
    fs, path = get_file_system(spark, location)
    tasks = fs.getContentSummary(path).getLength() // BYTES_PER_CORE
    return (
        df.repartition(min(tasks + 1, cores)) if file_count < tasks <= 8 * cores else df
    )


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id``, cast to a string, modulo ``num_folds`` equals ``fold``."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
