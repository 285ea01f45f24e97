"""Read and write records as JSON Lines or as one JSON array per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
)
from pyspark.sql.types import StructType

from tillhouse.functions.json_typing import cast_fields
from tillhouse.functions.json_values import get_field, with_json_fields
from tillhouse.storage.warehouse import Warehouse

BYTES_PER_ARRAY_FILE = 4 << 20
RECORDS_PER_CHUNK = 100_000


def write_json_lines(df: DataFrame, warehouse: Warehouse, name: str) -> str:
    """Overwrite dataset ``name`` with one JSON object per row and return its path."""
    path = warehouse.path(name)
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on malformed records."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_json_arrays(
    df: DataFrame,
    json_col: str,
    warehouse: Warehouse,
    name: str,
    bytes_per_file: int = BYTES_PER_ARRAY_FILE,
) -> str:
    """Overwrite dataset ``name`` with the values of ``json_col``, written as one JSON array per file.

    JSON array files are not splittable, so rows are grouped into chunks and each chunk into files of bounded size.
    """
    path = warehouse.path(name)
    # Row IDs are consecutive within a partition, and their ranges never overlap across partitions.
    chunk_no = call_function("div", col("place"), lit(RECORDS_PER_CHUNK))
    cumulative_bytes = F.sum(octet_length(json_col)).over(
        Window.partitionBy("run_no").orderBy("place")
    )
    arrays = (
        df.select(json_col, monotonically_increasing_id().alias("place"))
        .withColumn("run_no", chunk_no)
        .withColumn("file_no", ceil(cumulative_bytes / bytes_per_file))
        .groupBy("run_no", "file_no")
        .agg(collect_list(json_col).alias("records"))
    )
    documents = arrays.select(concat(lit("["), array_join("records", ",\n"), lit("]")))
    documents.write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)
    return path


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON array files into one row per element. A type mismatch nulls only the affected field.

    The read fails if a file contains anything other than a single well-formed array.
    """
    files = spark.read.text(path, wholetext=True).filter(col("value").rlike(r"\S"))
    wrapped = files.select(
        "_metadata.file_path",
        concat(lit('{"records":'), "value", lit("}")).alias("text"),
    )
    records = coalesce(
        get_field("fields", "records"),
        raise_error(concat(lit("no well-formed JSON array in "), "file_path")),
    )
    parsed = with_json_fields(wrapped, "text", "array<map<string,variant>>")
    return parsed.select(explode(records).alias("record")).select(
        *cast_fields(col("record"), schema)
    )
