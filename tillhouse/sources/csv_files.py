"""Read and write CSV files with a header, preserving any string value on a round trip.

The dialect is RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is not
trimmed. An unquoted empty field is null and a quoted one is the empty string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tillhouse.storage.warehouse import Warehouse

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
RECORDS_PER_FILE = 2_000_000


def write_csv(
    df: DataFrame, warehouse: Warehouse, name: str, delimiter: str = ","
) -> str:
    """Overwrite dataset ``name`` with a directory of CSV files and return its path."""
    path = warehouse.path(name)
    df.write.mode("overwrite").options(
        **_DIALECT, sep=delimiter, maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path)
    return path


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, delimiter: str = ","
) -> DataFrame:
    """Read CSV files, mapping columns to ``schema`` by position and failing on malformed records."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    has_string_columns = any(field.dataType == StringType() for field in schema)
    # Spark reads "" as null unless nullValue is overridden, so use a sentinel that cannot occur in the data.
    options = {
        "sep": delimiter,
        "multiLine": has_string_columns,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**_DIALECT, **options).csv(path)


def export_table(
    warehouse: Warehouse,
    table_name: str,
    output_dir: str | None = None,
    delimiter: str = ",",
) -> str:
    """Write 'user_summary_table', say, as 'user_summary.csv' in ``folder`` or in 'exports'; return the location."""
    export_warehouse = (
        Warehouse(warehouse.spark, output_dir)
        if output_dir
        else warehouse.annex("exports")
    )
    return write_csv(
        warehouse.table(table_name),
        export_warehouse,
        f"{table_name.removesuffix('_table')}.csv",
        delimiter,
    )
