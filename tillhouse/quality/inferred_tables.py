"""Load JSON records into tables with inferred nested schemas, and report column statistics."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    inline,
    lit,
    size,
    struct,
    to_json,
    try_add,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StructField,
    StructType,
)

from tillhouse.functions.money import sum_or_zero
from tillhouse.quality import inference
from tillhouse.quality.inference import PATH_KEYS, SCALAR_TYPES, json_kind
from tillhouse.quality.profiles import with_flattened_values
from tillhouse.storage.warehouse import Warehouse

MISFITS_TABLE = "misfit_records_table"
RECORD_NO = "_record_no"

_TYPE_NAMES = {StructType: "object", ArrayType: "array"} | {
    type(data_type): name for name, data_type in SCALAR_TYPES.items()
}
_COLUMN_STATS_SCHEMA = "resource_type string, steps array<string>, stored_type string, stored_values bigint, value_sum double"


def table_name(resource: str) -> str:
    """Return a resource's table name. If the name needs sanitizing, a hash suffix prevents collisions."""
    sanitized = re.sub("[^a-z0-9_]", "_", resource.lower())[:64]
    suffix = (
        ""
        if sanitized == resource
        else f"_{hashlib.sha256(resource.encode()).hexdigest()[:12]}"
    )
    return f"inferred_{sanitized}{suffix}_table"


def load_inferred(records_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite each resource's table and the table of records with type mismatches; return stats per key path.

    Columns are named after their JSON keys. If keys differ only in case, the later ones get a numeric suffix.
    """
    paths_df = inference.infer_path_types(records_df)
    schemas = inference.build_schemas(paths_df)
    mismatched_df = inference.with_misfits(records_df, schemas).filter(
        size("misfits") > 0
    )
    warehouse.replace_table(MISFITS_TABLE, mismatched_df.drop("fields"))
    stats_dfs = [
        records_df.sparkSession.createDataFrame([], _COLUMN_STATS_SCHEMA).limit(0)
    ]
    for resource, schema in schemas.items():
        typed_df = inference.read_with_schema(
            records_df.filter(col("resource_type") == resource), schema
        )
        columns = inline(array(col("record").cast(_with_distinct_names(schema))))
        output_df = typed_df.select(col("record_no").alias(RECORD_NO), columns)
        stored_df = warehouse.replace_table(table_name(resource), output_df)
        stats_dfs += [
            df.select(lit(resource), "*")
            for df in _compute_column_stats(stored_df.drop(RECORD_NO), schema)
        ]

    path_stats = (
        reduce(DataFrame.union, stats_dfs)
        .withColumn("kind", json_kind(col("stored_type")))
        .groupBy(*PATH_KEYS, "kind")
    )
    sums = [F.sum(name).alias(name) for name in ("stored_values", "value_sum")]
    path_stats = path_stats.agg(F.min("stored_type").alias("stored_type"), *sums)
    return (
        paths_df.filter(size("steps") > 0)
        .withColumn("kind", json_kind(col("column_type")))
        .join(path_stats, [*PATH_KEYS, "kind"], "left")
        .groupBy("resource_type", "key_path")
        .agg(
            F.min(coalesce("stored_type", "column_type")).alias("column_type"),
            sum_or_zero("stored_values").alias("stored_values"),
            F.sum("misfits").alias("misfits"),
            F.sum(when(col("kind") == "number", col("value_sum"))).alias("value_sum"),
        )
    )


def _with_distinct_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_distinct_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names, names = {"", RECORD_NO}, {}
    for index, key in sorted(
        enumerate(data_type.names), key=lambda field: field[1].swapcase()
    ):
        candidates = itertools.chain(
            [key], (f"{key}_{suffix}" for suffix in itertools.count(2))
        )
        names[index] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(names[index].lower())
    return StructType(
        [
            StructField(names[i], _with_distinct_names(f.dataType))
            for i, f in enumerate(data_type)
        ]
    )


def _compute_column_stats(
    stored_df: DataFrame, schema: StructType
) -> Iterator[DataFrame]:
    """Yield the path, type, count and sum for a table's columns and for the values in each other-keys map."""
    stat_exprs = []
    for steps, data_type, values in _walk_columns(
        [], schema, stored_df.schema, array(col("record"))
    ):
        path_col = lit(steps).cast("array<string>")
        if isinstance(data_type, MapType):
            objects_df = stored_df.select(struct("*").alias("record")).select(
                explode(values).alias("fields")
            )
            flattened_df = with_flattened_values(
                objects_df.withColumn("payload", to_json("fields"))
            ).select(inline("values"))
            yield flattened_df.groupBy(concat(path_col, "steps"), "json_type").agg(
                count("*"), F.sum("number")
            )
            continue
        is_numeric = isinstance(data_type, NumericType)
        row_sum = aggregate(values, lit(0.0), try_add) if is_numeric else lit(0.0)
        stat_exprs.append(
            struct(
                path_col,
                lit(_TYPE_NAMES[type(data_type)]),
                F.sum(size(values)),
                F.sum(row_sum),
            )
        )
    yield stored_df.select(struct("*").alias("record")).agg(
        array(*stat_exprs).alias("all")
    ).select(inline("all"))


def _walk_columns(
    steps: list[str | None],
    inferred_type: DataType,
    stored_type: DataType,
    values: Column,
) -> Iterator[tuple[list[str | None], DataType, Column]]:
    """Yield the path, type and per-row array of non-null values for a stored column and everything nested in it."""
    yield steps, stored_type, values
    if isinstance(stored_type, ArrayType):
        elements = array_compact(flatten(values))
        yield from _walk_columns(
            [*steps, None], inferred_type.elementType, stored_type.elementType, elements
        )
    elif isinstance(stored_type, StructType):
        for field, column in zip(inferred_type, stored_type):
            child_steps = (
                steps if isinstance(column.dataType, MapType) else [*steps, field.name]
            )
            yield from _walk_columns(
                child_steps,
                field.dataType,
                column.dataType,
                array_compact(values[column.name]),
            )
