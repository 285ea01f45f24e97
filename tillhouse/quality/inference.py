"""Infer one nested schema per resource from all of its records, and parse the records with it.

Spark's built-in inference widens a field to string as soon as one dirty record has a conflicting type.
This module uses the most frequent type instead, so ``id`` stays numeric despite an occasional ``"id": "x"``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bool_or,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.functions.json_typing import OTHER_KEYS_FIELD, misfits, cast_to_struct
from tillhouse.functions.json_values import parse_json_objects
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.quality.profiles import (
    key_path,
    count_record_shapes,
    with_flattened_values,
)
from tillhouse.session import materialize

PATH_KEYS = ["resource_type", "steps"]

# JSON value types, in tie-breaking order.
KINDS = ("object", "array", "string", "number", "boolean")

SCALAR_TYPES = {
    "string": StringType(),
    "integer": LongType(),
    "float": DoubleType(),
    "boolean": BooleanType(),
}

# Maximum paths per resource that become columns, ranked by frequency. Other keys are stored in ``OTHER_KEYS_FIELD``.
MAX_COLUMNS = 1_000

# An object with over ``MAX_COLUMNS`` keys is assumed to have dynamic keys. Only keys present in at least
# this fraction of its occurrences become fields.
MIN_FIELD_FREQUENCY = 0.01


def json_kind(json_type: Column) -> Column:
    """Normalize a JSON type to one of ``KINDS`` or 'null' by mapping 'integer' and 'float' to 'number'."""
    return when(json_type.isin("integer", "float"), "number").otherwise(json_type)


def infer_path_types(records_df: DataFrame) -> DataFrame:
    """Infer the type of every path in each resource, including the root.

    Returns ``key_path``, ``column_type``, ``occurrences`` and ``misfits`` per path. Each path gets its most
    frequent JSON type. A numeric path is an integer only if all its numbers are integers that fit in 64 bits.
    Type mismatches are counted in ``misfits``, and paths nested under mismatched values are excluded.
    """
    steps = col("steps")
    record_count = col("copies")
    values_df = with_flattened_values(
        count_record_shapes(records_df, "resource_type").filter(
            col("fields").isNotNull()
        )
    )
    # The appended null element becomes the row for the root path.
    values_df = values_df.select(
        "resource_type", record_count, inline(array_append("values", None))
    )
    values_df = values_df.withColumn("steps", coalesce(steps, array())).fillna(
        "object", "json_type"
    )
    kind = json_kind(col("json_type"))
    type_counts_df = values_df.groupBy(*PATH_KEYS).agg(
        F.sum(record_count).alias("occurrences"),
        bool_or((kind == "number") & ~col("is_long")).alias("has_float"),
        *[sum_or_zero(when(kind == name, record_count)).alias(name) for name in KINDS],
    )

    # A key containing a dot has the same ``key_path`` as its nested equivalent, so their type counts are combined.
    path_window = Window.partitionBy("resource_type", "key_path", size(steps) == 0)
    counts = [F.sum(name).over(path_window) for name in KINDS]
    dominant_kind = coalesce(
        *[
            when(count == greatest(*counts, lit(1)), name)
            for name, count in zip(KINDS, counts)
        ]
    )
    number_type = when(bool_or("has_float").over(path_window), "float").otherwise(
        "integer"
    )
    paths_df = materialize(
        type_counts_df.withColumn("key_path", key_path(steps))
        .withColumn("kind", coalesce(dominant_kind, lit("string")))
        .withColumn(
            "column_type",
            when(col("kind") == "number", number_type).otherwise(col("kind")),
        )
        .withColumn(
            "misfits",
            sum(when(col("kind") == name, 0).otherwise(col(name)) for name in KINDS),
        )
        .select(*PATH_KEYS, "key_path", "column_type", "occurrences", "misfits")
    )

    ancestors_df = paths_df.select(
        "resource_type", steps.alias("inner"), posexplode(steps).alias("depth", "step")
    )
    ancestors_df = lookup(
        ancestors_df.withColumn("steps", F.slice("inner", 1, col("depth"))),
        paths_df,
        PATH_KEYS,
    )
    mismatched_df = ancestors_df.filter(
        col("column_type") != when(col("step").isNull(), "array").otherwise("object")
    )
    return materialize(
        paths_df.join(
            mismatched_df.select("resource_type", "inner").toDF(*PATH_KEYS),
            PATH_KEYS,
            "anti",
        )
    )


def build_schemas(paths_df: DataFrame) -> dict[str, StructType]:
    """Build a schema for each ``resource_type`` from the output of ``infer_path_types``."""
    depth = size("steps")
    by_parent = paths_df.filter(depth > 0).groupBy(
        "resource_type", F.slice("steps", 1, depth - 1).alias("steps")
    )
    child_counts_df = paths_df.join(
        by_parent.agg(F.count("*").alias("members")), PATH_KEYS, "left"
    ).fillna(0, "members")
    children_by_parent: dict[tuple, list[Row]] = defaultdict(list)
    order_by = [depth > 0, desc("occurrences"), depth, "steps"]
    for path in top_n_per_group(
        child_counts_df, ["resource_type"], order_by, MAX_COLUMNS + 1, "rank"
    ).collect():
        children_by_parent[(path.resource_type, *path.steps)[:-1]].append(path)

    def build_type(path: Row) -> DataType | None:
        children = sorted(
            children_by_parent[path.resource_type, *path.steps],
            key=lambda child: child.key_path,
        )
        if path.column_type == "array":
            element_type = (
                next(map(build_type, children), None) if path.members else StringType()
            )
            return None if element_type is None else ArrayType(element_type)
        if path.column_type != "object":
            return SCALAR_TYPES[path.column_type]
        min_occurrences = (
            MIN_FIELD_FREQUENCY * path.occurrences if path.members > MAX_COLUMNS else 0
        )
        field_types = {
            child.steps[-1]: build_type(child)
            for child in children
            if child.occurrences >= min_occurrences
        }
        fields = [
            StructField(key, data_type)
            for key, data_type in field_types.items()
            if data_type is not None
        ]
        return StructType(
            fields if 0 < len(fields) == path.members else [*fields, OTHER_KEYS_FIELD]
        )

    return {root.resource_type: build_type(root) for root in children_by_parent[()]}


def read_with_schema(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse well-formed records into a typed ``record`` column, setting values with mismatched types to null.

    Keys that differ only in case are separate fields; selecting one requires ``spark.sql.caseSensitive``.
    """
    record = cast_to_struct(col("fields"), schema)
    return parse_json_objects(records_df, "payload").select(
        *records_df.columns, record.alias("record")
    )


def with_misfits(records_df: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Parse well-formed records into ``fields``, and list the paths nulled by a type mismatch in ``misfits``."""
    mismatched_paths = _by_resource(
        schemas, lambda schema: misfits(col("fields"), schema)
    ).cast("array<string>")
    return parse_json_objects(records_df, "payload").withColumn(
        "misfits", mismatched_paths
    )


def read_inferred(records_df: DataFrame) -> DataFrame:
    """Apply each resource's inferred schema to its well-formed records and return them all as JSON strings."""
    schemas = build_schemas(infer_path_types(records_df))
    record_json = _by_resource(
        schemas, lambda schema: to_json(cast_to_struct(col("fields"), schema))
    )
    return with_misfits(records_df, schemas).select(
        "resource_type",
        "record_no",
        _by_resource(schemas, lambda schema: lit(schema.simpleString()))
        .cast("string")
        .alias("inferred_schema"),
        record_json.cast("string").alias("record"),
        array_join("misfits", ",").alias("misfits"),
    )


def _by_resource(
    schemas: Mapping[str, StructType], build_expr: Callable[[StructType], Column]
) -> Column:
    cases = [
        when(col("resource_type") == name, build_expr(schema))
        for name, schema in schemas.items()
    ]
    return coalesce(*cases, lit(None))
