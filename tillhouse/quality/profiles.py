"""Field profiling and schema drift detection for schemaless JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    count,
    flatten,
    get,
    inline,
    lag,
    lead,
    lit,
    map_entries,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_variant_get,
    when,
)

from tillhouse.functions.dates import utc_week
from tillhouse.functions.json_typing import as_long
from tillhouse.functions.json_values import (
    with_column_computed_once,
    get_array_elements,
    fields_of,
    json_shape,
    json_type,
    with_json_fields,
)
from tillhouse.session import materialize


def count_record_shapes(records: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the distinct record shapes per key, with their ``fields`` and record count (``copies``).

    Most records differ only in their values, so this leaves few shapes to process. Records that are
    not well-formed JSON objects share a single shape with null fields.
    """
    shape = when(col("fields").isNotNull(), json_shape("payload")).alias("payload")
    grouped = with_json_fields(records, "payload", exact_numbers=False).groupBy(
        *keys, shape
    )
    return with_json_fields(grouped.agg(count("*").alias("copies")), "payload")


def with_flattened_values(df: DataFrame) -> DataFrame:
    """Add ``values``: the path (``steps``), ``json_type`` and ``number``, if any, of every value at any depth.

    A step is an object key, or null for an array element. Each record is traversed breadth-first
    within its own row, so deeper nesting needs no extra scan or shuffle.
    """
    top_level_nodes = _member_nodes(col("fields"), array().cast("array<string>"))
    initial_state = struct(top_level_nodes.alias("level"), array().alias("found")).cast(
        "struct<level: array<struct<steps: array<string>, value: variant>>, "
        "found: array<struct<steps: array<string>, json_type: string, number: double, is_long: boolean>>>"
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    depths = sequence(lit(1), regexp_count("payload", lit(r"[\[{]")))
    return with_column_computed_once(
        df,
        "values",
        aggregate(depths, initial_state, _descend, lambda walk: walk.found),
    )


def key_path(steps: Column) -> Column:
    """Format path steps as a string, such as 'products[].price'."""
    segments = transform(
        steps, lambda step: coalesce(concat(lit("."), step), lit("[]"))
    )
    return substr(array_join(segments, ""), lit(2))


def profile_fields(records: DataFrame) -> DataFrame:
    """Count value occurrences and the records containing them per resource, key path and JSON type."""
    path_types = transform(
        "values",
        lambda value: struct(key_path(value.steps).alias("key_path"), value.json_type),
    )
    with_sorted_values = with_column_computed_once(
        with_flattened_values(count_record_shapes(records, "resource_type")),
        "values",
        sort_array(path_types),
    )
    flagged_values = transform(
        "values",
        lambda value, position: value.withField(
            "is_first", ~value.eqNullSafe(get("values", position - 1))
        ),
    )
    return (
        with_sorted_values.select("resource_type", "copies", inline(flagged_values))
        .groupBy("resource_type", "key_path", "json_type")
        .agg(
            F.sum("copies").alias("occurrences"),
            F.sum(when(col("is_first"), col("copies"))).alias("records"),
        )
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Return the top-level majority fields that appeared or disappeared since a resource's previous non-empty week.

    A majority field is a (key, type) pair present in more than half of a week's records.
    """
    week_keys = ["resource_type", "week_start"]
    field_types = transform(
        map_entries("fields"),
        lambda entry: struct(
            entry.key.alias("key_name"), json_type(entry.value).alias("json_type")
        ),
    )
    # The appended null element produces a null-key row that holds the week's total record count.
    counts = materialize(
        count_record_shapes(
            records, "resource_type", utc_week("fetched_at").alias("week_start")
        )
        .filter(col("fields").isNotNull())
        .select(*week_keys, "copies", inline(array_append(field_types, None)))
        .groupBy(*week_keys, "key_name", "json_type")
        .agg(F.sum("copies").alias("count"))
    )
    week_window = Window.partitionBy("resource_type").orderBy("week_start")
    weeks = counts.filter(col("key_name").isNull()).select(
        *week_keys,
        col("count").alias("records"),
        lag("week_start").over(week_window).alias("previous_week"),
        lead("week_start").over(week_window).alias("next_week"),
    )
    majority_fields = counts.join(weeks, week_keys).filter(
        col("key_name").isNotNull() & (col("count") * 2 > col("records"))
    )
    current_fields = majority_fields.filter(
        col("previous_week").isNotNull()
    ).withColumn("drift", lit("appeared"))
    previous_fields = majority_fields.withColumns(
        {"week_start": col("next_week"), "drift": lit("vanished")}
    )
    return (
        current_fields.unionByName(
            previous_fields.filter(col("week_start").isNotNull())
        )
        .groupBy(*week_keys, "key_name", "json_type")
        .agg(F.max("drift").alias("drift"), count("*").alias("sides"))
        .filter(col("sides") == 1)
        .drop("sides")
    )


def _make_node(parent_steps: Column, step: Column, value: Column) -> Column:
    return struct(array_append(parent_steps, step).alias("steps"), value.alias("value"))


def _member_nodes(fields: Column, steps: Column) -> Column:
    return transform(
        map_entries(fields), lambda entry: _make_node(steps, entry.key, entry.value)
    )


def _child_nodes(node: Column) -> Column:
    elements = transform(
        get_array_elements(node.value),
        lambda value: _make_node(node.steps, lit(None).cast("string"), value),
    )
    return coalesce(_member_nodes(fields_of(node.value), node.steps), elements, array())


def _describe_node(node: Column) -> Column:
    return struct(
        node.steps.alias("steps"),
        json_type(node.value).alias("json_type"),
        try_variant_get(node.value, "$", "double").alias("number"),
        as_long(node.value).isNotNull().alias("is_long"),
    )


def _descend(walk: Column, _depth: Column) -> Column:
    """Collect metadata for the current level's nodes and advance the traversal to their children."""
    visited = concat(walk.found, transform(walk.level, _describe_node))
    next_state = struct(
        flatten(transform(walk.level, _child_nodes)).alias("level"),
        visited.alias("found"),
    )
    return when(size(walk.level) == 0, walk).otherwise(next_state)
