"""From parsed JSON to declared column types, without the coercions that a cast would allow."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    exists,
    flatten,
    is_variant_null,
    lit,
    map_filter,
    parse_json,
    struct,
    transform,
    transform_values,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from tillhouse.functions.json_values import (
    get_array_elements,
    get_field,
    fields_of,
    to_json_text,
    json_type,
    get_string_value,
    bind_once,
)

# As a field of a schema, this takes the keys of an object that have no field of their own.
OTHER_KEYS_FIELD = StructField("_other_keys", MapType(StringType(), VariantType()))

# The JSON types that may fill a column of each scalar type.
_ACCEPTED_JSON_TYPES = {
    StringType: ["string"],
    BooleanType: ["boolean"],
    IntegerType: ["integer"],
    LongType: ["integer"],
    DoubleType: ["integer", "float"],
    DecimalType: ["integer", "float"],
    DateType: ["string"],
    TimestampType: ["string"],
}


def typed(value: Column, data_type: DataType) -> Column:
    """The value as ``data_type``. Each part that is missing, of another type or too large is null."""
    if isinstance(data_type, StructType):
        return bind_once(
            fields_of(value),
            lambda fields: when(fields.isNotNull(), cast_to_struct(fields, data_type)),
        )
    if isinstance(data_type, ArrayType):
        return transform(
            get_array_elements(value),
            lambda element: typed(element, data_type.elementType),
        )
    if isinstance(data_type, MapType):
        return _cast_map_values(fields_of(value), data_type)
    if isinstance(data_type, VariantType):
        return parse_json(to_json_text(value))
    if type(data_type) not in _ACCEPTED_JSON_TYPES:
        raise ValueError(f"JSON values cannot be read as {data_type.simpleString()}")
    accepted = json_type(value).isin(_ACCEPTED_JSON_TYPES[type(data_type)])
    is_text = isinstance(data_type, StringType)
    return when(
        accepted,
        (
            get_string_value(value)
            if is_text
            else try_variant_get(value, "$", data_type.simpleString())
        ),
    )


def cast_fields(fields: Column, schema: StructType) -> list[Column]:
    """One typed column per field of ``schema``."""
    named = [column.name for column in schema if column != OTHER_KEYS_FIELD]

    def value_of(column: StructField) -> Column:
        if column == OTHER_KEYS_FIELD:
            return _cast_map_values(
                map_filter(fields, lambda key, _: ~key.isin(named)), column.dataType
            )
        return typed(get_field(fields, column.name), column.dataType)

    return [value_of(column).alias(column.name) for column in schema]


def cast_to_struct(fields: Column, schema: StructType) -> Column:
    """The ``typed_fields`` as one struct."""
    return struct(*cast_fields(fields, schema))


def as_text(value: Column) -> Column:
    """A JSON string's content; null for any other type."""
    return typed(value, StringType())


def as_long(value: Column) -> Column:
    """A JSON integer that fits 64 bits; null for anything else."""
    return typed(value, LongType())


def has_nulls(value: Column, data_type: DataType) -> Column:
    """Whether a typed value or any part of it is null."""
    if isinstance(data_type, StructType):
        return reduce(
            or_,
            [has_nulls(value[part.name], part.dataType) for part in data_type],
            value.isNull(),
        )
    if isinstance(data_type, ArrayType):
        return value.isNull() | exists(
            value, lambda element: has_nulls(element, data_type.elementType)
        )
    return value.isNull()


def misfits(fields: Column, schema: StructType, prefix: str = "") -> Column:
    """The dotted paths at which ``typed_fields`` would lose a value. Nulls and missing keys fit."""
    named = [column for column in schema if column != OTHER_KEYS_FIELD]
    found = [
        _find_type_mismatches(
            get_field(fields, column.name), column.dataType, prefix + column.name
        )
        for column in named
    ]
    return array_distinct(concat(array().cast("array<string>"), *found))


def _cast_map_values(fields: Column, data_type: MapType) -> Column:
    return transform_values(fields, lambda _, value: typed(value, data_type.valueType))


def _find_type_mismatches(value: Column, data_type: DataType, path: str) -> Column:
    if isinstance(data_type, StructType):
        converted = fields_of(value)
        inside = bind_once(
            converted, lambda fields: misfits(fields, data_type, f"{path}.")
        )
    elif isinstance(data_type, ArrayType):
        converted = get_array_elements(value)
        inside = flatten(
            transform(
                converted,
                lambda element: _find_type_mismatches(
                    element, data_type.elementType, path
                ),
            )
        )
    else:
        converted = typed(value, data_type)
        inside = array()
    absent = value.isNull() | is_variant_null(value)
    return (
        when(converted.isNotNull(), inside)
        .when(absent, array())
        .otherwise(array(lit(path)))
    )
