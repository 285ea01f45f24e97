"""Strict JSON parsing into VARIANT values, with helpers for inspecting them.

Spark's built-in parser is too permissive for validation. It ignores text after the first value,
serializes ``50.0`` as ``50``, and parses very long integers as floats. ``with_json_fields``
handles these cases, and the other functions here operate on the values it produces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# A number that VARIANT would alter is encoded as a string: this sentinel followed by the original literal.
# Casts skip leading control characters, so the encoded string still casts to the correct number. A real
# string that starts with the sentinel is escaped by prepending a second one.
_SENTINEL = "\x01\x1f\x02\x1e\x03\x1d"
_ESCAPED_SENTINEL = "".join(rf"\\u{ord(character):04X}" for character in _SENTINEL)

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = f'"{_STRING_BODY_PATTERN}"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_SAFE_NUMBER_PATTERN = r"-?\d{1,18}+(?:\.(?=0*+[1-9])\d{1,18}+)?+(?![\d.eE])"
_TAGGED_TEXT_PATTERN = rf"(?i:{_ESCAPED_SENTINEL}){_STRING_BODY_PATTERN}"
_SAFE_TOKEN_PATTERN = rf'"(?!{_TAGGED_TEXT_PATTERN}"\s*+[^:]){_STRING_BODY_PATTERN}"|[^"\d-]++|{_SAFE_NUMBER_PATTERN}'
_NEXT_VALUE_TO_TAG_PATTERN = rf'\G((?:{_SAFE_TOKEN_PATTERN})*+)(?:({_NUMBER_PATTERN})(?=\s*+[,\]}}])|"({_TAGGED_TEXT_PATTERN})")'
_TAGGED_VALUE_PATTERN = rf'(?<!\\)(?:"{_ESCAPED_SENTINEL}({_NUMBER_PATTERN})"|("){_ESCAPED_SENTINEL}({_STRING_BODY_PATTERN}"))(?!:)'

_TYPE_BY_PREFIX = "map('BIG', 'integer', 'DEC', 'float', 'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object')"


def with_column_computed_once(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it."""
    return df.withColumn(col_name, explode(array(value)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often it is referenced."""
    return get(transform(array(value), func), 0)


def with_json_fields(
    df: DataFrame,
    json_col: str,
    value_type: str = "variant",
    exact_numbers: bool = True,
) -> DataFrame:
    """Parse ``json_col`` into a ``fields`` map column, which is null unless the input is a single valid JSON object.

    Duplicate keys keep the last value. Values that cannot be cast to ``value_type`` become null. Callers that
    only inspect the structure can skip a pass over the text with ``exact_numbers=False``.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    json_text = (
        regexp_replace(
            json_col, _NEXT_VALUE_TO_TAG_PATTERN, f'$1"{_ESCAPED_SENTINEL}$2$3"'
        )
        if exact_numbers
        else col(json_col)
    )
    # Detect trailing content: the hash is the second element of "[json,hash]" only if nothing follows the JSON value.
    checksum = xxhash64(json_col).cast("string")
    parsed_array = try_parse_json(
        concat(lit("["), json_text, lit(","), checksum, lit("]"))
    )
    checksum_matches = try_variant_get("fields", "$[1]", "string") == checksum
    parsed_fields = when(
        checksum_matches, try_variant_get("fields", "$[0]", f"map<string,{value_type}>")
    )
    return with_column_computed_once(
        with_column_computed_once(df, "fields", parsed_array), "fields", parsed_fields
    )


def parse_json_objects(
    df: DataFrame, json_col: str, exact_numbers: bool = True
) -> DataFrame:
    """Parse ``json_col`` into ``fields``, keeping only rows that contain a single valid JSON object."""
    return with_json_fields(df, json_col, exact_numbers=exact_numbers).filter(
        col("fields").isNotNull()
    )


def fields_of(value: Column) -> Column:
    """Return a JSON object as a map, or null for any other type."""
    return try_variant_get(value, "$", "map<string,variant>")


def get_array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def get_field(fields: Column | str, key: Column | str) -> Column:
    """Look up a value by case-sensitive key. A missing key returns SQL null; a JSON null does not."""
    return try_element_at(fields, lit(key))


def json_type(value: Column) -> Column:
    """Return the JSON type: object, array, string, boolean, null, integer (no decimal point or exponent) or float."""
    text = try_variant_get(value, "$", "string")
    is_string = ~text.startswith(_SENTINEL) | text.startswith(_SENTINEL * 2)
    return coalesce(
        try_element_at(
            expr(_TYPE_BY_PREFIX), substring(schema_of_variant(value), 1, 3)
        ),
        when(is_string, "string")
        .when(text.rlike("[.eE]"), "float")
        .when(text.isNotNull(), "integer"),
    )


def get_string_value(value: Column) -> Column:
    """Return the content of a value whose ``json_type`` is string, removing any sentinel escape."""
    text = try_variant_get(value, "$", "string")
    return when(
        text.startswith(_SENTINEL), substr(text, lit(len(_SENTINEL) + 1))
    ).otherwise(text)


def json_shape(json_col: Column | str) -> Column:
    """Normalize valid JSON text by replacing non-empty strings with "a" and non-zero digit sequences with 1.

    Keys are preserved, as are digit sequences that may not fit in 64 bits.
    """
    masked_json = regexp_replace(
        json_col,
        rf'\G((?:{_STRING_PATTERN}\s*+:|""|[^"]++)*+){_STRING_PATTERN}',
        '$1"a"',
    )
    skip_pattern = rf'{_STRING_PATTERN}|[^"\d]++|\d{{19,}}+|0++(?!\d)'
    return regexp_replace(
        masked_json, rf"\G(?<before>(?:{skip_pattern})*+)\d++", "${before}1"
    )


def to_json_text(value: Column) -> Column:
    """Serialize a value as single-line JSON, preserving each number's value and type (integer or float)."""
    return regexp_replace(to_json(value), _TAGGED_VALUE_PATTERN, "$1$2$3")
