"""All-or-nothing loading of CSV files stored as values of a string column.

Each file is validated within its own row, so any number of files can be loaded without a shuffle. The
dialect matches ``csv_files``; records end in LF or CRLF, and blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    get,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DecimalType, LongType, StructType

from tillhouse.functions.json_values import with_column_computed_once

_QUOTED = r'"(?:[^"]++|"")*+"'
# Split records leniently so that any header is accepted, then validate the data records strictly.
_ANY_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_ANY_FIELD}(?:,{_ANY_FIELD})*+)"
_NEXT_FIELD = rf'\G({_QUOTED}|[^,"]*+),'

_NUMBER_PATTERNS = {
    LongType: r"\A[+-]?\d+\z",
    DecimalType: r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
}


def parse_uploads(uploads: DataFrame, text_col: str, schema: StructType) -> DataFrame:
    """Return one typed row per data record of each valid file, and one row with a ``reason`` per invalid file.

    The first record of each file is skipped as its header. Other columns of ``uploads`` are preserved.
    """
    records = regexp_extract_all(text_col, lit(_NEXT_RECORD))
    split_records = transform(
        F.filter(records, lambda _, index: index > 0), _split_fields
    )
    parsed = with_column_computed_once(
        uploads,
        "_records",
        transform(
            split_records, lambda fields, i: _parse_record(fields, i + 1, schema)
        ),
    )
    validated = with_column_computed_once(
        parsed, "reason", get(array_compact("_records.fault"), 0)
    )
    passthrough_cols = [column for column in uploads.columns if column != text_col]
    return validated.filter(size("_records") > 0).select(
        *passthrough_cols,
        "reason",
        inline_outer(when(col("reason").isNull(), col("_records.typed"))),
    )


def _split_fields(record: Column) -> Column:
    """Split a record into raw fields, or return null if its quoting is malformed."""
    terminated = concat(record, lit(","))
    return when(
        regexp_replace(terminated, _NEXT_FIELD, "") == "",
        regexp_extract_all(terminated, lit(_NEXT_FIELD)),
    )


def _parse_record(raw_fields: Column, record_no: Column, schema: StructType) -> Column:
    """Return a struct of the record's cast values (``typed``) and its first error (``fault``), if any."""
    error = when(raw_fields.isNull(), "broken quoting").when(
        size(raw_fields) != len(schema), f"not {len(schema)} fields"
    )
    values = []
    for index, field in enumerate(schema):
        raw_value = _unquote_field(get(raw_fields, index))
        value = raw_value.try_cast(field.dataType)
        if pattern := _NUMBER_PATTERNS.get(type(field.dataType)):
            value = when(raw_value.rlike(pattern), value)
        cast_failed = raw_value.isNotNull() & value.isNull()
        error = error.when(
            cast_failed, f"{field.name} is no {field.dataType.simpleString()}"
        )
        values.append(value.alias(field.name))
    error_message = concat(lit("record "), record_no.cast("string"), lit(": "), error)
    return struct(struct(*values).alias("typed"), error_message.alias("fault"))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)
