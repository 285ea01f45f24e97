"""Test strict JSON parsing, casting and profiling. The malformed inputs are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.support import make_timestamp, create_df, make_raw_record, collect_rows
from tillhouse.functions.json_typing import as_text, misfits, cast_fields
from tillhouse.functions.json_values import (
    get_field,
    json_shape,
    to_json_text,
    json_type,
    with_json_fields,
)
from tillhouse.quality import profiles


def parsed(spark, texts):
    return with_json_fields(
        create_df(spark, "text string", [(text,) for text in texts]), "text"
    )


def test_parser_accepts_only_a_single_well_formed_object(spark):
    valid = ["{}", ' {"a": 1}\n', '{"a": "}{", "a": [50.0]}', '{"": null}']
    invalid = [
        None,
        "",
        "null",
        "5",
        '"{}"',
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
        "{} x",
        '{"a": 1',
        "{'a': 1}",
        "{a: 1}",
    ]
    invalid += [
        f'{{"a": {value}}}'
        for value in (
            "NaN",
            "Infinity",
            "01",
            "01.0",
            "1.",
            ".5",
            "+1",
            "1e",
            "1,",
            '"\t"',
        )
    ]
    assert collect_rows(
        parsed(spark, valid + invalid).dropna(subset="fields").select("text")
    ) == sorted(zip(valid))


def test_parsing_preserves_types_and_exact_values(spark):
    values_by_type = {
        "integer": [
            "50",
            "-7",
            "9223372036854775807",
            "9223372036854775808",
            "1" + "0" * 45,
        ],
        "float": [
            "50.0",
            "5E1",
            "0.0",
            "50.004",
            "1e400",
            "0.1234567890123456789012345",
            "0.0000001",
        ],
        "string": ['""', '"50.0"', r'"a\"1.0,"', r'"\\"', '"青 \\n"'],
        "boolean": ["true", "false"],
        "null": ["null"],
        "array": ["[]", "[1.0, 1, [2e0 ]]"],
        "object": ["{}", '{"1.0": 1.00}'],
    }
    expected = {
        f'{{"v": {value}}}': type_name
        for type_name, values in values_by_type.items()
        for value in values
    }
    value = get_field("fields", "v")

    def parse_exact(text):
        return json.loads(text, parse_float=lambda number: ("float", Decimal(number)))

    for text, type_name, serialized in collect_rows(
        parsed(spark, expected).select("text", json_type(value), to_json_text(value))
    ):
        assert (type_name, parse_exact(serialized)) == (
            expected[text],
            parse_exact(text)["v"],
        )


def test_strings_containing_number_sentinel_remain_strings(spark):
    sentinel = "\x01\x1f\x02\x1e\x03\x1d"
    strings = [
        sentinel,
        f"{sentinel}abc",
        f"{sentinel}50.0",
        f"{sentinel}{sentinel}7",
        f'a"{sentinel}7',
    ]
    records = [{"v": string, string: [string, 1.0]} for string in strings]
    value = get_field("fields", "v")
    result = parsed(
        spark, (json.dumps({**record, "all": record}) for record in records)
    )
    result = result.select(
        as_text(value), json_type(value), to_json_text(get_field("fields", "all"))
    )
    for string, type_name, serialized in collect_rows(result):
        assert (type_name, json.loads(serialized)) == (
            "string",
            records[strings.index(string)],
        )


def test_json_shape_preserves_keys_types_and_differences_relevant_to_validation(spark):
    numbers = "-20, 3.50, 4E7, 0, 0.00, 0.02, 9223372036854775808"
    df = create_df(
        spark,
        "text string",
        [(r'{"a1\":" : "b\": 2", "c": [%s, "", null], "d": {"": "e"}}' % numbers,)],
    )
    numbers = "-1, 1.1, 1E1, 0, 0.00, 0.1, 9223372036854775808"
    shapes = collect_rows(df.select(json_shape("text")))
    assert shapes == [
        (r'{"a1\":" : "a", "c": [%s, "", null], "d": {"": "a"}}' % numbers,)
    ]


def test_casting_reports_type_mismatches_without_coercion(spark):
    schema = StructType.fromDDL(
        "id bigint, name string, price decimal(38,9), tags array<struct<n: bigint>>"
    )
    high_precision_price = "12345678901234567890.123456789"
    expected = {
        '{"id": 1, "name": "", "price": 5E1, "tags": [{"n": 2}]}': (
            1,
            "",
            50,
            [{"n": 2}],
            [],
        ),
        '{"id": "1", "name": 5.0, "price": "5", "tags": {}}': (
            None,
            None,
            None,
            None,
            ["id", "name", "price", "tags"],
        ),
        '{"id": true, "price": 1e30}': (None, None, None, None, ["id", "price"]),
        '{"tags": [{"n": 1.0}]}': (None, None, None, [{"n": None}], ["tags.n"]),
        '{"id": 9223372036854775808, "Name": "x", "price": null}': (
            None,
            None,
            None,
            None,
            ["id"],
        ),
        f'{{"id": "x", "id": 3, "price": {high_precision_price}}}': (
            3,
            None,
            Decimal(high_precision_price),
            None,
            [],
        ),
    }
    fields = col("fields")
    result = parsed(spark, expected).select(
        "text", *cast_fields(fields, schema), misfits(fields, schema)
    )
    assert {row[0]: row[1:] for row in collect_rows(result)} == expected


def test_profile_counts_values_and_records_at_any_nesting_depth(landed):
    payloads = [
        '{"a": [[1, 2.0], [3]], "b": 1, "b": {"c": null}}',
        '{"a": [[4]]}',
        "[1]",
        None,
    ]
    nested_record = make_raw_record("deep", '{"k":' * 40 + "1" + "}" * 40)
    raw_df = landed.add(
        "raw_records",
        [nested_record, *(make_raw_record("x", payload) for payload in payloads)],
    )
    profile = collect_rows(profiles.profile_fields(raw_df))
    assert ("deep", ".".join("k" * 40), "integer", 1, 1) in profile
    assert [row[1:] for row in profile if row[0] == "x"] == [
        ("a", "array", 2, 2),
        ("a[]", "array", 3, 2),
        ("a[][]", "float", 1, 1),
        ("a[][]", "integer", 3, 2),
        ("b", "object", 1, 1),
        ("b.c", "null", 1, 1),
    ]


def test_schema_drift_skips_empty_weeks_and_requires_strict_majority(landed):
    weeks = {0: [{"a": 1}], 2: [{"a": "1", "b": 1}, {"a": "2"}], 3: [{}]}
    records = [
        make_raw_record("x", payload, fetched_at=make_timestamp(weeks=week))
        for week in weeks
        for payload in weeks[week]
    ]
    drift_df = profiles.detect_schema_drift(landed.add("raw_records", records))
    assert collect_rows(drift_df, "week_start", "key_name", "json_type", "drift") == [
        (make_timestamp(weeks=2).date(), "a", "integer", "vanished"),
        (make_timestamp(weeks=2).date(), "a", "string", "appeared"),
        (make_timestamp(weeks=3).date(), "a", "string", "vanished"),
    ]
