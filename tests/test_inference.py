"""Test inferred schemas and tables against a pure Python reference. The edge-case records are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from tests.support import make_raw_record, collect_rows, run_reference_query
from tillhouse.quality import inference, jobs
from tillhouse.quality.inferred_tables import MISFITS_TABLE, table_name

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}

EDGE_CASE_RECORDS = [
    {
        "id": 1,
        "price": 60,
        "Price": "dear",
        "big": 1,
        "tie": "a",
        "none": None,
        "lists": [[1, None], [], 2],
        "": {},
    },
    {
        "id": 2,
        "price": 60.5,
        "big": 2**63,
        "tie": [True],
        "a b,c": {"x": 1},
        "empty": [],
        "_record_no": 0,
    },
    {"id": {"inside": 1}, "price": 60, "a.b": 1, "a": {"b": 2}, "lists": [[3]]},
    {},
]


def compute_expected_path_stats(records):
    """Return each key path with its inferred type, stored value count, type mismatch count and numeric sum."""
    pending = defaultdict(list, {"": records})
    stats = []
    while pending:
        values = pending.pop(path := min(pending))
        value_types = [
            JSON_TYPE_NAMES[type(value)] for value in values if value is not None
        ]
        path_type = (
            max(
                ("object", "array", "string", "number", "boolean"),
                key=value_types.count,
            )
            if value_types
            else "string"
        )
        matching_values = [
            value for value in values if JSON_TYPE_NAMES.get(type(value)) == path_type
        ]
        for value in matching_values if path_type in ("object", "array") else []:
            for key, child in (
                value.items() if path_type == "object" else enumerate(value)
            ):
                pending[
                    f"{path}.{key}" if path_type == "object" else f"{path}[]"
                ].append(child)
        total = pytest.approx(sum(matching_values)) if path_type == "number" else None
        if path_type == "number":
            path_type = (
                "integer"
                if all(
                    type(n) is int and -(2**63) <= n < 2**63 for n in matching_values
                )
                else "float"
            )
        stats += (
            [
                (
                    path[1:],
                    path_type,
                    len(matching_values),
                    len(value_types) - len(matching_values),
                    total,
                )
            ]
            if path
            else []
        )
    return sorted(stats)


def test_inference_uses_majority_type_and_keeps_all_keys(spark, landed):
    typical = {"id": 1, "price": 2.5, "lines": [{"n": 1}]}
    mismatched = {"id": "x", "price": 3, "Price": True, "a.b": 0, "lines": 5}
    raw_df = landed.add(
        "raw_records",
        [
            make_raw_record("x", payload)
            for payload in (typical, typical, mismatched, "{")
        ],
    )
    typed_df = inference.read_with_schema(
        raw_df, inference.build_schemas(inference.infer_path_types(raw_df))["x"]
    )
    assert collect_rows(typed_df.select("record.id", "record.lines.n")) == [
        (1, [1]),
        (1, [1]),
        (None, None),
    ]

    schema = "struct<Price:boolean,a.b:bigint,id:bigint,lines:array<struct<n:bigint>>,price:double>"
    result = collect_rows(
        jobs.infer_resource_schema(spark, landed.folder),
        "misfits",
        "inferred_schema",
        "record",
    )
    assert [
        (mismatches, inferred, json.loads(record))
        for mismatches, inferred, record in result
    ] == [
        ("", schema, typical),
        ("", schema, typical),
        ("id,lines", schema, {"Price": True, "a.b": 0, "price": 3}),
    ]


def test_single_float_widens_field_type(spark, landed):
    landed.add(
        "raw_records",
        [make_raw_record("x", {"price": price}) for price in [60] * 99 + [60.5]],
    )
    result = (
        jobs.infer_resource_schema(spark, landed.folder)
        .select("record", "misfits")
        .distinct()
    )
    assert collect_rows(result) == [('{"price":60.0}', ""), ('{"price":60.5}', "")]


def test_inferred_schemas_parse_sample_without_silent_data_loss(
    spark, small_sample_dir
):
    def parse_without_nulls(text):
        return json.loads(
            text,
            object_hook=lambda obj: {k: v for k, v in obj.items() if v is not None},
        )

    originals = dict(
        collect_rows(
            run_reference_query(small_sample_dir, "json_records"), "record_no", "parsed"
        )
    )
    result = collect_rows(
        jobs.infer_resource_schema(spark, small_sample_dir),
        "record_no",
        "record",
        "misfits",
    )
    conforming = {
        record_no: parse_without_nulls(record)
        for record_no, record, mismatches in result
        if not mismatches
    }
    assert len(result) == len(originals) and len(conforming) > 0.9 * len(result)
    assert conforming == {
        record_no: parse_without_nulls(originals[record_no]) for record_no in conforming
    }


def test_edge_case_records_load_with_sql_safe_column_names(spark, landed, warehouse):
    landed.add(
        "raw_records",
        [
            make_raw_record("X y", {}),
            *(make_raw_record("x_y", record) for record in [*EDGE_CASE_RECORDS, "[1]"]),
        ],
    )
    report_df = jobs.inferred_typed_load(spark, landed.folder, warehouse)
    assert collect_rows(report_df) == [
        ("x_y", *row) for row in compute_expected_path_stats(EDGE_CASE_RECORDS)
    ]
    stored_df = spark.sql(
        f"SELECT id, price, Price_2, lists[0][0] FROM {warehouse.namespace}.inferred_x_y_table"
    )
    assert collect_rows(stored_df) == [
        (1, 60, "dear", 1),
        (2, 60.5, None, None),
        (None, 60, None, 3),
        (None,) * 4,
    ]
    assert warehouse.table(table_name("X y")).count() == 1
    assert collect_rows(warehouse.table(MISFITS_TABLE), "payload") == [
        (json.dumps(EDGE_CASE_RECORDS[n]),) for n in (0, 2)
    ]


def test_objects_with_dynamic_keys_become_maps_and_are_reported_per_key(
    spark, landed, warehouse
):
    records = [
        {"id": n, "stock": {"total": n, f"depot{n}": {"left": [n, 0.5, "x"]}}}
        for n in range(1_200)
    ]
    landed.add("raw_records", [make_raw_record("x", record) for record in records])
    report_df = jobs.inferred_typed_load(spark, landed.folder, warehouse)
    assert collect_rows(report_df) == [
        ("x", *row) for row in compute_expected_path_stats(records)
    ]
    stored_df = warehouse.table("inferred_x_table").filter("id = 7").select("stock.*")
    assert collect_rows(
        stored_df.selectExpr("total", "string(_other_keys.depot7)")
    ) == [(7, '{"left":[7,0.5,"x"]}')]


def test_inferred_table_stats_match_sample_records(spark, sample_dir):
    by_resource = defaultdict(list)
    for resource, text in collect_rows(
        run_reference_query(sample_dir, "json_records"), "resource_type", "parsed"
    ):
        by_resource[resource].append(json.loads(text))
    expected = [
        (resource, *row)
        for resource, records in by_resource.items()
        for row in compute_expected_path_stats(records)
    ]
    assert collect_rows(jobs.inferred_typed_load(spark, sample_dir)) == expected
