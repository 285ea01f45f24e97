"""Specs and the jobs that apply them. All records are made up for the tests."""

from __future__ import annotations

import json

import pytest

from tests.support import make_raw_record, collect_rows
from tillhouse.functions.json_typing import as_long
from tillhouse.functions.json_values import with_json_fields
from tillhouse.plans.daily import CARTS
from tillhouse.quality import checks, jobs, validation
from tillhouse.quality.specs import rule_names, with_failed_rules
from tillhouse.shop.specs import DAILY_SPECS

ADDRESS = {"address": "4 Vero Street", "city": "Tarn", "postalCode": "01234"}
USER = {
    "id": 1,
    "firstName": "Ila",
    "lastName": "Vost",
    "age": 30,
    "gender": "female",
    "address": ADDRESS,
}
PRODUCT = {"id": 1, "title": "Pot", "category": "tea", "brand": "Joro", "price": 60.5}
LINE = {"id": 1, "quantity": 2, "price": 60.5}
CART = {"id": 1, "userId": 1, "products": [LINE]}

CASES = {
    "users": [
        (USER | {"extra": None}, []),
        (USER | {"id": [1, 2], "age": True, "gender": []}, []),
        (USER | {"id": 10**30}, []),
        (USER | {"id": [1, "a"]}, ["id"]),
        (USER | {"id": [[1]]}, ["id"]),
        (USER | {"id": None, "age": 0}, ["id", "age"]),
        (USER | {"age": False}, ["age"]),
        (USER | {"age": 30.0, "firstName": 5.0}, ["firstName", "age"]),
        (
            USER
            | {"address": {"address": "5 Elm Road", "city": None, "postalCode": "abc"}},
            [],
        ),
        (USER | {"address": ADDRESS | {"city": ""}}, ["address.city"]),
        (
            USER | {"address": [ADDRESS, {"postalCode": "1"}]},
            ["address.address", "address.city"],
        ),
        (USER | {"address": []}, []),
        (USER | {"address": 5}, ["address"]),
        (USER | {"address": None}, ["address"]),
        ([USER], ["$"]),
        (None, ["$"]),
    ],
    "products": [
        (PRODUCT | {"price": 50.0, "title": ""}, []),
        (json.dumps(PRODUCT).replace("60.5", "5E1"), []),
        (json.dumps(PRODUCT).replace("60.5", '"x", "price": 1.5'), []),
        (json.dumps(PRODUCT).replace("60.5", '1.5, "price": "x"'), ["price"]),
        (json.dumps(PRODUCT).replace("brand", "Brand"), ["brand"]),
        *[
            (PRODUCT | {"price": price}, ["price"])
            for price in (50, 10**25, 0.0, -1.5, True, "60.5", None, {})
        ],
    ],
    "carts": [
        (CART | {"products": []}, []),
        (CART | {"products": LINE}, []),
        (CART | {"products": [LINE, None]}, ["products"]),
        (CART | {"products": [[LINE]]}, ["products"]),
        (
            CART | {"products": [LINE | {"price": 5}, LINE | {"quantity": 0}]},
            ["products.quantity", "products.price"],
        ),
        ({"id": 1, "user_id": 1}, ["products", "userId"]),
    ],
}


@pytest.mark.parametrize("resource", CASES)
def test_a_record_fails_exactly_the_rules_it_breaks(landed, resource):
    records = landed.add(
        "raw_records",
        [make_raw_record(resource, payload) for payload, _ in CASES[resource]],
    )
    judged = collect_rows(
        with_failed_rules(records, {resource: DAILY_SPECS[resource]}),
        "record_no",
        "failed_rules",
    )
    assert [failed for _, failed in judged] == [failed for _, failed in CASES[resource]]


def test_any_column_function_can_be_a_check(landed):
    spec = {"n": [checks.positive_integer, lambda value: as_long(value) % 2 == 0]}
    records = landed.add(
        "raw_records", [make_raw_record("x", {"n": n}) for n in (2, [4, 6], 3, -2, "2")]
    )
    judged = collect_rows(
        with_failed_rules(records, {"x": spec}), "record_no", "failed_rules"
    )
    assert [failed for _, failed in judged] == [[], [], ["n"], ["n"], ["n"]]


def test_a_spec_entry_that_is_no_check_is_refused():
    with pytest.raises(ValueError, match="city"):
        rule_names({"address": {"city": "text"}})


def test_a_load_quarantines_what_passes_the_spec_but_fits_no_column(landed):
    cases = [
        ('{"id": "x", ' + json.dumps(CART)[1:], None),
        (CART | {"id": True, "userId": [1]}, "unloadable: id, userId"),
        (CART | {"products": LINE}, "unloadable: products"),
        (
            CART | {"products": [LINE | {"quantity": 2**63}]},
            "unloadable: products.quantity",
        ),
        (CART | {"id": "1"}, "invalid: id"),
    ]
    records = landed.add(
        "raw_records", [make_raw_record("carts", payload) for payload, _ in cases]
    )
    screened = CARTS.screen(with_json_fields(records, "payload"))
    assert [reason for _, reason in collect_rows(screened, "record_no", "reason")] == [
        reason for _, reason in cases
    ]
    assert collect_rows(validation.valid_records(screened)) == [(1, 1, [LINE])]


def test_valid_and_rejected_records_are_stored_apart_and_unchanged(
    spark, landed, warehouse
):
    good = json.dumps(PRODUCT, indent=2)
    landed.add(
        "raw_records",
        [
            make_raw_record("products", good),
            make_raw_record("products", "{"),
            make_raw_record("users", USER),
        ],
    )
    for _ in range(2):
        jobs.validate_products(spark, landed.folder, warehouse)
    stored = spark.read.parquet(warehouse.path("checked_records/products"))
    assert collect_rows(stored, "outcome", "payload", "failed_rules") == [
        ("quarantined", "{", ["$"]),
        ("valid", good, []),
    ]


def test_strict_addresses_allow_nothing_after_street_or_before_the_code(spark, landed):
    forms = [
        ("1 Street", "01234-x"),
        ("1 Street\n", " 01234"),
        ("1 street", "٠١٢٣٤"),
        (["1 Street"], "01234"),
    ]
    landed.add(
        "raw_records",
        [
            make_raw_record("users", {"address": {"address": a, "postalCode": p}})
            for a, p in forms
        ],
    )
    verdicts = collect_rows(jobs.validate_addresses_strict(spark, landed.folder))
    assert [row[1:] for row in verdicts] == [
        (True, True, True),
        (False, False, False),
        (False, False, False),
    ]


def test_one_bad_record_holds_back_its_whole_batch(spark, landed, warehouse):
    deliveries = [
        (1, "users", USER),
        (1, "users", None),
        (1, "carts", CART),
        (2, "users", USER),
        (2, "recipes", None),
    ]
    landed.add(
        "raw_records",
        [
            make_raw_record(kind, payload, batch_id=batch)
            for batch, kind, payload in deliveries
        ],
    )
    jobs.validate_whole_batches(spark, landed.folder, warehouse)
    stored = spark.read.parquet(warehouse.path("checked_records/batches"))
    assert collect_rows(stored, "batch_id", "resource_type", "outcome") == [
        (1, "carts", "valid"),
        (1, "users", "quarantined"),
        (1, "users", "quarantined"),
        (2, "users", "valid"),
    ]


def test_specs_come_from_the_rule_table_alone(spark, landed, warehouse):
    rules = [
        ("deep", "x", "a.b.c", "integer"),
        ("deep", "x", "a.b.c", "positive_integer"),
        ("deep", "absent", "a", "text"),
        ("odd", "x", "a", "barcode"),
    ]
    columns = ("rule_id", "spec_name", "resource_type", "key_path", "check_name")
    landed.add(
        "spec_rules",
        [dict(zip(columns, (number, *rule))) for number, rule in enumerate(rules)],
    )
    payloads = [{"a": [{"b": {"c": 1}}]}, {"a": {"b": {"c": 0}}}, {"a.b.c": 1}]
    landed.add("raw_records", [make_raw_record("x", payload) for payload in payloads])
    assert collect_rows(
        jobs.validate_by_spec_table(spark, landed.folder, warehouse)
    ) == [
        ("deep", "absent", True, 0, 0),
        ("deep", "x", True, 1, 2),
        ("odd", "x", False, None, None),
    ]
    assert collect_rows(
        spark.read.parquet(warehouse.path("unsupported_rules")), "check_name"
    ) == [("barcode",)]


def test_a_rule_table_of_any_size_judges_like_the_same_specs_in_code(spark, landed):
    def rules_of(spec, prefix=""):
        for key, demand in spec.items():
            yield from (
                rules_of(demand, f"{key}.")
                if isinstance(demand, dict)
                else [(prefix + key, demand.__name__)]
            )

    names = [f"{number:03}" for number in range(600)]
    rules = [
        {
            "spec_name": name,
            "resource_type": resource,
            "key_path": path,
            "check_name": check,
        }
        for name in names
        for resource, spec in DAILY_SPECS.items()
        for path, check in rules_of(spec)
    ]
    landed.add("spec_rules", rules)
    landed.add(
        "raw_records",
        [
            make_raw_record(resource, payload)
            for resource in CASES
            for payload, _ in CASES[resource]
        ],
    )
    verdicts = {
        resource: [not failed for _, failed in CASES[resource]]
        for resource in sorted(CASES)
    }
    assert collect_rows(jobs.validate_by_spec_table(spark, landed.folder)) == [
        (name, resource, True, valid.count(True), valid.count(False))
        for name in names
        for resource, valid in verdicts.items()
    ]
