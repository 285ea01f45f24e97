"""Fuzz cart validation and loading against Python's JSON parser, using randomly generated and corrupted records."""

from __future__ import annotations

import json
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from tests.support import make_api_page, make_raw_record, collect_rows
from tillhouse.plans.jobs import carts_etl
from tillhouse.quality.jobs import validate_carts

EDGE_CASE_VALUES = [
    *"null true false 0 -0.0 -1 50 50.0 5E1 6.0e+1 600E-1 50.004 60.005 50.000000001 1e29 1e400".split(),
    *'9223372036854775808 123456789012.123456789 "" "60.5" "1.0," [] {} [1] [1.5] [[]] [null] [{}]'.split(),
]


def generate_random_cart(rng: random.Random) -> str:
    def fuzz_json_object(**fields):
        pairs = []
        for key, value in fields.items():
            edge_case = rng.choice(EDGE_CASE_VALUES)
            values = rng.choices(
                [[value], [edge_case], [edge_case, value], [f"[{value}]"], []],
                [90, 6, 2, 1, 1],
            )[0]
            pairs += [f'"{key}":{rng.choice(["", " "])}{literal}' for literal in values]
        return "{" + rng.choice([",", "\n, "]).join(pairs) + "}"

    prices = rng.choices(["60.5", "10.25", "70.0", "99.995"], k=rng.randrange(4))
    lines = [
        fuzz_json_object(
            id=rng.randrange(99), quantity=rng.randrange(1, 9), price=price
        )
        for price in prices
    ]
    return fuzz_json_object(
        id=rng.randrange(900), userId=rng.randrange(99), products=f"[{','.join(lines)}]"
    )


def parse(text: str) -> object:
    try:
        return json.loads(text, parse_float=Decimal)
    except ValueError:
        return None


def get_first_failed_rule(record: object) -> str | None:
    def get_values(parents, key):
        values = [
            parent.get(key) if isinstance(parent, dict) else None for parent in parents
        ]
        return [
            item
            for value in values
            for item in (value if isinstance(value, list) else [value])
        ]

    lines = get_values([record], "products")
    rule_results = {
        "$": [isinstance(record, dict)],
        "id": [isinstance(value, int) for value in get_values([record], "id")],
        "products": [isinstance(line, dict) for line in lines],
        "products.id": [isinstance(value, int) for value in get_values(lines, "id")],
        "products.quantity": [
            isinstance(value, int) and value > 0
            for value in get_values(lines, "quantity")
        ],
        "products.price": [
            isinstance(value, Decimal) and value > 0
            for value in get_values(lines, "price")
        ],
        "userId": [isinstance(value, int) for value in get_values([record], "userId")],
    }
    return next(
        (rule for rule, passed in rule_results.items() if not all(passed)), None
    )


def is_loadable(record: dict) -> bool:
    if get_first_failed_rule(record) or not isinstance(
        lines := record["products"], list
    ):
        return False
    integers = [
        record["id"],
        record["userId"],
        *(line[key] for line in lines for key in ("id", "quantity")),
    ]
    prices_in_range = all(
        isinstance(line["price"], Decimal) and line["price"] < 10**29 for line in lines
    )
    return prices_in_range and all(
        type(value) is int and value < 2**63 for value in integers
    )


def test_cart_validation_matches_python_reference(spark, landed):
    rng = random.Random(5)
    payloads = [generate_random_cart(rng) for _ in range(2_000)]
    for text in payloads[:500]:
        pos = rng.randrange(len(text) + 1)
        payloads += [
            text[:pos],
            text[:pos] + text[pos + 1 :],
            text[:pos] + rng.choice('",}]0.e-\\ ') + text[pos:],
        ]
    landed.add("raw_records", [make_raw_record("carts", text) for text in payloads])
    results = collect_rows(validate_carts(spark, landed.folder))
    assert [failed for _, _, failed in results] == [
        get_first_failed_rule(parse(text)) for text in payloads
    ]


def test_carts_etl_matches_python_reference(spark, landed):
    rng = random.Random(6)
    payloads = [generate_random_cart(rng) for _ in range(2_000)]
    bodies = {
        skip: '{"carts": [' + ",".join(payloads[skip : skip + 20]) + "]}"
        for skip in range(0, len(payloads) + 1, 20)
    }
    landed.add(
        "api_pages",
        [
            make_api_page("carts", skip, None, body=body)
            for skip, body in bodies.items()
        ],
    )

    lines = [
        (cart["id"], cart["userId"], line["id"], line["quantity"], line["price"])
        for cart in filter(is_loadable, map(parse, payloads))
        for line in cart["products"]
    ]
    totals = Counter()
    for cart_id, _, _, quantity, price in lines:
        totals[cart_id] += quantity * price if price > 50 else 0
    expected = [
        (*line, totals[line[0]].quantize(Decimal("0.01"), ROUND_HALF_UP))
        for line in lines
        if totals[line[0]]
    ]
    assert collect_rows(carts_etl(spark, landed.folder)) == sorted(expected)
