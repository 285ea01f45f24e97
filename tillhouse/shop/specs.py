"""Validation specs for each type of raw JSON shop record."""

from tillhouse.quality.checks import (
    integer,
    matches,
    not_empty,
    positive_float,
    positive_integer,
    text,
)

USER_SPEC = {
    "id": integer,
    "firstName": text,
    "lastName": text,
    "age": positive_integer,
    "gender": text,
    "address": {"address": text, "city": not_empty, "postalCode": text},
}
PRODUCT_SPEC = {
    "id": integer,
    "title": text,
    "category": text,
    "brand": text,
    "price": positive_float,
}
CART_SPEC = {
    "id": integer,
    "products": {"id": integer, "quantity": positive_integer, "price": positive_float},
    "userId": integer,
}
RECIPE_SPEC = {
    "id": integer,
    "name": text,
    "difficulty": text,
    "cuisine": text,
    "userId": integer,
}

# Specs for the resources loaded by the daily run.
DAILY_SPECS = {"users": USER_SPEC, "products": PRODUCT_SPEC, "carts": CART_SPEC}

# The street line must end in "Street" and the postal code must start with five digits.
# Opt-in, because it rejects every Road and Avenue address.
STRICT_ADDRESS_SPEC = {
    "address": {"address": matches(r"Street\z"), "postalCode": matches(r"\A[0-9]{5}")}
}
