"""Validation checks that a spec can apply to a JSON value.

A check is any function from a VARIANT column to a boolean column; null counts as a failure.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import is_variant_null, try_variant_get

from tillhouse.functions.json_typing import as_text
from tillhouse.functions.json_values import json_type

Check = Callable[[Column], Column]


def integer(value: Column) -> Column:
    """Accept numbers with no decimal point or exponent; true and false count as 1 and 0."""
    return json_type(value).isin("integer", "boolean")


def positive_integer(value: Column) -> Column:
    """Accept integers greater than 0."""
    return integer(value) & _is_positive(value)


def positive_float(value: Column) -> Column:
    """Accept positive numbers written with a decimal point or exponent: 50.0 passes and 50 fails."""
    return (json_type(value) == "float") & _is_positive(value)


def positive_number(value: Column) -> Column:
    """Accept integers and floats greater than 0."""
    return json_type(value).isin("integer", "float") & _is_positive(value)


def text(value: Column) -> Column:
    """Accept any string, including the empty string."""
    return json_type(value) == "string"


def not_empty(value: Column) -> Column:
    """Reject only the empty string; a JSON null passes."""
    return ~try_variant_get(value, "$", "string").eqNullSafe("")


def anything(value: Column) -> Column:
    """Accept any value as long as the key is present."""
    return value.isNotNull()


@dataclass(frozen=True)
class Optional:
    """Allows a key to be missing or null, and otherwise applies ``check``."""

    check: Check

    def __call__(self, value: Column) -> Column:
        return value.isNull() | is_variant_null(value) | self.check(value)


def matches(pattern: str) -> Check:
    """Build a check that accepts strings containing a match for the regex ``pattern``."""
    return lambda value: as_text(value).rlike(pattern)


def _is_positive(value: Column) -> Column:
    return try_variant_get(value, "$", "double") > 0


# Checks that a rule table can reference by name. Spec files support two additional checks.
CHECKS_BY_NAME = {
    check.__name__: check
    for check in (integer, positive_integer, positive_float, text, not_empty)
}
_SPEC_FILE_CHECKS = CHECKS_BY_NAME | {
    check.__name__: check for check in (positive_number, anything)
}


def resolve_check(name: str) -> Check:
    """Look up a check by its name in a spec file, such as 'text' or 'optional text'."""
    if (check := _SPEC_FILE_CHECKS.get(name.removeprefix("optional "))) is None:
        raise ValueError(
            f"there is no check {name!r}; choose from {', '.join(_SPEC_FILE_CHECKS)}"
        )
    return Optional(check) if name.startswith("optional ") else check
