"""Declarative validation specs for JSON records, evaluated as a single column expression.

A spec maps each required key to a check, a nested spec, or a list of those::

    {"id": checks.integer, "address": {"city": [checks.text, checks.not_empty]}}

Each key defines one rule, named by its dotted path. Keys are case-sensitive and extra keys are
ignored. An array passes if all its elements do, so ``[]`` passes; nested arrays are not flattened.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    lit,
    size,
    transform,
    when,
)

from tillhouse.functions.json_values import (
    with_column_computed_once,
    get_array_elements,
    get_field,
    fields_of,
    with_json_fields,
)
from tillhouse.quality.checks import Check, Optional, resolve_check

Spec = Mapping[str, "Check | Spec | Sequence[Check | Spec]"]

# Implicit rule in every spec: the record must be a single well-formed JSON object.
WELL_FORMED_RULE = "$"


def spec_from_names(config: Mapping[str, object]) -> Spec:
    """Build a spec from a config that references checks by name, such as 'positive_integer'."""

    def resolve_entry(entry: object) -> object:
        if isinstance(entry, Mapping):
            return spec_from_names(entry)
        return (
            [resolve_entry(item) for item in entry]
            if isinstance(entry, list)
            else resolve_check(str(entry))
        )

    return {key: resolve_entry(entry) for key, entry in config.items()}


def merge_specs(spec: Spec, overrides: Spec) -> Spec:
    """Return ``spec`` deep-merged with ``overrides``, whose rules take precedence."""
    nested_keys = [
        key
        for key in overrides
        if isinstance(spec.get(key), Mapping) and isinstance(overrides[key], Mapping)
    ]
    return {
        **spec,
        **overrides,
        **{key: merge_specs(spec[key], overrides[key]) for key in nested_keys},
    }


def values_at(fields: Column, keys: Column) -> Column:
    """Return the values to validate at the path given by the ``keys`` array. A missing key or object yields a null element."""

    def get_values(parent: Column, key: Column) -> Column:
        return coalesce(
            get_array_elements(get_field(parent, key)), array(get_field(parent, key))
        )

    def descend(values: Column, key: Column) -> Column:
        return flatten(
            transform(values, lambda value: get_values(fields_of(value), key))
        )

    return aggregate(F.slice(keys, 2, size(keys)), get_values(fields, keys[0]), descend)


def rule_names(spec: Spec) -> list[str]:
    """Return the spec's rule names in order, starting with ``WELL_FORMED_RULE``."""
    return list(dict.fromkeys([WELL_FORMED_RULE, *_iter_rule_paths(spec, "")]))


def failed_rules(fields: Column, spec: Spec) -> Column:
    """Return the names of all rules that a parsed record fails, in spec order."""
    failures = _validate_object(fields, spec, name=WELL_FORMED_RULE, prefix="")
    return array_intersect(lit(rule_names(spec)), failures)


def with_failed_rules(records: DataFrame, specs: Mapping[str, Spec]) -> DataFrame:
    """Filter to records whose ``resource_type`` has a spec, validate their ``payload`` and add ``failed_rules``."""
    resource = col("resource_type")
    parsed = with_json_fields(records.filter(resource.isin(*specs)), "payload")
    failure_exprs = [
        when(resource == name, failed_rules(col("fields"), spec))
        for name, spec in specs.items()
    ]
    return with_column_computed_once(
        parsed, "failed_rules", coalesce(*failure_exprs)
    ).drop("fields")


def _normalize_spec(spec: Spec) -> list[tuple[str, Check | Spec]]:
    """Flatten a spec into (key, constraint) pairs. Raise ValueError if a constraint is neither a check nor a spec."""
    pairs = [
        (key, constraint)
        for key, entry in spec.items()
        for constraint in (entry if isinstance(entry, (list, tuple)) else [entry])
    ]
    if invalid_keys := [
        key
        for key, constraint in pairs
        if not (callable(constraint) or isinstance(constraint, Mapping))
    ]:
        raise ValueError(
            f"neither a check nor a nested spec is given for: {', '.join(invalid_keys)}"
        )
    return pairs


def _iter_rule_paths(spec: Spec, prefix: str) -> Iterable[str]:
    for key, constraint in _normalize_spec(spec):
        yield prefix + key
        if isinstance(constraint, Mapping):
            yield from _iter_rule_paths(constraint, f"{prefix}{key}.")


def _validate_object(fields: Column, spec: Spec, name: str, prefix: str) -> Column:
    """Return failed rule names, possibly with nulls and duplicates. A non-object fails only rule ``name``."""
    check_failures, nested_failures = [], []
    for key, constraint in _normalize_spec(spec):
        value = get_field(fields, key)
        values = coalesce(get_array_elements(value), array(value))
        if callable(constraint):
            check_failures.append(_apply_check(values, constraint, prefix + key))
        else:
            nested_failures.append(
                _validate_objects(
                    transform(values, fields_of), constraint, prefix + key
                )
            )
    return when(fields.isNull(), array(lit(name))).otherwise(
        concat(array(*check_failures), *nested_failures)
    )


def _apply_check(values: Column, check: Check, name: str) -> Column:
    def passes_check(value: Column) -> Column:
        return (
            check(value)
            if isinstance(check, Optional)
            else value.isNotNull() & check(value)
        )

    return when(forall(values, passes_check), None).otherwise(name)


def _validate_objects(objects: Column, spec: Spec, name: str) -> Column:
    return flatten(
        transform(
            objects, lambda fields: _validate_object(fields, spec, name, f"{name}.")
        )
    )
