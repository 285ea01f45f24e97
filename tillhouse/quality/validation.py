"""Spec-based record validation, batch validation and failure counts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    every,
    explode,
    forall,
    lit,
    map_from_arrays,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.json_typing import has_nulls, misfits, cast_to_struct
from tillhouse.functions.json_values import with_column_computed_once, bind_once
from tillhouse.operators.joins import join_in_tiles, lookup
from tillhouse.quality import checks
from tillhouse.quality.profiles import count_record_shapes
from tillhouse.quality.specs import (
    Spec,
    failed_rules,
    rule_names,
    values_at,
    with_failed_rules,
)
from tillhouse.session import materialize

# Values of ``outcome``. Partitioning a write by it splits valid from quarantined records in a single pass.
VALID, QUARANTINED = "valid", "quarantined"

# The outcome of a record that was quarantined and has since passed a relaxed spec.
RELEASED = "released"

BATCH_KEYS = ["batch_id", "resource_type"]
SPEC_KEYS = ["spec_name", "resource_type"]

SPECS_PER_TASK = 50

# Predicates a typed record must satisfy to be loaded, keyed by the name reported on failure.
Limits = Mapping[str, Callable[[Column], Column]]


def outcome(is_valid: Column) -> Column:
    """Map a record's validity flag to its ``outcome``."""
    return when(is_valid, VALID).otherwise(QUARANTINED)


class RecordValidator:
    """Validates records against ``spec``, ``schema`` and ``limits`` before loading.

    A spec alone is not enough for a load: it accepts a list of ids or ``true`` as an integer.
    """

    def __init__(
        self, spec: Spec, schema: StructType, limits: Limits | None = None
    ) -> None:
        fields, record = col("fields"), col("record")
        self._record = cast_to_struct(fields, schema)
        self._reason = coalesce(
            _format_reason("invalid", failed_rules(fields, spec)),
            when(
                has_nulls(record, schema),
                _format_reason("unloadable", misfits(fields, schema)),
            ),
            *[
                when(~is_within_limit(record), f"unloadable: {name}")
                for name, is_within_limit in (limits or {}).items()
            ],
        )

    def __call__(self, parsed: DataFrame) -> DataFrame:
        """Replace ``fields`` with the typed ``record``, its rejection ``reason`` (if any) and its ``outcome``."""
        validated = with_column_computed_once(
            with_column_computed_once(parsed, "record", self._record),
            "reason",
            self._reason,
        )
        return validated.drop("fields").withColumn(
            "outcome", outcome(col("reason").isNull())
        )


def valid_records(validated: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` and the typed fields of all non-quarantined records."""
    return validated.filter(col("outcome") != QUARANTINED).select(
        *passthrough_columns, "record.*"
    )


def validate_batches(records: DataFrame, specs: Mapping[str, Spec]) -> DataFrame:
    """Return each batch's total and invalid record counts, first invalid record and ``accepted`` flag."""
    invalid_record_no = when(size("failed_rules") > 0, col("record_no"))
    return (
        with_failed_rules(records, specs)
        .groupBy(*BATCH_KEYS)
        .agg(
            count("*").alias("records"),
            count(invalid_record_no).alias("invalid_records"),
            F.min(invalid_record_no).alias("first_invalid"),
        )
        .withColumn("accepted", col("invalid_records") == 0)
    )


def with_batch_outcome(records: DataFrame, batch_results: DataFrame) -> DataFrame:
    """Return the records of the validated batches, each with its batch-level ``outcome``."""
    return lookup(
        records,
        batch_results.select(*BATCH_KEYS, outcome(col("accepted")).alias("outcome")),
        BATCH_KEYS,
    )


def count_rule_failures(records: DataFrame, specs: Mapping[str, Spec]) -> DataFrame:
    """For each rule of each spec, count the records that fail it and those that fail only that rule."""
    failures = with_failed_rules(records, specs).select(
        "resource_type",
        explode("failed_rules").alias("rule_key"),
        size("failed_rules").alias("rules_failed"),
    )
    rules_by_resource = map_from_arrays(
        lit(list(specs)), lit([rule_names(spec) for spec in specs.values()])
    )
    all_rules = (
        records.sparkSession.range(1)
        .select(explode(rules_by_resource))
        .select("key", explode("value"), lit(0))
    )
    return (
        failures.union(all_rules)
        .groupBy("resource_type", "rule_key")
        .agg(
            count_if(col("rules_failed") > 0).alias("failures"),
            count_if(col("rules_failed") == 1).alias("sole_failures"),
        )
    )


def count_by_configured_specs(records: DataFrame, spec_rules: DataFrame) -> DataFrame:
    """Count valid and invalid records for each spec in a rule table.

    Rules are evaluated as data, so the query plan does not grow with their number. Every supported check gives
    the same result for records of the same shape, so each spec is joined only to its resource's distinct shapes.
    """
    rule = struct(split("key_path", r"\.").alias("keys"), "check_name")
    supported = every(col("check_name").isin(*checks.CHECKS_BY_NAME)).alias("supported")
    specs = materialize(
        spec_rules.groupBy(*SPEC_KEYS).agg(supported, collect_set(rule).alias("rules"))
    )

    def passes_rule(rule: Column) -> Column:
        def passes_check(value: Column) -> Column:
            check_results = [
                when(rule.check_name == name, check(value))
                for name, check in checks.CHECKS_BY_NAME.items()
            ]
            return value.isNotNull() & coalesce(*check_results, lit(False))

        return forall(values_at(col("fields"), rule["keys"]), passes_check)

    record_count = col("copies")
    valid_count = col("valid_copies")
    shape_spec_pairs = join_in_tiles(
        count_record_shapes(records, "resource_type"),
        specs.filter("supported"),
        "resource_type",
        SPECS_PER_TASK,
    )
    counts = (
        shape_spec_pairs.withColumn(
            "valid_copies",
            when(forall("rules", passes_rule), record_count).otherwise(0),
        )
        .groupBy(*SPEC_KEYS)
        .agg(
            F.sum(valid_count).alias("valid_records"),
            F.sum(record_count - valid_count).alias("invalid_records"),
        )
    )
    return (
        specs.drop("rules")
        .join(counts, SPEC_KEYS, "left")
        .withColumns(
            {
                name: when(col("supported"), coalesce(name, lit(0)))
                for name in ("valid_records", "invalid_records")
            }
        )
    )


def unsupported_rules(spec_rules: DataFrame) -> DataFrame:
    """Return the configured rules that reference an unknown check."""
    return spec_rules.filter(~col("check_name").isin(*checks.CHECKS_BY_NAME))


def _format_reason(label: str, paths: Column) -> Column:
    """Format a rejection reason such as 'invalid: id, price', or return null if there are no paths."""
    return bind_once(
        array_join(paths, ", "),
        lambda joined_paths: when(
            joined_paths != "", concat(lit(f"{label}: "), joined_paths)
        ),
    )
