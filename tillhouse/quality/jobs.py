"""Validation, profiling and integrity check jobs for landing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, get, size

from tillhouse.functions.json_values import (
    with_column_computed_once,
    get_field,
    fields_of,
    with_json_fields,
)
from tillhouse.quality import (
    checks,
    inference,
    inferred_tables,
    integrity,
    profiles,
    validation,
)
from tillhouse.quality.specs import failed_rules, with_failed_rules
from tillhouse.shop.specs import DAILY_SPECS, STRICT_ADDRESS_SPEC
from tillhouse.sources.landing import Landing
from tillhouse.storage.warehouse import Warehouse


def validate_users(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split raw users into valid and quarantined, reporting the first failed rule for each record."""
    return _validate_resource(spark, data_dir, warehouse, "users")


def validate_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split raw products into valid and quarantined; prices must be float literals."""
    return _validate_resource(spark, data_dir, warehouse, "products")


def validate_carts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split raw carts into valid and quarantined; any invalid line quarantines the whole cart."""
    return _validate_resource(spark, data_dir, warehouse, "carts")


def validate_addresses_strict(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate users that have a street line and a postal code against the strict address spec."""
    warehouse = warehouse or Warehouse.scratch(spark, "validate_addresses_strict")
    users = _raw_records(spark, data_dir).filter(col("resource_type") == "users")
    address = fields_of(get_field("fields", "address"))
    users_with_address = with_json_fields(users, "payload").filter(
        checks.text(get_field(address, "address"))
        & checks.text(get_field(address, "postalCode"))
    )
    validated = with_column_computed_once(
        users_with_address,
        "failed_rules",
        failed_rules(col("fields"), STRICT_ADDRESS_SPEC),
    )
    return _store_by_outcome(validated.drop("fields"), warehouse, "addresses").select(
        "record_no",
        (~array_contains("failed_rules", "address.address")).alias("street_ok"),
        (~array_contains("failed_rules", "address.postalCode")).alias("postal_ok"),
        "is_valid",
    )


def validate_whole_batches(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Accept a batch only if all of its records are valid; otherwise quarantine the entire batch."""
    warehouse = warehouse or Warehouse.scratch(spark, "validate_whole_batches")
    records = _raw_records(spark, data_dir).filter(
        col("resource_type").isin(*DAILY_SPECS)
    )
    batch_results = warehouse.replace_dataset(
        "batch_verdicts", validation.validate_batches(records, DAILY_SPECS)
    )
    warehouse.replace_dataset(
        "checked_records/batches",
        validation.with_batch_outcome(records, batch_results),
        ["outcome"],
    )
    return batch_results


def validate_by_spec_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count valid and invalid records per spec in the rule table, flagging specs with unknown checks as unsupported."""
    warehouse = warehouse or Warehouse.scratch(spark, "validate_by_spec_table")
    records, spec_rules = Landing(spark, data_dir).tables("raw_records", "spec_rules")
    warehouse.replace_dataset(
        "unsupported_rules", validation.unsupported_rules(spec_rules)
    )
    return validation.count_by_configured_specs(records, spec_rules)


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule fails, and how often it is a record's only failure."""
    return validation.count_rule_failures(_raw_records(spark, data_dir), DAILY_SPECS)


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key path in the raw records with its observed JSON types."""
    return profiles.profile_fields(_raw_records(spark, data_dir))


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weeks in which a resource's majority fields appear, disappear or change type."""
    return profiles.detect_schema_drift(_raw_records(spark, data_dir))


def infer_resource_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one nested schema per resource from all its raw records, and parse each record with it."""
    return inference.read_inferred(_raw_records(spark, data_dir))


def inferred_typed_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each resource's raw records into a table with an inferred schema, and profile each column."""
    warehouse = warehouse or Warehouse.scratch(spark, "inferred_typed_load")
    return inferred_tables.load_inferred(_raw_records(spark, data_dir), warehouse)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user and product ids that are referenced by carts but do not exist."""
    return integrity.find_orphans(
        *Landing(spark, data_dir).tables("carts", "users", "products")
    )


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, distinguishing exact duplicates from conflicting records."""
    landing = Landing(spark, data_dir)
    return integrity.find_duplicate_ids(
        {name: landing.table(name) for name in ("users", "products", "carts")}
    )


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total sales between the user and category summaries."""
    return integrity.reconcile_summaries(
        *Landing(spark, data_dir).tables("carts", "users", "products")
    )


def _raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).table("raw_records")


def _validate_resource(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, resource: str
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark, f"validate_{resource}")
    validated = with_failed_rules(
        _raw_records(spark, data_dir), {resource: DAILY_SPECS[resource]}
    )
    stored = _store_by_outcome(validated, warehouse, resource)
    return stored.select(
        "record_no", "is_valid", get("failed_rules", 0).alias("failed_key")
    )


def _store_by_outcome(
    validated: DataFrame, warehouse: Warehouse, name: str
) -> DataFrame:
    """Write records partitioned by ``outcome`` and return the stored rows with ``is_valid`` added."""
    is_valid = size("failed_rules") == 0
    with_outcome = validated.withColumn("outcome", validation.outcome(is_valid))
    return warehouse.replace_dataset(
        f"checked_records/{name}", with_outcome, ["outcome"]
    ).withColumn("is_valid", is_valid)
