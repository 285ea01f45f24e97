"""Plan entry types and the stages that each one runs.

Stages exchange data through the warehouse, never in memory, so a run can resume from any stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when
from pyspark.sql.types import StructType

from tillhouse.functions.json_values import (
    with_column_computed_once,
    fields_of,
    with_json_fields,
)
from tillhouse.quality.specs import Spec
from tillhouse.quality.validation import (
    QUARANTINED,
    RELEASED,
    VALID,
    Limits,
    RecordValidator,
    valid_records,
)
from tillhouse.sources import pages
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.landing import Landing
from tillhouse.storage.warehouse import Warehouse

Stages = dict[str, Callable[[], object]]

# The final stage of every entry, which overwrites its target table.
LOAD = "load"

_ITEM_SCHEMA = "pull_id bigint, resource_type string, page_skip bigint, position int, item_id bigint, item string"


def build_shared_stages(
    resources: Sequence[Resource], landing: Landing, warehouse: Warehouse
) -> Stages:
    """Build the upstream stages shared by all resources: parse the landed pages once and identify pages to skip."""

    def parse_pages() -> None:
        resource_filter = col("resource_type").isin(
            [resource.name for resource in resources]
        )
        parsed_df = pages.parse(
            landing.table(landing.pages_table).filter(resource_filter)
        )
        warehouse.replace_dataset("parsed_pages", parsed_df, ["resource_type"])

    def write_skipped_pages() -> None:
        parsed_df = warehouse.dataset("parsed_pages", pages.PARSED_SCHEMA)
        warehouse.replace_dataset("skipped_pages", pages.find_skipped_pages(parsed_df))

    return {"parse": parse_pages, "sort_out": write_skipped_pages}


@dataclass(frozen=True)
class Resource:
    """A shop API resource, loaded from its landed pages into ``<name>_table``.

    Items that pass ``spec`` are cast to ``record_schema``. ``transform`` maps the records within ``limits``
    to the columns of ``table_schema``. ``max_items`` caps each pull at a page boundary.
    """

    name: str
    spec: Spec
    record_schema: str
    transform: Callable[[DataFrame], DataFrame]
    table_schema: str
    max_items: int = 0
    limits: Limits | None = None
    depends_on: ClassVar[tuple[str, ...]] = ()

    @property
    def table(self) -> str:
        return f"{self.name}_table"

    def stages(self, landing: Landing, warehouse: Warehouse) -> Stages:
        return {
            "unpack": partial(self._unpack, warehouse),
            "validate": partial(self._validate, self.screen, warehouse),
            "publish": partial(self._publish, warehouse),
            LOAD: partial(self._load, warehouse),
        }

    @property
    def checked_schema(self) -> str:
        return f"{_ITEM_SCHEMA}, record struct<{self.record_schema}>, reason string, outcome string"

    def checked_items(self, warehouse: Warehouse) -> DataFrame:
        """Read the last run's items with ``record`` and ``outcome``; rejects also have raw text and a ``reason``."""
        return warehouse.dataset(f"checked/{self.name}", self.checked_schema)

    @cached_property
    def screen(self) -> RecordValidator:
        """The validator that checks and casts the parsed ``fields`` of this resource's items."""
        return RecordValidator(
            self.spec, StructType.fromDDL(self.record_schema), self.limits
        )

    def _unpack(self, warehouse: Warehouse) -> None:
        parsed_df = warehouse.dataset("parsed_pages", pages.PARSED_SCHEMA).filter(
            col("resource_type") == self.name
        )
        if self.max_items:
            selected_df = parsed_df.join(
                pages.compute_item_offsets(parsed_df, self.max_items), "page_id", "semi"
            )
        else:
            selected_df = parsed_df.join(
                warehouse.dataset("skipped_pages", "page_id bigint"), "page_id", "anti"
            )
        warehouse.replace_dataset(f"raw/{self.name}", selected_df)

    def _validate(self, validator: RecordValidator, warehouse: Warehouse) -> None:
        raw_df = warehouse.dataset(f"raw/{self.name}", pages.PARSED_SCHEMA)
        value = col("value")
        items_df = raw_df.select(
            *pages.PULL_KEYS,
            "page_skip",
            posexplode("items").alias("position", "value"),
        )
        item_id, item_text = pages.item_columns(value)
        item_cols = {
            "item_id": item_id,
            "item": when(col("outcome") == QUARANTINED, item_text),
        }
        validated_df = (
            validator(with_column_computed_once(items_df, "fields", fields_of(value)))
            .withColumns(item_cols)
            .drop("value")
        )
        warehouse.replace_dataset(f"checked/{self.name}", validated_df, ["outcome"])

    def _publish(self, warehouse: Warehouse) -> None:
        valid_df = valid_records(self.checked_items(warehouse))
        cleaned_df = self.transform(valid_df).select(
            *StructType.fromDDL(self.table_schema).names
        )
        write_csv(cleaned_df, warehouse, f"cleaned/{self.name}.csv")

    def _load(self, warehouse: Warehouse) -> None:
        csv_path = warehouse.path(f"cleaned/{self.name}.csv")
        warehouse.replace_table(
            self.table, read_csv(warehouse.spark, csv_path, self.table_schema)
        )


@dataclass(frozen=True)
class Replay:
    """Reloads a ``resource`` after its spec has been relaxed. Only previously rejected items are revalidated."""

    resource: Resource
    depends_on: ClassVar[tuple[str, ...]] = ()

    @property
    def table(self) -> str:
        return self.resource.table

    def stages(self, landing: Landing, warehouse: Warehouse) -> Stages:
        resource_stages = self.resource.stages(landing, warehouse)
        return {
            "validate": partial(self._validate, warehouse),
            "release": partial(self._release, warehouse),
            "publish": resource_stages["publish"],
            LOAD: resource_stages[LOAD],
        }

    def _validate(self, warehouse: Warehouse) -> None:
        rejected_df = self.resource.checked_items(warehouse).filter(
            col("outcome") != VALID
        )
        revalidated_df = self.resource.screen(
            with_json_fields(rejected_df, "item")
        ).replace(VALID, RELEASED, "outcome")
        warehouse.replace_dataset(f"replayed/{self.resource.name}", revalidated_df)

    def _release(self, warehouse: Warehouse) -> None:
        replayed_df = warehouse.dataset(
            f"replayed/{self.resource.name}", self.resource.checked_schema
        )
        for outcome in (RELEASED, QUARANTINED):
            warehouse.replace_partition(
                f"checked/{self.resource.name}", replayed_df, "outcome", outcome
            )


@dataclass(frozen=True)
class TypedLoad:
    """Loads an already typed source table into ``table``, applying ``transform`` to its valid rows."""

    table: str
    source: str
    transform: Callable[[DataFrame], DataFrame]
    is_valid: Callable[[], Column] | None = None
    depends_on: ClassVar[tuple[str, ...]] = ()

    def stages(self, landing: Landing, warehouse: Warehouse) -> Stages:
        return {LOAD: partial(self._load, landing, warehouse)}

    def _load(self, landing: Landing, warehouse: Warehouse) -> None:
        df = landing.table(self.source)
        warehouse.replace_table(
            self.table,
            self.transform(df.filter(self.is_valid()) if self.is_valid else df),
        )


@dataclass(frozen=True)
class Summary:
    """A derived table built by ``query``, which receives the ``depends_on`` tables as keyword arguments."""

    table: str
    query: Callable[..., DataFrame]
    depends_on: Sequence[str]
    order_by: Sequence[str] = ()

    def stages(self, landing: Landing, warehouse: Warehouse) -> Stages:
        return {LOAD: partial(self._load, warehouse)}

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the summary, sorted by ``order_by`` if set; the stored table is unordered."""
        df = warehouse.table(self.table)
        return df.orderBy(*self.order_by) if self.order_by else df

    def _load(self, warehouse: Warehouse) -> None:
        warehouse.replace_table(
            self.table,
            self.query(**{name: warehouse.table(name) for name in self.depends_on}),
        )


Entry = Resource | Replay | TypedLoad | Summary
