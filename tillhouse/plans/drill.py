"""Recovery drill: inject a load failure and verify on real data that the run can resume."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.plans.entries import LOAD, Entry
from tillhouse.plans.runner import RetryPolicy, RunFailed, RunLog, run_plan
from tillhouse.sources.landing import Landing
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_ID = "drill"


@dataclass
class _WarehouseWithOutage(Warehouse):
    unavailable_table: str = ""

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        if name == self.unavailable_table:
            raise OSError(f"{name} is unavailable for the drill")
        return super().replace_table(name, df)


def run_restart_drill(
    plan: Sequence[Entry], landing: Landing, warehouse: Warehouse, failing_table: str
) -> dict[str, int]:
    """Run the plan with one table load failing, then resume it. Return the run attempt that wrote each table."""
    if any(warehouse.has_table(entry.table) for entry in plan):
        raise ValueError("a drill needs an empty warehouse")
    failing_warehouse = _WarehouseWithOutage(
        warehouse.spark, warehouse.folder, warehouse.namespace, failing_table
    )
    try:
        run_plan(plan, landing, failing_warehouse, RUN_ID, RetryPolicy(pause_seconds=0))
    except RunFailed as exc:
        if set(exc.failed) != {failing_table}:
            raise
        log.warning("%s", exc)
    run_plan(plan, landing, warehouse, RUN_ID)
    finished_steps = RunLog(warehouse, RUN_ID).finished()
    return {entry.table: finished_steps[entry.table, LOAD] for entry in plan}
