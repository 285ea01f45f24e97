"""Run a plan and track completed stages so that a failed run can be resumed."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target

from tillhouse.plans.entries import Entry, Resource, Stages, build_shared_stages
from tillhouse.sources.landing import Landing
from tillhouse.storage.markers import Markers, RotatingJsonLog
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# The name used to log and report the stages shared by all resources in a run.
PAGES = "parsed_pages"


class RunFailed(RuntimeError):
    """Raised when a run is incomplete: ``failed`` maps tables to errors, and ``waiting`` lists blocked dependents."""

    def __init__(
        self, run_id: str, failed: dict[str, BaseException], waiting: list[str]
    ) -> None:
        super().__init__(
            f"run {run_id} can be resumed; failed: {sorted(failed)}, waiting: {waiting}"
        )
        self.run_id = run_id
        self.failed = failed
        self.waiting = waiting


@dataclass(frozen=True)
class RetryPolicy:
    """Retries a failed stage up to ``times`` times, with exponential backoff starting at ``pause_seconds``."""

    times: int = 3
    pause_seconds: float = 2.0

    def call(self, label: str, stage: Callable[[], object]) -> object:
        for retry_no in range(self.times):
            try:
                return stage()
            except Exception as error:
                log.warning(
                    "%s failed and is tried again (%d of %d): %s",
                    label,
                    retry_no + 1,
                    self.times,
                    error,
                )
                time.sleep(self.pause_seconds * 2**retry_no)
        return stage()


class RunLog:
    """Tracks which run attempt completed each stage. Persisted in the warehouse to survive process restarts."""

    def __init__(self, warehouse: Warehouse, run_id: str) -> None:
        self._run_id = run_id
        self._runs = RotatingJsonLog(warehouse.spark, warehouse.path("latest_runs"))
        self._starts = Markers(warehouse.spark, warehouse.path(f"runs/{run_id}/starts"))
        self._stages = Markers(warehouse.spark, warehouse.path(f"runs/{run_id}/stages"))

    def begin(self) -> int:
        """Record a new attempt and return its 1-based number. Only the latest run can be resumed."""
        attempt = len(self._starts.names()) + 1
        run_no, latest_run_id = max(
            self._runs.read().items(), default=(0, self._run_id)
        )
        if attempt == 1:
            self._runs.add(run_no + 1, self._run_id)
        elif latest_run_id != self._run_id:
            raise ValueError(
                f"run {self._run_id} cannot be resumed, as run {latest_run_id} may have replaced its files"
            )
        self._starts.add(attempt)
        return attempt

    def record(self, table: str, stage: str, attempt: int) -> None:
        self._stages.add(f"{table}.{stage}.{attempt}")

    def finished(self) -> dict[tuple[str, str], int]:
        """Map each completed ``(table, stage)`` to the attempt that completed it."""
        parts = (name.rsplit(".", 2) for name in self._stages.names())
        return {(table, stage): int(attempt) for table, stage, attempt in parts}


def select_entries(plan: Sequence[Entry], tables: Sequence[str]) -> list[Entry]:
    """Return the plan entries that write ``tables`` and their upstream dependencies."""
    if unknown := set(tables) - {entry.table for entry in plan}:
        raise ValueError(f"the plan writes no table {sorted(unknown)}")
    required_tables = set(tables)
    for entry in reversed(plan):
        if entry.table in required_tables:
            required_tables.update(entry.depends_on)
    return [entry for entry in plan if entry.table in required_tables]


def validate_plan(plan: Sequence[Entry]) -> None:
    """Raise ``ValueError`` if the plan writes a table twice or depends on one that no earlier entry writes."""
    written_tables: set[str] = set()
    for entry in plan:
        if entry.table in written_tables:
            raise ValueError(f"{entry.table} is written twice")
        if unknown := set(entry.depends_on) - written_tables:
            raise ValueError(
                f"{entry.table} depends on {sorted(unknown)}, which no earlier entry writes"
            )
        written_tables.add(entry.table)


def run_plan(
    plan: Sequence[Entry],
    landing: Landing,
    warehouse: Warehouse,
    run_id: str | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> None:
    """Write every table in ``plan``. Independent entries run concurrently, and a failure blocks only its dependents.

    A new ``run_id`` overwrites all outputs. Passing the id of a failed run resumes it: completed stages
    are skipped and their outputs reused. A run cannot be resumed once another run has started.
    """
    validate_plan(plan)
    run_id = run_id or uuid.uuid4().hex
    run_log = RunLog(warehouse, run_id)
    attempt = run_log.begin()
    completed_stages = run_log.finished()

    def run_stages(table: str, stages: Stages, dependencies: list[Future]) -> bool:
        if any(
            dependency.exception() or not dependency.result()
            for dependency in dependencies
        ):
            return False
        for name, stage in stages.items():
            if (table, name) not in completed_stages:
                retry.call(f"{table}: {name}", stage)
                run_log.record(table, name, attempt)
                log.info("%s: %s finished", table, name)
        return True

    def submit(table: str, stages: Stages, depends_on: Sequence[str]) -> None:
        target = inheritable_thread_target(warehouse.spark)(run_stages)
        futures[table] = pool.submit(
            target, table, stages, [futures[name] for name in depends_on]
        )

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=len(plan) + 1) as pool:
        if resources := [entry for entry in plan if isinstance(entry, Resource)]:
            submit(PAGES, build_shared_stages(resources, landing, warehouse), [])
        for entry in plan:
            submit(
                entry.table,
                entry.stages(landing, warehouse),
                [PAGES] if entry in resources else entry.depends_on,
            )

    if failed := {
        table: future.exception()
        for table, future in futures.items()
        if future.exception()
    }:
        blocked = [
            table
            for table, future in futures.items()
            if table not in failed and not future.result()
        ]
        raise RunFailed(run_id, failed, blocked) from next(iter(failed.values()))
