"""Incremental ingestion using a high-water mark, with detection of late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, greatest

from tillhouse.functions.dates import utc_date
from tillhouse.operators.calendar import get_date_span
from tillhouse.session import cached
from tillhouse.storage.batch_tables import AppendTable, UpsertTable
from tillhouse.storage.warehouse import Warehouse

_RUN_SCHEMA = "run_date date, mark_before timestamp, new_rows bigint, late_rows bigint, mark_after timestamp"


class HighWaterMarkFeed:
    """A change table loaded with one run per UTC date of ``fetched_at``.

    The high-water mark is the maximum ``modified_at`` seen by earlier runs. Rows at or below it are
    late and go to the ``is_late=true`` partition. If a delayed file raises the mark of a past date,
    the counts of later runs are recomputed, but their rows stay in their original partitions.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: str) -> None:
        schema = f"{schema}, run_date date, is_late boolean"
        self.changes = AppendTable(warehouse, f"{name}/changes", schema, ["is_late"])
        self._runs = UpsertTable(warehouse, f"{name}/runs", _RUN_SCHEMA, ["run_date"])

    def runs(self) -> DataFrame:
        """Return one row per run with its new and late row counts and the high-water mark before and after."""
        return self._runs.read()

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest a batch in one pass, creating or updating each date's run. Already ingested rows are skipped."""
        batch_df = batch_df.withColumn("run_date", utc_date("fetched_at"))
        is_late = (col("modified_at") <= col("mark_before")).eqNullSafe(True)
        with cached(self._due(batch_df, batch_id)) as pending_runs:
            in_date_range = col("run_date").between(
                *get_date_span(pending_runs, "run_date")
            )
            new_changes = batch_df.distinct().join(
                self.changes.rows().filter(in_date_range), "change_no", "anti"
            )
            self.changes.append(
                batch_id,
                new_changes.join(broadcast(pending_runs), "run_date").withColumn(
                    "is_late", is_late
                ),
            )
            changes_by_run = (
                self.changes.rows()
                .filter(in_date_range)
                .join(broadcast(pending_runs), "run_date")
                .groupBy(pending_runs.columns)
            )
            counts = [
                count_if(~is_late).alias("new_rows"),
                count_if(is_late).alias("late_rows"),
            ]
            self._runs.upsert(batch_id, changes_by_run.agg(*counts))

    def _due(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the run dates that have new rows or a changed high-water mark, with their marks.

        One row per date is small enough for an unpartitioned window and a broadcast join.
        """
        stored_marks = self._runs.read(before=batch_id).selectExpr(
            "run_date", "mark_after", "mark_before", "false"
        )
        incoming_marks = batch_df.selectExpr(
            "run_date", "modified_at AS mark", "NULL AS old_mark", "true AS has_rows"
        )
        daily_marks = (
            incoming_marks.union(stored_marks)
            .groupBy("run_date")
            .agg(*(F.max(name).alias(name) for name in incoming_marks.columns[1:]))
        )
        prior_runs_window = Window.orderBy("run_date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return (
            daily_marks.withColumn("mark_before", F.max("mark").over(prior_runs_window))
            .filter("has_rows OR NOT mark_before <=> old_mark")
            .select(
                "run_date",
                "mark_before",
                greatest("mark", "mark_before").alias("mark_after"),
            )
        )
