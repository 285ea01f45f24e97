"""Checkpointing and batching for incremental reads of landing tables."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from tillhouse.functions.dates import is_on_dates, utc_date
from tillhouse.sources.landing import Landing
from tillhouse.storage.warehouse import Warehouse

# Process a backlog roughly three months at a time.
DATES_PER_BATCH = 92


@dataclass(frozen=True)
class Progress:
    """Tracks the files ``job`` has processed, so new files are picked up regardless of arrival time or row dates."""

    landing: Landing
    warehouse: Warehouse
    job: str

    def take_new(
        self, table_name: str, batch_handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``batch_handler`` with the rows from the table's new files and the micro-batch ID.

        If it fails, the next run replays the same rows with the same batch ID.
        """
        checkpoint_path = self.warehouse.path(f"checkpoints/{self.job}/{table_name}")
        writer = (
            self.landing.stream(table_name)
            .writeStream.foreachBatch(batch_handler)
            .option("checkpointLocation", checkpoint_path)
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    def take_by_landing_time(
        self, table_name: str, batch_handler: Callable[[DataFrame], None]
    ) -> None:
        """Like ``take_new``, but batched in landing date order. Some batches may be replayed after a failure."""

        def process_in_batches(df: DataFrame, _: int) -> None:
            for batch_df in batch_by_landing_date(df):
                batch_handler(batch_df)

        self.take_new(table_name, process_in_batches)


def get_landing_dates(df: DataFrame) -> list[datetime.date]:
    """Return the distinct UTC dates of ``fetched_at`` in ascending order."""
    return sorted(df.agg(collect_set(utc_date("fetched_at"))).first()[0])


def batch_by_landing_date(df: DataFrame) -> Iterator[DataFrame]:
    """Yield batches in landing date order, each covering up to ``DATES_PER_BATCH`` dates."""
    dates = get_landing_dates(df)
    for start in range(0, len(dates), DATES_PER_BATCH):
        yield df.filter(
            is_on_dates("fetched_at", dates[start : start + DATES_PER_BATCH])
        )
