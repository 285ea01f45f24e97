"""Tables maintained from a change feed, regardless of its ordering, batching or duplicates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillhouse.operators.ranking import get_latest_records
from tillhouse.session import cached
from tillhouse.storage.batch_tables import UpsertTable
from tillhouse.storage.warehouse import Warehouse

# The latest version of a record is the one that sorts highest on these columns. Initial-load rows
# have no timestamp, so any change supersedes them; ties between them are broken by record number.
VERSION_COLUMNS = ["modified_at", "change_no"]


class MergedTable:
    """The latest state of each record, stored as one or more rows produced by ``to_rows``.

    ``to_rows`` receives records with ``id`` renamed to ``key`` and must preserve their other columns.
    It may set ``deleted`` to soft-delete a record. Deleted records keep a tombstone row so that an
    older, late-arriving change cannot restore them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        key: str,
        to_rows: Callable[[DataFrame], DataFrame],
    ) -> None:
        full_schema = (
            f"{schema}, modified_at timestamp, change_no bigint, deleted boolean"
        )
        self.stored = UpsertTable(warehouse, name, full_schema, [key])
        self._key, self._to_rows = key, to_rows

    def start(self, records: DataFrame) -> None:
        """Merge initial-load rows, which may arrive after changes to them have already been applied."""
        default_cols = {
            "modified_at": lit(None).cast("timestamp"),
            "deleted": lit(False),
        }
        self.merge(
            records.withColumnRenamed("record_no", "change_no").withColumns(
                default_cols
            )
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert changes that are newer than the stored versions as the table's next batch."""
        keyed_changes = changes.filter(col("id").isNotNull()).withColumnRenamed(
            "id", self._key
        )
        latest_changes = get_latest_records(
            keyed_changes.withColumn("deleted", col("deleted").eqNullSafe(True)),
            [self._key],
            VERSION_COLUMNS,
        )
        if not (batch_id := self.stored.next_batch()):
            self.stored.upsert(batch_id, self._to_rows(latest_changes))
            return
        key = col(self._key)
        version = struct(*VERSION_COLUMNS)
        with cached(latest_changes):
            stored_versions = self.stored.read(matching=latest_changes).select(
                key.alias("_key"), version.alias("_version")
            )
            is_stale = (key == col("_key")) & (version <= col("_version"))
            self.stored.upsert(
                batch_id,
                self._to_rows(latest_changes.join(stored_versions, is_stale, "anti")),
            )

    def read(self) -> DataFrame:
        """Return the current, non-deleted rows, including ``modified_at``."""
        return self._visible(self.stored.read())

    def last_difference(self) -> DataFrame:
        """Return the last batch's delta: written rows with ``sign`` 1 and replaced rows with ``sign`` -1."""
        written_rows = self.stored.last_written()
        replaced_rows = self.stored.read(
            before=self.stored.next_batch() - 1, matching=written_rows
        )
        return self._visible(
            written_rows.withColumn("sign", lit(1)).unionByName(
                replaced_rows.withColumn("sign", lit(-1))
            )
        )

    @staticmethod
    def _visible(df: DataFrame) -> DataFrame:
        return df.filter(~col("deleted")).drop("change_no", "deleted")


class TotalsTable(UpsertTable):
    """Incrementally maintained sums per key. Updates rewrite only the affected keys."""

    def add(self, batch_id: int, increments: DataFrame) -> None:
        """Add ``increments`` to the stored sums, unless ``batch_id`` has already been applied."""
        if batch_id < self.next_batch():
            return
        with cached(self._summed(increments)) as delta:
            self.upsert(
                batch_id, self._summed(self.read(matching=delta).unionByName(delta))
            )

    def follow(
        self,
        source: MergedTable,
        to_increments: Callable[[DataFrame], DataFrame],
        others: int = 0,
    ) -> None:
        """Apply the last batch of ``source`` if still pending; ``to_increments`` maps its rows to this table's columns.

        This table has one batch per source batch, plus ``others`` additional batches. Calling this before
        the next merge therefore recovers from a crash between the source write and the totals write.
        """
        batch_id = source.stored.next_batch() - 1 + others
        if batch_id >= self.next_batch():
            signed_measures = {
                name: col(name) * col("sign") for name in self._measures()
            }
            self.add(
                batch_id,
                to_increments(source.last_difference()).withColumns(signed_measures),
            )

    def _measures(self) -> Sequence[str]:
        return [name for name in self.schema.names if name not in self.keys]

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in self._measures()]
        )
