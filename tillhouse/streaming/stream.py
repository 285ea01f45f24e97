"""A streaming query wrapper and shared streaming helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.session import cached
from tillhouse.storage.warehouse import Warehouse


class Stream:
    """A streaming query checkpointed in the warehouse. Call ``result`` to read its output."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        writer: DataStreamWriter,
        read_result: Callable[[], DataFrame],
    ) -> None:
        self._writer = writer.option(
            "checkpointLocation", warehouse.path(f"checkpoints/{name}")
        )
        self.result = read_result

    def catch_up(self) -> DataFrame:
        """Process all available data since the last checkpoint, stop, and return the current result."""
        self._writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new files at the given trigger interval."""
        return self._writer.trigger(processingTime=every).start()


def foreach_update_batch(
    aggregate: DataFrame, write_batch: Callable[[int, DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that passes each batch id and the updated rows of a streaming aggregate to ``write_batch``.

    Spark only commits a batch's state as its rows are consumed, so every batch is fully materialized,
    even when ``write_batch`` is a no-op because the batch is being replayed after a crash.
    """

    def materialize_and_write(updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            updates.count()
            write_batch(batch_id, updates)

    return aggregate.writeStream.outputMode("update").foreachBatch(
        materialize_and_write
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how far apart the duplicates arrive.

    The stateful operator has no map-side combine, so it would shuffle every duplicate of a hot key to one
    task. Deduplicating each Arrow batch first limits that skew and needs no shuffle or state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
