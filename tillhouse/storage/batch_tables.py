"""Parquet tables written incrementally in numbered batches, so write cost scales with the new data.

A batch becomes visible once it is committed. Rewriting a committed batch is a no-op and an
uncommitted one is overwritten, so every write is idempotent and safe to retry after a crash.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, split
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.operators.joins import lookup
from tillhouse.session import cached
from tillhouse.storage.markers import Markers, RotatingJsonLog
from tillhouse.storage.warehouse import Warehouse


class _BatchTable:
    """Base class for tables that cast rows to ``schema`` on write and expose ``batch_no`` on read."""

    def __init__(self, warehouse: Warehouse, name: str, schema: str) -> None:
        self.schema = StructType.fromDDL(schema)
        self._spark = warehouse.spark
        self._path = warehouse.path(name)

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _scan(self, subdirs: Iterable[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch_no", LongType())])
        paths = [f"{self._path}/{subdir}" for subdir in subdirs]
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*paths)
            .select(*schema.names)
        )


class AppendTable(_BatchTable):
    """An append-only table."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(warehouse, name, schema)
        self._finished = Markers(warehouse.spark, f"{self._path}/_batches")
        self._partition_by = partition_by

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return self._finished.numbers()

    def next_batch(self) -> int:
        """Return the last committed batch number plus one, or 0 for an empty table."""
        return max(self.batches(), default=-1) + 1

    def append(self, batch_no: int, df: DataFrame) -> None:
        """Append ``df`` as batch ``batch_no`` unless that batch is already committed."""
        if batch_no in self.batches():
            return
        writer = (
            self._typed(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy(*self._partition_by).parquet(
            f"{self._path}/batch_no={batch_no}"
        )
        self._finished.add(batch_no)

    def rows(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._scan(f"batch_no={batch_no}" for batch_no in self.batches()).drop(
            "batch_no"
        )


class UpsertTable(_BatchTable):
    """A merge-on-read table in which a batch replaces all rows for its keys. Batch numbers must increase.

    Rows are bucketed by the first key, with the bucket count fixed to the number of shuffle partitions at
    the first batch. A batch adds a layer to each affected bucket, and reads resolve each key to the latest
    layer containing it. A bucket that already has ``max_layers`` is compacted into one layer instead. Layers
    rotate through a fixed set of directories, so obsolete ones are overwritten and storage stays bounded.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str],
        max_layers: int = 16,
    ) -> None:
        super().__init__(warehouse, name, schema)
        self.keys = list(keys)
        self._max_layers = max_layers
        # Commit log of each bucket's [start, stop) layer range after a batch.
        self._layouts = RotatingJsonLog(warehouse.spark, f"{self._path}_layouts")

    def next_batch(self) -> int:
        """Return the last committed batch number plus one, or 0 for an empty table."""
        return max(self._layouts.read(), default=-1) + 1

    def upsert(self, batch_no: int, df: DataFrame) -> None:
        """Upsert ``df``, replacing all existing rows for its keys, unless ``batch_no`` is already committed."""
        if batch_no < self.next_batch():
            return
        layout = self._layout()
        batch_df = self._typed(df).withColumn("batch_no", lit(batch_no).cast("long"))
        output_df = batch_df.repartition(len(layout), self.keys[0])
        if any(layout):
            with cached(output_df):
                affected_buckets = self.buckets_of(output_df)
                if buckets_to_compact := [
                    bucket
                    for bucket in affected_buckets
                    if len(layout[bucket]) >= self._max_layers
                ]:
                    unchanged_df = lookup(
                        self._current(layout, buckets_to_compact),
                        output_df,
                        self.keys,
                        "anti",
                    )
                    output_df = output_df.union(unchanged_df).repartition(
                        len(layout), self.keys[0]
                    )
                self._write(output_df, layout, "dynamic")
            for bucket in buckets_to_compact:
                layout[bucket] = range(layout[bucket].stop, layout[bucket].stop)
        else:
            # The initial load may be too large to cache, so get the affected buckets from the output directories.
            self._write(output_df, layout, "static")
            subdirs = Markers(self._spark, self._path).names()
            affected_buckets = [
                int(name.removeprefix("bucket="))
                for name in subdirs
                if name.startswith("bucket=")
            ]
        for bucket in affected_buckets:
            layout[bucket] = range(layout[bucket].start, layout[bucket].stop + 1)
        self._layouts.add(batch_no, [(layers.start, layers.stop) for layers in layout])

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot ``before`` the last or the next batch.

        The result stays valid until two more batches are written. ``matching`` restricts it to the keys in
        that DataFrame, which may hold just the leading key columns. Other buckets are pruned.
        """
        layout = self._layout(before)
        buckets = (
            range(len(layout))
            if matching is None or not any(layout)
            else self.buckets_of(matching)
        )
        return self._current(layout, buckets, matching).drop("batch_no")

    def last_written(self) -> DataFrame:
        """Read the rows of the last committed batch."""
        batch_no = self.next_batch() - 1
        layouts = enumerate(zip(self._layout(), self._layout(batch_no)))
        added_df = self._layers(
            (bucket, curr[-1:])
            for bucket, (curr, prev) in layouts
            if curr.stop > prev.stop
        )
        return added_df.filter(col("batch_no") == batch_no).drop("batch_no")

    def bucket(self) -> Column:
        """Return the bucket ID expression. It matches Spark's hash partitioning, so rows just grouped by key need no shuffle."""
        first_key = col(self.keys[0]).cast(self.schema[self.keys[0]].dataType)
        return pmod(F.hash(first_key), len(self._layout()))

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the rows in ``df``."""
        return [bucket for (bucket,) in df.select(self.bucket()).distinct().collect()]

    def _write(self, df: DataFrame, layout: list[range], overwrite_mode: str) -> None:
        """Write each row to its bucket's next layer."""
        slots = split(
            lit(" ".join(str(self._slot(layers.stop)) for layers in layout)), " "
        )
        writer = (
            df.withColumn("bucket", self.bucket())
            .withColumn("slot", slots[col("bucket")])
            .write
        )
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self._path, "overwrite", ["bucket", "slot"]
        )

    def _layout(self, before: int | None = None) -> list[range]:
        """Return the range of layer numbers for each bucket."""
        layouts = self._layouts.read()
        if before is not None and before < max(layouts, default=before):
            raise LookupError(
                f"{self._path} no longer holds its content before batch {before}"
            )
        if earlier_batches := [
            batch_no for batch_no in layouts if before is None or batch_no < before
        ]:
            return [range(*bounds) for bounds in layouts[max(earlier_batches)]]
        num_buckets = (
            len(layouts[before])
            if layouts
            else int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return [range(0)] * num_buckets

    def _current(
        self,
        layout: list[range],
        buckets: Sequence[int],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        df = self._layers((bucket, layout[bucket]) for bucket in buckets)
        if matching is not None:
            join_keys = [key for key in self.keys if key in matching.columns]
            df = lookup(df, matching.select(*join_keys), join_keys, "semi")
        if all(len(layout[bucket]) <= 1 for bucket in buckets):
            return df
        updates = self._layers((bucket, layout[bucket][1:]) for bucket in buckets)
        latest_batches = updates.groupBy(*self.keys).agg(
            F.max("batch_no").alias("_newest")
        )
        return (
            lookup(df, latest_batches, self.keys, "left")
            .filter("_newest IS NULL OR batch_no = _newest")
            .drop("_newest")
        )

    def _layers(self, bucket_layers: Iterable[tuple[int, range]]) -> DataFrame:
        return self._scan(
            f"bucket={bucket}/slot={self._slot(layer)}"
            for bucket, layers in bucket_layers
            for layer in layers
        )

    def _slot(self, layer: int) -> int:
        return layer % (self._max_layers + 1)
