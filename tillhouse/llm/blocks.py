"""Join every word in a corpus to a value without exploding to one row per word or broadcasting.

One row per word would be many times the size of the text, and the table of distinct words grows
with the corpus. Instead, documents are stored in blocks, each with its own list of distinct keys,
and only those lists are shuffled:

1. ``store_blocks`` writes one row of packed arrays per block.
2. ``ShardedVocabulary`` hash-partitions the keys into shards. A shard looks up each key once.
3. ``finalize_blocks`` joins the looked-up values back to each block.

A key is shuffled once per block regardless of its frequency, so frequent words cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from tillhouse.llm.arrays import lengths_to_offsets, pack, rebatch_by_size, unpack
from tillhouse.session import get_file_system, materialize, unique_folder_path

# Target size of the text per block and the keys per shard. A task needs about ten times as much memory.
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 8 << 20

# Maximum number of slices per key list, so that slices stay large enough to be worth packing.
MAX_SLICES = 1024

Arrays = Mapping[str, pa.Array | np.ndarray]

_LIST_SCHEMA = "block long, keys binary, counts binary, size long"
_SLICE_SCHEMA = "block long, shard long, places binary, keys binary, counts binary"
_LOOKUP_RESULT_SCHEMA = "block long, places binary, values binary"


def store_blocks(
    docs: DataFrame, encode_fn: Callable[[pa.Table], Arrays], array_names: Sequence[str]
) -> DataFrame:
    """Return one row per ``block`` of documents, with its ``doc_ids`` and the named arrays from ``encode_fn``.

    The blocks are written to the shared folder, so they stay the same if an executor is lost.
    """

    def pack_blocks(
        batches: Iterator[pa.RecordBatch], block_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, block_bytes):
            arrays = encode_fn(block)
            row = {
                "doc_ids": pa.array([block["doc_id"].to_pylist()], pa.list_(pa.int64()))
            }
            for name in array_names:
                row |= {
                    name: [pack(arrays[name])],
                    f"{name}_size": [arrays[name].nbytes],
                }
            yield pa.record_batch(row)
            _release_memory()

    schema = ", ".join(
        [
            "doc_ids array<long>",
            *(f"{name} binary, {name}_size long" for name in array_names),
        ]
    )
    blocks = docs.mapInArrow(partial(pack_blocks, block_bytes=BLOCK_BYTES), schema)
    return _materialize_bucketed(
        blocks.withColumn("block", monotonically_increasing_id())
    )


class ShardedVocabulary:
    """The ``keys`` of all blocks, with optional ``counts``, hash-partitioned into task-sized shards.

    If more than ``MAX_SLICES`` shards are needed, partitioning takes several steps: groups of slices are
    merged into deduplicated key lists, which are split again. Lookup results follow the steps in reverse.
    """

    def __init__(self, blocks: DataFrame, keys: str, counts: str | None = None) -> None:
        key_lists = blocks.select(
            "block", keys, counts or lit(None).cast("binary"), f"{keys}_size"
        )
        key_lists = key_lists.toDF("block", "keys", "counts", "size")
        cores = blocks.sparkSession.sparkContext.defaultParallelism
        shards = 1
        self._steps: list[DataFrame] = []
        while True:
            tasks = max(
                math.ceil((key_lists.agg(F.sum("size")).first()[0] or 0) / SHARD_BYTES),
                min(cores, MAX_SLICES),
            )
            shards *= min(math.ceil(tasks / shards), MAX_SLICES)
            groups = math.ceil(tasks / shards)
            slices = key_lists.mapInArrow(
                partial(_slices, shards=shards), _SLICE_SCHEMA
            )
            self._steps.append(
                slices.withColumn(
                    "task", col("shard") * groups + pmod(xxhash64("block"), groups)
                )
            )
            if groups == 1:
                return
            key_lists = materialize(
                self._steps[-1]
                .groupBy("task")
                .applyInArrow(_merge_slices, _LIST_SCHEMA)
            )

    def totals(self, key_type: str) -> DataFrame:
        """Return one row per distinct ``key``, with its ``shard`` and its total ``count`` across all blocks."""

        def aggregate_counts(slices: pa.Table) -> pa.Table:
            merged = _MergedKeys(slices)
            shard = pa.repeat(slices["task"][0], len(merged.keys))
            return pa.table(
                {
                    "shard": shard,
                    "key": _to_spark_array(merged.keys),
                    "count": merged.counts(),
                }
            )

        return (
            self._steps[-1]
            .groupBy("task")
            .applyInArrow(aggregate_counts, f"shard long, key {key_type}, count long")
        )

    def compute(
        self, value_fn: Callable[[pa.Array, np.ndarray], pa.Array]
    ) -> DataFrame:
        """Return per-block lookup results from ``value_fn(keys, counts)``, evaluating each distinct key once."""

        def compute_shard(slices: pa.Table) -> pa.Table:
            merged = _MergedKeys(slices)
            return merged.answers(value_fn(merged.keys, merged.counts()))

        return self._handed_back(
            self._steps[-1]
            .groupBy("task")
            .applyInArrow(compute_shard, _LOOKUP_RESULT_SCHEMA)
        )

    def join(self, table: DataFrame) -> DataFrame:
        """Return per-block lookup results from a table with a ``value`` per ``shard`` and ``key`` in ``totals``."""

        def join_shard(slices: pa.Table, lookup_table: pa.Table) -> pa.Table:
            merged = _MergedKeys(slices)
            indices = pc.index_in(
                merged.keys, lookup_table["key"].cast(merged.keys.type)
            )
            return merged.answers(lookup_table["value"].combine_chunks().take(indices))

        shards = self._steps[-1].groupBy("task").cogroup(table.groupBy("shard"))
        return self._handed_back(shards.applyInArrow(join_shard, _LOOKUP_RESULT_SCHEMA))

    def _handed_back(self, results: DataFrame) -> DataFrame:
        def scatter(slices: pa.Table, task_results: pa.Table) -> pa.Table:
            return _MergedKeys(slices).answers(_restore_key_order(task_results))

        for step in reversed(self._steps[:-1]):
            results = (
                step.groupBy("task")
                .cogroup(results.groupBy("block"))
                .applyInArrow(scatter, _LOOKUP_RESULT_SCHEMA)
            )
        return results


def finalize_blocks(
    blocks: DataFrame,
    array_names: Sequence[str],
    lookup_results: Mapping[str, DataFrame],
    finalize_fn: Callable[..., Iterator[Arrays]],
    schema: str,
) -> DataFrame:
    """Apply ``finalize_fn`` to each block and return one row per document: ``doc_id`` and the ``schema`` columns.

    ``finalize_fn`` receives the block's named arrays and its lookup results, each result in key order.
    It yields the output columns for all of the block's documents, either at once or in batches.
    """

    def finalize_block(block: pa.Table, results: pa.Table) -> pa.Table:
        stored = {name: unpack(block[name][0].as_py()) for name in array_names}
        joined = {
            name: _restore_key_order(results.filter(pc.equal(results["name"], name)))
            for name in lookup_names
        }
        parts = [
            {name: _to_spark_array(values) for name, values in part.items()}
            for part in finalize_fn(**stored, **joined)
        ]
        _release_memory()
        return pa.concat_tables(map(pa.table, parts)).add_column(
            0, "doc_id", block["doc_ids"][0].values
        )

    lookup_names = list(lookup_results)
    all_results = reduce(
        DataFrame.union,
        (df.withColumn("name", lit(name)) for name, df in lookup_results.items()),
    )
    cogrouped = (
        blocks.select("block", "doc_ids", *array_names)
        .groupBy("block")
        .cogroup(all_results.groupBy("block"))
    )
    return cogrouped.applyInArrow(finalize_block, f"doc_id long, {schema}")


def _materialize_bucketed(blocks: DataFrame) -> DataFrame:
    """Like ``materialize``, but bucketed by ``block`` so that only the lookup results need to be shuffled."""
    spark = blocks.sparkSession
    folder = unique_folder_path(spark, "blocks")
    table_name = f"spark_catalog.default.{folder.rpartition('/')[2]}"
    limit_conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    blocks.write.bucketBy(
        min(int(spark.conf.get(key)) for key in limit_conf_keys), "block"
    ).saveAsTable(table_name, "parquet", "errorifexists", path=folder)
    fs, path = get_file_system(spark, folder)
    fs.deleteOnExit(path)
    # Spark only reads bucketing metadata from the catalog. The DataFrame retains it after the table is dropped.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


class _MergedKeys:
    """The deduplicated ``keys`` of a group of slices, in an order that is independent of the input row order."""

    def __init__(self, slices: pa.Table) -> None:
        self._slices = slices.sort_by("block")
        key_arrays = [unpack(keys) for keys in self._slices["keys"].to_pylist()]
        encoded = pc.dictionary_encode(pa.concat_arrays(key_arrays))
        self.keys = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        self._offsets = lengths_to_offsets([len(key_array) for key_array in key_arrays])

    def counts(self) -> np.ndarray:
        counts = np.concatenate(
            [unpack(counts) for counts in self._slices["counts"].to_pylist()]
        )
        return np.bincount(self._codes, counts).astype(np.int64)

    def answers(self, values: pa.Array) -> pa.Table:
        packed = [
            pack(values.take(codes))
            for codes in np.split(self._codes, self._offsets[1:-1])
        ]
        return self._slices.select(["block", "places"]).append_column(
            "values", pa.array(packed)
        )


def _slices(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Split each key list by shard. An empty list yields one empty slice so that it still gets a lookup result."""
    for batch in batches:
        for block, keys, counts in zip(batch["block"], batch["keys"], batch["counts"]):
            keys = unpack(keys.as_py())
            counts = (
                unpack(counts.as_py()).to_numpy()
                if counts.is_valid
                else np.zeros(len(keys), np.int8)
            )
            shard_ids = (_hash_keys(keys) % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard_ids, kind="stable").astype(np.int32)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "block": block.as_py(),
                        "shard": int(shard_ids[indices].max(initial=0)),
                        "places": pack(np.diff(indices, prepend=np.int32(0))),
                        "keys": pack(keys.take(indices)),
                        "counts": pack(counts[indices]),
                    }
                    for indices in np.split(
                        order, np.flatnonzero(np.diff(shard_ids[order])) + 1
                    )
                ]
            )


def _hash_keys(keys: pa.Array) -> np.ndarray:
    if pa.types.is_integer(keys.type):
        return pd.util.hash_array(keys.to_numpy())
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, keys.to_pylist()), np.uint64, len(keys)
    )


def _merge_slices(slices: pa.Table) -> pa.Table:
    merged = _MergedKeys(slices)
    arrays = {
        "keys": [pack(merged.keys)],
        "counts": [pack(merged.counts())],
        "size": [merged.keys.nbytes],
    }
    return pa.table({"block": slices["task"][:1], **arrays})


def _restore_key_order(results: pa.Table) -> pa.Array:
    """Return the looked-up values for a key list in its original key order."""
    indices = np.concatenate(
        [np.cumsum(unpack(deltas)) for deltas in results["places"].to_pylist()]
    )
    return pa.concat_arrays(
        [unpack(values) for values in results["values"].to_pylist()]
    ).take(np.argsort(indices))


def _release_memory() -> None:
    """Release unused Arrow pool memory. NumPy allocates separately, so it would add to NumPy's next peak."""
    pa.default_memory_pool().release_unused()


def _to_spark_array(values: pa.Array | np.ndarray) -> pa.Array:
    """Convert the values to an Arrow array with the 32-bit offsets that Spark expects."""
    if isinstance(values, np.ndarray):
        return pa.array(values)
    if pa.types.is_large_list(values.type):
        return values.cast(pa.list_(values.type.value_type))
    return values.cast(pa.binary()) if pa.types.is_large_binary(values.type) else values
