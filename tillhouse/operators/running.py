"""Running sums and maxima over groups of any size.

A plain window sends an entire group to one task. To avoid this, each group is split into ordered
blocks: one small window runs over the per-block aggregates, and a second runs within each block,
seeded with the aggregate of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id

from tillhouse.session import materialize


def with_range_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` and add the partition ID as ``block``.

    Spark resamples the range boundaries for every plan, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums (initially 0) and maxima (initially null) per group, excluding the current row.

    ``df`` needs a ``block`` column that is non-decreasing along ``order_by`` within each group; see
    ``with_range_blocks``. To get the previous row, take the maximum of a struct led by the sort columns.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    values_df = df.withColumns({**sums, **maxima})

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: aggregate.over(preceding_window)
            for name, aggregate in aggregates.items()
        }

    block_offsets = (
        values_df.groupBy(*keys, "block")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("block")))
    )
    return (
        values_df.withColumn("_is_row", lit(True))
        .unionByName(
            block_offsets.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, "block").orderBy("_is_row", *order_by)
            )
        )
        .filter("_is_row")
        .drop("_is_row")
        .withColumns({name: coalesce(name, lit(0)) for name in sums})
    )
