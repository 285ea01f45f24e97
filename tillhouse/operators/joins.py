"""Joins for large DataFrames with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from tillhouse.operators.running import with_range_blocks, with_running_aggregates
from tillhouse.session import materialize

ROWS_PER_TILE = 1_000

# The BUSY_KEYS keys with the most states are split into time slots of about STATES_PER_SLOT states each.
BUSY_KEYS = 100_000
STATES_PER_SLOT = 16


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, using null-safe equality.

    Spark broadcasts the table if it is small at runtime, and otherwise splits skewed partitions across
    tasks. Skew handling requires both sides to come directly from a shuffle, which is not the case for
    a table just aggregated by the join key. Null-safe equality forces that shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_membership_flag(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows with a match in ``keys_df``. Duplicate keys do not duplicate rows."""
    distinct_keys = keys_df.distinct().withColumn(flag_col, lit(True))
    return lookup(df, distinct_keys, keys_df.columns, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def join_in_tiles(
    left: DataFrame, right: DataFrame, on: str, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Perform a salted inner join for keys that may be skewed on both sides.

    Such a key can be expensive to join yet too small in bytes for Spark to split. Its right-side rows
    are salted into tiles, and its left-side rows are replicated to every tile.
    """
    hot_keys = (
        right.groupBy(on)
        .agg(ceil(count("*") / rows_per_tile).alias("_tiles"))
        .filter(col("_tiles") > 1)
    )
    num_tiles = coalesce("_tiles", lit(1))
    salted = lookup(right, hot_keys, on, "left").withColumn(
        "_tile", pmod(xxhash64(*right.columns), num_tiles)
    )
    replicated = lookup(left, hot_keys, on, "left").withColumn(
        "_tile", explode(sequence(lit(0), num_tiles - 1))
    )
    return (
        replicated.drop("_tiles")
        .join(salted.drop("_tiles"), [on, "_tile"])
        .drop("_tile")
    )


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` to each event from the latest state for its key at or before the event time.

    ``states`` must have one row per key and time; a null time means valid from the beginning. States are
    converted to validity intervals and joined to events once, on key and time slot. Only the hottest keys
    get multiple slots, so the slot metadata is bounded in size and can be broadcast.
    """
    time_value = (
        unix_micros(time_col)
        if isinstance(states.schema[time_col].dataType, TimestampType)
        else col(time_col)
    )
    start, end = col("_since"), col("_until")
    latest_first = [start.desc_nulls_last()]
    states = with_range_blocks(
        states.select(key, time_value.alias("_since"), value_col), key, *latest_first
    )
    intervals = with_running_aggregates(
        states, [key], latest_first, maxima={"_until": -start}
    ).withColumn("_until", -end)

    num_slots = ceil(count(start) / STATES_PER_SLOT).alias("_slots")
    key_stats = states.groupBy(key).agg(
        num_slots, F.min(start).alias("_first"), F.max(start).alias("_last")
    )
    hot_keys = broadcast(
        materialize(
            key_stats.filter("_slots > 1").orderBy(desc("_slots")).limit(BUSY_KEYS)
        )
    )

    def get_slot(timestamp: Column) -> Column:
        fraction = (timestamp - col("_first")) / (col("_last") - col("_first"))
        return coalesce(
            floor(least(greatest(fraction, lit(0)), lit(1)) * col("_slots")), lit(0)
        )

    slots = sequence(
        get_slot(coalesce(start, "_first")), get_slot(coalesce(end, "_last"))
    )
    intervals = lookup(intervals, hot_keys, key, "left").select(
        key, start, end, value_col, explode(slots).alias("_slot")
    )
    intervals = intervals.withColumnsRenamed({key: "_key", "_slot": "_period_slot"})
    join_condition = [
        col(key).eqNullSafe(col("_key")),
        col("_slot") == col("_period_slot"),
        start.isNull() | (start <= time_value),
        end.isNull() | time_value.isNull() | (time_value < end),
    ]
    slotted_events = lookup(events, hot_keys, key, "left").select(
        *events.columns, get_slot(time_value).alias("_slot")
    )
    return slotted_events.join(intervals, join_condition, "left").select(
        *events.columns, value_col
    )
