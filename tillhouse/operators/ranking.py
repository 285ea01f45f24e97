"""Latest-record deduplication, top-N ranking and exact order statistics per group."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    map_from_arrays,
    max_by,
    struct,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.running import with_range_blocks, with_running_aggregates


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``, with nulls sorting lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a skewed group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return each group's top ``n`` rows by descending ``value_col``, including ties, ranked in ``rank_col``.

    Ranking distinct values instead of rows keeps even a large number of tied rows distributed.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    top_values = top_n_per_group(counts, keys, [desc(value_col)], n, rank_col)
    num_greater = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(desc(value_col))
    ) - col("_rows")
    ranks = top_values.select(
        *keys, value_col, (num_greater + 1).alias(rank_col)
    ).filter(col(rank_col) <= n)
    return lookup(
        df, ranks.withColumn(rank_col, col(rank_col).cast("int")), [*keys, value_col]
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Callable[[Column], Column]],
    weight_col: str | None = None,
) -> DataFrame:
    """Return each group's non-null ``value_count`` and its values at the given sorted positions.

    ``positions`` maps each output column name to a function from that count to a 1-based position in
    ascending order. Each row counts once, unless ``weight_col`` provides a frequency weight.
    """
    frequency = F.sum(weight_col) if weight_col else count("*")
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(frequency.alias("_rows"))
    )
    counts = with_range_blocks(counts, *keys, value_col)
    sizes = counts.groupBy(*keys).agg(F.sum("_rows").alias("value_count"))
    ranked = lookup(
        with_running_aggregates(
            counts, keys, [value_col], sums={"_smaller": col("_rows")}
        ),
        sizes,
        keys,
    )
    return ranked.groupBy(*keys, "value_count").agg(
        *[
            F.max(
                when(col("_smaller") < position_fn(col("value_count")), col(value_col))
            ).alias(name)
            for name, position_fn in positions.items()
        ]
    )


def medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return ``value_count`` and the exact ``median`` per group, averaging the middle two values for even counts."""
    middle_values = order_statistics(
        df,
        keys,
        value_col,
        {"low": lambda n: floor((n + 1) / 2), "high": lambda n: floor(n / 2) + 1},
        weight_col,
    )
    return middle_values.select(
        *keys, "value_count", ((col("low") + col("high")) / 2).alias("median")
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Add a quantile score per metric: 1 + floor(``num_quantiles`` * fraction of rows with a smaller value).

    Scores are computed by counting the quantile boundaries that a value exceeds, which avoids ranking
    every row. All metrics must be non-null and have the same type.
    """
    positions = {
        f"cut_{k}": lambda n, k=k: ceil(n * k / num_quantiles)
        for k in range(1, num_quantiles)
    }
    unpivoted = df.select(
        explode(map_from_arrays(lit(list(metrics)), array(*metrics.values())))
    )
    boundaries = {
        row.key: row
        for row in order_statistics(unpivoted, ["key"], "value", positions).collect()
    }
    exceeded = {
        name: [(metrics[name] > row[cut]).cast("int") for cut in positions]
        for name, row in boundaries.items()
    }
    return df.withColumns(
        {name: sum(exceeded.get(name, []), lit(1)) for name in metrics}
    )
