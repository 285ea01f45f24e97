"""Exact frequent pair and itemset mining for baskets of any size."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    least,
    lit,
    posexplode,
    size,
    sort_array,
)

from tillhouse.operators.joins import join_in_tiles, lookup, with_membership_flag
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.session import materialize

# A basket with up to this many items, including duplicates, is stored in a single row.
MAX_SMALL_BASKET_SIZE = 500


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size: ``small`` has one sorted array per basket, ``large`` has one row per item."""

    small: DataFrame
    large: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_col: str,
        items_col: str,
        small_basket: int = MAX_SMALL_BASKET_SIZE,
    ) -> Baskets:
        """Build baskets by merging and deduplicating the ``items_col`` arrays for each ``basket_col`` value."""
        arrays = df.select(
            col(basket_col).alias("basket"), col(items_col).alias("items")
        ).filter(size("items") > 0)
        sizes = arrays.groupBy("basket").agg(F.sum(size("items")).alias("size"))
        large_sizes = materialize(sizes.filter(col("size") > small_basket))
        merged_items = sort_array(array_distinct(flatten(collect_list("items"))))
        small = (
            lookup(arrays, large_sizes, "basket", "anti")
            .groupBy("basket")
            .agg(merged_items.alias("items"))
        )
        large = lookup(arrays, large_sizes, "basket").select(
            "basket", "size", explode("items").alias("item")
        )
        return cls(
            materialize(small),
            large.limit(0) if large_sizes.isEmpty() else materialize(large.distinct()),
        )

    def members(self) -> DataFrame:
        """Return one row per ``basket`` and ``item``."""
        return self.small.select("basket", explode("items").alias("item")).unionByName(
            self.large.drop("size")
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return (
            self.small.select("basket")
            .union(self.large.select("basket").distinct())
            .count()
        )

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        return self.members().groupBy("item").agg(F.count("*").alias("baskets"))

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return pairs ``item_a < item_b`` found in at least ``min_support`` baskets, with their ``baskets`` count.

        Excluding each item's ``min_support - 1`` largest baskets from candidate generation loses no frequent
        pair. The largest baskets thus avoid a self-join and are only probed for candidates found elsewhere.
        """
        pairs = _explode_head_tail(self.small, "items").selectExpr(
            "first AS item_a", "explode(items) AS item_b"
        )
        if self.large.isEmpty():
            return _count_pairs(pairs).filter(col("baskets") >= min_support)

        excluded = materialize(
            top_n_per_group(
                self.large, ["item"], [desc("size"), "basket"], min_support - 1, "place"
            )
        )
        included = self.large.join(excluded, ["basket", "item"], "anti")
        join_sides = [
            included.select("basket", col("item").alias(name)) for name in pairs.columns
        ]
        large_pairs = (
            join_in_tiles(*join_sides, "basket")
            .filter("item_a < item_b")
            .drop("basket")
        )
        pair_counts = self._with_baskets_sat_out(
            _count_pairs(pairs.unionByName(large_pairs)), excluded, min_support
        )
        return pair_counts.filter(col("baskets") >= min_support)

    def frequent_sets(self, min_support: int) -> DataFrame:
        """Return sorted itemsets of two or more ``items`` whose ``baskets`` count is at least ``min_support``.

        Itemsets grow by one item per iteration. Each projected row holds a frequent prefix and the basket
        suffix (``rest``) that could extend it. Suffixes keep only items that are frequent with that prefix,
        and identical rows are merged.
        """
        is_frequent = col("baskets") >= min_support
        projected = (
            lookup(
                self.members(), self.item_counts().filter(is_frequent), "item", "semi"
            )
            .groupBy("basket")
            .agg(sort_array(collect_list("item")).alias("rest"))
            .select(
                F.slice("rest", 1, 0).alias("items"), "rest", lit(1).alias("baskets")
            )
        )
        frequent_by_level = []
        while True:
            prefixes = _explode_head_tail(projected, "rest").withColumn(
                "items", array_append("items", col("first"))
            )
            prefixes = materialize(_sum_baskets(prefixes, "items", "rest"))
            candidates = _sum_baskets(
                prefixes.withColumn("item", explode("rest")), "items", "item"
            )
            frequent_by_level.append(materialize(candidates.filter(is_frequent)))
            extensions = (
                frequent_by_level[-1]
                .groupBy("items")
                .agg(collect_list("item").alias("choices"))
            )
            extensions = extensions.filter(size("choices") > 1)
            if extensions.isEmpty():
                itemsets = reduce(DataFrame.unionByName, frequent_by_level)
                return itemsets.select(
                    array_append("items", col("item")).alias("items"), "baskets"
                )
            projected = lookup(prefixes, extensions, "items").select(
                "items", array_intersect("rest", "choices").alias("rest"), "baskets"
            )

    def _with_baskets_sat_out(
        self, pairs: DataFrame, excluded: DataFrame, min_support: int
    ) -> DataFrame:
        """Add matches in the excluded baskets to the counts of pairs that can still reach ``min_support``."""
        excluded_by_item = excluded.groupBy("item").agg(collect_list("basket"))
        for side in "ab":
            pairs = lookup(
                pairs,
                excluded_by_item.toDF(f"item_{side}", f"out_{side}"),
                f"item_{side}",
                "left",
            )
        max_uncounted = least(
            *[coalesce(array_size(name), lit(0)) for name in ("out_a", "out_b")]
        )
        probes = (
            pairs.filter(col("baskets") + max_uncounted >= min_support)
            .withColumn("basket", explode_outer(array_union("out_a", "out_b")))
            .withColumn(
                "item", expr("if(array_contains(out_a, basket), item_b, item_a)")
            )
        )
        return (
            with_membership_flag(probes, self.large.drop("size"), "is_shared")
            .groupBy("item_a", "item_b")
            .agg((F.max("baskets") + count_if("is_shared")).alias("baskets"))
        )


def _explode_head_tail(df: DataFrame, array_col: str) -> DataFrame:
    """Explode every element but the last into ``first``, replacing ``array_col`` with the elements after it."""
    tail = F.slice(array_col, col("_position") + 2, size(array_col))
    exploded = df.select("*", posexplode(array_col).alias("_position", "first"))
    return (
        exploded.filter(col("_position") < size(array_col) - 1)
        .withColumn(array_col, tail)
        .drop("_position")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))


def _sum_baskets(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))
