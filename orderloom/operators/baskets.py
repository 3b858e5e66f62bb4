"""Exact item co-occurrence statistics for baskets of any size.

Pair generation is quadratic in basket size, so the largest (*wide*) baskets use an inverted index
instead. Each item maps to the wide baskets that contain it, and intersecting these posting lists
gives an itemset's support among them. Where a self-join is required, each basket is split into
tiles of bounded size that are distributed across tasks.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import explode_records, union_all
from orderloom.operators.joins import lookup
from orderloom.operators.ordered import OrderedRows
from orderloom.runtime import checkpoint, materialize

LARGE_BASKET_SIZE = 64
TILE_SIZE = 256


@dataclass(frozen=True)
class Baskets:
    """Distinct basket-item memberships.

    ``members`` has ``basket``, ``item``, the basket's ``size`` and, for wide baskets, ``wide_no``
    (rank by descending size). ``items`` has each ``item`` and its support count, ``baskets``.
    ``in_wide`` is the inverted index from each item in a wide basket to its sorted ``wide_nos``.
    """

    members: DataFrame
    items: DataFrame
    in_wide: DataFrame
    tile_size: int = TILE_SIZE

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        wide_size: int = LARGE_BASKET_SIZE,
        tile_size: int = TILE_SIZE,
    ) -> "Baskets":
        """Build baskets from non-null basket-item pairs.

        A basket larger than ``wide_size`` is wide if its size exceeds its rank by descending size;
        otherwise a self-join is cheaper. This bounds each posting list by the square root of the
        membership count. ``wide_size`` and ``tile_size`` affect performance only, never results.
        """
        pairs = checkpoint(
            df.select(basket_col, item_col).toDF("basket", "item").distinct()
        )
        sizes = pairs.groupBy("basket").agg(F.count("*").alias("size"))
        large_baskets = sizes.where(F.col("size") > wide_size).withColumn(
            "descending", -F.col("size")
        )
        ranked = OrderedRows.of(large_baskets, [], ["descending", "basket"]).sum_before(
            wide_no=F.lit(1)
        )
        wide_baskets = ranked.rows.where("wide_no < size").select("basket", "wide_no")
        members = checkpoint(
            lookup(pairs, sizes.join(wide_baskets, "basket", "left"), "basket")
        )
        postings = (
            members.dropna()
            .groupBy("item")
            .agg(F.sort_array(F.collect_list("wide_no")))
        )
        items = members.groupBy("item").agg(F.count("*").alias("baskets"))
        return cls(
            members, items, materialize(postings.toDF("item", "wide_nos")), tile_size
        )

    def count(self) -> Column:
        """Return the number of baskets as a scalar subquery."""
        return self.members.agg(F.count_distinct("basket")).scalar()

    def frequent_sets(self, min_baskets: int, max_size: int) -> DataFrame:
        """Return itemsets of up to ``max_size`` items with a support of at least ``min_baskets``.

        Each row has a sorted ``items`` array and its support count, ``baskets``. Candidates are
        generated level by level, as in Apriori, from two frequent itemsets that share a basket
        and differ only in their last item.
        """
        frequent_items = self.items.where(F.col("baskets") >= min_baskets)
        # An itemset absent from narrow baskets must reach minimum support in wide ones, and is
        # generated from the smallest of them. So prune an item from a wide basket unless it
        # reaches minimum support across that basket and the larger ones.
        rank_thresholds = frequent_items.join(self.in_wide, "item", "left").select(
            "item", F.get("wide_nos", min_baskets - 1).alias("enough_from")
        )
        occurrences = (
            lookup(self.members.where("size > 1"), rank_thresholds, "item")
            .where("wide_no is null or wide_no >= enough_from")
            .select("basket", "size", "wide_no", F.array("item").alias("item"))
        )
        levels = [frequent_items.select(F.array("item").alias("item"), "baskets")]
        for itemset_size in range(2, max_size + 1):
            is_last_level = itemset_size == max_size
            candidates = self._grow(occurrences, itemset_size)
            candidates = candidates if is_last_level else checkpoint(candidates)
            narrow_support = candidates.groupBy("item").agg(
                F.count_if(F.isnull("wide_no")).alias("narrow")
            )
            frequent_itemsets = (
                self._with_wide_count(narrow_support, itemset_size)
                .selectExpr("item", "narrow + wide as baskets")
                .where(F.col("baskets") >= min_baskets)
            )
            if not is_last_level:
                frequent_itemsets = checkpoint(frequent_itemsets)
                occurrences = checkpoint(
                    lookup(candidates, frequent_itemsets, "item", "left_semi")
                )
            levels.append(frequent_itemsets)
        return union_all(levels).withColumnRenamed("item", "items")

    def neighbour_counts(self) -> DataFrame:
        """Count distinct co-occurring items (``neighbours``) per ``item``, omitting zero counts."""
        narrow_pairs = self._pairs(self.members.where("size > 1 and wide_no is null"))
        narrow_only = (
            self._with_wide_count(
                narrow_pairs.selectExpr("array(a.item, b.item) as item").distinct(), 2
            )
            .where("wide = 0")
            .select(F.explode("item").alias("item"), F.lit(1).alias("neighbours"))
        )
        # Items with identical posting lists have the same wide-basket neighbours, so use the
        # smallest item as the representative of each equivalence class.
        classes = self.in_wide.groupBy("wide_nos").agg(
            F.min("item").alias("class"), F.count("*").alias("members")
        )
        representatives = classes.selectExpr("class as item", "members")
        inter_class = (
            self._pairs(lookup(self.members.dropna(), representatives, "item"))
            .selectExpr(
                "a.item as a", "b.item as b", "a.members as in_a", "b.members as in_b"
            )
            .distinct()
            .select(
                explode_records(
                    {"class": F.col(src), "neighbours": F.col(f"in_{dst}")}
                    for src, dst in ("ab", "ba")
                )
            )
        )
        intra_class = classes.selectExpr("class", "members - 1 as neighbours")
        neighbours = F.sum("neighbours").alias("neighbours")
        class_counts = (
            inter_class.unionByName(intra_class).groupBy("class").agg(neighbours)
        )
        wide_counts = lookup(
            self.in_wide, classes.join(class_counts, "class"), "wide_nos"
        )
        counts = narrow_only.union(wide_counts.select("item", "neighbours"))
        return counts.groupBy("item").agg(neighbours).where("neighbours > 0")

    def _with_wide_count(self, itemsets: DataFrame, itemset_size: int) -> DataFrame:
        """Add ``wide``, the number of wide baskets that contain the whole itemset in ``item``."""
        posting_cols = [f"list_{index}" for index in range(itemset_size)]
        for index, name in enumerate(posting_cols):
            members = itemsets.withColumn("member", F.col("item")[index])
            itemsets = lookup(
                members, self.in_wide.toDF("member", name), "member", "left"
            )
        wide_support = F.zeroifnull(
            F.array_size(reduce(F.array_intersect, posting_cols))
        )
        return itemsets.withColumn("wide", wide_support).drop("member", *posting_cols)

    def _grow(self, occurrences: DataFrame, itemset_size: int) -> DataFrame:
        """Generate per-basket candidates of ``itemset_size`` from the previous level's itemsets."""
        with_prefix = occurrences.withColumn(
            "stem", F.slice("item", 1, itemset_size - 2)
        )
        return self._pairs(with_prefix, also_on=("stem",)).select(
            "a.basket",
            "a.size",
            "a.wide_no",
            F.array_append("a.item", F.element_at("b.item", -1)).alias("item"),
        )

    def _pairs(self, df: DataFrame, also_on: tuple[str, ...] = ()) -> DataFrame:
        """Self-join rows within each basket into structs ``a`` and ``b``, with ``a.item < b.item``.

        Each basket's rows are hashed into buckets, and each bucket pair joins as a separate tile.
        """
        num_buckets = F.ceil(F.col("size") / self.tile_size)
        bucket = F.pmod(F.xxhash64("item"), num_buckets)
        all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
        join_keys = ["basket", *also_on]
        left = df.select(
            *join_keys,
            bucket.alias("i"),
            all_buckets.alias("j"),
            F.struct("*").alias("a"),
        )
        right = df.select(
            *join_keys,
            all_buckets.alias("i"),
            bucket.alias("j"),
            F.struct("*").alias("b"),
        )
        return (
            left.join(right, [*join_keys, "i", "j"])
            .where("a.item < b.item")
            .select("a", "b")
        )
