"""Exact item co-occurrence counts that avoid a full self-join of hot groups."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from cartpulse.operators.joins import lookup, materialize_for_size_estimate
from cartpulse.operators.ranking import get_top_k_per_group
from cartpulse.session import get_shuffle_partitions
from cartpulse.sources.workspace import (
    materialize,
    materialize_with_count,
    drop_scratch_tables,
)

# The approximate number of items per block when a group is self-joined.
BLOCK_SIZE = 256

# The maximum number of deferred groups per item. Each costs one membership test per candidate pair.
_MAX_HELD_BACK = 4

_PAIR_COLUMNS = ["item_a", "item_b"]


class CoOccurrence:
    """Finds item pairs that co-occur in at least ``min_support`` groups.

    ``members`` holds distinct rows of ``group_cols`` and ``item``. It is read several times, so it
    should be materialized. ``size_bound`` is an optional upper bound on group size; a bound within
    the block size skips the scan for large groups.

    A group within the block size yields a bounded number of pairs per row. Larger groups use
    prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): for each item, fewer than
    ``min_support`` of its largest groups are deferred, i.e. left out of candidate generation. A
    qualifying pair still co-occurs in some other group, and only those candidates are verified
    against the deferred groups. The largest group is therefore never self-joined. The remaining
    rows of the other large groups are self-joined in blocks, across the cluster. No group is
    dropped or truncated, so the counts are exact.
    """

    def __init__(
        self,
        members: DataFrame,
        group_cols: Sequence[str],
        min_support: int,
        block_size: int = BLOCK_SIZE,
        size_bound: float = math.inf,
    ) -> None:
        if min_support < 2:
            raise ValueError(
                "with min_shared below 2, the result is every pair of every group"
            )
        self._group = list(group_cols)
        self._min_shared = min_support
        self._block_size = block_size
        self._held_per_item = min(min_support - 1, _MAX_HELD_BACK)
        self._in_small = members
        self._stored_meetings: DataFrame | None = None

        group_sizes = members.groupBy(*group_cols).agg(count("*").alias("size"))
        large_groups = group_sizes.where(col("size") > block_size)
        self._has_large = size_bound > block_size and not large_groups.isEmpty()
        if self._has_large:
            members_with_size = lookup(
                members, materialize(large_groups), group_cols, "left"
            )
            self._in_small = members_with_size.where(col("size").isNull()).drop("size")
            self._in_large = materialize(
                members_with_size.where(col("size").isNotNull())
            )
            largest_first = [desc("size"), *group_cols]
            deferred = get_top_k_per_group(
                self._in_large, ["item"], largest_first, self._held_per_item
            )
            self._held = materialize(deferred.select(*group_cols, "item"))
            self._not_held = self._in_large.join(
                self._held, [*group_cols, "item"], "left_anti"
            )

    def pairs(self) -> DataFrame:
        """Return frequent pairs (``item_a`` < ``item_b``) with their ``shared`` group count."""
        counts = self._met().groupBy(*_PAIR_COLUMNS).agg(count("*").alias("shared"))
        if self._has_large:
            is_candidate = col("shared") >= self._min_shared - self._held_per_item
            candidates = materialize(counts.where(is_candidate))
            deferred_counts = self._recovered(candidates).select(
                *_PAIR_COLUMNS, lit(1).alias("shared")
            )
            total = F.sum("shared").alias("shared")
            counts = (
                candidates.union(deferred_counts).groupBy(*_PAIR_COLUMNS).agg(total)
            )
        return counts.where(col("shared") >= self._min_shared)

    def leading_pairs(self, item_sizes: DataFrame, leaders: int) -> DataFrame:
        """Return :meth:`pairs`, pruning most pairs that co-occur only in large groups.

        ``item_sizes`` maps each ``item`` to its ``size``. Items with the same large groups form an
        equivalence class, whose members all share the same number of large groups with any other
        item. That item is paired only with the ``leaders`` smallest items of each class, with ties
        broken by lowest id. This is sufficient for any similarity metric that favors smaller items,
        and keeps the cost linear for two huge, identical groups.
        """
        if not self._has_large:
            return self.pairs()
        remaining_sizes = self._not_held.groupBy(*self._group).count()
        if remaining_sizes.where(col("count") > self._block_size).isEmpty():
            return self.pairs()

        hashes = (bit_xor(xxhash64(lit(seed), *self._group)) for seed in range(2))
        items = self._in_large.groupBy("item").agg(
            array(*hashes).alias("class"), count("*").alias("in_large")
        )
        items = materialize(items.join(item_sizes, "item"))
        by_class = lookup(
            self._in_large.drop("size"), items.select("item", "class"), "item"
        )
        by_class = materialize(
            by_class.selectExpr(*self._group, "class AS item").distinct()
        )
        classes = CoOccurrence(
            by_class, self._group, self._min_shared, self._block_size
        )

        small_group_pairs = self._pair_up(self._in_small, self._in_small, self._group)
        candidates = self._pairs_with_leaders(items, classes, leaders)
        combined = small_group_pairs.select(
            *_PAIR_COLUMNS, lit(1).alias("shared")
        ).union(candidates.select(*_PAIR_COLUMNS, lit(0)))
        counts = combined.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))
        return _add_large_group_counts(counts, items, classes).where(
            col("shared") >= self._min_shared
        )

    def _pairs_with_leaders(
        self, items: DataFrame, classes: CoOccurrence, leaders: int
    ) -> DataFrame:
        """Pair each item with the ``leaders`` smallest items of each class sharing enough groups."""
        class_pairs = materialize(classes.pairs().select(*_PAIR_COLUMNS))
        frequent_classes = (
            items.where(col("in_large") >= self._min_shared).select("class").distinct()
        )
        class_pairs = class_pairs.union(class_pairs.select(*_PAIR_COLUMNS[::-1])).union(
            frequent_classes.select("class", "class")
        )
        top_items = get_top_k_per_group(items, ["class"], ["size", "item"], leaders)
        top_items = materialize(
            top_items.selectExpr("class AS other", "item AS leader")
        )
        candidates = materialize(
            lookup(class_pairs.toDF("class", "other"), top_items, "other")
        )
        return (
            lookup(items, candidates, "class")
            .where("item != leader")
            .select(least("item", "leader"), greatest("item", "leader"))
            .toDF(*_PAIR_COLUMNS)
        )

    @contextmanager
    def meeting_once(self) -> Iterator[None]:
        """Materialize the self-join for :meth:`pairs` and :meth:`occurrences` within this context."""
        self._stored_meetings = materialize(self._met())
        try:
            yield
        finally:
            drop_scratch_tables(self._stored_meetings)
            self._stored_meetings = None

    def occurrences(self, pairs: DataFrame) -> DataFrame:
        """Return every group in which each of the given pairs occurs."""
        pairs = pairs.select(*_PAIR_COLUMNS)
        matched = lookup(self._met(), pairs, _PAIR_COLUMNS, "left_semi")
        return (
            matched.unionByName(self._recovered(pairs)) if self._has_large else matched
        )

    def _met(self) -> DataFrame:
        """Return pair occurrences in groups that are not deferred for either item."""
        if self._stored_meetings is not None:
            return self._stored_meetings
        pairs = self._pair_up(self._in_small, self._in_small, self._group)
        return (
            pairs.union(self._pair_up_in_blocks(self._not_held))
            if self._has_large
            else pairs
        )

    def _pair_up(
        self, left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        left = left.select(*join_keys, col("item").alias("item_a"))
        right = right.select(*join_keys, col("item").alias("item_b"))
        pairs = left.join(right, join_keys).where(col("item_a") < col("item_b"))
        return pairs.select(*self._group, *_PAIR_COLUMNS)

    def _pair_up_in_blocks(self, members: DataFrame) -> DataFrame:
        num_blocks = ceil(count("*") / self._block_size).alias("blocks")
        members = lookup(
            members, members.groupBy(*self._group).agg(num_blocks), self._group
        )
        block_id = pmod(xxhash64("item"), "blocks")
        all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
        join_keys = [*self._group, "block_a", "block_b"]

        def replicate(hashed_col: str, exploded_col: str) -> DataFrame:
            replicas = members.withColumn(hashed_col, block_id).withColumn(
                exploded_col, all_block_ids
            )
            # An explicit count stops AQE from coalescing partitions that only grow in the join.
            return replicas.repartition(
                get_shuffle_partitions(members.sparkSession), *join_keys
            )

        left = replicate("block_a", "block_b")
        right = replicate("block_b", "block_a")
        return self._pair_up(left.hint("merge"), right, join_keys)

    def _recovered(self, pairs: DataFrame) -> DataFrame:
        """Return occurrences of the given pairs in groups deferred for at least one of their items."""

        def match_deferred(
            item_col: str, other_col: str, memberships: DataFrame
        ) -> DataFrame:
            deferred = self._held.withColumnRenamed("item", item_col)
            candidates = lookup(pairs.select(*_PAIR_COLUMNS), deferred, item_col)
            other_members = memberships.withColumnRenamed("item", other_col)
            return lookup(
                candidates, other_members, [*self._group, other_col], "left_semi"
            )

        deferred_for_a = match_deferred("item_a", "item_b", self._in_large)
        deferred_for_b_only = match_deferred("item_b", "item_a", self._not_held)
        return deferred_for_a.unionByName(deferred_for_b_only)


def _add_large_group_counts(
    counts: DataFrame, items: DataFrame, classes: CoOccurrence
) -> DataFrame:
    """Increase each pair's ``shared`` count by the number of large groups its classes share."""
    counts = materialize(counts)
    for item_col in _PAIR_COLUMNS:
        item_classes = items.select("item", "class", "in_large").toDF(
            item_col, f"of_{item_col}", f"in_{item_col}"
        )
        counts = lookup(counts, item_classes, item_col, "left")
    classes_differ = col("of_item_a") != col("of_item_b")
    class_pair = when(classes_differ, sort_array(array("of_item_a", "of_item_b")))
    shared = col("shared") + when(~classes_differ, col("in_item_a")).otherwise(0)
    counts = materialize(
        counts.select(
            *_PAIR_COLUMNS, shared.alias("shared"), class_pair.alias("classes")
        )
    )

    required_pairs = (
        counts.select(col("classes")[0], col("classes")[1])
        .toDF(*_PAIR_COLUMNS)
        .dropna()
    )
    occurrences = classes.occurrences(materialize(required_pairs.distinct()))
    class_pair_counts = occurrences.groupBy(
        array(*_PAIR_COLUMNS).alias("classes")
    ).count()
    total = col("shared") + zeroifnull("count")
    joined = lookup(counts, materialize(class_pair_counts), "classes", "left")
    return joined.select(*_PAIR_COLUMNS, total.alias("shared"))


def frequent_sets(
    members: DataFrame,
    group_cols: Sequence[str],
    min_support: int,
    block_size: int = BLOCK_SIZE,
    size_bound: float = math.inf,
) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_support`` groups.

    Returns the sorted ``items`` and their support count, ``shared``.

    As in Apriori, itemsets grow by one item per pass. Two frequent itemsets that differ only in
    their last item form a candidate, so each pass is a :class:`CoOccurrence` of itemsets keyed by
    group and common prefix. Unlike an FP-tree, this never needs a whole group, or the list of all
    items, on a single node.
    """
    frequent_items = members.groupBy("item").count().where(col("count") >= min_support)
    members = lookup(
        members,
        materialize_for_size_estimate(frequent_items.select("item")),
        "item",
        "left_semi",
    )
    members = materialize(members.select(*group_cols, array("item").alias("item")))
    extended_itemset = array_append("item_a", element_at("item_b", -1))

    levels, join_keys = [], list(group_cols)
    while True:
        cooccurrence = CoOccurrence(
            members, join_keys, min_support, block_size, size_bound
        )
        with cooccurrence.meeting_once():
            pairs, pair_count = materialize_with_count(cooccurrence.pairs())
            levels.append(pairs.select(extended_itemset.alias("items"), "shared"))
            # An itemset of size n is frequent only if all n of its subsets of size n - 1 are.
            if pair_count < len(levels) + 2:
                return reduce(DataFrame.union, levels)
            columns = (
                *group_cols,
                col("item_a").alias("prefix"),
                extended_itemset.alias("item"),
            )
            next_members = materialize(cooccurrence.occurrences(pairs).select(*columns))
        drop_scratch_tables(members)
        members = next_members
        join_keys = [*group_cols, "prefix"]
