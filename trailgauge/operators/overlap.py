"""Exact set similarity join that avoids generating all pairs of owners for high-frequency (hot) items.

Each set's items are ordered by ascending frequency.

* Two sets that share n items share at least two before their last n - 2, so those last, most frequent items never
  generate candidates (prefix filtering: Chaudhuri, Ganti and Kaushik 2006; Wang, Li and Feng 2012). The smaller set of
  a pair must share more of its items, so its prefix is shorter still (Xiao, Wang, Lin and Yu 2008).
* A hot item that remains in the prefix is not used as a join key on its own, only combined with a second hot item of
  the same set. A set too large for that, with more items than the hot item has owners, is joined to those owners
  directly instead (size-aware join: Deng, Tao and Li 2018).
* Sets that still share a join key are compared in salted blocks, so that no single task processes all their pairs.

Nothing is capped or sampled, so no qualifying pair is missed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgauge.operators.relational import lookup
from trailgauge.storage.scratch import materialize

# An item with more owners than this is treated as hot. Affects performance only, never the result.
HOT_ITEM_THRESHOLD = 100
# Floating-point tolerance, so that a product such as 0.1 * 30 is not treated as greater than 3.
EPSILON = 1e-9


def find_shared_items(
    memberships: DataFrame,
    *,
    min_overlap: int = 2,
    min_jaccard: float = 0.0,
    min_size: int = 1,
    crowd: int = HOT_ITEM_THRESHOLD,
) -> DataFrame:
    """Return every ``item`` shared by candidate owner pairs ``a`` < ``b``, including all pairs meeting the thresholds.

    ``memberships`` must contain distinct (owner, item) rows. ``both_sizes`` is the sum of the two sets' sizes.
    The result may include pairs below the thresholds; the caller filters them out after counting their items.
    """
    if min_overlap < 2:
        raise ValueError("pairs must be required to share at least two items")
    ranked = materialize(
        _rank_memberships(
            materialize(memberships.toDF("owner", "item")),
            min_overlap,
            min_jaccard,
            min_size,
            crowd,
        )
    )
    prefix_items = ranked.filter("proposes")
    candidates = (
        _candidates_by_single_item(prefix_items, min_jaccard)
        .union(_candidates_by_item_pair(prefix_items, min_jaccard, crowd))
        .distinct()
    )

    # Expand only the smaller set of each pair into items, so a large set is not replicated for each of its partners.
    sized_pairs = candidates.select(
        F.col("smaller.owner").alias("owner"),
        F.col("larger.owner").alias("partner"),
        (F.col("smaller.size") + F.col("larger.size")).alias("both_sizes"),
    )
    owner_items = ranked.select("owner", "item")
    shared_items = lookup(sized_pairs, owner_items, ["owner"]).join(
        owner_items.toDF("partner", "item"), ["partner", "item"], "left_semi"
    )
    pair_cols = F.least("owner", "partner").alias("a"), F.greatest(
        "owner", "partner"
    ).alias("b")
    return shared_items.select(*pair_cols, "both_sizes", "item")


def _required_overlap(size: Column, other_size: Column, min_jaccard: float) -> Column:
    """Return the minimum number of items that sets of these sizes must share to reach ``min_jaccard``."""
    return F.ceil(min_jaccard / (1 + min_jaccard) * (size + other_size) - EPSILON)


def _rank_memberships(
    memberships: DataFrame,
    min_overlap: int,
    min_jaccard: float,
    min_size: int,
    hot_threshold: int,
) -> DataFrame:
    """Rank shareable memberships by frequency. ``remaining`` counts the owner's items that are at least as frequent."""
    with_frequency = lookup(
        memberships,
        memberships.groupBy("item").agg(F.count("*").alias("holders")),
        ["item"],
    )
    # The windows run over one row per distinct item frequency, so partitions stay small even for very large sets.
    owner_window = Window.partitionBy("owner")
    is_shared = F.col("holders") > 1
    min_partner_size = F.greatest(F.lit(min_size), min_jaccard * F.col("size"))
    frequency_stats = (
        with_frequency.groupBy("owner", "holders")
        .agg(F.count("*").alias("items"))
        .withColumns(
            {
                "size": F.sum("items").over(owner_window),
                "shareable": F.sum(F.when(is_shared, F.col("items"))).over(
                    owner_window
                ),
                "remaining": F.sum("items").over(
                    owner_window.orderBy(F.desc("holders"))
                ),
            }
        )
        .withColumns(
            {
                "needed": F.greatest(
                    F.lit(min_overlap),
                    _required_overlap(F.col("size"), min_partner_size, min_jaccard),
                ),
                "is_crowded": F.col("holders")
                > F.greatest(F.lit(hot_threshold), "size"),
            }
        )
        .withColumn("proposes", F.col("remaining") >= F.col("needed") - 1)
        .withColumn(
            "in_crowds",
            F.bool_or(F.col("is_crowded") & F.col("proposes")).over(owner_window),
        )
        .filter(
            is_shared
            & (F.col("size") >= min_size)
            & (F.col("shareable") >= F.col("needed"))
        )
    )
    return lookup(
        with_frequency.filter(is_shared),
        frequency_stats.drop("items", "shareable"),
        ["owner", "holders"],
    )


def _join_candidates(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    dedup_condition: Column,
    min_jaccard: float,
) -> DataFrame:
    """Join owners on ``join_keys``, keeping pairs with enough remaining items to reach ``min_jaccard``."""
    set_info = F.struct(
        F.struct("size", "owner").alias("set"), "remaining", "is_crowded", "in_crowds"
    )
    joined = lookup(
        right.select(*join_keys, set_info.alias("right")),
        left.select(*join_keys, set_info.alias("left")),
        join_keys,
    )
    required_overlap = _required_overlap(
        F.col("left.set.size"), F.col("right.set.size"), min_jaccard
    )
    max_overlap = F.least(
        "left.set.size", "right.set.size", "left.remaining", "right.remaining"
    )
    return joined.filter(dedup_condition & (max_overlap >= required_overlap)).select(
        F.least("left.set", "right.set").alias("smaller"),
        F.greatest("left.set", "right.set").alias("larger"),
        (F.col("left.in_crowds") & F.col("right.in_crowds")).alias("both_in_crowds"),
    )


def _candidates_by_single_item(
    prefix_items: DataFrame, min_jaccard: float
) -> DataFrame:
    """Generate candidate pairs that match on two non-hot items, or on one if their second match could be a hot item."""
    # Add 1 because by its second match a pair has already shared one earlier item.
    memberships = prefix_items.withColumn("remaining", F.col("remaining") + 1)
    dedup_condition = F.col("right.is_crowded") | (
        F.col("left.set.owner") < F.col("right.set.owner")
    )
    matches = _join_candidates(
        memberships.filter(~F.col("is_crowded")),
        memberships,
        ["item"],
        dedup_condition,
        min_jaccard,
    )
    match_counts = matches.groupBy("smaller", "larger", "both_in_crowds").agg(
        F.count("*").alias("meetings")
    )
    return match_counts.filter("meetings > 1 OR both_in_crowds").select(
        "smaller", "larger"
    )


def _candidates_by_item_pair(
    prefix_items: DataFrame, min_jaccard: float, block_size: int
) -> DataFrame:
    """Generate candidate pairs whose two least frequent shared items are both hot."""
    hot_items = prefix_items.filter("is_crowded").withColumn(
        "place", F.struct("holders", "item")
    )
    first_items = hot_items.filter(F.col("remaining") >= F.col("needed"))
    second_items = hot_items.select("owner", F.col("place").alias("later_place"))
    item_pairs = lookup(first_items, second_items, ["owner"]).filter(
        F.col("place") < F.col("later_place")
    )
    smaller_set_pairs = item_pairs.filter(
        F.col("remaining")
        >= _required_overlap(F.col("size"), F.col("size"), min_jaccard)
    )

    join_keys = ["place", "later_place"]
    block_counts = materialize(
        smaller_set_pairs.groupBy(*join_keys).agg(
            F.ceil(F.count("*") / block_size).alias("blocks")
        )
    )
    left = lookup(smaller_set_pairs, block_counts, join_keys).withColumn(
        "block", F.pmod(F.xxhash64("owner"), "blocks") + 1
    )
    right = lookup(item_pairs, block_counts, join_keys).withColumn(
        "block", F.explode(F.sequence(F.lit(1), "blocks"))
    )
    # Force a sort-merge join, because only a shuffle distributes the blocks across tasks.
    matches = _join_candidates(
        left.hint("merge"),
        right,
        [*join_keys, "block"],
        F.col("left.set") < F.col("right.set"),
        min_jaccard,
    )
    return matches.select("smaller", "larger")
