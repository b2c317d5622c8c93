"""Link items that co-occur in baskets without enumerating all item pairs per basket.

Two items are linked if they share at least two baskets and the Jaccard similarity of their basket
sets meets a threshold. The result is exact and combines two methods.

Rare items, the long tail, have so few baskets that any two shared baskets meet the threshold. They
are grouped by basket pair, and each is linked only to the minimum item of its group.

Common items are matched using the prefix, length and positional filters of Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008). An item needs a known minimum
overlap with any match, so it can defer one basket fewer than that and still find every match in
the remaining prefix. It defers its widest baskets, which are checked afterwards only for the
candidate pairs that can still qualify. Identical baskets are deduplicated and weighted by count.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from millrace.operators.joins import balanced_join
from millrace.workspace import materialize

_MIN_SHARED_BASKETS = 2
# Caps the number of basket pairs per rare item. An item with more baskets is treated as common.
_MAX_RARE_ITEM_BASKETS = 32


def find_cooccurrence_links(memberships: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return (``item``, ``partner``) edges with the same connectivity as all qualifying pairs.

    ``memberships`` holds distinct (``item``, ``basket``) pairs and is read twice.
    """
    with_limits = materialize(_with_width_limits(memberships, min_jaccard), "members")
    max_rare_size = min(math.floor(1 / min_jaccard) + 1, _MAX_RARE_ITEM_BASKETS)
    rare_links = _link_by_basket_pair(with_limits.filter(col("size") <= max_rare_size))

    max_overlap = col("shared") + col("set_aside")
    cooccurrences = _count_cooccurrences(with_limits, max_rare_size, min_jaccard)
    candidates = materialize(
        cooccurrences.filter(_meets_thresholds(max_overlap, min_jaccard)), "candidates"
    )
    overlaps = candidates.join(
        _count_shared_deferred_baskets(with_limits, candidates),
        ["item", "partner"],
        "left",
    )
    total_overlap = col("shared") + coalesce("shared_aside", lit(0))
    common_links = overlaps.filter(
        _meets_thresholds(total_overlap, min_jaccard)
    ).select("item", "partner")
    return rare_links.unionByName(common_links)


def _with_width_limits(memberships: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Add each basket's ``width``, and each item's ``size``, ``max_width`` and ``set_aside``.

    An item's baskets wider than ``max_width`` are deferred. The limit is derived from a per-item
    histogram of basket widths, which avoids sorting a popular item's baskets in a single task.
    Items and baskets too small to form a link are dropped.
    """
    widths = memberships.groupBy("basket").agg(F.count("*").alias("width"))
    memberships = materialize(balanced_join(memberships, widths, ["basket"]), "members")

    item_window = Window.partitionBy("item")
    histogram = memberships.groupBy("item", "width").count()
    histogram = histogram.withColumns(
        {
            "size": F.sum("count").over(item_window),
            "wider": F.sum("count").over(item_window.orderBy(desc("width")))
            - col("count"),
        }
    )
    num_wider, size = col("wider"), col("size")
    below_min_overlap = (num_wider < _MIN_SHARED_BASKETS) | ~_ratio_at_least(
        num_wider, min_jaccard, size
    )
    limits = (
        histogram.filter(below_min_overlap & (size >= _MIN_SHARED_BASKETS))
        .groupBy("item", "size")
        .agg(F.min("width").alias("max_width"), F.max("wider").alias("set_aside"))
    )
    return balanced_join(memberships.filter(col("width") > 1), limits, ["item"])


def _link_by_basket_pair(rare_memberships: DataFrame) -> DataFrame:
    """Link each item to the minimum item that shares the same pair of baskets."""
    baskets = rare_memberships.groupBy("item").agg(
        collect_list("basket").alias("baskets")
    )
    pairs = materialize(
        baskets.select("item", "baskets", explode("baskets").alias("one"))
        .select("item", "one", explode("baskets").alias("other"))
        .filter(col("one") < col("other")),
        "basket-pairs",
    )
    representatives = pairs.groupBy("one", "other").agg(
        F.min("item").alias("partner"), F.count("*").alias("items")
    )
    links = balanced_join(
        pairs, representatives.filter(col("items") > 1), ["one", "other"]
    )
    return (
        links.filter(col("item") != col("partner")).select("item", "partner").distinct()
    )


def _count_cooccurrences(
    memberships: DataFrame, max_rare_size: int, min_jaccard: Fraction
) -> DataFrame:
    """Count the prefix baskets each common item shares with smaller items of comparable size.

    In each pair ``item`` has the lower width limit, so any shared basket not counted here is one
    of the deferred baskets of ``item``.
    """
    item_cols = ("max_width", "item", "size", "set_aside")
    other_cols = [f"other_{name}" for name in item_cols]
    prefixes = memberships.filter(col("width") <= col("max_width")).select(
        "basket", *item_cols
    )
    prefixes = _deduplicate_baskets(prefixes)
    common_item_prefixes = prefixes.filter(col("size") > max_rare_size)
    pair_counts = (
        balanced_join(
            prefixes.drop("copies").toDF("basket", *other_cols),
            common_item_prefixes,
            ["basket"],
        )
        .filter(struct("other_size", "other_item") < struct("size", "item"))
        .filter(_ratio_at_least(col("other_size"), min_jaccard, col("size")))
        .groupBy(*item_cols, *other_cols)
        .agg(F.sum("copies").alias("shared"))
    )
    item_struct = struct(*item_cols)
    other_struct = struct(*(col(f"other_{name}").alias(name) for name in item_cols))
    lower = least(item_struct, other_struct)
    higher = greatest(item_struct, other_struct)
    return pair_counts.select(
        *(lower[name].alias(name) for name in ("item", "size", "set_aside")),
        higher["item"].alias("partner"),
        higher["size"].alias("partner_size"),
        "shared",
    )


def _deduplicate_baskets(memberships: DataFrame) -> DataFrame:
    """Keep one basket per distinct item set, with its occurrence count in ``copies``.

    Item sets are compared by a 128-bit digest to avoid collecting a basket's items in one task.
    """
    digest = [
        bit_xor(xxhash64(lit(half), "item")).alias(half) for half in ("low", "high")
    ]
    by_digest = memberships.groupBy("basket").agg(*digest).groupBy("low", "high")
    representatives = by_digest.agg(
        F.min("basket").alias("basket"), F.count("*").alias("copies")
    )
    deduplicated = balanced_join(
        memberships, representatives.select("basket", "copies"), ["basket"]
    )
    return materialize(deduplicated, "distinct-baskets")


def _count_shared_deferred_baskets(
    memberships: DataFrame, candidates: DataFrame
) -> DataFrame:
    """For each candidate pair, count the item's deferred baskets that contain the partner."""
    deferred = memberships.filter(col("width") > col("max_width")).select(
        "item", "basket"
    )
    partner_baskets = memberships.select(col("item").alias("partner"), "basket")
    return (
        balanced_join(deferred, candidates.select("item", "partner"), ["item"])
        .join(partner_baskets, ["partner", "basket"], "left_semi")
        .groupBy("item", "partner")
        .agg(F.count("*").alias("shared_aside"))
    )


def _meets_thresholds(overlap: Column, min_jaccard: Fraction) -> Column:
    union_size = col("size") + col("partner_size") - overlap
    return (overlap >= _MIN_SHARED_BASKETS) & _ratio_at_least(
        overlap, min_jaccard, union_size
    )


def _ratio_at_least(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator
