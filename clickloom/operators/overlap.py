"""Exact set overlap and similarity operators over distinct (item, member) rows.

A self-join on member is quadratic in the catalogue size if a single account has seen every item.
Both operators prune most of those pairs without generating them, and split the remaining work into
tiles of bounded size. The pruning is lossless.
"""

from fractions import Fraction
from math import isqrt

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from clickloom.operators import set_tiles
from clickloom.operators.joins import lookup_join, _ROWS_PER_TASK
from clickloom.operators.ranking import desc_with_tiebreak, top_n
from clickloom.operators.running import FRAME_BEFORE_CURRENT_ROW
from clickloom.scratch import materialize
from clickloom.session import get_shuffle_partitions

# Items per side of a tile.
TILE_SIZE = 512
_WORD_BITS = 64
_GATHERED_ROWS = 1 << 20


def find_top_overlaps(
    memberships: DataFrame, n: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each item's top `n` neighbours by shared members as (item, size, other, shared, rank).

    A member is high-degree if its item count exceeds both `tile_size` and the square root of the
    row count, so there are fewer such members than that square root. They are excluded from pair
    generation and encoded in a per-item bitmask, which is checked only for pairs that could reach
    the top `n`. `_find_high_degree_neighbours` finds neighbours that share only those members.
    """
    rows = materialize(_with_member_degree(memberships))
    row_count = rows.count()
    is_high_degree = F.col("breadth") > max(tile_size, isqrt(row_count))
    digest = [
        F.bit_xor(F.when(is_high_degree, F.xxhash64(F.lit(salt), "member")))
        for salt in range(2)
    ]
    items = materialize(
        rows.groupBy("item").agg(
            F.count("*").alias("size"),
            F.count_if(is_high_degree).alias("broad"),
            F.array(*digest).alias("kind"),
        )
    )
    low_degree = _group_by_item(
        rows.filter(~is_high_degree), items.select("item", "broad"), row_count
    )
    sets = low_degree.agg(_collect_members(F.col("breadth") > 1).alias("members"))
    high_degree_members = (
        rows.filter(is_high_degree).select("member").distinct().coalesce(1)
    )
    member_index = materialize(
        high_degree_members.withColumn("number", F.monotonically_increasing_id())
    )
    high_degree_count = member_index.count()
    pairs = set_tiles.find_top_candidates(
        sets, row_count, n, high_degree_count, tile_size**2
    )
    if high_degree_count:
        masks = materialize(
            _build_bitmasks(
                lookup_join(rows.filter(is_high_degree), member_index, ["member"])
            )
        )
        # Deduplicate candidate pairs. The maximum count for a pair is its full overlap.
        pairs = (
            _add_high_degree_overlap(pairs, masks, high_degree_count, n)
            .unionByName(_find_high_degree_neighbours(items, masks, n, tile_size))
            .groupBy("item", "other")
            .agg(F.max("shared").alias("shared"))
        )
    return _top_pairs_per_item(pairs, n).join(items.select("item", "size"), "item")


def find_similar_pairs(
    memberships: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    min_shared: int = 1,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (item, other, shared, similarity) for pairs with Jaccard similarity >= `threshold`.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). An item that must share k members
    can move its k - 1 highest-degree members to a suffix and still find every match through its
    prefix. Suffix members are checked only for pairs that could still reach the threshold.
    """
    rows = materialize(_with_member_degree(memberships))
    items = materialize(_compute_prefix_bounds(rows, threshold, min_size, min_shared))
    in_prefix = F.col("breadth") <= F.col("cutoff")
    row_count = rows.count()
    sets = _group_by_item(rows, items, row_count).agg(
        _collect_members(in_prefix).alias("members"),
        _collect_members(~in_prefix).alias("set_aside"),
    )
    shared = F.col("shared")
    return set_tiles.find_similar_sets(
        sets, row_count, threshold, min_shared, tile_size**2
    ).select(
        F.least("item", "other").alias("item"),
        F.greatest("item", "other").alias("other"),
        shared,
        (shared / (F.col("size") + F.col("other_size") - shared)).alias("similarity"),
    )


def _with_member_degree(memberships: DataFrame) -> DataFrame:
    """Add `breadth`, the degree (item count) of each row's member."""
    degrees = memberships.groupBy("member").agg(F.count("*").alias("breadth"))
    return lookup_join(memberships, degrees, ["member"])


def _group_by_item(
    rows: DataFrame, item_stats: DataFrame, row_count: int
) -> GroupedData:
    """Join `item_stats` and group by its columns, with up to about `_GATHERED_ROWS` rows per task."""
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), row_count // _GATHERED_ROWS
    )
    repartitioned = rows.repartition(num_partitions, "item")
    return repartitioned.join(item_stats.hint("shuffle_hash"), "item").groupBy(
        *item_stats.columns
    )


def _collect_members(condition: Column) -> Column:
    """Collect the members that match `condition`, sorted for better compression."""
    return F.sort_array(F.collect_list(F.when(condition, F.col("member"))))


def _meet_in_tiles(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join `item` rows to `other_item` rows on `key`, salting both by their `stripes` count."""
    # The join output is far larger than its input, so partitions must not be coalesced by input size.
    join_keys = [key, "stripe", "facing"]
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def salt_and_replicate(
        rows: DataFrame, item_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = rows.withColumn(
            salt_col, F.pmod(F.xxhash64(item_col), F.col("stripes"))
        )
        replicated = salted.withColumn(replica_col, _explode_stripes()).drop("stripes")
        return replicated.repartition(num_partitions, *join_keys)

    salted_right = salt_and_replicate(right, "other_item", "facing", "stripe")
    return salt_and_replicate(left, "item", "stripe", "facing").join(
        salted_right.hint("merge"), join_keys
    )


def _stripe_count(count: str, tile_size: int) -> Column:
    return F.greatest(F.ceil(F.col(count) / tile_size), F.lit(1)).alias("stripes")


def _explode_stripes() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("stripes") - 1))


def _top_pairs_per_item(pairs: DataFrame, n: int) -> DataFrame:
    return top_n(
        pairs.select("item", "other", "shared"),
        ["item"],
        desc_with_tiebreak("shared", "other"),
        n,
    )


def _build_bitmasks(indexed_memberships: DataFrame) -> DataFrame:
    """Encode each item's high-degree members as `bits`, with one row per non-empty 64-bit `word`."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("number") % _WORD_BITS
    )
    word = F.floor(F.col("number") / _WORD_BITS).alias("word")
    return indexed_memberships.groupBy("item", word).agg(F.bit_or(bit).alias("bits"))


def _count_shared_bits() -> Column:
    return F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))


def _add_high_degree_overlap(
    pairs: DataFrame, masks: DataFrame, high_degree_count: int, n: int
) -> DataFrame:
    """Return each item's top-`n` candidates, adding high-degree members to their overlap counts."""
    low_degree_overlap = F.col("shared")
    lower_bound = low_degree_overlap + F.greatest(
        F.col("broad") + F.col("other_broad") - high_degree_count, F.lit(0)
    )
    upper_bound = low_degree_overlap + F.least("broad", "other_broad")
    bounds = {"narrow": low_degree_overlap, "shared": lower_bound, "most": upper_bound}
    bounded = materialize(pairs.withColumns(bounds).select("item", "other", *bounds))
    top_by_lower_bound = materialize(_top_pairs_per_item(bounded, n))
    thresholds = top_by_lower_bound.filter(F.col("rank") == n).select(
        "item", F.col("shared").alias("bar")
    )
    unverified = lookup_join(
        bounded.filter(F.col("most") > F.col("shared")), thresholds, ["item"], "left"
    )
    verified = (
        unverified.filter(F.col("most") >= F.zeroifnull("bar"))
        .join(masks, "item")
        .join(masks.toDF("other", "word", "other_bits"), ["other", "word"])
        .groupBy("item", "other")
        .agg((F.max("narrow") + F.sum(_count_shared_bits())).alias("shared"))
    )
    return top_by_lower_bound.drop("rank").unionByName(verified)


def _find_high_degree_neighbours(
    items: DataFrame, masks: DataFrame, n: int, tile_size: int
) -> DataFrame:
    """Return each item's top neighbours by high-degree members only, as (item, other, shared).

    Items with the same `kind` digest have the same high-degree members. They rank neighbours
    identically, and only their first n + 1 ids can appear in any ranking, so accounts that have
    seen every item add no cost. Each kind is first compared with the densest masks to get a lower
    bound. Any other mask yields a row only if it is missing no more of the kind's members than the
    last of those top n + 1 matches.
    """
    masked_items = items.filter(F.col("broad") > 0)
    candidate_masks = top_n(masked_items, ["kind"], [F.asc("item")], n + 1).join(
        masks, "item"
    )
    with_word_counts = _ROWS_PER_TASK(
        candidate_masks.withColumn("one", F.lit(1)), ["word"], "one"
    )
    candidate_masks = materialize(
        with_word_counts.select("*", _stripe_count("total", tile_size))
    )
    representatives = candidate_masks.filter(F.col("rank") == 1)
    candidates = candidate_masks.select(
        "word", "stripes", "item", "bits"
    ).withColumnsRenamed({"item": "other_item", "bits": "other_bits"})

    def select_top_pairs(joined: DataFrame) -> DataFrame:
        overlapping = joined.filter(_count_shared_bits() > 0)
        pairs = overlapping.groupBy("item", F.col("other_item").alias("other"))
        return _top_pairs_per_item(
            pairs.agg(F.sum(_count_shared_bits()).alias("shared")), n + 1
        )

    by_density = [F.bit_count("other_bits").desc(), F.asc("other_item")]
    densest = top_n(candidates, ["word"], by_density, n + 1)
    seed_pairs = select_top_pairs(
        representatives.join(densest.select("word", "other_item", "other_bits"), "word")
    )
    thresholds = seed_pairs.filter(F.col("rank") == n + 1).select(
        "item", F.col("shared").alias("bar")
    )
    max_missing = (F.col("broad") - F.zeroifnull("bar")).alias("spare")
    probes = representatives.join(thresholds, "item", "left").select(
        "word", "stripes", "item", "bits", max_missing
    )
    can_qualify = F.bit_count("bits") - _count_shared_bits() <= F.col("spare")
    top_pairs = select_top_pairs(
        _meet_in_tiles(probes, candidates, "word").filter(can_qualify)
    )

    pairs_by_digest = top_pairs.join(masked_items, "item").select(
        "kind", "other", "shared"
    )
    neighbours = masked_items.join(pairs_by_digest, "kind").filter(
        F.col("item") != F.col("other")
    )
    return neighbours.select("item", "other", "shared")


def _compute_prefix_bounds(
    rows: DataFrame, threshold: Fraction, min_size: int, min_shared: int
) -> DataFrame:
    """Return each item's `size` and prefix `cutoff` degree. Members above it form the suffix.

    The window runs over an item's distinct member degrees, which are few even for a hot item.
    """
    item_window = Window.partitionBy("item")
    higher_degree_window = item_window.orderBy(F.desc("breadth")).rowsBetween(
        *FRAME_BEFORE_CURRENT_ROW
    )
    suffix_size = F.col("set_aside")
    size = F.col("size")
    # Size of the union with the smallest eligible set that shares only the suffix members.
    min_union_size = size + F.greatest(min_size - suffix_size, F.lit(0))
    return (
        rows.groupBy("item", "breadth")
        .agg(F.count("*").alias("members"))
        .withColumn("size", F.sum("members").over(item_window))
        .withColumn(
            "set_aside", F.zeroifnull(F.sum("members").over(higher_degree_window))
        )
        .filter(size >= max(min_size, min_shared))
        .filter(
            (suffix_size < min_shared)
            | ~_meets_threshold(suffix_size, min_union_size, threshold)
        )
        .groupBy("item", "size")
        .agg(F.min("breadth").alias("cutoff"))
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Check numerator / denominator >= threshold, using integer arithmetic so ties are exact."""
    return numerator * threshold.denominator >= denominator * threshold.numerator
