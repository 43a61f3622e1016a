"""Video similarity by audience overlap. A video's audience is every user who has clicked it."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import is_video_click
from clickloom.operators.components import connected_components
from clickloom.operators.joins import lookup_join
from clickloom.operators.overlap import find_similar_pairs, find_top_overlaps
from clickloom.scratch import materialize

SIMILARITY_THRESHOLD = Fraction(3, 10)


def co_viewed(detail: DataFrame, length: int = 10) -> DataFrame:
    """Return each video's top co-viewed videos and the fraction of its audience they share."""
    return find_top_overlaps(_get_video_audiences(detail), length).select(
        F.col("item").alias("video_id"),
        "rank",
        F.col("other").alias("other_video_id"),
        F.col("shared").alias("shared_users"),
        (F.col("shared") / F.col("size")).alias("overlap"),
    )


def similar_audiences(
    detail: DataFrame, threshold: Fraction = SIMILARITY_THRESHOLD, min_users: int = 5
) -> DataFrame:
    """Return video pairs whose audiences have a Jaccard similarity of at least `threshold`."""
    pairs = find_similar_pairs(
        _get_video_audiences(detail), threshold, min_size=min_users
    )
    return pairs.toDF("video_id", "other_video_id", "shared_users", "similarity")


def video_groups(
    detail: DataFrame, threshold: Fraction = SIMILARITY_THRESHOLD, min_shared: int = 3
) -> DataFrame:
    """Group videos into connected components by audience similarity, labelled by minimum video ID.

    Videos with identical audiences are all connected, so only one canonical video per audience
    enters the similarity search. The rest get an edge to their canonical video.
    """
    audiences = materialize(_get_video_audiences(detail))
    videos = materialize(_with_canonical_item(audiences))
    canonical = videos.filter(F.col("item") == F.col("twin")).select("item")
    similar_pairs = find_similar_pairs(
        lookup_join(audiences, canonical, ["item"], "left_semi"),
        threshold,
        min_shared=min_shared,
    )
    canonical_edges = videos.filter(F.col("size") >= min_shared).select("item", "twin")
    edges = (
        similar_pairs.select("item", "other")
        .union(canonical_edges)
        .toDF("node", "neighbour")
    )

    components = materialize(connected_components(edges))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    assignments = lookup_join(components, groups, ["component"]).withColumnRenamed(
        "node", "item"
    )
    return videos.join(assignments, "item", "left").select(
        F.col("item").alias("video_id"),
        F.coalesce("group_id", "item").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _get_video_audiences(detail: DataFrame) -> DataFrame:
    clicks = detail.filter(is_video_click())
    return clicks.select("video_id", "user_id").toDF("item", "member").distinct()


def _with_canonical_item(audiences: DataFrame) -> DataFrame:
    """Return each item's `size` and the minimum item with the same members, by 128-bit hash."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), "member")).alias(salt)
        for salt in ("high", "low")
    ]
    items = audiences.groupBy("item").agg(F.count("*").alias("size"), *hashes)
    fingerprint_cols = ["size", "high", "low"]
    canonical_items = items.groupBy(*fingerprint_cols).agg(F.min("item").alias("twin"))
    return lookup_join(items, canonical_items, fingerprint_cols).select(
        "item", "size", "twin"
    )
