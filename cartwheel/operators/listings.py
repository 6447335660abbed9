"""Listing summaries and best-value picks.

Re-scraped copies of a listing are identical rows (same ``listing_id``).
Counts and means need one row per listing; minimum, maximum and top-1
questions do not, so they skip the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_listings(listings: DataFrame) -> DataFrame:
    """One row per ``listing_id``; copies are identical, so any copy serves."""
    return listings.dropDuplicates(["listing_id"])


def best_value_order(nulls_first: bool = False) -> list[Column]:
    """Cheapest first, price ties to the highest rating (unknown rating lowest), then smallest id.

    ``nulls_first`` sorts an unknown price before every price, as Spark's
    plain ascending order does.
    """
    price = F.col("price").asc_nulls_first() if nulls_first else F.col("price").asc_nulls_last()
    return [price, F.col("review_scores_rating").desc_nulls_last(), F.col("listing_id").asc()]


def best_value(listings: DataFrame, nulls_first: bool = False) -> DataFrame:
    """The single best-value listing (a take-ordered of one row; copies tie harmlessly)."""
    return listings.orderBy(*best_value_order(nulls_first)).limit(1)


def capacity_text(col: str = "accommodates") -> Column:
    """Guest capacity as text, printed as a double prints (``2.0``); null stays null."""
    return F.col(col).cast("string")


def best_value_per_group(listings: DataFrame, group: str) -> DataFrame:
    """Per ``group``, the cheapest priced listing, ties to the highest rating, then smallest id.

    A ``min`` over a struct ordered like the ranking is a partial aggregate
    (no window), so a group with a third of all listings still sends one row
    per task. A missing rating ranks lowest, so it maps to
    positive infinity in the negated rating.
    """
    rank_key = F.struct(
        F.col("price"),
        F.coalesce(-F.col("review_scores_rating"), F.lit(float("inf"))).alias("neg_rating"),
        F.col("listing_id"),
        F.col("review_scores_rating"),
        F.col("accommodates"),
    )
    best = listings.where(F.col("price").isNotNull()).groupBy(group).agg(F.min(rank_key).alias("_b"))
    return best.select(
        group,
        F.col("_b.listing_id").alias("listing_id"),
        F.col("_b.price").alias("price"),
        F.col("_b.review_scores_rating").alias("review_scores_rating"),
        F.col("_b.accommodates").alias("accommodates"),
    )


def luxury_segment(listings: DataFrame, min_price: float = 5000, score: float = 10) -> DataFrame:
    """Listings priced strictly above ``min_price`` with a value score of exactly ``score``.

    The predicate is a plain column filter, pushed into the Parquet scan.
    """
    return listings.where((F.col("price") > F.lit(min_price)) & (F.col("review_scores_value") == F.lit(score)))


def price_band(width: float = 100) -> Column:
    """Lower bound of the price's band of ``width``."""
    return (F.floor(F.col("price") / F.lit(width)) * F.lit(width)).cast("double")
