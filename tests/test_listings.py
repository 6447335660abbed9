"""Listing summaries on a small made-up scrape."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwheel.operators import listings as ls
from cartwheel.operators import sketches as sk
from cartwheel.sources.tables import LISTINGS_SCHEMA

# listing_id, price, value score, rating, bathrooms, bedrooms, accommodates, neighbourhood
ROWS = [
    (1, None, 10.0, 100.0, 1.0, 1.0, 9.0, "North"),
    (2, 20.0, 9.0, None, 1.0, 1.0, 1.0, "North"),
    (3, 20.0, 9.0, 95.0, 1.0, 1.0, 3.0, "North"),
    (4, 20.0, 9.0, 95.0, 1.0, 1.0, 4.0, "South"),
    (5, 5000.0, 10.0, 100.0, 9.0, 9.0, 5.0, "South"),
    (6, 6000.0, 10.0, 90.0, 2.0, 4.0, 6.0, None),
    (7, 7000.0, 10.0, 90.0, 3.5, None, 7.0, None),
    (8, 8000.0, None, 90.0, 9.0, 9.0, 8.0, "south "),
]


def scrape(spark, rows=ROWS, copies=(3, 6)):
    t = dt.datetime(2024, 5, 1)
    out = []
    for lid, price, value, rating, bath, bed, acc, hood in rows:
        row = (lid, 100 + lid % 2, "Flat", hood, 51.5, -0.1, "Private room", "Apartment", acc, bath, bed, 1.0,
               ["Wifi", "Wifi", "Kitchen"], price, 3, rating, value, None, t)
        out.append(row)
        if lid in copies:
            out.append(row)
    return spark.createDataFrame(out, LISTINGS_SCHEMA)


def test_range_summary_counts_null_prices(spark):
    u = ls.unique_listings(scrape(spark))
    r = u.agg(F.min("price"), F.max("price"), F.count(F.lit(1))).first()
    assert tuple(r) == (20.0, 8000.0, 8)


def test_luxury_segment_strict_and_null_safe(spark):
    kept = ls.unique_listings(ls.luxury_segment(scrape(spark)))
    assert sorted(r.listing_id for r in kept.collect()) == [6, 7]
    avg = kept.agg(F.avg("bathrooms"), F.avg("bedrooms")).first()
    assert tuple(avg) == (2.75, 4.0)


def test_best_value_both_null_orders(spark):
    df = scrape(spark)
    assert ls.best_value(df).first().accommodates == 3.0
    assert ls.best_value(df, nulls_first=True).first().accommodates == 9.0
    assert ls.best_value(df.limit(0)).count() == 0


def test_best_value_per_group_matches_window(spark):
    df = scrape(spark)
    got = sorted(ls.best_value_per_group(df, "neighbourhood").collect(), key=lambda r: str(r.neighbourhood))
    assert [(r.neighbourhood, r.listing_id) for r in got] == [
        (None, 6),
        ("North", 3),
        ("South", 4),
        ("south ", 8),
    ]


def test_capacity_text_prints_like_a_double(spark):
    df = spark.createDataFrame([(2.0,), (None,)], "accommodates double")
    assert [r.t for r in df.select(ls.capacity_text().alias("t")).collect()] == ["2.0", None]


def test_quantiles_within_rank_bound(spark):
    prices = [float(p) for p in range(1, 1001)]
    df = spark.createDataFrame([("x", p) for p in prices], "room_type string, price double")
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    for r in sk.approx_quantiles(df, "room_type", "price", qs).collect():
        rank = prices.index(r.price) + 1
        assert abs(rank - r.quantile * len(prices)) <= 0.01 * len(prices) + 1
