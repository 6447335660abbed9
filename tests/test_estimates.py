"""Jobs without an exact answer: error bounds, brute force and held-out accuracy on the test tables."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from cartwheel.plans import baskets, changes, listings


@pytest.fixture(scope="module")
def mid_dir(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")


def exact_occurrences(spark, data_dir):
    return {r.item: r.occurrences for r in baskets.item_frequencies(spark, data_dir).collect()}


def test_item_frequency_sketch_bound(spark, mid_dir):
    exact = exact_occurrences(spark, mid_dir)
    total = sum(exact.values())
    est = {r.item: r.estimate for r in baskets.approx_item_frequencies(spark, mid_dir).collect()}
    assert set(est) == set(exact)
    assert max(abs(est[k] - exact[k]) for k in exact) <= 0.001 * total


def test_top_items_sketch(spark, mid_dir):
    exact = exact_occurrences(spark, mid_dir)
    total = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    got = baskets.approx_top_items(spark, mid_dir).collect()
    assert len(got) == 10 and len({r.item for r in got}) == 10
    for r in got:
        assert exact[r.item] >= c10 - 0.001 * total
        assert abs(r.estimate - exact[r.item]) <= 0.001 * total


def test_distinct_sketches(spark, mid_dir):
    n = baskets.distinct_item_count(spark, mid_dir).first().item_count
    assert abs(baskets.approx_distinct_items(spark, mid_dir).first().estimate - n) <= 0.05 * n
    raw = spark.read.parquet(os.path.join(mid_dir, "plan_changes.parquet"))
    exact = {
        r.month: r.n
        for r in raw.groupBy(F.trunc(F.to_date("changed_at"), "month").alias("month"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    got = {r.month: r.estimate for r in changes.approx_distinct_subscribers_by_month(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_price_quantile_ranks(spark, mid_dir):
    unique = spark.read.parquet(os.path.join(mid_dir, "listings.parquet")).dropDuplicates(["listing_id"])
    prices = defaultdict(list)
    for r in unique.where("price IS NOT NULL").select("room_type", "price").collect():
        prices[r.room_type].append(r.price)
    for r in listings.approx_price_quantiles(spark, mid_dir).collect():
        values = sorted(prices[r.room_type])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.price]
        assert ranks, r
        assert min(abs(rank - r.quantile * n) for rank in ranks) <= 0.01 * n + 1


def test_spelling_variants_brute_force(spark, mid_dir):
    exact = exact_occurrences(spark, mid_dir)

    def key(text):
        return unicodedata.normalize("NFC", text).strip().casefold()

    groups = defaultdict(list)
    for item in exact:
        groups[key(item)].append(item)
    expected = {(i, k, exact[i]) for k, items in groups.items() if len(items) > 1 for i in items}
    got = {(r.item, r.normal_name, r.occurrences) for r in baskets.item_spelling_variants(spark, mid_dir).collect()}
    assert got == expected


def test_price_model_beats_median_on_held_out(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.1")
    pred = listings.listing_price_model(spark, data_dir)
    unique = spark.read.parquet(os.path.join(data_dir, "listings.parquet")).dropDuplicates(["listing_id"])
    priced = unique.where("price IS NOT NULL")
    median = priced.where("listing_id % 5 <> 0").agg(F.percentile("price", 0.5)).first()[0]
    test = priced.where("listing_id % 5 = 0").select("listing_id", "price").join(pred, "listing_id", "left")
    r = test.agg(
        F.count("predicted_price").alias("scored"),
        F.count(F.lit(1)).alias("n"),
        F.min("predicted_price").alias("lowest"),
        F.avg(F.abs(F.log("predicted_price") - F.log("price"))).alias("model"),
        F.avg(F.abs(F.log(F.lit(median)) - F.log("price"))).alias("median"),
    ).first()
    assert r.scored == r.n and r.lowest > 0
    assert r.model <= 0.8 * r.median


def test_churn_scores_rank_cancellers_first(spark, mid_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = changes.churn_model(spark, mid_dir).where("held_out")
    frame = scored.select(F.col("churn_probability").alias("score"), F.col("cancelled_within_horizon").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(frame)
    assert auc > 0.6


def test_every_test_basket_gets_five_products(spark, mid_dir):
    """The hidden items are found at least 1.5 times as often as by recommending the most popular products."""
    table = spark.read.parquet(os.path.join(mid_dir, "online_baskets.parquet"))
    items = {r.basket_id: [i for i in r["items"] or [] if i] for r in table.collect()}
    test = {b: (set(i) - {i[-1]}, i[-1]) for b, i in items.items() if b % 5 == 0 and len(set(i)) > 1}
    counts = Counter(i for b, held in items.items() if b % 5 for i in set(held))
    popular = sorted(counts, key=lambda i: (-counts[i], i))
    found = defaultdict(list)
    for r in sorted(baskets.item_recommendations(spark, mid_dir).collect()):
        found[r.basket_id].append((r.rank, r.item))
    assert set(found) == set(test)
    hits = popular_hits = 0
    for b, (visible, hidden) in test.items():
        ranks, products = zip(*found[b])
        assert ranks == (1, 2, 3, 4, 5) and len(set(products) - visible) == 5
        hits += hidden in products
        popular_hits += hidden in [i for i in popular if i not in visible][:5]
    assert hits >= 1.5 * popular_hits
