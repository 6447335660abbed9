"""Physical plans: pushdown, pruning, bounded top-k and no Python in the hot path."""

from __future__ import annotations
from cartwheel.plans import baskets, listings, periods


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_segment_filter_pushes_predicates_and_prunes_columns(spark, small_dir):
    plan = plan_of(listings.segment_filter(spark, small_dir))
    assert "PushedFilters: [IsNotNull(price), IsNotNull(review_scores_value), GreaterThan(price,5000.0)" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<listing_id:bigint,bathrooms:double,bedrooms:double,price:double,review_scores_value:double>" in scan


def test_top_k_is_take_ordered(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "TakeOrderedAndProject" in plan_of(baskets.top_items(spark, small_dir))
        assert "TakeOrderedAndProject" in plan_of(listings.best_value_capacity_nulls_first(spark, small_dir))
        assert "WindowGroupLimit" in plan_of(baskets.top_items_per_store(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_previews_sort_ids_and_not_rows(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job, key in ((baskets.basket_load_preview, "line_id"), (listings.listings_load_preview, "listing_id")):
            plan = plan_of(job(spark, small_dir))
            assert "Window" not in plan
            first = [line for line in plan.splitlines() if "TakeOrderedAndProject" in line]
            assert len(first) == 1 and first[0].count("#") == 2, job.__name__
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_no_python_in_core_jobs(spark, small_dir):
    for job in [periods.lifecycle_events, baskets.item_frequencies, baskets.item_pair_counts, listings.price_stats_by_room_type]:
        plan = plan_of(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_per_user_windows_run_on_day_buckets(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(periods.lifecycle_events(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # Row-level neighbours are windowed by (user, day); only bucket summaries are windowed per user.
    assert any("windowspecdefinition(user_id" in w and "_bucket" in w.split("windowspecdefinition(")[1].split(",")[1] for w in windows)


def test_periods_are_shuffled_once_for_all_readers(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in (periods.subscription_spells, periods.lifecycle_union, periods.days_to_upgrade):
            shuffles = [line for line in plan_of(job(spark, small_dir)).splitlines() if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
            assert len(shuffles) == 1, job.__name__
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_item_counts_are_held_per_item_only(spark, small_dir):
    for job in [baskets.item_frequencies, baskets.top_items, baskets.item_spelling_variants, baskets.top_items_by_basket]:
        plan = plan_of(job(spark, small_dir))
        assert "Aggregate(keys=[item" in plan, job.__name__
        assert not [line for line in plan.splitlines() if "keys=[line_id" in line and "item#" in line.split("functions=")[0]], job.__name__


def test_first_sightings_are_not_sorted(spark, small_dir):
    assert "SortAggregate" not in plan_of(baskets.item_first_seen(spark, small_dir))


def test_listings_are_compared_without_sending_them_to_every_task(spark, small_dir):
    assert "BroadcastHashJoin" not in plan_of(listings.comparable_listings(spark, small_dir))


def test_recommendations_move_no_pairs_of_basket_and_item(spark, small_dir):
    plan = plan_of(baskets.item_recommendations(spark, small_dir))
    assert "Aggregate(keys=[basket_id" in plan
    assert not [line for line in plan.splitlines() if "keys=[basket_id" in line and "item#" in line.split("functions=")[0]]
