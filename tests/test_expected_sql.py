"""Every job with an expected-result SQL statement returns exactly the statement's rows.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys), comparing column names and the multiset of rows.
"""

from __future__ import annotations

import os

import pytest

from cartwheel.plans import baskets, baskets_sql, changes, changes_sql, listings, listings_sql, periods, periods_sql
from tests.conftest import duck_connection, rows_of, sql_rows

CASES = [
    (baskets.basket_line_quarantine, baskets_sql.BASKET_LINE_QUARANTINE_SQL),
    (baskets.basket_parse, baskets_sql.BASKET_PARSE_SQL),
    (baskets.baskets_table_upsert, baskets_sql.BASKETS_TABLE_UPSERT_SQL),
    (baskets.basket_load_preview, baskets_sql.BASKET_LOAD_PREVIEW_SQL),
    (baskets.basket_csv_roundtrip, baskets_sql.BASKET_CSV_ROUNDTRIP_SQL),
    (baskets.basket_items_unpivot, baskets_sql.BASKET_ITEMS_UNPIVOT_SQL),
    (baskets.distinct_items, baskets_sql.DISTINCT_ITEMS_SQL),
    (baskets.distinct_item_count, baskets_sql.DISTINCT_ITEM_COUNT_SQL),
    (baskets.item_frequencies, baskets_sql.ITEM_FREQUENCIES_SQL),
    (baskets.top_items, baskets_sql.TOP_ITEMS_SQL),
    (baskets.top_items_by_basket, baskets_sql.TOP_ITEMS_BY_BASKET_SQL),
    (baskets.basket_size_histogram, baskets_sql.BASKET_SIZE_HISTOGRAM_SQL),
    (baskets.top_items_per_store, baskets_sql.TOP_ITEMS_PER_STORE_SQL),
    (baskets.store_daily_basket_counts, baskets_sql.STORE_DAILY_BASKET_COUNTS_SQL),
    (baskets.item_first_seen, baskets_sql.ITEM_FIRST_SEEN_SQL),
    (baskets.late_basket_files, baskets_sql.LATE_BASKET_FILES_SQL),
    (baskets.item_pair_counts, baskets_sql.ITEM_PAIR_COUNTS_SQL),
    (baskets.item_similarity, baskets_sql.ITEM_SIMILARITY_SQL),
    (baskets.item_pair_lift, baskets_sql.ITEM_PAIR_LIFT_SQL),
    (baskets.frequent_itemsets, baskets_sql.FREQUENT_ITEMSETS_SQL),
    (baskets.association_rules, baskets_sql.ASSOCIATION_RULES_SQL),
    (baskets.product_list_report, baskets_sql.PRODUCT_LIST_REPORT_SQL),
    (baskets.product_count_report, baskets_sql.PRODUCT_COUNT_REPORT_SQL),
    (baskets.top_products_report, baskets_sql.TOP_PRODUCTS_REPORT_SQL),
    (baskets.store_delivery_gaps, baskets_sql.STORE_DELIVERY_GAPS_SQL),
    (baskets.item_monthly_shares, baskets_sql.ITEM_MONTHLY_SHARES_SQL),
    (listings.listings_ingest, listings_sql.LISTINGS_INGEST_SQL),
    (listings.listings_load_preview, listings_sql.LISTINGS_LOAD_PREVIEW_SQL),
    (listings.segment_filter, listings_sql.SEGMENT_FILTER_SQL),
    (listings.best_value_capacity_nulls_first, listings_sql.BEST_VALUE_CAPACITY_NULLS_FIRST_SQL),
    (listings.best_value_capacity_report, listings_sql.BEST_VALUE_CAPACITY_REPORT_SQL),
    (listings.best_value_per_neighbourhood, listings_sql.BEST_VALUE_PER_NEIGHBOURHOOD_SQL),
    (listings.price_stats_by_room_type, listings_sql.PRICE_STATS_BY_ROOM_TYPE_SQL),
    (listings.median_price_by_room_type, listings_sql.MEDIAN_PRICE_BY_ROOM_TYPE_SQL),
    (listings.price_histogram, listings_sql.PRICE_HISTOGRAM_SQL),
    (listings.host_listing_counts, listings_sql.HOST_LISTING_COUNTS_SQL),
    (listings.amenity_frequencies, listings_sql.AMENITY_FREQUENCIES_SQL),
    (listings.price_summary_report, listings_sql.PRICE_SUMMARY_REPORT_SQL),
    (listings.luxury_room_averages_report, listings_sql.LUXURY_ROOM_AVERAGES_REPORT_SQL),
    (changes.periods_from_changes, changes_sql.PERIODS_FROM_CHANGES_SQL),
    (changes.lifecycle_events_from_changes, changes_sql.LIFECYCLE_EVENTS_FROM_CHANGES_SQL),
    (changes.restated_event_counts, changes_sql.RESTATED_EVENT_COUNTS_SQL),
    (changes.subscriber_bills, changes_sql.SUBSCRIBER_BILLS_SQL),
    (periods.subscriber_retention_cohorts, periods_sql.SUBSCRIBER_RETENTION_COHORTS_SQL),
    (periods.time_to_cancellation, periods_sql.TIME_TO_CANCELLATION_SQL),
    (periods.current_periods, periods_sql.CURRENT_PERIODS_SQL),
    (periods.period_date_parse, periods_sql.PERIOD_DATE_PARSE_SQL),
    (periods.period_quarantine, periods_sql.PERIOD_QUARANTINE_SQL),
    (periods.plan_ranks, periods_sql.PLAN_RANKS_SQL),
    (periods.period_neighbors, periods_sql.PERIOD_NEIGHBORS_SQL),
    (periods.lifecycle_start_events, periods_sql.LIFECYCLE_START_EVENTS_SQL),
    (periods.lifecycle_end_events, periods_sql.LIFECYCLE_END_EVENTS_SQL),
    (periods.lifecycle_events, periods_sql.LIFECYCLE_EVENTS_SQL),
    (periods.lifecycle_union, periods_sql.LIFECYCLE_EVENTS_SQL),
    (periods.subscription_lifecycle_report, periods_sql.LIFECYCLE_EVENTS_SQL),
    (periods.plans_as_of, periods_sql.PLANS_AS_OF_SQL),
    (periods.days_to_upgrade, periods_sql.DAYS_TO_UPGRADE_SQL),
    (periods.subscription_spells, periods_sql.SUBSCRIPTION_SPELLS_SQL),
    (periods.plan_transition_matrix, periods_sql.PLAN_TRANSITION_MATRIX_SQL),
    (periods.monthly_lifecycle_counts, periods_sql.MONTHLY_LIFECYCLE_COUNTS_SQL),
    (periods.active_subscribers_by_month, periods_sql.ACTIVE_SUBSCRIBERS_BY_MONTH_SQL),
    (periods.monthly_plan_revenue, periods_sql.MONTHLY_PLAN_REVENUE_SQL),
    (periods.monthly_churn_rate, periods_sql.MONTHLY_CHURN_RATE_SQL),
    (periods.overlapping_periods, periods_sql.OVERLAPPING_PERIODS_SQL),
    (periods.winbacks_by_month, periods_sql.WINBACKS_BY_MONTH_SQL),
    (periods.user_latest_status, periods_sql.USER_LATEST_STATUS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, test_data_dir):
    path = os.path.join(test_data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_expected_sql(spark, data_dir, job, sql):
    df = job(spark, data_dir)
    cols, expected = sql_rows(duck_connection(data_dir), sql)
    assert df.columns == cols
    assert rows_of(df) == expected
