"""Properties that must hold between jobs on the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.operators import baskets as bk
from cartwheel.operators import lifecycle as lc
from cartwheel.plans import baskets, periods
from cartwheel.session import table_path
from cartwheel.sources.tables import read_basket_lines
from tests.conftest import rows_of


def test_distinct_count_equals_list_length(spark, small_dir):
    assert baskets.distinct_item_count(spark, small_dir).first().item_count == baskets.distinct_items(spark, small_dir).count()
    four = baskets.product_count_report(spark, small_dir).first().item_count
    assert four == baskets.product_list_report(spark, small_dir).count()


def test_occurrences_sum_to_item_fields(spark, small_dir):
    freq = baskets.item_frequencies(spark, small_dir)
    parsed = baskets.basket_parse(spark, small_dir)
    assert freq.agg(F.sum("occurrences")).first()[0] == parsed.agg(F.sum("n_items")).first()[0]
    assert baskets.basket_items_unpivot(spark, small_dir).count() == parsed.agg(F.sum("n_items")).first()[0]


def test_one_start_event_per_period_and_log_is_both_kinds(spark, small_dir):
    starts = periods.lifecycle_start_events(spark, small_dir)
    ends = periods.lifecycle_end_events(spark, small_dir)
    assert starts.count() == periods.period_date_parse(spark, small_dir).count()
    assert rows_of(periods.lifecycle_events(spark, small_dir)) == rows_of(starts.unionByName(ends))


def test_repartitioning_changes_no_result(spark, small_dir):
    lines = read_basket_lines(spark, table_path(small_dir, "basket_lines"))
    a = bk.item_frequencies(bk.parse_baskets(lines))
    b = bk.item_frequencies(bk.parse_baskets(lines.repartition(13, "store_id")))
    assert rows_of(a) == rows_of(b)
    p = periods.period_date_parse(spark, small_dir)
    assert rows_of(lc.lifecycle_events(p)) == rows_of(lc.lifecycle_events(p.repartition(7)))
