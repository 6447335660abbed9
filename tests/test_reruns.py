"""Jobs that write tables: nothing to write, written again, and stopped halfway."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest

from cartwheel.plans import baskets, changes, periods
from cartwheel.sources.tables import BASKET_LINES_SCHEMA, PLAN_CHANGES_SCHEMA, PLAN_PERIODS_SCHEMA
from cartwheel.streaming import baskets as basket_streams
from cartwheel.streaming import subscriptions as subscription_streams

TIME = dt.datetime(2023, 5, 1, 8)


def put(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def land(spark, folder, name, rows, schema):
    """One more file of a stream, as a folder's only Parquet file with the stream's name."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}-part-{name}")
    os.makedirs(folder, exist_ok=True)
    shutil.copy(glob.glob(f"{folder}-part-{name}/*.parquet")[0], f"{folder}/{name}.parquet")


def line(line_id, text, day=1):
    return line_id, 1, dt.date(2023, 5, day), "f", line_id, text, TIME


def test_no_rows_give_empty_tables(spark, tmp_dir):
    for name, schema in (("basket_lines", BASKET_LINES_SCHEMA), ("plan_periods", PLAN_PERIODS_SCHEMA), ("plan_changes", PLAN_CHANGES_SCHEMA)):
        put(spark, tmp_dir, name, [], schema)
    for job in (baskets.baskets_table_upsert, baskets.basket_csv_roundtrip, periods.current_periods, changes.periods_from_changes):
        assert job(spark, tmp_dir).count() == 0


@pytest.mark.parametrize("text", ["", 'a"b'])
def test_streams_without_a_valid_basket(spark, tmp_dir, text):
    land(spark, f"{tmp_dir}/in", "basket_lines", [line(1, text)], BASKET_LINES_SCHEMA)
    for job in (basket_streams.streaming_item_frequencies, basket_streams.streaming_new_items, basket_streams.streaming_store_daily_counts):
        assert job(spark, f"{tmp_dir}/in").count() == 0


def test_second_export_replaces_the_first(spark, tmp_dir):
    put(spark, f"{tmp_dir}/a", "basket_lines", [line(1, "tea", 1), line(2, "rice", 2)], BASKET_LINES_SCHEMA)
    put(spark, f"{tmp_dir}/b", "basket_lines", [line(1, "tea", 1)], BASKET_LINES_SCHEMA)
    assert baskets.basket_csv_roundtrip(spark, f"{tmp_dir}/a", f"{tmp_dir}/out").count() == 2
    assert baskets.basket_csv_roundtrip(spark, f"{tmp_dir}/b", f"{tmp_dir}/out").count() == 1


def test_late_change_removes_a_period(spark, tmp_dir):
    def change(change_id, day, plan):
        return change_id, 7, dt.datetime(2023, 5, day), plan, "web", TIME

    rows = [change(1, 1, "Basic"), change(2, 9, "Premium")]
    put(spark, f"{tmp_dir}/in", "plan_changes", rows, PLAN_CHANGES_SCHEMA)
    first = changes.periods_from_changes(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    assert {r["change_id"] for r in first.collect()} == {1, 2}
    put(spark, f"{tmp_dir}/in", "plan_changes", [change(3, 5, "Premium")], PLAN_CHANGES_SCHEMA)
    second = changes.periods_from_changes(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    assert {r["change_id"] for r in second.collect()} == {1, 3}


def test_new_items_survive_a_stop_between_the_two_writes(spark, tmp_dir, monkeypatch):
    land(spark, f"{tmp_dir}/in", "basket_lines", [line(1, "tea,rice")], BASKET_LINES_SCHEMA)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(basket_streams, "merge_latest", stop)
        with pytest.raises(Exception, match="stopped"):
            basket_streams.streaming_new_items(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    basket_streams.streaming_new_items(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    emitted = spark.read.parquet(f"{tmp_dir}/out/emitted")
    assert sorted(r["item"] for r in emitted.collect()) == ["rice", "tea"]


def test_events_of_a_period_that_became_invalid_disappear(spark, tmp_dir):
    def version(to_date, hour):
        return 1, 5, "1-May-23", to_date, "Basic", TIME + dt.timedelta(hours=hour)

    land(spark, f"{tmp_dir}/in", "plan_periods-1", [version(None, 0)], PLAN_PERIODS_SCHEMA)
    assert subscription_streams.streaming_lifecycle_events(spark, f"{tmp_dir}/in", f"{tmp_dir}/out").count() == 1
    land(spark, f"{tmp_dir}/in", "plan_periods-2", [version("31-Feb-23", 1)], PLAN_PERIODS_SCHEMA)
    assert subscription_streams.streaming_lifecycle_events(spark, f"{tmp_dir}/in", f"{tmp_dir}/out").count() == 0
