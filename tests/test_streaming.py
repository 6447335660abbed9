"""Streaming jobs over landing folders: several files, a restart, late and repeated rows.

Each test writes made-up rows as numbered Parquet files, runs the stream,
adds more files, runs it again from the same checkpoint, and checks the
result against the batch job over all rows.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartwheel.operators import baskets as bk
from cartwheel.operators import changes as ch
from cartwheel.operators import lifecycle as lc
from cartwheel.sources.tables import BASKET_LINES_SCHEMA, PLAN_CHANGES_SCHEMA, PLAN_PERIODS_SCHEMA
from cartwheel.streaming import baskets as sb
from cartwheel.streaming import subscriptions as ss
from tests.conftest import rows_of

def land(spark, folder, name, index, rows, schema):
    """Write rows as ``<folder>/<name>-<index>.parquet`` through Arrow."""
    pdf = spark.createDataFrame(rows, schema).toPandas()
    arrow_schema = to_arrow_schema(schema, timestamp_utc=True)
    for field in schema.fields:
        if field.dataType.typeName() == "timestamp" and pdf[field.name].dt.tz is None:
            pdf[field.name] = pdf[field.name].dt.tz_localize("UTC")
    table = pa.Table.from_pandas(pdf, schema=arrow_schema, preserve_index=False)
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}-{index:04d}.parquet"), coerce_timestamps="us")


def basket_rows(start_id, texts, day, received):
    return [
        (start_id + i, 1 + i % 2, day, f"store={1 + i % 2}/date={day}/batch-001.csv", i + 1, t, received + dt.timedelta(minutes=i))
        for i, t in enumerate(texts)
    ]


def test_basket_streams_restart_and_late_files(spark, tmp_dir):
    landing, out = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "out")
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    r1 = dt.datetime(2024, 3, 2, 6, 0)
    b1 = basket_rows(1, ["tea,jam", "tea,tea,rice", 'bad"line', ""], d1, r1)
    b2 = basket_rows(10, ["rice,oil", "jam,,tea"], d2, r1 + dt.timedelta(days=1))
    b3 = basket_rows(20, ["figs,tea"], d1, r1 + dt.timedelta(days=20)) + [b2[0]]  # late file and a re-delivery
    all_rows = b1 + b2 + b3
    land(spark, landing, "basket_lines", 1, b1, BASKET_LINES_SCHEMA)
    land(spark, landing, "basket_lines", 2, b2, BASKET_LINES_SCHEMA)
    jobs = {
        "freq": sb.streaming_item_frequencies,
        "daily": sb.streaming_store_daily_counts,
        "new": sb.streaming_new_items,
        "hourly": sb.streaming_arrivals_per_hour,
    }
    for name, job in jobs.items():
        job(spark, landing, os.path.join(out, name))
    land(spark, landing, "basket_lines", 3, b3, BASKET_LINES_SCHEMA)
    results = {name: job(spark, landing, os.path.join(out, name)) for name, job in jobs.items()}

    lines = spark.createDataFrame(all_rows, BASKET_LINES_SCHEMA)
    baskets = bk.parse_baskets(lines)
    assert rows_of(results["freq"]) == rows_of(bk.item_frequencies(baskets))
    assert rows_of(results["daily"]) == rows_of(bk.store_daily_counts(baskets))
    occ = bk.item_occurrences(baskets, keep=["line_id", "store_id", "received_at"])
    assert rows_of(results["new"]) == rows_of(bk.item_first_seen(occ))
    assert rows_of(results["hourly"]) == rows_of(sb.hour_of_arrival(lines))
    # A run with nothing new changes nothing.
    assert rows_of(sb.streaming_item_frequencies(spark, landing, os.path.join(out, "freq"))) == rows_of(results["freq"])


def test_period_streams_revise_events(spark, tmp_dir):
    landing, out = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "out")
    t = dt.datetime(2024, 1, 1)
    v1 = [
        (1, 5, "1-Jan-24", None, "Basic", t),
        (2, 5, "1-Feb-24", None, "Premium", t),
        (3, 6, "3-Jan-24", None, "Mobile", t),
    ]
    v2 = [
        (1, 5, "1-Jan-24", "1-Feb-24", "Basic", t + dt.timedelta(days=31)),  # closes period 1
        (3, 6, "3-Jan-24", "9-Jan-24", "Mobile", t + dt.timedelta(days=9)),
        (4, 6, "31-Feb-24", None, "Basic", t + dt.timedelta(days=9)),  # does not parse
    ]
    v3 = [(3, 6, "3-Jan-24", None, "Mobile", t)]  # an older version arriving late
    land(spark, landing, "plan_periods", 1, v1, PLAN_PERIODS_SCHEMA)
    ss.streaming_lifecycle_events(spark, landing, os.path.join(out, "events"))
    ss.streaming_current_periods(spark, landing, os.path.join(out, "current"))
    land(spark, landing, "plan_periods", 2, v2, PLAN_PERIODS_SCHEMA)
    land(spark, landing, "plan_periods", 3, v3, PLAN_PERIODS_SCHEMA)
    events = ss.streaming_lifecycle_events(spark, landing, os.path.join(out, "events"))
    current = ss.streaming_current_periods(spark, landing, os.path.join(out, "current"))

    raw = spark.createDataFrame(v1 + v2 + v3, PLAN_PERIODS_SCHEMA)
    cur = lc.current_versions(raw)
    assert rows_of(current) == rows_of(cur)
    assert rows_of(events) == rows_of(lc.lifecycle_events(lc.valid_periods(cur)))


def test_change_streams_place_late_changes(spark, tmp_dir):
    landing, out = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "out")
    t = dt.datetime(2024, 1, 1, tzinfo=None)

    def change(cid, user, day, plan, recorded_day):
        return (cid, user, t + dt.timedelta(days=day), plan, "web", t + dt.timedelta(days=recorded_day))

    c1 = [change(1, 9, 0, "Basic", 0), change(2, 9, 10, "Premium", 10)]
    c2 = [change(3, 9, 5, "Standard", 12), change(4, 9, 20, None, 20), change(2, 9, 10, "Premium", 10)]
    land(spark, landing, "plan_changes", 1, c1, PLAN_CHANGES_SCHEMA)
    ss.streaming_change_events(spark, landing, os.path.join(out, "events"))
    ss.streaming_change_periods(spark, landing, os.path.join(out, "periods"))
    land(spark, landing, "plan_changes", 2, c2, PLAN_CHANGES_SCHEMA)
    events = ss.streaming_change_events(spark, landing, os.path.join(out, "events"))
    periods = ss.streaming_change_periods(spark, landing, os.path.join(out, "periods"))

    kept = ch.kept_changes(ch.unique_changes(spark.createDataFrame(c1 + c2, PLAN_CHANGES_SCHEMA)))
    assert rows_of(events) == rows_of(ch.change_events(kept))
    assert rows_of(periods) == rows_of(ch.change_periods(kept))
    assert {r.change_id: r.action for r in events.collect()} == {
        1: "Subscribed",
        3: "Upgraded",
        2: "Upgraded",
        4: "Cancelled",
    }


def test_runner_continuous_mode(spark, tmp_dir):
    """The runner's continuous trigger processes files as they land and stops cleanly."""
    from cartwheel.streaming.runner import read_stream, start

    landing = os.path.join(tmp_dir, "landing")
    day = dt.date(2024, 3, 1)
    land(spark, landing, "basket_lines", 1, basket_rows(1, ["tea,jam", "rice"], day, dt.datetime(2024, 3, 2)), BASKET_LINES_SCHEMA)
    seen = []

    def process(batch, epoch):
        seen.extend(r.line_id for r in batch.select("line_id").collect())

    stream = read_stream(spark, landing, BASKET_LINES_SCHEMA, "basket_lines")
    query = start(stream, process, os.path.join(tmp_dir, "checkpoint"), available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        land(spark, landing, "basket_lines", 2, basket_rows(10, ["oil"], day, dt.datetime(2024, 3, 3)), BASKET_LINES_SCHEMA)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(seen) == [1, 2, 10]
