"""Plan change log -> kept changes, events and periods, on made-up changes."""

from __future__ import annotations

import datetime as dt

from cartwheel.operators import changes as ch
from cartwheel.plans.changes import subscriber_bills
from cartwheel.sources.tables import PLAN_CHANGES_SCHEMA
from tests.conftest import rows_of

T = dt.datetime(2024, 1, 1)


def change_log(spark, rows):
    out = []
    for cid, user, day, plan in rows:
        at = T + dt.timedelta(days=day)
        out.append((cid, user, at, plan, "web", at))
    return spark.createDataFrame(out, PLAN_CHANGES_SCHEMA)


ROWS = [
    (1, 1, 0, None),  # no plan before and none now: dropped
    (2, 1, 1, "Basic"),
    (3, 1, 2, "Basic"),  # repeat: dropped
    (4, 1, 3, "Premium"),
    (5, 1, 4, None),
    (6, 1, 5, None),  # repeat of no plan: dropped
    (7, 1, 6, "Mobile"),
    (8, 1, 7, "Trial"),
    (10, 1, 8, "Standard"),
    (9, 1, 8, "Basic"),  # same instant as change 10: change id orders them
    (11, 2, 0, "Premium"),
    (12, 2, 1, "premium"),  # spelled off: unranked
]


def test_change_events(spark):
    kept = ch.kept_changes(ch.unique_changes(change_log(spark, ROWS + ROWS[:3])))
    got = {r.change_id: (r.plan, r.action) for r in ch.change_events(kept).collect()}
    assert got == {
        2: ("Basic", "Subscribed"),
        4: ("Premium", "Upgraded"),
        5: (None, "Cancelled"),
        7: ("Mobile", "Subscribed"),
        8: ("Trial", None),
        9: ("Basic", None),
        10: ("Standard", "Upgraded"),
        11: ("Premium", "Subscribed"),
        12: ("premium", None),
    }


def day(n: int) -> dt.datetime:
    return T + dt.timedelta(days=n)


def test_change_periods(spark):
    kept = ch.kept_changes(ch.unique_changes(change_log(spark, ROWS)))
    got = {r.change_id: (r.plan, r.from_ts, r.to_ts) for r in ch.change_periods(kept).collect()}
    assert got == {
        2: ("Basic", day(1), day(3)),
        4: ("Premium", day(3), day(4)),
        7: ("Mobile", day(6), day(7)),
        8: ("Trial", day(7), day(8)),
        9: ("Basic", day(8), day(8)),
        10: ("Standard", day(8), None),
        11: ("Premium", day(0), day(1)),
        12: ("premium", day(1), None),
    }


def test_changes_known_too_late_are_missing_from_their_month(spark):
    at = lambda month, day: dt.datetime(2024, month, day)
    rows = [
        (1, 7, at(1, 5), "Basic", "web", at(1, 5)),
        (2, 7, at(2, 20), None, "web", at(3, 2)),  # not known in February, but in March
        (3, 7, at(3, 1), "Premium", "web", at(3, 1)),
        (4, 8, at(2, 1), "Basic", "web", at(3, 1)),  # known the moment February is over
        (5, 8, at(2, 2), "Basic", "web", at(2, 2)),  # looks like the first change until then
    ]
    found = ch.reported_changes(spark.createDataFrame(rows, PLAN_CHANGES_SCHEMA))
    assert sorted((r["change_id"], r["prev_plan"]) for r in found.collect()) == [(1, None), (3, None), (5, None)]


def test_billing_a_month_again_replaces_its_bills(spark, small_dir, tmp_dir):
    bills = f"{tmp_dir}/bills"
    once = rows_of(subscriber_bills(spark, small_dir, bills))
    month = dt.date(2024, 5, 1)
    assert rows_of(subscriber_bills(spark, small_dir, bills, month, month)) == once
    spark.read.parquet(f"{small_dir}/plan_changes.parquet").where("false").write.parquet(f"{tmp_dir}/plan_changes.parquet")
    spark.read.parquet(f"{small_dir}/plan_catalog.parquet").write.parquet(f"{tmp_dir}/plan_catalog.parquet")
    left = rows_of(subscriber_bills(spark, tmp_dir, bills, month, month))
    assert left == [row for row in once if row[1] != month]
