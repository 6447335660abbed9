"""Lifecycle rules, day parsing and the two-level neighbour operators."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import parse_day
from cartwheel.operators import lifecycle as lc
from cartwheel.operators.sequence import adjacent, adjacent_single_window, carry_forward


def d(month_day: str | None, year: int = 2022):
    if month_day is None:
        return None
    m, day = month_day.split("-")
    return dt.date(year, int(m), int(day))


def events_of(spark, periods):
    """periods: (user_id, period_id, from, to, plan) with dates -> ordered event tuples."""
    df = spark.createDataFrame(periods, "user_id long, period_id long, from_date date, to_date date, plan string")
    log = lc.events(lc.with_neighbors(df), with_order=True)
    ordered = log.orderBy(*lc.event_log_order()).collect()
    return [(r.user_id, r.action_date, r.action) for r in ordered]


def test_golden_history(spark):
    raw = spark.createDataFrame(
        [
            (1, 1, "10-Jan-22", "10-Mar-22", "Mobile"),
            (2, 1, "05-Apr-22", "05-May-22", "Premium"),
            (3, 1, "05-May-22", "05-Aug-22", "Standard"),
            (4, 1, "01-Sep-22", None, "Premium"),
        ],
        "period_id long, user_id long, from_date string, to_date string, plan string",
    )
    log = lc.events(lc.with_neighbors(lc.valid_periods(raw)), with_order=True)
    got = [(r.action_date, r.action) for r in log.orderBy(*lc.event_log_order()).collect()]
    assert got == [
        (dt.date(2022, 1, 10), "Subscribed"),
        (dt.date(2022, 3, 10), "Cancelled"),
        (dt.date(2022, 4, 5), "Subscribed"),
        (dt.date(2022, 5, 5), "Downgraded"),
        (dt.date(2022, 8, 5), "Cancelled"),
        (dt.date(2022, 9, 1), "Subscribed"),
    ]


CASES = {
    "upgrade": ([("01-01", "02-01", "Basic"), ("02-01", None, "Premium")], [("01-01", "Subscribed"), ("02-01", "Upgraded")]),
    "same plan renewal": (
        [("01-01", "02-01", "Basic"), ("02-01", "03-01", "Basic")],
        [("01-01", "Subscribed"), ("02-01", None), ("03-01", "Cancelled")],
    ),
    "next-day restart": (
        [("01-01", "01-31", "Basic"), ("02-01", None, "Premium")],
        [("01-01", "Subscribed"), ("01-31", "Cancelled"), ("02-01", "Subscribed")],
    ),
    "after an open period": (
        [("01-01", None, "Basic"), ("02-01", None, "Premium")],
        [("01-01", "Subscribed"), ("02-01", "Subscribed")],
    ),
    "overlap": (
        [("01-01", "03-01", "Basic"), ("02-01", "04-01", "Standard")],
        [("01-01", "Subscribed"), ("02-01", "Upgraded"), ("04-01", "Cancelled")],
    ),
    "nested": (
        [("01-01", "12-01", "Premium"), ("02-01", "03-01", "Basic")],
        [("01-01", "Subscribed"), ("02-01", "Downgraded"), ("03-01", "Cancelled")],
    ),
    "unranked plan": ([("01-01", "02-01", "Trial"), ("02-01", None, "Basic")], [("01-01", "Subscribed"), ("02-01", None)]),
    "zero length": ([("01-01", "01-01", "Mobile")], [("01-01", "Subscribed"), ("01-01", "Cancelled")]),
    "tied starts": ([("01-01", "01-01", "Basic"), ("01-01", None, "Premium")], [("01-01", "Subscribed"), ("01-01", "Upgraded")]),
}


@pytest.mark.parametrize("name", list(CASES))
def test_lifecycle_cases(spark, name):
    periods, expected = CASES[name]
    rows = [(7, i + 1, d(f), d(t), plan) for i, (f, t, plan) in enumerate(periods)]
    got = [(day, action) for _, day, action in events_of(spark, rows)]
    assert got == [(d(f), a) for f, a in expected]


def test_cases_side_by_side_are_independent(spark):
    rows, expected = [], []
    for user, (periods, events) in enumerate(CASES.values(), start=1):
        rows += [(user, user * 100 + i, d(f), d(t), plan) for i, (f, t, plan) in enumerate(periods)]
        expected += [(user, d(f), a) for f, a in events]
    assert events_of(spark, rows) == expected


def test_day_strings(spark):
    texts = ["3-Feb-21", "03-feb-21", "03-Feb-99", "31-Feb-21", "03-Feb-2021", "03-February-21", "junk", "", "5 Jan 2023", "2023-04-05", "005-Jan-22", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.day for r in df.select("s", parse_day("s").alias("day")).collect()}
    assert got["3-Feb-21"] == got["03-feb-21"] == dt.date(2021, 2, 3)
    assert got["03-Feb-99"] == dt.date(2099, 2, 3)
    for bad in ["31-Feb-21", "03-Feb-2021", "03-February-21", "junk", "", "5 Jan 2023", "2023-04-05", "005-Jan-22", None]:
        assert got[bad] is None, bad


def test_current_versions_keep_latest(spark):
    t = dt.datetime(2024, 1, 1)
    raw = spark.createDataFrame(
        [
            (1, 9, "1-Jan-24", None, "Basic", t),
            (1, 9, "1-Jan-24", "5-Jan-24", "Basic", t + dt.timedelta(days=5)),
            (1, 9, "1-Jan-24", "5-Jan-24", "Basic", t + dt.timedelta(days=5)),
            (2, 9, "2-Jan-24", None, "Mobile", t),
        ],
        "period_id long, user_id long, from_date string, to_date string, plan string, updated_at timestamp",
    )
    cur = {r.period_id: r.to_date for r in lc.current_versions(raw).collect()}
    assert cur == {1: "5-Jan-24", 2: None}


def random_periods(seed: int, users: int = 6, per_user: int = 40):
    rng = random.Random(seed)
    rows, pid = [], 0
    for u in range(users):
        n = per_user * (8 if u == 0 else 1)  # user 0 is hot
        for _ in range(n):
            pid += 1
            start = dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(0, 60))
            end = None if rng.random() < 0.2 else start + dt.timedelta(days=rng.randrange(0, 40))
            plan = rng.choice(["Mobile", "Basic", "Standard", "Premium", "Trial", "premium"])
            rows.append((u, pid, start, end, plan))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_adjacent_matches_single_window(spark, seed):
    df = spark.createDataFrame(
        random_periods(seed), "user_id long, period_id long, from_date date, to_date date, plan string"
    ).repartition(5)
    args = dict(key="user_id", order=["from_date", "period_id"], prev=["period_id", "to_date", "plan"], nxt=["from_date"])
    cols = ["period_id", "prev_period_id", "prev_to_date", "prev_plan", "next_from_date", "has_prev", "has_next"]
    two_level = sorted(adjacent(df, bucket=F.col("from_date"), **args).select(*cols).collect())
    single = sorted(adjacent_single_window(df, **args).select(*cols).collect())
    assert two_level == single


def test_carry_forward_matches_running_last(spark):
    rows = random_periods(4)
    df = spark.createDataFrame(rows, "user_id long, period_id long, from_date date, to_date date, plan string")
    value = F.when(F.col("plan") == "Basic", F.col("period_id"))
    got = carry_forward(df, "user_id", ["from_date", "period_id"], F.col("from_date"), value, "last_basic")
    w = Window.partitionBy("user_id").orderBy("from_date", "period_id").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.withColumn("last_basic", F.last(value, ignorenulls=True).over(w))
    assert sorted(got.select("period_id", "last_basic").collect()) == sorted(
        expected.select("period_id", "last_basic").collect()
    )


def test_one_window_pass_for_both_event_kinds(spark):
    df = spark.createDataFrame(random_periods(5), "user_id long, period_id long, from_date date, to_date date, plan string")
    plan = lc.lifecycle_events(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # One generator makes both events of a period; the others unpack the shuffled rows.
    assert plan.count("Generate inline(filter(") == 1
    assert plan.count("Generate") == 1 + plan.count("Generate inline(_row")


def test_hot_user_spreads_over_tasks(spark):
    """A user holding a third of all periods is not funnelled into one task."""
    rows, pid = [], 0
    for day in range(300):
        for _ in range(5):
            pid += 1
            start = dt.date(2022, 1, 1) + dt.timedelta(days=day)
            rows.append((1, pid, start, start + dt.timedelta(days=3), "Basic"))
    for user in range(2, 600):
        for k in range(5):
            pid += 1
            start = dt.date(2022, 1, 1) + dt.timedelta(days=k * 40)
            rows.append((user, pid, start, None, "Premium"))
    df = spark.createDataFrame(rows, "user_id long, period_id long, from_date date, to_date date, plan string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        nb = lc.with_neighbors(df, also=["period_id"])
        single = adjacent_single_window(df, "user_id", ["from_date", "period_id"], prev=["period_id"])
        # The partition id is taken before filtering, so the filter cannot move below the windows,
        # and a window column is aggregated, so the windows are not pruned away.
        tasks, single_tasks = (
            len(
                out.select("user_id", "prev_period_id", F.spark_partition_id().alias("p"))
                .where("user_id = 1")
                .groupBy("p")
                .agg(F.max("prev_period_id"))
                .collect()
            )
            for out in (nb, single)
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert single_tasks == 1
    assert tasks >= 6


def test_carry_forward_after_adjacent_reuses_buckets(spark):
    df = spark.createDataFrame(random_periods(6), "user_id long, period_id long, from_date date, to_date date, plan string")
    nb = adjacent(df, "user_id", ["from_date", "period_id"], F.col("from_date"), prev=["plan"], keep_bucket=True)
    value = F.when(F.col("prev_plan") == "Basic", F.col("period_id"))
    got = carry_forward(nb, "user_id", ["from_date", "period_id"], None, value, "last")
    assert "_bucket" not in got.columns
    w = Window.partitionBy("user_id").orderBy("from_date", "period_id")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    brute = df.withColumn("prev_plan", F.lag("plan").over(w))
    expected = brute.withColumn("last", F.last(F.when(F.col("prev_plan") == "Basic", F.col("period_id")), ignorenulls=True).over(running))
    assert sorted(got.select("period_id", "last").collect()) == sorted(expected.select("period_id", "last").collect())


def test_strict_day_parsing_fails_on_bad_text(spark):
    good = spark.createDataFrame([("5-Jan-22",)], "s string").select(parse_day("s", strict=True).alias("d"))
    assert good.first().d == dt.date(2022, 1, 5)
    bad = spark.createDataFrame([("31-Feb-22",)], "s string").select(parse_day("s", strict=True).alias("d"))
    if spark.conf.get("spark.sql.ansi.enabled") == "true":
        with pytest.raises(Exception):
            bad.collect()
    else:
        assert bad.first().d is None


def python_events(rows):
    """Plain-Python statement of the lifecycle rules, for comparison."""
    ranks = {"Mobile": 1, "Basic": 2, "Standard": 3, "Premium": 4}
    by_user = {}
    for user, pid, start, end, plan in rows:
        by_user.setdefault(user, []).append((start, pid, end, plan))
    out = []
    for user, periods in by_user.items():
        periods.sort()
        for i, (start, pid, end, plan) in enumerate(periods):
            prev = periods[i - 1] if i > 0 else None
            nxt = periods[i + 1] if i + 1 < len(periods) else None
            if prev is None or prev[2] is None or prev[2] < start:
                action = "Subscribed"
            else:
                mine, theirs = ranks.get(plan), ranks.get(prev[3])
                if mine is not None and theirs is not None and mine > theirs:
                    action = "Upgraded"
                elif mine is not None and theirs is not None and mine < theirs:
                    action = "Downgraded"
                else:
                    action = None
            out.append((user, pid, start, action))
            if end is not None and (nxt is None or nxt[0] > end):
                out.append((user, pid, end, "Cancelled"))
    return sorted(out, key=lambda e: (e[0], e[1], e[3] == "Cancelled"))


@pytest.mark.parametrize("seed", [11, 12])
def test_events_match_plain_python_rules(spark, seed):
    rows = random_periods(seed)
    df = spark.createDataFrame(rows, "user_id long, period_id long, from_date date, to_date date, plan string")
    got = lc.lifecycle_events(df).collect()
    got = sorted(((r.user_id, r.period_id, r.action_date, r.action) for r in got), key=lambda e: (e[0], e[1], e[3] == "Cancelled"))
    assert got == python_events(rows)
