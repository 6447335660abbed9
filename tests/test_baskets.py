"""Basket parsing and product operators on small made-up lines."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.functions.csv_fields import csv_fields, csv_line, field_values, is_well_quoted
from cartwheel.operators import baskets as bk
from cartwheel.operators import sketches as sk
from cartwheel.sources.tables import BASKET_LINES_SCHEMA

DAY = dt.date(2024, 1, 2)
T0 = dt.datetime(2024, 1, 3, 8, 0, 0)

# Made-up basket lines: a short line, a long one, empty fields, a blank line,
# a trailing space, quoted commas and doubled quotes, and broken quoting.
RAGGED = [
    "tea,jam",
    "tea,tea,rice,oil,salt,jam",
    "rice,,tea,oil,figs",
    "",
    "tea ,Tea",
    '"nuts, mixed",007,"12"" pie"',
]
BROKEN = ['a"b,c', '"unclosed,x', '"ab"c,d', 'ok,"x""']


def lines_frame(spark, texts, store=1, copies=()):
    rows = []
    for i, text in enumerate(texts, start=1):
        row = (i, store, DAY, "store=1/date=2024-01-02/batch-001.csv", i, text, T0 + dt.timedelta(minutes=i))
        rows.append(row)
        if i in copies:
            rows.append(row)
    return spark.createDataFrame(rows, BASKET_LINES_SCHEMA)


def python_fields(line: str):
    """Independent splitter for comparison: the csv module's reading of one record."""
    import csv

    return next(csv.reader([line], strict=True)) if line else [""]


def test_fields_and_validity(spark):
    texts = RAGGED + BROKEN + [",,", "x,", ",x"]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = df.select(
        "line", is_well_quoted("line", csv_fields("line")).alias("ok"), field_values(csv_fields("line")).alias("v")
    ).collect()
    by_line = {r.line: r for r in got}
    for text in RAGGED + [",,", "x,", ",x"]:
        assert by_line[text].ok, text
        assert list(by_line[text].v) == python_fields(text)
    for text in BROKEN:
        assert not by_line[text].ok, text


def test_ragged_baskets_counts(spark):
    baskets = bk.parse_baskets(lines_frame(spark, RAGGED + BROKEN, copies={2}))
    assert baskets.count() == 5  # blank and broken lines hold no basket; the copy counts once
    freq = {r.item: (r.occurrences, r.baskets) for r in bk.item_frequencies(baskets).collect()}
    assert freq["tea"] == (4, 3)
    assert freq["tea "] == (1, 1) and freq["Tea"] == (1, 1)
    assert freq["nuts, mixed"] == (1, 1) and freq["007"] == (1, 1) and freq['12" pie'] == (1, 1)
    assert sum(o for o, _ in freq.values()) == 17
    capped = bk.item_occurrences(baskets, max_fields=4)
    capped_items = Counter(r.item for r in capped.collect())
    assert "figs" not in capped_items  # fourth non-empty item, fifth field
    assert sum(capped_items.values()) == 14


def test_positions_count_empty_fields(spark):
    baskets = bk.parse_baskets(lines_frame(spark, ["a,,b", ",,", ",c"]))
    occ = sorted((r.line_id, r.pos, r.item) for r in bk.item_occurrences(baskets).collect())
    assert occ == [(1, 1, "a"), (1, 3, "b"), (3, 2, "c")]
    sizes = {r.line_id: (r.n_items, r.n_fields) for r in baskets.collect()}
    assert sizes == {1: (2, 3), 2: (0, 3), 3: (1, 2)}


def test_broken_lines_listed_once(spark):
    broken = bk.broken_lines(lines_frame(spark, RAGGED + BROKEN, copies={7, 8}))
    assert sorted(r.line for r in broken.collect()) == sorted(BROKEN)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.text(alphabet='ab ,"é́', min_size=1, max_size=5), max_size=6), min_size=1, max_size=5))
def test_csv_line_round_trip(spark, baskets):
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    line = df.select("items", csv_line("items").alias("line"))
    back = line.select(
        "items", field_values(csv_fields("line")).alias("v"), is_well_quoted("line", csv_fields("line")).alias("ok")
    )
    for row in back.collect():
        assert row.ok
        expected = list(row["items"]) if row["items"] else [""]
        assert list(row.v) == expected


def brute_force_sets(texts):
    return [sorted(set(x for x in python_fields(t) if x)) for t in texts if t]


def brute_force_itemsets(sets, min_count):
    items = sorted({i for s in sets for i in s})
    found = {}
    for k in range(1, len(items) + 1):
        any_k = False
        for combo in itertools.combinations(items, k):
            n = sum(1 for s in sets if set(combo) <= set(s))
            if n >= min_count:
                found[combo] = n
                any_k = True
        if not any_k:
            break
    return found


def test_top_k_ties_by_text(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "item string, n long")
    assert [(r.rank, r.item) for r in bk.top_k(df, 3, "n").orderBy("rank").collect()] == [(1, "c"), (2, "a"), (3, "b")]


def test_sketches_within_bounds(spark):
    # Made-up skewed occurrences: one hot item and a long tail.
    rows = [("hot",)] * 3000 + [(f"item{i % 700}",) for i in range(7000)]
    occ = spark.createDataFrame(rows, "item string")
    total = len(rows)
    exact = Counter(r[0] for r in rows)
    est = {r.item: r.estimate for r in sk.count_min_estimates(occ, "item").collect()}
    assert set(est) == set(exact)
    assert all(0 <= est[k] - exact[k] <= 0.001 * total for k in exact)
    top = {r.item: r.estimate for r in sk.approx_top(occ, "item", 3).collect()}
    assert "hot" in top and abs(top["hot"] - 3000) <= 0.001 * total
    distinct = occ.agg(sk.approx_distinct(F.col("item")).alias("d")).first().d
    assert abs(distinct - len(exact)) <= 0.05 * len(exact)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.text(alphabet='ab ,"é́', min_size=1, max_size=4), max_size=5), min_size=1, max_size=8))
def test_item_frequencies_match_python_counts(spark, baskets_items):
    lines = [",".join(('"' + x.replace('"', '""') + '"') if ("," in x or '"' in x) else x for x in items) for items in baskets_items]
    lines = [line if line else "," for line in lines]  # an empty basket as a line of only commas
    frame = lines_frame(spark, lines, copies={1})
    got = {r.item: (r.occurrences, r.baskets) for r in bk.item_frequencies(bk.parse_baskets(frame)).collect()}
    occurrences, holders = Counter(), Counter()
    for items in baskets_items:
        occurrences.update(items)
        holders.update(set(items))
    assert got == {item: (occurrences[item], holders[item]) for item in occurrences}


def test_larger_tables_are_dealt_over_more_tasks(spark):
    every_line_twice = "id % 5000 as line_id", "concat('a,b', id % 5000 % 3) as line"
    small, large = (spark.range(0, 10_000, 1, splits).selectExpr(*every_line_twice) for splits in (2, 10))
    assert bk.dealt_lines(small) is small
    baskets = bk.parse_baskets(bk.dealt_lines(large))
    assert baskets.rdd.getNumPartitions() == 40
    assert baskets.count() == 5_000
