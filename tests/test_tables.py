"""Keyed tables: merges are idempotent and order-free; reports keep spaces and order."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from cartwheel.plans.baskets import load_baskets, read_baskets_table
from cartwheel.sinks.files import write_csv, write_lines
from cartwheel.sinks.tables import merge_latest, replace_groups
from tests.test_baskets import BROKEN, RAGGED, lines_frame

T = dt.datetime(2024, 1, 1)


def versions(spark, rows):
    return spark.createDataFrame(
        [(k, v, T + dt.timedelta(hours=h), k % 3) for k, v, h in rows], "k long, v string, at timestamp, part int"
    )


def table_rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "at").collect())


def test_merge_latest_any_order_and_replay(spark, tmp_dir):
    a = [(1, "a1", 1), (2, "a2", 1), (3, "a3", 5)]
    b = [(1, "b1", 2), (3, "b3", 4), (4, "b4", 1)]
    orders = {"ab": [a, b], "ba": [b, a], "aba": [a, b, a], "abb": [a, b, b]}
    results = {}
    for name, batches in orders.items():
        path = os.path.join(tmp_dir, name)
        for batch in batches:
            merge_latest(spark, path, versions(spark, batch), ["k"], ["at"], "part")
        results[name] = table_rows(spark, path)
    assert len({tuple(r) for r in results.values()}) == 1
    assert [(k, v) for k, v, _ in results["ab"]] == [(1, "b1"), (2, "a2"), (3, "a3"), (4, "b4")]


def test_replace_groups_keeps_other_groups(spark, tmp_dir):
    path = os.path.join(tmp_dir, "events")
    first = spark.createDataFrame([(1, "x", 0), (2, "y", 0), (3, "z", 1)], "user long, e string, part int")
    replace_groups(spark, path, first, first.select("user", "part"), ["user"], "part")
    fresh = spark.createDataFrame([(1, "x2", 0), (1, "x3", 0)], "user long, e string, part int")
    touched = spark.createDataFrame([(1, 0)], "user long, part int")
    replace_groups(spark, path, fresh, touched, ["user"], "part")
    replace_groups(spark, path, fresh, touched, ["user"], "part")
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("user", "e").collect())
    assert got == [(1, "x2"), (1, "x3"), (2, "y"), (3, "z")]


def test_baskets_table_reloads_change_nothing(spark, tmp_dir):
    lines = lines_frame(spark, RAGGED + BROKEN, copies={1, 7})
    table, quarantine = os.path.join(tmp_dir, "baskets"), os.path.join(tmp_dir, "quarantine")
    first_half, second_half = lines.where(F.col("line_id") <= 5), lines.where(F.col("line_id") > 3)
    load_baskets(spark, first_half, table, quarantine)
    load_baskets(spark, second_half, table, quarantine)
    once = sorted(tuple(r) for r in read_baskets_table(spark, table).collect())
    load_baskets(spark, lines, table, quarantine)
    again = sorted(tuple(r) for r in read_baskets_table(spark, table).collect())
    assert once == again
    assert [r[0] for r in once] == [1, 2, 3, 5, 6]
    assert spark.read.parquet(quarantine).count() == len(BROKEN)


def test_csv_report_keeps_spaces_header_and_order(spark, tmp_dir):
    df = spark.createDataFrame([(2, " b "), (1, "a ")], "n long, s string")
    path = os.path.join(tmp_dir, "report")
    write_csv(df.orderBy("n").coalesce(1), path, headers={"n": "N", "s": "Text value"})
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["N,Text value", "1,a ", "2, b "]


def test_line_report_unescaped_and_ordered(spark, tmp_dir):
    df = spark.createDataFrame([("o'hare", 3), ('12" pie', 5)], "item string, n long")
    path = os.path.join(tmp_dir, "lines")
    write_lines(df, path, "('%s', %d)", ["item", "n"], single_file=True, order=[F.col("n").desc()])
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["('12\" pie', 5)", "('o'hare', 3)"]
