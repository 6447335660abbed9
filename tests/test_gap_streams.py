"""Streams cut by gaps, in batches of several sizes and with a stop, against plain Python over all rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cartwheel.streaming import gaps
from tests.conftest import rows_of


def landed(data_dir, name, order, folder, cuts):
    """Write a table's rows in time order to numbered files, cut at shares of all rows."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet")).sort_by(order)
    bounds = [int(c * table.num_rows) for c in cuts]
    os.makedirs(folder, exist_ok=True)
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        path = os.path.join(folder, f"{name}-{cuts[0]}-{k:03d}.parquet")
        pq.write_table(table.slice(a, b - a), path)
        os.utime(path, (1_700_000_000 + 1000 * cuts[0] + k,) * 2)  # files are read oldest first


def expected_alerts(rows):
    gap, times = dt.timedelta(hours=72), defaultdict(set)
    for r in rows:
        times[r["store_id"]].add(r["received_at"])
    clock = max(t for own in times.values() for t in own)
    found = []
    for store, own in times.items():
        own = sorted(own)
        found += [(store, a, a + gap) for a, b in zip(own, [*own[1:], clock]) if b - a > gap]
    return sorted(found)


def expected_occasions(rows):
    shoppers = defaultdict(list)
    for r in {r["basket_id"]: r for r in rows}.values():
        shoppers[r["shopper_id"]].append((r["ordered_at"], sum(bool(i) for i in r["items"] or [])))
    found = []
    for shopper, baskets in shoppers.items():
        runs = []
        for at, items in sorted(baskets):
            if not runs or at - runs[-1][-1][0] >= dt.timedelta(hours=24):
                runs.append([])
            runs[-1].append((at, items))
        found += [(shopper, run[0][0], run[-1][0], len(run), sum(n for _, n in run)) for run in runs]
    return sorted(found)


@pytest.mark.parametrize(
    "job,table,order,expected",
    [
        (gaps.streaming_delivery_alerts, "basket_lines", "received_at", expected_alerts),
        (gaps.streaming_shopping_occasions, "online_baskets", "ordered_at", expected_occasions),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batches_and_a_restart_change_nothing(spark, test_data_dir, tmp_dir, job, table, order, expected, folder):
    data_dir, landing, out = f"{test_data_dir}/{folder}", f"{tmp_dir}/landing", f"{tmp_dir}/out"
    rows = spark.read.parquet(f"{data_dir}/{table}.parquet").collect()
    landed(data_dir, table, order, landing, [0, 0.2, 0.21, 0.5])
    job(spark, landing, out)
    landed(data_dir, table, order, landing, [0.5, 0.8, 1])
    assert rows_of(job(spark, landing, out)) == sorted(expected(rows), key=lambda row: tuple((v is None, str(v)) for v in row))
    assert rows_of(job(spark, landing, out)) == rows_of(job(spark, data_dir))


def test_a_batch_that_runs_again_replaces_its_own_results(spark, tmp_dir):
    first = spark.createDataFrame([(1, 2)], "a long, b long")
    for rows in (first, first.limit(0), first):
        gaps.write_state(rows, f"{tmp_dir}/state", 0)
        gaps.write_batch(rows, f"{tmp_dir}/rows", 0)
    gaps.write_state(first.limit(0), f"{tmp_dir}/state", 1)
    assert gaps.latest_epoch(spark, f"{tmp_dir}/state") == 1
    assert [gaps.read_state(spark, f"{tmp_dir}/state", "a long, b long", k).count() for k in (-1, 0, 1)] == [0, 1, 0]
    assert gaps.read_batches(spark, f"{tmp_dir}/rows", "a long, b long").collect() == [(1, 2)]
