"""The report entry point runs on its own, with input and output folders as arguments."""

from __future__ import annotations

import glob
import os
import subprocess
import sys

from cartwheel.operators import lifecycle as lc
from cartwheel.plans import periods

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args):
    env = dict(os.environ, PYTHONPATH=ROOT)
    return subprocess.run(
        [sys.executable, "-m", "cartwheel", *args, "--master", "local[2]"],
        cwd=ROOT,
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )


def test_lifecycle_report_file(spark, small_dir, tmp_dir):
    out = os.path.join(tmp_dir, "report")
    done = run_cli("subscription_lifecycle_report", "--input", small_dir, "--output", out)
    assert done.returncode == 0, done.stderr[-2000:]
    parts = glob.glob(os.path.join(out, "events", "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "UserID,ActionDate,Action"
    log = lc.events(lc.with_neighbors(periods._periods(spark, small_dir)), with_order=True)
    expected = [
        f"{r.user_id},{r.action_date},{r.action if r.action is not None else ''}"
        for r in sorted(log.collect(), key=lambda r: (r.user_id, r.action_date, r.period_from, r.period_id, r.kind))
    ]
    assert lines[1:] == expected
    assert glob.glob(os.path.join(out, "quarantine", "*.parquet"))


def test_top_products_report_lines(small_dir, tmp_dir):
    out = os.path.join(tmp_dir, "top")
    done = run_cli("top_products_report", "--input", small_dir, "--output", out)
    assert done.returncode == 0, done.stderr[-2000:]
    parts = glob.glob(os.path.join(out, "part-*"))
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert 1 <= len(lines) <= 5
    counts = [int(line.rsplit(", ", 1)[1].rstrip(")")) for line in lines]
    assert counts == sorted(counts, reverse=True)
    assert all(line.startswith("('") for line in lines)


def test_top_products_of_csv_files(tmp_dir):
    source, out = os.path.join(tmp_dir, "deliveries"), os.path.join(tmp_dir, "top-csv")
    os.makedirs(source)
    with open(os.path.join(source, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write('milk\nmilk,"rolls, white",,tea,milk\n\n')  # the fifth field does not count
    with open(os.path.join(source, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("tea,milk\r\n")
    done = run_cli("top_products_report", "--csv", "--input", source, "--output", out)
    assert done.returncode == 0, done.stderr[-2000:]
    with open(glob.glob(os.path.join(out, "part-*"))[0], encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["('milk', 3)", "('tea', 2)", "('rolls, white', 1)"]


def test_product_reports_count_every_field_of_csv_files(tmp_dir):
    source, out = os.path.join(tmp_dir, "deliveries"), os.path.join(tmp_dir, "reports")
    os.makedirs(source)
    with open(os.path.join(source, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write('milk\nmilk,"rolls, ""white""",,tea,milk, Milk\n\nbad"quote,milk\n007,7,"open\n')
    with open(os.path.join(source, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("milk\n007,tea\n")
    for _ in range(2):  # the second run replaces what the first one wrote
        done = run_cli("product_reports", "--input", source, "--output", out)
        assert done.returncode == 0, done.stderr[-2000:]

    def lines(name):
        return [line for part in glob.glob(os.path.join(out, name, "part-*")) for line in open(part, encoding="utf-8").read().splitlines()]

    assert sorted(lines("products")) == sorted(["milk", 'rolls, "white"', "tea", " Milk", "007"])
    assert lines("count") == ["Count: 5"]
    assert lines("top") == ["('milk', 4)", "('tea', 2)", "(' Milk', 1)", "('007', 1)", "('rolls, \"white\"', 1)"]
