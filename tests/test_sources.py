"""CSV readers on small made-up files."""

from __future__ import annotations

import os

from cartwheel.sources.csv import read_csv_inferred, read_ragged_csv

# Made-up delivered basket lines: a short first line, a long line, quoting,
# a blank line and a broken quote.
LINES = ["tea,jam", "tea,tea,rice,oil,salt,jam", '"nuts, mixed",007,"12"" pie"', "", 'a"b,c']


def write_file(folder: str, lines) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "baskets.csv")
    with open(path, "w", encoding="utf-8", newline="\n") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_ragged_reader_keeps_every_field(spark, tmp_dir):
    rows = read_ragged_csv(spark, write_file(os.path.join(tmp_dir, "in"), LINES)).collect()
    by_line = {r.line: r for r in rows}
    assert list(by_line["tea,tea,rice,oil,salt,jam"]["items"]) == ["tea", "tea", "rice", "oil", "salt", "jam"]
    assert by_line["tea,tea,rice,oil,salt,jam"].n_fields == 6
    assert list(by_line['"nuts, mixed",007,"12"" pie"']["items"]) == ["nuts, mixed", "007", '12" pie']
    assert by_line['"nuts, mixed",007,"12"" pie"'].well_quoted
    assert not by_line['a"b,c'].well_quoted


def test_inferred_reader_keeps_every_field(spark, tmp_dir):
    df = read_csv_inferred(spark, write_file(os.path.join(tmp_dir, "in"), ["1,2", '3,"4,5",5,6.5,,last', "6,x"]))
    assert df.dtypes == [("_c0", "int"), ("_c1", "string"), ("_c2", "int"), ("_c3", "double"), ("_c4", "string"), ("_c5", "string")]
    assert sorted(map(tuple, df.fillna("-").collect())) == [(1, "2", None, None, "-", "-"), (3, "4,5", 5, 6.5, "-", "last"), (6, "x", None, None, "-", "-")]


def test_short_lines_are_filled_up_before_they_are_parsed(spark, tmp_dir):
    df = read_csv_inferred(spark, write_file(os.path.join(tmp_dir, "in"), [*LINES, '"open,quote']))
    assert "repeat(," in df._jdf.queryExecution().executedPlan().toString()
    found = sorted((r["_c0"], r["_c5"] or "") for r in df.collect())
    assert found == [('a"b', ""), ("nuts, mixed", ""), ("open,quote", ""), ("tea", ""), ("tea", "jam")]
