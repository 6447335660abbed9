"""Mixing sources, against a loop that clamps and shares out again."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import mixing


def clamped_targets(sizes, weights, epochs):
    """Clamp sources above their cap and share the excess by weight, until none is above."""
    capped, total = {}, sum(sizes.values())
    while len(capped) < len(sizes):
        level = (total - sum(capped.values())) / sum(w for s, w in weights.items() if s not in capped)
        above = {s: sizes[s] * epochs for s in sizes if s not in capped and weights[s] * level > sizes[s] * epochs}
        if not above:
            return {s: capped.get(s, weights[s] * level) for s in sizes}
        capped |= above
    return capped


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """One source with most of the words, tiny ones, one without words, a null one, and columns named like results."""
    texts = {"big": ["one two three"] * 400, "b": [" lead  and\ttail "] * 3, "c": ["x"], "d": ["", None], None: ["w " * 50, "é   z"], "Z": ["long " * 3000, "s"]}
    rows = [(k, s, t, "kept", 7) for k, (s, t) in enumerate((s, t) for s, group in texts.items() for t in group)]
    path = tmp_path_factory.mktemp("mix")
    spark.createDataFrame([*rows, rows[0]], "doc_id long, source string, text string, target string, range int").repartition(4).write.parquet(str(path / "documents.parquet"))
    return str(path)


def test_targets_and_taken_words(spark, data_dir):
    docs = {(r["doc_id"]): r for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = mixing.source_mix(spark, data_dir).collect()
    assert rows and sorted(rows) == sorted(mixing.source_mix(spark, data_dir).collect())
    assert len(rows) == len(docs) + 1
    by_source = defaultdict(list)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r["doc_id"]]["text"] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"]
        by_source[docs[r["doc_id"]]["source"]].append(r)
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(r["size"] for r in group) for s, group in by_source.items()}
    targets = clamped_targets(sizes, {s: k % 3 + 1 for k, s in enumerate(order)}, 3)
    for source, group in by_source.items():
        assert {r["source_size"] for r in group} == {sizes[source]}
        assert all(r["target"] == pytest.approx(targets[source]) for r in group)
        assert abs(sum(r["taken"] for r in group) - targets[source]) <= 0.5001


def test_the_mix_holds_the_words_that_are_taken(spark, data_dir):
    sized = mixing.word_counts(spark.read.parquet(f"{data_dir}/documents.parquet"))
    weights = spark.createDataFrame([("big", 1.5), ("b", 1.0), (None, 2.0), ("d", 1.0), ("Z", 0.7)], "source string, weight double")
    plan = mixing.mix(sized, weights, max_epochs=2, seed=3)
    assert plan.where("source = 'c'").select("taken", "target").distinct().collect() == [(0, 0.0)]
    drawn = mixing.word_counts(mixing.mixed_documents(plan).drop("size"))
    found = {r[0]: r[1] for r in drawn.groupBy("source").agg(F.sum("size")).collect()}
    expected = {r[0]: r[1] for r in plan.groupBy("source").agg(F.sum("taken")).where("sum(taken) > 0").collect()}
    assert found == expected
    originals = {r["doc_id"]: r["text"] for r in sized.collect()}
    assert all(originals[r["doc_id"]].startswith(r["text"]) for r in drawn.collect())


def test_no_documents(spark, data_dir, tmp_dir):
    spark.read.parquet(f"{data_dir}/documents.parquet").where(F.lit(False)).write.parquet(f"{tmp_dir}/documents.parquet")
    assert mixing.source_mix(spark, tmp_dir).collect() == []
