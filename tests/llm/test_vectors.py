"""Operators on embeddings, against numpy versions on small rows that hold every odd case."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code string, component string"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Ties, copies, null labels, unusable vectors and columns named like results."""
    values = np.random.default_rng(5).normal(0, 0.2, (150, 16)).astype(np.float32)
    values[:, 3], values[7], values[20:60] = 0.5, values[6], values[20]
    rows = [(k, v.tolist(), None if k % 5 == 0 else k % 3 // 2, "x", "y") for k, v in enumerate(values)]
    rows += [(200, None, 1, "x", "y"), (201, [None] * 16, 1, "x", "y"), (202, [float("nan")] * 16, 1, "x", "y"), (203, [float("inf")] * 16, 1, "x", "y"), rows[3]]
    path = tmp_path_factory.mktemp("vectors")
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(path / "embeddings.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def usable(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where("vec_id < 200").orderBy("vec_id").collect()
    return [r["vec_id"] for r in rows], np.array([r["embedding"] for r in rows], float), [r["label"] for r in rows]


def brute_force_codes(x, first):
    """Codebooks and codes by comparing every part with every entry."""
    books = first.transpose(1, 0, 2).copy()
    for _ in range(6):
        near = ((x[:, :, None] - books[None]) ** 2).sum(axis=3).argmin(axis=2)
        for part, entry in np.ndindex(books.shape[:2]):
            mine = x[near[:, part] == entry, part]
            if len(mine):
                books[part, entry] = mine.sum(axis=0) // len(mine)
    distances = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
    return books, distances.argmin(axis=2), distances.min(axis=2).sum(axis=1)


def test_vector_codes_equal_brute_force(spark, data_dir, usable):
    ids, values, labels = usable
    x = np.floor(values * 4096).astype(int).reshape(len(ids), 8, -1)
    books, codes, errors = brute_force_codes(x, x[:16])
    by_label = {label: sum(e for e, other in zip(errors.tolist(), labels) if other == label) for label in set(labels)}
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    expected = [(i, "".join(f"{c:02x}" for c in code), e, by_label[label], digest) for i, code, e, label in zip(ids, codes, errors.tolist(), labels)]
    assert sorted(map(tuple, vector_codes.vector_codes(spark, data_dir).collect())) == sorted(expected)


def test_equal_average_search_breaks_ties_downwards():
    rng = np.random.default_rng(2)
    for width in (1, 2, 3):
        parts, book = rng.integers(-4, 5, (400, width)), rng.integers(-4, 5, (12, width))
        distances = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
        found, best = vector_codes.nearest_entries(parts, book)
        assert (found == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_too_large_components_are_refused(spark, tmp_dir):
    spark.createDataFrame([(1, [0] * 8), (2, [1 << 30] * 8)], "vec_id long, x array<long>").write.parquet(f"{tmp_dir}/x")
    with pytest.raises(Exception, match="not supported"):
        vector_codes.learn_codebooks(spark.read.parquet(f"{tmp_dir}/x"))


def test_cross_products_are_exact(spark, tmp_dir):
    x = np.random.default_rng(3).integers(-1000, 1000, (300, 5))
    spark.createDataFrame([(row,) for row in x.tolist()], "x array<long>").write.parquet(f"{tmp_dir}/x")
    lows = x.min(axis=0)
    found = whitening.cross_products(spark.read.parquet(f"{tmp_dir}/x"), lows.tolist(), 11)
    assert (found.astype(int) == (x - lows).T @ (x - lows)).all()


def test_whitening_equals_numpy(spark, data_dir, usable):
    ids, values, _ = usable
    x = np.floor(values * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    rows = whitening.whitened_embeddings(spark, data_dir).collect()
    assert len(rows) == 4 * len(ids) and {r["n"] for r in rows} == {n}
    assert {(r["vec_id"], r["deviation"]) for r in rows} == set(zip(ids, ((n * x - sums) ** 2).sum(axis=1).tolist()))
    for component in range(1, 5):
        found = {r["vec_id"]: r for r in rows if r["component"] == component}
        expected = (x - sums / n) @ axes[:, -component] / np.sqrt(variances[-component])
        mine = np.array([found[i]["whitened"] for i in ids])
        assert min(np.abs(mine - expected).max(), np.abs(mine + expected).max()) < 1e-9
        assert found[0]["explained"] == pytest.approx(variances[-component] / variances.sum())
    assert rows[0]["identity_error"] < 1e-9


def test_components_without_variance_and_empty_tables(spark, data_dir, tmp_dir):
    same = whitening.whiten(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, x array<long>")).collect()
    assert len(same) == 4 and all(np.isnan(r["whitened"]) and r["deviation"] == 0 and r["identity_error"] is None for r in same)
    spark.read.parquet(f"{data_dir}/embeddings.parquet").where(F.lit(False)).write.parquet(f"{tmp_dir}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, tmp_dir).count() == 0
    assert vector_codes.vector_codes(spark, tmp_dir).count() == 0
