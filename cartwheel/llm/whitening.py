"""Whitening of embeddings from exact cross-products.

Embeddings are read as whole numbers. Each dimension is shifted to start at 0
and cut into bit planes, and a word holds one plane of 64 rows. The common bits
of two words, weighted by the planes' places, add up to the exact product of two
dimensions. Products are centred as integers; only then are they divided, and
their eigenvectors taken.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored
from cartwheel.session import table_path


def finite(vector: Column) -> Column:
    """Whether a vector is not null and holds neither nulls, NaN nor infinities."""
    usable = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, usable), F.lit(False))


def floored(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def dimension_totals(vectors: DataFrame) -> list[tuple[int, int, int]]:
    """Least value, largest value and sum of each dimension of ``x``."""
    values = vectors.select(F.posexplode("x").alias("dimension", "value"))
    totals = values.groupBy("dimension").agg(F.min("value"), F.max("value"), F.sum("value"))
    return [tuple(row[1:]) for row in sorted(totals.collect())]


def cross_products(vectors: DataFrame, lows: Sequence[int], bits: int) -> np.ndarray:
    """Exact sums of ``(x[i] - lows[i]) * (x[j] - lows[j])`` over all rows, as Python integers.

    ``vectors`` must be a stored table, so that a task that runs again numbers
    its rows alike. Shifted values must fit into ``bits`` bits.
    """
    shifted = F.col("value") - F.element_at(F.array(*map(F.lit, lows)), F.col("dimension") + 1)
    numbered = vectors.select("x", F.monotonically_increasing_id().alias("row"))
    values = numbered.select("row", F.posexplode("x").alias("dimension", "value"))
    values = values.select(F.shiftright("row", 6).alias("block"), (F.col("row") % 64).cast("int").alias("place"), "dimension", shifted.alias("value"))
    plane = lambda k: F.bit_or(F.call_function("shiftleft", F.shiftright("value", k).bitwiseAND(F.lit(1)), F.col("place")))
    words = values.groupBy("block", "dimension").agg(*[plane(k).alias(f"p{k}") for k in range(bits)])

    blocks = words.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("dimension", *[f"p{k}" for k in range(bits)]))).alias("all"))
    left = blocks.select("all", F.explode("all").alias("a"))
    pairs = left.select("a", F.explode(F.slice("all", F.col("a.dimension") + 1, F.size("all"))).alias("b"))
    common = lambda i, j: F.bit_count(F.col(f"a.p{i}").bitwiseAND(F.col(f"b.p{j}"))) * F.lit(1 << (i + j))
    # One sum per plane of the left word: a single sum over all planes is too long for the JVM to compile.
    sums = [F.sum(sum((common(i, j) for j in range(bits)), F.lit(0).cast("long"))).alias(f"s{i}") for i in range(bits)]
    products = np.zeros((len(lows), len(lows)), object)
    for i, j, *parts in pairs.groupBy("a.dimension", F.col("b.dimension").alias("other")).agg(*sums).collect():
        products[i, j] = products[j, i] = sum(parts)
    return products


@dataclass(frozen=True)
class Whitening:
    """``axes`` holds a row of factors per component: its unit eigenvector over the root of its variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]

    def whitened(self, x: Column) -> Column:
        """The components of ``x`` as an array."""
        means, axes = _doubles([s / self.n for s in self.sums]), F.array(*map(_doubles, self.axes.tolist()))
        centred = F.zip_with(x, means, lambda value, mean: value - mean)
        add_up = lambda axis: F.aggregate(F.zip_with(centred, axis, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        return F.transform(axes, add_up)

    def deviation(self, x: Column) -> Column:
        """Squared distance of ``n * x`` from ``sums``, exact; null where it exceeds a long."""
        total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)
        squares = total(F.transform(x, lambda v: v * v)).cast("decimal(38,0)")
        mixed = total(F.zip_with(x, F.array(*map(F.lit, self.sums)), lambda v, s: v * s)).cast("decimal(38,0)")
        whole = lambda value: F.lit(str(value)).cast("decimal(38,0)")
        return (whole(self.n**2) * squares - whole(2 * self.n) * mixed + whole(sum(s * s for s in self.sums))).try_cast("long")


def _doubles(values: Sequence[float]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<double>")


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """The whitening of ``vectors``, a stored table with a whole-number array ``x`` of equal length in every row.

    Components go by falling variance. One without any variance has factors of
    NaN, since nothing can scale it to 1. No rows give no components.
    """
    n, totals = vectors.count(), dimension_totals(vectors)
    if not totals:
        return Whitening(n, [], np.zeros((0, 0)), [])
    lows, highs, sums = map(list, zip(*totals, strict=True))
    bits = max(1, max(high - low for low, high in zip(lows, highs, strict=True)).bit_length())
    shifted = np.array([s - n * low for s, low in zip(sums, lows, strict=True)], object)
    centred = n * cross_products(vectors, lows, bits) - np.outer(shifted, shifted)
    covariance = (centred / n**2).astype(float)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes.T[::-1][:components]
    trace = float(np.trace(covariance))
    some = values > trace * len(lows) * np.finfo(float).eps
    scaled = np.where(some, 1 / np.sqrt(np.where(some, values, 1)), np.nan)[:, None] * axes
    return Whitening(n, sums, scaled, [v / trace if trace else 0.0 for v in values.tolist()])


def identity_error(vectors: DataFrame, whitening: Whitening) -> float | None:
    """Largest absolute entry of the whitened rows' covariance minus the identity, over components with variance; null without any."""
    some = np.flatnonzero(np.isfinite(whitening.axes).all(axis=1)).tolist()
    rows = vectors.select(whitening.whitened(F.col("x")).alias("w")).select(*[F.col("w")[k].alias(f"w{k}") for k in some])
    entries = [F.abs(F.covar_pop(f"w{i}", f"w{j}") - float(i == j)) for i in some for j in some if i <= j]
    return max(rows.agg(*entries).first()) if entries else None


def whiten(rows: DataFrame, components: int = 4) -> DataFrame:
    """Each row of ``vec_id, x`` and component: the row's deviation, its whitened value and the component's share.

    The whitening is fitted to every distinct ``x`` once. Repeated rows are
    returned each time. A whitened value is NaN where the component has no
    variance; no rows give no rows.
    """
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    fitted = fit_whitening(distinct, components)
    if not len(fitted.axes):
        return rows.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in COLUMNS.items()]).limit(0)
    values = rows.select("vec_id", fitted.deviation(F.col("x")).alias("deviation"), F.posexplode(fitted.whitened(F.col("x"))).alias("place", "whitened"))
    found = {
        "component": F.col("place") + 1,
        "n": F.lit(fitted.n),
        "deviation": F.col("deviation"),
        "whitened": F.col("whitened"),
        "explained": F.element_at(_doubles(fitted.explained), F.col("place") + 1),
        "identity_error": F.lit(identity_error(distinct, fitted)),
    }
    return values.select("vec_id", *[found[c].cast(t).alias(c) for c, t in COLUMNS.items()])


COLUMNS = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every usable embedding, read in steps of 1/256."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).where(finite(F.col("embedding")))
    return whiten(vectors.select("vec_id", floored(F.col("embedding"), 256).alias("x")))
