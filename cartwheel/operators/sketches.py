"""Bounded-memory estimates: distinct counts, heavy hitters, frequencies, quantiles.

Each sketch is a mergeable aggregate, so it runs as a partial aggregate in
every task and only sketch-sized state is shuffled, however many rows or
however skewed the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(values: Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count; ``rsd`` is the relative standard deviation."""
    return F.approx_count_distinct(values, rsd)


def approx_top(df: DataFrame, col: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Frequent-items sketch of ``col``: ``(item, estimate)`` for the ``k`` heaviest.

    ``tracked`` bounds the sketch's map; its count error is about
    ``3.5 / tracked`` of the total, well under a thousandth at the default.
    """
    top = df.agg(F.expr(f"approx_top_k({col}, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias(col), F.col("count").cast("long").alias("estimate")
    )


def _cells(item: Column, depth: int, width: int) -> Column:
    """The sketch cell of ``item`` in each of ``depth`` rows, as structs ``(row, cell)``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(depth - 1)),
        lambda r: F.struct(r.alias("row"), F.pmod(F.xxhash64(r, item), F.lit(width)).alias("cell")),
    )


def count_min_sketch(occurrences: DataFrame, col: str = "item", depth: int = 8, width: int = 16_384) -> DataFrame:
    """Count-min sketch of ``col`` as ``(row, cell, count)``: at most ``depth * width`` rows.

    Every occurrence adds one to one cell per row; partial aggregation keeps
    at most the sketch's cells per task before the shuffle.
    """
    hits = occurrences.select(F.inline(_cells(F.col(col), depth, width)))
    return hits.groupBy("row", "cell").agg(F.count(F.lit(1)).alias("count"))


def count_min_estimates(
    occurrences: DataFrame, col: str = "item", depth: int = 8, width: int = 16_384
) -> DataFrame:
    """``(col, estimate)`` for every distinct value, estimated from a count-min sketch.

    An estimate never undercounts and overcounts by more than ``T / width``
    times a small factor only with probability about ``(width * eps) ** -depth``.
    The sketch has a fixed size (``depth * width`` rows), so it is broadcast to
    look up every distinct value.
    """
    sketch = count_min_sketch(occurrences, col, depth, width)
    values = occurrences.select(col).distinct()
    lookups = values.select(col, F.inline(_cells(F.col(col), depth, width)))
    hit = lookups.join(F.broadcast(sketch), ["row", "cell"], "left")
    return hit.groupBy(col).agg(F.min(F.coalesce("count", F.lit(0))).cast("long").alias("estimate"))


def approx_quantiles(
    df: DataFrame, group: str, value: str, quantiles: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """``(group, quantile, value)`` from ``percentile_approx`` (rank error about ``1 / accuracy``)."""
    qs = list(quantiles)
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.percentile_approx(value, qs, accuracy).alias("_v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_v").alias(value))
    return agg.select(group, F.inline(pairs)).select(group, F.col("quantile").cast("double"), value)
