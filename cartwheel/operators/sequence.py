"""Previous and next rows within an ordered key, without one task per hot key.

``lag``/``lead`` over ``Window.partitionBy(key)`` sorts every row of a key in
one task: a test account holding a third of all rows would become one
straggler task. :func:`adjacent` splits the order into buckets (for
example, the day of the start date) and works at two levels:

1. a partial aggregate keeps the first and last row of each (key, bucket);
2. a window over those bucket summaries finds the last row of the previous
   bucket and the first row of the next one. A key has at most one summary
   per bucket (per calendar day), however many rows it holds;
3. the rows join their own bucket's summary and a window over (key, bucket)
   supplies in-bucket neighbours, falling back to the summary at the edges.

Rows are shuffled once, on (key, bucket); only the bucket summaries are
shuffled per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_bucket(df: DataFrame, key: str, bucket: Column) -> DataFrame:
    """``df`` with ``_bucket``, shuffled once by ``key`` and bucket, whichever columns its readers use.

    Readers that need different columns would each get a shuffle of their own,
    since Spark drops unused columns before it looks for equal shuffles. Rows
    that travel as an array of one struct are kept whole.
    """
    others = [c for c in df.columns if c != key]
    rows = df.select(key, bucket.alias("_bucket"), F.array(F.struct(*others)).alias("_row"))
    return rows.repartition(key, "_bucket").select(key, "_bucket", F.inline("_row")).select(*df.columns, "_bucket")


def adjacent(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column | None,
    prev: Sequence[str] = (),
    nxt: Sequence[str] = (),
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` and ``has_prev`` / ``has_next`` by ``order`` within ``key``.

    ``order`` must be unique within a key and free of nulls, and ``bucket``
    must never decrease along ``order`` (a day of the first order column does).
    With ``keep_bucket`` the ``_bucket`` column stays, so a following pass
    (this one or :func:`carry_forward`) with ``bucket=None`` reuses the
    partitioning instead of shuffling the rows again; filtering rows in
    between keeps it.
    """
    order = list(order)
    carried = list(dict.fromkeys([*prev, *nxt]))
    row = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"v_{c}") for c in carried])
    # One exchange of the rows by (key, bucket) serves the bucket summaries,
    # the join with their edges and the in-bucket window alike.
    tagged = df if bucket is None else by_bucket(df, key, bucket)

    summary = tagged.groupBy(key, "_bucket").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    edges = summary.select(
        key,
        "_bucket",
        F.lag("_last").over(across).alias("_before"),
        F.lead("_first").over(across).alias("_after"),
    )

    joined = tagged.join(edges, [key, "_bucket"], "inner")
    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    first_in_bucket = F.lag(F.lit(1)).over(within).isNull()
    last_in_bucket = F.lead(F.lit(1)).over(within).isNull()
    cols = {}
    for c in prev:
        cols[f"prev_{c}"] = F.when(first_in_bucket, F.col(f"_before.v_{c}")).otherwise(F.lag(c).over(within))
    for c in nxt:
        cols[f"next_{c}"] = F.when(last_in_bucket, F.col(f"_after.v_{c}")).otherwise(F.lead(c).over(within))
    cols["has_prev"] = ~first_in_bucket | F.col("_before").isNotNull()
    cols["has_next"] = ~last_in_bucket | F.col("_after").isNotNull()
    out = joined.withColumns(cols).drop("_before", "_after")
    return out if keep_bucket else out.drop("_bucket")


def adjacent_single_window(
    df: DataFrame, key: str, order: Sequence[str], prev: Sequence[str] = (), nxt: Sequence[str] = ()
) -> DataFrame:
    """The same columns as :func:`adjacent` from one window per key.

    One shuffle and one sort; fine when no key is large, and the brute-force
    check for :func:`adjacent`.
    """
    w = Window.partitionBy(key).orderBy(*order)
    cols = {f"prev_{c}": F.lag(c).over(w) for c in prev}
    cols.update({f"next_{c}": F.lead(c).over(w) for c in nxt})
    cols["has_prev"] = F.lag(F.lit(1)).over(w).isNotNull()
    cols["has_next"] = F.lead(F.lit(1)).over(w).isNotNull()
    return df.withColumns(cols)


def carry_forward(
    df: DataFrame, key: str, order: Sequence[str], bucket: Column | None, value: Column, out: str
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row, by ``order`` within ``key``.

    Two levels, like :func:`adjacent`: a running ``last`` inside each
    (key, bucket), and the last non-null value of all earlier buckets from a
    window over bucket summaries (at most one per bucket per key). With
    ``bucket=None`` the rows must carry ``_bucket`` from
    ``adjacent(..., keep_bucket=True)`` and keep its partitioning, so only the
    bucket summaries are shuffled.
    """
    order = list(order)
    if bucket is None:
        tagged = df.withColumn("_v", value)
    else:
        tagged = by_bucket(df.withColumn("_v", value), key, bucket)
    last_in_bucket = F.max(F.when(F.col("_v").isNotNull(), F.struct(*[F.col(c) for c in order], F.col("_v").alias("v"))))
    summary = tagged.groupBy(key, "_bucket").agg(last_in_bucket.alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = summary.select(key, "_bucket", F.last(F.col("_last.v"), ignorenulls=True).over(earlier).alias("_before"))
    joined = tagged.join(edges, [key, "_bucket"], "inner")
    running = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carried = F.coalesce(F.last("_v", ignorenulls=True).over(running), F.col("_before"))
    return joined.withColumn(out, carried).drop("_bucket", "_v", "_before")


def first_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """All rows of ``df`` that have one of its ``n`` smallest values of ``key``; a null is the smallest."""
    smallest = df.select(F.col(key).alias("_first")).distinct().orderBy("_first").limit(n)
    return df.join(F.broadcast(smallest), F.col(key).eqNullSafe(F.col("_first")), "left_semi")
