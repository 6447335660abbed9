"""Basket lines -> parsed baskets -> product lists, counts and rankings.

A basket is one ``line_id`` of the basket lines; re-delivered copies of a line
are identical rows, so they count once. A line is one CSV record; its items are
the non-empty fields after unquoting, kept exactly as typed. Empty lines and
badly quoted lines hold no basket (see :func:`broken_lines`).

Scale notes:

* :func:`unique_lines` is the one full shuffle (hash on ``line_id``, which
  carries no skew). Everything that needs exact counts starts from it, and
  later per-basket grouping reuses that partitioning without another shuffle.
* Questions that copies cannot change (distinct products, first sightings,
  broken lines) skip the de-duplication or run it after a selective filter.
* Per-product aggregates always run partial aggregation before their shuffle,
  so a product found in a third of all baskets costs one row per task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.csv_fields import csv_fields, field_values, is_well_quoted, non_empty
from cartwheel.functions.dates import month_start, utc_date
from cartwheel.session import materialize

LINE_KEY = "line_id"


def dealt_lines(lines: DataFrame, tasks_per_split: int = 4) -> DataFrame:
    """A table's ``lines`` dealt by ``line_id`` over more tasks, the more splits it is read in.

    Removing copies sorts the lines of a task. With a fixed number of shuffle
    partitions that takes the more memory, the larger the table. A table that the
    session's shuffle partitions are enough for stays as it is.
    """
    tasks = tasks_per_split * lines.rdd.getNumPartitions()
    enough = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines if tasks <= enough else lines.repartition(tasks, LINE_KEY)


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; re-delivered copies are identical, so any copy serves."""
    return lines.dropDuplicates([LINE_KEY])


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``values`` (all unquoted fields, empty ones kept) and ``well_quoted``."""
    parsed = lines.withColumn("_fields", csv_fields("line"))
    return parsed.withColumn("well_quoted", is_well_quoted("line", "_fields")).withColumn(
        "values", field_values("_fields")
    ).drop("_fields")


def parse_baskets(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Baskets from raw lines.

    Columns: every input column except ``line``, plus ``values`` (all fields,
    unquoted, empty ones kept), ``items`` (the non-empty ones, in field order,
    repeats kept), ``n_items`` and ``n_fields``. Empty and badly quoted lines
    are left out; a line of only commas is a basket with no items.
    """
    source = unique_lines(lines) if dedupe else lines
    parsed = with_fields(source).where((F.col("line") != "") & F.col("well_quoted"))
    keep = [c for c in source.columns if c != "line"]
    return parsed.select(
        *keep,
        "values",
        non_empty("values").alias("items"),
        F.size(non_empty("values")).alias("n_items"),
        F.size("values").alias("n_fields"),
    )


def broken_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines whose quoting is broken; empty lines are not broken.

    The filter runs before the de-duplication, so only the rare broken lines
    are shuffled.
    """
    parsed = lines.withColumn("_fields", csv_fields("line"))
    broken = parsed.where(~is_well_quoted("line", "_fields")).drop("_fields")
    return unique_lines(broken)


def item_occurrences(baskets: DataFrame, max_fields: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """One row per non-empty field: ``keep`` columns, ``pos`` (1-based, empty fields counted) and ``item``.

    With ``max_fields`` only the first that many fields count, empty ones
    included in the count.
    """
    values = F.col("values") if max_fields is None else F.slice("values", 1, max_fields)
    keep = [LINE_KEY] if keep is None else keep
    exploded = baskets.select(*keep, F.posexplode(values).alias("pos", "item"))
    return exploded.where(F.col("item") != "").withColumn("pos", (F.col("pos") + 1).cast("int"))


def distinct_items(occurrences: DataFrame) -> DataFrame:
    """Each item text once."""
    return occurrences.select("item").distinct()


def distinct_item_count(occurrences: DataFrame) -> DataFrame:
    """One row: ``item_count``, the number of distinct item texts (0 when none)."""
    return occurrences.agg(F.count_distinct("item").alias("item_count"))


def item_frequencies(baskets: DataFrame) -> DataFrame:
    """``(item, occurrences, baskets)``: every field holding the item, and baskets holding it.

    Sorting a basket's own items tells which occurrence is its first in the
    basket. So both counts come from one aggregate per item, and no task holds
    the items of all its baskets at once.
    """
    marked = F.transform("items", lambda x, i: F.struct(x.alias("item"), ((i == 0) | (x != F.get("items", i - 1))).alias("first")))
    return baskets.select(F.array_sort("items").alias("items")).select(F.inline(marked)).groupBy("item").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("baskets")
    )


def top_k(df: DataFrame, k: int, measure: str, key: str = "item", rank_col: str | None = "rank") -> DataFrame:
    """The ``k`` rows with the highest ``measure``, ties by ``key`` ascending.

    Planned as a take-ordered (a bounded heap per task), never a full sort.
    """
    ordered = df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)
    if rank_col is None:
        return ordered
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return ordered.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: str, k: int, measure: str, key: str = "item") -> DataFrame:
    """Top ``k`` rows per ``group`` by ``measure`` desc, ``key`` asc, with ``rank``.

    Spark inserts a group limit before the shuffle, so a hot group sends at
    most ``k`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def basket_size_histogram(baskets: DataFrame) -> DataFrame:
    """``(n_items, baskets)`` for every basket size that occurs."""
    return baskets.groupBy(F.col("n_items").cast("int").alias("n_items")).agg(
        F.count(F.lit(1)).alias("baskets")
    )


def store_daily_counts(baskets: DataFrame) -> DataFrame:
    """Per store and trading day: baskets, item fields and distinct item texts."""
    keys = ["store_id", "business_date"]
    per_day = baskets.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("n_items").cast("long").alias("items")
    )
    occ = baskets.select(*keys, F.explode("items").alias("item"))
    distinct = occ.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_items"))
    return (
        per_day.join(distinct, keys, "left")
        .select(*keys, "baskets", "items", F.coalesce("distinct_items", F.lit(0)).cast("long").alias("distinct_items"))
    )


def item_first_seen(occurrences: DataFrame) -> DataFrame:
    """Earliest ``received_at`` per item, with that basket's line and store (smallest line on ties).

    Spark keeps numbers in a hash table with one row per item, but sorts all
    occurrences to find the least struct. So time and line make up one number;
    a missing time or line comes first.
    """
    time = F.coalesce(F.unix_micros("received_at").cast("decimal(18,0)"), F.lit(Decimal(1 - 10**18)))
    line = F.coalesce(F.col(LINE_KEY).cast("decimal(19,0)"), F.lit(Decimal(1 - 10**19)))
    order = time * F.lit(Decimal(2 * 10**19)) + line
    first = {"first_received_at": "received_at", LINE_KEY: LINE_KEY, "store_id": "store_id"}
    return occurrences.groupBy("item").agg(*(F.min_by(column, order).alias(name) for name, column in first.items()))


def late_files(lines: DataFrame, min_days: int = 3) -> DataFrame:
    """Delivered files whose first line arrived ``min_days`` or more after their trading day.

    ``lines`` counts distinct line ids, so copies need no de-duplication pass.
    Grouping by line first and then by file counts them without the row
    doubling Spark uses to mix a distinct count with other aggregates.
    """
    keys = ["source_file", "store_id", "business_date"]
    per_line = lines.groupBy(*keys, LINE_KEY).agg(F.min("received_at").alias("received_at"))
    files = per_line.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("first_received_at")
    )
    late = files.withColumn(
        "late_days",
        F.datediff(utc_date("first_received_at"), F.col("business_date")).cast("int"),
    )
    return late.where(F.col("late_days") >= min_days)


def delivery_gaps(lines: DataFrame) -> DataFrame:
    """Runs of days without a delivery, per store: ``(store_id, missing_from, missing_to, days)``.

    A store is expected to deliver every day from its first one to the latest
    ``business_date`` of all stores. Each delivered day is compared with the
    store's next one, so missing days are never listed one by one.
    """
    delivered = lines.select("store_id", "business_date").distinct()
    end = F.date_add(lines.agg(F.max("business_date").alias("last")).scalar(), 1)
    following = F.lead("business_date").over(Window.partitionBy("store_id").orderBy("business_date"))
    runs = delivered.select(
        "store_id",
        F.date_add("business_date", 1).alias("missing_from"),
        F.date_sub(F.coalesce(following, end), 1).alias("missing_to"),
    )
    days = F.datediff("missing_to", "missing_from") + 1
    return runs.withColumn("days", days.cast("int")).where("days > 0")


def item_monthly_shares(baskets: DataFrame) -> DataFrame:
    """Per item and month from its first one on: ``(item, month, baskets, share, previous_share)``.

    A month's baskets are counted in the same pass, as those of a null item.
    Months without the item are filled in from each of its rows to the next, so
    items and months are never crossed. Months without any basket don't exist.
    """
    rows = baskets.select(month_start("business_date").alias("month"), F.explode(F.array_append(F.array_distinct("items"), F.lit(None))).alias("item"))
    counts = materialize(rows.groupBy("item", "month").agg(F.count(F.lit(1)).alias("baskets")))
    number = F.row_number().over(Window.orderBy("month"))  # one row per calendar month
    months = counts.where("item is null").select("month", F.col("baskets").alias("month_baskets"), number.alias("number"))
    end = months.agg(F.max("number").alias("last")).scalar() + 1

    held = counts.where("item is not null").join(months.select("month", "number"), "month")
    following = F.coalesce(F.lead("number").over(Window.partitionBy("item").orderBy("number")), end)
    until = held.select("item", "baskets", F.col("number").alias("held"), (following - 1).alias("until"))
    filled = until.withColumn("number", F.explode(F.sequence("held", "until")))
    counted = filled.join(months, "number").withColumn("baskets", F.when(F.col("held") == F.col("number"), F.col("baskets")).otherwise(0))
    shares = counted.withColumn("share", F.col("baskets") / F.col("month_baskets"))
    previous = F.lag("share").over(Window.partitionBy("item").orderBy("number"))
    return shares.select("item", "month", "baskets", "share", previous.alias("previous_share"))
