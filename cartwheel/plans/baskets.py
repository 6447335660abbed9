"""Jobs over delivered basket lines (``basket_lines``).

Every job takes ``(spark, data_dir)`` and reads ``<data_dir>/basket_lines.parquet``
with its explicit schema; only ``item_recommendations`` reads ``online_baskets``. A basket is one ``line_id`` (copies count once);
items are the non-empty CSV fields of the line, kept exactly as typed; empty
and badly quoted lines hold no basket. Jobs that write take an optional
output folder and default to a new folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.csv_fields import csv_line
from cartwheel.functions.text import normal_name
from cartwheel.operators import baskets as bk
from cartwheel.operators import itemsets as its
from cartwheel.operators import sketches as sk
from cartwheel.operators.sequence import first_keys
from cartwheel.session import materialize, scratch_path, table_path
from cartwheel.sinks.files import write_lines, write_text
from cartwheel.sinks.tables import merge_latest, read_keyed
from cartwheel.sources.csv import read_csv_inferred, read_csv_lines, read_ragged_csv
from cartwheel.sources.tables import read_basket_lines, read_online_baskets

REPORT_FIELDS = 4


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_basket_lines(spark, table_path(data_dir, "basket_lines"))


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.parse_baskets(bk.dealt_lines(_lines(spark, data_dir)))


def _occurrences(spark: SparkSession, data_dir: str, max_fields: int | None = None, keep=None) -> DataFrame:
    return bk.item_occurrences(_baskets(spark, data_dir), max_fields=max_fields, keep=keep)


def _occurrences_with_copies(spark: SparkSession, data_dir: str, max_fields: int | None = None, keep=None) -> DataFrame:
    """Occurrences without removing copies: for questions copies cannot change."""
    return bk.item_occurrences(bk.parse_baskets(_lines(spark, data_dir), dedupe=False), max_fields, keep)


# --- parsing, quarantine, loading -------------------------------------------


def basket_line_quarantine(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write distinct badly quoted lines, with their file and line number, to a quarantine folder."""
    quarantine_dir = quarantine_dir or scratch_path(spark, "basket-quarantine")
    broken = bk.broken_lines(_lines(spark, data_dir)).select("line_id", "source_file", "line_no", "line")
    broken.write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir)


def basket_parse(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every basket as an array of items with its store and trading day.

    Broken lines are routed to ``quarantine_dir``.
    """
    basket_line_quarantine(spark, data_dir, quarantine_dir)
    return _baskets(spark, data_dir).select(
        "line_id", "store_id", "business_date", "items", F.col("n_items").cast("int").alias("n_items")
    )


def load_baskets(spark: SparkSession, lines: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Merge a batch of delivered lines into the baskets table, idempotently.

    The table is partitioned by ``business_date`` and keyed by ``line_id``: a
    re-delivered line replaces its earlier copy, never adds, and re-running a
    batch changes nothing. Broken lines merge the same way into the
    quarantine table.
    """
    parsed = bk.parse_baskets(lines, dedupe=False).select(
        "line_id", "store_id", "business_date", "received_at", "items", F.col("n_items").cast("int").alias("n_items")
    )
    merge_latest(spark, table_dir, parsed, key=["line_id"], version=["received_at"], partition_by="business_date")
    broken = bk.with_fields(lines).where(~F.col("well_quoted")).select(
        "line_id", "store_id", "business_date", "source_file", "line_no", "line", "received_at"
    )
    merge_latest(spark, quarantine_dir, broken, key=["line_id"], version=["received_at"], partition_by="business_date")


BASKETS_TABLE = "line_id long, store_id long, business_date date, received_at timestamp, items array<string>, n_items int"


def read_baskets_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_keyed(spark, table_dir, BASKETS_TABLE, "line_id")


def baskets_table_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load all delivered lines into a baskets table (and a quarantine table); return the table."""
    output_dir = output_dir or scratch_path(spark, "baskets-table")
    load_baskets(spark, _lines(spark, data_dir), f"{output_dir}/baskets", f"{output_dir}/quarantine")
    return read_baskets_table(spark, f"{output_dir}/baskets")


def basket_load_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` baskets with the smallest ``line_id``: items and the line's field count.

    The ids are found first, from the id column and the validity of its line;
    only their rows are then fetched, so no full row is sorted.
    """
    valid = bk.parse_baskets(_lines(spark, data_dir), dedupe=False)
    return bk.unique_lines(first_keys(valid, "line_id", n)).select("line_id", "items", F.col("n_fields").cast("int").alias("n_fields"))


def basket_csv_inferred_scan(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read delivered basket CSV files as the classic loader does: no header, inferred types."""
    return read_csv_inferred(spark, csv_dir)


def basket_csv_roundtrip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export baskets as ragged CSV, one folder per trading day, and read them back.

    Each line is the basket's id followed by its items, quoting only fields
    that hold a comma or a quote. Returns the baskets read back from the files.
    """
    output_dir = output_dir or scratch_path(spark, "baskets-csv")
    baskets = _baskets(spark, data_dir)
    record = F.concat(F.array(F.col("line_id").cast("string")), F.col("items"))
    lines = baskets.select("business_date", csv_line(record).alias("value"))
    balanced = lines.hint("rebalance", "business_date")
    balanced.write.mode("overwrite").option("lineSep", "\n").partitionBy("business_date").text(output_dir)
    return read_exported_baskets(spark, output_dir)


def read_exported_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Baskets written by :func:`basket_csv_roundtrip`: ``(line_id, business_date, items)``."""
    back = read_ragged_csv(spark, path)
    if "business_date" not in back.columns:  # an export of no baskets has no day folders
        back = back.withColumn("business_date", F.lit(None))
    return back.select(
        F.col("items")[0].cast("long").alias("line_id"),
        F.col("business_date").cast("date").alias("business_date"),
        F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))).alias("items"),
    )


# --- products ---------------------------------------------------------------


def basket_items_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item occurrence with its 1-based field position."""
    return _occurrences(spark, data_dir).select("line_id", "pos", "item")


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct item text over all fields (copies cannot change it, so none are removed)."""
    return bk.distinct_items(_occurrences_with_copies(spark, data_dir))


def distinct_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct item texts over all fields."""
    return bk.distinct_item_count(_occurrences_with_copies(spark, data_dir))


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: occurrences (every field) and baskets holding it."""
    return bk.item_frequencies(_baskets(spark, data_dir))


def top_items(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` items with the most occurrences, ties by item text."""
    freq = bk.item_frequencies(_baskets(spark, data_dir)).select("item", F.col("occurrences").alias("frequency"))
    return bk.top_k(freq, k, "frequency").select("rank", "item", "frequency")


def top_items_by_basket(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` items held by the most baskets, ties by item text."""
    freq = bk.item_frequencies(_baskets(spark, data_dir)).select("item", "baskets")
    return bk.top_k(freq, k, "baskets").select("rank", "item", "baskets")


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets per number of items (0 for lines of only commas)."""
    return bk.basket_size_histogram(_baskets(spark, data_dir))


def top_items_per_store(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each store's ``k`` items with the most occurrences, ties by item text."""
    occ = _occurrences(spark, data_dir, keep=["line_id", "store_id"])
    counts = occ.groupBy("store_id", "item").agg(F.count(F.lit(1)).alias("occurrences"))
    return bk.top_k_per_group(counts, "store_id", k, "occurrences").select("store_id", "rank", "item", "occurrences")


def store_daily_basket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and trading day: baskets, item fields and distinct items."""
    return bk.store_daily_counts(_baskets(spark, data_dir))


def item_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items spelled several ways that differ only in case, outer white space or composition.

    The Unicode key is computed once per distinct item (a pandas UDF), not per
    occurrence; the grouping by key is a window over distinct items.
    """
    freq = bk.item_frequencies(_baskets(spark, data_dir)).select("item", "occurrences")
    keyed = freq.withColumn("normal_name", normal_name("item"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normal_name"))
    return keyed.withColumn("_n", spellings).where(F.col("_n") > 1).select("item", "normal_name", "occurrences")


def item_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and where each item first arrived: earliest ``received_at``, its line and store."""
    occ = _occurrences_with_copies(spark, data_dir, keep=["line_id", "store_id", "received_at"])
    return bk.item_first_seen(occ)


def late_basket_files(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Delivered files that arrived ``min_days`` or more after the trading day they cover."""
    return bk.late_files(_lines(spark, data_dir), min_days).select(
        "source_file", "store_id", "business_date", "lines", "first_received_at", "late_days"
    )


def store_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days for which a store delivered no basket file, as runs of days.

    Any delivered row counts, however late it came and whatever its line holds.
    """
    return bk.delivery_gaps(_lines(spark, data_dir))


def item_monthly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's share of a month's baskets, from its first month on, next to the month before."""
    return bk.item_monthly_shares(_baskets(spark, data_dir))


# --- co-occurrence ----------------------------------------------------------


def item_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of different items found together, the baskets holding both."""
    return its.pair_counts(its.item_sets(_baskets(spark, data_dir)))


def item_similarity(spark: SparkSession, data_dir: str, min_both: int = 20) -> DataFrame:
    """Jaccard similarity of item pairs sharing at least ``min_both`` baskets."""
    return its.similarity(its.item_sets(_baskets(spark, data_dir)), min_both)


def item_pair_lift(spark: SparkSession, data_dir: str, min_both: int = 20) -> DataFrame:
    """Lift of item pairs sharing at least ``min_both`` baskets, for ranking cross-sell pairs."""
    return its.pair_lift(materialize(its.item_sets(_baskets(spark, data_dir))), min_both)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Item sets found together in at least ``min_support`` of all baskets."""
    sets = materialize(its.item_sets(_baskets(spark, data_dir)))
    return its.frequent_itemsets(sets, min_support)


def association_rules(
    spark: SparkSession, data_dir: str, min_support: float = 0.01, min_confidence: float = 0.3
) -> DataFrame:
    """Rules 'baskets with these items also hold that one' over the frequent item sets."""
    sets = materialize(its.item_sets(_baskets(spark, data_dir)))
    return its.association_rules(sets, min_support, min_confidence)


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five ranked products for every test basket of the online shop, from its visible items.

    Baskets whose id is a multiple of 5 are test baskets if they hold two
    different items; their last item is hidden. All others are learned from.
    Reads ``online_baskets``. Returns ``basket_id, rank, item``.
    """
    rows = read_online_baskets(spark, table_path(data_dir, "online_baskets")).select("basket_id", "items").dropDuplicates(["basket_id"])
    baskets = materialize(rows.select("basket_id", F.filter("items", lambda i: i != "").alias("items")))
    test = F.col("basket_id") % 5 == 0
    sets = baskets.where(~test).select(F.array_sort(F.array_distinct("items")).alias("items"))
    visible = F.array_remove(F.array_distinct("items"), F.try_element_at("items", F.lit(-1)))
    return its.recommend(sets, baskets.where(test).select("basket_id", visible.alias("items")).where(F.size("items") > 0))


# --- sketches ---------------------------------------------------------------


def approx_distinct_items(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct items."""
    occ = _occurrences_with_copies(spark, data_dir)
    return occ.agg(sk.approx_distinct(F.col("item"), rsd).cast("long").alias("estimate"))


def approx_item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's occurrences estimated from a fixed-size count-min sketch."""
    return sk.count_min_estimates(_occurrences(spark, data_dir), "item")


def approx_top_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent items and their counts from a frequent-items sketch."""
    return sk.approx_top(_occurrences(spark, data_dir), "item", k)


# --- reports from delivered files ---------------------------------------------


def product_reports(spark: SparkSession, csv_dir: str, output_dir: str | None = None, k: int = 5) -> DataFrame:
    """Product list, product count and the ``k`` most frequent products of headerless CSV files.

    Every text line of ``csv_dir`` is a basket, and every non-empty field an
    item; broken lines hold none. Writes ``products`` (an item per line),
    ``count`` (``Count: N``) and ``top`` (``('item', N)`` lines) to
    ``output_dir``, replacing earlier ones. Returns ``(item, frequency)``. The
    files are read once for all three.
    """
    output_dir = output_dir or scratch_path(spark, "product-reports")
    baskets = bk.parse_baskets(read_csv_lines(spark, csv_dir), dedupe=False)
    counted = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("frequency"))
    counted = materialize(counted)
    write_text(counted.select("item"), f"{output_dir}/products")
    write_lines(counted.agg(F.count(F.lit(1)).alias("n")), f"{output_dir}/count", "Count: %d", ["n"], single_file=True)
    order = [F.col("frequency").desc(), F.col("item").asc()]
    write_lines(bk.top_k(counted, k, "frequency", rank_col=None), f"{output_dir}/top", "('%s', %d)", ["item", "frequency"], single_file=True, order=order)
    return counted


# --- reports over the first four fields -------------------------------------


def _report_items(spark: SparkSession, input_dir: str, from_csv: bool, dedupe: bool = False) -> DataFrame:
    """``item`` of every non-empty field among a basket's first four.

    ``input_dir`` holds the basket table, or with ``from_csv`` headerless CSV
    files, in which every line is a basket of its own.
    """
    if from_csv:
        baskets = bk.parse_baskets(read_csv_lines(spark, input_dir), dedupe=False)
    else:
        baskets = bk.parse_baskets(_lines(spark, input_dir), dedupe=dedupe)
    return bk.item_occurrences(baskets, max_fields=REPORT_FIELDS, keep=[])


def product_list_report(spark: SparkSession, data_dir: str, output_dir: str | None = None, from_csv: bool = False) -> DataFrame:
    """Write each product of the first four fields once, one UTF-8 line each; return them."""
    output_dir = output_dir or scratch_path(spark, "product-list")
    items = bk.distinct_items(_report_items(spark, data_dir, from_csv))
    items.select(F.col("item").alias("value")).write.mode("overwrite").option("lineSep", "\n").text(output_dir)
    return spark.read.option("lineSep", "\n").text(output_dir).select(F.col("value").alias("item"))


def product_count_report(spark: SparkSession, data_dir: str, output_dir: str | None = None, from_csv: bool = False) -> DataFrame:
    """Write ``Count: N`` for the distinct products of the first four fields; return N."""
    output_dir = output_dir or scratch_path(spark, "product-count")
    count = bk.distinct_item_count(_report_items(spark, data_dir, from_csv))
    write_lines(count, output_dir, "Count: %d", ["item_count"], single_file=True)
    back = spark.read.text(output_dir)
    return back.select(F.regexp_extract("value", r"^Count: (\d+)$", 1).cast("long").alias("item_count"))


def top_products_report(spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5, from_csv: bool = False) -> DataFrame:
    """Write the ``k`` most frequent products of the first four fields as ``('item', N)`` lines."""
    output_dir = output_dir or scratch_path(spark, "top-products")
    freq = _report_items(spark, data_dir, from_csv, dedupe=True).groupBy("item").agg(F.count(F.lit(1)).alias("frequency"))
    top = bk.top_k(freq, k, "frequency", rank_col=None)
    write_lines(
        top,
        output_dir,
        "('%s', %d)",
        ["item", "frequency"],
        single_file=True,
        order=[F.col("frequency").desc(), F.col("item").asc()],
    )
    return read_top_products(spark, output_dir)


def read_top_products(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``('item', N)`` lines back into ``(item, frequency)``."""
    back = spark.read.option("lineSep", "\n").text(path)
    pattern = r"^\('(.*)', (\d+)\)$"
    return back.select(
        F.regexp_extract("value", pattern, 1).alias("item"),
        F.regexp_extract("value", pattern, 2).cast("long").alias("frequency"),
    )
