"""Streaming jobs over arriving basket lines.

Each job reads ``basket_lines`` Parquet files from a folder as a stream (oldest
file first), runs until everything available is processed, and returns the
result table. Call again later to resume from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.dates import utc_hour
from cartwheel.operators import baskets as bk
from cartwheel.plans.baskets import load_baskets, read_baskets_table
from cartwheel.session import scratch_path
from cartwheel.sinks.tables import hash_bucket, merge_latest, read_keyed, replace_groups
from cartwheel.sources.tables import BASKET_LINES_SCHEMA
from cartwheel.streaming.runner import read_stream, run_to_end

ITEM_BUCKETS = 16


def basket_lines_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """``basket_lines`` files of ``folder`` as a stream."""
    return read_stream(spark, folder, BASKET_LINES_SCHEMA, "basket_lines", files_per_trigger)


def item_counts_per_basket(baskets: DataFrame) -> DataFrame:
    """``(item, n)``: each distinct item of a basket with its occurrences in it (stateless)."""
    counted = F.transform(
        F.array_distinct("items"),
        lambda x: F.struct(x.alias("item"), F.size(F.filter("items", lambda y: y == x)).alias("n")),
    )
    return baskets.select(F.inline(counted))


def streaming_item_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Running per-item occurrences and baskets; a re-delivered line never counts twice.

    Copies are dropped against streaming state holding every line id seen (no
    watermark, since lines of any lateness count); counts are a stateful
    aggregation whose updated rows replace the sink's rows by item.
    """
    output_dir = output_dir or scratch_path(spark, "stream-item-frequencies")
    table = f"{output_dir}/table"
    lines = basket_lines_stream(spark, data_dir, files_per_trigger).dropDuplicates(["line_id"])
    per_basket = item_counts_per_basket(bk.parse_baskets(lines, dedupe=False))
    counts = per_basket.groupBy("item").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("baskets")
    )

    def process(batch: DataFrame, epoch: int) -> None:
        rows = batch.withColumns({"_epoch": F.lit(epoch), "bucket": hash_bucket("item", ITEM_BUCKETS)})
        merge_latest(spark, table, rows, key=["item"], version=["_epoch"], partition_by="bucket")

    run_to_end(counts, process, f"{output_dir}/checkpoint", "update")
    return read_keyed(spark, table, "item string, occurrences long, baskets long", "item")


def streaming_new_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Each item the first time it appears: earliest arrival, with that basket's line and store.

    Items new to the table in a batch are appended to ``<output_dir>/emitted``
    once; the table keeps, per item, the earliest (``received_at``, ``line_id``)
    even if an earlier copy arrives in a later batch.
    """
    output_dir = output_dir or scratch_path(spark, "stream-new-items")
    table, emitted = f"{output_dir}/table", f"{output_dir}/emitted"
    schema = "item string, first_received_at timestamp, line_id long, store_id long"
    lines = basket_lines_stream(spark, data_dir, files_per_trigger)
    occ = bk.item_occurrences(
        bk.parse_baskets(lines, dedupe=False), keep=["line_id", "store_id", "received_at"]
    )
    firsts = bk.item_first_seen(occ)

    def process(batch: DataFrame, epoch: int) -> None:
        rows = batch.withColumns(
            {
                "_neg_time": -F.unix_micros("first_received_at"),
                "_neg_line": -F.col("line_id"),
                "bucket": hash_bucket("item", ITEM_BUCKETS),
            }
        )
        # Emitted before the merge: a replay after a stop between the two finds the items still new.
        new = rows.join(read_keyed(spark, table, "item string", "item"), "item", "left_anti")
        new.select("item", "first_received_at", "line_id", "store_id").withColumn("_epoch", F.lit(epoch)).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("_epoch").parquet(emitted)
        merge_latest(spark, table, rows, key=["item"], version=["_neg_time", "_neg_line"], partition_by="bucket")

    run_to_end(firsts, process, f"{output_dir}/checkpoint", "update")
    return read_keyed(spark, table, schema, "item")


def streaming_store_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Per store and trading day: baskets, items and distinct items, kept current as lines arrive.

    Each batch is merged into a baskets table (partitioned by trading day,
    keyed by line id), then only the (store, day) groups the batch touched are
    recounted from that table, so a file arriving weeks late updates the day
    it covers, and a replayed batch changes nothing.
    """
    output_dir = output_dir or scratch_path(spark, "stream-store-daily")
    baskets_dir, quarantine_dir, table = f"{output_dir}/baskets", f"{output_dir}/quarantine", f"{output_dir}/table"
    lines = basket_lines_stream(spark, data_dir, files_per_trigger)

    def process(batch: DataFrame, epoch: int) -> None:
        load_baskets(spark, batch, baskets_dir, quarantine_dir)
        affected = batch.select("store_id", "business_date").distinct()
        days = affected.select("business_date").distinct()
        baskets = (
            read_baskets_table(spark, baskets_dir)
            .join(F.broadcast(days), "business_date", "left_semi")
            .join(affected, ["store_id", "business_date"], "left_semi")
        )
        # The counts table is small (stores x days), so it is partitioned by month.
        fresh = bk.store_daily_counts(baskets).withColumn("month", F.trunc("business_date", "month"))
        touched = affected.withColumn("month", F.trunc("business_date", "month"))
        replace_groups(spark, table, fresh, touched, ["store_id", "business_date"], "month")

    run_to_end(lines, process, f"{output_dir}/checkpoint")
    return read_keyed(spark, table, "store_id long, business_date date, baskets long, items long, distinct_items long", "store_id")


def streaming_arrivals_per_hour(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_trigger: int = 1,
    allowed_delay: str = "1 hour",
) -> DataFrame:
    """Lines and files arriving per store in hourly windows of arrival time.

    A watermark on ``received_at`` closes windows once the stream has passed
    them (state for closed windows is dropped); copies of a line share their
    arrival time, so de-duplicating on (line id, arrival) within the
    watermark counts each line once. Lines that arrive later than
    ``allowed_delay`` behind the newest are not counted.
    """
    output_dir = output_dir or scratch_path(spark, "stream-arrivals")
    table = f"{output_dir}/table"
    lines = basket_lines_stream(spark, data_dir, files_per_trigger).withWatermark("received_at", allowed_delay)
    unique = lines.dropDuplicates(["line_id", "received_at"])
    hourly = unique.groupBy("store_id", F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.size(F.collect_set("source_file")).cast("long").alias("files")
    )
    windows = hourly.select("store_id", F.col("w.start").alias("window_start"), "lines", "files")

    def process(batch: DataFrame, epoch: int) -> None:
        rows = batch.withColumns({"_epoch": F.lit(epoch), "bucket": hash_bucket("store_id", ITEM_BUCKETS)})
        merge_latest(spark, table, rows, key=["store_id", "window_start"], version=["_epoch"], partition_by="bucket")

    run_to_end(windows, process, f"{output_dir}/checkpoint", "update")
    return read_keyed(spark, table, "store_id long, window_start timestamp, lines long, files long", "store_id")


def hour_of_arrival(lines: DataFrame) -> DataFrame:
    """Batch form of the hourly arrival counts, for checking the stream."""
    unique = bk.unique_lines(lines)
    return unique.groupBy("store_id", utc_hour("received_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("source_file").alias("files")
    )
