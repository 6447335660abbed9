"""Streams cut by gaps in time: stores that fall silent, and shoppers' occasions.

Both streams arrive in time order. A job keeps one small row per store or
shopper between batches. Batch ``n`` reads what batch ``n - 1`` left and writes
its own version beside it, so a batch that runs again after a stop starts from
the same state and replaces what it wrote before.

Rows closer together than the gap can't be cut apart. So each batch is first
reduced to one row per key and stretch of time as long as the gap, which keeps a
key with most of the rows small before its rows are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.session import scratch_path
from cartwheel.sinks.tables import table_exists
from cartwheel.sources.tables import ONLINE_BASKETS_SCHEMA
from cartwheel.streaming.baskets import basket_lines_stream
from cartwheel.streaming.runner import read_stream, run_to_end

HOUR = 3_600_000_000


def read_state(spark: SparkSession, path: str, schema: str, epoch: int) -> DataFrame:
    """Rows that batch ``epoch`` left; none before the first batch."""
    slot = f"{path}/{epoch % 2}"
    if epoch < 0 or not table_exists(spark, slot):
        return spark.createDataFrame([], schema)
    names = spark.createDataFrame([], schema).columns
    return spark.read.parquet(slot).where((F.col("epoch") == epoch) & F.col(names[0]).isNotNull()).select(*names)


def write_state(rows: DataFrame, path: str, epoch: int) -> None:
    """Keep ``rows`` for the next batch. The version before stays until the batch after; a row of nulls names an empty one."""
    marker = rows.sparkSession.range(1).select(F.lit(epoch).alias("epoch"))
    rows.withColumn("epoch", F.lit(epoch)).unionByName(marker, allowMissingColumns=True).write.mode("overwrite").parquet(f"{path}/{epoch % 2}")


def latest_epoch(spark: SparkSession, path: str) -> int:
    """Number of the last batch that kept a state, -1 for none."""
    slots = [spark.read.parquet(f"{path}/{k}").select("epoch") for k in (0, 1) if table_exists(spark, f"{path}/{k}")]
    return max((slot.agg(F.max("epoch")).first()[0] for slot in slots), default=-1)


def write_batch(rows: DataFrame, path: str, epoch: int) -> None:
    """Add the rows of a batch to a table, in place of those that an earlier run of it wrote."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={epoch}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*empty.columns) if table_exists(spark, path) else empty


def _stretch(time: Column | str, hours: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(hours * HOUR))


def _since(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


ALERTS = "store_id long, last_received_at timestamp, alert_at timestamp"
LAST_SEEN = "store_id long, received_at timestamp, alerted boolean"


def silences(seen: DataFrame, hours: int) -> DataFrame:
    """Each store's arrivals per stretch of ``hours``, the last ones of silences with ``silent``.

    ``seen`` has ``store_id, received_at, alerted``. A silence lasts more than
    ``hours``, until the store's next row or the latest row of any store.
    """
    spans = seen.groupBy("store_id", _stretch("received_at", hours).alias("stretch")).agg(
        F.min("received_at").alias("first"), F.max(F.struct("received_at", "alerted")).alias("last")
    )
    following = F.lead("first").over(Window.partitionBy("store_id").orderBy("stretch"))
    clock = seen.agg(F.max("received_at").alias("clock")).scalar()
    spans = spans.select("store_id", F.inline(F.array("last")), following.alias("following"), clock.alias("clock"))
    return spans.withColumn("silent", _since(F.coalesce("following", "clock"), F.col("received_at")) > hours * HOUR)


def streaming_delivery_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_trigger: int = 1, hours: int = 72
) -> DataFrame:
    """One alert per silence of a store: no basket line for more than ``hours``.

    Time is that of the latest line of any store, so an alert needs no further
    line of the silent store, and is not raised again while the silence lasts.
    """
    output_dir = output_dir or scratch_path(spark, "stream-delivery-alerts")
    state, alerts = f"{output_dir}/state", f"{output_dir}/alerts"
    lines = basket_lines_stream(spark, data_dir, files_per_trigger).select("store_id", "received_at")

    def process(batch: DataFrame, epoch: int) -> None:
        seen = batch.withColumn("alerted", F.lit(False)).unionByName(read_state(spark, state, LAST_SEEN, epoch - 1))
        spans = silences(seen, hours)
        raised = spans.where(F.col("silent") & ~F.col("alerted"))
        alert_at = F.timestamp_micros(F.unix_micros("received_at") + F.lit(hours * HOUR))
        write_batch(raised.select("store_id", F.col("received_at").alias("last_received_at"), alert_at.alias("alert_at")), alerts, epoch)
        last = spans.where("following is null").select("store_id", "received_at", (F.col("alerted") | F.col("silent")).alias("alerted"))
        write_state(last, state, epoch)

    run_to_end(lines, process, f"{output_dir}/checkpoint")
    return read_batches(spark, alerts, ALERTS)


OCCASIONS = "shopper_id long, started_at timestamp, last_ordered_at timestamp, baskets long, items long"
OPEN = OCCASIONS + ", last_ids array<long>"


def occasions(parts: DataFrame, hours: int) -> DataFrame:
    """Parts of occasions (columns of ``OPEN``) joined where less than ``hours`` lie between them."""
    order = Window.partitionBy("shopper_id").orderBy("started_at", "last_ordered_at")
    apart = F.coalesce(_since(F.col("started_at"), F.lag("last_ordered_at").over(order)) >= hours * HOUR, F.lit(True))
    numbered = parts.withColumn("apart", apart.cast("int")).withColumn("number", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    numbered = numbered.withColumn("end", F.max("last_ordered_at").over(Window.partitionBy("shopper_id", "number")))
    joined = numbered.groupBy("shopper_id", "number").agg(
        F.min("started_at").alias("started_at"),
        F.max("last_ordered_at").alias("last_ordered_at"),
        F.sum("baskets").alias("baskets"),
        F.sum("items").alias("items"),
        F.flatten(F.collect_list(F.when(F.col("last_ordered_at") == F.col("end"), F.col("last_ids")))).alias("last_ids"),
    )
    return joined.drop("number")


def streaming_shopping_occasions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_trigger: int = 1, hours: int = 24
) -> DataFrame:
    """Each shopper's baskets grouped into occasions: runs with less than ``hours`` between one and the next.

    An occasion stays open until the latest basket of any shopper is ``hours``
    later. Returns closed and open ones. Copies of a basket arrive beside it, so
    only the ids of an open occasion's latest baskets are kept to know them by.
    """
    output_dir = output_dir or scratch_path(spark, "stream-occasions")
    state, closed = f"{output_dir}/state", f"{output_dir}/closed"
    baskets = read_stream(spark, data_dir, ONLINE_BASKETS_SCHEMA, "online_baskets", files_per_trigger)
    n_items = F.coalesce(F.size(F.filter("items", lambda item: item != "")), F.lit(0))
    baskets = baskets.select("basket_id", "shopper_id", "ordered_at", F.greatest(n_items, F.lit(0)).alias("n_items"))

    def process(batch: DataFrame, epoch: int) -> None:
        before = read_state(spark, state, OPEN, epoch - 1)
        known = before.select(F.col("shopper_id").alias("known"), F.col("last_ids").alias("known_ids"))
        counted = (F.col("shopper_id") == F.col("known")) & F.array_contains("known_ids", F.col("basket_id"))
        fresh = batch.dropDuplicates(["basket_id"]).join(known, counted, "left_anti")
        moments = fresh.groupBy("shopper_id", "ordered_at").agg(F.count(F.lit(1)).alias("baskets"), F.sum("n_items").alias("items"), F.collect_list("basket_id").alias("ids"))
        last = F.max(F.struct("ordered_at", "ids"))
        parts = moments.groupBy("shopper_id", _stretch("ordered_at", hours)).agg(
            F.min("ordered_at").alias("started_at"),
            F.max("ordered_at").alias("last_ordered_at"),
            F.sum("baskets").alias("baskets"),
            F.sum("items").alias("items"),
            last["ids"].alias("last_ids"),
        )
        parts = parts.select(*before.columns).unionByName(before)
        clock = parts.agg(F.max("last_ordered_at").alias("clock")).scalar()
        found = occasions(parts, hours).withColumn("over", _since(clock, F.col("last_ordered_at")) >= hours * HOUR)
        write_batch(found.where("over").select(*before.drop("last_ids").columns), closed, epoch)
        write_state(found.where("not over").select(*before.columns), state, epoch)

    run_to_end(baskets, process, f"{output_dir}/checkpoint")
    still_open = read_state(spark, state, OPEN, latest_epoch(spark, state)).drop("last_ids")
    return read_batches(spark, closed, OCCASIONS).unionByName(still_open)
